"""Typed content parts of a chat turn, and the template that flattens them into a single string.

A turn is rendered as `<|im_start|>role<|im_sep|>content<|im_end|>` plus a newline. Attachments become placeholders
such as `<|image|>`. Every special token starts with `<|`, a sequence that never appears in escaped text.
"""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Protocol

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
TOKENS_PER_TURN = 4
TURN_PATTERN = re.compile(
    f"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}", re.DOTALL
)


def escape(text: str) -> str:
    """Escape special tokens by adding a backslash after each `<` followed by zero or more backslashes and `|`."""
    return re.sub(r"<(?=\\*+\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*+\|)", "<", text)


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the unescaped `(role, content)` of each turn in the formatted text."""
    return (
        (unescape(role), unescape(content))
        for role, content in TURN_PATTERN.findall(formatted_text)
    )


class PartVisitor(Protocol):
    def visit_text(self, part: "Text") -> None: ...
    def visit_image(self, part: "Image") -> None: ...
    def visit_audio(self, part: "Audio") -> None: ...
    def visit_document(self, part: "Document") -> None: ...


class Text(NamedTuple):
    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


class Image(NamedTuple):
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


class Audio(NamedTuple):
    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


class Document(NamedTuple):
    uri: str | None
    pages: int | None
    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


PART_TYPES = {
    None: Text,
    "text": Text,
    "image": Image,
    "audio": Audio,
    "document": Document,
}


def parse_part(fields: Mapping) -> Text | Image | Audio | Document:
    """Build a typed part from its fields. A missing `type` maps to `Text`, and an unknown one to `Document`."""
    part_type = PART_TYPES.get(fields.get("type"), Document)
    return part_type(*map(fields.get, part_type._fields))


@dataclass(frozen=True)
class ChatTemplate:
    """Configures which roles contribute to the loss and how many tokens each placeholder expands to.

    Images use one token per square patch after downscaling to fit `max_image_side`. Audio is counted per second.
    Documents are counted per page, plus the tokens of their extracted text. Missing or invalid sizes default to
    `max_image_side`, `default_seconds` and one page, respectively.
    """

    learned_roles: tuple[str, ...] = ("assistant",)
    patch_side: int = 28
    max_image_side: int = 1_344
    tokens_per_second: float = 25.0
    default_seconds: float = 30.0
    tokens_per_page: int = 256


class Attachment(NamedTuple):
    kind: str
    uri: str | None
    offset: int
    n_tokens: int


class TurnFlattener:
    """Visits the parts of one turn in order and accumulates its `text`, `loss_spans`, `attachments` and `n_tokens`."""

    def __init__(
        self, role: str, template: ChatTemplate, count_tokens: Callable[[str], int]
    ):
        self.template = template
        self.count_tokens = count_tokens
        self.is_learned = role in template.learned_roles
        self.text = START + escape(role) + SEPARATOR
        self.n_tokens = TOKENS_PER_TURN + count_tokens(escape(role))
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[Attachment] = []
        # Buffer adjacent text parts and escape them together, since a special token could span a part boundary.
        self._unwritten: list[str] = []

    def visit_text(self, part: Text) -> None:
        self._unwritten.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        max_side = self.template.max_image_side
        patch_side = self.template.patch_side
        sides = _valid_size_or_default(part.width, max_side), _valid_size_or_default(
            part.height, max_side
        )
        patch_counts = (
            math.ceil(side * max_side / (max(*sides, max_side) * patch_side))
            for side in sides
        )
        self._attach("image", part.uri, math.prod(patch_counts))

    def visit_audio(self, part: Audio) -> None:
        seconds = _valid_size_or_default(part.seconds, self.template.default_seconds)
        self._attach(
            "audio", part.uri, math.ceil(seconds * self.template.tokens_per_second)
        )

    def visit_document(self, part: Document) -> None:
        page_tokens = (
            _valid_size_or_default(part.pages, 1) * self.template.tokens_per_page
        )
        self._attach(
            "document", part.uri, page_tokens + self.count_tokens(part.text or "")
        )

    def finish(self) -> None:
        self._write_text()
        self.text += END

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self._write_text()
        self.attachments.append(Attachment(kind, uri, len(self.text), n_tokens))
        self.text += f"<|{kind}|>"
        self.n_tokens += n_tokens

    def _write_text(self) -> None:
        text, self._unwritten = escape("".join(self._unwritten)), []
        if text and self.is_learned:
            self.loss_spans.append((len(self.text), len(self.text) + len(text)))
        self.text += text
        self.n_tokens += self.count_tokens(text)


def _valid_size_or_default(value: float | None, default: float) -> float:
    return value if value is not None and 0 < value < 2**31 else default
