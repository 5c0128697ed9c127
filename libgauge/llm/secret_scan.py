"""Scan for credentials in plaintext and in nested layers of encoding and compression."""

import binascii
import bz2
import html
import lzma
import re
import struct
import sys
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from libgauge.llm.rows import to_spark_type
from libgauge.llm.text import sanitize_utf8
from libgauge.session import computed_once

# Maps each kind of secret to a pattern whose last group captures the secret, and that group's minimum length.
DETECTORS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# The kind reported for a span whose decoded size exceeds the budget, so it cannot be verified as clean.
OPAQUE = "opaque"
KINDS = [*DETECTORS, OPAQUE]

PERCENT_ESCAPE_PATTERN = r"%[0-9A-Fa-f]{2}"
# Backslash escapes, character references, full-width and invisible characters, and UTF-8 inside decoded bytes.
UNICODE_ESCAPE_PATTERN = (
    r"""\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2}|\\["'/]|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};"""
    r"|\\u\{[0-9A-Fa-f]{1,6}\}|%u[0-9A-Fa-f]{4}|&(?:quot|apos|amp|colon|equals|plus|sol|lowbar|period|percnt);"
    "|[\uff01-\uff5e\u200b-\u200d\u2060\ufeff]|[\xe2\xef][\x80-\xbf]{2}"
)
# The shortest secret has twelve characters, which are separated by null bytes in UTF-16 of either byte order.
UTF16_PATTERN = r"(?:[ -~]\x00){11}"
# Maps each escaping scheme to a pattern that detects it in a line and a pattern for the sequences to replace.
ESCAPES = {
    "url": (PERCENT_ESCAPE_PATTERN, PERCENT_ESCAPE_PATTERN),
    "form": (
        rf"\+{PERCENT_ESCAPE_PATTERN}|{PERCENT_ESCAPE_PATTERN}\+",
        rf"{PERCENT_ESCAPE_PATTERN}|\+",
    ),
    "unicode": (UNICODE_ESCAPE_PATTERN, UNICODE_ESCAPE_PATTERN),
    "utf-16": (UTF16_PATTERN, r"\x00"),
}

BASE64_CHAR = "[A-Za-z0-9+/_-]"
# The shortest secret encodes to sixteen base64 characters. Long runs may be line-wrapped.
BASE64_RUN = re.compile(
    rf"(?<!{BASE64_CHAR})(?={BASE64_CHAR}{{16}})(?:{BASE64_CHAR}{{60,}}+\r?\n)*+{BASE64_CHAR}*+"
)
# Unlike a long word, base64 data has an uppercase letter or a digit after its first character.
BASE64_HINT_PATTERN = (
    f"{BASE64_CHAR}[A-Z0-9]{BASE64_CHAR}{{7}}|{BASE64_CHAR}{{8}}[A-Z0-9]"
)
URL_SAFE_TO_STANDARD = str.maketrans("-_", "+/")

# Magic bytes for each compression format. For a deflated zip member, this matches the fixed part of its header.
COMPRESSION_MAGIC = re.compile(
    "(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])|(?P<xz>\xfd7zXZ\x00)"
    "|(?P<zstd>\\(\xb5/\xfd)|(?P<zip>PK\x03\x04.{4}\x08\x00.{20})",
    re.DOTALL,
)
DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, 16 + zlib.MAX_WBITS),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
    "zip": partial(zlib.decompressobj, -zlib.MAX_WBITS),
}
CHUNK_BYTES = 256
DECODED_CONTENT_PATTERN = re.compile(
    f"[\t-\r -~]{{12}}|(?:[\xe2\xef][\x80-\xbf]{{2}}[ -~]*){{2}}|{UTF16_PATTERN}|{COMPRESSION_MAGIC.pattern}",
    re.DOTALL,
)

# A text that does not match this pattern has no secrets to detect and no layers to decode.
PREFILTER_PATTERN = "|".join(
    [
        *(pattern for pattern, _ in [*DETECTORS.values(), *ESCAPES.values()]),
        BASE64_HINT_PATTERN,
    ]
)

SECRET_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "layers": pa.list_(pa.string()),
        }
    )
)

SpanMap = Callable[[int, int], tuple[int, int]]


class Secret(NamedTuple):
    """A secret's span in the original text (in code points, end exclusive) and its encodings, outermost first."""

    kind: str
    start: int
    end: int
    layers: list[str]


@dataclass(frozen=True)
class _Origin:
    """The encoding a layer was decoded from, and the mapping from its spans to those of the enclosing layer."""

    encoding: str
    to_outer: SpanMap
    outer: "_Origin | None"


def with_secrets(
    docs: DataFrame, max_unfolded: int = 2**25, whole_matches: bool = False
) -> DataFrame:
    """Add a `secrets` column with the result of `find_secrets` on each full `text`, without a shuffle.

    A vectorised prefilter selects the few texts in each batch that need a full scan. All rows are returned; a null or
    empty text gets an empty list. An existing `secrets` column is replaced.
    """
    scan_text = partial(
        find_secrets, max_unfolded=max_unfolded, whole_matches=whole_matches
    )

    @arrow_udf(to_spark_type(SECRET_LIST_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        findings = (
            scan_text(text.as_py()) if needs_scan else []
            for text, needs_scan in zip(texts, prefilter_mask)
        )
        return pa.array(findings, SECRET_LIST_TYPE)

    return computed_once(docs, "secrets", scan(sanitize_utf8("text")))


def find_secrets(
    text: str, max_unfolded: int = 2**25, whole_matches: bool = False
) -> list[Secret]:
    """Return the secrets in a text and all of its decoded layers, sorted by start, kind and end.

    Layers are scanned and decoded breadth-first until no new ones appear. A layer already seen for the same span of
    the text is skipped, which prevents cycles. A secret inside compressed data gets the span of the entire stream.
    The total decoded size is limited to `max_unfolded` characters plus 64 times the text length. Content that would
    exceed this limit, such as a decompression bomb, is reported as `opaque` and never treated as clean.

    An assignment's span covers only its value. With `whole_matches`, it starts at the keyword, such as `password`.
    """
    findings: dict[tuple, Secret] = {}
    worklist = deque([(text, None)])
    seen = set()
    budget = max_unfolded + 64 * len(text)

    def add_finding(secret: Secret) -> None:
        findings.setdefault(
            (secret.start, KINDS.index(secret.kind), secret.end), secret
        )

    while worklist:
        layer, origin = worklist.popleft()
        for kind, (pattern, min_length) in DETECTORS.items():
            for match in re.finditer(pattern, layer, re.ASCII):
                if len(match[1]) >= min_length:
                    add_finding(
                        _locate_secret(
                            kind, *match.span(0 if whole_matches else 1), origin
                        )
                    )
        for encoding, decoded, to_outer in _decode_inner_layers(
            layer, budget + 1, is_decoded=origin is not None
        ):
            decoded_origin = _Origin(encoding, to_outer, origin)
            span = _locate_secret(OPAQUE, 0, len(decoded), decoded_origin)
            dedup_key = (
                xxhash.xxh3_128_digest(decoded.encode(errors="surrogatepass")),
                span.start,
                span.end,
            )
            if len(decoded) > budget:
                add_finding(span)
            elif dedup_key not in seen:
                seen.add(dedup_key)
                worklist.append((decoded, decoded_origin))
                budget -= len(decoded)
    return [findings[key] for key in sorted(findings)]


def _locate_secret(kind: str, start: int, end: int, origin: _Origin | None) -> Secret:
    layers = []
    while origin:
        layers.append(origin.encoding)
        (start, end), origin = origin.to_outer(start, end), origin.outer
    return Secret(kind, start, end, layers[::-1])


def _decode_inner_layers(
    layer: str, max_bytes: int, is_decoded: bool
) -> Iterator[tuple[str, str, SpanMap]]:
    """Yield each non-empty layer nested directly in this one. Decoded bytes are represented as Latin-1 characters."""
    for encoding, (detector, escape) in ESCAPES.items():
        position, detector = 0, re.compile(detector)
        while match := detector.search(layer, position):
            start = layer.rfind("\n", 0, match.start()) + 1
            position = layer.find("\n", match.end()) % (len(layer) + 1)
            line, to_outer = _replace_with_span_map(
                layer, start, position, re.compile(escape), _unescape
            )
            if line:
                yield encoding, line, to_outer
    for run in BASE64_RUN.finditer(layer):
        if re.search(BASE64_HINT_PATTERN, run[0]):
            yield from _decode_base64_layers(layer, *run.span())
    if is_decoded:
        yield from _decompress_layers(layer, max_bytes)


def _replace_with_span_map(
    layer: str, start: int, end: int, pattern: re.Pattern, replace: Callable[[str], str]
) -> tuple[str, SpanMap]:
    """Replace each match in `layer[start:end]` with at most one character.

    Return the result and a function that maps its spans back to spans in `layer`.
    """
    parts, size = [], 0
    # Each pair of offsets starts a segment whose characters map one-to-one between the output and the source layer.
    output_offsets = [0]
    source_offsets = [start]
    match_lengths = {}
    for match in pattern.finditer(layer, start, end):
        parts += layer[source_offsets[-1] : match.start()], replace(match[0])
        size += len(parts[-2]) + len(parts[-1])
        if parts[-1]:
            match_lengths[size - 1] = len(match[0])
        output_offsets.append(size)
        source_offsets.append(match.end())
    parts.append(layer[source_offsets[-1] : end])

    def map_offset(offset: int) -> int:
        segment = bisect_right(output_offsets, offset) - 1
        return source_offsets[segment] + offset - output_offsets[segment]

    return "".join(parts), lambda lo, hi: (
        map_offset(lo),
        map_offset(hi - 1) + match_lengths.get(hi - 1, 1),
    )


def _unescape(escape: str) -> str:
    if escape == "+":
        return " "
    if len(escape) == 1:
        return (
            ""
            if unicodedata.category(escape) in ("Cc", "Cf")
            else unicodedata.normalize("NFKC", escape)
        )
    if not escape.isascii():
        return escape.encode("latin-1").decode()
    if len(escape) == 2:
        return escape[1]
    if escape[0] == "&" and escape[1] != "#":
        return html.unescape(escape)
    is_decimal = escape.startswith("&#") and escape[2].isdigit()
    return chr(
        min(int(escape.strip("%\\&#;uUxX{}"), 10 if is_decimal else 16), sys.maxunicode)
    )


def _decode_base64_layers(
    layer: str, start: int, end: int
) -> Iterator[tuple[str, str, SpanMap]]:
    """Decode a base64 run at all four alignments, since unrelated characters may directly precede the data."""
    encoded, to_layer = _replace_with_span_map(
        layer, start, end, re.compile("[\r\n]+"), lambda _: ""
    )
    encoded = encoded.translate(URL_SAFE_TO_STANDARD)
    for shift in range(4):
        aligned = encoded[shift : len(encoded) - ((len(encoded) - shift) % 4 == 1)]
        decoded = binascii.a2b_base64(aligned + "==").decode("latin-1")
        if DECODED_CONTENT_PATTERN.search(decoded):
            yield "base64", decoded, lambda lo, hi, shift=shift: to_layer(
                shift + 4 * lo // 3, shift - (-4 * hi // 3)
            )


def _decompress_layers(
    layer: str, max_bytes: int
) -> Iterator[tuple[str, str, SpanMap]]:
    data = memoryview(layer.encode("latin-1", "replace"))
    for magic in COMPRESSION_MAGIC.finditer(layer):
        start = magic.start()
        if magic.lastgroup == "zip":
            # The header ends with the lengths of the file name and extra field, which precede the member's data.
            start = magic.end() + sum(struct.unpack_from("<HH", data, magic.end() - 4))
        try:
            decompressed, consumed = _decompress(
                magic.lastgroup, data[start:], max_bytes
            )
        except (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
            continue
        if decompressed:
            span = magic.start(), start + consumed
            yield magic.lastgroup, decompressed.decode(
                "latin-1"
            ), lambda *_, span=span: span


def _decompress(name: str, data: memoryview, max_bytes: int) -> tuple[bytearray, int]:
    """Decompress the first stream in `data` until it ends or the output reaches `max_bytes`.

    Return the output and the stream's compressed length, or `len(data)` if the end of the stream was not reached.
    Decompressors copy their unused input, so the data is fed in chunks. This keeps the cost of a false-positive
    magic byte match independent of how much data follows it.
    """
    stream = DECOMPRESSORS[name]()
    output = bytearray()
    consumed = 0
    while consumed < len(data) and len(output) < max_bytes and not stream.eof:
        chunk = data[consumed : consumed + CHUNK_BYTES]
        # Zstandard accepts no output limit, but one chunk decompresses to at most about 8 MiB.
        output += (
            stream.decompress(chunk)
            if name == "zstd"
            else stream.decompress(chunk, max_bytes - len(output))
        )
        consumed += len(chunk)
    return output, consumed - len(stream.unused_data) if stream.eof else len(data)
