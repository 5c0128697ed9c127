"""Format conversations as training text, with loss masks, attachment references and expanded token counts."""

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from libgauge.llm.chat_template import (
    ChatTemplate,
    TurnFlattener,
    parse_turns,
    parse_part,
    unescape,
)
from libgauge.llm.rows import to_record_batches, to_spark_type
from libgauge.llm.text import sanitize_utf8
from libgauge.operators.skew import find_hot_keys, look_up

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for this family of byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum chunk length. The tokenizer's regex overflows its stack on much longer runs of one character class.
TOKENIZED_CHARS = 2**15

TURNS_PER_SECTION = 1_000
PIECE_CHARS = 2**18
ROWS_PER_BATCH = 256

RENDERED_FIELDS = {
    "text": pa.string(),
    "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    "attachments": pa.list_(
        pa.struct(
            {
                "kind": pa.string(),
                "uri": pa.string(),
                "offset": pa.int64(),
                "n_tokens": pa.int64(),
            }
        )
    ),
    "n_tokens": pa.int64(),
}
PIECE_SCHEMA = pa.struct(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "piece": pa.int64(),
        "is_whole": pa.bool_(),
        **RENDERED_FIELDS,
    }
)
DIGEST_TYPE = pa.struct(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
        "n_attachments": pa.int64(),
    }
)
DIGEST_ROW_SCHEMA = pa.struct({"conv_id": pa.int64(), "digest": DIGEST_TYPE})


class TokenCounter:
    """Counts tokens with a tiktoken BPE vocabulary. The file is read on the driver, so executors don't need a copy."""

    def __init__(self, path: str | None = None):
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
            .read_bytes()
            .splitlines()
        )
        self.ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }

    def __call__(self, text: str) -> int:
        """Return the token count. Long text is tokenized in chunks, split before a space where possible."""
        count, start = 0, 0
        while start < len(text):
            end = start + TOKENIZED_CHARS
            if end < len(text) and (last_space := text.rfind(" ", start + 1, end)) > 0:
                end = last_space
            count = count + len(self._encoding.encode_ordinary(text[start:end]))
            start = end
        return count

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "chat", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={}
        )


def text_parts(text: str | Column) -> Column:
    """Build the `parts` column for a text-only turn."""
    return array(struct(lit("text").alias("type"), sanitize_utf8(text).alias("text")))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    vocab_path: str | None = None,
) -> DataFrame:
    """Render `(conv_id, turn, role, parts)` rows into `text`, `loss_spans`, `attachments` and `n_tokens`.

    A part is a struct with a `type` and any of `text`, `uri`, `width`, `height`, `seconds` and `pages`. Offsets are in
    code points. `vocab_path` points to a BPE ranks file and defaults to the one in the `TOKENIZER_DIR` directory.

    Most conversations produce one row, with `is_whole` set. Very long ones are split at turn boundaries into rows
    sequenced by `(section, piece)`. Those with very many turns are divided into sections built by separate tasks.

    Turns are ordered by turn number (nulls last), then by role and content; duplicate rows are kept. A null role or
    text is treated as empty, null parts are skipped, and rows with a null `conv_id` form one conversation. Other
    columns are ignored, and empty input returns no rows.
    """
    counter = turns_df.sparkSession.sparkContext.broadcast(TokenCounter(vocab_path))

    @arrow_udf(to_spark_type(pa.struct(RENDERED_FIELDS)))
    def render_turns(roles: pa.Array, parts: pa.Array) -> pa.Array:
        flatten = partial(_flatten_turn, template, counter)
        return pa.array(
            map(flatten, roles.to_pylist(), (value.as_py() for value in parts)),
            pa.struct(RENDERED_FIELDS),
        )

    turns_df = turns_df.select(
        *(col(name).cast("bigint") for name in ("conv_id", "turn")), "role", "parts"
    )
    rendered_df = _with_sections(turns_df).select(
        "conv_id",
        "section",
        "turn",
        "role",
        render_turns(sanitize_utf8("role"), "parts").alias("rendered"),
    )
    return (
        rendered_df.repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("turn"), "role", "rendered"
        )
        .select("conv_id", "section", "rendered.*")
        .mapInArrow(_assemble_conversations, to_spark_type(PIECE_SCHEMA))
    )


def compute_round_trip_digests(pieces_df: DataFrame) -> DataFrame:
    """Re-parse and hash formatted conversations to verify that the template neither lost nor leaked content.

    `turns_sha256` covers each turn's role and content, each followed by a newline. `loss_sha256` and `loss_chars` cover
    the unescaped text in the loss spans. Unsplit conversations are hashed before the shuffle. SHA-256 is sequential,
    so the pieces of a split conversation are streamed through a single task, one batch at a time.
    """

    @arrow_udf(to_spark_type(DIGEST_TYPE))
    def digest_unsplit(rendered: pa.Array) -> pa.Array:
        return pa.array(
            (
                _compute_digest([piece.as_py()]) if piece.is_valid else None
                for piece in rendered
            ),
            DIGEST_TYPE,
        )

    is_whole = col("is_whole")
    rendered = struct(*RENDERED_FIELDS)
    return (
        pieces_df.withColumns(
            {
                "digest": digest_unsplit(when(is_whole, rendered)),
                "rest": when(~is_whole, rendered),
            }
        )
        .select("conv_id", "section", "piece", "digest", "rest")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "piece")
        .mapInArrow(_digest_sorted_batches, to_spark_type(DIGEST_ROW_SCHEMA))
        .select("conv_id", "digest.*")
    )


def _with_sections(turns_df: DataFrame) -> DataFrame:
    """Add a `section` column that splits conversations too large for one task. It is null for all others."""
    hot_keys_df = find_hot_keys(turns_df, ["conv_id"])
    if hot_keys_df is None:
        return turns_df.withColumn("section", lit(None).cast("bigint"))
    section = coalesce(expr(f"turn DIV {TURNS_PER_SECTION}"), lit(2**63 - 1))
    return look_up(turns_df, hot_keys_df, ["conv_id"], "left").withColumn(
        "section", when(isnotnull("size"), section)
    )


def _flatten_turn(
    template: ChatTemplate,
    counter: Broadcast,
    role: str,
    parts: list[dict | None] | None,
) -> tuple:
    flattener = TurnFlattener(role, template, counter.value)
    for fields in filter(None, parts or []):
        parse_part(fields).accept(flattener)
    flattener.finish()
    return (
        flattener.text,
        flattener.loss_spans,
        flattener.attachments,
        flattener.n_tokens,
    )


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BATCH):
            yield from batch.slice(start, ROWS_PER_BATCH).to_pylist()


def _assemble_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sections = groupby(_iter_records(batches), key=itemgetter("conv_id", "section"))
    return to_record_batches(
        chain.from_iterable(_split_into_pieces(*key, turns) for key, turns in sections),
        PIECE_SCHEMA,
        ROWS_PER_BATCH,
    )


def _split_into_pieces(
    conv_id: int | None, section: int | None, turns: Iterable[dict]
) -> Iterator[tuple]:
    buffer, buffered_chars, piece_index = [], 0, 0
    for turn in turns:
        if buffered_chars >= PIECE_CHARS:
            yield conv_id, section, piece_index, False, *_concat_turns(buffer)
            buffer = []
            buffered_chars = 0
            piece_index = piece_index + 1
        buffer.append(turn)
        buffered_chars += len(turn["text"])
    yield conv_id, section, piece_index, section is None and piece_index == 0, *_concat_turns(
        buffer
    )


def _concat_turns(turns: list[dict]) -> tuple:
    spans, attachments, offset = [], [], 0
    for turn in turns:
        spans += [
            (span["start"] + offset, span["end"] + offset)
            for span in turn["loss_spans"]
        ]
        attachments += [
            {**attachment, "offset": attachment["offset"] + offset}
            for attachment in turn["attachments"]
        ]
        offset += len(turn["text"])
    return (
        "".join(turn["text"] for turn in turns),
        spans,
        attachments,
        sum(turn["n_tokens"] for turn in turns),
    )


def _compute_digest(pieces: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = n_attachments = 0
    for piece in pieces:
        for role, content in parse_turns(piece["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in piece["loss_spans"]:
            loss_text = unescape(piece["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(piece["text"])
        n_tokens += piece["n_tokens"]
        n_attachments += len(piece["attachments"])
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_tokens,
        n_attachments,
    )


def _digest_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple]:
        for conv_id, rows in groupby(_iter_records(batches), key=itemgetter("conv_id")):
            first_row = next(rows)
            pieces = (row["rest"] for row in chain([first_row], rows))
            yield conv_id, (
                tuple(first_row["digest"].values())
                if first_row["digest"]
                else _compute_digest(pieces)
            )

    return to_record_batches(iter_digests(), DIGEST_ROW_SCHEMA, 16 * ROWS_PER_BATCH)
