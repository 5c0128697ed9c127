"""Tests for detecting plaintext and encoded secrets. All credentials in this module are fake."""

import base64
import bz2
import gzip
import hashlib
import io
import lzma
import random
import re
import zipfile
import zlib
from itertools import product
from unittest.mock import Mock
from urllib.parse import quote, quote_plus

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from libgauge.llm import secret_scan
from libgauge.llm.queries import secret_spans
from libgauge.llm.secret_scan import (
    PREFILTER_PATTERN,
    Secret,
    find_secrets,
    with_secrets,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    read_parquet_records,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_records

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
ASSIGNMENT = b'token = "made-up-value"'
ENCODERS = {
    "url": lambda data: "".join(f"%{byte:02X}" for byte in data).encode(),
    "unicode": lambda data: "".join(f"\\u{byte:04x}" for byte in data).encode(),
    "base64": base64.b64encode,
    "gzip": gzip.compress,
    "zlib": zlib.compress,
    "bzip2": bz2.compress,
    "xz": lzma.compress,
    "zstd": zstandard.compress,
}
COMPRESSION_FORMATS = ["gzip", "zlib", "bzip2", "xz", "zstd"]
FRAGMENTS = ["token", "API_Key", "ſecret", "to\u212aen", "passwd", "=", ":", " ", '"']
FRAGMENTS += ["AKIA", "A1" * 8, "ab12" * 3, "\n", "😀"]
ESCAPE_FRAGMENTS = [
    "%",
    "25",
    "%1f%8b%08",
    "\\u",
    "d800",
    "&#",
    "x41;",
    "\u200b",
    "ï¼",
    "+",
]


def find_reference_spans(text: str, group: int = 2) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span(group))
        for match in re.finditer(assign_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(text: str, **kwargs) -> list[Secret]:
    """Return the secrets in the text, or an empty list if it does not match the vectorised prefilter."""
    matches_prefilter = pc.match_substring_regex(pa.array([text]), PREFILTER_PATTERN)[
        0
    ].as_py()
    return find_secrets(text, **kwargs) if matches_prefilter else []


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_plaintext_spans_match_reference(text):
    assert [
        secret[:3] for secret in scan(text) if not secret.layers
    ] == find_reference_spans(text)


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_whole_match_spans_match_reference(text):
    assert [
        secret[:3] for secret in scan(text, whole_matches=True) if not secret.layers
    ] == find_reference_spans(text, group=0)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS + ESCAPE_FRAGMENTS)))
def test_spans_stay_in_bounds_for_malformed_encodings(fragments):
    text = "".join(fragments)
    assert all(0 <= secret.start < secret.end <= len(text) for secret in scan(text))


@pytest.mark.parametrize("outermost", ["url", "unicode", "base64"])
def test_decodes_all_three_layer_combinations(outermost):
    for middle, innermost in product(ENCODERS, repeat=2):
        encoded = ENCODERS[outermost](
            ENCODERS[middle](ENCODERS[innermost](ASSIGNMENT))
        ).decode()
        secrets = [
            secret
            for secret in scan(f"😀 clean\n{encoded}\nclean")
            if secret.kind == "assign"
        ]
        assert secrets and all(
            8 <= secret.start < secret.end <= 8 + len(encoded) for secret in secrets
        ), encoded


@pytest.mark.parametrize(
    "before, secret, after, layers",
    [
        ("é token%3D%22", "abc%2Fdef", "%22", ["url"]),
        ("token%253D", "abcde%2566", " x", ["url", "url"]),
        (quote_plus("secret = "), "abcdef", "", ["form"]),
        ('{\\"token\\": \\"', "abcde\\u0066", '\\"}', ["unicode"]),
        ("&#116;oken&#x3d;", "abcdef", "&#32;", ["unicode"]),
        ("ｔｏｋｅｎ＝\u200b", "abc\u200bdef", "\u200b", ["unicode"]),
        ("&quot;token&quot;&colon; &quot;", "abc&sol;def", "&quot;", ["unicode"]),
        ("token&amp;#61;", "abcdef", "", ["unicode", "unicode"]),
        ("token%u003D", "abcde\\u{66}", "", ["unicode"]),
        ("\0".join("token=") + "\0", "\0".join("abcdef"), "\0", ["utf-16"]),
        ("dG9rZW49", "YWJjZGVm", "ICAg", ["base64"]),
        ("glued/dG9rZW49", "YWJjZGVm", "", ["base64"]),
        (
            "see ",
            base64.b64encode(gzip.compress(ASSIGNMENT)).decode().rstrip("="),
            " there",
            ["base64", "gzip"],
        ),
    ],
)
def test_spans_map_to_offsets_in_encoded_text(before, secret, after, layers):
    assert scan(before + secret + after) == [
        Secret("assign", len(before), len(before + secret), layers)
    ]


def test_decodes_line_wrapped_and_url_safe_base64():
    payload = b"\xfb\xff" * 25 + b" " + ACCESS_KEY.encode() + b" "
    for encoded in (base64.encodebytes(payload), base64.urlsafe_b64encode(payload)):
        assert [secret.kind for secret in scan(encoded.decode())] == ["access"]


@pytest.mark.parametrize("encoding", ["utf-16", "utf-16-le", "utf-16-be"])
def test_detects_minimum_length_secret_in_base64_encoded_utf_16(encoding):
    secrets = scan(base64.b64encode("token=abcdef".encode(encoding)).decode())
    assert [(secret.kind, secret.layers) for secret in secrets] == [
        ("assign", ["base64", "utf-16"])
    ]


def test_reports_separate_span_per_zip_member():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in {
            "a.env": ASSIGNMENT,
            "b.txt": b"nothing to see",
            "c.cfg": ACCESS_KEY.encode(),
        }.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    first, second = scan(base64.b64encode(buffer.getvalue()).decode())
    assert (first.kind, second.kind) == (
        "assign",
        "access",
    ) and first.end < second.start
    assert first.layers == second.layers == ["base64", "zip"]


@pytest.mark.parametrize("name", COMPRESSION_FORMATS)
def test_multi_chunk_decompression_stops_at_end_of_stream(name):
    stream = ENCODERS[name](
        random.Random(1).randbytes(3_000) + b" " * 3_000 + ASSIGNMENT
    )
    secrets = scan(ENCODERS["url"](stream + b"." * 1_000).decode())
    assert Secret("assign", 0, 3 * len(stream), ["url", name]) in secrets


def test_false_positive_zlib_headers_read_at_most_one_chunk(monkeypatch):
    decompress = Mock(side_effect=zlib.error)
    monkeypatch.setitem(
        secret_scan.DECOMPRESSORS,
        "zlib",
        lambda: Mock(eof=False, decompress=decompress),
    )
    assert scan("%41 " + "x^2 + y " * 500) == []
    assert (
        max(len(call.args[0]) for call in decompress.call_args_list)
        <= secret_scan.CHUNK_BYTES
    )


def test_reports_each_encoded_occurrence_without_duplicating_plaintext_secrets():
    encoded = base64.b64encode(ASSIGNMENT).decode()
    secrets = scan(f"{encoded} {ACCESS_KEY} 100%25 {encoded}")
    assert [secret.layers for secret in secrets] == [["base64"], [], ["base64"]]


def test_nesting_depth_is_unlimited():
    text = ASSIGNMENT.decode()
    for _ in range(300):
        text = quote(text)
    assert [len(secret.layers) for secret in scan(text) if secret.kind == "assign"] == [
        300
    ]


def test_decoding_cycle_terminates(monkeypatch):
    monkeypatch.setattr(
        secret_scan,
        "_decompress",
        lambda name, data, max_bytes: (bytes(data), len(data)),
    )
    secrets = scan(base64.b64encode(b"\x1f\x8b\x08 " + ASSIGNMENT).decode())
    assert {secret.kind for secret in secrets} == {"assign"}


@pytest.mark.parametrize("name", COMPRESSION_FORMATS)
def test_decompressed_size_is_bounded(name):
    decompressed, _ = secret_scan._decompress(
        name, memoryview(ENCODERS[name](b" " * 2**25)), 10**5
    )
    assert 10**5 <= len(decompressed) < 2**24


def test_decompression_bomb_is_reported_as_opaque():
    bomb = base64.b64encode(bz2.compress(b" " * 10**7 + ASSIGNMENT)).decode()
    assert [secret.kind for secret in scan(bomb, max_unfolded=10**5)] == ["opaque"]


def test_clean_text_has_no_false_positives():
    benign_base64 = base64.b64encode(b"nothing to see in this sentence").decode()
    assert (
        scan(
            f"Donaudampfschifffahrtsgesellschaft, 50%25 off, a token of thanks, {benign_base64}"
        )
        == []
    )


def test_handles_edge_case_rows_empty_input_and_extra_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, ACCESS_KEY),
        (None, ACCESS_KEY),
        (3, "word " * 400_000 + ACCESS_KEY),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    offsets_df = with_secrets(docs_df).selectExpr(
        "doc_id", "size(secrets)", "get(secrets, 0).start"
    )
    assert collect_multiset(offsets_df) == {
        (1, 0, None): 1,
        (2, 0, None): 1,
        (None, 1, 0): 2,
        (3, 1, 2_000_000): 1,
    }
    assert_conflicting_columns_preserved(with_secrets(docs_df))
    assert with_secrets(docs_df.limit(0)).count() == 0


def test_reported_assignment_spans_start_at_keyword(spark, tmp_path):
    expected = {
        "😀 Token = 'abcdef' 100%25": ("assign:2:17", "assign:2:17"),
        f"api_key={ACCESS_KEY}": ("assign:0:28,access:8:28", "assign:0:28,access:8:28"),
        "passwd:abcdef\ntoken%3Dabcdef": ("assign:0:13", "assign:0:13,assign:14:28"),
        "password = short": ("", ""),
        None: ("", ""),
    }
    documents(spark, list(enumerate(expected))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_records(secret_spans(spark, str(tmp_path)).orderBy("doc_id"))
    for row, (plaintext_spans, spans) in zip(rows, expected.values(), strict=True):
        assert (row["base_sha256"], row["spans"]) == (
            hashlib.sha256(plaintext_spans.encode()).hexdigest(),
            spans,
        )


def test_report_matches_reference_on_stored_documents(spark, regular):
    report = {
        row["doc_id"]: row for row in collect_records(secret_spans(spark, regular))
    }
    assert sum(row["n_assign"] for row in report.values()) > 0
    for document in read_parquet_records(regular, "documents"):
        spans, row = (
            find_reference_spans(document["text"] or "", group=0),
            report[document["doc_id"]],
        )
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        )
