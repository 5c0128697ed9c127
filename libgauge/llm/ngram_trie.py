"""Levels of an Elias-Fano n-gram trie (Pibiri and Venturini, 2017) and their memory-mapped storage."""

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from libgauge.llm.arrays import sizes_to_offsets, find_runs
from libgauge.llm.elias_fano import EliasFano, PackedInts


@dataclass(frozen=True)
class TrieLevel:
    """The children of all nodes in the previous level, sorted by parent and word id.

    `pointers` holds the start offset of each parent's children. A child is stored as its word id, plus one, plus the
    last value before its parent's range. This makes the whole level increasing and keeps frequent words compact.
    """

    pointers: EliasFano
    words: EliasFano

    @classmethod
    def of(
        cls, parents: np.ndarray, words: np.ndarray, parent_count: int
    ) -> "TrieLevel":
        """Encode `(parent, word)` pairs, which must be distinct and sorted."""
        starts, sizes = find_runs(parents)
        bases = sizes_to_offsets(words[starts + sizes - 1] + 1)[:-1]
        pointers = sizes_to_offsets(np.bincount(parents, minlength=parent_count))
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(np.append(0, np.repeat(bases, sizes) + words + 1)),
        )

    @classmethod
    def from_parts(cls, parts: Iterator[PackedInts]) -> "TrieLevel":
        return cls(
            EliasFano(next(parts), next(parts)), EliasFano(next(parts), next(parts))
        )

    def parts(self) -> list[PackedInts]:
        return [self.pointers.low, self.pointers.high, self.words.low, self.words.high]

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Look up each word under its parent by successor search, returning its node index or -1 if absent."""
        starts, sizes = find_runs(parents)
        child_starts = self.pointers[parents[starts]]
        child_ends = self.pointers[parents[starts] + 1]
        positions, is_equal = self.words.successor(
            np.repeat(self.words[child_starts], sizes) + words + 1
        )
        return np.where(
            is_equal & (positions <= np.repeat(child_ends, sizes)), positions - 1, -1
        )


def write_parts(uri: str, parts: Sequence[PackedInts]) -> None:
    table = pa.table(
        {
            "bits": pa.array(
                [part.bits.tobytes() for part in parts], pa.large_binary()
            ),
            "width": [part.width for part in parts],
            "least": [part.least for part in parts],
        }
    )
    write_table(uri, table)


def mmap_parts(uri: str) -> Iterator[PackedInts]:
    """Yield the packed integer arrays stored in a file as zero-copy views."""
    for bits, width, min_value in zip(*mmap_table(uri).columns):
        yield PackedInts(
            np.frombuffer(bits.as_buffer(), np.uint8), width.as_py(), min_value.as_py()
        )


def write_table(uri: str, table: pa.Table) -> None:
    """Write an uncompressed Arrow file atomically, so a task can safely run twice."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, table.schema
    ) as writer:
        writer.write_table(table)
    filesystem.move(temp_path, path)


def mmap_table(uri: str) -> pa.Table:
    """Memory-map an Arrow file on a mounted file system, or read it into memory from HDFS or an object store."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as source:
        return pa.ipc.open_file(source).read_all()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
