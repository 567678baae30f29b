"""Packing documents into fixed-length training sequences by bounded-space best fit.

Each task encodes its documents and packs them as they come. It holds a fixed number
of open sequences, found through a bitset keyed by free space: a piece goes to the
fullest open sequence that still has room. When a new one would be too many, the
fullest closes first. Nothing is shuffled, and memory doesn't grow with the input.

A document is its ids followed by the end id, so a null or empty text is one token.
Only documents longer than a sequence are cut; the first piece takes the remainder
and the others fill whole sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.token_ids import END_ID, encoder, tokenizer_file

SEQUENCE_LENGTH = 2048
OPEN_SEQUENCES = 256
PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "sequence_id long, offset long")


class Packer:
    """Open sequences by free space; bit ``f`` of ``_spaces`` is set if one has ``f`` tokens free."""

    def __init__(self, length: int, most_open: int, first_id: int) -> None:
        self._length, self._most_open, self._next_id = length, most_open, first_id
        self._spaces, self._open = 0, 0
        self._by_space: list[list[int]] = [[] for _ in range(length + 1)]

    def _take(self, space: int) -> int:
        sequence = self._by_space[space].pop()
        self._open -= 1
        if not self._by_space[space]:
            self._spaces &= ~(1 << space)
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """The sequence for a piece and the piece's offset in it."""
        roomy = self._spaces >> size
        if roomy:
            space = size + (roomy & -roomy).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self._length, self._next_id
            self._next_id += 1
        if left := space - size:
            if self._open == self._most_open:
                self._take((self._spaces & -self._spaces).bit_length() - 1)
            self._by_space[left].append(sequence)
            self._spaces |= 1 << left
            self._open += 1
        return sequence, self._length - space


def cut(n_tokens: int, length: int) -> list[tuple[int, int]]:
    """``(start, size)`` of a document's pieces."""
    first = (n_tokens - 1) % length + 1
    return [(0, first), *((start, length) for start in range(first, n_tokens, length))]


def pack(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH, most_open: int = OPEN_SEQUENCES,
         with_ids: bool = False) -> DataFrame:
    """One row per piece with its place; ``with_ids`` adds the piece's token ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns aren't read.
    """
    schema = PIECES + (", ids array<int>" if with_ids else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for batch in batches:
            if packer is None:
                packer = Packer(length, most_open, batch.column("task")[0].as_py() << 33)
            pieces = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(vocabulary).encode(batch.column("text"))):
                ids = np.append(ids, np.array([END_ID], "<u4"))
                pieces += [(doc_id, k, start, size, ids[start:start + size])
                           for k, (start, size) in enumerate(cut(len(ids), length))]
            # Large pieces first: small ones then fill the gaps that these leave.
            pieces.sort(key=lambda piece: -piece[3])
            places = [packer.place(piece[3]) for piece in pieces]
            columns = [
                pa.array([p[0] for p in pieces], pa.int64()), pa.array([p[1] for p in pieces], pa.int32()),
                pa.array([p[2] for p in pieces], pa.int64()), pa.array([p[3] for p in pieces], pa.int64()),
                pa.array([zlib.crc32(p[4]) for p in pieces], pa.int64()),
                pa.array([s for s, _ in places], pa.int64()), pa.array([o for _, o in places], pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            if with_ids:
                columns.append(pa.array([p[4].astype(np.int32) for p in pieces], pa.list_(pa.int32())))
                names.append("ids")
            if pieces:
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text", F.spark_partition_id().alias("task")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all pieces of ``documents`` in sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file())
