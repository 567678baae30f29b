"""Token-id files in a word-aligned binary coding (Simple-8b).

A 64-bit word holds a four-bit selector and as many ids of equal width as fit its
other 60 bits. Ids that need more than ``WIDEST`` bits are escaped: their slot is all
ones and the value stands in a list of its own, so that one rare id doesn't widen its
neighbours. Words never cross a block of ``BLOCK`` ids, and each block's first word and
first escaped id are listed; any run of blocks can be decoded alone with array operations,
which :func:`read_id_range` uses.

Files are Parquet tables in ascending ``doc_id`` order. A row is a run of whole
documents with their ids and lengths. Every document ends with the end id, so a null
or empty text has one token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.token_ids import END_ID, encoder, tokenizer_file
from linkrank.session import shuffle_partitions, work_path

BLOCK = 1024
WIDEST = 15
# Bits per id for each selector; a word holds 60 // bits of them.
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], dtype=np.int64)
COUNTS = 60 // WIDTHS
# Ids in one row of a file, but for a longer document.
ROW_IDS = 1_000_000
FILE_ROWS = ("part int, part_start long, doc_ids array<long>, lengths array<long>, words binary, blocks binary, escapes binary")


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``words, blocks, escapes``: the coded ids, each block's first word and first escape, escaped ids."""
    top = (1 << WIDEST) - 1
    escaped = np.flatnonzero(ids >= top)
    escapes = ids[escaped].astype("<u4")
    values = np.minimum(ids, top).astype(np.uint64)
    n = len(values)
    if not n:
        return np.empty(0, "<u8"), np.empty((0, 2), "<i4"), escapes
    bits = np.searchsorted(1 << np.arange(WIDEST + 1), values.astype(np.int64), side="right")
    at = np.arange(n)
    block_end = np.minimum((at // BLOCK + 1) * BLOCK, n)
    # For each position the selector with the most ids that fit and stay within the block.
    selector = np.full(n, len(WIDTHS) - 1, np.int8)
    for s in range(len(WIDTHS) - 2, -1, -1):
        count = int(COUNTS[s])
        if n < count:
            continue
        wide = np.concatenate([[0], np.cumsum(bits > WIDTHS[s], dtype=np.int32)])
        fits = (wide[count:] == wide[:-count]) & (at[:n - count + 1] + count <= block_end[:n - count + 1])
        selector[:n - count + 1][fits] = s
    # Follow the words of all blocks side by side.
    step = COUNTS[selector]
    first = np.zeros(n, bool)
    place = np.arange(0, n, BLOCK)
    while len(place):
        first[place] = True
        after = place + step[place]
        place = after[after < block_end[place]]
    starts = np.flatnonzero(first)
    chosen = selector[starts].astype(np.int64)
    in_word = at - np.repeat(starts, COUNTS[chosen])
    shifts = (4 + in_word * np.repeat(WIDTHS[chosen], COUNTS[chosen])).astype(np.uint64)
    words = np.bitwise_or.reduceat(values << shifts, starts) | chosen.astype(np.uint64)
    begins = np.arange(0, n, BLOCK)
    blocks = np.column_stack([np.searchsorted(starts, begins), np.searchsorted(escaped, begins)]).astype("<i4")
    return words.astype("<u8"), blocks, escapes


def decode_ids(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of consecutive blocks."""
    selector = (words & np.uint64(15)).astype(np.int64)
    counts, widths = COUNTS[selector], WIDTHS[selector]
    ends = np.cumsum(counts)
    in_word = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
    widths = np.repeat(widths, counts)
    ids = (np.repeat(words, counts) >> (4 + in_word * widths).astype(np.uint64)) & (
        (np.uint64(1) << widths.astype(np.uint64)) - np.uint64(1))
    ids = ids.astype("<u4")
    ids[ids == (1 << WIDEST) - 1] = escapes
    return ids


def write_token_files(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Encode every whole text of ``doc_id, text`` and write the files to a new folder."""
    ordered = (docs.select("doc_id", "text")
               .repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id")
               .sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_start = 0
        for batch in batches:
            ids = [np.append(x, np.array([END_ID], "<u4")) for x in encoder(vocabulary).encode(batch.column("text"))]
            keys, part = batch.column("doc_id").to_pylist(), batch.column("part")[:1].to_pylist()
            rows = np.cumsum([len(x) for x in ids]) // ROW_IDS
            for run_ in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(rows)) + 1) if ids else ():
                some = [ids[i] for i in run_]
                words, blocks, escapes = encode_ids(np.concatenate(some))
                yield pa.RecordBatch.from_arrays([
                    pa.array(part, pa.int32()), pa.array([part_start], pa.int64()),
                    pa.array([[keys[i] for i in run_]], pa.list_(pa.int64())),
                    pa.array([[len(x) for x in some]], pa.list_(pa.int64())),
                    *[pa.array([x.tobytes()], pa.binary()) for x in (words, blocks, escapes)],
                ], ["part", "part_start", "doc_ids", "lengths", "words", "blocks", "escapes"])
                part_start += sum(map(len, some))

    ordered.mapInArrow(run, FILE_ROWS).write.parquet(path)


def decode_range(words: np.ndarray, blocks: np.ndarray, escapes: np.ndarray, start: int, stop: int) -> np.ndarray:
    """The ids at places ``start`` to ``stop``, from the blocks that hold them."""
    a, b = start // BLOCK, -(-stop // BLOCK)
    (word, escape), (word_end, escape_end) = blocks[a], blocks[b] if b < len(blocks) else (len(words), len(escapes))
    return decode_ids(words[word:word_end], escapes[escape:escape_end])[start - a * BLOCK:stop - a * BLOCK]


def _placed_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows with ``before``, the ids in all parts before theirs."""
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.max(F.col("part_start") + F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total"))
    # One row per range partition of the writer.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return files.join(F.broadcast(offsets), "part").drop("part")


def read_id_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """``start, ids``: the ids at places ``start`` to ``stop`` of the whole sequence, in runs.

    Only rows that hold some of them are decoded, and of these only the blocks needed. A
    range that ends beyond the last id gives what there is.
    """
    rows = _placed_files(spark, path).select(
        (F.col("before") + F.col("part_start")).alias("at"), "words", "blocks", "escapes",
        F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    rows = rows.filter((F.col("at") < stop) & (F.col("at") + F.col("n") > start) & F.lit(start < stop))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first, last = max(start - row["at"], 0), min(stop - row["at"], row["n"])
                ids = decode_range(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["blocks"], "<i4").reshape(-1, 2),
                                   np.frombuffer(row["escapes"], "<u4"), first, last)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["at"] + first], pa.int64()), pa.array([ids.astype(np.int32)], pa.list_(pa.int32()))],
                    ["start", "ids"])

    return rows.mapInArrow(run, "start long, ids array<int>")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and ``ids`` of every document.

    ``start`` counts the ids of all documents before it.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_ids(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["escapes"], "<u4"))
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                columns = [
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"] + row["part_start"], pa.int64()),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(np.append(starts, ends[-1:]), pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    return _placed_files(spark, path).drop("blocks").mapInArrow(run, schema)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``documents`` as token files and describe each document as read back from them."""
    path = work_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_file())
    return read_token_files(spark, path, with_ids=False)
