"""Text that occurs more than once in a corpus, byte for byte, found by sorting suffixes.

Every byte goes that belongs to a string of ``LENGTH`` bytes which also starts anywhere
else, in the same document or another. Sorting a suffix for every byte would move each text
many times over, so a few suffixes stand for all strings: a string is looked up at its
anchor, the place of the least hash among its leads (runs of 73 bytes). Equal strings have
equal anchors. One anchor serves about 64 strings that start one after another, its block.

A suffix is compared by tokens: a hash of the bytes that all strings of its block share, then
one of all bytes that they cover. Sampled splitters deal suffixes out by these tokens, each
bucket is sorted by multikey quicksort, and the suffixes at its two ends are compared with
those of the next buckets, so equal suffixes may fill many buckets. Neighbours that agree in
both tokens repeat each other. Where only the first agrees, the block is cut into smaller
ones, down to single strings, which are sorted in the same way.

A null text is empty. Rows that share a ``doc_id`` are documents of their own, and so are
rows without one; further columns are left out.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.batches import small_batches
from linkrank.llm.shingles import mix
from linkrank.operators.skew import broadcast_if_small
from linkrank.session import materialize_adaptively, shuffle_partitions

LENGTH = 200
# Strings of one block, at first and when a block is cut; powers of two, the last one 1.
WIDTHS = (128, 16, 1)
# Bytes hashed at once, and bytes of text whose suffixes one bucket holds.
BYTES_AT_ONCE = 250_000
BUCKET_BYTES = 64_000_000
# Suffixes per bucket that are sampled to find its bounds.
SAMPLED = 50
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_BYTES = np.random.default_rng(11).integers(0, 2**64, (2, 256), dtype=np.uint64)
# A block in 61 bits: a check of its text, its first string, the way from there to the anchor, its strings less one.
_TEXT_BIT, _START_BIT, _ANCHOR_BIT, _LOW = 45, 14, 7, 127
SUFFIX_COLUMNS = ["bucket", "doc", "block", "parent", "a", "b"]
SUFFIXES = "bucket int, doc long, block long, parent long, a long, b long"


@functools.lru_cache(maxsize=4)
def _powers(which: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base and of its inverse."""
    out = []
    for base in (_BASES[which], pow(_BASES[which], -1, 2**64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers))
    return out[0], out[1]


class _Hashed:
    """Two hashes of any run of bytes in a buffer."""

    def __init__(self, data: bytes) -> None:
        raw = np.frombuffer(data, np.uint8)
        size = 1 << max(18, len(raw).bit_length())
        self._inverse = [_powers(k, size)[1] for k in (0, 1)]
        self._sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[k][raw] * _powers(k, size)[0][:len(raw)])])
                      for k in (0, 1)]

    def of(self, which: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[which][end] - self._sums[which][start]) * self._inverse[which][start])

    def leads(self, size: int) -> np.ndarray:
        sums = self._sums[0]
        return mix((sums[size:] - sums[:-size]) * self._inverse[0][:len(sums) - size])


def _anchors(leads: np.ndarray, width: int) -> np.ndarray:
    """The place of the least of ``width`` leads from every place on, the first of equal ones."""
    at, reach = np.arange(len(leads)), 1
    while reach < width:
        later = leads[reach:] < leads[:-reach]
        at = np.where(later, at[reach:], at[:-reach])
        leads = np.minimum(leads[reach:], leads[:-reach])
        reach *= 2
    return at


def _cut(hashed: _Hashed, first: np.ndarray, anchor: np.ndarray, n: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Blocks cut by their strings' ways to the anchor, ``width`` ways each: the number of the block,
    the first string, its way to the anchor, the number of strings, and both tokens."""
    most, least = anchor - first, anchor - first - n + 1
    counts = most // width - least // width + 1
    of = np.repeat(np.arange(len(first)), counts)
    step = most[of] // width - (np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts))
    high, low = np.minimum(most[of], step * width + width - 1), np.maximum(least[of], step * width)
    start, core = anchor[of] - high, anchor[of] - step * width
    end = anchor[of] - low + LENGTH
    return (of, start, high, high - low + 1, hashed.of(0, core, core + LENGTH - width + 1).view(np.int64),
            hashed.of(1, start, end).view(np.int64))


def _spread(doc: np.ndarray, block: np.ndarray) -> np.ndarray:
    """An order among suffixes with equal tokens, so that buckets can divide them."""
    return mix((doc * 31 + block).view(np.uint64)).view(np.int64)


def _places(*keys: np.ndarray) -> np.ndarray:
    out = np.empty(len(keys[0]), [(str(k), np.int64) for k in range(len(keys))])
    for k, key in enumerate(keys):
        out[str(k)] = key
    return out


def _dealt(doc: np.ndarray, block: np.ndarray, parent: np.ndarray, a: np.ndarray, b: np.ndarray,
           splitters: np.ndarray | None) -> pa.RecordBatch:
    """Suffixes with their bucket: the number of splitters up to each."""
    bucket = np.zeros(len(a), np.int32)
    if splitters is not None and len(splitters):
        low, high = (np.searchsorted(splitters["0"], a, side) for side in ("left", "right"))
        tied = np.flatnonzero(low < high)
        low[tied] = np.searchsorted(splitters, _places(a[tied], b[tied], _spread(doc[tied], block[tied])), "right")
        bucket = low.astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(bucket), *map(pa.array, (doc, block, parent, a, b))], SUFFIX_COLUMNS)


def _suffixes(docs: DataFrame, splitters: np.ndarray | None) -> DataFrame:
    """``bucket, doc, block, parent, a, b``: the suffixes at all anchors with their two tokens."""
    width = WIDTHS[0]

    def blocks(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Blocks of a buffer of texts, with the number of their text."""
        hashed = _Hashed(data)
        at = _anchors(hashed.leads(LENGTH - width + 1), width)
        text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:len(at)]
        whole = np.arange(len(at)) + LENGTH <= ends[text]
        new = np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])])
        first = np.flatnonzero(new)
        n = np.diff(first, append=len(at))
        keep = whole[first]
        first, n = first[keep], n[keep]
        _, start, way, n, a, b = _cut(hashed, first, at[first], n, width)
        return text[start], start, way, n, a, b

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, checks = (batch.column(c).to_numpy() for c in ("doc", "check"))
            held: list[tuple[int, int, bytes]] = []
            size = 0
            for i, text in enumerate([*batch.column("text"), None]):
                data = text.as_py() if text is not None else b""
                # A long text is hashed in parts that overlap by less than a string.
                for at in range(0, max(1, len(data) - LENGTH + 1), BYTES_AT_ONCE):
                    part = data[at:at + BYTES_AT_ONCE + LENGTH - 1]
                    if held and (text is None or size + len(part) > BYTES_AT_ONCE):
                        ends = np.cumsum([len(p) for _, _, p in held])
                        buffer = b"".join(p for _, _, p in held)
                        if len(buffer) >= LENGTH:
                            of, start, way, n, a, b = blocks(buffer, ends)
                            row, shift = (np.array([h[k] for h in held])[of] for k in (0, 1))
                            start = start - (ends - np.diff(ends, prepend=0))[of] + shift
                            block = (checks[row] << _TEXT_BIT) | (start << _START_BIT) | (way << _ANCHOR_BIT) | (n - 1)
                            yield _dealt(docs[row], block, np.zeros(len(block), np.int64), a, b, splitters)
                        held, size = [], 0
                    if len(part) >= LENGTH:
                        held.append((i, at, part))
                        size += len(part)

    return docs.select("doc", "check", "text").mapInArrow(run, SUFFIXES)


def multikey_order(tokens: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of suffixes, and how many leading tokens each shares with the next.

    Multikey quicksort: all suffixes are ordered by one token, then those that tie by the next.
    """
    order = np.argsort(tokens[0])
    same = np.ones(max(0, len(order) - 1), bool)
    shared = np.zeros(len(same), np.int64)
    for k, token in enumerate(tokens):
        if k:
            tied = np.flatnonzero(np.append(same, False) | np.concatenate([[False], same])[:len(order)])
            group = np.concatenate([[0], np.cumsum(~same)])[tied]
            order[tied] = order[tied][np.lexsort((token[order[tied]], group))]
        same = same & (token[order][1:] == token[order][:-1])
        shared += same
    return order, shared


def _compared(suffixes: Callable[[DataFrame, np.ndarray | None], DataFrame], texts: DataFrame, buckets: int, size: int) -> DataFrame:
    """``doc, block, parent, before, after``: how many tokens the suffixes of texts share with their
    neighbours in sorted order; those that share none are left out. ``size``: bytes of all texts."""
    columns = SUFFIX_COLUMNS[1:]
    share = min(1.0, SAMPLED * buckets * WIDTHS[0] / 2 / max(1, size))
    sample = suffixes(texts.sample(share, seed=3), None).select("a", "b", "doc", "block").toArrow()
    a, b, doc, block = (sample.column(c).to_numpy() for c in ("a", "b", "doc", "block"))
    sample = np.sort(_places(a, b, _spread(doc, block)))
    splitters = sample[np.arange(1, buckets) * len(sample) // buckets] if len(sample) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([b for b in batches if len(b)] or [pa.RecordBatch.from_pylist([], schema)])
        if not len(table):
            return
        order, shared = multikey_order([table.column(c).to_numpy() for c in ("a", "b")])
        before, after = np.concatenate([[0], shared]), np.append(shared, 0)
        end = np.zeros(len(order), bool)
        end[[0, -1]] = True
        kept = np.flatnonzero(end | (before > 0) | (after > 0))
        found = table.take(pa.array(order[kept])).combine_chunks().to_batches()[0]
        yield pa.RecordBatch.from_arrays([*found.columns, *(pa.array(x[kept]) for x in (before, after, end))],
                                         [*columns, "before", "after", "end"])

    schema = pa.schema([(c, pa.int64()) for c in columns])
    found = materialize_adaptively(
        suffixes(texts, splitters).repartitionById(buckets, "bucket").select(*columns)
        .mapInArrow(run, "doc long, block long, parent long, a long, b long, before long, after long, end boolean"))
    # Two rows per bucket.
    order = Window.orderBy("a", "b")

    def shared(step: int) -> F.Column:
        a, b = (F.lag(c, step).over(order) == F.col(c) for c in ("a", "b"))
        return F.when(a & b, 2).when(a, 1).otherwise(0)

    ends = found.filter("end").select("*", shared(1).alias("s"), shared(-1).alias("t")).withColumn(
        "before", F.greatest("before", "s")).withColumn("after", F.greatest("after", "t"))
    columns = ["doc", "block", "parent", "before", "after"]
    return found.filter("not end").select(*columns).unionByName(ends.select(*columns).filter("before > 0 or after > 0"))


def _texts_of(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """``doc, parent, text``: the bytes that each of the blocks covers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[bytes] = []
            lists = batch.column("blocks")
            blocks = lists.flatten().to_numpy()
            starts = (blocks >> _START_BIT) & ((1 << (_TEXT_BIT - _START_BIT)) - 1)
            spans = zip(starts.tolist(), (starts + (blocks & _LOW) + LENGTH).tolist())
            counts = pc.list_value_length(lists).to_numpy()
            for text, n in zip(batch.column("text"), counts.tolist()):
                text = text.as_py()
                rows += [text[a:b] for a, b in itertools.islice(spans, n)]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("doc").to_numpy(), counts)), pa.array(blocks),
                                              pa.array(rows, pa.binary())], ["doc", "parent", "text"])

    lists = materialize_adaptively(blocks.groupBy("doc", F.shiftright("block", _TEXT_BIT).alias("check")).agg(
        F.collect_list("block").alias("blocks")))
    some = docs.join(broadcast_if_small(lists.select("doc", "check")), ["doc", "check"], "left_semi")
    return some.join(lists, ["doc", "check"]).select("doc", "text", "blocks").mapInArrow(
        run, "doc long, parent long, text binary")


def _smaller(texts: DataFrame, splitters: np.ndarray | None, width: int) -> DataFrame:
    """The suffixes of ``blocks``, cut to ``width`` strings, from the text of their parent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BYTES_AT_ONCE // 300):
                some = batch.slice(at, BYTES_AT_ONCE // 300)
                sizes = pc.binary_length(some.column("text")).to_numpy()
                hashed = _Hashed(b"".join(some.column("text").to_pylist()))
                lists = some.column("blocks")
                row = np.repeat(np.arange(len(some)), pc.list_value_length(lists).to_numpy())
                blocks, parent, doc = lists.flatten().to_numpy(), some.column("parent").to_numpy()[row], some.column("doc").to_numpy()[row]
                mask = (1 << (_TEXT_BIT - _START_BIT)) - 1
                # From places in the document to places in the buffer.
                shift = (np.cumsum(sizes) - sizes)[row] - ((parent >> _START_BIT) & mask)
                first = ((blocks >> _START_BIT) & mask) + shift
                of, start, way, n, a, b = _cut(hashed, first, first + ((blocks >> _ANCHOR_BIT) & _LOW), (blocks & _LOW) + 1, width)
                block = (blocks[of] >> _TEXT_BIT << _TEXT_BIT) | ((start - shift[of]) << _START_BIT) | (way << _ANCHOR_BIT) | (n - 1)
                yield _dealt(doc[of], block, parent[of], a, b, splitters)

    return texts.select("doc", "parent", "text", "blocks").mapInArrow(run, SUFFIXES)


def repeated_blocks(docs: DataFrame) -> DataFrame:
    """``doc, block`` of all strings that occur again (``doc, check, text`` in)."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(shuffle_partitions(docs.sparkSession), -(-size // BUCKET_BYTES))
    found = materialize_adaptively(_compared(_suffixes, docs, buckets, size))
    repeated = [found.filter("before = 2 or after = 2")]
    open_blocks = found.filter("before = 1 or after = 1")
    texts = materialize_adaptively(_texts_of(docs, open_blocks))
    parts = texts.withColumn("blocks", F.array("parent"))
    for width in WIDTHS[1:]:
        found = materialize_adaptively(_compared(functools.partial(_smaller, width=width), parts, buckets, size))
        repeated.append(found.filter("before = 2 or after = 2"))
        lists = found.filter("before = 1 or after = 1").groupBy("doc", "parent").agg(F.collect_list("block").alias("blocks"))
        parts = texts.join(lists, ["doc", "parent"])
    return functools.reduce(DataFrame.unionByName, [r.select("doc", "block") for r in repeated])


def _kept(docs: DataFrame) -> DataFrame:
    """What is left of texts without the strings of their ``blocks``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, blocks in zip(batch.column("text"), batch.column("blocks")):
                text, blocks = text.as_py(), np.sort(blocks.values.to_numpy())
                starts = (blocks >> _START_BIT) & ((1 << (_TEXT_BIT - _START_BIT)) - 1)
                ends = np.maximum.accumulate(starts + (blocks & _LOW) + LENGTH)
                new = np.concatenate([[True], starts[1:] > ends[:-1]])
                starts, ends = starts[new], ends[np.append(np.flatnonzero(new)[1:], len(new)) - 1]
                kept = b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)]))
                rows.append((len(text), len(text) - len(kept), len(starts), hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([r[k] for r in rows], t) for k, t in enumerate(
                    (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return docs.select("doc_id", "text", "blocks").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every document.

    ``kept`` holds the bytes that stay; cut inside a character, they need not be valid UTF-8.
    """
    text = F.coalesce("text", F.lit(""))
    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("doc_id", F.xxhash64(text)).alias("doc"),
                       F.pmod(F.xxhash64(text), F.lit(1 << 16)).alias("check"), text.cast("binary").alias("text"))
    lists = materialize_adaptively(repeated_blocks(docs).groupBy("doc", F.shiftright("block", _TEXT_BIT).alias("check")).agg(
        F.collect_list("block").alias("blocks")))
    keys = broadcast_if_small(lists.select("doc", "check"))
    none = F.lit(0).cast("long")
    clean = docs.join(keys, ["doc", "check"], "left_anti").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"), F.col("text").alias("kept"))
    return clean.unionByName(_kept(docs.join(keys, ["doc", "check"], "left_semi").join(lists, ["doc", "check"])))


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each of ``documents`` without the text that occurs again anywhere."""
    return without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept")
