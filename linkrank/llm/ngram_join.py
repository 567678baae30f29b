"""Exact Jaccard self-join of documents on word n-grams, in metric space.

Two documents link when their shingle sets have a Jaccard similarity of at least a
threshold; the result names each document's component. Three steps find it:

* Pivots create Voronoi regions: documents that share minima of their hashed shingles
  meet, the smallest of them is their pivot, and each document goes to the pivot with
  which it agrees most. One comparison per document joins most near copies.
* Regions then bring together all documents that could still link. A region is a shingle,
  and a document enters those of its first shingles, in an order that puts frequent ones
  last: as many as a linked document can lack, plus one. Regions that lie in one
  component, or hold the same documents as another, are left out.
* Inside a region the numbers of shingles within fixed ranges of hashes are distances to
  common pivots. By the triangle inequality two linked documents differ little in them,
  so a window over sizes and these distances leaves few pairs. Each document is first
  compared with its nearest one; what these links don't join is compared in full.

Pairs are compared by their whole sets, so the windows cost no links. Equal sets are
joined once. A null or empty text has no shingles and links with nothing; rows that share
a ``doc_id`` count as one document.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.batches import small_batches
from linkrank.llm.components import connected_components
from linkrank.llm.grouped import whole_groups
from linkrank.llm.shingles import mix, shingles, word_hashes
from linkrank.operators.skew import broadcast_if_small
from linkrank.session import checkpoint_dir

WIDTH = 4
PERCENT = 85
# Hash functions whose minima choose a document's pivot; half of them must agree.
MINIMA = 8
# Ranges of hashes whose numbers of shingles are compared, a power of two.
RANGES = 128
# Documents of a region, or members of a pivot, that one task takes at once.
BLOCK = 2_000
# Shingles are counted in this many slots, a power of two, to find frequent ones. They only
# set the order of shingles, on which speed depends but no result.
SLOTS = 1 << 20
FREQUENT = 50
# Shingles for each of the finer ranges that two sets are compared by before they are moved.
PER_FINE_RANGE = 8


def _saved(df: DataFrame) -> DataFrame:
    """Cut the lineage in the shared checkpoint folder; joins before it may split skewed keys."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for words in word_hashes(texts):
        yield np.unique(shingles(words, width))


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate([*values, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _packed(items: np.ndarray) -> bytes:
    """The upper 48 bits of sorted hashes; enough to compare two sets, and smaller to move."""
    return np.ascontiguousarray((items >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.reshape(-1).view(np.uint64)


def _slots(items: np.ndarray) -> np.ndarray:
    return (items >> np.uint64(65 - SLOTS.bit_length())).astype(np.int64)


def _first(items: np.ndarray, frequent: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` of sorted shingles, those in frequent slots last."""
    last = frequent[_slots(items)]
    return np.concatenate([items[~last][:n], items[last]])[:n]


def frequent_slots(docs: DataFrame, width: int) -> np.ndarray:
    """Whether each slot holds a shingle that many documents share.

    All shingles of all documents are counted, by their slots. A slot is frequent if it holds
    clearly more than chance gives it. What is added up and sent to workers has a fixed size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            total += np.bincount(np.concatenate([np.empty(0, np.int64), *map(_slots, _sets(batch.column("text"), width))]), minlength=SLOTS)
        parts = [zstandard.compress(part.tobytes(), 1) for part in np.split(total, 32)]
        yield pa.RecordBatch.from_arrays([pa.array(range(32), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                totals[part] = totals.get(part, 0) + np.frombuffer(zstandard.decompress(counts.as_py()), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([zstandard.compress(t.tobytes(), 1) for t in totals.values()], pa.binary())],
                                         ["part", "counts"])

    schema = "part int, counts binary"
    rows = docs.select("text").mapInArrow(run, schema).repartition(32, "part").mapInArrow(add, schema).collect()
    counts = np.zeros((32, SLOTS // 32), np.int64)
    for row in rows:
        counts[row["part"]] = np.frombuffer(zstandard.decompress(row["counts"]), np.int64)
    chance = np.median(counts)
    return counts.reshape(-1) > chance + 6 * np.sqrt(chance) + FREQUENT


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, n, low, high, minima, ranges, keys``: set size, two digests of the set, its
    least hashes, its numbers of shingles by range, and its regions."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_slots(docs, width))
    factors = np.random.default_rng(5).integers(0, 2**63, (MINIMA, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shift = np.uint64(64 - RANGES.bit_length() + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch.column("text"), width))
            sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for f in (np.asarray, mix)]
            ranges = [np.minimum(np.bincount((s >> shift).astype(np.int64), minlength=RANGES), 255) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums),
                _lists([(s * factors).min(axis=1) if len(s) else s for s in sets]),
                pa.array([r.astype(np.uint8).tobytes() for r in ranges], pa.binary()),
                _lists([_first(s, frequent.value, len(s) * (100 - percent) // 100 + 1) for s in sets]),
            ], ["doc_id", "n", "low", "high", "minima", "ranges", "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n long, low long, high long, minima array<long>, ranges binary, keys array<long>")


def _sizes_fit(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _nearest_pivots(sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: each document and the pivot that shares most of its minima."""
    minima = sets.select("doc", "n", F.posexplode("minima").alias("table", "least"))
    pivots = minima.groupBy("table", "least").agg(
        F.min(F.struct("doc", "n")).alias("pivot"), F.count("*").alias("size")).filter("size > 1").select(
        "table", "least", F.col("pivot.doc").alias("pivot"), F.col("pivot.n").alias("pivot_n"))
    met = minima.join(pivots, ["table", "least"]).filter((F.col("doc") != F.col("pivot")) & _sizes_fit("n", "pivot_n", percent))
    shared = met.groupBy("doc", "pivot").agg(F.count("*").alias("shared")).filter(F.col("shared") >= MINIMA // 2)
    return shared.groupBy(F.col("doc").alias("a")).agg(F.max_by("pivot", F.struct("shared", "pivot")).alias("b"))


def _fine(items: np.ndarray) -> bytes:
    """How many of a set's hashes lie in each of a power of two of ranges, up to 255."""
    bits = max(1, (len(items) // PER_FINE_RANGE).bit_length())
    counts = np.bincount((items >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _may_link(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets can still link, by their numbers of hashes in ranges."""
    size = min(len(x), len(y))
    x, y = (v.astype(np.int64).reshape(size, -1).sum(axis=1) for v in (x, y))
    return bool((100 + percent) * np.abs(x - y).sum() <= (100 - percent) * (x.sum() + y.sum()))


def _link(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    common = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x)
    return 100 * common >= percent * (len(x) + len(y) - common)


def _linked(docs: DataFrame, pairs: DataFrame, width: int, percent: int, fine: bool = False) -> DataFrame:
    """Those of the pairs ``a, b`` that link, by their whole sets; with ``fine`` those that can, by ranges."""
    pack, unpack, fits = (_fine, functools.partial(np.frombuffer, dtype=np.uint8), _may_link) if fine else (_packed, _unpacked, _link)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(pack, _sets(batch.column("text"), width)), pa.binary())],
                ["doc_id", "items"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, pivots = None, []
        for batch in batches:
            found: list[tuple[int, int]] = []
            items = batch.column("items")
            for i, (b, part, member, doc) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("b", "part", "member", "doc_id")))):
                x = unpack(items[i].as_py())
                if (b, part) != place:
                    place, pivots = (b, part), []
                if not member:
                    pivots.append(x)
                    continue
                if any(fits(x, y, percent) for y in pivots):
                    found.append((doc, b))
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    # The members of a pivot with very many are dealt to several tasks, each with its own copy of the pivot.
    parts = _saved(pairs.groupBy("b").agg(F.ceil(F.count("*") / BLOCK).alias("parts")))
    places = _saved(pairs.join(broadcast_if_small(parts), "b").select(
        F.col("a").alias("doc_id"), "b", F.pmod(F.xxhash64("a"), "parts").alias("part"), F.lit(True).alias("member"),
    ).unionByName(parts.select(
        F.col("b").alias("doc_id"), "b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        F.lit(False).alias("member"))))
    needed = broadcast_if_small(places.select("doc_id").distinct())
    sets = docs.select("doc_id", "text").join(needed, "doc_id", "left_semi").mapInArrow(hashed, "doc_id long, items binary")
    return (sets.join(broadcast_if_small(places), "doc_id").repartition("b", "part")
            .sortWithinPartitions("b", "part", "member").mapInArrow(compare, "a long, b long"))


def _contested(sets: DataFrame, parts: DataFrame) -> DataFrame:
    """``key, size, doc, n, ranges`` of regions where components meet, each set of documents once."""
    rows = (sets.join(broadcast_if_small(parts), "doc", "left")
            .select(F.explode("keys").alias("key"), "doc", F.coalesce("component", "doc").alias("component")))
    regions = rows.groupBy("key").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc")).alias("docs"),
        F.min("component").alias("least"), F.max("component").alias("most")).filter("least <> most")
    once = _saved(regions.groupBy("size", "docs").agg(F.min("key").alias("key")).select("key", "size"))
    return (sets.select(F.explode("keys").alias("key"), "doc").join(broadcast_if_small(once), "key")
            .join(sets.select("doc", "n", "ranges"), "doc"))


def _in_windows(rows: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """``a, b``: pairs of a region and different components that could link; with ``nearest``
    one for each document."""
    def compare(rows: pa.Table) -> pa.RecordBatch:
        group, block, n, part, doc = (rows.column(c).to_numpy() for c in ("group", "block", "n", "component", "doc"))
        within = rows.column("within").to_numpy()
        ranges = np.frombuffer(b"".join(rows.column("ranges").to_pylist()), np.uint8).reshape(-1, RANGES).astype(np.int16)
        best, partner = np.full(len(n), np.iinfo(np.int64).max), np.zeros(len(n), np.int64)
        found = []
        i, step = np.arange(len(n)), 0
        # Compare every row with the next one, then with the one after it, as far as windows reach.
        while len(i):
            step += 1
            i = i[i + step < len(n)]
            i = i[(group[i] == group[i + step]) & (percent * n[i + step] <= 100 * n[i])]
            a = i[(part[i] != part[i + step]) & (within[i] | (block[i] != block[i + step]))]
            b = a + step
            apart = np.abs(ranges[a] - ranges[b]).sum(axis=1, dtype=np.int64)
            fits = (100 + percent) * apart <= (100 - percent) * (n[a] + n[b])
            a, b, apart = a[fits], b[fits], apart[fits]
            if nearest:
                for one, other in ((a, b), (b, a)):
                    closer = apart < best[one]
                    best[one[closer]], partner[one[closer]] = apart[closer], doc[other[closer]]
            else:
                found.append((doc[a], doc[b], apart))
        if nearest:
            has = best < np.iinfo(np.int64).max
            found = [(doc[has], partner[has], best[has])]
        columns = [np.concatenate([np.empty(0, np.int64), *(f[k] for f in found)]) for k in range(3)]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["a", "b", "apart"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(compare, whole_groups(batches))

    # Large regions are dealt out as pairs of blocks.
    blocks = F.ceil(F.col("size") / BLOCK)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    pairs = (dealt.select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("group"),
                          "block", (F.col("block") == F.col("other")).alias("within"), "n", "component", "doc", "ranges")
             .repartition("group").sortWithinPartitions("group", "n").mapInArrow(run, "a long, b long, apart long"))
    if nearest:
        pairs = pairs.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def similar_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document with an id."""
    small_batches(docs.sparkSession)
    docs = docs.filter(F.col("doc_id").isNotNull())
    signed = _saved(_signatures(docs, width, percent))
    same = ["n", "low", "high"]
    # Every set once, under the smallest id.
    sets = _saved(signed.filter("n > 0").groupBy(*same).agg(
        F.min("doc_id").alias("doc"), *[F.first(c).alias(c) for c in ("minima", "ranges", "keys")]))

    def components(links: DataFrame) -> DataFrame:
        return _saved(connected_components(links).withColumnRenamed("id", "doc"))

    links = _saved(_linked(docs, _saved(_nearest_pivots(sets, percent)), width, percent))
    parts = components(links)
    rows = _saved(_contested(sets, parts))
    for nearest in (True, False):
        pairs = _saved(_in_windows(rows.join(broadcast_if_small(parts), "doc", "left").withColumn(
            "component", F.coalesce("component", "doc")), percent, nearest))
        if not pairs.isEmpty():
            # Long documents look alike in few ranges; finer ones spare moving most of their sets.
            pairs = _saved(_linked(docs, pairs, width, percent, fine=True))
            links = links.unionByName(_saved(_linked(docs, pairs, width, percent)))
            parts = components(links)
    return (signed.select("doc_id", *same).join(sets.select(*same, "doc"), same, "left").join(parts, "doc", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies in ``documents``: four-word shingles, similarity of 0.85 or more."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest id, with its own columns.

    Rows that share an id are one document, of which the row with the least text stays.
    Documents without an id are told apart by a hash of their text and come after all others.
    """
    key = "key"
    while key in docs.columns:
        key += "_"
    last = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 2).bitwiseOR(F.lit(1 << 62))
    rows = docs.withColumn(key, F.coalesce("doc_id", last))
    repeated = _saved(rows.groupBy(key).count().filter("count > 1").select(key))
    if not repeated.isEmpty():
        repeated = broadcast_if_small(repeated)
        one = rows.join(repeated, key, "left_semi").groupBy(key).agg(F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row"))
        rows = rows.join(repeated, key, "left_anti").select(key, *docs.columns).unionByName(one.select(key, "row.*"))
    groups = similar_groups(rows.select(F.col(key).alias("doc_id"), "text"), width, percent)
    dropped = _saved(groups.filter("component_id <> doc_id").select(F.col("doc_id").alias(key)))
    return rows.join(broadcast_if_small(dropped), key, "left_anti").select(*docs.columns)
