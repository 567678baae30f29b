"""The prefix trie of a corpus of conversations: which openings they share.

Conversations often continue one another: a chat is stored again after every answer, or
branches off an earlier one. Each distinct sequence of first turns is a node of the trie;
its members are the conversations that start with it. What a node's members share needs to
be stored, or computed, only once, which ``saved_tokens`` adds up for its subtree.

Whole conversations are collapsed first: identical ones become one sequence with a weight
and a list of their ids. Sequences that are proper prefixes of others are inner nodes; an
anti-join leaves the leaves. Only the turns of sequences then form prefixes, which are
aggregated with their weights, so a conversation that a third of the corpus repeats costs
one row per turn.

A sequence is known by the exclusive or of its turns' hashes, each taken together with the
turn's place, twice 64 bits. Turns are ordered by ``turn``, null first; those that tie by
role, then in a fixed order by content. A null role or text counts as empty. Without any
rows there are no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.session import materialize_adaptively

WORD = r"[^\x20\x09-\x0D]+"
# Conversations of one block of ids branch off the block's first; at most MOST_SHARED turns are shared.
BLOCK_IDS = 20
MOST_SHARED = 3
# Turns of one conversation that one task runs through.
TURNS_AT_ONCE = 10_000
KEY = ["k1", "k2", "depth"]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, content, words``: every turn with its place from 1.

    Rows are dealt out by ranges of their order, so a very long conversation is numbered by
    many tasks, each starting from the number of turns before its range.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    order = ["turn", "role", "content"]
    dealt = materialize_adaptively(
        conversations.select("conv_id", "turn", role.alias("role"), F.md5(F.concat(F.md5(role), text)).alias("content"),
                             F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
        .repartitionByRange("conv_id", *order).withColumn("range", F.spark_partition_id()))
    before = dealt.groupBy("conv_id", "range").agg(F.count("*").alias("n")).select("conv_id", "range", F.coalesce(
        F.sum("n").over(Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("conv_id", "range").orderBy(*order))
    return (dealt.withColumn("place", place).join(before, ["conv_id", "range"])
            .select("conv_id", (F.col("place") + F.col("before")).alias("place"), "content", "words"))


def rejoined(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations with the turns that they share with the first of their block of ids.

    Conversation ``c`` takes its first ``h`` turns from the block's first, where ``h`` is the
    checksum of ``c`` modulo 4, then goes on with its own turns after its first ``h``.
    Returns all ids (a conversation may end up without turns) and the turns.
    """
    conv = F.col("conv_id")
    shared = F.crc32(conv.cast("string").cast("binary")) % (MOST_SHARED + 1)
    heads = turns.filter(F.col("place") <= MOST_SHARED).withColumnRenamed("conv_id", "first")
    ids = turns.select("conv_id").distinct().select(
        "conv_id", (conv - F.pmod(conv, F.lit(BLOCK_IDS))).alias("first"), shared.alias("shared"))
    ids = materialize_adaptively(ids.join(heads.groupBy("first").agg(F.max("place").alias("n")), "first", "left").withColumn(
        "taken", F.least("shared", F.coalesce("n", F.lit(0)))))
    taken = ids.join(heads, "first").filter(F.col("place") <= F.col("taken"))
    own = turns.join(ids, "conv_id").filter(F.col("place") > F.col("shared")).withColumn(
        "place", F.col("place") - F.col("shared") + F.col("taken"))
    columns = ["conv_id", "place", "content", "words"]
    return ids.select("conv_id"), taken.select(*columns).unionByName(own.select(*columns))


def _end_lists(convs: DataFrame) -> DataFrame:
    """``k1, k2, depth, ends_sha256``: the hash of the ids of each sequence, read as a stream."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for *found, conv in zip(*(column.to_pylist() for column in batch.columns)):
                if found != key:
                    if key:
                        done.append([*key, digest.hexdigest()])
                    key, digest = found, hashlib.sha256(str(conv).encode())
                else:
                    digest.update(f",{conv}".encode())
            yield _rows(done)
        if key:
            yield _rows([[*key, digest.hexdigest()]])

    def _rows(rows: list[list]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                          [*KEY, "ends_sha256"])

    return (convs.select(*KEY, "conv_id").repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
            .mapInArrow(run, "k1 long, k2 long, depth long, ends_sha256 string"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Turns with the key of the prefix that they end, that of the one before, and its words."""
    running = {"k1": F.bit_xor("h1"), "k2": F.bit_xor("h2"), "through": F.sum("words")}
    none = F.lit(0).cast("long")
    part = turns.withColumn("part", F.floor(F.col("place") / TURNS_AT_ONCE))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = part.groupBy("conv_id", "part").agg(*[f.alias(n) for n, f in running.items()]).select(
        "conv_id", "part", *[F.coalesce(f(n).over(earlier), none).alias(f"{n}_before")
                             for n, f in (("k1", F.bit_xor), ("k2", F.bit_xor), ("through", F.sum))])
    inside = Window.partitionBy("conv_id", "part").orderBy("place")
    rows = part.select("*", *[f.over(inside).alias(n) for n, f in running.items()]).join(before, ["conv_id", "part"])
    keys = {k: F.col(k).bitwiseXOR(F.col(f"{k}_before")) for k in ("k1", "k2")}
    return rows.select(
        "conv_id", F.col("place").alias("depth"), "words", *[v.alias(k) for k, v in keys.items()],
        keys["k1"].bitwiseXOR(F.col("h1")).alias("p1"), keys["k2"].bitwiseXOR(F.col("h2")).alias("p2"),
        (F.col("through") + F.col("through_before") - F.col("words")).alias("words_before"))


def prefix_trie(ids: DataFrame, turns: DataFrame) -> DataFrame:
    """One row per node of the trie of conversations (``conv_id``; ``conv_id, place, content, words``)."""
    turns = materialize_adaptively(turns.select(
        "conv_id", F.col("place").cast("long").alias("place"), "words",
        F.xxhash64("place", "content").alias("h1"), F.xxhash64("content", "place").alias("h2")))
    none = F.lit(0).cast("long")
    whole = turns.groupBy("conv_id").agg(F.bit_xor("h1").alias("k1"), F.bit_xor("h2").alias("k2"),
                                         F.count("*").alias("depth"), F.sum("words").alias("total"))
    whole = materialize_adaptively(ids.join(whole, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, none).alias(c) for c in (*KEY, "total")]))
    sequences = materialize_adaptively(whole.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.first("total").alias("total")))

    root = sequences.select("conv_id", *[none.alias(c) for c in ("depth", "words", "k1", "k2", "p1", "p2", "words_before")])
    prefixes = materialize_adaptively(_prefixes(turns.join(sequences.select("conv_id"), "conv_id")).unionByName(root))
    inner = prefixes.filter("depth > 0").select(F.col("p1").alias("k1"), F.col("p2").alias("k2"),
                                                (F.col("depth") - 1).alias("depth"))
    leaves = sequences.join(inner.distinct(), KEY, "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    # A node belongs to the least of its members, and so does all that follows it there.
    left = F.col("total") - F.col("words_before")
    nodes = materialize_adaptively(prefixes.join(sequences.select("conv_id", "weight", "total"), "conv_id").groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum(F.col("weight") * left).alias("all_words"),
        F.min_by(left, "conv_id").alias("own_words"), *[F.first(c).alias(c) for c in ("words", "p1", "p2")]))
    owned = nodes.groupBy("conv_id").agg(F.sum("words").alias("owned"))
    sums = (prefixes.select("conv_id", *KEY)
            .join(sequences.select("conv_id").join(owned, "conv_id", "left").join(leaves, "conv_id", "left"), "conv_id")
            .na.fill(0).groupBy(*KEY).agg(F.sum("leaf").alias("n_leaves"), F.sum("owned").alias("owned"),
                                          F.min_by("owned", "conv_id").alias("first_owned")))
    children = nodes.filter("depth > 0").groupBy(
        F.col("p1").alias("k1"), F.col("p2").alias("k2"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))

    # Very many nodes may follow the root; its id is one number.
    top = nodes.filter("depth = 0").select("conv_id").first()
    parents = nodes.filter("depth > 0").select(
        F.col("k1").alias("p1"), F.col("k2").alias("p2"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent"))
    parent = F.when(F.col("depth") == 1, F.lit(top.conv_id if top else None).cast("long")).otherwise(F.col("parent"))
    under_root = nodes.filter("depth < 2").withColumn("parent", F.lit(None).cast("long"))
    nodes = nodes.filter("depth > 1").join(parents, ["p1", "p2", "depth"]).unionByName(under_root)
    distinct_words = F.col("owned") - F.col("first_owned") + F.col("own_words")
    return (nodes.join(sums, KEY).join(children, KEY, "left").join(_end_lists(whole), KEY, "left").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", F.coalesce("n_children", none).alias("n_children"),
        "n_leaves", (F.col("all_words") - distinct_words).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of ``conversations``, each rejoined with the first of its block of ids."""
    return prefix_trie(*rejoined(materialize_adaptively(ordered_turns(spark.read.parquet(f"{data_dir}/conversations.parquet")))))
