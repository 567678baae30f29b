"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines.

The signs of a vector's products with random planes form its hash in each of several
tables; similar vectors agree in most signs. Vectors with the same label that share a
hash in any table are candidates, and their exact cosine in double precision decides.
With ``TABLES`` tables of ``PLANES`` planes a pair at cosine 0.98 is missed with a
probability below 1e-7.

Equal directions are compared once, however often they occur. A task compares the vectors
of a hash with one matrix product and returns a count and a component for each, never
pairs; a pair counts in the first table where it meets. A hash with very many vectors is
dealt to several tasks as pairs of blocks. Exact counts of links make the work of a large
group follow the square of its different vectors. Vectors that are null, zero, or hold null or non-finite components link
with nothing, as do those without a label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components
from linkrank.llm.grouped import whole_groups
from linkrank.operators.skew import broadcast_if_small
from linkrank.session import checkpoint_dir

COSINE = 0.98
TABLES = 40
PLANES = 16
# Vectors of a hash that one task compares with as many others.
BLOCK = 1_000


def _saved(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _hashed(vectors: DataFrame, tables: int, planes: int) -> DataFrame:
    """``id, label, copies, vector, hashes``: one hash per table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(planes, dtype=np.int64)
        for batch in batches:
            hashes = []
            for vector in batch.column("vector"):
                x = vector.values.to_numpy()
                if len(x) not in drawn:
                    drawn[len(x)] = np.random.default_rng(len(x)).standard_normal((tables * planes, len(x)))
                signs = (drawn[len(x)] @ x > 0).reshape(tables, planes)
                hashes.append(signs @ weights + (np.arange(tables) << planes))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("id", "label", "copies", "vector")], pa.array(hashes, pa.list_(pa.int64()))],
                ["id", "label", "copies", "vector", "hashes"])

    return vectors.select("id", "label", "copies", "vector").mapInArrow(
        run, f"id long, label {dict(vectors.dtypes)['label']}, copies long, vector array<double>, hashes array<long>")


def _links(hashed: DataFrame, cosine: float) -> DataFrame:
    """``id, linked, least``: for each vector and hash the vectors linked by it, copies counted,
    and the smallest id that these links reach among the vectors of the hash."""
    def compare(rows: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        group, block, within, ids, copies, table = (
            rows.column(c).to_numpy() for c in ("group", "block", "within", "id", "copies", "table"))
        hashes = rows.column("hashes").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        ends = [*(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
        vectors = rows.column("vector").combine_chunks()
        for a, b in zip([0, *ends], ends):
            x = vectors[a:b].flatten().to_numpy().reshape(b - a, -1)
            linked = x @ x.T >= cosine
            np.fill_diagonal(linked, False)
            if not within[a]:
                linked &= block[a:b, None] != block[None, a:b]
            for earlier in range(table[a]):
                if not linked.any():
                    break
                met = hashes[a:b, earlier]
                linked &= met[:, None] != met[None]
            some = np.flatnonzero(linked.any(axis=1))
            if len(some):
                linked, own = linked[np.ix_(some, some)], ids[a:b][some]
                least = own
                while True:
                    lower = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(axis=1))
                    if (lower == least).all():
                        break
                    least = lower
                yield own, linked @ copies[a:b][some], least

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            found = list(compare(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.empty(0, np.int64), *(f[k] for f in found)])) for k in range(3)],
                ["id", "linked", "least"])

    key = ["label", "length", "table", "hash"]
    keys = hashed.select("id", "label", F.size("vector").alias("length"), F.posexplode("hashes").alias("table", "hash"))
    shared = _saved(keys.groupBy(*key).agg(F.count("*").alias("size")).filter("size > 1"))
    blocks = F.ceil(F.col("size") / BLOCK)
    dealt = (keys.join(broadcast_if_small(shared), key).withColumn("block", F.pmod(F.xxhash64("id"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))))
    groups = dealt.select("id", F.xxhash64(*key, F.least("block", "other"), F.greatest("block", "other")).alias("group"),
                          "table", "block", (F.col("block") == F.col("other")).alias("within"))
    return (groups.join(hashed.select("id", "copies", "vector", "hashes"), "id").repartition("group")
            .sortWithinPartitions("group").mapInArrow(run, "id long, linked long, least long"))


def similar_vectors(embeddings: DataFrame, cosine: float = COSINE, tables: int = TABLES,
                    planes: int = PLANES) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for ``vec_id, embedding, label``."""
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    sound = F.col("label").isNotNull() & length.isNotNull() & (length > 0) & (length < float("inf"))
    known = rows.filter(sound).withColumn("vector", F.transform("vector", lambda x: x / length))
    # One vector stands for all equal ones of its label.
    classes = _saved(known.groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    members = known.join(classes, ["label", "vector"]).select("vec_id", "id", "copies")
    hashed = _saved(_hashed(classes, tables, planes))
    links = _saved(_links(hashed, cosine))
    counts = links.groupBy("id").agg(F.sum("linked").alias("linked"))
    parts = connected_components(links.select(F.col("id").alias("a"), F.col("least").alias("b")))
    found = (members.join(counts, "id", "left").join(parts, "id", "left").select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")))
    alone = rows.filter(~F.coalesce(sound, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors in ``embeddings``."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
