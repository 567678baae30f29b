"""Connected components of a graph whose edges count in both directions.

Every vertex joins the neighbour (or itself) with the least hash of the round, and the edges
are drawn again between those representatives. A constant share of the vertices goes in each
round, so the edges are gone after a logarithmic number of them; the steps are then followed
back to give each vertex its component. Ids that hold a large share of the rows of a join
take a broadcast of their few rows (see :mod:`linkrank.operators.skew`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators import skew
from linkrank.session import materialize_adaptively


def hot_ids(rows: DataFrame, key: str) -> DataFrame:
    """``id`` of the values of ``key`` that are heavy among ``rows``; their number is bounded."""
    counts = materialize_adaptively(rows.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("n")))
    n = counts.agg(F.sum("n")).first()[0] or 0
    return materialize_adaptively(skew.heavy_keys(counts, "n", skew.heavy_threshold(n)))


def attach(rows: DataFrame, table: DataFrame, key: str, out: str, value: str, hot: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``table[value]`` of the id in ``key`` as ``out`` (null where it has none).

    ``table`` has one row for each id. Saying so keeps Spark's estimate of the result's size
    near that of ``rows``; otherwise it is the product of both, and in a loop it grows to
    numbers of millions of digits, on which planning takes minutes.
    """
    once = table.select("id", value).dropDuplicates(["id"])
    return skew.lookup(rows, once, key, out, value, hot_ids(rows, key) if hot is None else hot)


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component, pages`` of every endpoint: its component's least id and size."""
    ends = edges.select("src", "dst")
    both = ends.unionByName(ends.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    ids = materialize_adaptively(both.select(F.col("src").alias("id")).distinct())
    left = materialize_adaptively(both.filter("src <> dst").distinct())
    steps: list[DataFrame] = []
    while not left.isEmpty():
        order = [F.struct(F.xxhash64(c, F.lit(len(steps))).alias("order"), F.col(c).alias("id")) for c in ("src", "dst")]
        chosen = materialize_adaptively(left.groupBy(F.col("src").alias("id")).agg(
            F.least(F.min(order[1]), F.first(order[0])).alias("to")).select("id", F.col("to.id").alias("to")))
        steps.append(chosen)
        # Both directions of every edge are present, so the ids at both ends are equally hot.
        hot = hot_ids(left, "src")
        moved = attach(attach(left, chosen, "src", "a", "to", hot), chosen, "dst", "b", "to", hot)
        left = materialize_adaptively(moved.filter("a <> b").select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())
    root = None
    for chosen in reversed(steps):
        root = chosen if root is None else materialize_adaptively(
            attach(chosen, root, "to", "last", "to").select("id", F.coalesce("last", "to").alias("to")))
    # A vertex with links to itself alone is a component.
    rooted = ids.withColumn("root", F.col("id")) if root is None else materialize_adaptively(
        ids.join(root, "id", "left").select("id", F.coalesce("to", "id").alias("root")))
    sizes = rooted.groupBy("root").agg(F.struct(F.min("id").alias("component"), F.count(F.lit(1)).alias("pages")).alias("whole"))
    return attach(rooted, sizes.withColumnRenamed("root", "id"), "root", "whole", "whole").select("id", "whole.*")
