"""Connected components of a link table, distributed.

Alternating star steps: every vertex points its larger neighbours to its smallest one,
then itself and its smaller neighbours, until nothing changes. Links become stars around
each component's smallest id in a logarithmic number of rounds. Only two totals per
round reach the Spark driver; each round ends in a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import materialize


def _star(links: DataFrame) -> DataFrame:
    """``a > b`` links in; each vertex's neighbours and itself linked to the smallest among them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    joined = links.join(least, "a")
    return joined.select(F.explode(F.array(
        F.struct(F.col("a").alias("a"), F.col("least").alias("b")),
        F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l")).select("l.*").filter("a > b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return (both.filter("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a, b``); the component is its smallest id."""
    ids = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = materialize(ids)
    before = None
    while True:
        stars = materialize(_star(_large_star(stars)))
        row = stars.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))).first()
        if row == before:
            break
        before = row
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
