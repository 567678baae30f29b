"""Approximate summaries of the link graph, for planning thresholds cheaply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators.sketches import approx_distinct, approx_quantiles, frequent_items
from linkrank.plans.common import links_edges
from linkrank.session import materialize

DEGREE_QUANTILES = [0.5, 0.9, 0.99, 0.999]
HEAVY_SHARE = 0.01
# Misra–Gries counters per partition: the undercount is at most 1/(k+1) of
# all links, 5% of the 1% share that defines a heavy source.
HEAVY_COUNTERS = 2000


def approx_vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pages (HLL++, within about 1%) and the exact edge count."""
    e = materialize(links_edges(spark, data_dir))
    ends = e.select(F.explode(F.array("src", "dst")).alias("id"))
    estimate = approx_distinct(ends, "id").first()["estimate"]
    return spark.createDataFrame([(float(estimate), e.count())], "vertices_estimate double, edges long")


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate in- and out-degree quantiles over all vertices (0 included)."""
    deg = materialize(G.degrees(G.weighted_edges(links_edges(spark, data_dir))))
    parts = []
    for direction, col in (("in", "in_degree"), ("out", "out_degree")):
        parts.append(approx_quantiles(deg, col, DEGREE_QUANTILES)
                     .select(F.lit(direction).alias("direction"), F.col("quantile").cast("double"),
                             F.col("value").cast("long").alias("degree")))
    return parts[0].unionByName(parts[1])


def approx_heavy_sources(spark: SparkSession, data_dir: str,
                         share: float = HEAVY_SHARE, counters: int = HEAVY_COUNTERS) -> DataFrame:
    """Pages that emit at least ``share`` of all links, with their estimated share.

    A Misra–Gries summary of ``src`` over the latest record of each link. A
    page is listed when its estimated share reaches three quarters of
    ``share``; the summary's undercount is at most ``1/(counters+1)``.
    """
    rows = links_edges(spark, data_dir)
    # The merged summary has at most `counters` rows per partition plus one total.
    summary = materialize(frequent_items(rows, "src", counters))
    total = summary.filter(F.col("key").isNull()).first()["count"] or 0
    return (summary.filter(F.col("key").isNotNull())
            .select(F.col("key").alias("id"), (F.col("count") / F.lit(max(total, 1))).alias("share"))
            .filter(F.col("share") >= 0.75 * share))
