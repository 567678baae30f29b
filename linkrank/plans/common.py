"""Shared steps of the link-graph queries: loading the edge table, building
the prepared graph, per-page earlier scores and surrogate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.propagate import Graph
from linkrank.session import materialize
from linkrank.sources.links import link_edges
from linkrank.sources.tables import read_links, read_table


def links_edges(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Clean edges (``link_id, src, dst`` + ``extra``) of the ``links`` table."""
    cols = ["link_id", "src", "dst", "ingested_at"] + [c for c in (extra or [])
                                                       if c not in ("link_id", "src", "dst", "ingested_at")]
    return link_edges(read_links(spark, data_dir, cols), extra)


def link_graph(spark: SparkSession, data_dir: str, levels: bool = False) -> Graph:
    """The prepared link graph of the ``links`` table."""
    return Graph.prepare(links_edges(spark, data_dir), levels=levels)


def latest_prior_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, authority, hub`` from each page's ``prior_scores`` row with the latest ``as_of``."""
    prior = read_table(spark, data_dir, "prior_scores", ["node_id", "as_of", "authority", "hub"])
    latest = (prior.groupBy("node_id")
              .agg(F.max_by(F.struct("authority", "hub"), "as_of").alias("r")))
    return latest.select(F.col("node_id").alias("id"), F.col("r.authority").alias("authority"),
                         F.col("r.hub").alias("hub"))


def surrogate_ids(keys: DataFrame) -> DataFrame:
    """Give each distinct key row a unique 64-bit ``id``.

    ``monotonically_increasing_id`` is unique per partition and row; the table
    is checkpointed so the ids stay fixed however often it is read.
    """
    return materialize(keys.distinct().withColumn("id", F.monotonically_increasing_id()))
