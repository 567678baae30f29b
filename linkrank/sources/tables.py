"""Reading the Parquet tables a ranking job receives.

Every reader names the columns it needs, so the Parquet scan reads only those
(see ``ReadSchema`` in the plan) and filters reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINK_COLUMNS = ["link_id", "src", "dst", "anchor", "crawled_at", "ingested_at"]
NODE_COLUMNS = ["node_id", "url", "host", "title", "first_seen"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_links(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "links", columns or LINK_COLUMNS)


def read_nodes(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "nodes", columns or NODE_COLUMNS)
