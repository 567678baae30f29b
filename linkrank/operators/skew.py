"""Skew handling for joins of the edge table with per-vertex tables.

In a crawled link graph one portal page can be the source of a large share of
all links, and a few popular pages receive many of them. A plain shuffle join
of edges with a per-vertex table on such a key sends all of that key's edges
to one task.

The split used here: a key is *heavy* when it carries at least ``E / max_keys``
edges (and at least ``min_edges``), where ``max_keys`` follows the number of
shuffle partitions: no other key outweighs an average partition. Since degrees sum to ``E``, there are at most
``max_keys`` heavy keys on each side, which is the proven size bound that makes
broadcasting their per-vertex rows safe. Heavy-key edges join a broadcast of
those few rows and stay where they are (spread over all partitions); all other
edges take the ordinary shuffle join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Heavy keys per direction; bounds every broadcast below. With more shuffle
# partitions than the first number there may be one for each, up to the second.
MAX_HEAVY_KEYS = 1000
MOST_HEAVY_KEYS = 1_000_000
# Keys with fewer edges than this are never split: a task handles them easily.
MIN_HEAVY_EDGES = 10000


def max_heavy_keys(partitions: int) -> int:
    """How many keys may be heavy when tables are dealt out to so many partitions."""
    return min(max(MAX_HEAVY_KEYS, partitions), MOST_HEAVY_KEYS)


def heavy_threshold(n_edges: int, max_keys: int = MAX_HEAVY_KEYS,
                    min_edges: int = MIN_HEAVY_EDGES) -> int:
    """Edge count at which a key counts as heavy."""
    return max(int(math.ceil(n_edges / max(max_keys, 1))), int(min_edges), 1)


def heavy_keys(deg: DataFrame, column: str, threshold: int) -> DataFrame:
    """Ids whose ``column`` (a degree) reaches ``threshold``; at most E/threshold rows."""
    return deg.filter(F.col(column) >= threshold).select("id")


# Largest row count a table may have to be broadcast after its size is checked.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows (counted);
    otherwise ``df`` unchanged, so the join shuffles instead."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def flag_heavy(edges: DataFrame, heavy: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``edges[key]`` is a heavy key (broadcast lookup)."""
    marks = heavy.select(F.col("id").alias(key), F.lit(True).alias(flag))
    return (edges.join(F.broadcast(marks), key, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def lookup(edges: DataFrame, table: DataFrame, key: str, out_col: str, value_col: str,
           heavy: DataFrame | None = None) -> DataFrame:
    """Attach ``table[value_col]`` to each edge where ``edges[key] = table.id``.

    With ``heavy`` given, heavy keys take a broadcast join of their (few) table
    rows and the rest a shuffle join; otherwise a plain join, where AQE's skew
    join splits oversized partitions at run time.
    """
    values = table.select(F.col("id").alias(key), F.col(value_col).alias(out_col))
    if heavy is None or heavy.isEmpty():
        return edges.join(values, key, "left")
    hk = heavy.select(F.col("id").alias(key))
    heavy_edges = edges.join(F.broadcast(hk), key, "left_semi")
    light_edges = edges.join(F.broadcast(hk), key, "left_anti")
    heavy_values = values.join(F.broadcast(hk), key, "left_semi")
    return (light_edges.join(values, key, "left")
            .unionByName(heavy_edges.join(F.broadcast(heavy_values), key, "left")))
