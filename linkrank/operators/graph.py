"""Graph operators over an edge table ``src, dst`` (one row per edge).

Parallel edges are collapsed once into ``weight = count(*)`` and everything
downstream works on the weighted pairs, so multiplicity is the weight
everywhere. Degree-style aggregations explode both endpoints of an edge in one
pass and aggregate with a partial (map-side) step before the shuffle, so a page
that is the source of a large share of all links costs one row per partition,
not one row per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weighted_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row per ordered pair with ``weight`` = number of edges src→dst."""
    return (edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")))


def vertices(wedges: DataFrame) -> DataFrame:
    """Distinct endpoint ids, column ``id``."""
    ends = F.explode(F.array(F.col("src"), F.col("dst"))).alias("id")
    return wedges.select(ends).distinct()


def degrees(wedges: DataFrame) -> DataFrame:
    """``id, in_degree, out_degree, degree`` for every endpoint.

    Counts are edge multiplicities; a self-loop adds one to each direction.
    Absent directions are 0.
    """
    sides = F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).cast("long").alias("i"),
                 F.col("weight").cast("long").alias("o")),
        F.struct(F.col("dst").alias("id"), F.col("weight").cast("long").alias("i"),
                 F.lit(0).cast("long").alias("o")))).alias("s")
    return (wedges.select(sides)
            .groupBy(F.col("s.id").alias("id"))
            .agg(F.sum("s.i").alias("in_degree"), F.sum("s.o").alias("out_degree"))
            .withColumn("degree", F.col("in_degree") + F.col("out_degree")))


def graph_counts(deg: DataFrame) -> dict:
    """Vertex and edge counts and the largest degrees, in one small aggregation."""
    row = deg.agg(F.count(F.lit(1)).alias("n"), F.sum("out_degree").alias("e"),
                  F.max("in_degree").alias("mi"), F.max("out_degree").alias("mo")).first()
    return {"vertices": int(row["n"]), "edges": int(row["e"] or 0),
            "max_in": int(row["mi"] or 0), "max_out": int(row["mo"] or 0)}


def _neighbor_lists(wedges: DataFrame, deg: DataFrame, key: str, other: str) -> DataFrame:
    # Collect (neighbour, multiplicity) pairs, not one entry per parallel edge,
    # then expand each pair to its multiplicity after sorting.
    grouped = (wedges.groupBy(F.col(key).alias("id"))
               .agg(F.sort_array(F.collect_list(F.struct(F.col(other).alias("n"),
                                                         F.col("weight").alias("w")))).alias("p")))
    expanded = F.flatten(F.transform("p", lambda x: F.array_repeat(x["n"], x["w"].cast("int"))))
    lists = grouped.select("id", expanded.alias("neighbors"))
    empty = F.array().cast("array<bigint>")
    return (deg.select("id").join(lists, "id", "left")
            .select("id", F.coalesce("neighbors", empty).alias("neighbors")))


def in_neighbors(wedges: DataFrame, deg: DataFrame) -> DataFrame:
    """For every vertex, the sorted sources of its in-edges, one entry per edge."""
    return _neighbor_lists(wedges, deg, "dst", "src")


def out_neighbors(wedges: DataFrame, deg: DataFrame) -> DataFrame:
    """For every vertex, the sorted destinations of its out-edges, one entry per edge."""
    return _neighbor_lists(wedges, deg, "src", "dst")


def vertex_roles(deg: DataFrame) -> DataFrame:
    """``source`` when in-degree is 0, ``sink`` when out-degree is 0, else ``inner``."""
    role = (F.when(F.col("in_degree") == 0, "source")
            .when(F.col("out_degree") == 0, "sink").otherwise("inner"))
    return deg.select("id", role.alias("role"))


def degree_distribution(deg: DataFrame) -> DataFrame:
    """How many vertices have each in-degree and each out-degree (0 included)."""
    pairs = F.explode(F.array(
        F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
        F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")))).alias("p")
    return (deg.select(pairs).groupBy("p.direction", "p.degree")
            .agg(F.count(F.lit(1)).alias("vertices"))
            .select("direction", F.col("degree").cast("long"), "vertices"))
