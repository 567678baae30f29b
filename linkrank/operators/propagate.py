"""Score propagation along edges: the two half-steps of every ranking loop.

``Graph.prepare`` builds, once per job:

* the weighted edges (parallel edges collapsed, checkpointed);
* the degree table ``id, in_degree, out_degree, degree`` (checkpointed);
* two copies of the edges, hash-partitioned by ``src`` and by ``dst`` and sorted
  by that key, for the edges whose key is not heavy, plus the heavy-key edges spread over all
  partitions (see :mod:`linkrank.operators.skew`). A row holds the list of a key's edges,
  since reading a checkpoint costs about as much for each row as for a list.

A half-step then joins a score vector (``id`` plus value columns, V rows) with
the copy partitioned on the join key, so only the vector and the partially
aggregated messages are shuffled and sorted, never the edges. The join is a merge join whatever
sizes Spark estimates: a broadcast would send the whole vector through the driver. Heavy keys join a
broadcast of their vector rows, whose number :mod:`linkrank.operators.skew`
bounds. Messages are summed per receiving vertex with a partial aggregation
before the shuffle, which also absorbs pages that receive a large share of all links.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators import skew
from linkrank.session import materialize, shuffle_partitions


class EmptyGraphError(ValueError):
    """Raised when an operation needs at least one edge and the graph has none."""


@dataclass
class Graph:
    spark: SparkSession
    edges: DataFrame          # src, dst, weight[, level]
    degrees: DataFrame        # id, in_degree, out_degree, degree
    n_vertices: int
    n_edges: int
    heavy_src: DataFrame      # id, bounded by heavy_threshold
    heavy_dst: DataFrame
    src_light: DataFrame      # src, links: edges with non-heavy src, partitioned by src
    src_heavy: DataFrame | None   # edges with heavy src (None when there are none)
    dst_light: DataFrame      # dst, links: edges with non-heavy dst, partitioned by dst
    dst_heavy: DataFrame | None
    has_levels: bool

    @classmethod
    def prepare(cls, edges: DataFrame, src: str = "src", dst: str = "dst",
                levels: bool = False, max_heavy_keys: int | None = None,
                min_heavy_edges: int = skew.MIN_HEAVY_EDGES) -> "Graph":
        """Build the weighted, partitioned edge copies of an edge table.

        ``levels=True`` also stores ``level = min(degree(src), degree(dst))`` on
        every edge, so that any degree-pruned subgraph is a filter.
        """
        spark = edges.sparkSession
        wedges = materialize(G.weighted_edges(edges, src, dst))
        deg = materialize(G.degrees(wedges))
        counts = G.graph_counts(deg)
        p = shuffle_partitions(spark)
        threshold = skew.heavy_threshold(counts["edges"], max_heavy_keys or skew.max_heavy_keys(p), min_heavy_edges)
        # Heavy-key sets are small (at most max_heavy_keys rows); skip them when
        # no degree reaches the threshold.
        heavy_src = materialize(skew.heavy_keys(deg, "out_degree", threshold)) \
            if counts["max_out"] >= threshold else None
        heavy_dst = materialize(skew.heavy_keys(deg, "in_degree", threshold)) \
            if counts["max_in"] >= threshold else None
        cols = ["src", "dst", "weight"]
        base = wedges
        if levels:
            d = deg.select("id", "degree").hint("merge")
            base = skew.lookup(base, d, "src", "src_degree", "degree", heavy_src)
            base = skew.lookup(base, d, "dst", "dst_degree", "degree", heavy_dst)
            base = base.withColumn("level", F.least("src_degree", "dst_degree"))
            cols.append("level")
        flagged = base
        for ids, key, flag in ((heavy_src, "src", "src_is_heavy"), (heavy_dst, "dst", "dst_is_heavy")):
            flagged = skew.flag_heavy(flagged, ids, key, flag) if ids is not None \
                else flagged.withColumn(flag, F.lit(False))
        if levels:
            flagged = materialize(flagged)

        def lists(key: str, *part: Column) -> DataFrame:
            rest = F.collect_list(F.struct(*[c for c in cols if c != key])).alias("links")
            rows = flagged.filter(F.col(f"{key}_is_heavy") == bool(part)).select(*cols)
            # Heavy keys have a list for each part, which spreads their edges over all tasks.
            rows = rows.repartition(p, key) if not part else rows
            return rows.groupBy(key, *part).agg(rest).select(key, "links")

        src_light = materialize(lists("src").sortWithinPartitions("src"))
        dst_light = materialize(lists("dst").sortWithinPartitions("dst"))
        src_heavy = dst_heavy = None
        if heavy_src is not None:
            src_heavy = materialize(lists("src", F.pmod(F.xxhash64("dst"), F.lit(4 * p))))
        if heavy_dst is not None:
            dst_heavy = materialize(lists("dst", F.pmod(F.xxhash64("src"), F.lit(4 * p))))
        if heavy_src is None:
            heavy_src = spark.createDataFrame([], "id long")
        if heavy_dst is None:
            heavy_dst = spark.createDataFrame([], "id long")
        edges_out = (src_light.unionByName(src_heavy) if src_heavy is not None else src_light).select("src", F.inline("links"))
        return cls(spark, edges_out, deg, counts["vertices"], counts["edges"],
                   heavy_src, heavy_dst, src_light, src_heavy, dst_light, dst_heavy, levels)

    def require_edges(self, what: str = "this operation") -> None:
        if self.n_edges == 0:
            raise EmptyGraphError(f"the graph has no edges; {what} needs at least one")

    def held(self, x: DataFrame) -> DataFrame:
        """``x``, computed now if a half-step reads its vector twice: for heavy keys and for the others."""
        return x if self.src_heavy is None and self.dst_heavy is None else materialize(x)

    # -- half-steps ---------------------------------------------------------

    def _propagate(self, x: DataFrame, cols: list[str], key: str, target: str,
                   light: DataFrame, heavy_part: DataFrame, heavy_ids: DataFrame,
                   masks: dict[str, Column] | None) -> DataFrame:
        masks = masks or {}
        vec = x.select(F.col("id").alias(key), *cols)

        def messages(joined: DataFrame) -> DataFrame:
            exprs = []
            for c in cols:
                value = F.col("weight") * F.col(c)
                if c in masks:
                    value = F.when(masks[c], value)
                exprs.append(value.alias(c))
            return joined.select(*cols, F.inline("links")).select(F.col(target).alias("id"), *exprs)

        msgs = messages(light.join(vec.hint("merge"), key))
        if heavy_part is not None:
            # The number of heavy keys is bounded, and so is this broadcast.
            heavy_vec = vec.join(F.broadcast(heavy_ids.select(F.col("id").alias(key))), key, "left_semi")
            msgs = msgs.unionByName(messages(heavy_part.join(F.broadcast(heavy_vec), key)))
        return msgs.groupBy("id").agg(*[F.sum(c).alias(c) for c in cols])

    def sum_to_dst(self, x: DataFrame, cols: list[str],
                   masks: dict[str, Column] | None = None) -> DataFrame:
        """``Aᵀ·x``: every vertex with in-edges sums ``weight·x(src)`` over them.

        Vertices without in-edges get no row (their value is 0).
        """
        return self._propagate(x, cols, "src", "dst", self.src_light, self.src_heavy,
                               self.heavy_src, masks)

    def sum_to_src(self, x: DataFrame, cols: list[str],
                   masks: dict[str, Column] | None = None) -> DataFrame:
        """``A·x``: every vertex with out-edges sums ``weight·x(dst)`` over them."""
        return self._propagate(x, cols, "dst", "src", self.dst_light, self.dst_heavy,
                               self.heavy_dst, masks)


def l2_norms(x: DataFrame, cols: list[str]) -> dict[str, float]:
    """``√Σx²`` of each column, in one aggregation; nulls count as 0."""
    row = x.agg(*[F.sqrt(F.sum(F.col(c) * F.col(c))).alias(c) for c in cols]).first()
    return {c: float(row[c] or 0.0) for c in cols}


def scale(x: DataFrame, factors: dict[str, float]) -> DataFrame:
    """Divide columns by scalars; a zero (or missing) factor leaves the column at 0."""
    out = []
    for c in x.columns:
        if c in factors:
            f = factors[c]
            out.append((F.col(c) / F.lit(f) if f else F.col(c) * F.lit(0.0)).alias(c))
        else:
            out.append(F.col(c))
    return x.select(*out)
