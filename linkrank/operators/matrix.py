"""Sparse-matrix views of the adjacency ``A`` and the largest singular value.

``A[u, v]`` is the number of edges ``u→v``. Rows are keyed by vertex id, never
by position, so any 64-bit id works.

The largest singular value ``σ`` is found with the Lanczos method on ``AᵀA``:
each step is one ``A·x`` and one ``Aᵀ·y`` half-step over the partitioned edges,
and only the scalars of the tridiagonal matrix reach the Spark driver, where
numpy finds its top eigenvalue. Several degree-pruned subgraphs are solved
together: each threshold is one vector column, and an edge contributes to the
column of threshold ``t`` when its ``level`` (the smaller endpoint degree) is at
least ``t``, so a whole threshold sweep costs the joins of one solve.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.propagate import EmptyGraphError, Graph
from linkrank.operators.skew import broadcast_if_small, lookup
from linkrank.session import materialize, materialize_observed


def adjacency_rows(wedges: DataFrame, transposed: bool = False) -> DataFrame:
    """One sparse row per source (or, transposed, per destination).

    ``id, indices ARRAY<BIGINT>, values ARRAY<DOUBLE>``: distinct neighbours in
    ascending order and the edge count for each.
    """
    key, other = ("dst", "src") if transposed else ("src", "dst")
    rows = (wedges.groupBy(F.col(key).alias("id"))
            .agg(F.sort_array(F.collect_list(F.struct(F.col(other).alias("j"),
                                                      F.col("weight").alias("w")))).alias("p")))
    return rows.select("id", F.col("p.j").alias("indices"),
                       F.transform("p", lambda e: e["w"].cast("double")).alias("values"))


# Targets of one page that a row of a join holds.
PAIR_BLOCK = 20_000
# Pages whose rows of the co-citation matrix one group of a task computes.
ROWS_OF_GROUP = 500
# Entries of the matrix that a task hands over at once.
ENTRIES_AT_ONCE = 500_000


def _cocitations(wedges: DataFrame, make: Callable, schema: str, block: int, upper_only: bool) -> DataFrame:
    """Rows of ``AᵀA``, each computed whole in one task; ``make(ids, sizes, indices, values)`` gives a batch of them.

    The pages are dealt out to groups, and each group gets the targets of every page that
    links into it. So what is shuffled are lists of targets, at most one copy for each group,
    and never the pairs, whose number grows with the square of a page's targets. A page with
    more than ``block`` targets has its list cut up, so that several tasks copy it.
    """
    pages = wedges.agg(F.approx_count_distinct("dst")).first()[0]
    groups = max(1, math.ceil(pages / ROWS_OF_GROUP))
    large = (wedges.groupBy(F.col("src").alias("u")).agg(F.count("*").alias("n")).filter(F.col("n") > block)
             .select("u", F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    dealt = (wedges.withColumnRenamed("src", "u").join(broadcast_if_small(large), "u", "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("dst"), F.col("blocks")).cast("int"))
             .withColumn("group", F.pmod(F.xxhash64("dst", F.lit(1)), F.lit(groups)).cast("int")))
    targets = F.collect_list(F.struct("dst", "weight")).alias("t")
    rows = dealt.groupBy("u", "group", "blocks").agg(targets).select(
        "u", "group", F.col("t.dst").alias("i"), F.col("t.weight").alias("wi"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"))
    lists = dealt.groupBy("u", "part").agg(targets).select(
        "u", "part", F.col("t.dst").alias("j"), F.col("t.weight").alias("wj"))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for row in _matrix_rows(pa.Table.from_batches(batches), upper_only):
            held.append(row)
            n += len(row[1])
            if n >= ENTRIES_AT_ONCE:
                yield _batch(held, make)
                held, n = [], 0
        if held:
            yield _batch(held, make)

    return (rows.join(lists, ["u", "part"]).select("group", "i", "wi", "j", "wj").repartition(groups, "group")
            .groupBy("group").applyInArrow(multiply, schema))


def _batch(rows: list[tuple], make: Callable) -> pa.RecordBatch:
    ids, indices, values = zip(*rows)
    return make(np.array(ids), np.array([len(x) for x in indices]), np.concatenate(indices), np.concatenate(values))


def _matrix_rows(table: pa.Table, upper_only: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``i``, its ``j`` in ascending order and their values, from lists of targets: ``i, wi`` times ``j, wj``."""
    def flat(name: str) -> tuple[np.ndarray, np.ndarray]:
        column = table.column(name).combine_chunks()
        return column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])

    (i, i_ends), (wi, _), (j, j_ends), (wj, _) = map(flat, ("i", "wi", "j", "wj"))
    columns, at = np.unique(j, return_inverse=True)
    order = np.argsort(i, kind="stable")
    source = np.repeat(np.arange(len(i_ends) - 1), np.diff(i_ends))[order]
    i, wi = i[order], wi[order]
    starts = np.flatnonzero(np.concatenate([[True], i[1:] != i[:-1]]))
    total = np.zeros(len(columns), np.int64)
    for start, end in zip(starts, [*starts[1:], len(i)]):
        parts = [slice(j_ends[r], j_ends[r + 1]) for r in source[start:end]]
        if sum(x.stop - x.start for x in parts) * 16 < len(columns):
            found, place = np.unique(np.concatenate([at[x] for x in parts]), return_inverse=True)
            values = np.zeros(len(found), np.int64)
            np.add.at(values, place, np.concatenate([w * wj[x] for w, x in zip(wi[start:end], parts)]))
        else:
            # The targets in one list are distinct.
            for w, x in zip(wi[start:end], parts):
                total[at[x]] += w * wj[x]
            found = np.flatnonzero(total)
            values = total[found]
            total[found] = 0
        indices = columns[found]
        if upper_only:
            indices, values = indices[indices > i[start]], values[indices > i[start]]
        if len(indices):
            yield i[start], indices, values


def cocitation_entries(wedges: DataFrame, upper_only: bool = False, block: int = PAIR_BLOCK) -> DataFrame:
    """Entries ``i, j, value`` of ``AᵀA`` with value > 0 (co-citation counts): for every
    page ``u`` that links to both, ``A[u,i]·A[u,j]``. ``upper_only`` keeps ``i < j``."""
    def make(ids: np.ndarray, sizes: np.ndarray, indices: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (np.repeat(ids, sizes), indices, values)], ["i", "j", "value"])

    return _cocitations(wedges, make, "i long, j long, value long", block, upper_only)


def gramian_rows(wedges: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """``AᵀA`` as sparse rows ``id, indices, values`` (ascending indices)."""
    def make(ids: np.ndarray, sizes: np.ndarray, indices: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (indices, values)]
        return pa.RecordBatch.from_arrays([pa.array(ids), *lists], ["id", "indices", "values"])

    return _cocitations(wedges, make, "id long, indices array<long>, values array<long>", block, False)


def top_cocited_pairs(graph: Graph, k: int = 100) -> DataFrame:
    """The ``k`` pairs ``i < j`` with the most co-citations, exactly.

    Pairs are only formed among candidate targets. ``b(v) = Σ_u A[u,v]·maxw(u)``
    (``maxw(u)`` the largest weight out of ``u``) bounds every co-citation count
    of ``v``, so with candidates ``b(v) ≥ τ`` a pair left out has fewer than ``τ``
    co-citations. If the k-th best candidate pair reaches ``τ`` the answer is
    exact; otherwise ``τ`` is lowered and the search repeats (at ``τ = 1`` every
    target is a candidate).
    """
    w = graph.edges.select("src", "dst", "weight")
    maxw = w.groupBy(F.col("src").alias("id")).agg(F.max("weight").alias("maxw"))
    bounds = materialize(lookup(w, maxw, "src", "maxw", "maxw", graph.heavy_src)
                         .groupBy(F.col("dst").alias("id"))
                         .agg(F.sum(F.col("weight") * F.col("maxw")).alias("b")))
    # Start with the bound of the (4k)-th strongest target: a small candidate set.
    start = bounds.orderBy(F.col("b").desc()).limit(4 * k).agg(F.min("b")).first()[0]
    if start is None:
        return _ranked_pairs(graph.spark.createDataFrame([], "i long, j long, cocitations long"), k)
    tau = max(int(start), 1)
    while True:
        cand = bounds.filter(F.col("b") >= tau).select("id")
        sub = w.join(broadcast_if_small(cand.withColumnRenamed("id", "dst")), "dst", "left_semi") \
            if tau > 1 else w
        entries = cocitation_entries(sub, upper_only=True)
        top = materialize(entries.orderBy(F.col("value").desc(), "i", "j").limit(k))
        stats = top.agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("m")).first()
        if tau <= 1 or (stats["n"] >= k and stats["m"] >= tau):
            return _ranked_pairs(top.withColumnRenamed("value", "cocitations"), k)
        tau = max(1, min(int(stats["m"] or 1), tau // 2))


def _ranked_pairs(top: DataFrame, k: int) -> DataFrame:
    from pyspark.sql import Window
    # A window over at most k rows: the final ordering of a top-k report.
    order = Window.orderBy(F.col("cocitations").desc(), "i", "j")
    return (top.select("i", "j", "cocitations").withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), "i", "j", F.col("cocitations").cast("long")))


def top_singular_values(graph: Graph, thresholds: list[int], rtol: float = 1e-8,
                        max_steps: int = 300) -> dict[int, float | None]:
    """σ of the subgraph pruned at each threshold (``None`` when it has no edge).

    Threshold ``t`` keeps edges whose endpoints both have whole-graph degree
    ``≥ t``; ``t ≤ 1`` is the whole graph. Needs a graph prepared with
    ``levels=True`` unless every threshold is at most 1.
    """
    ts = list(dict.fromkeys(int(t) for t in thresholds))
    if any(t > 1 for t in ts) and not graph.has_levels:
        raise ValueError("pruned singular values need a graph prepared with levels=True")
    names = [f"q{i}" for i in range(len(ts))]
    if graph.has_levels:
        masks = {n: F.col("level") >= F.lit(t) for n, t in zip(names, ts)}
        top_level = graph.edges.groupBy(F.col("dst").alias("id")).agg(F.max("level").alias("lv"))
    else:
        masks = None
        top_level = graph.edges.groupBy(F.col("dst").alias("id")).agg(F.lit(1 << 62).alias("lv"))
    top_level = materialize(top_level)
    sizes_row = top_level.agg(*[F.sum(F.when(F.col("lv") >= t, 1).otherwise(0)).alias(n)
                                for n, t in zip(names, ts)]).first()
    sizes = {n: int(sizes_row[n] or 0) for n in names}
    active = {n for n in names if sizes[n] > 0}
    result: dict[int, float | None] = {t: None for t in ts}
    if not active:
        return result
    # q_0: unit vector, constant over the vertices with an in-edge in each subgraph.
    state = top_level.select(
        "id",
        *[F.lit(0.0).alias(f"p_{n}") for n in names],
        *[(F.when(F.col("lv") >= t, F.lit(1.0 / math.sqrt(sizes[n])) if sizes[n] else F.lit(0.0))
           .otherwise(F.lit(0.0))).alias(f"c_{n}") for n, t in zip(names, ts)])
    state = materialize(state)
    alphas = {n: [] for n in names}
    betas = {n: [] for n in names}
    theta = {n: 0.0 for n in names}
    for _ in range(max_steps):
        if not active:
            break
        live = sorted(active)
        x = state.select("id", *[F.col(f"c_{n}").alias(n) for n in live])
        y = graph.held(graph.sum_to_src(x, live, masks))
        z = graph.sum_to_dst(y, live, masks)
        zz = z.select("id", *[F.col(n).alias(f"z_{n}") for n in live])
        s = state.join(zz.hint("merge"), "id", "left").fillna(0.0, subset=[f"z_{n}" for n in live])
        # All inner products are gathered while the state is checkpointed; the
        # residual norm follows by algebra:
        # ‖z − αc − βp‖² = z·z + α²c·c + β²p·p − 2αz·c − 2βz·p + 2αβc·p.
        s, sums = materialize_observed(s, {
            f"{n}_{k}": F.sum(F.col(a) * F.col(b))
            for n in live
            for k, (a, b) in {"zz": (f"z_{n}", f"z_{n}"), "zc": (f"z_{n}", f"c_{n}"),
                              "zp": (f"z_{n}", f"p_{n}"), "cc": (f"c_{n}", f"c_{n}"),
                              "pp": (f"p_{n}", f"p_{n}"), "cp": (f"c_{n}", f"p_{n}")}.items()})
        alpha, beta, tiny = {}, {}, set()
        for n in live:
            g = {k: float(sums.get(f"{n}_{k}") or 0.0) for k in ("zz", "zc", "zp", "cc", "pp", "cp")}
            a = g["zc"]
            b_prev = betas[n][-1] if betas[n] else 0.0
            r2 = (g["zz"] + a * a * g["cc"] + b_prev * b_prev * g["pp"] - 2 * a * g["zc"]
                  - 2 * b_prev * g["zp"] + 2 * a * b_prev * g["cp"])
            alpha[n] = a
            # Below this the residual is rounding noise: the Krylov space is invariant.
            if r2 <= 1e-12 * max(g["zz"], 1e-300):
                tiny.add(n)
                r2 = 0.0
            beta[n] = math.sqrt(max(r2, 0.0))
        resid = {n: (F.col(f"z_{n}") - F.lit(alpha[n]) * F.col(f"c_{n}")
                     - F.lit(betas[n][-1] if betas[n] else 0.0) * F.col(f"p_{n}")) for n in live}
        done = set()
        for n in live:
            alphas[n].append(alpha[n])
            betas[n].append(beta[n])
            theta[n], bound = _ritz(alphas[n], betas[n])
            if n in tiny or bound <= rtol * theta[n]:
                done.add(n)
        active -= done
        cols = ["id"]
        for n in names:
            if n in active:
                cols.append(F.col(f"c_{n}").alias(f"p_{n}"))
                cols.append((resid[n] / F.lit(beta[n])).alias(f"c_{n}"))
            else:
                cols.append(F.lit(0.0).alias(f"p_{n}"))
                cols.append(F.lit(0.0).alias(f"c_{n}"))
        state = s.select(*cols)
    if active:
        raise ArithmeticError(f"singular values did not converge in {max_steps} steps")
    for n, t in zip(names, ts):
        if sizes[n] > 0:
            result[t] = math.sqrt(max(theta[n], 0.0))
    return result


def _ritz(alphas: list[float], betas: list[float]) -> tuple[float, float]:
    """Top eigenvalue of the Lanczos tridiagonal matrix and its residual bound."""
    m = len(alphas)
    t = np.diag(alphas)
    for i in range(m - 1):
        t[i, i + 1] = t[i + 1, i] = betas[i]
    vals, vecs = np.linalg.eigh(t)
    return float(vals[-1]), abs(betas[-1] * vecs[-1, -1])


def top_singular_value(graph: Graph) -> float:
    """σ of the whole adjacency (0 when there are no edges)."""
    return top_singular_values(graph, [0])[0] or 0.0


def pruned_singular_value(graph: Graph, threshold: int) -> float:
    """σt of the subgraph pruned at ``threshold``; raises if it keeps no edge."""
    sigma = top_singular_values(graph, [threshold])[threshold]
    if sigma is None or sigma == 0.0:
        raise EmptyGraphError(f"pruning at degree {threshold} keeps no edge; σt is undefined")
    return sigma


def pruned_sizes(graph: Graph, thresholds: list[int]) -> dict[int, tuple[int, int]]:
    """``(vertices_kept, edges_kept)`` for each threshold, in one pass of each table."""
    ts = list(dict.fromkeys(int(t) for t in thresholds))
    vrow = graph.degrees.agg(*[F.sum(F.when(F.col("degree") >= t, 1).otherwise(0)).alias(f"v{i}")
                               for i, t in enumerate(ts)]).first()
    if graph.has_levels:
        erow = graph.edges.agg(*[F.sum(F.when(F.col("level") >= t, F.col("weight")).otherwise(0)).alias(f"e{i}")
                                 for i, t in enumerate(ts)]).first()
        edges = {t: int(erow[f"e{i}"] or 0) for i, t in enumerate(ts)}
    else:
        edges = {t: graph.n_edges for t in ts}
    return {t: (int(vrow[f"v{i}"] or 0), edges[t]) for i, t in enumerate(ts)}
