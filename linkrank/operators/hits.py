"""Hub and authority scores (HITS) by the power method.

``authority ∝ Aᵀ·hub`` and ``hub ∝ A·authority``. All variants are presets of
two loops:

* :func:`hits_power` — zero-fill: a vertex that receives no message scores 0,
  so the state is sparse (only vertices with in-edges carry an authority, only
  vertices with out-edges a hub) and each half-step is one join and one
  partially aggregated sum. Divisors are either constants or the norm of each
  new vector.
* :func:`hits_keep_old` — two-slot arithmetic: two
  slots ``s1, s2`` per vertex, and a vertex that receives no message keeps its
  old value, so the state is dense and every half-step also joins the state.

Every round ends in a checkpoint, which bounds the plan and the work lost
with an executor; only norms come back to the Spark driver.
"""

from __future__ import annotations

import math
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.matrix import pruned_singular_value, top_singular_value, top_singular_values
from linkrank.operators.propagate import EmptyGraphError, Graph, l2_norms, scale
from linkrank.session import materialize, materialize_observed

# Largest change of a score of a unit vector that counts as rounding.
SETTLED = 1e-14


def _vector(df: DataFrame, col: str) -> DataFrame:
    return df.select("id", F.col(col).cast("double").alias("v"))


def _step(graph: Graph, x: DataFrame, to: str) -> DataFrame:
    if to == "authority":
        return graph.sum_to_dst(x, ["v"])
    return graph.sum_to_src(x, ["v"])


def hits_power(graph: Graph, rounds: int, seed_hub: DataFrame | None = None,
               seed_authority: DataFrame | None = None, first: str = "authority",
               divisor: float | None = None, normalize: bool = True,
               tol: float | None = None,
               on_round: Callable[[int, DataFrame, DataFrame], tuple | None] | None = None,
               start_round: int = 0) -> DataFrame:
    """Zero-fill HITS; returns ``id, authority, hub`` for every vertex.

    ``first="authority"``: each round ``authority = Aᵀ·hub``, then
    ``hub = A·authority``, starting from ``seed_hub``; ``first="hub"`` is the
    mirror image starting from ``seed_authority``. Seeds are ``id, v`` tables
    (missing ids count 0); ``None`` means 1 for every vertex.

    ``divisor=None`` divides every new vector by its own L2 norm (classic
    HITS). A number divides every half-step by that constant. ``normalize``
    divides each final column by its L2 norm; the vector carried into the next
    round is then also rescaled by its norm, which changes no normalised
    result and keeps magnitudes in range over many rounds. Once such a vector stays the same
    but for rounding, one more round ends the run, since all others would repeat it: the part
    of a vector that shrinks against the rest never grows again. ``tol`` stops early
    once no score of the second vector, scaled to unit length, moves by more
    than ``tol`` in a round; ``rounds`` is then an upper bound.

    ``on_round(r, authority, hub)`` sees the vectors after each round (``id, v``
    tables) and may return stored copies to continue from; a job that stores
    them can later resume with ``start_round = r`` and those copies as seeds,
    continuing from the same stored values as an unbroken run.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    ones = graph.degrees.select("id", F.lit(1.0).alias("v"))
    t1, t2 = ("authority", "hub") if first == "authority" else ("hub", "authority")
    current = {"authority": seed_authority if seed_authority is not None else ones,
               "hub": seed_hub if seed_hub is not None else ones}
    previous = None
    settled, earlier, growth = False, None, 0.0
    for r in range(start_round + 1, rounds + 1):
        if divisor is None:
            for target in (t1, t2):
                raw, m = materialize_observed(_step(graph, current[_other(target)], target), _sumsq())
                current[target] = scale(raw, {"v": _root(m)})
        else:
            v1 = scale(_step(graph, current[t2], t1), {"v": divisor})
            last = r == rounds or settled or tol is not None or on_round is not None
            v1 = materialize(v1) if last else graph.held(v1)
            v2 = scale(_step(graph, v1, t2), {"v": divisor})
            current[t1] = v1
            if last or r % 2 == 0:
                # Checkpoint (and rescale) every second round: two rounds per plan
                # halve the jobs, and two rounds cannot leave double range.
                v2, m = materialize_observed(v2, _sumsq())
                current[t2] = scale(v2, {"v": _root(m)}) if normalize else v2
            else:
                current[t2] = graph.held(v2)
            if settled:
                break
            if normalize and not last and r % 2 == 0:
                # Norms settle before the vectors do, and are known already.
                steady = earlier is not None and abs(_root(m) - growth) <= 100 * SETTLED * growth
                settled = steady and _max_change(earlier, current[t2]) <= SETTLED
                earlier, growth = current[t2], _root(m)
        if on_round is not None:
            stored = on_round(r, current["authority"], current["hub"])
            if stored is not None:
                current["authority"], current["hub"] = stored
        if tol is not None:
            # Compare directions: the carried vector is already unit length unless
            # constant divisors run without normalisation.
            unit = current[t2] if (divisor is None or normalize) else \
                scale(current[t2], l2_norms(current[t2], ["v"]))
            if previous is not None and _max_change(previous, unit) <= tol:
                break
            previous = unit
    out = _assemble(graph, current["authority"], current["hub"])
    if normalize and divisor is not None:
        out = scale(out, l2_norms(out, ["authority", "hub"]))
    return out


def _sumsq() -> dict:
    return {"ss": F.sum(F.col("v") * F.col("v"))}


def _root(metrics: dict) -> float:
    return math.sqrt(metrics.get("ss") or 0.0)


def _other(target: str) -> str:
    return "hub" if target == "authority" else "authority"


def _assemble(graph: Graph, authority: DataFrame, hub: DataFrame) -> DataFrame:
    a = authority.select("id", F.col("v").alias("authority"))
    h = hub.select("id", F.col("v").alias("hub"))
    return (graph.degrees.select("id").join(a.hint("merge"), "id", "left").join(h.hint("merge"), "id", "left")
            .select("id", F.coalesce("authority", F.lit(0.0)).alias("authority"),
                    F.coalesce("hub", F.lit(0.0)).alias("hub")))


def hits_keep_old(graph: Graph, rounds: int, seeds: DataFrame,
                  first: tuple[str, str], second: tuple[str, str],
                  divisor: Callable[[DataFrame, str], float],
                  normalize: bool,
                  on_round: Callable[[int, DataFrame], DataFrame] | None = None,
                  start_round: int = 0) -> DataFrame:
    """Two-slot HITS where vertices without messages keep their old value.

    ``seeds``: ``id, s1, s2`` for every vertex. ``first`` and ``second`` are
    ``(slot, direction)`` with direction ``"to_src"`` (``A·x``: a vertex with
    out-edges sums over its targets) or ``"to_dst"`` (``Aᵀ·x``). The updated
    slot reads the other slot; ``divisor(sumsq, slot)`` gives the divisor of
    that half-step from the sums of squares of both slots before it (gathered
    while the state is checkpointed). ``on_round(r, state)`` may store
    the state after round ``r`` and return the table to continue from; a run
    resumed with ``start_round = r`` and that state as ``seeds`` ends the same.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    norms = {"s1": F.sum(F.col("s1") * F.col("s1")), "s2": F.sum(F.col("s2") * F.col("s2"))}
    state, sq = materialize_observed(
        seeds.select("id", F.col("s1").cast("double"), F.col("s2").cast("double")), norms)
    for r in range(start_round + 1, rounds + 1):
        for slot, direction in (first, second):
            other = "s2" if slot == "s1" else "s1"
            d = divisor(sq, slot)
            x = state.select("id", F.col(other).alias("v"))
            msgs = graph.sum_to_src(x, ["v"]) if direction == "to_src" else graph.sum_to_dst(x, ["v"])
            upd = msgs.select("id", (F.col("v") / F.lit(d)).alias("_new"))
            state, sq = materialize_observed(state.join(upd.hint("merge"), "id", "left")
                                             .withColumn(slot, F.coalesce(F.col("_new"), F.col(slot)))
                                             .select("id", "s1", "s2"), norms)
        if on_round is not None:
            state = on_round(r, state)
            sq = {k: v ** 2 for k, v in l2_norms(state, ["s1", "s2"]).items()}
    if normalize:
        state = scale(state, l2_norms(state, ["s1", "s2"]))
    return state


# -- presets ---------------------------------------------------------------

def _seed(graph: Graph, col: str, factor: float = 1.0) -> DataFrame:
    return graph.degrees.select("id", (F.col(col).cast("double") * F.lit(factor)).alias("v"))


def hits_spectral(graph: Graph, rounds: int, threshold: int, normalize: bool = True,
                  sigma_t: float | None = None) -> DataFrame:
    """Degree seeds, ``authority = Aᵀ·hub/σt`` then ``hub = A·authority/σt``.

    ``σt`` (estimated on the graph pruned at ``threshold``) and ``√N`` are
    constant divisors; seeds are ``in/(√N·σt)`` and ``out/(√N·σt)``. Raises when
    the pruned graph has no edge. With ``normalize`` the constants cancel.
    """
    graph.require_edges("spectral HITS")
    st = sigma_t if sigma_t is not None else pruned_singular_value(graph, threshold)
    c = 1.0 / (math.sqrt(graph.n_vertices) * st)
    return hits_power(graph, rounds, seed_hub=_seed(graph, "out_degree", c),
                      seed_authority=_seed(graph, "in_degree", c), first="authority",
                      divisor=st, normalize=normalize)


def hits_classic(graph: Graph, rounds: int, tol: float | None = None) -> DataFrame:
    """Degree seeds; hub step first; each new vector divided by its own norm.

    Dividing every new vector by its norm leaves the same unit vectors as
    dividing only the final ones, so this runs with rescaling at checkpoints
    (every second round) instead of a norm job per half-step.
    """
    return hits_power(graph, rounds, seed_authority=_seed(graph, "in_degree"),
                      seed_hub=_seed(graph, "out_degree"), first="hub", divisor=1.0,
                      normalize=True, tol=tol)


def hits_sqrt_n(graph: Graph, rounds: int = 30) -> DataFrame:
    """Unit seeds, constant divisor ``√N``, final normalisation."""
    return hits_power(graph, rounds, first="authority",
                      divisor=math.sqrt(max(graph.n_vertices, 1)), normalize=True)


def hits_gramian(graph: Graph, rounds: int = 50, threshold: int = 1,
                 normalize: bool = True) -> tuple[DataFrame, float]:
    """Unit seeds divided by ``λ = σt²`` (top co-citation eigenvalue).

    Returns the scores and ``λ``. Without ``normalize`` the scores keep the size that
    the divisions leave them.
    """
    lam = pruned_singular_value(graph, threshold) ** 2
    return hits_power(graph, rounds, first="authority", divisor=lam, normalize=normalize), lam


def hits_library(graph: Graph, rounds: int = 10, threshold: int = 0, normalize: bool = True) -> DataFrame:
    """Unit seeds and the divisor ``σt²`` of the graph pruned at ``threshold`` (0: the whole graph).

    Raises when the pruned graph has no edge. Without ``normalize`` the divisor shows in the scores.
    """
    graph.require_edges("HITS")
    sigma = pruned_singular_value(graph, threshold) if threshold > 0 else top_singular_value(graph)
    return hits_power(graph, rounds, first="authority", divisor=sigma ** 2, normalize=normalize)


def hits_spectral_sweep(graph: Graph, rounds: int, thresholds: list[int]) -> DataFrame:
    """``threshold, sigma, id, authority, hub``: unnormalised spectral HITS for several thresholds.

    ``σt`` only divides: once in each seed and once per half-step. One run without it serves all
    thresholds, and each gets its scores by one factor per column. Thresholds that leave no edge are left out.
    """
    sigmas = {t: s for t, s in top_singular_values(graph, thresholds).items() if s}
    raw = hits_power(graph, rounds, seed_hub=_seed(graph, "out_degree", 1.0 / math.sqrt(max(graph.n_vertices, 1))),
                     first="authority", divisor=1.0, normalize=False)
    each = F.explode(F.array(*[F.struct(F.lit(t).alias("threshold"), F.lit(s).alias("sigma"),
                                        F.lit(s ** -(2.0 * rounds)).alias("by")) for t, s in sigmas.items()])).alias("t")
    if not sigmas:
        return raw.limit(0).select(F.lit(0).alias("threshold"), F.lit(0.0).alias("sigma"), "id", "authority", "hub")
    return raw.select("id", "authority", "hub", each).select(
        "t.threshold", "t.sigma", "id", (F.col("authority") * F.col("t.by")).alias("authority"),
        (F.col("hub") * F.col("t.by") / F.col("t.sigma")).alias("hub"))


def hits_spectral_as_written(graph: Graph, rounds: int, threshold: int,
                             sigma_t: float | None = None) -> DataFrame:
    """Two-slot spectral HITS with stale values kept, columns ``s1, s2``.

    Seeds ``s1 = in/(√N·σt)``, ``s2 = out/(√N·σt)``; each round every vertex with
    an out-edge gets ``s1 = A·s2/σt``, then every vertex with an in-edge gets
    ``s2 = Aᵀ·s1/σt``; others keep their value; final L2 normalisation.
    """
    graph.require_edges("spectral HITS")
    st = sigma_t if sigma_t is not None else pruned_singular_value(graph, threshold)
    c = 1.0 / (math.sqrt(graph.n_vertices) * st)
    seeds = graph.degrees.select("id", (F.col("in_degree") * c).alias("s1"),
                                 (F.col("out_degree") * c).alias("s2"))
    return hits_keep_old(graph, rounds, seeds, ("s1", "to_src"), ("s2", "to_dst"),
                         lambda sumsq, slot: st, normalize=True)


def hits_classic_as_written(graph: Graph, rounds: int) -> DataFrame:
    """Two-slot classic HITS dividing by the previous slot norm, columns ``s1, s2``.

    Seeds ``s1 = out``, ``s2 = in``. Each half-step divides by the L2 norm of
    the slot before its update; vertices without messages keep their value;
    no final normalisation.
    """
    seeds = graph.degrees.select("id", F.col("out_degree").alias("s1"), F.col("in_degree").alias("s2"))

    def norm_of(sumsq: dict, slot: str) -> float:
        n = math.sqrt(sumsq.get(slot) or 0.0)
        return n if n else float("nan")

    return hits_keep_old(graph, rounds, seeds, ("s1", "to_src"), ("s2", "to_dst"),
                         norm_of, normalize=False)


def hits_library_as_written(graph: Graph, rounds: int = 10) -> DataFrame:
    """The library routine's evident arithmetic: both slots follow edges forward.

    Seeds 1; each round ``s1 = Aᵀ·s2/σ²`` then ``s2 = Aᵀ·s1/σ²`` for vertices
    with in-edges, others keep their value; no normalisation.
    """
    graph.require_edges("HITS")
    lam = top_singular_value(graph) ** 2
    seeds = graph.degrees.select("id", F.lit(1.0).alias("s1"), F.lit(1.0).alias("s2"))
    return hits_keep_old(graph, rounds, seeds, ("s1", "to_dst"), ("s2", "to_dst"),
                         lambda sumsq, slot: lam, normalize=False)


def hits_until_converged(graph: Graph, tol: float = 1e-10, max_rounds: int = 2000) -> DataFrame:
    """The dominant singular pair: unit authority and ``hub = A·authority/σ``.

    Normalised power iteration from unit seeds until the largest change of
    either vector in a round falls below ``tol`` times the remaining
    contraction estimate.
    """
    graph.require_edges("HITS")
    ones = graph.degrees.select("id", F.lit(1.0 / math.sqrt(graph.n_vertices)).alias("v"))
    auth_prev, hub = None, ones
    changes: list[float] = []
    for _ in range(max_rounds):
        raw_a = materialize(graph.sum_to_dst(hub, ["v"]))
        auth = scale(raw_a, l2_norms(raw_a, ["v"]))
        raw_h = materialize(graph.sum_to_src(auth, ["v"]))
        hub_new = scale(raw_h, l2_norms(raw_h, ["v"]))
        if auth_prev is not None:
            changes.append(_max_change(auth_prev, auth))
        auth_prev, hub = auth, hub_new
        if changes and changes[-1] <= tol * 1e-3:
            break
        if len(changes) >= 3 and 0 < changes[-1] < changes[-2]:
            # Geometric convergence: the remaining error is about change·r/(1−r).
            ratio = changes[-1] / changes[-2]
            if changes[-1] * ratio / (1.0 - ratio) < tol:
                break
    else:
        raise ArithmeticError(f"scores did not converge in {max_rounds} rounds")
    return _assemble(graph, auth_prev, hub)


def _max_change(a: DataFrame, b: DataFrame) -> float:
    joined = a.select("id", F.col("v").alias("a")).join(
        b.select("id", F.col("v").alias("b")), "id", "full")
    diff = F.abs(F.coalesce("a", F.lit(0.0)) - F.coalesce("b", F.lit(0.0)))
    return float(joined.agg(F.max(diff)).first()[0] or 0.0)


def convergence_trace(graph: Graph, rounds: int = 20) -> list[tuple[int, float, float, float]]:
    """Per round: max authority change, max hub change, and ``‖A·a_r‖``.

    Starts from ``a0 = h0 = 1/√N``; ``a_r = unit(Aᵀ·h_{r−1})``,
    ``h_r = unit(A·a_r)``; ``‖A·a_r‖`` is a lower estimate of σ.
    """
    graph.require_edges("HITS")
    start = graph.degrees.select("id", F.lit(1.0 / math.sqrt(graph.n_vertices)).alias("v"))
    a_prev, h_prev = start, start
    out = []
    for r in range(1, rounds + 1):
        # Dividing by a norm is left to whatever reads the vector, so each is stored once.
        raw_a, m = materialize_observed(graph.sum_to_dst(h_prev, ["v"]), _sumsq())
        a = scale(raw_a, {"v": _root(m)})
        raw_h, m = materialize_observed(graph.sum_to_src(a, ["v"]), _sumsq())
        sigma_est = _root(m)
        h = scale(raw_h, {"v": sigma_est})
        out.append((r, _max_change(a_prev, a), _max_change(h_prev, h), sigma_est))
        a_prev, h_prev = a, h
    return out


__all__ = [
    "EmptyGraphError", "hits_power", "hits_keep_old", "hits_spectral", "hits_classic",
    "hits_sqrt_n", "hits_gramian", "hits_library", "hits_spectral_as_written",
    "hits_spectral_sweep", "hits_classic_as_written", "hits_library_as_written", "hits_until_converged",
    "convergence_trace",
]


def hits_many(graph: Graph, runs: dict[str, dict],
              on_done: Callable[[str, DataFrame], None]) -> None:
    """Run several zero-fill, authority-first HITS runs in one loop.

    ``runs`` maps a name to settings: ``seed_hub`` (Column over the degree
    table, default 1), ``divisor`` (constant), ``rounds``, ``normalize`` and
    ``tol`` (optional early stop on unit-length change). ``hub_first=True``
    runs hub-first classic HITS from in-degree authority seeds: its first hub
    is ``A·in_degree``, and each round reports the hub computed before the
    round's authority. Every run is one vector column, so each half-step joins
    the edges once for all runs. When a run reaches its round count or
    converges, ``on_done(name, scores)`` gets its ``id, authority, hub`` table.
    """
    names = list(runs)
    cols = {n: f"v{i}" for i, n in enumerate(names)}
    hub = graph.degrees.select(
        "id", *[(runs[n].get("seed_hub", F.lit(1.0))).cast("double").alias(cols[n]) for n in names])
    first = [n for n in names if runs[n].get("hub_first")]
    if first:
        indeg = graph.degrees.select("id", *[F.col("in_degree").cast("double").alias(cols[n]) for n in first])
        h1 = graph.sum_to_src(indeg, [cols[n] for n in first])
        hub = (hub.drop(*[cols[n] for n in first]).join(h1, "id", "left")
               .select("id", *[F.coalesce(F.col(cols[n]), F.lit(0.0)).alias(cols[n]) for n in names]))
    hub = materialize(hub)
    earlier = hub
    active = {n for n in names if runs[n]["rounds"] >= 1}
    previous_unit: dict[str, float] = {}
    prev_hub = None
    r = 0
    while active:
        r += 1
        live = sorted(active, key=names.index)
        lc = [cols[n] for n in live]
        x = hub.select("id", *[(F.col(cols[n]) / F.lit(runs[n]["divisor"])).alias(cols[n]) for n in live])
        # The authority vector feeds this round's hub step and, for a run that ends here, its output.
        auth = graph.held(graph.sum_to_dst(x, lc))
        y = auth.select("id", *[(F.col(cols[n]) / F.lit(runs[n]["divisor"])).alias(cols[n]) for n in live])
        new_hub, sq = materialize_observed(graph.sum_to_src(y, lc), {c: F.sum(F.col(c) * F.col(c)) for c in lc})
        norms = {n: math.sqrt(sq.get(cols[n]) or 0.0) for n in live}
        done = set()
        changes = {}
        tol_runs = [n for n in live if runs[n].get("tol") is not None]
        if tol_runs and prev_hub is not None:
            j = new_hub.select("id", *[F.col(cols[n]).alias(f"n_{cols[n]}") for n in tol_runs]).join(
                prev_hub.select("id", *[F.col(cols[n]).alias(f"o_{cols[n]}") for n in tol_runs]), "id", "full")
            row = j.agg(*[F.max(F.abs(
                F.coalesce(F.col(f"n_{cols[n]}"), F.lit(0.0)) / F.lit(norms[n] or 1.0)
                - F.coalesce(F.col(f"o_{cols[n]}"), F.lit(0.0)) / F.lit(previous_unit.get(n) or 1.0)))
                .alias(cols[n]) for n in tol_runs]).first()
            changes = {n: float(row[cols[n]] or 0.0) for n in tol_runs}
        for n in live:
            if r >= runs[n]["rounds"] or (n in changes and changes[n] <= runs[n]["tol"]):
                done.add(n)
        for n in sorted(done, key=names.index):
            c = cols[n]
            reported_hub = earlier if runs[n].get("hub_first") else new_hub
            scores = _assemble(graph, auth.select("id", F.col(c).alias("v")),
                               reported_hub.select("id", F.col(c).alias("v")))
            if runs[n].get("normalize", True):
                scores = scale(scores, l2_norms(scores, ["authority", "hub"]))
            on_done(n, scores)
        active -= done
        # Normalised runs carry a unit-length hub into the next round; the
        # others keep their exact magnitude.
        keep = [n for n in live if n in active]
        hub = new_hub.select("id", *[
            (F.col(cols[n]) / F.lit(norms[n]) if runs[n].get("normalize", True) and norms[n] else F.col(cols[n]))
            .alias(cols[n]) for n in keep])
        prev_hub = new_hub
        earlier = hub
        previous_unit = {n: norms[n] for n in keep}
