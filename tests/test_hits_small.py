"""Hand-worked graphs for every scoring variant, with NumPy as the brute force.

The small graph is ``1→2, 1→3, 2→3``: σ is the golden ratio φ and ``λ = φ²``.
"""

from __future__ import annotations

import math
import time

import numpy as np
import pytest

from linkrank.operators import hits as H
from linkrank.operators import matrix as M
from linkrank.operators.propagate import EmptyGraphError, Graph
from linkrank.session import checkpoint_dir, folder_names, materialize

PHI = (1 + 5 ** 0.5) / 2
LAM = PHI ** 2


def unit(*v):
    a = np.array(v, dtype=float)
    n = np.linalg.norm(a)
    return a / n if n else a


def graph(spark, edges, levels=True, **kw):
    df = spark.createDataFrame(edges, "src long, dst long")
    return Graph.prepare(df, levels=levels, **kw)


def column(df, col, ids):
    got = {r["id"]: r[col] for r in df.collect()}
    return np.array([got[i] for i in ids])


@pytest.fixture(scope="module")
def tri(spark):
    return graph(spark, [(1, 2), (1, 3), (2, 3)])


IDS = [1, 2, 3]


def test_singular_value_is_golden_ratio(tri):
    assert M.top_singular_value(tri) == pytest.approx(PHI, rel=1e-9)


def test_spectral_one_round(tri):
    r = H.hits_spectral(tri, 1, 0)
    assert np.allclose(column(r, "authority", IDS), unit(0, 2, 3))
    assert np.allclose(column(r, "hub", IDS), unit(5, 3, 0))


def test_spectral_as_written_one_round(tri):
    r = H.hits_spectral_as_written(tri, 1, 0)
    assert np.allclose(column(r, "s1", IDS), unit(1 / PHI, 0, 2))
    assert np.allclose(column(r, "s2", IDS), unit(2, 1 / LAM, 1 / LAM))


def test_classic_one_round(tri):
    r = H.hits_classic(tri, 1)
    assert np.allclose(column(r, "authority", IDS), unit(0, 3, 5))
    assert np.allclose(column(r, "hub", IDS), unit(3, 2, 0))


def test_classic_as_written_one_round(tri):
    r = H.hits_classic_as_written(tri, 1)
    assert np.allclose(column(r, "s1", IDS), np.array([3, 2, 0]) / 5 ** 0.5)
    assert np.allclose(column(r, "s2", IDS), np.array([0, 3, 5]) / 5)


def test_sqrt_n_and_library_one_round(tri):
    for r in (H.hits_sqrt_n(tri, 1), H.hits_library(tri, 1)):
        assert np.allclose(column(r, "authority", IDS), unit(0, 1, 2))
        assert np.allclose(column(r, "hub", IDS), unit(3, 2, 0))


def test_gramian_divisor_one_round(tri):
    raw = H.hits_power(tri, 1, divisor=LAM, normalize=False)
    assert np.allclose(column(raw, "authority", IDS), np.array([0, 1, 2]) / LAM)
    assert np.allclose(column(raw, "hub", IDS), np.array([3, 2, 0]) / LAM ** 2)
    scores, lam = H.hits_gramian(tri, 1, 1)
    assert lam == pytest.approx(LAM, rel=1e-9)


def test_library_as_written_one_round(tri):
    r = H.hits_library_as_written(tri, 1)
    assert np.allclose(column(r, "s1", IDS), [1, 1 / LAM, 2 / LAM])
    assert np.allclose(column(r, "s2", IDS), [1, 1 / LAM, (1 + 1 / LAM) / LAM])


def test_normalised_rounds_end_once_scores_stay_the_same(spark, monkeypatch):
    g = graph(spark, [(1, 2), (1, 3), (2, 3), (4, 3), (4, 2), (5, 6)])
    steps = []
    step = Graph.sum_to_dst
    monkeypatch.setattr(Graph, "sum_to_dst", lambda *args: steps.append(1) or step(*args))
    scores = H.hits_power(g, 400, divisor=2.0)
    a = np.zeros((6, 6))
    a[[0, 0, 1, 3, 3, 4], [1, 2, 2, 2, 1, 5]] = 1
    best = np.abs(np.linalg.svd(a)[2][0])
    assert np.allclose(column(scores, "authority", range(1, 7)), best, atol=1e-12)
    assert np.allclose(column(scores, "hub", range(1, 7)), unit(*(a @ best)), atol=1e-12)
    assert len(steps) <= 40


def test_half_steps_send_no_vector_through_the_driver(spark):
    g = graph(spark, [(1, 2), (1, 3), (2, 3)])
    plan = g.sum_to_dst(g.degrees.selectExpr("id", "1.0D AS v"), ["v"])._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_converged(tri):
    r = H.hits_until_converged(tri)
    assert np.allclose(column(r, "authority", IDS), [0, 0.525731, 0.850651], atol=1e-6)
    assert np.allclose(column(r, "hub", IDS), [0.850651, 0.525731, 0], atol=1e-6)


def test_convergence_trace_sigma_estimates_rise_to_sigma(tri):
    trace = H.convergence_trace(tri, 8)
    sig = [t[3] for t in trace]
    assert all(b >= a - 1e-12 for a, b in zip(sig, sig[1:]))
    assert sig[-1] <= PHI + 1e-12 and sig[-1] == pytest.approx(PHI, rel=1e-6)


def test_convergence_trace_stores_each_vector_once(tri, monkeypatch):
    stored = []
    monkeypatch.setattr(H, "materialize", lambda df: stored.append(1) or materialize(df))
    observed = H.materialize_observed
    monkeypatch.setattr(H, "materialize_observed", lambda *args: stored.append(1) or observed(*args))
    assert len(H.convergence_trace(tri, 3)) == 3
    assert len(stored) == 6


# -- edge cases ------------------------------------------------------------------

def test_self_loop(spark):
    g = graph(spark, [(1, 1)])
    assert g.degrees.collect()[0]["degree"] == 2
    assert M.top_singular_value(g) == pytest.approx(1.0)
    r = H.hits_until_converged(g).collect()[0]
    assert r["authority"] == pytest.approx(1.0) and r["hub"] == pytest.approx(1.0)


def test_parallel_edges_weigh(spark):
    g = graph(spark, [(1, 2), (1, 2)])
    assert M.top_singular_value(g) == pytest.approx(2.0)
    assert g.edges.collect()[0]["weight"] == 2


def test_star(spark):
    g = graph(spark, [(0, i) for i in range(1, 5)])
    assert M.top_singular_value(g) == pytest.approx(2.0)
    r = {x["id"]: x for x in H.hits_until_converged(g).collect()}
    assert r[0]["hub"] == pytest.approx(1.0)
    assert all(r[i]["authority"] == pytest.approx(0.5) for i in range(1, 5))
    kept_v, kept_e = M.pruned_sizes(g, [2])[2]
    assert (kept_v, kept_e) == (1, 0)
    with pytest.raises(EmptyGraphError):
        M.pruned_singular_value(g, 2)
    with pytest.raises(EmptyGraphError):
        H.hits_spectral(g, 5, 2)


def test_path_prune_is_one_pass(spark):
    g = graph(spark, [(1, 2), (2, 3), (3, 4)])
    kept = g.edges.filter("level >= 2").select("src", "dst").collect()
    assert [(r["src"], r["dst"]) for r in kept] == [(2, 3)]
    assert M.pruned_singular_value(g, 2) == pytest.approx(1.0)


def test_tied_singular_values(spark):
    g = graph(spark, [(1, 2), (3, 4)])
    r = H.hits_spectral(g, 3, 0)
    auth = sorted(x["authority"] for x in r.collect())
    assert auth == pytest.approx([0, 0, 1 / 2 ** 0.5, 1 / 2 ** 0.5])


def test_relabelling_does_not_change_scores(spark):
    base = [(1, 2), (1, 3), (2, 3), (3, 1), (4, 3)]
    mapping = {1: 0, 2: -5, 3: 2 ** 40, 4: 7}
    a = {x["id"]: (x["authority"], x["hub"]) for x in H.hits_spectral(graph(spark, base), 4, 1).collect()}
    b = {x["id"]: (x["authority"], x["hub"])
         for x in H.hits_spectral(graph(spark, [(mapping[s], mapping[d]) for s, d in base]), 4, 1).collect()}
    for k, v in a.items():
        assert b[mapping[k]] == pytest.approx(v)


def test_empty_graph(spark):
    g = graph(spark, [])
    assert g.n_vertices == 0 and g.n_edges == 0
    with pytest.raises(EmptyGraphError):
        H.hits_spectral(g, 1, 0)
    assert M.top_singular_values(g, [0]) == {0: None}


# -- brute force on random graphs -----------------------------------------------------

def random_edges(seed, n=40, m=160):
    rng = np.random.default_rng(seed)
    # Made-up small graph with parallel edges and self-loops.
    return [(int(a), int(b)) for a, b in zip(rng.integers(0, n, m), rng.integers(0, n, m))]


def dense(edges):
    ids = sorted({x for e in edges for x in e})
    ix = {v: i for i, v in enumerate(ids)}
    a = np.zeros((len(ids), len(ids)))
    for s, d in edges:
        a[ix[s], ix[d]] += 1
    return ids, a


@pytest.mark.parametrize("seed", [1, 2])
def test_sweep_matches_numpy(spark, seed):
    edges = random_edges(seed)
    ids, a = dense(edges)
    deg = a.sum(0) + a.sum(1)
    ts = [0, 2, 5, 8, 12, 1000]
    got = M.top_singular_values(graph(spark, edges), ts)
    for t in ts:
        keep = deg >= t
        sub = a * np.outer(keep, keep)
        if sub.sum() == 0:
            assert got[t] is None
        else:
            assert got[t] == pytest.approx(np.linalg.svd(sub, compute_uv=False)[0], rel=1e-8)


@pytest.mark.parametrize("seed", [3])
def test_power_rounds_match_numpy(spark, seed):
    edges = random_edges(seed)
    ids, a = dense(edges)
    h = a.sum(1)
    for _ in range(4):
        au = a.T @ h
        h = a @ au
    g = graph(spark, edges)
    seed_df = g.degrees.selectExpr("id", "CAST(out_degree AS DOUBLE) AS v")
    r = H.hits_power(g, 4, seed_hub=seed_df, divisor=1.0, normalize=True)
    assert np.allclose(column(r, "authority", ids), au / np.linalg.norm(au))
    assert np.allclose(column(r, "hub", ids), h / np.linalg.norm(h))


def test_heavy_key_split_gives_same_sums(spark):
    # Made-up graph where page 0 emits most links and page 1 receives many.
    edges = [(0, i) for i in range(2, 60)] + [(i, 1) for i in range(2, 40)] + random_edges(5)
    plain = graph(spark, edges, levels=False)
    split = graph(spark, edges, levels=False, max_heavy_keys=10, min_heavy_edges=1)
    assert split.src_heavy is not None and split.dst_heavy is not None
    x = plain.degrees.selectExpr("id", "CAST(id % 7 + 1 AS DOUBLE) AS v")
    for step in ("sum_to_dst", "sum_to_src"):
        p = {r["id"]: r["v"] for r in getattr(plain, step)(x, ["v"]).collect()}
        s = {r["id"]: r["v"] for r in getattr(split, step)(x, ["v"]).collect()}
        assert p.keys() == s.keys()
        assert all(math.isclose(p[k], s[k]) for k in p)


def test_prepared_edges_are_lists_and_vectors_are_computed_once(spark):
    # Made-up graph where page 0 emits most links and page 1 receives many.
    edges = [(0, i) for i in range(2, 60)] + [(i, 1) for i in range(2, 40)]
    g = graph(spark, edges, levels=False, max_heavy_keys=10, min_heavy_edges=20)
    assert g.src_light.count() == len({s for s, _ in edges} - {0}) and g.dst_light.count() == len({d for _, d in edges} - {1})
    assert g.edges.count() == len(set(edges))
    x = g.held(g.sum_to_dst(g.degrees.selectExpr("id", "1D AS v"), ["v"]))
    assert "Exchange" not in x._jdf.queryExecution().executedPlan().toString()


def test_checkpoints_of_past_rounds_are_deleted_during_a_loop(spark):
    folder = checkpoint_dir(spark)
    before = set(folder_names(spark, folder))
    state = spark.range(10)
    for _ in range(40):
        state = materialize(state.selectExpr("id + 1 as id"))
    until = time.time() + 20
    while len(set(folder_names(spark, folder)) - before) > 20 and time.time() < until:
        time.sleep(0.5)
    assert len(set(folder_names(spark, folder)) - before) <= 20
    assert state.agg({"id": "min"}).first()[0] == 40


def test_half_steps_neither_shuffle_nor_sort_the_edges(spark):
    g = graph(spark, random_edges(5), levels=False)
    x = g.degrees.selectExpr("id", "1D AS v")
    threshold, adaptive = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"
    before = {key: spark.conf.get(key) for key in (threshold, adaptive)}
    try:
        spark.conf.set(threshold, "-1")
        spark.conf.set(adaptive, "false")
        for step in (g.sum_to_dst, g.sum_to_src):
            plan = step(x, ["v"])._jdf.queryExecution().executedPlan().toString()
            # The vector is sorted, and the messages are shuffled.
            assert "SortMergeJoin" in plan
            assert plan.count("Sort [") == 1 and plan.count("Exchange hashpartitioning(id") == 1
            assert plan.count("Exchange") <= 2
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_cocitations_in_blocks_of_targets(spark):
    edges = [(0, i) for i in range(2, 60)] + [(0, 5)] + random_edges(5)
    w = graph(spark, edges, levels=False).edges.select("src", "dst", "weight")
    whole = sorted(map(tuple, M.cocitation_entries(w).collect()))
    assert whole == sorted(map(tuple, M.cocitation_entries(w, block=7).collect()))
    assert [r for r in whole if r[0] < r[1]] == sorted(map(tuple, M.cocitation_entries(w, True, 7).collect()))
    ids, a = dense(edges)
    gram = a.T @ a
    assert whole == [(ids[i], ids[j], gram[i, j]) for i in range(len(ids)) for j in range(len(ids)) if gram[i, j]]


def test_cocitations_are_not_shuffled_as_pairs(spark):
    # Made-up graph in which one page links to all others.
    w = graph(spark, [(0, i) for i in range(1, 1501)], levels=False).edges.select("src", "dst", "weight")
    for result in (M.cocitation_entries(w, block=400), M.gramian_rows(w, block=400)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        # Only the groups' lists of targets meet after the join, and nothing is shuffled after the pairs are made.
        assert "Exchange" not in plan.split("FlatMapGroupsInArrow")[0]
    assert M.cocitation_entries(w, block=400).agg({"value": "sum", "*": "count"}).first()[:] == (1500 ** 2, 1500 ** 2)
    rows = M.gramian_rows(w, block=400).collect()
    assert len(rows) == 1500 and all(r["indices"] == list(range(1, 1501)) and set(r["values"]) == {1} for r in rows)


def test_top_cocited_pairs_brute_force(spark):
    edges = random_edges(7, n=25, m=200)
    ids, a = dense(edges)
    g = a.T @ a
    pairs = sorted(((int(g[i, j]), ids[i], ids[j]) for i in range(len(ids)) for j in range(i + 1, len(ids))
                    if g[i, j] > 0), key=lambda t: (-t[0], t[1], t[2]))[:10]
    got = M.top_cocited_pairs(graph(spark, edges), 10).orderBy("rank").collect()
    assert [(r["cocitations"], r["i"], r["j"]) for r in got] == pairs


def test_batched_runs_match_single_runs(spark):
    from pyspark.sql import functions as F
    g = graph(spark, random_edges(11))
    sigma2 = M.pruned_singular_value(g, 2)
    runs = {
        "a": {"divisor": 3.0, "rounds": 4, "normalize": True},
        "b": {"divisor": 5.0, "rounds": 2, "normalize": False},
        "c": {"seed_hub": F.col("out_degree") * F.lit(0.5), "divisor": sigma2, "rounds": 30,
              "normalize": True, "tol": 1e-6},
    }
    got = {}
    H.hits_many(g, runs, lambda n, df: got.__setitem__(n, {r["id"]: r for r in df.collect()}))
    for name, spec in runs.items():
        seed = g.degrees.select("id", (spec.get("seed_hub", F.lit(1.0))).cast("double").alias("v"))
        ref = H.hits_power(g, spec["rounds"], seed_hub=seed, divisor=spec["divisor"],
                           normalize=spec["normalize"], tol=spec.get("tol")).collect()
        for r in ref:
            assert got[name][r["id"]]["authority"] == pytest.approx(r["authority"], rel=1e-9, abs=1e-300)
            assert got[name][r["id"]]["hub"] == pytest.approx(r["hub"], rel=1e-9, abs=1e-300)


def test_batched_classic_matches_classic(spark):
    g = graph(spark, random_edges(13))
    got = {}
    H.hits_many(g, {"c1": {"hub_first": True, "divisor": 1.0, "rounds": 1, "normalize": True},
                    "c4": {"hub_first": True, "divisor": 1.0, "rounds": 4, "normalize": True}},
                lambda n, df: got.__setitem__(n, {r["id"]: r for r in df.collect()}))
    for name, rounds in (("c1", 1), ("c4", 4)):
        for r in H.hits_classic(g, rounds).collect():
            assert got[name][r["id"]]["authority"] == pytest.approx(r["authority"], rel=1e-9, abs=1e-15)
            assert got[name][r["id"]]["hub"] == pytest.approx(r["hub"], rel=1e-9, abs=1e-15)


def test_levels_with_heavy_keys_match_brute_force(spark):
    # Made-up graph with one page emitting many links and one receiving many.
    edges = [(0, i) for i in range(2, 60)] + [(i, 1) for i in range(2, 40)] + random_edges(17)
    g = graph(spark, edges, levels=True, max_heavy_keys=10, min_heavy_edges=1)
    assert g.src_heavy is not None and g.dst_heavy is not None
    deg = {}
    for s, d in edges:
        deg[s] = deg.get(s, 0) + 1
        deg[d] = deg.get(d, 0) + 1
    got = {(r["src"], r["dst"]): (r["weight"], r["level"]) for r in g.edges.collect()}
    pairs = {}
    for s, d in edges:
        pairs[(s, d)] = pairs.get((s, d), 0) + 1
    assert got == {k: (w, min(deg[k[0]], deg[k[1]])) for k, w in pairs.items()}
    ids, a = dense(edges)
    dv = a.sum(0) + a.sum(1)
    keep = dv >= 5
    expected = np.linalg.svd(a * np.outer(keep, keep), compute_uv=False)[0]
    assert M.pruned_singular_value(g, 5) == pytest.approx(expected, rel=1e-8)
