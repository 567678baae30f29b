"""Releases of the score history, restarts between output folders, and scores that show their divisor.

All scores, links and pages here are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from linkrank.jobs.history import ScoreHistory
from linkrank.operators import hits as H
from linkrank.operators.propagate import EmptyGraphError, Graph
from linkrank.plans.link_graph import publish_scores

PRIOR = "node_id long, as_of timestamp, authority double, hub double"
LINKS = "link_id long, src long, dst long, ingested_at timestamp"
OLD, NEW = datetime(2026, 8, 1), datetime(2026, 9, 1)


def rows(history):
    return sorted((r.node_id, r.as_of, r.authority, r.hub) for r in history.read().collect())


def test_release_is_whole_or_absent_and_repeats_change_nothing(spark, scratch):
    history = ScoreHistory(spark, f"{scratch}/history")
    assert rows(history) == []
    prior = [(1, OLD, 0.5, None), (1, OLD, 0.5, None), (2, OLD, 0.1, 0.2), (9, NEW, 7.0, 7.0)]
    history.import_rows(spark.createDataFrame(prior, PRIOR))
    kept = [(1, OLD, 0.5, None), (2, OLD, 0.1, 0.2)]
    links = spark.createDataFrame([(1, 1, 2, OLD), (2, 1, 3, NEW), (2, 1, 3, NEW), (3, None, 3, NEW)], LINKS)

    def fail():
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        history.publish_snapshot(NEW, "other", fail)
    assert rows(history) == sorted([*kept, prior[3]])

    assert publish_scores(history, links)
    first = rows(history)
    half = pytest.approx(0.5 ** 0.5)
    assert [r[:2] for r in first] == [(1, OLD), (1, NEW), (2, OLD), (2, NEW), (3, NEW)]
    assert [r[2:] for r in first if r[1] == NEW] == [(0, 1), (half, 0), (half, 0)]
    assert not publish_scores(history, links)
    assert len(history.catalogue()) == 2 and rows(history) == first

    # Corrected records of the same time replace that snapshot alone.
    assert publish_scores(history, links.filter("link_id <> 1"))
    assert rows(history) == sorted([*kept, (1, NEW, 0.0, 1.0), (3, NEW, 1.0, 0.0)])
    assert not publish_scores(history, links.limit(0))


def test_divisors_of_pruned_graphs_show_in_raw_scores(spark):
    rng = np.random.default_rng(3)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 12, (60, 2))] + [(50, 51), (1, 50)]
    ids = sorted({v for e in edges for v in e})
    a = np.zeros((len(ids), len(ids)))
    for s, d in edges:
        a[ids.index(s), ids.index(d)] += 1
    degree = a.sum(0) + a.sum(1)
    graph = Graph.prepare(spark.createDataFrame(edges, "src long, dst long"), levels=True)

    def sigma(t):
        return np.linalg.svd(a * np.outer(degree >= t, degree >= t), compute_uv=False)[0]

    authority = hub = np.ones(len(ids))
    for _ in range(4):
        authority = a.T @ hub / sigma(11) ** 2
        hub = a @ authority / sigma(11) ** 2
    got = {r["id"]: r for r in H.hits_library(graph, 4, 11, normalize=False).collect()}
    assert np.allclose([(got[i]["authority"], got[i]["hub"]) for i in ids], np.array([authority, hub]).T, rtol=1e-6, atol=0)
    with pytest.raises(EmptyGraphError):
        H.hits_library(graph, 4, 1000)

    got = {(r["threshold"], r["id"]): r for r in H.hits_spectral_sweep(graph, 5, [1, 11, 1000]).collect()}
    assert {t for t, _ in got} == {1, 11}
    for t in (1, 11):
        hub = a.sum(1) / len(ids) ** 0.5 / sigma(t)
        for _ in range(5):
            authority = a.T @ hub / sigma(t)
            hub = a @ authority / sigma(t)
        assert np.allclose([(got[t, i]["authority"], got[t, i]["hub"]) for i in ids], np.array([authority, hub]).T, rtol=1e-6, atol=0)
        assert got[t, 1]["sigma"] == pytest.approx(sigma(t), rel=1e-6)
