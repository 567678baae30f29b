"""Rankings of parts of the web graph against NumPy and plain loops, on graphs made up for the test."""

import random
import re

import numpy as np
import pytest

from linkrank.operators import communities
from linkrank.operators.components import attach, connected_components
from linkrank.operators.propagate import Graph
from linkrank.plans import web_parts as W

EDGES = "src long, dst long"


def matrix(edges):
    ids = sorted({v for e in edges for v in e})
    at = {v: i for i, v in enumerate(ids)}
    a = np.zeros((len(ids), len(ids)))
    for s, d in edges:
        a[at[s], at[d]] += 1
    return ids, a


def hits(edges):
    ids, a = matrix(edges)
    hub = a.sum(1)
    for _ in range(5):
        authority = a.T @ hub
        hub = a @ authority
    return {v: (x, y) for v, x, y in zip(ids, *(c / (np.linalg.norm(c) or 1) for c in (authority, hub)))}


def parts(edges):
    root = {v: v for e in edges for v in e}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for s, d in edges:
        a, b = sorted((find(s), find(d)))
        root[b] = a
    return {v: find(v) for v in root}


@pytest.fixture(scope="module")
def graph_edges():
    """A large part with a hot page, a long chain, small parts, a self-loop and parallel edges."""
    rng = random.Random(6)
    edges = [(1, 1000 + i) for i in range(300)] + [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(500)]
    edges += [(5000 + i, 5001 + i) for i in range(60)] + [(7, 8), (8, 7), (7, 8), (9, 9), (20, 21), (22, 21)]
    rename = dict(zip(range(6000), rng.sample(range(2**62), 6000)))
    return [(rename[a], rename[b]) for a, b in edges]


def test_components_follow_chains_and_hot_pages(spark, graph_edges, monkeypatch):
    monkeypatch.setattr("linkrank.operators.skew.MIN_HEAVY_EDGES", 50)
    monkeypatch.setattr("linkrank.operators.skew.heavy_threshold", lambda n, *rest: 50)
    expected = parts(graph_edges)
    sizes = {c: list(expected.values()).count(c) for c in set(expected.values())}
    got = connected_components(spark.createDataFrame(graph_edges, EDGES)).collect()
    assert sorted((r["id"], r["component"], r["pages"]) for r in got) == sorted((v, c, sizes[c]) for v, c in expected.items())


def test_attached_values_keep_the_size_estimate_near_that_of_the_rows(spark):
    rows = spark.range(1000).selectExpr("id as src", "id + 1 as dst").checkpoint()
    table = spark.range(1000).selectExpr("id", "id * 2 as to").checkpoint()
    hot = spark.range(3)
    for i in range(6):
        rows = attach(rows, table, "src", f"to{i}", "to", hot)
    estimate = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert estimate < 10 ** 9
    assert rows.filter("to5 = 2 * src").count() == 1000


def test_each_component_is_ranked_as_if_alone(spark, graph_edges):
    component = parts(graph_edges)
    expected = {}
    for c in set(component.values()):
        expected |= hits([e for e in graph_edges if component[e[0]] == c])
    got = {r["id"]: r for r in W.ranked_components(spark.createDataFrame(graph_edges, EDGES)).collect()}
    assert got.keys() == expected.keys()
    for v, scores in expected.items():
        assert (got[v]["authority"], got[v]["hub"]) == pytest.approx(scores, rel=1e-9, abs=1e-12)
        assert got[v]["component_id"] == component[v]


def farms(edges):
    edges = [e for e in edges if e[0] != e[1]]
    links = set(edges)
    out = {}
    for s, d in links:
        out.setdefault(s, set()).add(d)
    good = {s for s, to in out.items() if 2 * sum((d, s) in links for d in to) >= len(to)}
    group = parts([(s, d) for s, d in links if s in good and d in good and (d, s) in links])
    for g in set(group.values()):
        pages = [v for v in group if group[v] == g]
        inside = sum(group.get(s) == g and group.get(d) == g for s, d in edges)
        outside = sum((group.get(s) == g) != (group.get(d) == g) for s, d in edges)
        if len(pages) >= 3 and 10 * outside <= inside:
            yield from ((v, g, len(pages), inside, outside) for v in pages)


def test_link_farms_equal_a_plain_search(spark):
    rng = random.Random(9)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(700)]
    for farm in range(8):
        pages = range(1000 + 20 * farm, 1000 + 20 * farm + rng.randrange(2, 9))
        edges += [(a, b) for a in pages for b in pages if rng.random() < 0.9] * rng.choice([1, 3])
        edges += [(rng.choice(pages), rng.randrange(200)) for _ in range(farm)]
    edges += [(1000, 1020)] * 2 + [(1020, 1000)]
    got = [tuple(r) for r in W.farm_candidates(spark.createDataFrame(edges, EDGES)).collect()]
    assert len({r[1] for r in got}) > 1
    assert sorted(got) == sorted(farms(edges))


def test_topics_are_ranked_among_their_neighbours(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(160)]
    titles = [(1, "Ember glow"), (2, "emberglow"), (3, "CAFÉ-ember!"), (4, "cafe"), (5, None), (6, "Un café2"), (7, "le café"), (99, "ember")]
    got = {(r["topic"], r["id"]): (r["authority"], r["hub"]) for r in W.ranked_topics(
        spark.createDataFrame(edges, EDGES), spark.createDataFrame(titles, "id long, title string"), W.TOPICS).collect()}
    expected = {}
    for topic in W.TOPICS:
        roots = {i for i, t in titles if topic in re.findall(r"[^\W_]+", (t or "").lower())}
        base = roots | {v for e in edges if roots & set(e) for v in e}
        expected |= {(topic, v): s for v, s in hits([e for e in edges if set(e) <= base]).items()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], rel=1e-9, abs=1e-12) for k in expected)


@pytest.mark.parametrize("kind", ["web", "repeated values", "few values"])
def test_communities_are_singular_vectors(spark, graph_edges, kind, monkeypatch):
    monkeypatch.setattr(communities, "MOST_COLUMNS", 24)
    if kind == "web":
        edges = graph_edges
    elif kind == "repeated values":
        edges = [(100 * g + a, 100 * g + b) for g in range(6) for a in range(4) for b in range(4, 7 + (g == 5))] + [(3, 3)]
    else:
        edges = [(1, 2), (1, 3), (5, 6)]
    ids, a = matrix(edges)
    sigmas = np.linalg.svd(a, compute_uv=False)
    sigmas = sigmas[sigmas > 1e-9][:5]
    found, scores = communities.singular_triplets(Graph.prepare(spark.createDataFrame(edges, EDGES)), 5)
    assert found == pytest.approx(sigmas, rel=1e-6)
    rows = {r["id"]: r for r in scores.collect()}
    authority, hub = (np.array([rows[v][c] for v in ids]) for c in ("authority", "hub"))
    for x, y, product in ((authority, hub, a @ authority), (hub, authority, a.T @ hub)):
        assert np.allclose(x.T @ x, np.eye(len(found)), atol=1e-5)
        assert (np.linalg.norm(product - y * found, axis=0) <= 1e-4 * np.array(found)).all()


def test_community_vectors_stay_with_their_vertices(spark, graph_edges, monkeypatch):
    plans, compute = [], communities.materialize

    def noted(table):
        out = compute(table)
        if out.columns == ["id", "q"]:
            plans.append(out.groupBy("id").count()._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(communities, "materialize", noted)
    communities.singular_triplets(Graph.prepare(spark.createDataFrame(graph_edges, EDGES)), 2)
    # The last table holds the result, which is not multiplied again.
    assert len(plans) > 2 and not any("Exchange" in plan for plan in plans[:-1])
