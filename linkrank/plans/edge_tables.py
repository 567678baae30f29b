"""Scoring any edge table ``src, dst`` (one row per edge).

These are the entry points for graphs that do not come from the crawl tables:
a caller builds its own edge DataFrame and gets scores, singular values or
PageRank back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkrank.operators import hits as H
from linkrank.operators import matrix as M
from linkrank.operators.pagerank import pagerank
from linkrank.operators.propagate import EmptyGraphError, Graph
from linkrank.plans.link_graph import degree_seeded_hits


def spectral_scores(edges: DataFrame, rounds: int, threshold: int) -> DataFrame:
    """Normalised degree-seeded HITS; σt of the graph pruned at ``threshold`` is
    estimated first and the run fails if that graph has no edge."""
    g = Graph.prepare(edges, levels=True)
    M.pruned_singular_value(g, threshold)
    return degree_seeded_hits(g, rounds)


def singular_values(edges: DataFrame, thresholds: list[int]) -> dict[int, float | None]:
    """σ of the whole graph (threshold 0) and of each pruned subgraph."""
    g = Graph.prepare(edges, levels=True)
    if g.n_edges == 0:
        return {t: None for t in thresholds}
    return M.top_singular_values(g, thresholds)


def pruned_summary(edges: DataFrame, threshold: int) -> tuple[int, int, float]:
    """``(vertices_kept, edges_kept, σt)``; raises when no edge is kept."""
    g = Graph.prepare(edges, levels=True)
    kept_v, kept_e = M.pruned_sizes(g, [threshold])[threshold]
    if kept_e == 0:
        raise EmptyGraphError(f"pruning at degree {threshold} keeps no edge")
    return kept_v, kept_e, M.pruned_singular_value(g, threshold)


def pagerank_scores(edges: DataFrame, tol: float = 1e-4) -> DataFrame:
    """Unscaled PageRank (reset 0.15) of every vertex."""
    return pagerank(Graph.prepare(edges), tol=tol)


def spectral_as_written(edges: DataFrame, rounds: int, threshold: int) -> DataFrame:
    """Two-slot spectral HITS with stale values kept (``s1, s2``; see ``hits_spectral_as_written``)."""
    return H.hits_spectral_as_written(Graph.prepare(edges, levels=True), rounds, threshold)


def classic_as_written(edges: DataFrame, rounds: int) -> DataFrame:
    """Two-slot classic HITS dividing by the previous slot norm (``s1, s2``)."""
    return H.hits_classic_as_written(Graph.prepare(edges), rounds)
