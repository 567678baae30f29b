"""Queries over the crawled link graph (``links`` and ``nodes`` tables).

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds the
tables as ``<name>.parquet``, and returns a DataFrame. The edge table is always
the clean one: per ``link_id`` the latest delivery, links without both
endpoints dropped, each remaining link one edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.columns import week_start
from linkrank.jobs.history import ScoreHistory
from linkrank.operators import graph as G
from linkrank.operators import hits as H
from linkrank.operators import matrix as M
from linkrank.operators.pagerank import pagerank as run_pagerank
from linkrank.operators.pagerank import scaled_to_vertex_count
from linkrank.operators.propagate import EmptyGraphError, Graph, l2_norms
from linkrank.operators.skew import lookup
from linkrank.plans.common import latest_prior_scores, link_graph, links_edges, surrogate_ids
from linkrank.session import materialize, materialize_adaptively, work_path
from linkrank.sources.links import link_edges, write_clean_edges
from linkrank.sources.tables import read_links, read_nodes, read_table

PRUNE_THRESHOLD = 10
SPECTRAL_ROUNDS = 5
SPECTRAL_THRESHOLDS = [1, 10, 100, 1000]
SWEEP_THRESHOLDS = [0, 1, 2, 5, 10, 20, 50, 100, 1000, 10000]
TOP_K = 100


# -- edge table and graph structure ------------------------------------------

def clean_link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean edge table: one row per link with its latest delivered record.

    The rows are read from ``edges`` in a new folder; ``quarantine`` beside it holds the
    links whose latest record lacks ``src`` or ``dst``.
    """
    path = work_path(spark, "clean-links")
    return write_clean_edges(read_links(spark, data_dir), f"{path}/edges", f"{path}/quarantine")


def weighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ordered page pair with the number of links between them."""
    return G.weighted_edges(links_edges(spark, data_dir)).select(
        "src", "dst", F.col("weight").cast("long"))


def vertex_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every endpoint, and whether it is a crawled page."""
    ids = G.vertices(G.weighted_edges(links_edges(spark, data_dir)))
    crawled = read_nodes(spark, data_dir, ["node_id"]).select(
        F.col("node_id").alias("id"), F.lit(True).alias("c"))
    return (ids.join(crawled, "id", "left")
            .select("id", F.coalesce("c", F.lit(False)).alias("crawled")))


def vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact vertex, edge and distinct-pair counts."""
    w = materialize(G.weighted_edges(links_edges(spark, data_dir)))
    pairs = w.agg(F.count(F.lit(1)).alias("pairs"), F.sum("weight").alias("edges")).first()
    vertices = G.vertices(w).count()
    return spark.createDataFrame([(vertices, int(pairs["edges"] or 0), int(pairs["pairs"]))],
                                 "vertices long, edges long, pairs long")


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-, out- and total degree of every vertex."""
    return G.degrees(G.weighted_edges(links_edges(spark, data_dir)))


def in_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted sources of each vertex's in-edges, one entry per edge."""
    w = materialize(G.weighted_edges(links_edges(spark, data_dir)))
    return G.in_neighbors(w, G.degrees(w))


def out_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted targets of each vertex's out-edges, one entry per edge."""
    w = materialize(G.weighted_edges(links_edges(spark, data_dir)))
    return G.out_neighbors(w, G.degrees(w))


def pruned_vertices(spark: SparkSession, data_dir: str, threshold: int = PRUNE_THRESHOLD) -> DataFrame:
    """Vertices of degree ≥ threshold, with their whole-graph degree."""
    deg = G.degrees(G.weighted_edges(links_edges(spark, data_dir)))
    return deg.filter(F.col("degree") >= threshold).select("id", "degree")


def pruned_edges(spark: SparkSession, data_dir: str, threshold: int = PRUNE_THRESHOLD) -> DataFrame:
    """Weighted edges whose two ends both have degree ≥ threshold."""
    g = link_graph(spark, data_dir, levels=True)
    return g.edges.filter(F.col("level") >= threshold).select("src", "dst", F.col("weight").cast("long"))


def vertex_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pure source, pure sink or inner vertex."""
    return G.vertex_roles(G.degrees(G.weighted_edges(links_edges(spark, data_dir))))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex counts per in-degree and per out-degree."""
    return G.degree_distribution(G.degrees(G.weighted_edges(links_edges(spark, data_dir))))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets without a ``nodes`` row: how often, from how many pages, how early."""
    e = links_edges(spark, data_dir, ["crawled_at"])
    nodes = read_nodes(spark, data_dir, ["node_id"]).select(F.col("node_id").alias("dst"))
    uncrawled = e.join(nodes, "dst", "left_anti")
    per_pair = (uncrawled.groupBy("dst", "src")
                .agg(F.count(F.lit(1)).alias("n"), F.min("crawled_at").alias("first")))
    return (per_pair.groupBy(F.col("dst").alias("id"))
            .agg(F.sum("n").cast("long").alias("in_degree"),
                 F.count(F.lit(1)).cast("long").alias("linking_pages"),
                 F.min("first").alias("first_linked_at")))


# -- HITS ---------------------------------------------------------------------

def degree_seeded_hits(graph: Graph, rounds: int = SPECTRAL_ROUNDS) -> DataFrame:
    """Textbook HITS from degree seeds, authority step first, normalised."""
    seed = graph.degrees.select("id", F.col("out_degree").cast("double").alias("v"))
    return H.hits_power(graph, rounds, seed_hub=seed, first="authority", divisor=1.0, normalize=True)


def hits_spectral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship ranking: spectral HITS, 5 rounds, σ estimated on the graph pruned at 10."""
    g = link_graph(spark, data_dir, levels=True)
    return H.hits_spectral(g, SPECTRAL_ROUNDS, PRUNE_THRESHOLD)


def hits_spectral_unnormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spectral HITS without the final normalisation (σt and N show in the scores)."""
    g = link_graph(spark, data_dir, levels=True)
    return H.hits_spectral(g, SPECTRAL_ROUNDS, PRUNE_THRESHOLD, normalize=False)


def hits_spectral_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-slot spectral HITS: s1 sums over out-links, s2 over in-links, stale values kept."""
    g = link_graph(spark, data_dir, levels=True)
    return H.hits_spectral_as_written(g, SPECTRAL_ROUNDS, PRUNE_THRESHOLD)


def hits_classic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classic HITS: hub step first, each vector divided by its own norm, 5 rounds."""
    return H.hits_classic(link_graph(spark, data_dir), SPECTRAL_ROUNDS)


def hits_classic_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-slot classic HITS: each half-step divides by the norm of the slot before it."""
    return H.hits_classic_as_written(link_graph(spark, data_dir), SPECTRAL_ROUNDS)


def hits_sqrt_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit seeds, divisor √N, 30 rounds, normalised."""
    return H.hits_sqrt_n(link_graph(spark, data_dir), 30)


def hits_gramian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit seeds divided by the top co-citation eigenvalue (pruned at 1), 50 rounds."""
    g = link_graph(spark, data_dir, levels=True)
    scores, lam = H.hits_gramian(g, 50, 1)
    return scores.withColumn("divisor", F.lit(lam))


def hits_library_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both half-steps follow edges forward, divided by σ², old values kept, 10 rounds."""
    return H.hits_library_as_written(link_graph(spark, data_dir), 10)


def hits_library_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a held graph: unit seeds, divisor σ², 10 rounds, normalised."""
    return H.hits_library(link_graph(spark, data_dir), 10)


def hits_library_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit seeds, 10 rounds divided by σ² of the graph pruned at 10, raw scores."""
    g = link_graph(spark, data_dir, levels=True)
    return H.hits_library(g, 10, PRUNE_THRESHOLD, normalize=False)


def hits_spectral_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnormalised spectral HITS, 5 rounds, for pruning thresholds 1 to 1000."""
    return H.hits_spectral_sweep(link_graph(spark, data_dir, levels=True), SPECTRAL_ROUNDS, SPECTRAL_THRESHOLDS)


def publish_score_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score history with today's link graph as its newest snapshot.

    A new history starts from ``prior_scores``; the snapshot's time is that of the last delivery of links.
    """
    history = ScoreHistory(spark, work_path(spark, "score-history"))
    history.import_rows(read_table(spark, data_dir, "prior_scores"))
    publish_scores(history, read_links(spark, data_dir, ["link_id", "src", "dst", "ingested_at"]))
    return history.read()


def publish_scores(history: ScoreHistory, links: DataFrame) -> bool:
    """Score the graph of delivered link records and release it; False if these records are released already."""
    record = F.xxhash64("link_id", "src", "dst", "ingested_at")
    seen = links.agg(F.max("ingested_at").alias("as_of"), F.count("*").alias("n"), F.bit_xor(record).alias("a"),
                     F.sum(F.shiftright(record, 24).cast("decimal(38, 0)")).alias("b")).first()
    if not seen["n"]:
        return False

    def score() -> DataFrame:
        return degree_seeded_hits(Graph.prepare(link_edges(links))).withColumnRenamed("id", "node_id")

    return history.publish_snapshot(seen["as_of"], f"{seen['n']} records {seen['a']} {seen['b']}", score)


def hits_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dominant hub and authority vectors of the link graph."""
    return H.hits_until_converged(link_graph(spark, data_dir))


def hits_convergence_trace(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    """Per-round change of normalised HITS and the σ estimate, 20 rounds."""
    rows = H.convergence_trace(link_graph(spark, data_dir), rounds)
    return spark.createDataFrame(
        rows, "round int, authority_change double, hub_change double, sigma_estimate double")


# -- matrices and singular values ---------------------------------------------

def adjacency_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse rows of A: targets and edge counts per source."""
    return M.adjacency_rows(G.weighted_edges(links_edges(spark, data_dir)))


def adjacency_rows_transposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse rows of Aᵀ: sources and edge counts per target."""
    return M.adjacency_rows(G.weighted_edges(links_edges(spark, data_dir)), transposed=True)


def cocitation_gramian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-citation matrix AᵀA of the graph pruned at 10, as entries."""
    return M.cocitation_entries(pruned_edges(spark, data_dir))


def gramian_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruned co-citation matrix as sparse rows."""
    return M.gramian_rows(pruned_edges(spark, data_dir))


def top_singular_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """σ of the link graph's adjacency."""
    sigma = M.top_singular_value(link_graph(spark, data_dir))
    return spark.createDataFrame([(float(sigma),)], "sigma double")


def top_gramian_eigenvalue(spark: SparkSession, data_dir: str) -> DataFrame:
    """λ = σ² of the graph pruned at 1 (raises when it has no edge)."""
    g = link_graph(spark, data_dir, levels=True)
    return spark.createDataFrame([(float(M.pruned_singular_value(g, 1) ** 2),)], "lambda double")


def pruned_singular_value(spark: SparkSession, data_dir: str,
                          threshold: int = PRUNE_THRESHOLD) -> DataFrame:
    """σt at threshold 10 with the size of the pruned subgraph."""
    g = link_graph(spark, data_dir, levels=True)
    sizes = M.pruned_sizes(g, [threshold])[threshold]
    if sizes[1] == 0:
        raise EmptyGraphError(f"pruning at degree {threshold} keeps no edge")
    sigma = M.pruned_singular_value(g, threshold)
    return spark.createDataFrame([(threshold, sizes[0], sizes[1], sigma)],
                                 "threshold int, vertices_kept long, edges_kept long, sigma double")


def singular_value_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pruned σ and subgraph size for a ladder of thresholds, solved together."""
    g = link_graph(spark, data_dir, levels=True)
    sizes = M.pruned_sizes(g, SWEEP_THRESHOLDS)
    sigmas = M.top_singular_values(g, SWEEP_THRESHOLDS)
    rows = [(t, sizes[t][0], sizes[t][1], sigmas[t] if sizes[t][1] else None) for t in SWEEP_THRESHOLDS]
    return spark.createDataFrame(rows, "threshold int, vertices_kept long, edges_kept long, sigma double")


# -- single half-steps on earlier scores --------------------------------------

def authority_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex sums the earlier hub scores of the pages linking to it."""
    g = link_graph(spark, data_dir)
    prior = latest_prior_scores(spark, data_dir).select("id", F.coalesce("hub", F.lit(0.0)).alias("v"))
    msgs = g.sum_to_dst(prior, ["v"])
    return (g.degrees.select("id").join(msgs, "id", "left")
            .select("id", F.coalesce("v", F.lit(0.0)).alias("authority")))


def hub_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex sums the earlier authority scores of the pages it links to."""
    g = link_graph(spark, data_dir)
    prior = latest_prior_scores(spark, data_dir).select("id", F.coalesce("authority", F.lit(0.0)).alias("v"))
    msgs = g.sum_to_src(prior, ["v"])
    return (g.degrees.select("id").join(msgs, "id", "left")
            .select("id", F.coalesce("v", F.lit(0.0)).alias("hub")))


def normalize_prior_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each earlier snapshot's authority and hub columns scaled to unit length."""
    prior = read_table(spark, data_dir, "prior_scores", ["node_id", "as_of", "authority", "hub"]).distinct()
    prior = materialize(prior)
    norms = prior.groupBy("as_of").agg(
        F.sqrt(F.sum(F.col("authority") * F.col("authority"))).alias("na"),
        F.sqrt(F.sum(F.col("hub") * F.col("hub"))).alias("nh"))

    def unit(col: str, norm: str) -> F.Column:
        return F.when(F.col(col).isNull(), F.lit(None).cast("double")) \
            .when(F.coalesce(F.col(norm), F.lit(0.0)) == 0, F.lit(0.0)) \
            .otherwise(F.col(col) / F.col(norm))

    return (prior.join(norms, "as_of")
            .select("node_id", "as_of", unit("authority", "na").alias("authority"),
                    unit("hub", "nh").alias("hub")))


# -- PageRank -------------------------------------------------------------------

def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank, reset 0.15, until no rank changes by more than 0.0001; unscaled."""
    return run_pagerank(link_graph(spark, data_dir))


def pagerank_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank rescaled so the ranks sum to the vertex count."""
    return scaled_to_vertex_count(run_pagerank(link_graph(spark, data_dir)))


# -- reports ----------------------------------------------------------------------

def _top_k(scores: DataFrame, col: str, k: int) -> DataFrame:
    """The k largest scores with their rank; those within 1e-9 of the next count as equal and go by id."""
    scores = materialize(scores)
    last = scores.orderBy(F.col(col).desc()).limit(k).agg(F.min(col)).first()[0] or 0.0
    tied = F.abs(F.col(col) - last) <= 1e-9 * abs(last)
    # At most 2k rows: those above the last place, and the first of those that tie for it.
    top = scores.filter((F.col(col) > last) & ~tied).unionByName(scores.filter(tied).orderBy("id").limit(k))
    order = Window.orderBy(F.col(col).desc(), "id")
    gap = F.lag(col).over(order) - F.col(col) > 1e-9 * F.abs(F.lag(col).over(order))
    level = F.sum(F.col("gap").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (top.withColumn("gap", F.coalesce(gap, F.lit(False))).withColumn("level", level)
            .withColumn("rank", F.row_number().over(Window.orderBy("level", "id")).cast("int"))
            .filter(F.col("rank") <= k).drop("gap", "level"))


def _with_url(top: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    nodes = read_nodes(spark, data_dir, ["node_id", "url"]).withColumnRenamed("node_id", "id")
    return top.join(nodes, "id", "left")


def top_authorities(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k strongest authorities with their page address."""
    scores = degree_seeded_hits(link_graph(spark, data_dir))
    top = _top_k(scores.select("id", "authority"), "authority", k)
    return _with_url(top, spark, data_dir).select("rank", "id", "url", "authority").orderBy("rank")


def top_hubs(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k strongest hubs with their page address."""
    scores = degree_seeded_hits(link_graph(spark, data_dir))
    top = _top_k(scores.select("id", "hub"), "hub", k)
    return _with_url(top, spark, data_dir).select("rank", "id", "url", "hub").orderBy("rank")


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authority, hub and PageRank of every vertex with its address and host."""
    g = link_graph(spark, data_dir)
    hits = materialize(degree_seeded_hits(g))
    ranks = run_pagerank(g).withColumnRenamed("rank", "pagerank")
    nodes = read_nodes(spark, data_dir, ["node_id", "url", "host"]).withColumnRenamed("node_id", "id")
    return (hits.join(ranks, "id").join(nodes, "id", "left")
            .select("id", "url", "host", "authority", "hub", "pagerank"))


def _host_graph(spark: SparkSession, data_dir: str) -> tuple[Graph, DataFrame]:
    """The host-to-host graph (hosts compared case-insensitively) and the ``host`` of each ``id``."""
    e = links_edges(spark, data_dir)
    hosts = read_nodes(spark, data_dir, ["node_id", "host"]).select(
        F.col("node_id").alias("id"), F.lower("host").alias("host"))
    host_ids = surrogate_ids(hosts.select("host"))
    page_host = hosts.join(host_ids.withColumnRenamed("id", "hid"), "host").select("id", "hid")
    with_src = lookup(e.select("src", "dst"), page_host, "src", "hsrc", "hid")
    with_both = lookup(with_src, page_host, "dst", "hdst", "hid")
    host_edges = with_both.filter(F.col("hsrc").isNotNull() & F.col("hdst").isNotNull())
    return Graph.prepare(materialize_adaptively(host_edges.select("hsrc", "hdst")), "hsrc", "hdst"), host_ids


def host_graph_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """HITS on the host-to-host graph."""
    g, host_ids = _host_graph(spark, data_dir)
    return degree_seeded_hits(g).join(host_ids, "id").select("host", "authority", "hub")


def host_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of whole sites, on the host-to-host graph; links within a host count."""
    g, host_ids = _host_graph(spark, data_dir)
    return run_pagerank(g).join(host_ids, "id").select("host", "rank")


def pagerank_personalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank whose reset mass goes only to pages last labelled as not spam.

    Spam that no trusted page leads to gets rank 0. Of labels given at the same time a
    review counts before a report, a rule and anything else, then spam before not spam.
    """
    source = F.element_at(F.create_map(*[F.lit(x) for x in ("review", 3, "report", 2, "rule", 1)]), F.col("source"))
    labels = read_table(spark, data_dir, "node_labels", ["node_id", "is_spam", "source", "labeled_at"])
    last = labels.filter(F.col("is_spam").isNotNull()).groupBy(F.col("node_id").alias("id")).agg(
        F.max(F.struct("labeled_at", F.coalesce(source, F.lit(0)).alias("source"), "is_spam")).alias("last"))
    trusted = materialize(last.filter(F.col("last.is_spam") == 0).select("id"))
    ranks = run_pagerank(link_graph(spark, data_dir), tol=1e-3, trusted=trusted)
    return (ranks.join(trusted.withColumn("trusted", F.lit(True)), "id", "left")
            .select("id", F.coalesce("trusted", F.lit(False)).alias("trusted"), "rank"))


def hits_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """HITS seeded with each page's latest earlier hub score, 5 rounds, normalised."""
    g = link_graph(spark, data_dir)
    seed = latest_prior_scores(spark, data_dir).select("id", F.coalesce("hub", F.lit(0.0)).alias("v"))
    return H.hits_power(g, SPECTRAL_ROUNDS, seed_hub=seed, first="authority", divisor=1.0, normalize=True)


def authority_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current authority against the normalised authority of the latest snapshot."""
    current = degree_seeded_hits(link_graph(spark, data_dir)).select("id", "authority")
    prior = read_table(spark, data_dir, "prior_scores", ["node_id", "as_of", "authority"])
    last = prior.agg(F.max("as_of")).first()[0]
    snap = materialize(prior.filter(F.col("as_of") == F.lit(last)).distinct())
    norm = l2_norms(snap.filter(F.col("authority").isNotNull()), ["authority"])["authority"]
    snap = snap.select(F.col("node_id").alias("id"),
                       (F.col("authority") / F.lit(norm) if norm else F.col("authority") * 0.0)
                       .alias("prior_authority"))
    return (current.join(snap, "id", "full")
            .select("id", "authority", "prior_authority",
                    (F.col("authority") - F.col("prior_authority")).alias("change")))


def top_cocited_pairs(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k page pairs most often linked together from the same pages."""
    return M.top_cocited_pairs(link_graph(spark, data_dir), k)


def weekly_hits_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """HITS computed separately on each crawl week's links, all weeks in one run.

    Each ``(week, page)`` pair becomes one vertex of a single graph whose
    weeks are disconnected components; per-step rescaling by a global constant
    keeps every week's direction, and each week is normalised at the end.
    """
    e = links_edges(spark, data_dir, ["crawled_at"]).filter(F.col("crawled_at").isNotNull())
    e = e.withColumn("week_start", week_start(F.col("crawled_at")))
    keys = (e.select("week_start", F.col("src").alias("page"))
            .unionByName(e.select("week_start", F.col("dst").alias("page"))))
    ids = surrogate_ids(keys)
    src_ids = ids.select("week_start", F.col("page").alias("src"), F.col("id").alias("s"))
    dst_ids = ids.select("week_start", F.col("page").alias("dst"), F.col("id").alias("d"))
    we = e.join(src_ids, ["week_start", "src"]).join(dst_ids, ["week_start", "dst"])
    g = Graph.prepare(materialize_adaptively(we.select("s", "d")), "s", "d")
    seed = g.degrees.select("id", F.col("out_degree").cast("double").alias("v"))
    raw = H.hits_power(g, SPECTRAL_ROUNDS, seed_hub=seed, first="authority", divisor=None, normalize=False)
    scored = materialize(raw.join(ids, "id").select("week_start", F.col("page").alias("id"),
                                                    "authority", "hub"))
    norms = scored.groupBy("week_start").agg(
        F.sqrt(F.sum(F.col("authority") ** 2)).alias("na"), F.sqrt(F.sum(F.col("hub") ** 2)).alias("nh"))
    safe = lambda c, n: F.when(F.col(n) > 0, F.col(c) / F.col(n)).otherwise(F.lit(0.0))
    return (scored.join(norms, "week_start")
            .select("week_start", "id", safe("authority", "na").alias("authority"),
                    safe("hub", "nh").alias("hub")))


def scored_link_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each link with its source's earlier hub and its target's earlier authority."""
    e = links_edges(spark, data_dir)
    prior = materialize(latest_prior_scores(spark, data_dir))
    with_src = lookup(e, prior, "src", "src_hub", "hub")
    return (lookup(with_src, prior, "dst", "dst_authority", "authority")
            .select("link_id", "src", "dst", "src_hub", "dst_authority"))
