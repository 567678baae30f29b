"""Queries that rank or judge parts of the web graph on their own: its connected
components, groups of pages that link mostly to each other, the pages on a topic,
and its strongest link communities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import hits as H
from linkrank.operators.communities import singular_triplets
from linkrank.operators.components import attach, connected_components, hot_ids
from linkrank.operators.propagate import Graph
from linkrank.plans.common import link_graph, links_edges, surrogate_ids
from linkrank.plans.link_graph import SPECTRAL_ROUNDS
from linkrank.session import materialize_adaptively
from linkrank.sources.links import link_edges
from linkrank.sources.tables import read_nodes, read_table

TOPICS = ("ember", "café")
COMMUNITIES = 5
# Runs of letters and digits.
WORD = r"([\p{L}\p{Nd}]+)"


def all_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``src, dst`` of the edges of ``links`` and of ``template_links``."""
    template = link_edges(read_table(spark, data_dir, "template_links", ["link_id", "src", "dst", "ingested_at"]))
    return links_edges(spark, data_dir).select("src", "dst").unionByName(template.select("src", "dst"))


def _unit_in_groups(scores: DataFrame, group: str) -> DataFrame:
    """``authority`` and ``hub`` divided by their L2 norms within each ``group``; a zero column stays zero."""
    norms = scores.groupBy(F.col(group).alias("id")).agg(F.struct(*[
        F.sqrt(F.sum(F.col(c) * F.col(c))).alias(c) for c in ("authority", "hub")]).alias("norms"))

    def unit(c: str) -> Column:
        return F.when(F.col(f"norms.{c}") > 0, F.col(c) / F.col(f"norms.{c}")).otherwise(F.lit(0.0))

    rows = attach(scores, norms, group, "norms", "norms")
    return rows.select(*[unit(c).alias(c) if c in ("authority", "hub") else F.col(c) for c in scores.columns])


def ranked_components(edges: DataFrame, rounds: int = SPECTRAL_ROUNDS) -> DataFrame:
    """``id, component_id, component_pages, authority, hub``: HITS within each connected component.

    Links never leave a component, so one run over the whole graph ranks all of them. Scores
    are scaled only at the end, each component by itself, which keeps the weak ones exact.
    """
    graph = Graph.prepare(edges)
    seed = graph.degrees.select("id", F.col("out_degree").cast("double").alias("v"))
    raw = H.hits_power(graph, rounds, seed_hub=seed, first="authority", divisor=1.0, normalize=False)
    parts = connected_components(graph.edges).select(
        "id", F.col("component").alias("component_id"), F.col("pages").alias("component_pages"))
    return _unit_in_groups(materialize_adaptively(parts.join(raw, "id")), "component_id")


def component_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hubs and authorities of each connected part of the whole link graph."""
    return ranked_components(all_edges(spark, data_dir))


def farm_candidates(edges: DataFrame, least_pages: int = 3, inside_per_outside: int = 10) -> DataFrame:
    """``id, group_id, group_pages, inside_links, outside_links`` of groups that link mostly to each other.

    A page is reciprocal if at least half of the pages it links to link back. Reciprocal pages
    that link to each other are tied, and tied pages form groups. A group of ``least_pages`` or
    more is a candidate if it has ``inside_per_outside`` times as many links inside as across its border.
    """
    forward = F.col("src") < F.col("dst")
    # Each pair of pages once, with its links in both directions.
    pairs = materialize_adaptively(edges.filter("src <> dst").groupBy(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(
        F.count(F.when(forward, 1)).alias("there"), F.count(F.when(~forward, 1)).alias("back")))
    mutual = (F.col("there") > 0) & (F.col("back") > 0)
    ends = F.explode(F.array(*[F.struct(F.col(end).alias("id"), (F.col(out) > 0).alias("links"), mutual.alias("mutual"))
                               for end, out in (("src", "there"), ("dst", "back"))])).alias("end")
    pages = pairs.select(ends).groupBy("end.id").agg(F.count_if("end.links").alias("linked"), F.count_if("end.mutual").alias("mutual"))
    reciprocal = materialize_adaptively(pages.filter("mutual > 0 and 2 * mutual >= linked").select("id", F.lit(True).alias("reciprocal")))

    tied = pairs.filter(mutual)
    for end in ("src", "dst"):
        tied = attach(tied, reciprocal, end, f"{end}_reciprocal", "reciprocal").filter(f"{end}_reciprocal")
    groups = materialize_adaptively(connected_components(materialize_adaptively(tied.select("src", "dst"))))

    placed = pairs.withColumn("links", F.col("there") + F.col("back"))
    for end, group in (("src", "a"), ("dst", "b")):
        placed = attach(placed, groups, end, group, "component")
    inside = F.col("a") == F.col("b")
    # A link inside counts once; one across a border counts for the group at each end that has one.
    sides = F.when(inside, F.array("a")).otherwise(F.array("a", "b"))
    totals = (placed.select(F.explode(sides).alias("component"), F.coalesce(inside, F.lit(False)).alias("inside"), "links")
              .filter("component is not null").groupBy("component").agg(
        F.sum(F.when(F.col("inside"), F.col("links")).otherwise(0)).alias("inside_links"),
        F.sum(F.when(F.col("inside"), 0).otherwise(F.col("links"))).alias("outside_links")))
    kept = totals.filter(F.col("inside_links") >= inside_per_outside * F.col("outside_links")).select(
        F.col("component").alias("id"), F.struct("inside_links", "outside_links").alias("links"))
    return (attach(groups.filter(F.col("pages") >= least_pages), kept, "component", "links", "links").filter("links is not null")
            .select("id", F.col("component").alias("group_id"), F.col("pages").alias("group_pages"), "links.*"))


def link_farm_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of pages that hardly link to anyone else, for spam review."""
    return farm_candidates(all_edges(spark, data_dir))


def ranked_topics(edges: DataFrame, titles: DataFrame, topics: tuple[str, ...], rounds: int = SPECTRAL_ROUNDS) -> DataFrame:
    """``topic, id, authority, hub``: HITS among the pages on each topic and their neighbours.

    ``titles``: ``id, title``. A page is on a topic if its title holds that word, in any case.
    Pages that link to one on the topic, or that one links to, join in with all edges between
    them. All topics are ranked in one run, each page of a topic being a vertex of its own.
    """
    spark = edges.sparkSession
    named = spark.createDataFrame([(t, t.lower()) for t in topics], "topic string, word string")
    words = titles.select("id", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(WORD)))).alias("word"))
    on_topic = words.join(F.broadcast(named), "word").groupBy("id").agg(F.collect_set("topic").alias("topics"))
    edges = materialize_adaptively(edges.select("src", "dst"))
    hot = {end: hot_ids(edges, end) for end in ("src", "dst")}

    def with_topics(pages: DataFrame) -> DataFrame:
        none = F.array().cast("array<string>")
        rows = edges
        for end in ("src", "dst"):
            rows = attach(rows, pages, end, f"{end}_topics", "topics", hot[end]).withColumn(
                f"{end}_topics", F.coalesce(f"{end}_topics", none))
        return rows

    near = with_topics(materialize_adaptively(on_topic)).withColumn("topics", F.array_union("src_topics", "dst_topics"))
    base = near.select(F.explode("topics").alias("topic"), "src", "dst").select(F.explode(F.array("src", "dst")).alias("id"), "topic")
    members = materialize_adaptively(base.groupBy("id").agg(F.collect_set("topic").alias("topics")))
    inner = materialize_adaptively(with_topics(members).select(
        F.explode(F.array_intersect("src_topics", "dst_topics")).alias("topic"), "src", "dst"))
    ids = surrogate_ids(inner.select("topic", F.explode(F.array("src", "dst")).alias("page")))
    numbered = inner
    for end in ("src", "dst"):
        numbered = numbered.join(ids.select("topic", F.col("page").alias(end), F.col("id").alias(f"{end}_id")), ["topic", end])
    graph = Graph.prepare(materialize_adaptively(numbered.select("src_id", "dst_id")), "src_id", "dst_id")
    seed = graph.degrees.select("id", F.col("out_degree").cast("double").alias("v"))
    raw = H.hits_power(graph, rounds, seed_hub=seed, first="authority", divisor=1.0, normalize=False)
    scores = materialize_adaptively(raw.join(ids, "id").select("topic", F.col("page").alias("id"), "authority", "hub"))
    return _unit_in_groups(scores, "topic")


def topic_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best pages on each of :data:`TOPICS`, as hubs and as authorities."""
    titles = read_nodes(spark, data_dir, ["node_id", "title"]).withColumnRenamed("node_id", "id")
    return ranked_topics(links_edges(spark, data_dir).select("src", "dst"), titles, TOPICS)


def link_communities(spark: SparkSession, data_dir: str, k: int = COMMUNITIES) -> DataFrame:
    """The ``k`` strongest link communities with a hub and an authority score for every page."""
    graph = link_graph(spark, data_dir)
    sigmas, scores = singular_triplets(graph, k)
    each = F.explode(F.arrays_zip(F.array(*[F.lit(i + 1) for i in range(len(sigmas))]).alias("community"),
                                  F.array(*map(F.lit, sigmas)).alias("sigma"), F.col("authority"), F.col("hub"))).alias("c")
    if not sigmas:
        return spark.createDataFrame([], "community int, sigma double, id long, authority double, hub double")
    return scores.select("id", each).select("c.community", "c.sigma", "id", "c.authority", "c.hub")
