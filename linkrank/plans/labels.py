"""Spam labels: consolidating the review log and learning a link-spam score.

The classifier is an MLlib pipeline on per-page features computed as Spark
joins and aggregations: degrees, reciprocity, distinct neighbours, hub and
authority, PageRank, host size and URL shape, and the share of a page's
neighbours that carry a spam label (never the page's own label). Quality is
the area under the ROC curve of out-of-fold scores with pages split into five
folds; the published scores come from a model fitted on all labelled pages.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.pagerank import pagerank
from linkrank.operators.propagate import Graph
from linkrank.operators.skew import lookup
from linkrank.plans.common import links_edges
from linkrank.session import materialize, work_path, write_marker
from linkrank.sources.tables import read_nodes, read_table

# Preference among label sources when two labels share a timestamp, most
# trusted first.
SOURCE_PREFERENCE = ["review", "report", "rule"]
FOLDS = 5


def consolidated_labels(labels: DataFrame) -> DataFrame:
    """One row per page: its current label, the label count and a conflict flag."""
    pref = F.lit(0)
    for i, name in enumerate(reversed(SOURCE_PREFERENCE)):
        pref = F.when(F.col("source") == name, F.lit(i + 1)).otherwise(pref)
    has = F.col("is_spam").isNotNull()
    key = F.when(has, F.struct(F.col("labeled_at"), pref.alias("p"), F.col("is_spam"), F.col("source")))
    agg = labels.groupBy("node_id").agg(
        F.max(key).alias("best"),
        F.count("is_spam").alias("labels"),
        F.min("is_spam").alias("lo"), F.max("is_spam").alias("hi"))
    return agg.select(
        "node_id", F.col("best.is_spam").cast("int").alias("is_spam"),
        F.col("best.source").alias("source"), F.col("best.labeled_at").alias("labeled_at"),
        F.col("labels").cast("long"),
        (F.coalesce(F.col("lo") == 0, F.lit(False)) & F.coalesce(F.col("hi") == 1, F.lit(False)))
        .alias("conflicting"))


def label_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current spam label per page, flagging pages whose labels disagree."""
    labels = read_table(spark, data_dir, "node_labels", ["node_id", "is_spam", "source", "labeled_at"])
    return consolidated_labels(labels)


FEATURES = ["log_in", "log_out", "log_in_pages", "log_out_pages", "reciprocity", "self_loops",
            "authority", "hub", "log_pagerank", "log_host_pages", "url_len", "has_query",
            "in_spam_share", "out_spam_share", "in_labeled", "out_labeled", "title_missing",
            "out_same_host", "in_same_host"]


def page_features(spark: SparkSession, data_dir: str, labels: DataFrame) -> DataFrame:
    """Per crawled page, numeric link-structure features (ids themselves are not used)."""
    e = links_edges(spark, data_dir)
    g = Graph.prepare(e)
    w = g.edges.select("src", "dst", "weight")
    deg = g.degrees
    # Distinct neighbours and reciprocated pairs.
    rev = w.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("back"))
    recip = w.join(rev, ["src", "dst"], "left").groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("out_pages"), F.sum(F.coalesce("back", F.lit(0))).alias("recip"),
        F.sum(F.when(F.col("src") == F.col("dst"), 1).otherwise(0)).alias("loops"))
    in_pages = w.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_pages"))
    # Hub and authority (degree seeds, 5 rounds) and PageRank.
    from linkrank.plans.link_graph import degree_seeded_hits
    hits = degree_seeded_hits(g)
    ranks = pagerank(g, tol=1e-3)
    # Neighbour label shares: labels of other pages only (self-loops excluded).
    lab = labels.filter(F.col("is_spam").isNotNull()).select(F.col("node_id").alias("id"),
                                                             F.col("is_spam").cast("double").alias("y"))
    other = w.filter(F.col("src") != F.col("dst"))
    out_lab = (lookup(other, lab, "dst", "y", "y", g.heavy_dst)
               .groupBy(F.col("src").alias("id"))
               .agg(F.avg("y").alias("out_spam_share"), F.count("y").alias("out_labeled")))
    in_lab = (lookup(other, lab, "src", "y", "y", g.heavy_src)
              .groupBy(F.col("dst").alias("id"))
              .agg(F.avg("y").alias("in_spam_share"), F.count("y").alias("in_labeled")))
    nodes = read_nodes(spark, data_dir, ["node_id", "url", "host", "title"]).select(
        F.col("node_id").alias("id"), "url", F.lower("host").alias("host"), "title")
    host_pages = nodes.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    page_host = nodes.select("id", "host")
    same = lookup(lookup(other, page_host, "src", "hs", "host", g.heavy_src), page_host, "dst", "hd", "host",
                  g.heavy_dst).withColumn("same", (F.col("hs") == F.col("hd")).cast("double"))
    out_same = same.groupBy(F.col("src").alias("id")).agg(F.avg("same").alias("out_same_host"))
    in_same = same.groupBy(F.col("dst").alias("id")).agg(F.avg("same").alias("in_same_host"))
    f = (nodes.join(host_pages, "host", "left")
         .join(deg, "id", "left").join(recip, "id", "left").join(in_pages, "id", "left")
         .join(hits, "id", "left").join(ranks, "id", "left")
         .join(out_lab, "id", "left").join(in_lab, "id", "left")
         .join(out_same, "id", "left").join(in_same, "id", "left"))
    z = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return f.select(
        "id",
        F.log1p(z("in_degree")).alias("log_in"), F.log1p(z("out_degree")).alias("log_out"),
        F.log1p(z("in_pages")).alias("log_in_pages"), F.log1p(z("out_pages")).alias("log_out_pages"),
        F.when(z("out_pages") > 0, z("recip") / z("out_pages")).otherwise(0.0).alias("reciprocity"),
        z("loops").alias("self_loops"),
        (z("authority") * 100).alias("authority"), (z("hub") * 100).alias("hub"),
        F.log(F.coalesce(F.col("rank"), F.lit(0.15))).alias("log_pagerank"),
        F.log1p(z("host_pages")).alias("log_host_pages"),
        F.log1p(F.length("url").cast("double")).alias("url_len"),
        F.col("url").contains("?").cast("double").alias("has_query"),
        F.coalesce(F.col("in_spam_share"), F.lit(0.0)).alias("in_spam_share"),
        F.coalesce(F.col("out_spam_share"), F.lit(0.0)).alias("out_spam_share"),
        F.log1p(z("in_labeled")).alias("in_labeled"), F.log1p(z("out_labeled")).alias("out_labeled"),
        F.col("title").isNull().cast("double").alias("title_missing"),
        z("out_same_host").alias("out_same_host"), z("in_same_host").alias("in_same_host"))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.01),
    ])


def train_spam_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                          folds: int = FOLDS) -> tuple[DataFrame, float]:
    """Fit the classifier, measure out-of-fold AUC, and score every crawled page.

    Folds are assigned by a hash of the page id, so each page is held out
    exactly once. With ``model_dir`` the fitted pipeline and a JSON file with
    the measured quality are written there.
    """
    labels = consolidated_labels(read_table(spark, data_dir, "node_labels",
                                            ["node_id", "is_spam", "source", "labeled_at"]))
    labels = materialize(labels)
    feats = materialize(page_features(spark, data_dir, labels))
    train = (feats.join(labels.filter(F.col("is_spam").isNotNull())
                        .select(F.col("node_id").alias("id"), F.col("is_spam").cast("double").alias("label")),
                        "id")
             .withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(folds))))
    train = materialize(train)
    scored = []
    for k in range(folds):
        model = _pipeline().fit(train.filter(F.col("fold") != k))
        scored.append(model.transform(train.filter(F.col("fold") == k)).select("label", "rawPrediction"))
    oof = scored[0]
    for s in scored[1:]:
        oof = oof.unionByName(s)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(oof)
    final = _pipeline().fit(train)
    if model_dir:
        final.write().overwrite().save(f"{model_dir}/model")
        write_marker(spark, f"{model_dir}/quality.json",
                     json.dumps({"metric": "areaUnderROC", "folds": folds, "value": auc}))
    probs = final.transform(feats).select(
        F.col("id").alias("node_id"),
        vector_to_array("probability")[1].alias("spam_probability"))
    return probs, auc


def spam_page_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spam probability of every crawled page; model and quality saved under job state."""
    probs, _ = train_spam_classifier(spark, data_dir, work_path(spark, "spam-model"))
    return probs
