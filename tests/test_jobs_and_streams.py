"""Edge-list parsing, resumable batch jobs, streaming jobs and sketches."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linkrank.jobs import cli
from linkrank.plans import approx, link_graph
from linkrank.streaming import jobs as S
from tests.conftest import assert_frames_match

LINES = [
    ("f1", 1, "# header\tFromNodeId\tToNodeId"),
    ("f1", 2, "1 2"),
    ("f1", 3, "  1\t\t3  "),
    ("f1", 4, ""),
    ("f1", 5, " \t "),
    ("f1", 6, "   # indented comment"),
    ("f1", 7, "2 3 7 extra words ünïcode"),
    ("f1", 8, "42"),
    ("f1", 9, "x 3"),
    ("f1", 10, "1,2"),
    ("f1", 11, "1.0 2"),
    ("f1", 12, "99999999999999999999 2"),
    ("f1", 13, "-5 3"),
    ("f1", 14, "3 4"),
    ("f1", 15, "1 2"),
    ("f1", 16, "1 2\r"),
]


def lines_df(spark, rows=LINES):
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def test_command_line_for_equal_seeds(spark, scratch):
    folder = os.path.join(scratch, "dump")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("1 2\n1 3\n2 3\n")
    out = {name: os.path.join(scratch, name) for name in ("auth", "hub", "raw")}
    cli.main(["vectors", "--input", folder, "--authorities", out["auth"], "--hubs", out["hub"], "--rounds", "40"])
    cli.main(["gramian", "--input", folder, "--output", out["raw"], "--rounds", "1", "--raw"])

    def read(name):
        return {int(x[0]): x[1:] for x in (re.findall(r"-?[\d.]+(?:E-?\d+)?", r["value"]) for r in spark.read.text(out[name]).collect())}

    golden = (1 + 5 ** 0.5) / 2
    authority = {k: float(v[0]) for k, v in read("auth").items()}
    assert authority[3] / authority[2] == pytest.approx(golden) and authority[1] == 0
    # One round from ones: two links reach page 3; then the hubs, each divided by the square of the golden ratio.
    raw = {k: [float(x) for x in v] for k, v in read("raw").items()}
    assert raw[3] == pytest.approx([2 / golden ** 2, 0]) and raw[1] == pytest.approx([0, 3 / golden ** 4])


def test_rank_refresh_without_links(spark, scratch, data_root):
    source = os.path.join(data_root, "sf0.001")
    for name in ("links", "prior_scores"):
        spark.read.parquet(f"{source}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert S.incremental_rank_refresh(spark, scratch).count() == 0


def graph_lines(spark):
    edges = [(1, 2), (1, 3), (2, 3), (3, 1), (4, 3), (4, 1), (2, 1), (1, 2)]
    return lines_df(spark, [("g", i + 1, f"{s} {d}") for i, (s, d) in enumerate(edges)])


def stream_parts(spark, scratch, parts):
    """Link records made up for the test, ``(link_id, src, dst, crawled, ingested)`` in days, one file a part."""
    landing = os.path.join(scratch, "parts")
    for i, rows in enumerate(parts):
        day = lambda c: F.timestamp_seconds(F.col(c) * 86400 + 1_780_000_000)
        (spark.createDataFrame(rows, "link_id long, src long, dst long, crawled long, ingested long").coalesce(1)
         .select("link_id", "src", "dst", F.lit("").alias("anchor"), day("crawled").alias("crawled_at"),
                 day("ingested").alias("ingested_at")).write.mode("append").parquet(landing))
    return S.link_stream(spark, landing, max_files=1)


def test_late_report_counts_very_late_links(spark, scratch):
    stream = stream_parts(spark, scratch, [[(1, 1, 2, 0, 0), (2, 1, 3, 5, 5)], [(3, 1, 4, 40, 40)],
                                           [(4, 2, 3, 0, 20), (2, 1, 3, 6, 41)]])
    S.maintain_late_report(stream, os.path.join(scratch, "late"), os.path.join(scratch, "ck"))
    got = S.read_late_report(spark, os.path.join(scratch, "late")).toPandas()
    expected = S.late_link_report_batch(spark.read.parquet(os.path.join(scratch, "parts"))).toPandas()
    assert sorted(got["max_delay_hours"]) == [0, 480, 840]
    assert_frames_match(got, expected)


def test_refresh_scores_a_new_component(spark, scratch):
    stream = stream_parts(spark, scratch, [[(1, 1, 2, 0, 0)], [(10 + i, 100 + i, 99, 1, 1) for i in range(25)]])
    S.refresh_ranks(stream, os.path.join(scratch, "r"), spark.createDataFrame([], "id long, v double"))
    scores = {r["id"]: r["authority"] for r in S.latest_ranks(spark, os.path.join(scratch, "r")).collect()}
    assert scores[99] > scores[2]


def test_near_ties_go_by_id(spark):
    rows = [(5, 1.0), (3, 1.0 - 5e-10), (9, 2.0), (7, 0.5), (1, 0.5 - 1e-10), (2, 0.1)]
    top = link_graph._top_k(spark.createDataFrame(rows, "id long, v double"), "v", 4).collect()
    assert [r["id"] for r in sorted(top, key=lambda r: r["rank"])] == [9, 3, 5, 1]


def split_links(data_dir, folder, parts=4):
    """Copy the links table into several files, as deliveries would land."""
    table = pq.read_table(os.path.join(data_dir, "links.parquet")).sort_by("ingested_at")
    os.makedirs(folder)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_streamed_ingest_and_degrees_equal_batch(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    landing = os.path.join(scratch, "landing")
    split_links(data_dir, landing)
    S.ingest_links(S.link_stream(spark, landing, max_files=1), os.path.join(scratch, "edges"),
                   os.path.join(scratch, "ck1"))
    streamed = S.read_edge_table(spark, os.path.join(scratch, "edges")).toPandas()
    batch = link_graph.clean_link_edges(spark, data_dir).toPandas()
    assert_frames_match(streamed, batch)
    S.maintain_degrees(S.link_stream(spark, landing, max_files=1), os.path.join(scratch, "deg"),
                       os.path.join(scratch, "ck2"))
    deg = S.read_degrees(spark, os.path.join(scratch, "deg")).toPandas()
    assert_frames_match(deg, link_graph.vertex_degrees(spark, data_dir).toPandas())
    # A restart with nothing new changes nothing.
    S.maintain_degrees(S.link_stream(spark, landing, max_files=1), os.path.join(scratch, "deg"),
                       os.path.join(scratch, "ck2"))
    assert_frames_match(S.read_degrees(spark, os.path.join(scratch, "deg")).toPandas(), deg)


def test_hourly_counts_emit_closed_hours_once(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    landing = os.path.join(scratch, "landing")
    split_links(data_dir, landing, parts=3)
    base = os.path.join(scratch, "hours")
    S.hourly_link_counts(S.link_stream(spark, landing, max_files=1), base, os.path.join(scratch, "ck"))
    emitted = S.read_hours(spark, base).toPandas()
    batch = S.hourly_link_counts_batch(spark.read.parquet(landing)).toPandas()
    # Hours closed while streaming are final and appear once.
    assert len(emitted) > 0 and emitted["window_start"].is_unique
    closed = batch[batch["window_start"].isin(emitted["window_start"])]
    assert_frames_match(emitted, closed)
    # Closing the rest at the end of the bounded input gives every hour.
    S.hourly_link_counts(S.link_stream(spark, landing, max_files=1), base, os.path.join(scratch, "ck"),
                         close_at_end=True)
    assert_frames_match(S.read_hours(spark, base).toPandas(), batch)


def test_approx_vertex_count_and_quantiles(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    est = approx.approx_vertex_count(spark, data_dir).collect()[0]
    exact = link_graph.vertex_count(spark, data_dir).collect()[0]
    assert abs(est["vertices_estimate"] - exact["vertices"]) <= 0.02 * exact["vertices"]
    assert est["edges"] == exact["edges"]
    deg = link_graph.vertex_degrees(spark, data_dir).toPandas()
    n = len(deg)
    for r in approx.approx_degree_quantiles(spark, data_dir).collect():
        col = "in_degree" if r["direction"] == "in" else "out_degree"
        values = deg[col].sort_values().to_numpy()
        lo, hi = (values < r["degree"]).sum(), (values <= r["degree"]).sum()
        assert lo - 0.01 * n <= r["quantile"] * n <= hi + 0.01 * n


def test_heavy_sources_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    deg = link_graph.vertex_degrees(spark, data_dir).toPandas()
    total = deg["out_degree"].sum()
    share = dict(zip(deg["id"], deg["out_degree"] / total))
    listed = {r["id"]: r["share"] for r in approx.approx_heavy_sources(spark, data_dir).collect()}
    assert {v for v, s in share.items() if s >= 0.01} <= set(listed)
    for v, est in listed.items():
        assert share[v] >= 0.005
        assert abs(est - share[v]) <= 0.1 * share[v]


def test_spam_classifier_held_out_quality(spark, data_root, scratch):
    from linkrank.plans.labels import train_spam_classifier
    data_dir = os.path.join(data_root, "sf0.01")
    probs, auc = train_spam_classifier(spark, data_dir, os.path.join(scratch, "model"))
    assert auc >= 0.75
    assert os.path.exists(os.path.join(scratch, "model", "quality.json"))
    p = probs.toPandas()
    assert p["node_id"].is_unique and p["spam_probability"].between(0, 1).all()
    nodes = spark.read.parquet(os.path.join(data_dir, "nodes.parquet")).count()
    assert len(p) == nodes


def test_incremental_refresh_scores_every_vertex(spark, data_root, scratch):
    import numpy as np
    data_dir = os.path.join(data_root, "sf0.001")
    landing = os.path.join(scratch, "landing")
    split_links(data_dir, landing, parts=3)
    seed = spark.createDataFrame([], "id long, v double")
    base = os.path.join(scratch, "refresh")
    S.refresh_ranks(S.link_stream(spark, landing, max_files=1), base, seed)
    scores = S.latest_ranks(spark, base).toPandas()
    vertices = link_graph.vertex_degrees(spark, data_dir).toPandas()
    assert set(scores["id"]) == set(vertices["id"])
    assert (scores[["authority", "hub"]] >= 0).all().all()
    assert np.linalg.norm(scores["hub"]) == pytest.approx(1.0)
    # A restart with nothing new leaves the stored scores as they were.
    S.refresh_ranks(S.link_stream(spark, landing, max_files=1), base, seed)
    again = S.latest_ranks(spark, base).toPandas()
    assert_frames_match(again, scores)


@pytest.mark.parametrize("query, table, batch", [
    (S.stream_degree_counts, "links", link_graph.vertex_degrees),
    (S.stream_late_link_report, "links", lambda spark, d: S.late_link_report_batch(link_graph.read_links(spark, d))),
    (S.stream_link_ingest, "links", link_graph.clean_link_edges),
])
def test_streams_read_a_table_in_several_files(spark, data_root, scratch, query, table, batch):
    """A table may be a folder of files that is named like a single one."""
    odd = os.path.join(data_root, "odd")
    spark.read.parquet(f"{odd}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    got = query(spark, scratch).toPandas()
    assert len(got) > 0
    assert_frames_match(got, batch(spark, odd).toPandas())
