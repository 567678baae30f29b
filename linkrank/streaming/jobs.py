"""Structured Streaming jobs over delivered link records and edge-list files.

Every job reads its source with ``readStream``, keeps its progress in a
checkpoint folder (so a restart continues from the last committed micro-batch)
and writes each micro-batch idempotently: a batch's output goes to its own
``batch_id=<n>`` folder, overwritten if the batch is replayed, so a restart
neither loses nor repeats rows.

Upserts by ``link_id`` use a merge-on-read table: each batch appends its
latest record per link, and readers take the latest record per link across
batches. The result equals the batch clean edge table whatever the batch
boundaries, because "latest" compares ``ingested_at`` values, not arrival.

The ``(spark, data_dir)`` query functions run a job over the whole table with
``availableNow`` (all data present, then stop) and return its final result.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import hits as H
from linkrank.operators.propagate import Graph
from linkrank.session import is_file, materialize_adaptively, path_exists, work_path
from linkrank.functions.columns import utc_day, utc_hour_start
from linkrank.sources.edge_text import parse_edge_lines
from linkrank.sources.links import has_endpoints, latest_link_records
from linkrank.sources.tables import table_path

LINK_SCHEMA = ("link_id long, src long, dst long, anchor string, "
               "crawled_at timestamp, ingested_at timestamp")
LINE_SCHEMA = "line_id long, path string, line_no int, line string"
LATENESS_ALLOWANCE = "7 days"
ALLOWANCE_SECONDS = 7 * 86400


def parquet_stream(spark: SparkSession, source: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A stream of Parquet files from a folder, whatever its name, or of one named file
    (its folder filtered to that name)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def link_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Delivered link records as a stream from a folder (or file) of Parquet."""
    return parquet_stream(spark, source, LINK_SCHEMA, max_files)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# -- upserted edge table ---------------------------------------------------------

def ingest_links(stream: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Upsert streamed link records into the edge table at ``table_dir``.

    Per batch, the latest record of each link goes to ``updates/batch_id=<n>``;
    links whose latest record in the batch lacks an endpoint also go to
    ``quarantine/batch_id=<n>``.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = latest_link_records(batch).persist()
        latest.write.mode("overwrite").parquet(f"{table_dir}/updates/batch_id={batch_id}")
        latest.filter(~has_endpoints()).write.mode("overwrite").parquet(
            f"{table_dir}/quarantine/batch_id={batch_id}")
        latest.unpersist()

    _run(stream.writeStream.foreachBatch(upsert), checkpoint)


def read_edge_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current edges of an upserted table: latest record per link, with both endpoints."""
    updates = spark.read.schema(LINK_SCHEMA + ", batch_id long").parquet(f"{table_dir}/updates")
    latest = latest_link_records(updates.drop("batch_id"))
    return latest.filter(has_endpoints()).select("link_id", "src", "dst", "anchor", "crawled_at", "ingested_at")


def stream_link_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the link records into an upserted edge table; return its current edges."""
    base = work_path(spark, "link-ingest")
    ingest_links(link_stream(spark, table_path(data_dir, "links")), f"{base}/edges", f"{base}/_checkpoint")
    return read_edge_table(spark, f"{base}/edges")


# -- degree counts -----------------------------------------------------------------

DELTA_SCHEMA = "id long, d_in long, d_out long"


def _log_batch(batch: DataFrame, batch_id: int, log: str) -> DataFrame:
    """Add the batch's latest record of each link to the log; return the log up to this batch."""
    latest_link_records(batch).write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")
    return batch.sparkSession.read.schema(LINK_SCHEMA + ", batch_id long").parquet(log).filter(
        F.col("batch_id") <= batch_id)


def maintain_degrees(stream: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Keep in- and out-degrees current as link records stream in.

    For the links of a batch, the edges of their latest records before it are taken away
    and those of their latest records now are added, so copies and resends never count
    twice. These changes, summed per vertex, are written to ``changes/batch_id=<n>``.
    """
    def edge_ends(records: DataFrame, sign: int) -> DataFrame:
        edges = latest_link_records(records, ["link_id", "src", "dst", "ingested_at"]).filter(has_endpoints())
        return edges.select(F.inline(F.array(
            F.struct(F.col("src").alias("id"), F.lit(0).alias("d_in"), F.lit(sign).alias("d_out")),
            F.struct(F.col("dst").alias("id"), F.lit(sign).alias("d_in"), F.lit(0).alias("d_out")))))

    def write(batch: DataFrame, batch_id: int) -> None:
        records = _log_batch(batch, batch_id, f"{table_dir}/records")
        touched = records.join(records.filter(F.col("batch_id") == batch_id).select("link_id"), "link_id", "left_semi")
        changes = edge_ends(touched, 1).unionByName(edge_ends(touched.filter(F.col("batch_id") < batch_id), -1))
        (changes.groupBy("id").agg(F.sum("d_in").alias("d_in"), F.sum("d_out").alias("d_out"))
         .filter("d_in <> 0 or d_out <> 0").write.mode("overwrite").parquet(f"{table_dir}/changes/batch_id={batch_id}"))

    _run(stream.writeStream.foreachBatch(write), checkpoint)


def read_degrees(spark: SparkSession, table_dir: str) -> DataFrame:
    changes = spark.read.schema(DELTA_SCHEMA + ", batch_id long").parquet(f"{table_dir}/changes")
    deg = changes.groupBy("id").agg(F.sum("d_in").cast("long").alias("in_degree"),
                                    F.sum("d_out").cast("long").alias("out_degree"))
    return (deg.filter((F.col("in_degree") > 0) | (F.col("out_degree") > 0))
            .withColumn("degree", F.col("in_degree") + F.col("out_degree")))


def stream_degree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the link records, maintaining vertex degrees; return the final counts."""
    base = work_path(spark, "degree-stream")
    maintain_degrees(link_stream(spark, table_path(data_dir, "links")), f"{base}/degrees", f"{base}/_checkpoint")
    return read_degrees(spark, f"{base}/degrees")


# -- windowed counts with late data ---------------------------------------------------------

HOURLY_COLUMNS = ["link_id", "src", "dst", "crawled_at", "ingested_at"]


def first_on_time(links: DataFrame) -> DataFrame:
    """Of each link's records delivered at most 7 days after their crawl, the first crawled.

    Of those crawled at the same time it is the last delivered. Other records change nothing.
    """
    on_time = F.col("ingested_at") <= F.col("crawled_at") + F.expr(f"INTERVAL {LATENESS_ALLOWANCE}")
    order = F.struct(F.col("crawled_at"), -F.unix_micros("ingested_at"))
    rest = HOURLY_COLUMNS[1:]
    return (links.filter(on_time).groupBy("link_id").agg(F.min_by(F.struct(*rest), order).alias("r"))
            .select("link_id", *[F.col(f"r.{c}").alias(c) for c in rest]))


def hourly_link_counts_batch(links: DataFrame) -> DataFrame:
    """Links and linking pages per crawl hour, from each link's first record on time.

    The link counts if that record has both endpoints.
    """
    return (first_on_time(links).filter(has_endpoints())
            .groupBy(utc_hour_start(F.col("crawled_at")).alias("window_start"))
            .agg(F.count(F.lit(1)).cast("long").alias("links"),
                 F.countDistinct("src").cast("long").alias("linking_pages")))


def late_link_report_batch(links: DataFrame) -> DataFrame:
    """Per crawl day: links, links delivered more than 24 hours late, longest delay in hours."""
    latest = latest_link_records(links, ["link_id", "src", "dst", "crawled_at", "ingested_at"]) \
        .filter(F.col("crawled_at").isNotNull())
    delay = (F.col("ingested_at").cast("double") - F.col("crawled_at").cast("double")) / 3600.0
    return (latest.groupBy(utc_day(F.col("crawled_at")).alias("day"))
            .agg(F.count(F.lit(1)).cast("long").alias("links"),
                 F.sum(F.when(delay > 24.0, 1).otherwise(0)).cast("long").alias("late_links"),
                 F.max(delay).alias("max_delay_hours")))


HOUR_SCHEMA = "window_start timestamp, links long, linking_pages long"
DAY_SCHEMA = "day date, links long, late_links long, max_delay_hours double"


def hourly_link_counts(stream: DataFrame, table_dir: str, checkpoint: str, close_at_end: bool = False) -> None:
    """Emit each crawl hour's link counts once, when no record can add to it any more.

    The latest delivery seen minus the 7-day allowance is the watermark: hours that end by
    then are closed and written to ``windows/batch_id=<n>``. A link's first record on time
    decides, so records crawled after those hours are not read, and none that still arrives
    can change them. The log of records is only read when the watermark enters another hour.
    ``close_at_end`` closes the remaining hours after the last batch of a bounded input, in
    ``closed/batch_id=<n>``.
    """
    spark = stream.sparkSession
    log = f"{table_dir}/updates"

    def close(batch_id: int, upto: datetime.datetime | None, out: str) -> None:
        records = spark.read.schema(LINK_SCHEMA + ", batch_id long").parquet(log).filter(F.col("batch_id") <= batch_id)
        if upto is not None:
            records = records.filter(F.col("crawled_at") < F.lit(upto))
        # A closing at the end comes after the batch of the same number.
        before = F.col("batch_id") < batch_id
        done = _hours(spark, f"{table_dir}/closed").filter(before).unionByName(
            _hours(spark, f"{table_dir}/windows").filter(before if upto is not None else F.col("batch_id") <= batch_id))
        (hourly_link_counts_batch(records).join(done, "window_start", "left_anti")
         .write.mode("overwrite").parquet(f"{table_dir}/{out}/batch_id={batch_id}"))

    def watermark(upto_batch: int) -> int | None:
        """The first hour since 1970 that is still open after a batch."""
        seen = spark.read.schema("latest long, batch_id long").parquet(f"{table_dir}/deliveries").filter(
            F.col("batch_id") <= upto_batch).agg(F.max("latest")).first()[0]
        return None if seen is None else seen // 3_600_000_000 - ALLOWANCE_SECONDS // 3600

    def process(batch: DataFrame, batch_id: int) -> None:
        first_on_time(batch).write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")
        batch.agg(F.max(F.unix_micros("ingested_at")).alias("latest")).write.mode("overwrite").parquet(
            f"{table_dir}/deliveries/batch_id={batch_id}")
        hours = watermark(batch_id)
        if hours is not None and hours != watermark(batch_id - 1):
            close(batch_id, datetime.datetime.fromtimestamp(hours * 3600, datetime.timezone.utc), "windows")

    _run(stream.writeStream.foreachBatch(process), checkpoint)
    if close_at_end and path_exists(spark, log):
        last = spark.read.schema("latest long, batch_id long").parquet(f"{table_dir}/deliveries").agg(F.max("batch_id")).first()[0]
        close(int(last), None, "closed")


def _hours(spark: SparkSession, folder: str) -> DataFrame:
    schema = HOUR_SCHEMA + ", batch_id long"
    return spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)


def read_hours(spark: SparkSession, table_dir: str) -> DataFrame:
    """All hours emitted so far."""
    return _hours(spark, f"{table_dir}/windows").unionByName(_hours(spark, f"{table_dir}/closed")).drop("batch_id")


def maintain_late_report(stream: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Keep the daily lateness report current, however late a link arrives.

    Each batch recomputes the crawl days in which any of its links has a record, and writes
    them to ``days/batch_id=<n>``; a day that lost its last link has null counts.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        records = _log_batch(batch, batch_id, f"{table_dir}/updates").withColumn("day", utc_day(F.col("crawled_at")))
        touched = records.join(records.filter(F.col("batch_id") == batch_id).select("link_id"), "link_id", "left_semi")
        days = materialize_adaptively(touched.filter(F.col("day").isNotNull()).select("day").distinct())
        links = records.join(records.join(days, "day").select("link_id"), "link_id", "left_semi").drop("day", "batch_id")
        (days.join(late_link_report_batch(links), "day", "left")
         .write.mode("overwrite").parquet(f"{table_dir}/days/batch_id={batch_id}"))

    _run(stream.writeStream.foreachBatch(process), checkpoint)


def read_late_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest counts of every crawl day that has links."""
    days = spark.read.schema(DAY_SCHEMA + ", batch_id long").parquet(f"{table_dir}/days")
    newest = days.groupBy("day").agg(F.max_by(F.struct("links", "late_links", "max_delay_hours"), "batch_id").alias("last"))
    return newest.select("day", "last.*").filter(F.col("links").isNotNull())


def stream_hourly_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of the link stream, each hour emitted once when closed; the
    bounded input's remaining hours are closed at its end."""
    base = work_path(spark, "hourly-stream")
    hourly_link_counts(link_stream(spark, table_path(data_dir, "links")), base, f"{base}/_checkpoint", close_at_end=True)
    return read_hours(spark, base)


def stream_late_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery lateness of the link stream."""
    base = work_path(spark, "late-stream")
    maintain_late_report(link_stream(spark, table_path(data_dir, "links")), base, f"{base}/_checkpoint")
    return read_late_report(spark, base)


# -- edge-list files ------------------------------------------------------------------

def ingest_edge_files(lines: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Parse streamed edge-list lines; append edges and quarantine per batch.

    The file source and its checkpoint process every input file exactly once;
    each batch's output folder is overwritten on replay.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        edges, quarantine = parse_edge_lines(batch)
        edges.write.mode("overwrite").parquet(f"{table_dir}/edges/batch_id={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{table_dir}/quarantine/batch_id={batch_id}")

    _run(lines.writeStream.foreachBatch(write), checkpoint)


def stream_edge_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the edge-list lines table, appending parsed edges; return all edges."""
    base = work_path(spark, "edge-file-stream")
    lines = parquet_stream(spark, table_path(data_dir, "edge_lines"), LINE_SCHEMA).select(
        "path", "line_no", "line")
    ingest_edge_files(lines, base, f"{base}/_checkpoint")
    return spark.read.schema("src long, dst long, path string, line_no int, batch_id long") \
        .parquet(f"{base}/edges").drop("batch_id")


# -- incremental ranking ------------------------------------------------------------------

REFRESH_ROUNDS = 2


def refresh_ranks(stream: DataFrame, base: str, seed_hub: DataFrame, rounds: int = REFRESH_ROUNDS) -> None:
    """After each micro-batch of link records, refresh hub and authority scores.

    The batch is upserted into the edge table under ``base`` (as in
    :func:`ingest_links`); then HITS runs ``rounds`` rounds on the current graph,
    seeded with the hub scores stored after the previous batch (``seed_hub``,
    an ``id, v`` table, before the first; pages without a score start from their
    out-degree), and the scores are stored under ``scores/batch_id=<n>``.
    A restarted job seeds from the latest stored batch.
    """
    spark = stream.sparkSession
    table = f"{base}/edges"

    def latest_scores_before(batch_id: int):
        if not path_exists(spark, f"{base}/scores"):
            return None
        ids = (spark.read.parquet(f"{base}/scores").filter(F.col("batch_id") < batch_id)
               .agg(F.max("batch_id")).first()[0])
        return None if ids is None else spark.read.parquet(f"{base}/scores/batch_id={ids}")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        latest_link_records(batch).write.mode("overwrite").parquet(f"{table}/updates/batch_id={batch_id}")
        graph = Graph.prepare(read_edge_table(spark, table).select("src", "dst"))
        if graph.n_edges == 0:
            return
        previous = latest_scores_before(batch_id)
        seed = seed_hub if previous is None else previous.select("id", F.col("hub").alias("v"))
        # Pages without an earlier score start from their share of the out-links, so that a
        # new part of the graph is scored too.
        norm = graph.degrees.agg(F.sqrt(F.sum(F.col("out_degree").cast("double") ** 2))).first()[0]
        seed = graph.degrees.select("id", "out_degree").join(seed, "id", "left").select(
            "id", F.coalesce(F.nullif("v", F.lit(0.0)), F.col("out_degree") / norm).alias("v"))
        scores = H.hits_power(graph, rounds, seed_hub=seed, first="authority", divisor=1.0, normalize=True)
        scores.write.mode("overwrite").parquet(f"{base}/scores/batch_id={batch_id}")

    _run(stream.writeStream.foreachBatch(refresh), f"{base}/_checkpoint")


def latest_ranks(spark: SparkSession, base: str) -> DataFrame:
    """The scores stored after the last refreshed batch; none if no batch had a link."""
    if not path_exists(spark, f"{base}/scores"):
        return spark.createDataFrame([], "id long, authority double, hub double")
    last = spark.read.parquet(f"{base}/scores").agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(f"{base}/scores/batch_id={last}")


def incremental_rank_refresh(spark: SparkSession, data_dir: str, rounds: int = REFRESH_ROUNDS) -> DataFrame:
    """Stream the link records, refreshing scores after each batch from the
    previous scores (at first, each page's latest earlier hub score); return the
    scores after the last batch."""
    from linkrank.plans.common import latest_prior_scores

    base = work_path(spark, "rank-refresh")
    prior = latest_prior_scores(spark, data_dir).select("id", F.coalesce("hub", F.lit(0.0)).alias("v"))
    refresh_ranks(link_stream(spark, table_path(data_dir, "links")), base, prior, rounds)
    return latest_ranks(spark, base)
