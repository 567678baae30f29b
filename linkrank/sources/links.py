"""From delivered link records to the clean edge table.

Link records arrive more than once: exact copies (redelivery) and resends of
the same link with a later ``ingested_at``. The latest delivery of each
``link_id`` wins; a link whose latest record lacks either endpoint is set aside.
Each surviving ``link_id`` is one edge, so parallel links and self-loops count.

The dedupe is one hash aggregation on ``link_id`` with ``max_by``; its partial
(map-side) step already removes copies that share a partition, and link ids are
not skewed, so the shuffle stays balanced however hot a source page is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import materialize

CLEAN_COLUMNS = ["link_id", "src", "dst", "anchor", "crawled_at", "ingested_at"]


def latest_link_records(links: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``link_id``: its record with the greatest ``ingested_at``.

    Records tied on ``(link_id, ingested_at)`` are identical, so ``max_by``
    picks a well-defined row.
    """
    cols = columns or [c for c in CLEAN_COLUMNS if c in links.columns]
    payload = [c for c in cols if c not in ("link_id", "ingested_at")]
    types = dict(links.dtypes)
    if all(types[c] in ("bigint", "int", "double", "timestamp", "date", "boolean") for c in payload):
        # Fixed-width values keep the aggregation hash-based, with a map-side
        # partial step; the tied rows at the latest ingested_at are identical.
        aggs = [F.max_by(c, "ingested_at").alias(c) for c in payload]
    else:
        aggs = [F.max_by(F.struct(*payload), "ingested_at").alias("r")]
    latest = links.groupBy("link_id").agg(F.max("ingested_at").alias("ingested_at"), *aggs)
    if "r" in latest.columns:
        latest = latest.select("link_id", "ingested_at", *[F.col(f"r.{c}").alias(c) for c in payload])
    return latest.select("link_id", *[c for c in cols if c != "link_id"]) if "ingested_at" in cols \
        else latest.select("link_id", *payload, "ingested_at")


def has_endpoints() -> F.Column:
    return F.col("src").isNotNull() & F.col("dst").isNotNull()


def clean_link_edges(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the latest record of each link into clean edges and quarantine.

    Returns ``(edges, quarantine)`` with the same columns. The latest records
    are computed once (checkpointed) and both outputs are filters of them.
    """
    latest = materialize(latest_link_records(links, CLEAN_COLUMNS))
    return latest.filter(has_endpoints()), latest.filter(~has_endpoints())


def link_edges(links: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The edges of the link graph: ``link_id, src, dst`` plus optional columns.

    Only the needed columns are read from the scan (anchor text is skipped
    unless asked for).
    """
    cols = ["link_id", "src", "dst", "ingested_at"] + [c for c in (extra or []) if c not in
                                                       ("link_id", "src", "dst", "ingested_at")]
    latest = latest_link_records(links.select(*cols), cols)
    return latest.filter(has_endpoints()).select("link_id", "src", "dst",
                                                 *[c for c in (extra or []) if c not in
                                                   ("link_id", "src", "dst")])


def write_clean_edges(links: DataFrame, edges_path: str, quarantine_path: str,
                      mode: str = "errorifexists") -> DataFrame:
    """Write the clean edge table and the quarantine table; return the edges."""
    edges, quarantine = clean_link_edges(links)
    quarantine.write.mode(mode).parquet(quarantine_path)
    edges.write.mode(mode).parquet(edges_path)
    return edges.sparkSession.read.parquet(edges_path)
