"""The history of scores: one snapshot per release, and readers that never see half of one.

A history is a folder. Each release adds a folder of scores under ``data`` and then a new
numbered catalogue under ``releases`` that names all folders in use. The catalogue appears in
one step, so a release that stops midway leaves the earlier history as it was, and earlier
snapshots are never written again. Folders that a catalogue no longer names stay on disk for
readers that are still at work.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import folder_names, publish, work_name

COLUMNS = ["node_id", "as_of", "authority", "hub"]
# as_of: microseconds since 1970 of a release's snapshot, null for imported rows of any time.
CATALOGUE = "place int, data string, as_of long, source string"


class ScoreHistory:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def catalogue(self) -> list[dict]:
        """The folders of the newest release, oldest first; empty before the first."""
        numbers = [int(name) for name in folder_names(self.spark, f"{self.path}/releases") if name.isdigit()]
        if not numbers:
            return []
        rows = self.spark.read.schema(CATALOGUE).json(f"{self.path}/releases/{max(numbers):08d}").orderBy("place")
        return [{"data": r.data, "as_of": r.as_of, "source": r.source} for r in rows.collect()]

    def _release(self, scores: DataFrame, as_of: int | None, source: str) -> None:
        before = [entry for entry in self.catalogue() if as_of is None or entry["as_of"] != as_of]
        numbers = [int(name) for name in folder_names(self.spark, f"{self.path}/releases") if name.isdigit()]
        data = work_name("data")
        scores.select(*COLUMNS).write.parquet(f"{self.path}/data/{data}")
        rows = [(i, e["data"], e["as_of"], e["source"]) for i, e in
                enumerate([*before, {"data": data, "as_of": as_of, "source": source}])]
        publish(self.spark, f"{self.path}/releases/{max(numbers, default=0) + 1:08d}",
                self.spark.createDataFrame(rows, CATALOGUE).coalesce(1).write.json)

    def import_rows(self, scores: DataFrame) -> None:
        """Start the history with earlier rows (exact copies once); only an empty history takes them."""
        if self.catalogue():
            raise ValueError(f"{self.path} already has releases")
        self._release(scores.select(*COLUMNS).distinct(), None, "import")

    def publish_snapshot(self, as_of: datetime, source: str, score: Callable[[], DataFrame]) -> bool:
        """Make ``score()`` (``node_id, authority, hub``) the snapshot of ``as_of``, replacing earlier rows of that time.

        ``source`` names the input. If it has been published for that time already, nothing is
        computed or written. Returns whether there is a new release.
        """
        micros = self.spark.range(1).select(F.unix_micros(F.lit(as_of))).first()[0]
        if any(e["as_of"] == micros and e["source"] == source for e in self.catalogue()):
            return False
        self._release(score().withColumn("as_of", F.timestamp_micros(F.lit(micros))), micros, source)
        return True

    def read(self) -> DataFrame:
        """All snapshots, ``node_id, as_of, authority, hub``."""
        entries = self.catalogue()
        replaced = [F.timestamp_micros(F.lit(e["as_of"])) for e in entries if e["as_of"] is not None]
        imported = [f"{self.path}/data/{e['data']}" for e in entries if e["as_of"] is None]
        released = [f"{self.path}/data/{e['data']}" for e in entries if e["as_of"] is not None]
        schema = "node_id long, as_of timestamp, authority double, hub double"
        out = self.spark.read.schema(schema).parquet(*released) if released else self.spark.createDataFrame([], schema)
        if imported:
            rows = self.spark.read.schema(schema).parquet(*imported)
            out = out.unionByName(rows.filter(~F.col("as_of").isin(replaced)) if replaced else rows)
        return out
