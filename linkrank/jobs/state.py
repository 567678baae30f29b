"""Round-by-round job state in a shared folder, so a stopped job can resume.

After each completed round the job writes its vectors as Parquet under
``<state_dir>/round-<r>/`` and then records ``r`` in a progress file. A restarted
job reads the progress file, loads that round's tables and continues; because
it continues from the same stored doubles and the same stored scalars, its
output equals that of an unbroken run. Writing the round tables also cuts the
lineage, like a checkpoint.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from linkrank.session import read_marker, write_marker


class RoundStore:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    def _progress(self) -> str:
        return f"{self.state_dir}/progress.json"

    def last_round(self) -> int:
        text = read_marker(self.spark, self._progress())
        return int(json.loads(text)["round"]) if text else 0

    def meta(self) -> dict:
        text = read_marker(self.spark, f"{self.state_dir}/meta.json")
        return json.loads(text) if text else {}

    def save_meta(self, meta: dict) -> None:
        write_marker(self.spark, f"{self.state_dir}/meta.json", json.dumps(meta))

    def resume(self, settings: dict, rounds: int) -> dict:
        """The stored scalars of this job; an error if the folder belongs to another one."""
        meta = self.meta()
        if meta and meta.get("settings") != settings:
            raise ValueError(f"{self.state_dir} holds a run with other settings: {meta.get('settings')}, not {settings}")
        if self.last_round() > rounds:
            raise ValueError(f"{self.state_dir} holds {self.last_round()} rounds, more than the {rounds} asked for")
        if not meta:
            meta = {"settings": settings}
            self.save_meta(meta)
        return meta

    def save(self, r: int, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Store round ``r``'s tables, mark the round done, return the stored copies."""
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{self.state_dir}/round-{r}/{name}")
        write_marker(self.spark, self._progress(), json.dumps({"round": r}))
        return self.load(r, list(tables))

    def load(self, r: int, names: list[str]) -> dict[str, DataFrame]:
        return {n: self.spark.read.parquet(f"{self.state_dir}/round-{r}/{n}") for n in names}
