"""Session helpers: building a session, finding the checkpoint folder and
cutting lineage reliably."""

from __future__ import annotations

import gc
import itertools
import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

# Settings every job of this library expects; AQE re-plans joins and coalesces
# small shuffles at run time, and timestamps are read and written as UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Old checkpoints go once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "linkrank",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used for checkpoints and job state.

    The cluster names it in ``spark.checkpoint.dir`` (or through
    ``SparkContext.setCheckpointDir``). Only a local-mode session without one
    gets a fresh private folder; on a cluster an unset folder is an error,
    because a machine-local folder does not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared, "
            "reliable folder for checkpoints")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-ckpt-"))
    return sc.getCheckpointDir()


def work_name(name: str) -> str:
    """``name`` with a unique ending."""
    return f"{name}-{uuid.uuid4().hex[:12]}"


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for job state."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{work_name(name)}"


# Checkpoints between two clean-ups.
CLEAN_EVERY = 5
# Python tells the JVM about once a second which tables it has dropped.
DROPPED_AFTER_S = 1.2
_checkpoints = itertools.count(1)


def clean_up(spark: SparkSession) -> None:
    """Let Spark delete the checkpoints and shuffle files that nothing refers to any more.

    It does so once the JVM has collected what referred to them. With a large heap that may
    not happen during a whole job, so a collection is asked for.
    """
    gc.collect()  # Python's references to tables keep those of the JVM alive.
    time.sleep(DROPPED_AFTER_S)
    spark.sparkContext._jvm.System.gc()


def _checkpoint(df: DataFrame) -> DataFrame:
    """A reliable checkpoint; now and then, files of earlier ones that nothing refers to any more go.

    A loop of a hundred rounds would otherwise keep the files of every round.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    clean = next(_checkpoints) % CLEAN_EVERY == 0
    if clean:
        gc.collect()  # The JVM hears of dropped tables while it computes this one.
    out = df.checkpoint(eager=True)
    if clean:
        spark.sparkContext._jvm.System.gc()
    return out


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and cut its lineage with a reliable checkpoint.

    The checkpoint is planned without adaptive execution, because only then
    does the checkpointed table remember its hash partitioning; later joins and
    aggregations on the same key then need no shuffle of it. Plans built on
    top of it still run adaptively.
    """
    spark = df.sparkSession
    key = "spark.sql.adaptive.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return _checkpoint(df)
    finally:
        spark.conf.set(key, previous)


def materialize_adaptively(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but planned adaptively: joins on hot keys are split,
    and the result's partitioning is forgotten."""
    return _checkpoint(df)


def materialize_observed(df: DataFrame, metrics: dict[str, Column]) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and compute aggregate ``metrics`` (a norm, a largest
    change) over the checkpointed rows.

    The aggregation reads the checkpoint, not the plan behind it. (Gathering
    the metrics inside the checkpoint job with an ``Observation`` was measured
    slower in the ranking loops, because each result waits on the listener bus.)
    """
    out = materialize(df)
    row = out.agg(*[expr.alias(name) for name, expr in metrics.items()]).first()
    return out, row.asDict()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether there is a single file, not a folder, at a path."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it doesn't exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder of its own, then give it its final name.

    A folder under the final name is therefore complete, whenever a job stops.
    """
    part = f"{path.rstrip('/')}.{uuid.uuid4().hex[:12]}.part"
    write(part)
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = paths(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path_exists(spark, path) or not fs.rename(paths(part), paths(path)):
        raise FileExistsError(f"{path} could not be written; its rows are in {part}")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (used to record completed job steps)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)
