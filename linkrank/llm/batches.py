"""How many rows with whole texts a Python worker gets at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS_AT_ONCE = 1_000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Hand texts over in batches of at most ``ROWS_AT_ONCE`` rows from now on.

    Spark's 10,000 rows are tens of megabytes of text, which each worker holds several
    times while it hashes them. A session that asks for fewer rows keeps its setting.
    """
    rows = int(spark.conf.get(_SETTING))
    if not 0 < rows <= ROWS_AT_ONCE:
        spark.conf.set(_SETTING, str(ROWS_AT_ONCE))
