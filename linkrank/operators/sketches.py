"""Cheap one-pass summaries of the link table.

* distinct vertices: HyperLogLog++ (``approx_count_distinct``), insensitive to
  repeated and reordered rows;
* degree quantiles: Greenwald–Khanna style ``percentile_approx``;
* heavy sources: Misra–Gries frequent-items summaries. Each partition keeps at
  most ``k`` counters (vectorised in pandas per Arrow batch), the summaries are
  merged by key with a tiny aggregation, and every counter undercounts its key
  by at most ``n/(k+1)``. Only ``k`` rows per partition are shuffled.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.004) -> DataFrame:
    """One row ``estimate``: HLL++ distinct count of ``col``."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias("estimate"))


def approx_quantiles(df: DataFrame, col: str, quantiles: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Rows ``quantile, value``; rank error at most ``1/accuracy`` of the rows."""
    q = F.percentile_approx(col, quantiles, accuracy).alias("v")
    row = df.agg(q)
    return row.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(x) for x in quantiles]), F.col("i") + 1).alias("quantile"), "value")


def frequent_items(df: DataFrame, col: str, k: int) -> DataFrame:
    """Misra–Gries summary of ``col``: rows ``key, count`` (lower bounds).

    Per partition at most ``k`` counters; the merged counters undercount each
    key by at most ``n/(k+1)`` where ``n`` is the number of non-null values.
    The same pass also counts the rows: the row with a null ``key`` holds ``n``.
    """
    field = df.schema[col].dataType.simpleString()

    # Defined inside so that it ships to the Python workers by value.
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            values = batch[col].dropna()
            rows += len(values)
            counts = summary.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counts) > k:
                # Misra–Gries step: subtract the (k+1)-th largest count, keep positives.
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
            summary = counts
        yield pd.DataFrame({"key": summary.index.to_numpy(), "count": summary.to_numpy(dtype="int64")})
        yield pd.DataFrame({"key": pd.array([None], dtype="Int64"), "count": [rows]})

    partial = df.select(col).mapInPandas(summarize, f"key {field}, count long")
    return partial.groupBy("key").agg(F.sum("count").alias("count"))
