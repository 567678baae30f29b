"""Link analysis on Spark: hub and authority scores, PageRank and the graph
operators behind them, for directed graphs held as ordinary edge tables.

Every operator takes and returns DataFrames. Iterative algorithms run one short
Catalyst plan per step, cut lineage with reliable checkpoints, and bring only
scalars (norms, singular-value estimates) back to the Spark driver.
"""

__all__ = ["session", "sources", "operators", "functions", "plans", "streaming", "jobs"]
