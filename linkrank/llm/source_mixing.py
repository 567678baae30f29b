"""Mixing sources to target weights by entropy balancing.

Each document gets a rate ``exp(tilt)``, as close to 1 in relative entropy as the word
constraints allow: what the mix takes from a source, or from any other kind of group such
as a language, equals the group's target. The tilts maximise the convex dual. Its gradient
and the diagonal of its Hessian are sums over documents, which Spark adds up anew for each
Newton step; documents that belong to the same groups have one rate, so they are added up
once before the first step.

Rates are then rounded to whole copies. Each source is dealt out in groups of about
``GROUP_ROWS`` documents, ordered by size, over which extra copies are spread evenly. The
first group makes up for what is left between the source and its target, largest documents
first. No group grows with its source, and reruns agree: only ids and sizes count.

A null text has size 0 and is never taken, nor is one without words. Documents without a
source are a source of their own, ordered last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators.skew import broadcast_if_small
from linkrank.session import materialize

WEIGHTS = [5, 2, 1]
MIX_PERCENT = 150
MOST_COPIES = 2
NEWTON_STEPS = 100
# Largest part of a target that the rates may miss.
CLOSE = 1e-9
GROUP_ROWS = 1000


def sizes(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``doc_id, source, size``: the words of each whole text."""
    return docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"),
                       F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
                       .cast("long").alias("size"))


def source_targets(sized: DataFrame, weights: list[float] | None = None,
                   percent: float = MIX_PERCENT, most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, n_docs, target``: words wanted from each source.

    Sources share ``percent`` of all words by weight. A source gives at most ``most``
    times its size; what it can't give goes to the others by weight. With sources
    ordered by that limit over their weight, the first ones are full, and the rest
    share what remains. The windows run over one row per source.
    """
    weights = weights or WEIGHTS
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = Window.orderBy(F.col("source").asc_nulls_last())
    per_source = per_source.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.pmod(F.row_number().over(place) - 1, F.lit(len(weights))) + 1).cast("int")))
    everything = Window.partitionBy()
    before = (Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    shared = (per_source.withColumn("limit", F.lit(float(most)) * F.col("source_size"))
              .withColumn("wanted", F.sum("source_size").over(everything) * (percent / 100.0))
              .withColumn("given", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
              .withColumn("open_weight", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", (F.col("wanted") - F.col("given")) / F.col("open_weight")))
    # The first source that isn't full sets the level for itself and all after it.
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(
        (F.col("limit") / F.col("weight")).alias("at"), "level"))).over(everything)["level"]
    return shared.select("source", "source_size", "n_docs",
                         F.coalesce(F.least("limit", F.col("weight") * level), F.col("limit")).alias("target"))


def balanced_rates(sized: DataFrame, targets: dict[str, DataFrame], steps: int = NEWTON_STEPS) -> DataFrame:
    """``rate`` for each combination of the columns that ``targets`` names.

    ``targets`` maps a column to its groups (``value, target``). Each step moves the tilts of one
    column's groups by gradient over curvature, ``target / taken - 1``, at most 1, then those of the
    next. Groups with a target of 0 have rate 0. Targets that contradict each other are met as far
    as ``steps`` allow.
    """
    columns = list(targets)
    cells = sized.groupBy(*columns).agg(F.sum("size").cast("double").alias("size")).withColumn("tilt", F.lit(0.0))
    for column in columns:
        groups = targets[column].select(F.col("value").alias("of"), F.col("target").alias(f"{column}_target"))
        cells = cells.join(broadcast_if_small(groups), F.col(column).eqNullSafe(F.col("of")), "left").drop("of")
    wanted = [F.col(f"{column}_target") for column in columns]
    cells = materialize(cells.withColumn("open", (F.col("size") > 0) & (F.least(*wanted, F.lit(float("inf"))) > 0)))
    for _ in range(steps):
        missed = 0.0
        for column in columns:
            taken = F.sum(F.when(F.col("open"), F.col("size") * F.exp("tilt")))
            step = F.col(f"{column}_target") / taken.over(Window.partitionBy(column)) - 1
            cells = materialize(cells.withColumn("step", F.when(F.col("open"), step)).withColumn(
                "tilt", F.col("tilt") + F.coalesce(F.least("step", F.lit(1.0)), F.lit(0.0))))
            missed = max(missed, cells.agg(F.max(F.abs("step"))).first()[0] or 0.0)
        if missed <= CLOSE:
            break
    return cells.select(*columns, F.when(F.col("open"), F.round(F.exp("tilt"), 12)).otherwise(0.0).alias("rate"))


def _settled(group: DataFrame, most: int) -> DataFrame:
    """``source, doc_id, size, copies`` of the sources' first groups, changed to meet ``missing``.

    From the copies at hand, and from ``base`` copies of each document, documents are added or taken
    out while they fit what is missing, largest first; the closer of the two results counts.
    """
    def filled(start: str, missing: Column) -> Column:
        def step(state: Column, doc: Column) -> Column:
            rest, size, copies = state["rest"], doc["size"], doc[start]
            more = (F.when((size > 0) & (size <= rest) & (copies < most), 1)
                    .when((size > 0) & (size <= -rest) & (copies > 0), -1).otherwise(0))
            return F.struct((rest - more * size).alias("rest"), F.concat(state["copies"], F.array((copies + more).cast("int"))).alias("copies"))

        first = F.struct(missing.cast("double").alias("rest"), F.array().cast("array<int>").alias("copies"))
        return F.aggregate("docs", first, step)

    docs = group.groupBy("source").agg(
        F.first("missing").alias("missing"), F.sum(F.col("size") * (F.col("copies") - F.col("base"))).alias("above"),
        F.sort_array(F.collect_list(F.struct("size", "doc_id", "copies", "base")), asc=False).alias("docs"))
    tried = docs.withColumn("a", filled("copies", F.col("missing"))).withColumn("b", filled("base", F.col("missing") + F.col("above")))
    best = F.when(F.abs("b.rest") < F.abs("a.rest"), F.col("b.copies")).otherwise(F.col("a.copies"))
    rows = tried.withColumn("copies", best).select("source", F.explode(F.arrays_zip("docs", "copies")).alias("row"))
    return rows.select("source", "row.docs.doc_id", "row.docs.size", "row.copies")


def mix(sized: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Add ``source_size, target, copies`` to every row of ``doc_id, source, size``."""
    rates = balanced_rates(sized, {"source": targets.select(F.col("source").alias("value"), "target")})
    rates = targets.join(rates.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "of", "source_size", "n_docs", "target", "rate")
    rates = broadcast_if_small(materialize(rates))
    rated = sized.join(rates, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    groups = F.ceil(F.col("n_docs") / GROUP_ROWS)
    rated = rated.withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit("group")), groups))
    place = F.row_number().over(Window.partitionBy("source", "group").orderBy("size", "doc_id"))
    # Each group starts at its own fraction, so that their rounding errors don't add up.
    start = F.pmod((F.col("group") + 1) * 0.6180339887498949, F.lit(1.0))
    base, part = F.floor("rate"), F.col("rate") - F.floor("rate")
    copies = base + F.floor(F.col("place") * part + start) - F.floor((F.col("place") - 1) * part + start)
    rated = materialize(rated.withColumn("place", place).select(
        "doc_id", "source", "size", "group", base.cast("int").alias("base"), F.when(F.col("size") > 0, copies).otherwise(0).cast("int").alias("copies")))

    taken = rated.groupBy(F.col("source").alias("also")).agg(F.sum(F.col("size") * F.col("copies")).alias("taken"))
    missing = rates.select("of", "target").join(taken, F.col("of").eqNullSafe(F.col("also"))).select(
        "of", (F.col("target") - F.col("taken")).alias("missing"))
    first = rated.filter("group = 0").join(broadcast_if_small(materialize(missing)), F.col("source").eqNullSafe(F.col("of")))
    columns = ["doc_id", "source", "size", "copies"]
    rows = _settled(first, most).select(*columns).unionByName(rated.filter("group > 0").select(*columns))
    return rows.join(rates.select("of", "source_size", "target"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def mixed_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document of ``documents``."""
    sized = materialize(sizes(spark.read.parquet(f"{data_dir}/documents.parquet")))
    return mix(sized, source_targets(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns.

    Sizes are counted per row, so rows that share an id are taken or left together.
    """
    sized = materialize(sizes(docs))
    taken = mix(sized, source_targets(sized)).filter(F.col("copies") > 0)
    copies = taken.groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return (rows.join(broadcast_if_small(copies), F.col("doc.doc_id").eqNullSafe(F.col("taken_id")))
            .select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("doc.*"))
