"""Quality filter with learned decision lists.

``statistics`` measures every whole text with built-in functions. ``learn`` finds
an ordered list of rules by sequential covering: it grows one conjunction of
thresholds on two thirds of the labelled documents, prunes it on the others, keeps
it when nearly all that it rejects is bad, sets aside what it covers, and starts
the next. ``rejected_by`` turns the list into one Spark conditional expression.

All counts that learning needs come from aggregations over every labelled row; the
Spark driver sees one row for each statistic and threshold.

Null and empty texts have no words and fail the length rule. Without labelled rows,
or where no rule is precise enough, the list is empty and only the fixed rules
decide. Other columns of the input are carried along in a struct, so that their
names can't clash.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.skew import broadcast_if_small
from linkrank.session import materialize

BLANKS = " \t\n\x0b\f\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# The shares that rules may test, each between 0 and a few units.
SHARES = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "capital_share": "n_capitals / word_chars",
    "double_line_share": "n_dup_lines / n_lines",
}
# Thresholds tried for each share: even steps, and quantiles of good and of bad documents.
STEPS = 20
QUANTILES = [0.005, 0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98, 0.995, 0.999]


@dataclass(frozen=True)
class Condition:
    """``share >= threshold`` if ``above``, else ``share < threshold``."""

    share: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.share)
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.share} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _next(items: Column) -> Column:
    """The array without its first element."""
    return F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0)))


def statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc`` (a struct of all input columns) and the counts of each whole text."""
    cut = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).withColumn("trimmed", F.btrim("text", F.lit(BLANKS)))
    cut = cut.select(
        "doc",
        F.when(F.col("trimmed") == "", F.array().cast("array<string>"))
        .otherwise(F.split("trimmed", r"[\x20\x09-\x0D]+")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("lines"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )
    hashed = cut.select(
        "doc", "n_symbols", "n_capitals",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("codes"),
    )
    # A window of three words is known by a 64-bit hash of its words' hashes.
    second, third = _next(F.col("codes")), F.slice("codes", 3, F.greatest(F.size("codes") - 2, F.lit(0)))
    windows = F.slice(
        F.zip_with(F.zip_with("codes", second, lambda a, b: F.xxhash64(a, b)), third,
                   lambda ab, c: F.xxhash64(ab, c)),
        1, F.greatest(F.size("codes") - 2, F.lit(0)))
    windowed = hashed.withColumn("windows", windows).drop("codes")
    ordered = windowed.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows")
    # Starts of the windows that occur again, then the words that these windows cover.
    starts = ordered.withColumn("starts", F.sort_array(F.array_distinct(F.flatten(F.filter(
        F.zip_with("ordered", _next(F.col("ordered")),
                   lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))),
        lambda pair: pair.isNotNull()))))).drop("ordered")
    covered = F.aggregate(
        F.zip_with("starts", _next(F.col("starts")), lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3))),
        F.lit(0), lambda total, n: total + n)
    return (starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))))


def with_shares(stats: DataFrame) -> DataFrame:
    """Add the shares that rules test; 0 where a text has no words."""
    return stats.withColumns({name: F.when(F.col("n_words") > 0, F.expr(share)).otherwise(0.0)
                              for name, share in SHARES.items()})


def _counts(cells: DataFrame, bins: list[str]) -> dict[tuple[int, int], tuple[int, int]]:
    """Bad and good documents for each share (by position) and bin."""
    rows = (cells.select(F.posexplode(F.array(*bins)).alias("share", "bin"), "bad", "good")
            .groupBy("share", "bin").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).collect())
    return {(r["share"], r["bin"]): (r["bad"], r["good"]) for r in rows}


def _best_condition(counts: dict, cuts: list[list[float]], least: float,
                    misled: set[int]) -> tuple[float, int, bool, int] | None:
    """The condition with the greatest precision gain weighted by the bad documents kept."""
    bad = sum(b for (s, _), (b, _) in counts.items() if s == 0)
    good = sum(g for (s, _), (_, g) in counts.items() if s == 0)
    before = bad / max(1, bad + good)
    best = None
    for share, thresholds in enumerate(cuts):
        for k in range(1, len(thresholds) + 1) if share not in misled else ():
            for above in (True, False):
                inside = [c for (s, b), c in counts.items() if s == share and (b >= k) == above]
                p, n = sum(c[0] for c in inside), sum(c[1] for c in inside)
                gain = p * ((p + 0.5) / (p + n + 1) - before)
                if p >= least and gain > 0 and (best is None or gain > best[0]):
                    best = (gain, share, above, k)
    return best


def learn(stats: DataFrame, bad: Column, max_rules: int = 8, max_conditions: int = 3,
          min_precision: float = 0.98, min_share: float = 0.01) -> list[Rule]:
    """An ordered list of rules that reject bad documents.

    ``stats`` are labelled rows from ``statistics``, with ``bad`` true or false.
    A rule is kept if at least ``min_precision`` of what it rejects among the
    documents held back for pruning is bad, and it finds ``min_share`` of the bad.
    """
    names = list(SHARES)
    rows = materialize(with_shares(stats.filter(~F.col("base_failed") & bad.isNotNull())).select(
        *names, bad.alias("is_bad"), (F.pmod(F.xxhash64("n_words", "word_chars", "n_capitals"), F.lit(3)) == 0)
        .alias("held")))
    found = rows.groupBy("is_bad").agg(*[F.percentile_approx(n, QUANTILES, 10000).alias(n) for n in names]).collect()
    if len(found) < 2:
        return []
    cuts = []
    for n in names:
        at = sorted({float(t) for r in found for t in r[n]})
        cuts.append(sorted({*at, *(at[0] + (at[-1] - at[0]) * k / STEPS for k in range(1, STEPS))}))
    # Equal rows for the search are counted once: a cell is one combination of bins.
    bins = [f"bin_{n}" for n in names]
    cells = materialize(
        rows.select("held", "is_bad", *[
            sum((F.col(n) >= t).cast("int") for t in thresholds).alias(b)
            for n, b, thresholds in zip(names, bins, cuts)])
        .groupBy("held", *bins).agg(F.count_if("is_bad").alias("bad"), F.count_if(~F.col("is_bad")).alias("good")))
    total = cells.agg(F.sum("bad")).first()[0]

    def holds(rule: list[tuple[int, bool, int]]) -> Column:
        test = F.lit(True)
        for share, above, k in rule:
            test = test & ((F.col(bins[share]) >= k) if above else (F.col(bins[share]) < k))
        return test

    rules: list[Rule] = []
    left = F.lit(True)
    misled: set[int] = set()  # shares that began a rule which failed on the documents held back
    while len(rules) < max_rules:
        grown: list[tuple[int, bool, int]] = []
        while len(grown) < max_conditions:
            counts = _counts(cells.filter(~F.col("held") & left & holds(grown)), bins)
            best = _best_condition(counts, cuts, min_share * total / 2, misled)
            if best is None:
                break
            grown.append(best[1:])
        if not grown:
            break
        # Prune: of all beginnings of the rule, the one that does best on the documents held back.
        sums = cells.filter(F.col("held") & left).agg(*[
            F.coalesce(F.sum(F.when(holds(grown[:k]), F.col(c))), F.lit(0)).alias(f"{c}{k}")
            for k in range(1, len(grown) + 1) for c in ("bad", "good")]).first()
        value = {k: (sums[f"bad{k}"] or 0, sums[f"good{k}"] or 0) for k in range(1, len(grown) + 1)}
        precise = {k: p for k, (p, n) in value.items()
                   if p >= max(1, min_share * total / 4) and p >= min_precision * (p + n)}
        if not precise:
            misled.add(grown[0][0])
            continue
        keep = grown[:max(precise, key=lambda k: (precise[k], -k))]
        rules.append(tuple(Condition(names[s], above, cuts[s][k - 1]) for s, above, k in keep))
        left = left & ~holds(keep)
    return rules


def rejected_by(rules: list[Rule]) -> Column:
    """The first rule that a document meets, as text; null if it meets none."""
    out = F.when(F.col("n_words") < MIN_WORDS, F.lit(f"n_words < {MIN_WORDS}")).when(
        F.col("base_failed"), F.lit(f"repeated words > {MAX_REPEATED_PERCENT}%"))
    for rule in rules:
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column()
        out = out.when(test, F.lit(" and ".join(map(str, rule))))
    return out


def _labelled(rows: DataFrame, key: Column, labels: DataFrame) -> DataFrame:
    marks = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
             .groupBy(F.col("doc_id").alias("label_id")).agg(F.min("quality").alias("quality")))
    return rows.join(broadcast_if_small(marks), key == F.col("label_id"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every document, with rules learned from ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    stats = materialize(statistics(docs).select(F.col("doc.doc_id").alias("doc_id"), "*").drop("doc"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rules = learn(_labelled(stats, F.col("doc_id"), labels), F.col("quality") == 0)
    return with_shares(stats).withColumn("rejected_by", rejected_by(rules)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.col("rejected_by").isNull().alias("kept"), "rejected_by")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    # Cut here: the rules read each statistic several times.
    stats = materialize(statistics(docs))
    known = _labelled(stats.withColumn("key", F.col("doc.doc_id")).drop("doc"), F.col("key"), labels)
    rules = learn(known, F.col("quality") == 0)
    return with_shares(stats).filter(rejected_by(rules).isNull()).select("doc.*")
