"""URL filters by a cascade of Bloom filters.

A rule names a host and the beginning of a path. Every url has few keys that a rule
could equal: the ends of its host combined with the beginnings of its path. Over all
keys of the corpus, the first filter of a cascade holds the listed keys, the second the
keys that the first lets through by mistake, the third the listed keys that the second
lets through, and so on until no mistakes are left. The first filter that lacks a key
therefore decides exactly whether it is listed, with no join of urls and rules.

Filters are arrays of 64-bit words made by aggregation and read through scalar
subqueries. Their size follows the number of rules, which is checked. If a filter lets
through more keys than the next may hold, as can happen with many urls and rules, it is
built again with twice the bits for each key.

A null url, or one without ``://``, has an empty host and path and meets no rule. A url
that no rule fits is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# (host, path, verdict); a path begins and ends with a slash.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
BITS_PER_KEY = 10
HASHES = 5
MAX_RULES = 10_000_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit("")) for n in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def _positions(key: Column, level: int, n_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(n_bits)) for i in range(HASHES)]


def _filter(keys: DataFrame, level: int, n_keys: int, bits_per_key: int) -> tuple[Column, int]:
    """A Bloom filter of ``key`` as a scalar subquery of 64-bit words, and its number of bits."""
    n_words = max(1, -(-n_keys * bits_per_key // 64))
    bits = keys.select(F.explode(F.array(*_positions(F.col("key"), level, n_words * 64))).alias("bit"))
    words = bits.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
    every = keys.sparkSession.range(n_words).select(F.col("id").alias("word")).join(words, "word", "left")
    packed = every.agg(F.transform(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))),
                                   lambda w: w["bits"]).alias("filter"))
    return materialize(packed).scalar(), n_words * 64


def _holds(words: Column, n_bits: int, key: Column, level: int) -> Column:
    """Whether a filter has all bits of a key."""
    test = F.lit(True)
    for position in _positions(key, level, n_bits):
        word = F.element_at(words, (F.floor(position / 64) + 1).cast("int"))
        test = test & (F.call_function("bit_get", word, (position % 64).cast("int")) == 1)
    return test


class Cascade:
    """Exact membership of listed keys among the keys of a universe."""

    def __init__(self, listed: DataFrame, universe: DataFrame, max_keys: int = MAX_RULES) -> None:
        listed = materialize(listed.select("key").distinct())
        self.filters: list[tuple[Column, int]] = []
        inside, outside = listed, universe.select("key")
        n_keys = inside.count()
        if n_keys > max_keys:
            raise ValueError(f"{n_keys} rules are too many for a filter that every task holds")
        while n_keys:
            level, bits = len(self.filters), BITS_PER_KEY
            while True:
                made = _filter(inside, level, n_keys, bits)
                passed = outside.filter(_holds(*made, F.col("key"), level))
                if level == 0:
                    passed = passed.distinct().join(listed, "key", "left_anti")
                passed = materialize(passed)
                n_passed = passed.count()
                if n_passed <= max_keys:
                    break
                bits *= 2
            self.filters.append(made)
            inside, outside, n_keys = passed, inside, n_passed

    def contains(self, key: Column) -> Column:
        """For keys of the universe: the first filter that lacks the key decides."""
        out = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            out = F.when(~_holds(*self.filters[level], key, level), F.lit(level % 2 == 1)).otherwise(out)
        return out


def _key(labels: int, depth: int) -> Column:
    """The last labels of ``host`` and the first folders of ``path``; null if there are fewer."""
    has = (F.size(F.split("host", r"\.")) >= labels) & (F.size(F.split("path", "/")) >= depth + 2)
    return F.when(has & (F.col("host") != ""), F.concat(
        F.substring_index("host", ".", -labels), F.substring_index("path", "/", depth + 1), F.lit("/")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``doc`` (a struct of the input columns), ``host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict``. The longest rule that fits a url decides.
    """
    keyed = rules.select(F.concat(F.translate("host", UPPER, LOWER), "path").alias("key"), "verdict",
                         F.size(F.split("host", r"\.")).alias("labels"), (F.size(F.split("path", "/")) - 2).alias("depth"))
    # One pair of numbers for each form of rule, such as two labels and one folder.
    forms = [(r["labels"], r["depth"]) for r in keyed.select("labels", "depth").distinct().collect()]
    host, path = url_parts(F.col(url))
    parts = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("doc"),
                         host.alias("host"), path.alias("path"))
    names = [f"key_{i}" for i in range(len(forms))]
    parts = parts.withColumns({name: _key(*form) for name, form in zip(names, forms)})
    keys = F.array_compact(F.array(*names)) if names else F.array().cast("array<string>")
    universe = parts.select(F.explode(keys).alias("key"))
    fits = {v: Cascade(keyed.filter(F.col("verdict") == v), universe) for v in ("allow", "block")}

    def found(key: Column) -> Column:
        verdict = F.when(fits["allow"].contains(key), "allow").when(fits["block"].contains(key), "block")
        return F.when(key.isNotNull() & verdict.isNotNull(), F.struct(
            F.length(key).alias("length"), key.alias("key"), verdict.alias("verdict")))

    none = F.lit(None).cast("struct<length:int,key:string,verdict:string>")
    best = parts.withColumn("best", F.array_max(F.array(none, *[found(F.col(name)) for name in names])))
    return best.select("doc", "host", "path", F.col("best.key").alias("rule"),
                       F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    rules = spark.sql("SELECT * FROM VALUES " + ", ".join(map(str, RULES)) + " AS t(host, path, verdict)")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules).select(F.col("doc.page_id").alias("page_id"), "host", "path", "rule", "verdict")
