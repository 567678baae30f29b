"""Targets and copies of the source mix on rows made up for the test."""

import pytest
from pyspark.sql import functions as F

from linkrank.llm import source_mixing as M


def targets_by_hand(sizes, weights, percent=150, most=2):
    """Share by weight, cap, and reshare the excess until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = sum(sizes.values()) * percent / 100, set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not full:
            return out | {s: left * weight[s] / total for s in open_}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return out


def _docs(spark):
    rows, i = [], 0
    for source, n in (("a", 40), ("b", 3000), ("c", 300), ("d", 900), (None, 200)):
        for k in range(n):
            rows.append((i, " ".join(["x"] * (1 + (k * 37) % 120)), source))
            i += 1
    rows += [(i, None, "a"), (i + 1, "", "e"), (i + 2, " \n ", "c")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_mix_meets_targets(spark):
    sized = M.sizes(_docs(spark))
    rows = M.mix(sized, M.source_targets(sized)).collect()
    assert len(rows) == 4443
    size, taken = {}, {}
    for r in rows:
        assert r["copies"] in (0, 1, 2)
        size[r["source"]] = size.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
    expected = targets_by_hand(size, [5, 2, 1])
    for r in rows:
        assert r["source_size"] == size[r["source"]]
        assert r["target"] == pytest.approx(expected[r["source"]])
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 1 + 0.002 * target
    again = M.mix(sized.repartition(7), M.source_targets(sized)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_documents_are_repeated_with_their_columns(spark):
    docs = _docs(spark).withColumn("copies", F.lit("mine")).withColumn("size", F.lit(1))
    mixed = M.mixed_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert set(counts.values()) == {1, 2} and not {4440, 4441, 4442} & set(counts)
    assert M.mixed_documents(docs.limit(0)).count() == 0


def test_small_sources_of_long_documents_come_near_their_targets(spark):
    rows = [(i, source, 30 + (i * i * 7919) % 3000) for i, source in enumerate(s for s in "abcdef" for _ in range(50))]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken = M.mix(sized, M.source_targets(sized)).groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert len(taken) == 6
    for r in taken:
        assert r["taken"] == pytest.approx(r["target"], rel=0.01)


def test_rates_meet_targets_of_sources_and_languages_together(spark):
    sizes = {("a", "en"): 500, ("a", "de"): 100, ("b", "en"): 300, ("b", None): 300, ("c", "de"): 50}
    sized = spark.createDataFrame([(*k, v // 2) for k, v in sizes.items()] * 2, "source string, lang string, size long")
    # What these rates take; balancing has to find them again.
    tilts = {"a": 1.5, "b": 0.5, "c": 1.0}, {"en": 0.8, "de": 1.6, None: 1.2}
    targets = []
    for k, column in enumerate(("source", "lang")):
        sums = {}
        for groups, size in sizes.items():
            sums[groups[k]] = sums.get(groups[k], 0.0) + size * tilts[0][groups[0]] * tilts[1][groups[1]]
        targets.append((column, spark.createDataFrame(list(sums.items()), "value string, target double")))
    got = M.balanced_rates(sized, dict(targets)).collect()
    assert len(got) == 5
    for r in got:
        assert r["rate"] == pytest.approx(tilts[0][r["source"]] * tilts[1][r["lang"]], rel=1e-6)
