"""Licence notices planted in filler text, and toxicity learned from words that are
made up for the test."""

import random

from pyspark.sql import functions as F

from linkrank.llm import license_scan as L
from linkrank.llm import toxicity as T


def test_notices_are_found_where_they_stand(spark):
    rng = random.Random(1)
    rows, right = [(900, None), (901, ""), (902, "MIT License"), (903, "under the MIT License of mind")], set()
    for i in range(200):
        filler = [f"f{rng.randrange(9999)}" for _ in range(rng.randrange(0, 300))]
        if i % 2:
            name = rng.choice(list(L.TEMPLATES))
            at = rng.randrange(len(filler) + 1)
            filler[at:at] = L.TEMPLATES[name].upper().split()
            right.add((i, name, at))
        rows.append((i, " ".join(filler)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("license", F.lit("mine"))
    found = {(r["doc_id"], r["license"], r["first_word"]) for r in L.find_licenses(docs, L.TEMPLATES).collect()}
    assert right == found
    assert L.find_licenses(docs.limit(0), L.TEMPLATES).count() == 0


def test_each_notice_is_found_once_and_without_its_punctuation(spark):
    names = list(L.TEMPLATES)
    rows = [(i, f"so -- {L.TEMPLATES[n].rstrip('.')}, and") for i, n in enumerate(names)]
    # Comment signs before each line, and two notices side by side.
    lines = L.TEMPLATES["Apache-2.0 header"].split()
    rows.append((900, "\n".join("# " + " ".join(lines[i:i + 6]) for i in range(0, len(lines), 6))))
    rows.append((901, f"{L.TEMPLATES['GPL header']} {L.TEMPLATES['AGPL header']} (c) me; all rights reserved!"))
    rows += [(902, "all rights"), (903, "reserved"), (904, "-- ."), (905, "all rights were reserved")]
    found = {(r["doc_id"], r["license"], r["first_word"]) for r in L.find_licenses(
        spark.createDataFrame(rows, "doc_id long, text string"), L.TEMPLATES).collect()}
    assert {f for f in found if f[0] < 900} == {(i, n, 2) for i, n in enumerate(names)}
    assert {f[:2] for f in found if f[0] >= 900} == {
        (900, "Apache-2.0 header"), (901, "GPL header"), (901, "AGPL header"), (901, "All rights reserved")}


def test_pairs_of_terms_are_learned(spark):
    """A harsh word is toxic only next to a group's name."""
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        harsh, group = rng.random() < 0.5, rng.random() < 0.5
        words = [f"w{rng.randrange(200)}" for _ in range(6)] + ["harshword"] * harsh + ["groupname"] * group
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(harsh and group)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = T.train(docs.filter("doc_id < 1000").drop("toxic"), docs.filter("doc_id < 1000").select("doc_id", "toxic"))
    scores = {r["doc_id"]: r["score"] for r in T.score(docs, model).collect()}
    right = [(scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[1000:]]
    assert sum(right) / len(right) > 0.9
    odd = T.score(spark.createDataFrame([(1, None), (2, ""), (None, "w1")], "doc_id long, text string"), model).collect()
    assert len(odd) == 3 and all(0 <= r["score"] <= 1 for r in odd)
