"""The n-gram join against a comparison of all pairs, on texts made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from linkrank.llm import ngram_join as J

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(texts, width, percent):
    sets = {}
    for i, t in texts.items():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")]
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def corpus():
    """A large family of edited copies, truncated ones, a shared passage, short and odd texts."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(90)]
    passage = [f"p{i}" for i in range(30)]
    texts = []
    for k in range(160):
        words = base.copy()
        for _ in range(rng.choice([0, 1, 1, 2, 3, 4, 6])):
            words[rng.randrange(len(words))] = rng.choice(["edit", f"e{k % 9}", f"u{k}"])
        texts.append(" ".join(words))
    texts += [" ".join(base[:n]) for n in range(40, 90, 2)] + [" ".join(base[n:]) for n in range(0, 60, 3)]
    texts += [" ".join(passage + [f"x{k}y{i}" for i in range(rng.randrange(3, 80))]) for k in range(60)]
    texts += [None, "", " \n", "a", "A", "a b", "B a", "a b c d", "a  B\tc d", "a b c d e", "É é", "é é"] * 2
    rng.shuffle(texts)
    return {i * 7 + 3: t for i, t in enumerate(texts)}


@pytest.mark.parametrize("block,width,percent", [(2000, 4, 85), (20, 5, 80)])
def test_groups_match_all_pairs(spark, block, width, percent, monkeypatch):
    monkeypatch.setattr(J, "BLOCK", block)
    monkeypatch.setattr(J, "FREQUENT", 20)
    texts = corpus()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = J.similar_groups(docs, width, percent).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute(texts, width, percent)


def test_one_of_each_group_stays(spark):
    same = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame(
        [(5, same, 1), (2, same + " more", 2), (9, "other text", 3), (9, "other text", 3), (None, same, 4), (7, None, 5),
         (8, None, 6), (None, "no id", 7), (None, "no id", 7)], "doc_id long, text string, key long")
    docs = docs.withColumn("dropped_id", F.lit("x"))
    kept = J.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["key"] for r in kept.collect()) == [2, 3, 5, 6, 7]
    assert J.keep_one_of_each(docs.filter(F.lit(False))).count() == 0
