"""Phrases and their counts against a plain count, on texts made up for the test."""

import collections
import random
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from linkrank.llm import phrases as P

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def brute(rows, top, least):
    f, n = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                f.update((lang, *words[i:i + k]) for i in range(len(words) - k + 1))
    candidates = {k: v for k, v in f.items() if len(k) > 2 and v >= least}
    found = collections.defaultdict(list)
    for (lang, *words), a in candidates.items():
        longer = [v for (other, *w), v in candidates.items() if other == lang and len(w) > len(words)
                  and any(w[i:i + len(words)] == words for i in range(len(w)))]
        if any(100 * v >= 80 * a for v in longer):
            continue
        cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s)
            for lang, some in found.items() for i, (s, a, p, l, r) in enumerate(sorted(some)[:top])]


def texts():
    rng = random.Random(8)
    words = ["New", "york", "city", "é", "of", "the", "THE", "a-b", " x", "\x00", "näive"]
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "?!"]) for _ in range(rng.randrange(40)))
        yield rng.choice(["en", "de", None]), text
    yield from [("en", "New York City " * 30), ("xx", None), (None, ""), ("en", "of the " * 2000), ("yy", "...")]


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(P, "SHARD_BYTES", 3000)
    monkeypatch.setattr(P, "RANGE_WORDS", 2000)
    rows = list(texts())
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    for top, least in ((2000, 30), (7, 12)):
        got = [tuple(r) for r in P.collocations(docs, top, least).select(*COLUMNS).collect()]
        assert sorted(got) == sorted(brute(rows, top, least))


def test_shards_get_back_a_few_bits_for_each_phrase(spark):
    docs = spark.createDataFrame([("en", " ".join(f"w{i}" for i in range(k, k + 5000))) for k in range(0, 20000, 2500)], "lang string, text string")
    back = P._merged(P._shards(docs.coalesce(1)), 1, 1, 1).filter("shard is not null")
    held = back.selectExpr("sum(length(keys) + length(numbers))").first()[0]
    assert held < 4 * 22500


def test_no_documents(spark):
    assert P.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@given(st.dictionaries(st.integers(0, 2**64 - 1), st.integers(1, 2**40), max_size=60))
def test_filter_is_lossless(counts):
    keys = np.array(sorted(counts), np.uint64)
    numbers = np.array([counts[k] for k in sorted(counts)], np.int64)
    again, found = P.unpacked_filter(P.packed_filter(keys, numbers))
    assert (again == keys).all() and (found == numbers).all()
    assert (P.restored(P.permuted(keys)) == keys).all()
