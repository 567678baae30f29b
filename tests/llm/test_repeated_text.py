"""Repeated text against a dictionary of all strings, on texts made up for the test."""

import collections
import hashlib
import random

import numpy as np
import pytest

from linkrank.llm import repeated_text as R

COLUMNS = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]


def brute(rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = collections.Counter(t[p:p + 200] for _, t in texts for p in range(len(t) - 199))
    for i, t in texts:
        gone = np.zeros(len(t) + 2, int)
        for p in range(len(t) - 199):
            if seen[t[p:p + 200]] > 1:
                gone[p + 1:p + 201] = 1
        spans = int(np.count_nonzero(np.diff(gone) == 1))
        kept = bytes(b for b, g in zip(t, gone[1:]) if not g)
        yield i, len(t), len(t) - len(kept), spans, hashlib.sha256(kept).hexdigest()


def corpus():
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 9))) for _ in range(n))
    passage, base = prose(90), prose(300)
    rows = [(0, None), (1, ""), (2, "x" * 199), (3, "x" * 200), (4, "y" * 700), (5, "ab" * 400), (6, base), (7, base)]
    rows += [(10 + k, prose(rng.randrange(60)) + passage[k:len(passage) - k * 3] + prose(rng.randrange(60))) for k in range(30)]
    for k in range(20):
        words = base.split(" ")
        words[rng.randrange(300)] = "edit"
        rows.append((50 + k, " ".join(words[rng.randrange(40):])))
    # Exactly 200 bytes in common, then 199.
    line = prose(80)
    rows += [(80, "1" + line[:150] + "2"), (81, "é" + line[:150] + "3"), (82, "4" + line.encode()[300:498].decode("utf8", "ignore") + "5")]
    # Repeated rows, a repeated id and rows without one.
    rows += [(6, base), (7, prose(70)), (None, prose(50)), (None, passage), (None, prose(50))]
    return rows


@pytest.mark.parametrize("at_once", [1_000_000, 1000])
def test_result_equals_a_dictionary_of_all_strings(spark, monkeypatch, at_once):
    monkeypatch.setattr(R, "BYTES_AT_ONCE", at_once)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in R.without_repeats(docs).select(*COLUMNS).collect()]
    assert sorted(got, key=repr) == sorted(brute(rows), key=repr)


def test_no_documents(spark):
    assert R.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_order_counts_the_tokens_that_neighbours_share():
    rng = np.random.default_rng(2)
    tokens = [rng.integers(0, 6, 200) for _ in range(3)]
    order, shared = R.multikey_order(tokens)
    rows = [tuple(int(t[i]) for t in tokens) for i in order]
    assert rows == sorted(rows)
    assert [next((k for k in range(3) if a[k] != b[k]), 3) for a, b in zip(rows, rows[1:])] == shared.tolist()
