"""Quality statistics against a plain Python count, and the learned rules on rows
made up for the test."""

import re
from collections import Counter

from pyspark.sql import functions as F

from linkrank.llm import quality_rules as Q

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts: odd blanks, repeated lines and words, symbols, other scripts.
TEXTS = [None, "", " \n\t", "one", "a b c a b c a b c", "a b c d a b", "x\ny\n\nx\n \nx\n y", "# a*b $5 <i>|&%",
         "a b c d", "ein ß É 中文 𝒳 字", "w " * 500, " ".join(f"w{i % 97}" for i in range(5000)),
         "\x0b a \x0c b\r\nc", "a b a b a b x a b a"]


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    seen, double = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            double += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), double, len(repeated),
            n < 50 or 100 * len(repeated) > 50 * n)


def test_statistics_match_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = Q.statistics(docs).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                     "n_repeat_words", "base_failed").collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == {i: brute(t) for i, t in enumerate(TEXTS)}


def _corpus(spark):
    """60 plain, 40 shouting and 20 symbol-ridden documents, with an extra column of a clashing name."""
    plain = [(i, " ".join(f"word{i}x{k}" for k in range(80 + i)), 1) for i in range(60)]
    loud = [(100 + i, " ".join(f"LOUD{i}X{k}" for k in range(70 + i)), 0) for i in range(40)]
    marks = [(200 + i, " ".join(f"word{i}y{k}###" for k in range(70 + i)), 0) for i in range(20)]
    rows = spark.createDataFrame(plain + loud + marks, "doc_id long, text string, quality int")
    return rows.drop("quality").withColumn("n_words", F.lit("mine")), rows.select("doc_id", "quality")


def test_learned_rules_split_good_from_bad(spark):
    docs, labels = _corpus(spark)
    kept = Q.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(60))


def test_empty_tables_and_missing_labels(spark):
    docs, labels = _corpus(spark)
    assert Q.keep_good(docs.limit(0), labels).count() == 0
    # Without labels only the fixed rules decide, and all of these texts pass them.
    assert Q.keep_good(docs, labels.limit(0)).count() == 120
