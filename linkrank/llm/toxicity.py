"""Toxicity scores from a factorization machine over hashed terms.

A document's terms are its lower-cased words and the first letters of longer ones, each
present or absent, hashed to ``2 ** TERM_BITS`` places. The machine adds a weight for
every term and, through a short vector per term, a weight for every pair of terms; so an
insult can count for more next to the mention of a group.

The model is fitted on at most ``MAX_TRAINING`` labelled documents of each class, drawn
by a hash of their ids. Every document is scored over its whole text. Null and empty
texts get the score of a document without terms.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.token_ids import split_words
from linkrank.operators.skew import broadcast_if_small

TERM_BITS = 18
FACTORS = 4
STEM = 4
MAX_TRAINING = 4_000
EPOCHS = 6
THRESHOLD = 0.7


def document_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``document, term`` for every distinct hashed term of each text."""
    documents, codes, words = split_words(texts)
    words = [w.strip(".,;:!?\"'()").lower() for w in words]
    mask = (1 << TERM_BITS) - 1
    whole = np.array([zlib.crc32(w.encode()) & mask for w in words], np.int64)
    stems = np.array([zlib.crc32(b"stem " + w[:STEM].encode()) & mask for w in words], np.int64)
    both = np.concatenate([documents << TERM_BITS | whole[codes], documents << TERM_BITS | stems[codes]])
    both = np.unique(both)
    return both >> TERM_BITS, both & mask


class FactorizationMachine:
    """Logistic factorization machine on sets of terms, scaled by the root of their number."""

    def __init__(self, seed: int = 1) -> None:
        self.bias = 0.0
        self.weights = np.zeros(1 << TERM_BITS, np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.01, (1 << TERM_BITS, FACTORS)).astype(np.float32)

    def margins(self, n: int, documents: np.ndarray, terms: np.ndarray, scale: np.ndarray) -> np.ndarray:
        linear = np.bincount(documents, self.weights[terms], n)
        pairs = np.zeros(n)
        for k in range(FACTORS):
            v = self.factors[terms, k]
            pairs += np.bincount(documents, v, n) ** 2 - np.bincount(documents, v * v, n)
        return self.bias + linear + 0.5 * pairs * scale

    @staticmethod
    def scale(n: int, documents: np.ndarray) -> np.ndarray:
        return 1 / np.maximum(1, np.bincount(documents, minlength=n))

    def score(self, n: int, documents: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(n, documents, terms, self.scale(n, documents)), -30, 30)))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, batch: int = 64,
            rate: float = 0.1, decay: float = 1e-4) -> None:
        """Adagrad on the log loss, with both classes weighted alike."""
        rng = np.random.default_rng(2)
        weight = np.where(labels == 1, 0.5 / max(1e-9, labels.mean()), 0.5 / max(1e-9, 1 - labels.mean()))
        seen_w, seen_v = np.full_like(self.weights, 1e-2), np.full_like(self.factors, 1e-2)
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for start in range(0, len(order), batch):
                rows = order[start:start + batch]
                documents = np.repeat(np.arange(len(rows)), [len(texts[i]) for i in rows])
                terms = np.concatenate([texts[i] for i in rows])
                scale = self.scale(len(rows), documents)
                margin = np.clip(self.margins(len(rows), documents, terms, scale), -30, 30)
                error = (1 / (1 + np.exp(-margin)) - labels[rows]) * weight[rows]
                self.bias -= rate * 0.1 * error.mean()
                used, place = np.unique(terms, return_inverse=True)
                slope = np.bincount(place, error[documents]) + decay * self.weights[used]
                seen_w[used] += slope**2
                self.weights[used] -= rate * slope / np.sqrt(seen_w[used])
                for k in range(FACTORS):
                    v = self.factors[terms, k]
                    sums = np.bincount(documents, v, len(rows))
                    slope = np.bincount(place, (error * scale)[documents] * (sums[documents] - v)) \
                        + decay * self.factors[used, k]
                    seen_v[used, k] += slope**2
                    self.factors[used, k] -= rate * slope / np.sqrt(seen_v[used, k])


def train(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING) -> FactorizationMachine:
    """Fit on ``doc_id, text`` and ``doc_id, toxic``; only hashed terms reach the Spark driver."""
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    drawn = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for c in (0, 1)]
    rows = docs.select("doc_id", "text").join(broadcast_if_small(drawn[0].unionByName(drawn[1])), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents, terms = document_terms(batch.column("text"))
            ends = np.searchsorted(documents, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic").cast(pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(terms.astype(np.int32)))],
                ["doc_id", "toxic", "terms"])

    found: pd.DataFrame = rows.mapInArrow(run, "doc_id long, toxic int, terms array<int>").toArrow().to_pandas()
    found = found.sort_values("doc_id", kind="stable")
    model = FactorizationMachine()
    if found["toxic"].nunique() == 2:
        model.fit([np.asarray(t, np.int64) for t in found["terms"]], found["toxic"].to_numpy(np.float64))
    return model


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id, score`` for every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(batch.num_rows, *document_terms(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents``; a third of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = train(docs, labels.filter(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
