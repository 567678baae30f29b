"""Token ids, packing and token files: exact round trips on texts made up for the test."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkrank.llm import packing, token_files
from linkrank.llm.token_ids import encoder, tokenizer_file

TEXTS = ["", None, " ", "  a", "a ", "a  b", "a \n b", "a\n  b", "\ta b \x1c c", "x  y    z", "l'été  d'où 12 3,4",
         " <|endoftext|> b", "中文 字 ", "a\x85 b", "a\n", "a\nb c \nd", "a b　 c", "Hello, world. Hello, world.",
         "the\x00 end", " ".join(f"word{i % 700}" for i in range(3000)), "x" * 9000]


@pytest.fixture(scope="module")
def expected():
    direct = encoder(tokenizer_file()).direct([t or "" for t in TEXTS])
    return [np.append(ids, np.array([0], "<u4")) for ids in direct]


def _docs(spark):
    rows = [(i * 3, t, "mine") for i, t in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_encoder_equals_library(expected):
    for _ in range(2):
        for ids, right in zip(encoder(tokenizer_file()).encode(pa.array(TEXTS)), expected):
            assert (ids == right[:-1]).all()


def test_packing_is_gapless_and_whole(spark, expected):
    rows = packing.pack(_docs(spark), tokenizer_file(), with_ids=True).collect()
    docs, sequences = {}, {}
    for r in rows:
        assert zlib.crc32(np.array(r["ids"], "<u4")) == r["ids_crc32"] and len(r["ids"]) == r["length"]
        docs.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append(r)
    assert len(docs) == 3 * len(TEXTS)
    for doc_id, pieces in docs.items():
        pieces.sort(key=lambda r: r["piece"])
        assert [p["piece"] for p in pieces] == list(range(len(pieces)))
        assert sum((p["ids"] for p in pieces), []) == expected[doc_id // 3 % len(TEXTS)].tolist()
        assert all(p["length"] == packing.SEQUENCE_LENGTH for p in pieces[1:])
    for pieces in sequences.values():
        at = 0
        for p in sorted(pieces, key=lambda r: r["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= packing.SEQUENCE_LENGTH


def test_packer_closes_the_fullest():
    packer = packing.Packer(10, 2, 0)
    assert [packer.place(n) for n in (6, 5, 9, 5, 4, 1)] == [(0, 0), (1, 0), (2, 0), (1, 5), (3, 0), (2, 9)]
    assert packer._open <= 2


@pytest.mark.parametrize("ids", [
    [], [0], [0] * 5000, [50256] * 70, [32767, 32766, 1], list(range(5000)),
    np.random.default_rng(1).zipf(1.3, 20000).clip(0, 50256).tolist()])
def test_coding_round_trip(ids):
    ids = np.array(ids, "<u4")
    words, blocks, escapes = token_files.encode_ids(ids)
    assert (token_files.decode_ids(words, escapes) == ids).all()
    assert len(blocks) == -(-len(ids) // token_files.BLOCK)
    size = token_files.BLOCK
    ranges = [(k * size, min((k + 1) * size, len(ids))) for k in range(len(blocks))]
    for start, stop in ranges + [(len(ids) // 3, len(ids) // 2), (max(len(ids) - 1, 0), len(ids))]:
        if start < stop:
            assert (token_files.decode_range(words, blocks, escapes, start, stop) == ids[start:stop]).all()


def test_files_read_back_whole(spark, expected, scratch):
    token_files.write_token_files(_docs(spark), f"{scratch}/files", tokenizer_file())
    rows = token_files.read_token_files(spark, f"{scratch}/files").orderBy("doc_id").collect()
    at = 0
    for r, i in zip(rows, range(3 * len(TEXTS)), strict=True):
        right = expected[i % len(TEXTS)]
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (i * 3, at, len(right))
        assert r["ids"] == right.tolist() and r["ids_crc32"] == zlib.crc32(right)
        at += len(right)
    every = [x for r in rows for x in r["ids"]]
    for start, stop in ((0, at), (at // 3, at // 2), (at - 1, at + 5), (at, at + 5), (7, 7), (1000, 1030)):
        runs = token_files.read_id_range(spark, f"{scratch}/files", start, stop).orderBy("start").collect()
        assert [x for r in runs for x in r["ids"]] == every[start:stop]
        assert not runs or runs[0]["start"] == start


def test_empty_tables(spark, scratch):
    empty = _docs(spark).filter(F.lit(False))
    assert packing.pack(empty, tokenizer_file()).count() == 0
    token_files.write_token_files(empty, f"{scratch}/none", tokenizer_file())
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
