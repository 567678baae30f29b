"""All stages of the corpus pipeline in sequence on the smallest sample tables."""

import os

import corpus_pipeline
from linkrank.llm.token_ids import tokenizer_file


def test_stages_pack_what_they_keep(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.good_documents(spark, docs, folder)
    assert good.columns == docs.columns and 0 < good.count() < docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert os.path.exists(tokenizer_file())
    places = {}
    for r in packed.select("sequence_id", "offset", "length").collect():
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    kept = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert kept and kept <= {r["doc_id"] for r in good.select("doc_id").collect()}
