"""Packing groups hold a bounded number of pieces. All texts are made up for the test."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tickcast.llm import packing, queries


def test_groups_follow_the_number_of_pieces(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(packing, "GROUP_PIECES", 32)
    text = " ".join(str(i) for i in range(40_000))
    docs = spark.createDataFrame([(i, text, None, None, None) for i in (None, None, 7, 7)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for packed in (corpus_pipeline.pack_sequences(spark, docs, ""), queries.packed_sequences(spark, str(tmp_path))):
        sizes = Counter(r.sequence_id >> 32 for r in packed.select("sequence_id").collect())
        assert sum(sizes.values()) > 200 and max(sizes.values()) <= 64
