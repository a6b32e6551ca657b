"""Columns of the input that are named like an operator's own come through unchanged. All texts are made up for the tests."""

from __future__ import annotations

from tickcast.llm import line_dedup, mixing, pseudonyms, queries, simhash

NAMES = ["size", "source_size", "target", "copies", "copy", "n_removed_lines", "a.b", "marked", "found_", "new", "document", "values"]


def test_columns_come_through(spark):
    rows = [(i, f"text number {i} of many words\nMenu", f"s{i % 12}", *NAMES) for i in range(24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in NAMES))
    changed = (
        line_dedup.without_shared_lines(docs), simhash.drop_near_duplicates(docs), mixing.mixed_documents(docs), pseudonyms.pseudonymize(docs, "key").drop("n_pseudonyms"))
    for found in changed:
        assert found.columns == docs.columns
        assert {tuple(r)[3:] for r in found.collect()} == {tuple(NAMES)}


def test_mix_of_documents_without_ids(spark):
    rows = [(None, f"{i} " + "word " * 9, "ab"[i % 2]) for i in range(400)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in mixed.selectExpr("size * copies taken", "source", "target").groupBy("source", "target").sum("taken").collect():
        assert abs(r["sum(taken)"] - r["target"]) <= 10


def test_runs_without_a_key_share_no_pseudonyms(spark, tmp_path):
    spark.createDataFrame([(1, "write to jo@example.org")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first, second = (queries.pseudonymized_documents(spark, str(tmp_path)).first().text for _ in range(2))
    assert first != second and "jo@example.org" not in first + second
