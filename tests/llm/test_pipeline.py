"""The corpus pipeline on clashing column names, odd rows and empty tables made up for the test."""

from __future__ import annotations

import random
from zlib import crc32

import corpus_pipeline
import pytest

from tidewater.llm import jobs

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars int, kept string, score string"


def _tables(spark, folder, docs: list[tuple]) -> str:
    spark.createDataFrame(docs, DOCUMENT).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[5] == "good"), r[0] % 2) for r in docs], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "x" * 50 + " the leaked passage of the benchmark")][:len(docs)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return str(folder)


def _documents() -> list[tuple]:
    rng = random.Random(3)
    words = [a + b for a in ("tide", "boat", "wind", "haul", "net") for b in "abcdefghijklmnopqrst"]
    docs = [(i, " ".join(rng.choices(words, k=120)), "en", "s", 1, "good", "own") for i in range(80)]
    docs += [(100 + i, " ".join(f"{w}%%%" for w in rng.choices(words, k=120)), "en", "s", 1, "bad", "own") for i in range(30)]
    return docs + [(200, docs[0][1], "en", "s", 1, "good", "own"), (201, None, None, None, None, "bad", None), (202, "", "", "", 0, "bad", "")]


def test_stages_keep_columns_and_good_documents(spark, tmp_path):
    root = _tables(spark, tmp_path, _documents())
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == [field.split()[0] for field in DOCUMENT.split(", ")], name
    rows = docs.collect()
    assert {r.doc_id for r in rows} == set(range(80)) and {(r.kept, r.score) for r in rows} == {("good", "own")}
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == set(range(80))


def test_empty_tables_give_an_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path, [])).count() == 0


@pytest.mark.parametrize("job, folds, held", [(jobs.document_quality_scores, 4, 2), (jobs.document_toxicity, 5, 0)])
def test_held_out_documents_and_predictions(spark, tmp_path, job, folds, held):
    rows = job(spark, _tables(spark, tmp_path, _documents())).collect()
    limit = jobs.GOOD_SCORE if job is jobs.document_quality_scores else jobs.TOXIC_SCORE
    assert len(rows) == len(_documents())
    for r in rows:
        assert r.held_out == (crc32(str(r.doc_id).encode()) % folds == held) and r.predicted == (r.score >= limit)
