"""Labels of held-out documents change no score."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from chorus.llm import language, queries
from conftest import data_dir


@pytest.mark.parametrize("query,table,column,folds,fold", [
    (queries.document_toxicity, "labels", "toxic", 5, 0), (queries.document_quality, "labels", "quality", 4, 2),
    (queries.document_languages, "documents", "lang", 5, 0)])
def test_held_out_labels_teach_nothing(spark, query, table, column, folds, fold):
    root = tempfile.mkdtemp(prefix="flipped-")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
    for name in ("documents", "labels"):
        rows = spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet")
        if name == table:
            other = F.lit("xx") if column == "lang" else 1 - F.col(column)
            rows = rows.withColumn(column, F.when(held_out, other).otherwise(F.col(column)))
        rows.write.parquet(f"{root}/{name}.parquet")
    scores = [{r.doc_id: r.score for r in query(spark, folder).collect()} for folder in (data_dir("sf0.01"), root)]
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_texts_without_letters_have_no_language(spark):
    """Number signs of several kinds are no letters."""
    known = spark.createDataFrame([(1, "some words", "en"), (2, "d'autres mots", "fr")], "doc_id long, text string, lang string")
    rows = spark.createDataFrame([(1, "½ ① Ⅷ 12"), (2, ""), (3, None), (4, "a")], "doc_id long, text string")
    found = language.identify(rows, language.train(known)).orderBy("doc_id").collect()
    assert [r.language.lang == "und" for r in found] == [True, True, True, False]
