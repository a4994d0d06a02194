"""A hate-speech detector learned from labelled texts, for what fixed keywords miss.

Texts are sets of lower-cased words. A logistic regression with an absolute
penalty keeps only words that tell labels apart, which matters for long texts
with one hateful line. Training runs on the executors, and the model is one small
file that later runs load.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words are hashed to so many columns; one that fewer texts hold is ignored.
FEATURES, LEAST_TEXTS = 1 << 16, 10
WORDS = r"SELECT *, regexp_extract_all(lower(coalesce(text, '')), '[\\p{L}\\p{N}]+', 0) AS words FROM __THIS__"


def train(texts: DataFrame) -> PipelineModel:
    """Learn from (text, toxic) rows with toxic 0 or 1.

    Two empty texts, one of each label, keep the model defined when a label is missing.
    """
    known = texts.where(F.col("text").isNotNull() & F.col("toxic").isin(0, 1)).select("text", F.col("toxic").cast("double").alias("label"))
    prior = texts.sparkSession.createDataFrame([("", 0.0), ("", 1.0)], "text string, label double")
    steps = [SQLTransformer(statement=WORDS), HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES, binary=True),
             IDF(inputCol="counts", outputCol="features", minDocFreq=LEAST_TEXTS),
             LogisticRegression(regParam=3e-3, elasticNetParam=1.0, maxIter=30)]
    return Pipeline(stages=steps).fit(known.unionByName(prior))


def score(rows: DataFrame, model: PipelineModel, text: str) -> DataFrame:
    """Add ``score``: the chance from 0 to 1 that the text column is toxic; null for a null text."""
    names = [F.col(c).alias(f"_{k}") for k, c in enumerate(rows.columns)]
    judged = model.transform(rows.select(*names, F.col(text).alias("text")))
    chance = F.when(F.col("text").isNotNull(), vector_to_array("probability")[1])
    return judged.select(*(F.col(f"_{k}").alias(c) for k, c in enumerate(rows.columns)), chance.alias("score"))


def split_labelled(documents: DataFrame, labels: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """(training, held out) texts with toxic 0 or 1; ids that ``folds`` divides are held out, and so are copies of their texts."""
    known = (documents.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id")
             .where(F.col("text").isNotNull() & F.col("toxic").isin(0, 1)))
    held = known.where(F.col("doc_id") % folds == 0)
    return known.where(F.col("doc_id") % folds != 0).join(held.select("text"), "text", "left_anti"), held
