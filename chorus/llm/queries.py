"""Named queries over a data folder with the tables documents, pages, labels and benchmark."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm import (decontaminate, language, language_model, mixing, quality, ranked_search, repeated_spans, secrets,
                        similar_sets, token_alignment, toxicity, url_rules)
from chorus.sources.files import table_path

#: Weights of the sources, in turn.
SOURCE_WEIGHTS = (5, 2, 1)
PLACE_RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
               ("block", "net", "/es/"), ("block", "net", "/fr/"))
#: Names of sites that training data can do without.
BLOCKED_WORDS = ("adult", "casino", "porn", "cheap pills", "free pills", "spam", "spam farm", "warez", "xxx")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, copies counted."""
    mixed = mixing.mix_sources(_table(spark, root, "documents").select("doc_id", "text", "source"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials, and how many of each known shape."""
    found = secrets.find_secrets(_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    counts = [secrets.count_of(F.col("secrets"), kind).alias(f"n_{kind}") for kind, *_ in secrets.SHAPES]
    return found.select("doc_id", *counts, F.sha2(secrets.spans_text(known), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("secrets")).alias("spans"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed: by the longest place rule, else by blocked words in its host."""
    places = [url_rules.place_rule(*rule) for rule in PLACE_RULES]
    words = [url_rules.word_rule("block", w) for w in BLOCKED_WORDS]
    judged = url_rules.judge_urls(_table(spark, root, "pages").select("page_id", "url"), places + words)
    rule = F.when(F.col("judged.rule").isin([r.name for r in places]), F.col("judged.rule"))
    word = F.when(rule.isNull(), F.col("judged.rule"))
    return judged.select("page_id", "judged.host", "judged.path", rule.alias("rule"), "judged.verdict",
                         word.alias("blocked_word"))


def shingle_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 4-word runs have a Jaccard similarity of 0.85 or more."""
    return similar_sets.similar_documents(_table(spark, root, "documents").select("doc_id", "text"), 4, 85)


def _held_out(folds: int, fold: int):
    """Whether a document is kept apart from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each text under a suffix-tree model, beside a word-frequency baseline."""
    docs = _table(spark, root, "documents").select("doc_id", "text", _held_out(7, 2).alias("held_out"))
    return language_model.score_documents(docs)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each text, learned from the labelled documents of four folds in five."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", _held_out(5, 0).alias("held_out"))
    model = language.train(docs.where(~F.col("held_out")))
    return (language.identify(docs, model)
            .select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each text is of good quality, learned from three labelled folds in four."""
    stats = quality.document_statistics(_table(spark, root, "documents").select("doc_id", "text", _held_out(4, 2).alias("held_out")))
    labels = _table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(stats.where(~F.col("held_out")).join(labels, "doc_id"))
    scored = quality.score(stats, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each text holds a toxic passage, and where its passages are."""
    docs = _table(spark, root, "documents").select("doc_id", "text", _held_out(5, 0).alias("held_out"))
    labels = _table(spark, root, "labels").where(~_held_out(5, 0)).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(docs.where(~F.col("held_out")), labels)
    scored = toxicity.find_passages(docs, model)
    return scored.select("doc_id", "held_out", "toxicity.score",
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.passages")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Passages of documents that repeat a benchmark item, or a long part of one, with few edits."""
    return decontaminate.find_leaks(_table(spark, root, "documents").select("doc_id", "text"),
                                    _table(spark, root, "benchmark"))


def token_groups(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut each text, and how usual their links are in all documents.

    ``tokenizers`` is the folder of their files, TOKENIZER_DIR by default.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_documents(_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                              os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    counted = token_alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without runs of 35 words that also stand elsewhere."""
    left = repeated_spans.remove_repeats(_table(spark, root, "documents"), 35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by their rare words."""
    return ranked_search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"), 50)
