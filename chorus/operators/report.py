"""The batch report, the run summary and the hourly digest."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chorus import schemas
from chorus.functions import moderation as fm
from chorus.functions import sentiment as fs
from chorus.functions.text import comment_length
from chorus.functions.times import iso_timestamp
from chorus.operators import moderation, sentiment, stats, words
from chorus.operators.ranking import top_k_per_group


def _combine(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    """Merge one-row frames that each fill some columns into a single row.

    The frames are unioned (each filling only its own columns) and reduced by
    one global aggregate, so no join is needed to put the row together.
    """
    rows = [p.select(*[F.col(c) if c in p.columns else F.lit(None).alias(c) for c in columns])
            for p in parts]
    union = rows[0]
    for r in rows[1:]:
        union = union.unionByName(r)
    return union.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def batch_report(comments: DataFrame, lexicon) -> DataFrame:
    """One row: samples, label counts, top 20 words, flag metrics and length statistics."""
    if not isinstance(lexicon, Mapping):
        lexicon = sentiment.lexicon_mapping(lexicon)
    # The sample order does not involve the score, so only the sampled rows are scored for it.
    samples = sentiment.score_comments(stats.comment_sample(comments), lexicon)
    return assemble_report(comments, sentiment.score_comments(comments, lexicon), samples, words.word_counts(comments))


def assemble_report(comments: DataFrame, scored: DataFrame, scored_sample: DataFrame, counts: DataFrame) -> DataFrame:
    """The report row from processed comments, their scores, rows to sample scores from, and word counts.

    The label counts, flag metrics and length statistics come from one
    aggregate over the scored rows (one scan, partial aggregation on each task).
    """
    sample = stats.comment_sample(comments).select(
        F.struct("username", "comment", iso_timestamp(F.col("timestamp")).alias("timestamp")).alias("s"))
    processed = sample.agg(F.array_sort(F.collect_list("s")).alias("processed_comments"))
    samples = sentiment.sentiment_sample(scored_sample).select(
        F.struct("username", "comment", "sentiment_score", "sentiment").alias("s")
    ).agg(F.array_sort(F.collect_list("s")).alias("sentiment_samples"))
    top = words.top_words(counts, 20).agg(_word_list_agg().alias("top_words"))
    columns = ["processed_comments", "sentiment_samples", "sentiment_distribution", "top_words",
               "hate_speech_metrics", "comment_length_stats"]
    out = _combine([processed, samples, top, _scalar_metrics(scored)], columns)
    return out.to(StructType.fromDDL(schemas.REPORT))


def _scalar_metrics(scored: DataFrame) -> DataFrame:
    """Label counts, flag metrics and length statistics of scored rows in one aggregate."""
    n = comment_length(F.col("comment"))
    per_label = [F.count_if(F.col("sentiment") == F.lit(lab)).alias(f"_n_{lab}") for lab in fs.LABELS]
    agg = scored.agg(
        F.count("*").alias("total_comments"),
        F.count_if(fm.flag(F.col("comment"))).alias("hate_speech_count"),
        F.avg(n).alias("mean"), F.stddev_samp(n).alias("stddev"),
        F.min(n).alias("min"), F.max(n).alias("max"),
        *per_label)
    entries = F.array(*[F.struct(F.lit(lab).alias("sentiment"), F.col(f"_n_{lab}").alias("count"))
                        for lab in fs.LABELS])
    occurring = F.filter(entries, lambda e: e["count"] > 0)
    return agg.select(
        F.map_from_entries(occurring).alias("sentiment_distribution"),
        F.struct("total_comments", "hate_speech_count",
                 moderation.nearest_percentage(F.col("hate_speech_count"), F.col("total_comments"))
                 .alias("hate_speech_percentage")).alias("hate_speech_metrics"),
        F.struct(F.col("total_comments").alias("count"), "mean", "stddev", "min", "max")
        .alias("comment_length_stats"))


def _word_list_agg() -> Column:
    """Aggregate: the (word, count) structs of a top-words frame, in rank order."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "word", "count")))
    return F.transform(ordered, lambda s: F.struct(s["word"].alias("word"), s["count"].alias("count")))


def summary_digest(comments: DataFrame, lexicon) -> DataFrame:
    """Total, positive and negative rows, flagged percentage and the five top words."""
    scored = sentiment.score_comments(comments, lexicon)
    counts = scored.agg(
        F.count("*").alias("total_comments"),
        F.count_if(F.col("sentiment") == "positive").alias("positive_comments"),
        F.count_if(F.col("sentiment") == "negative").alias("negative_comments"),
        F.count_if(fm.flag(F.col("comment"))).alias("_flagged"))
    counts = counts.select(
        "total_comments", "positive_comments", "negative_comments",
        moderation.nearest_percentage(F.col("_flagged"), F.col("total_comments"))
        .alias("hate_speech_percentage"))
    top5 = words.top_words(words.word_counts(comments), 5).agg(_word_list_agg().alias("top5"))
    columns = ["total_comments", "positive_comments", "negative_comments",
               "hate_speech_percentage", "top5"]
    return _combine([counts, top5], columns)


def hourly_digest(comments: DataFrame, lexicon, k: int = 5) -> DataFrame:
    """The summary digest for each UTC hour that holds comments."""
    timed = comments.where(F.col("timestamp").isNotNull())
    hour = F.date_trunc("hour", "timestamp").alias("hour_start")
    scored = sentiment.score_comments(timed, lexicon)
    per_hour = scored.groupBy(hour).agg(
        F.count("*").alias("comments"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"),
        F.count_if(fm.flag(F.col("comment"))).alias("flagged"))
    per_hour = per_hour.withColumn(
        "hate_speech_percentage", moderation.percentage(F.col("flagged"), F.col("comments")))
    word_counts = (words.word_rows(timed, keep=("timestamp",))
                   .groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"), "word")
                   .agg(F.count("*").alias("count")))
    top = top_k_per_group(word_counts, ["hour_start"], words.rank_order(), k)
    lists = top.groupBy("hour_start").agg(_word_list_agg().alias("top5"))
    out = per_hour.join(lists, "hour_start", "left")
    return out.select(
        "hour_start", "comments", "positive", "negative", "flagged", "hate_speech_percentage",
        F.coalesce(F.col("top5"), F.array().cast("array<struct<word:string,count:bigint>>"))
        .alias("top5"))
