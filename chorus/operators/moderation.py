"""Keyword moderation: flags, flagged comments and moderation metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus import sql_fragments as sq
from chorus.functions import moderation as fm


def flag_comments(comments: DataFrame, comment: str = "comment") -> DataFrame:
    """Add ``is_hate_speech``: the keyword substring flag of the comment (never null)."""
    return comments.withColumn("is_hate_speech", fm.flag(F.col(comment)))


def flagged_comments(comments: DataFrame) -> DataFrame:
    """Only the flagged rows, repeats kept."""
    return (comments.where(fm.flag(F.col("comment")))
            .select("username", "comment", "timestamp"))


def percentage(part: Column, whole: Column) -> Column:
    """part / whole x 100, rounded to 2 decimals, halves to even; null when whole is 0."""
    exact = F.try_divide((part * 100).cast("decimal(38,10)"), whole.cast("decimal(20,0)"))
    return F.bround(exact, 2).cast("double")


def nearest_percentage(part: Column, whole: Column) -> Column:
    """part / whole x 100 in doubles, as the 2-decimal number nearest to the double's exact value.

    Most ties of decimal notation are none in binary: 0.025 is stored a little
    above and becomes 0.03. A real tie goes to the even digit.
    """
    share = F.try_divide(part.cast("double"), whole.cast("double")) * 100.0
    halves = F.rint(share * 200)  # half hundredths; an odd number of them may be a tie
    # Both parts of the double multiply by 200 without rounding, so the sign of the difference is exact.
    upper = share.cast("float").cast("double")
    above = (upper * 200 - halves) + (share - upper) * 200
    hundredths = (F.when((halves % 2 == 0) | (above == 0), F.rint(halves / 2))
                  .when(above > 0, (halves + 1) / 2).otherwise((halves - 1) / 2))
    return hundredths / 100


def hate_speech_metrics(comments: DataFrame) -> DataFrame:
    """Total rows, flagged rows and the flagged percentage, in one aggregate."""
    agg = comments.agg(
        F.count("*").alias("total_comments"),
        F.count_if(fm.flag(F.col("comment"))).alias("hate_speech_count"))
    return agg.select("total_comments", "hate_speech_count",
                      nearest_percentage(F.col("hate_speech_count"), F.col("total_comments"))
                      .alias("hate_speech_percentage"))


def whole_word_metrics(comments: DataFrame) -> DataFrame:
    """Rows flagged by the substring rule, by the whole-word rule and by both."""
    sub = fm.flag(F.col("comment"))
    word = fm.whole_word_flag(F.col("comment"))
    return comments.agg(
        F.count("*").alias("total_comments"),
        F.count_if(sub).alias("substring_flagged"),
        F.count_if(word).alias("word_flagged"),
        F.count_if(sub & word).alias("both"))


def keyword_hits(comments: DataFrame, keywords=fm.HATE_KEYWORDS) -> DataFrame:
    """For each keyword, the rows whose lower-cased comment contains it (all keywords listed)."""
    lowered = F.lower(F.col("comment"))
    counts = comments.agg(*[
        F.count_if(F.coalesce(lowered.contains(F.lit(k)), F.lit(False))).alias(f"k{i}")
        for i, k in enumerate(keywords)])
    pairs = F.array(*[F.struct(F.lit(k).alias("keyword"), F.col(f"k{i}").alias("comments"))
                      for i, k in enumerate(keywords)])
    return counts.select(F.inline(pairs))


def hate_speech_by_minute(comments: DataFrame) -> DataFrame:
    """Per 1-minute UTC window: rows, flagged rows and their percentage."""
    per = (comments.where(F.col("timestamp").isNotNull())
           .groupBy(F.date_trunc("minute", "timestamp").alias("window_start"))
           .agg(F.count("*").alias("comments"),
                F.count_if(fm.flag(F.col("comment"))).alias("flagged")))
    return per.withColumn("hate_speech_percentage", percentage(F.col("flagged"), F.col("comments")))


def author_flag_rate(comments: DataFrame) -> DataFrame:
    """Per author (null authors form one group): rows, flagged rows, their
    percentage and the time of the latest flagged row, to rank accounts for review.

    One aggregate keyed by author; partial aggregation on each task means an
    author writing a large share of all rows sends one row per task to the shuffle.
    """
    is_flagged = fm.flag(F.col("comment"))
    per = comments.groupBy("username").agg(
        F.count("*").alias("comments"),
        F.count_if(is_flagged).alias("flagged"),
        F.max(F.when(is_flagged, F.col("timestamp"))).alias("last_flagged_at"))
    return per.select("username", "comments", "flagged",
                      percentage(F.col("flagged"), F.col("comments")).alias("flagged_percentage"),
                      "last_flagged_at")


def flagged_author_days(comments: DataFrame) -> DataFrame:
    """Per author and UTC day: rows, flagged rows, their percentage, and that of the author's day before.

    The day before is the latest earlier one with a row. Rows without an
    author or a time are left out. The window sees one row per author and day.
    """
    known = comments.where(F.col("username").isNotNull() & F.col("timestamp").isNotNull())
    per_day = known.groupBy("username", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("comments"), F.count_if(fm.flag(F.col("comment"))).alias("flagged"))
    rated = per_day.withColumn("flagged_percentage", percentage(F.col("flagged"), F.col("comments")))
    days = Window.partitionBy("username").orderBy("day")
    return rated.withColumn("previous_percentage", F.lag("flagged_percentage").over(days))


def sampled_hate_speech_metrics(comments: DataFrame, fraction: float = 0.01,
                                seed: int | None = None) -> DataFrame:
    """Estimates of total, flagged and flagged percentage from a Bernoulli row sample.

    Each row enters the sample independently with probability ``fraction``.
    """
    sample = comments.sample(withReplacement=False, fraction=fraction, seed=seed)
    agg = sample.agg(F.count("*").alias("sampled_rows"),
                     F.count_if(fm.flag(F.col("comment"))).alias("_flagged"))
    return agg.select(
        "sampled_rows",
        (F.col("sampled_rows") / F.lit(fraction)).alias("est_total"),
        (F.col("_flagged") / F.lit(fraction)).alias("est_flagged"),
        (F.try_divide(F.col("_flagged"), F.col("sampled_rows")) * 100.0).alias("est_percentage"))


# Reference SQL (DuckDB) of the moderation queries over the chat_comments table.
# Hundredths of a percent in whole numbers; an exact half goes to the even one.
_HITS = f"count_if({sq.flag('comment')})::BIGINT"
_PERCENTAGE = (f"(({_HITS} * 10000) // count(*) + CASE WHEN 2 * (({_HITS} * 10000) % count(*)) "
               f"+ (({_HITS} * 10000) // count(*)) % 2 > count(*) THEN 1 ELSE 0 END) / 100.0")
HATE_SPEECH_FLAG_SQL = f"""
SELECT username, comment, timestamp, {sq.flag('comment')} AS is_hate_speech FROM chat_comments"""

FLAGGED_COMMENTS_SQL = f"""
SELECT username, comment, timestamp FROM chat_comments WHERE {sq.flag('comment')}"""

HATE_SPEECH_METRICS_SQL = f"""
SELECT count(*)::BIGINT AS total_comments,
       count_if({sq.flag('comment')})::BIGINT AS hate_speech_count,
       printf('%.2f', {_HITS}::DOUBLE / nullif(count(*), 0) * 100)::DOUBLE AS hate_speech_percentage
FROM chat_comments"""

AUTHOR_FLAG_RATE_SQL = f"""
SELECT username, count(*)::BIGINT AS comments,
       count_if({sq.flag('comment')})::BIGINT AS flagged,
       {_PERCENTAGE} AS flagged_percentage,
       max(CASE WHEN {sq.flag('comment')} THEN timestamp END) AS last_flagged_at
FROM chat_comments GROUP BY username"""

WHOLE_WORD_METRICS_SQL = f"""
WITH f AS (
  SELECT {sq.flag('comment')} AS sub,
         coalesce(len(list_intersect(regexp_extract_all({sq.lowered('comment')}, '\\p{{L}}+'),
                                     [{sq.KEYWORD_LIST}])) > 0, false) AS word
  FROM chat_comments)
SELECT count(*)::BIGINT AS total_comments, count_if(sub)::BIGINT AS substring_flagged,
       count_if(word)::BIGINT AS word_flagged, count_if(sub AND word)::BIGINT AS both
FROM f"""

KEYWORD_HITS_SQL = f"""
SELECT k.keyword, count(c.comment)::BIGINT AS comments
FROM (SELECT unnest([{sq.KEYWORD_LIST}]) AS keyword) k
LEFT JOIN chat_comments c ON contains({sq.lowered('c.comment')}, k.keyword)
GROUP BY k.keyword"""

HATE_SPEECH_BY_MINUTE_SQL = f"""
SELECT date_trunc('minute', timestamp) AS window_start, count(*)::BIGINT AS comments,
       count_if({sq.flag('comment')})::BIGINT AS flagged,
       {_PERCENTAGE} AS hate_speech_percentage
FROM chat_comments WHERE timestamp IS NOT NULL GROUP BY 1"""

FLAGGED_AUTHOR_DAYS_SQL = f"""
WITH d AS (SELECT username, timestamp::DATE AS day, count(*)::BIGINT AS comments, {_HITS} AS flagged,
                  {_PERCENTAGE} AS flagged_percentage
           FROM chat_comments WHERE username IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL)
SELECT *, lag(flagged_percentage) OVER (PARTITION BY username ORDER BY day) AS previous_percentage FROM d"""
