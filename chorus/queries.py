"""Named queries over a data folder of Parquet tables.

Each function takes ``(spark, root)``: a session and the folder holding
``chat_comments``, ``chat_items``, ``chat_log``, ``lexicon`` and
``topic_records`` as ``<name>.parquet``. It returns a DataFrame (lazy unless
the query is a job that must write or stream first).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus import schemas
from chorus.functions import records as rec
from chorus.functions.times import parse_timestamp
from chorus.operators import (activity, approx, hate_model, highlights, lexicon_words, moderation,
                              records, replies, report, scripts, sentiment, stats, topics, words)
from chorus.operators import mentions as mention_graph
from chorus.plans import erasure, incremental, live_counts, search
from chorus.session import run_dir, use_utc
from chorus.sources import files
from chorus.sources.topics import Topics, read_topic, read_topic_rows
from chorus.streaming import jobs, offenders, upsert
from chorus.streaming.serving import ServingTable


def _comments(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return files.read_table(spark, root, "chat_comments").select(*["username", "comment", "timestamp"])


def _lexicon(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(files.table_path(root, "lexicon"))


def _topic_rows(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return files.spread(read_topic_rows(spark, files.table_path(root, "topic_records")))


def _topics(root: str) -> Topics:
    return Topics(path=files.table_path(root, "topic_records"))


def _items(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return files.spread(files.read_chat_items(spark, files.table_path(root, "chat_items")))


# --- topics and records -------------------------------------------------------

def topic_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch topic as a bounded table of topic rows."""
    use_utc(spark)
    return read_topic(spark, _topics(root), schemas.BATCH_TOPIC)


def decode_payload(spark: SparkSession, root: str) -> DataFrame:
    """Every record's payload as JSON text, with its topic position."""
    return records.decode_payloads(_topic_rows(spark, root))


def parse_comment_json(spark: SparkSession, root: str) -> DataFrame:
    """Every record parsed into datetime, author and message."""
    return records.parse_payloads(_topic_rows(spark, root))


def normalize_comments(spark: SparkSession, root: str) -> DataFrame:
    """The batch topic's records as processed comments with their position."""
    use_utc(spark)
    return records.processed_from_topic(read_topic(spark, _topics(root), schemas.BATCH_TOPIC))


def chat_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed chat items reduced to the three wire fields."""
    return records.flatten_items(_items(spark, root))


def encode_comment_json(spark: SparkSession, root: str) -> DataFrame:
    """Each chat item with its JSON wire record."""
    return records.encode_items(_items(spark, root))


def parse_timestamp_query(spark: SparkSession, root: str) -> DataFrame:
    """Wire time text of each chat item and its strict parse."""
    return _items(spark, root).select("datetime", parse_timestamp(F.col("datetime")).alias("timestamp"))


def iso_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Comment times as ISO-8601 text."""
    return stats.iso_times(_comments(spark, root))


def format_chat_line(spark: SparkSession, root: str) -> DataFrame:
    """Processed comments rendered as chat-log lines."""
    from chorus.functions.times import wire_time
    c = _comments(spark, root)
    return c.select(rec.format_chat_line(wire_time(F.col("timestamp")), F.col("username"),
                                         F.col("comment")).alias("line"))


def chat_log_import(spark: SparkSession, root: str) -> DataFrame:
    """Chat-log lines read back into datetime, author and message."""
    lines = files.read_chat_log(spark, files.table_path(root, "chat_log"), fmt="parquet")
    return records.chat_log_records(lines)


def topic_partition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: records, offsets, times and null payloads."""
    return topics.partition_stats(_topic_rows(spark, root))


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads stored more than once in one topic partition."""
    return topics.duplicate_payloads(_topic_rows(spark, root))


def topic_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Payloads with a different number of copies in the two topics."""
    return topics.topic_divergence(_topic_rows(spark, root))


def delivery_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: how far create time trails comment time."""
    return topics.delivery_lag(_topic_rows(spark, root))


# --- words ----------------------------------------------------------------------

def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Every comment split at single spaces, one row per piece."""
    return words.tokens(_comments(spark, root))


def comment_length(spark: SparkSession, root: str) -> DataFrame:
    """Each comment's length in code points."""
    return stats.comment_lengths(_comments(spark, root))


def word_filter(spark: SparkSession, root: str) -> DataFrame:
    """The tokens that count as words."""
    return words.keep_words(words.tokens(_comments(spark, root)))


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word."""
    return words.word_counts(_comments(spark, root))


def word_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The whole vocabulary in rank order."""
    from chorus.session import shared_dir
    shared_dir(spark)
    return words.word_ranking(words.word_counts(_comments(spark, root)))


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent words."""
    return words.top_words(words.word_counts(_comments(spark, root)), 20)


def case_folded_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts with case folded."""
    return words.case_folded_word_counts(_comments(spark, root))


def mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each handle is @mentioned."""
    return words.mention_counts(_comments(spark, root))


def emoji_shortcode_counts(spark: SparkSession, root: str) -> DataFrame:
    """Uses of each :short_code: emoji."""
    return words.shortcode_counts(_comments(spark, root))


def trending_words_batch(spark: SparkSession, root: str) -> DataFrame:
    """Top 5 words of each 1-minute window over the whole table."""
    return words.trending_words(_comments(spark, root), k=5, minutes=1)


def sliding_trending_words(spark: SparkSession, root: str) -> DataFrame:
    """Top 5 words of 5-minute windows sliding by a minute."""
    return words.sliding_trending_words(_comments(spark, root), k=5, size_minutes=5, slide_minutes=1)


def word_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Word pairs found together in at least five comments."""
    return words.cooccurrence(_comments(spark, root), min_comments=5)


def new_words_by_day(spark: SparkSession, root: str) -> DataFrame:
    """When each word first appeared and how it was used."""
    return words.new_words_by_day(_comments(spark, root))


# --- sentiment and moderation -------------------------------------------------

def sentiment_score(spark: SparkSession, root: str) -> DataFrame:
    """Each row with its sentiment score and label."""
    return sentiment.score_comments(_comments(spark, root), _lexicon(spark, root))


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per sentiment label."""
    return sentiment.label_counts(sentiment_score(spark, root))


def lexicon_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Words to add to the lexicon, by how they lean towards positive or negative comments."""
    return lexicon_words.lexicon_candidates(_comments(spark, root), _lexicon(spark, root))


def sentiment_sample(spark: SparkSession, root: str) -> DataFrame:
    """Ten scored rows without their time."""
    return sentiment.sentiment_sample(sentiment_score(spark, root))


def author_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per author: rows, mean score, positive and negative rows."""
    return sentiment.author_sentiment(sentiment_score(spark, root))


def sentiment_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per minute: rows, mean score and label counts."""
    return sentiment.sentiment_by_minute(sentiment_score(spark, root))


def hate_speech_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each row with its keyword flag."""
    return moderation.flag_comments(_comments(spark, root))


def flagged_comments(spark: SparkSession, root: str) -> DataFrame:
    """Only the flagged rows."""
    return moderation.flagged_comments(_comments(spark, root))


def hate_speech_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Total rows, flagged rows and flagged percentage."""
    return moderation.hate_speech_metrics(_comments(spark, root))


def whole_word_hate_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Substring and whole-word flag counts side by side."""
    return moderation.whole_word_metrics(_comments(spark, root))


def hate_keyword_hits(spark: SparkSession, root: str) -> DataFrame:
    """Rows containing each moderation keyword."""
    return moderation.keyword_hits(_comments(spark, root))


def author_flag_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per author: rows, flagged rows, flagged percentage and latest flagged time."""
    return moderation.author_flag_rate(_comments(spark, root))


def hate_speech_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per minute: rows, flagged rows and their share."""
    return moderation.hate_speech_by_minute(_comments(spark, root))


def sampled_hate_speech_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Flag metrics estimated from a 1% Bernoulli sample of the rows."""
    return moderation.sampled_hate_speech_metrics(_comments(spark, root), fraction=0.01)


def sentiment_flag_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (label, flag) pair."""
    return sentiment.crosstab(moderation.flag_comments(sentiment_score(spark, root)))


def sql_functions(spark: SparkSession, root: str) -> DataFrame:
    """The sentiment and flag expressions called as SQL functions from SQL text."""
    comments = _comments(spark, root)
    sentiment.register_sql_functions(spark, _lexicon(spark, root))
    comments.createOrReplaceTempView("chat_comments")
    return spark.sql(
        "SELECT comment, sentiment_udf(comment) AS sentiment_score, "
        "hate_speech_udf(comment) AS is_hate_speech FROM chat_comments")


# --- statistics and report ------------------------------------------------------

def total_comments(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows."""
    return stats.total_comments(_comments(spark, root))


def comment_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Row count and length statistics."""
    return stats.length_stats(_comments(spark, root))


def comment_sample(spark: SparkSession, root: str) -> DataFrame:
    """Ten processed rows."""
    return stats.comment_sample(_comments(spark, root))


def approx_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of comment length."""
    return stats.length_quantiles(_comments(spark, root))


def batch_report(spark: SparkSession, root: str) -> DataFrame:
    """The report row over the processed comments."""
    return report.batch_report(_comments(spark, root), _lexicon(spark, root))


def summary_digest(spark: SparkSession, root: str) -> DataFrame:
    """The run summary row."""
    return report.summary_digest(_comments(spark, root), _lexicon(spark, root))


def hourly_digest(spark: SparkSession, root: str) -> DataFrame:
    """The run summary per UTC hour."""
    return report.hourly_digest(_comments(spark, root), _lexicon(spark, root))


# --- activity -------------------------------------------------------------------

def author_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per author: rows, distinct texts, flagged rows, first and last seen."""
    return activity.author_activity(_comments(spark, root))


def top_authors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most active authors."""
    return activity.top_authors(_comments(spark, root), 20)


def comments_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Rows per 1-minute window."""
    return activity.comments_per_minute(_comments(spark, root))


def busiest_seconds(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest seconds."""
    return activity.busiest_seconds(_comments(spark, root), 10)


def chat_highlights(spark: SparkSession, root: str) -> DataFrame:
    """Stretches far busier than the half hour before, with their most used words."""
    return highlights.highlights(_comments(spark, root))


def viewer_retention(spark: SparkSession, root: str) -> DataFrame:
    """New authors of each day who come back one or more days later."""
    return activity.viewer_retention(_comments(spark, root))


def flagged_author_days(spark: SparkSession, root: str) -> DataFrame:
    """Flagged comments of each author and day, beside the share of the day before."""
    return moderation.flagged_author_days(_comments(spark, root))


def repeated_comments(spark: SparkSession, root: str) -> DataFrame:
    """Same author, same text, two or more times."""
    return activity.repeated_comments(_comments(spark, root))


def author_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per-author sessions split by five-minute silences."""
    return activity.author_sessions(_comments(spark, root), gap_minutes=5)


def author_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per author and day: rows, mean score, flagged rows, active hours."""
    return activity.author_day_profile(sentiment_score(spark, root))


def approx_distinct_authors_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct authors per UTC hour."""
    return activity.approx_authors_per_hour(_comments(spark, root))


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct words."""
    return approx.vocabulary_size(_comments(spark, root))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent words found in bounded memory."""
    return approx.top_words(_comments(spark, root), k=20)


def mention_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of authors and the handles they mention."""
    return mention_graph.components(_comments(spark, root))


def mention_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of handles in the directed mention graph."""
    return mention_graph.pagerank(_comments(spark, root))


def comment_scripts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per dominant writing system."""
    return scripts.comment_scripts(_comments(spark, root))


def malformed_payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records whose payload is not a comment record, written apart and read back."""
    from chorus.plans import quarantine
    return quarantine.quarantine_job(spark, _topic_rows(spark, root))


def chat_item_validation(spark: SparkSession, root: str) -> DataFrame:
    """Chat items with reject reasons; accepted and rejected items written apart."""
    from chorus.plans import validation
    return validation.validation_job(spark, _items(spark, root))



# --- jobs that write ------------------------------------------------------------

def batch_job(spark: SparkSession, root: str) -> DataFrame:
    """The full batch job into a fresh output folder; returns its report."""
    from chorus.plans.batch import batch_job as run
    return run(spark, _topics(root), _lexicon(spark, root), run_dir(spark, "batch"))


def comment_publish_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish every chat item to both topics (a file-backed topic folder); returns what was sent."""
    from chorus.plans.publish import publish_job
    target = Topics(path=run_dir(spark, "published"))
    publish_job(spark, _items(spark, root), target)
    return spark.read.parquet(target.path).select("topic", "value")


def chat_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Append every chat item to a chat-log folder; returns the appended lines."""
    from chorus.plans.chat_log import chat_log_job as run
    return run(spark, _items(spark, root), run_dir(spark, "chat_log"))


def daily_word_counts_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge word counts day by day into a kept table, merge the first day again, publish."""
    from chorus.plans import daily
    comments = _comments(spark, root)
    table = run_dir(spark, "daily_word_counts")
    daily.merge_daily_word_counts(comments, table)
    first = comments.agg(F.min(F.to_date("timestamp"))).first()[0]
    if first is not None:
        daily.merge_daily_word_counts(comments, table, days=[first], include_null=False)
    return daily.publish_word_counts(spark, table, run_dir(spark, "word_counts"))


def daily_processed_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Write the day-split processed table, then rewrite its first day and null part."""
    from chorus.plans import daily
    comments = _comments(spark, root)
    table = run_dir(spark, "daily_processed")
    daily.backfill_processed(comments, table)
    first = comments.agg(F.min(F.to_date("timestamp"))).first()[0]
    days = [first] if first is not None else []
    daily.backfill_processed(comments, table, days=days, include_null=True)
    return daily.read_processed(spark, table)


# --- streaming ------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = run_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _lexicon_map(spark: SparkSession, root: str) -> dict:
    from chorus.operators.sentiment import lexicon_mapping
    return lexicon_mapping(_lexicon(spark, root))


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw topic streamed into a processed-comments table."""
    use_utc(spark)
    sink, ckpt = _stream_dirs(spark, "stream_ingest")
    _await(jobs.ingest(jobs.processed_stream(spark, _topics(root)), sink, ckpt))
    return spark.read.parquet(sink)


def stream_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Raw topic streamed, scored and labelled into a table."""
    use_utc(spark)
    sink, ckpt = _stream_dirs(spark, "stream_sentiment")
    stream = jobs.scored(jobs.processed_stream(spark, _topics(root)), _lexicon_map(spark, root))
    _await(jobs.ingest(stream, sink, ckpt))
    return spark.read.parquet(sink)


def stream_flagged_comments(spark: SparkSession, root: str) -> DataFrame:
    """Flagged comments of the raw topic streamed into a moderation queue table."""
    use_utc(spark)
    sink, ckpt = _stream_dirs(spark, "stream_flagged")
    _await(jobs.ingest(jobs.flagged(jobs.processed_stream(spark, _topics(root))), sink, ckpt))
    return spark.read.parquet(sink)


def checkpointed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed chat-item files streamed into a processed table with a checkpoint."""
    use_utc(spark)
    sink, ckpt = _stream_dirs(spark, "checkpointed_ingest")
    stream = jobs.processed_items_stream(spark, files.table_path(root, "chat_items"))
    _await(jobs.ingest(stream, sink, ckpt))
    return spark.read.parquet(sink)


def dedup_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw topic streamed into one processed row per distinct payload."""
    use_utc(spark)
    sink, ckpt = _stream_dirs(spark, "dedup_ingest")
    _await(jobs.ingest(jobs.deduplicated(spark, _topics(root)), sink, ckpt))
    return spark.read.parquet(sink)


def stream_comment_rate(spark: SparkSession, root: str) -> DataFrame:
    """Comments per closed 1-minute window of the raw topic stream."""
    use_utc(spark)
    sink, ckpt = _stream_dirs(spark, "comment_rate")
    _await(jobs.windowed_append(jobs.comment_rate(jobs.processed_stream(spark, _topics(root))),
                                sink, ckpt))
    return spark.read.parquet(sink)


def stream_sentiment_by_window(spark: SparkSession, root: str) -> DataFrame:
    """Mood per closed 1-minute window of the raw topic stream."""
    use_utc(spark)
    sink, ckpt = _stream_dirs(spark, "sentiment_window")
    stream = jobs.sentiment_by_window(jobs.processed_stream(spark, _topics(root)),
                                      _lexicon_map(spark, root))
    _await(jobs.windowed_append(stream, sink, ckpt))
    return spark.read.parquet(sink)


def trending_words(spark: SparkSession, root: str) -> DataFrame:
    """Top 5 words per closed 1-minute window of the raw topic stream."""
    use_utc(spark)
    sink, ckpt = _stream_dirs(spark, "trending")
    _await(jobs.trending_words(jobs.processed_stream(spark, _topics(root)), sink, ckpt, k=5))
    return spark.read.parquet(sink).select("window_start", "window_end", "word", "count", "rank")


def stream_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running word counts of the raw topic, published per micro-batch; current counts."""
    use_utc(spark)
    table, ckpt = _stream_dirs(spark, "word_counts")
    counts = jobs.running_word_counts(jobs.processed_stream(spark, _topics(root)))
    _await(jobs.upsert_counts(counts, table, ckpt))
    return upsert.current(spark, table, ["word"])


def serving_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute word counts upserted per micro-batch; the serving table as readers see it."""
    use_utc(spark)
    table, ckpt = _stream_dirs(spark, "serving")
    counts = jobs.window_word_counts(jobs.processed_stream(spark, _topics(root)), watermark=None)
    _await(jobs.upsert_counts(counts, table, ckpt))
    return upsert.current(spark, table, ["window_start", "word"]).select(
        "window_start", "window_end", "word", "count")


# --- the batch job's datasets, one at a time -------------------------------------

def raw_json_sink(spark: SparkSession, root: str) -> DataFrame:
    """Parsed batch-topic records written as JSON lines (nulls kept) and read back."""
    out = run_dir(spark, "raw")
    rows = read_topic(spark, _topics(root), schemas.BATCH_TOPIC)
    files.write_json(records.parse_payloads(rows, keep=()), out)
    return spark.read.schema(schemas.WIRE_RECORD).json(out)


def processed_parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    """Processed comments of the batch topic written as Parquet and read back."""
    out = run_dir(spark, "processed")
    rows = read_topic(spark, _topics(root), schemas.BATCH_TOPIC)
    files.write_parquet(records.processed_from_topic(rows, keep=()), out)
    return spark.read.parquet(out)


def sentiment_parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    """Scored comments written as Parquet and read back."""
    out = run_dir(spark, "sentiment_analysis")
    files.write_parquet(sentiment_score(spark, root), out)
    return spark.read.parquet(out)


def word_counts_parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    """The whole vocabulary, most frequent first, written as Parquet and read back."""
    out = run_dir(spark, "word_counts")
    counts = words.word_counts(_comments(spark, root)).orderBy(*words.rank_order())
    files.write_parquet(counts, out)
    return spark.read.parquet(out)


def report_json_sink(spark: SparkSession, root: str) -> DataFrame:
    """The report row written as one JSON document (nulls kept) and read back."""
    out = run_dir(spark, "results")
    files.write_json(batch_report(spark, root).coalesce(1), out)
    return spark.read.schema(schemas.REPORT).json(out)


# --- kept tables and conversations -------------------------------------------------

def reply_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each @mention with the comment that it most likely answers."""
    return replies.reply_pairs(_comments(spark, root))


def stream_repeat_offenders(spark: SparkSession, root: str) -> DataFrame:
    """Flagged messages of the raw topic by authors with three or more within ten minutes."""
    use_utc(spark)
    table, ckpt = _stream_dirs(spark, "offenders")
    _await(offenders.watch(offenders.flagged_messages(spark, _topics(root)), table, ckpt))
    return offenders.alerts(spark, table)


def incremental_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """One run for each day of the batch topic's records; the report totals after each run."""
    use_utc(spark)
    kept, rows = run_dir(spark, "incremental"), read_topic(spark, _topics(root), schemas.BATCH_TOPIC)
    lexicon = _lexicon_map(spark, root)
    for day in sorted(r.day for r in rows.select(F.to_date("timestamp").alias("day")).distinct().collect()):
        incremental.run_day(spark, _topics(root), lexicon, kept, day)
    return incremental.history(spark, kept)


def batch_and_live_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of the batch topic up to the last day, and of the raw topic's stream from there on."""
    use_utc(spark)
    batch_table = run_dir(spark, "batch_word_counts")
    live_table, ckpt = _stream_dirs(spark, "live_word_counts")
    live_counts.write_batch_part(normalize_comments(spark, root), batch_table)
    _await(jobs.upsert_counts(live_counts.live_part(jobs.processed_stream(spark, _topics(root))), live_table, ckpt))
    return live_counts.served_counts(spark, batch_table, live_table)


def serving_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Everything that the serving table stores after compactions between micro-batches and at the end."""
    use_utc(spark)
    landed = Topics(path=run_dir(spark, "landed_topic"))
    rows = read_topic_rows(spark, files.table_path(root, "topic_records")).where(F.col("topic") == schemas.RAW_TOPIC)
    # Four micro-batches, each of as many files as there are cores, since a task reads a file at least.
    rows.repartitionByRange(4 * spark.sparkContext.defaultParallelism, "offset").write.parquet(landed.path)
    together = -(-len(spark.read.parquet(landed.path).inputFiles()) // 4)
    table, ckpt = _stream_dirs(spark, "serving")
    serving = ServingTable(spark, table, "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, count BIGINT", ["window_start", "word"])
    counts = jobs.window_word_counts(jobs.processed_stream(spark, landed, max_files_per_trigger=together), watermark=None)
    _await(serving.feed(counts, ckpt, compact_every=2))
    serving.compact()
    serving.expire()
    return serving.stored().drop("batch_id")


def author_erasure_job(spark: SparkSession, root: str, authors: tuple[str, ...] = ("NightOwl_Relay",)) -> DataFrame:
    """Store the comments' datasets by day, erase the authors from all of them, and report each day."""
    stored = run_dir(spark, "datasets")
    erasure.store_datasets(_comments(spark, root), _lexicon_map(spark, root), stored)
    return erasure.erase_authors(spark, stored, authors)


def hate_speech_model(spark: SparkSession, root: str) -> DataFrame:
    """Train and store a detector, score all comments into a table, and return the scores of held-out texts."""
    stored = run_dir(spark, "hate_model")
    train, held = hate_model.split_labelled(*(spark.read.parquet(files.table_path(root, t)) for t in ("documents", "labels")))
    hate_model.train(train).write().save(f"{stored}/model")
    model = PipelineModel.load(f"{stored}/model")
    hate_model.score(_comments(spark, root), model, "comment").write.parquet(f"{stored}/comments")
    return hate_model.score(held, model, "text").select("doc_id", "toxic", "score")


SEARCHES = ("penalty var", "great save keeper", "boring match", "café")


def comment_search(spark: SparkSession, root: str, searches: tuple[str, ...] = SEARCHES) -> DataFrame:
    """Build the search index of all comments, then answer the queries from it."""
    index = run_dir(spark, "search_index")
    search.build_index(_comments(spark, root), index)
    return search.search(spark, index, searches)
