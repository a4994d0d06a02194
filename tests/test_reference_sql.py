"""Each query against its reference SQL in DuckDB, on clean and on odd tables."""

from __future__ import annotations

import pytest

from chorus import queries as q
from chorus.operators import (activity, highlights, lexicon_words, moderation, records, replies, sentiment, stats, topics,
                              words)
from chorus.plans import daily, erasure, search
from conftest import data_dir
from compare import assert_same

CASES = [
    (q.topic_scan, topics.TOPIC_SCAN_SQL),
    (q.decode_payload, topics.DECODE_PAYLOAD_SQL),
    (q.topic_partition_stats, topics.TOPIC_PARTITION_STATS_SQL),
    (q.duplicate_payloads, topics.DUPLICATE_PAYLOADS_SQL),
    (q.topic_divergence, topics.TOPIC_DIVERGENCE_SQL),
    (q.chat_feed_ingest, records.CHAT_FEED_SQL),
    (q.parse_timestamp_query, records.PARSE_TIMESTAMP_SQL),
    (q.chat_item_validation, records.CHAT_ITEM_VALIDATION_SQL),
    (q.delivery_lag_stats, topics.DELIVERY_LAG_STATS_SQL),
    (q.daily_processed_backfill, daily.DAILY_PROCESSED_SQL),
    (q.daily_word_counts_merge, daily.MERGED_WORD_COUNTS_SQL),
    (q.chat_log_import, records.CHAT_LOG_IMPORT_SQL),
    (q.format_chat_line, records.FORMAT_CHAT_LINE_SQL),
    (q.iso_timestamp, stats.ISO_TIMESTAMP_SQL),
    (q.tokenize, words.TOKENS_SQL),
    (q.comment_length, stats.COMMENT_LENGTH_SQL),
    (q.word_filter, words.WORDS_SQL),
    (q.word_counts, words.WORD_COUNTS_SQL),
    (q.word_ranking, words.WORD_RANKING_SQL),
    (q.top_words, words.TOP_WORDS_SQL),
    (q.case_folded_word_counts, words.CASE_FOLDED_WORD_COUNTS_SQL),
    (q.mention_counts, words.MENTION_COUNTS_SQL),
    (q.emoji_shortcode_counts, words.SHORTCODE_COUNTS_SQL),
    (q.trending_words_batch, words.TRENDING_WORDS_BATCH_SQL),
    (q.sliding_trending_words, words.SLIDING_TRENDING_WORDS_SQL),
    (q.author_flag_rate, moderation.AUTHOR_FLAG_RATE_SQL),
    (q.word_cooccurrence, words.WORD_COOCCURRENCE_SQL),
    (q.new_words_by_day, words.NEW_WORDS_BY_DAY_SQL),
    (q.hate_keyword_hits, moderation.KEYWORD_HITS_SQL),
    (q.hate_speech_flag, moderation.HATE_SPEECH_FLAG_SQL),
    (q.flagged_comments, moderation.FLAGGED_COMMENTS_SQL),
    (q.hate_speech_metrics, moderation.HATE_SPEECH_METRICS_SQL),
    (q.whole_word_hate_metrics, moderation.WHOLE_WORD_METRICS_SQL),
    (q.hate_speech_by_minute, moderation.HATE_SPEECH_BY_MINUTE_SQL),
    (q.sentiment_score, sentiment.SENTIMENT_SCORES_SQL),
    (q.sentiment_distribution, sentiment.SENTIMENT_DISTRIBUTION_SQL),
    (q.author_sentiment, sentiment.AUTHOR_SENTIMENT_SQL),
    (q.sentiment_flag_crosstab, sentiment.SENTIMENT_FLAG_CROSSTAB_SQL),
    (q.sentiment_by_minute, sentiment.SENTIMENT_BY_MINUTE_SQL),
    (q.sql_functions, sentiment.SQL_FUNCTIONS_SQL),
    (q.total_comments, stats.TOTAL_COMMENTS_SQL),
    (q.comment_length_stats, stats.COMMENT_LENGTH_STATS_SQL),
    (q.author_activity, activity.AUTHOR_ACTIVITY_SQL),
    (q.top_authors, activity.TOP_AUTHORS_SQL),
    (q.comments_per_minute, activity.COMMENTS_PER_MINUTE_SQL),
    (q.busiest_seconds, activity.BUSIEST_SECONDS_SQL),
    (q.repeated_comments, activity.REPEATED_COMMENTS_SQL),
    (q.author_sessions, activity.AUTHOR_SESSIONS_SQL),
    (q.flagged_author_days, moderation.FLAGGED_AUTHOR_DAYS_SQL),
    (q.viewer_retention, activity.VIEWER_RETENTION_SQL),
    (q.chat_highlights, highlights.HIGHLIGHTS_SQL),
    (q.lexicon_candidates, lexicon_words.LEXICON_CANDIDATES_SQL),
    (q.comment_search, search.COMMENT_SEARCH_SQL),
    (q.reply_pairs, replies.REPLY_PAIRS_SQL),
    (q.author_erasure_job, erasure.ERASED_DAYS_SQL),
    (q.author_day_profile, activity.AUTHOR_DAY_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    root = data_dir(scale)
    assert_same(query(spark, root), root, sql)
