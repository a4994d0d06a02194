"""Schemas of the chat data, as Spark DDL strings."""

# A chat item as the feed reader lands it.
CHAT_ITEM = "datetime STRING, author STRUCT<name: STRING>, message STRING"

# The JSON wire record: one comment, three nullable strings.
WIRE_RECORD = "datetime STRING, author STRING, message STRING"

# A row of a message topic, as Spark's Kafka source returns it.
TOPIC_ROW = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

# Processed comments: the input of every analysis.
PROCESSED = "username STRING, comment STRING, timestamp TIMESTAMP"

# One line of the text chat log.
CHAT_LOG = "value STRING"

# Sentiment lexicon: lower-case word and polarity weight from -100 to 100.
LEXICON = "word STRING, weight INT"

# The report document of the batch job.
REPORT = (
    "processed_comments ARRAY<STRUCT<username: STRING, comment: STRING, timestamp: STRING>>, "
    "sentiment_samples ARRAY<STRUCT<username: STRING, comment: STRING, "
    "sentiment_score: FLOAT, sentiment: STRING>>, "
    "sentiment_distribution MAP<STRING, BIGINT>, "
    "top_words ARRAY<STRUCT<word: STRING, count: BIGINT>>, "
    "hate_speech_metrics STRUCT<total_comments: BIGINT, hate_speech_count: BIGINT, "
    "hate_speech_percentage: DOUBLE>, "
    "comment_length_stats STRUCT<count: BIGINT, mean: DOUBLE, stddev: DOUBLE, min: INT, max: INT>"
)

# Topic names.
RAW_TOPIC = "comments-raw"
BATCH_TOPIC = "comments-batch"
