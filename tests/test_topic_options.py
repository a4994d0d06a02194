"""What Kafka is asked for, without a broker."""

from __future__ import annotations

import datetime as dt

import pytest

from chorus.sources import topics


def test_options_read_a_whole_topic_unless_told_otherwise():
    batch = topics.kafka_batch_options("b:9092", "chat", {"endingOffsets": "later"})
    assert (batch["subscribe"], batch["startingOffsets"], batch["endingOffsets"]) == ("chat", "earliest", "later")
    stream = topics.kafka_stream_options("b:9092", "chat")
    assert stream["kafka.bootstrap.servers"] == "b:9092" and stream["failOnDataLoss"] == "true" and "endingOffsets" not in stream
    assert topics.kafka_write_options("b:9092", {"kafka.acks": "all"}) == {"kafka.bootstrap.servers": "b:9092", "kafka.acks": "all"}


def test_a_span_of_time_becomes_offsets_by_time(monkeypatch, spark):
    """The read itself is replaced, as there is no broker."""
    asked = []
    empty = spark.createDataFrame([], "value binary, timestamp timestamp")
    monkeypatch.setattr(topics, "read_topic", lambda _, where, topic: asked.append((where, topic)) or empty)
    start = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
    topics.read_topic_between(spark, topics.Topics(servers="b:9092", options={"minPartitions": "9"}), "chat", start, start + dt.timedelta(days=1))
    (where, topic), = asked
    assert topic == "chat" and where.options == {
        "startingTimestamp": "1772582400000", "endingTimestamp": "1772668800000", "minPartitions": "9"}


def test_topics_need_one_place():
    for places in ({}, {"servers": "b", "path": "p"}):
        with pytest.raises(ValueError):
            topics.Topics(**places)
