"""Wire records: payload bytes, JSON text, chat-log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chorus import schemas

# The three keys of a comment record.
RECORD_KEYS = ("datetime", "author", "message")

# A chat-log line: "[yyyy-MM-dd HH:mm:ss] author: message". The author is the
# shortest text before ": ", so an author holding ": " is split there.
CHAT_LINE_PATTERN = r"(?s)^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\] (.*?): (.*)\z"


def decode_payload(value: Column) -> Column:
    """Payload bytes as UTF-8 text, byte for byte; null stays null."""
    return value.cast("string")


def is_one_json_value(text: Column) -> Column:
    """True when the whole text is one JSON value: nothing follows it and no single quotes delimit it.

    Parsers stop at the end of the first value. As the first of two elements
    of an array, only a text that is one value leaves exactly two.
    """
    array = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.size(array) == 2


def parse_record(json_text: Column) -> Column:
    """Parse JSON text with the fixed wire schema into a struct.

    Keys match exactly (``Author`` is not ``author``); a non-string value gives
    its JSON text; broken JSON, arrays, bare strings and ``null`` give a struct
    of nulls (or null), which callers flatten into an all-null row. The text is
    read once, as the first of two records: only one whole value leaves two.
    """
    records = F.from_json(F.concat(F.lit("["), json_text, F.lit(",{}]")), f"array<struct<{schemas.WIRE_RECORD}>>",
                          {"allowSingleQuotes": "false"})
    return F.when(F.size(records) == 2, records[0])


def record_keys(json_text: Column) -> Column:
    """Top-level keys of a JSON object; null when the text is not a JSON object."""
    return F.when(is_one_json_value(json_text), F.json_object_keys(json_text))


def is_comment_record(json_text: Column) -> Column:
    """True when the text is a JSON object holding at least one record key."""
    keys = record_keys(json_text)
    return F.coalesce(
        F.arrays_overlap(keys, F.array(*[F.lit(k) for k in RECORD_KEYS])), F.lit(False)
    )


def encode_record(datetime: Column, author: Column, message: Column) -> Column:
    """UTF-8 JSON bytes of a wire record; nulls kept as JSON null, no escaping of non-ASCII."""
    record = F.struct(datetime.alias("datetime"), author.alias("author"), message.alias("message"))
    return F.to_json(record, {"ignoreNullFields": "false"}).cast("binary")


def format_chat_line(time_text: Column, author: Column, message: Column) -> Column:
    """``[time] author: message`` with null parts written as empty text, nothing trimmed."""
    return F.concat(
        F.lit("["), F.coalesce(time_text, F.lit("")), F.lit("] "),
        F.coalesce(author, F.lit("")), F.lit(": "),
        F.coalesce(message, F.lit("")),
    )


def strip_carriage_return(line: Column) -> Column:
    """Remove one carriage return at the end of a line."""
    return F.regexp_replace(line, r"\r\z", "")


def parse_chat_line(line: Column) -> Column:
    """Struct (datetime, author, message) of a chat-log line; null when it does not match."""
    text = strip_carriage_return(line)
    pattern = F.lit(CHAT_LINE_PATTERN)
    return F.when(
        F.regexp_like(text, pattern),
        F.struct(
            F.regexp_extract(text, CHAT_LINE_PATTERN, 1).alias("datetime"),
            F.regexp_extract(text, CHAT_LINE_PATTERN, 2).alias("author"),
            F.regexp_extract(text, CHAT_LINE_PATTERN, 3).alias("message"),
        ),
    )
