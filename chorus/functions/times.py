"""Comment time: strict parsing of wire text and ISO rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire time format: zero-padded, no zone, no fraction.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# ISO-8601 without zone or fraction.
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
WIRE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_timestamp(text: Column) -> Column:
    """Wire time text to TIMESTAMP in the session zone (UTC); null when it does not fit.

    The shape check keeps the parse exact (padded fields only); the parse itself
    rejects impossible dates such as February 30 and never raises.
    """
    return F.when(
        F.regexp_like(text, F.lit(WIRE_TIME_PATTERN)),
        F.try_to_timestamp(text, F.lit(WIRE_TIME_FORMAT)),
    )


def iso_timestamp(ts: Column) -> Column:
    """TIMESTAMP as ``yyyy-MM-ddTHH:mm:ss`` in the session zone; null stays null."""
    return F.date_format(ts, ISO_TIME_FORMAT)


def wire_time(ts: Column) -> Column:
    """TIMESTAMP as wire text ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(ts, WIRE_TIME_FORMAT)
