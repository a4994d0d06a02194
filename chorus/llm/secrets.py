"""Find credentials in texts by known shapes and by the entropy of random-looking strings.

Everything is one expression per text, so it runs inside generated queries
without leaving the JVM. Spans count Unicode code points, end exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMES = "(?i:password|passwd|secret|token|api_?key)"
#: Kind, pattern, and the shortest length that its part in group ``group`` may have.
SHAPES = (
    ("assign", NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
#: Cheap tests that any kept match of the same place passes.
HINTS = (NAMES + r"""["']?\x20*[:=]""", "AKIA[A-Z0-9]{16}", "[0-9a-f]{24}")

#: Strings of this many characters or more, with a digit, are weighed by windows of this length.
WINDOW = 20
#: Windows of a string that are weighed in one piece.
PIECE = 1000
#: For each character class, the least bits per character of a window that make it a secret: 98% of random windows have more.
CLASSES = (("^[0-9]+$", None), ("^(?:[0-9a-f]+|[0-9A-F]+)$", 2.94), ("^(?:[a-z0-9+/_-]+|[A-Z0-9+/_-]+)$", 3.44), ("", 3.68))
#: Parts of strings that look random but are not secret, and their lengths: documentation keys, UUIDs, dates in paths.
ALLOWED = ((r"[A-Za-z0-9+/]{30}EXAMPLEKEY", 40),
           (r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", 36),
           (r"(?<![A-Za-z0-9])(?:19|20)[0-9]{2}[/-][0-9]{2}[/-]", 8), (r"EXAMPLE|example", 7))
#: Found in random strings, but not in slugs and paths: digits between letters of a word, or letters of mixed case.
MIXED = "[A-Za-z][0-9]+[A-Za-z]|[a-z][A-Z]|[A-Z]{2}[a-z]"


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """array<struct<start, rank, end, kind, value>> of all matches, left to right."""
    rank = [k for k, *_ in SHAPES].index(kind) if kind != "entropy" else len(SHAPES)
    none = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

    def step(state, part):
        start = state["at"] + part["gap"]
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), part["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(F.filter(parts, lambda p: p["match"].isNotNull() | (p["gap"] < 0)),
                       F.struct(F.lit(0).alias("at"), F.array().cast(none).alias("spans")),
                       step, lambda state: state["spans"])


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)


def window_entropy(value: Column) -> Column:
    """The highest Shannon entropy, in bits a character, of any window of the string.

    A character far inside a string takes long to reach, so a long string is
    weighed in pieces that share all but one character of a window.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.length(value) - WINDOW + 1, F.lit(1)), F.lit(PIECE))
    return F.array_max(F.transform(starts, lambda at: _piece_entropy(F.substring(value, at, F.lit(PIECE + WINDOW - 1)))))


def _piece_entropy(value: Column) -> Column:
    """The highest entropy of a short string's windows.

    The first window's counts are summed once. After that a step only changes
    the counts of the character that leaves and of the one that enters.
    """
    def count(window, char):
        return F.length(window) - F.length(F.replace(window, char, F.lit("")))

    first = F.substring(value, 1, WINDOW)
    chars = F.array_distinct(F.split(first, ""))
    total = F.aggregate(chars, F.lit(0.0), lambda s, c: s + _weight(count(first, c)))

    def step(state, at):
        window = F.substring(value, at, F.lit(WINDOW))
        leaves, enters = F.substring(value, at, F.lit(1)), F.substring(value, at + WINDOW, F.lit(1))
        out, in_ = count(window, leaves), count(window, enters)
        change = F.when(leaves == enters, 0.0).otherwise(
            _weight(out - 1) - _weight(out) + _weight(in_ + 1) - _weight(in_))
        now = state["sum"] + change
        return F.struct(now.alias("sum"), F.least(state["least"], now).alias("least"))

    steps = F.length(value) - WINDOW
    least = F.aggregate(F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>")),
                        F.struct(total.alias("sum"), total.alias("least")), step, lambda state: state["least"])
    return F.lit(math.log2(WINDOW)) - least / WINDOW


def _random(value: Column) -> Column:
    """Whether the string reaches the entropy of its character class and is no slug or path."""
    enough = F.lit(99.0)
    for pattern, bits in reversed(CLASSES):
        enough = F.when(value.rlike(pattern), F.lit(bits if bits else 99.0)).otherwise(enough)
    return value.rlike(MIXED) & (window_entropy(value) >= enough)


def _without(text: Column, spans: Column) -> Column:
    """The text with blanks in place of the spans and of all allowed parts; every other character keeps its place."""
    def step(state, s):
        start = F.greatest(state["at"], s["start"])
        more = F.concat(state["out"], F.substring(text, state["at"] + 1, start - state["at"]),
                        F.repeat(F.lit(" "), s["end"] - start))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), more.alias("out"))

    rest = F.when(F.size(spans) > 0, F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))).otherwise(text)
    for pattern, length in ALLOWED:
        rest = F.regexp_replace(rest, pattern, " " * length)
    return rest


def _long_enough(pattern: str, group: int, least: int):
    return lambda span: F.length(F.regexp_extract(span["value"], pattern, group)) >= least


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def count_of(spans: Column, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, _of_kind(kind))).cast("long")


def find_secrets(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` with ``secrets``: array<struct<start, rank, end, kind, value>>.

    Kinds are assign (a named value), access (cloud key ids), hex (long hex
    strings) and entropy (random strings in what those and the allowed parts leave),
    ordered by start, then in that order. Null and empty texts have none. A
    column that is already named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")
    found = []
    for (kind, pattern, group, least), hint in zip(SHAPES, HINTS):
        # Runs too short to count need not be cut out; a named value must, as it hides what follows.
        cut = pattern if group else pattern[:-1] + ("{24,}" if kind == "hex" else "{16,}")
        spans = F.filter(_spans(text, kind, cut), _long_enough(pattern, group, least))
        found.append(F.when(text.rlike(hint), spans).otherwise(none))
    known = docs.withColumn("_known", F.concat(*found))
    run = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{%d,}" % WINDOW
    hint = r"[A-Za-z0-9+/_-]{%d}" % WINDOW
    known = known.withColumn("_rest", F.when(text.rlike(hint), _without(text, F.col("_known"))).otherwise(""))
    others = F.filter(_spans(F.col("_rest"), "entropy", run), lambda s: _random(s["value"]))
    return known.withColumn("secrets", F.array_sort(F.concat(
        "_known", F.when(F.col("_rest").rlike(hint), others).otherwise(none)))).drop("_known", "_rest")


def spans_text(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    def step(state, s):
        more = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], more).otherwise(state["out"]).alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))).otherwise(text)
