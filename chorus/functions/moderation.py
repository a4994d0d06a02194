"""Keyword moderation flags.

The default flag is a substring test on the lower-cased comment, so keywords
also match inside longer words (``skill`` contains ``kill``). It is a keyword
flag, not a classifier; the whole-word variant shows how many of its hits are
such false positives.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chorus.functions.sentiment import sql_string
from chorus.functions.text import letter_runs

# Moderation keywords.
HATE_KEYWORDS = ("hate", "stupid", "idiot", "kill", "die", "dead", "ugly", "dumb")


def flag(comment: Column, keywords: Iterable[str] = HATE_KEYWORDS) -> Column:
    """True when the lower-cased comment contains any keyword; never null."""
    lowered = F.lower(comment)
    test = None
    for k in keywords:
        hit = lowered.contains(F.lit(k))
        test = hit if test is None else (test | hit)
    if test is None:
        return F.lit(False)
    return F.coalesce(test, F.lit(False))


def flag_sql(text_sql: str, keywords: Iterable[str] = HATE_KEYWORDS) -> str:
    """SQL text of :func:`flag` for a SQL function body."""
    tests = " OR ".join(f"contains(lower({text_sql}), {sql_string(k)})" for k in keywords)
    return f"coalesce({tests or 'false'}, false)"


def whole_word_flag(comment: Column, keywords: Iterable[str] = HATE_KEYWORDS) -> Column:
    """True when some letter run of the lower-cased comment equals a keyword."""
    return F.coalesce(
        F.arrays_overlap(letter_runs(comment), F.array(*[F.lit(k) for k in keywords])),
        F.lit(False),
    )
