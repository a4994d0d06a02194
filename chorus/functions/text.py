"""Text of comments: tokens, words, lengths, mentions and emoji shortcodes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words dropped from word counts; the test is exact and case-sensitive.
STOP_WORDS = ("the", "and", "a", "an", "to", "in", "it", "is", "that", "of", "for")
# Tokens must be longer than this many code points to count as words.
MIN_WORD_LENGTH = 2

# Maximal runs of Unicode letters.
LETTER_RUN = r"\p{L}+"
# An @mention: @ followed by a maximal run of letters, digits or underscores.
MENTION = r"@([\p{L}\p{Nd}_]+)"
# An emoji shortcode such as :red_heart:.
SHORTCODE = r":[a-z0-9_+\-]+:"


def split_tokens(comment: Column) -> Column:
    """Array of the pieces of a comment split at every U+0020 space.

    Empty pieces are kept ("a  b " gives a, "", b, ""); null gives null.
    """
    return F.split(comment, " ", -1)


def is_word(token: Column, stop_words: Iterable[str] = STOP_WORDS,
            min_length: int = MIN_WORD_LENGTH) -> Column:
    """A token counts as a word when it is long enough and not a stop word."""
    return (F.length(token) > min_length) & ~token.isin(list(stop_words))


def words(comment: Column, stop_words: Iterable[str] = STOP_WORDS,
          min_length: int = MIN_WORD_LENGTH) -> Column:
    """Array of the words of a comment, repeats kept, in order."""
    stops = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(
        split_tokens(comment),
        lambda t: (F.length(t) > min_length) & ~F.array_contains(stops, t),
    )


def comment_length(comment: Column) -> Column:
    """Length in Unicode code points, spaces included; null stays null."""
    return F.length(comment)


def letter_runs(text: Column) -> Column:
    """Maximal runs of Unicode letters of the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(LETTER_RUN), 0)


def mentions(comment: Column) -> Column:
    """Array of the handles @mentioned in a comment, repeats kept."""
    return F.regexp_extract_all(comment, F.lit(MENTION), 1)


def shortcodes(comment: Column) -> Column:
    """Array of the :short_code: emoji of a comment, left to right, non-overlapping."""
    return F.regexp_extract_all(comment, F.lit(SHORTCODE), 0)
