"""Lexicon sentiment scorer as one Spark SQL expression.

Scoring rules (a lexicon method with intensifiers and negation):

1. Tokens are the maximal runs of Unicode letters in the lower-cased comment.
2. A token found in the lexicon is a hit worth ``weight * a * b``, where
   ``a`` is 13 after an intensifier and 10 otherwise, and ``b`` is -5 after a
   negator (or after an intensifier that follows a negator) and 10 otherwise.
3. Each hit is clamped to +-10000.
4. The score is ``sum(hits) / (10000 * hits)`` as FLOAT, or 0.0 without hits.

Integer arithmetic keeps the score independent of summation order. The label
compares the FLOAT score read as a double with +-0.2, so a score of exactly
0.2 (0.2000000029 as a float) is positive.

The scorer is built as SQL text so that the same expression serves
DataFrames, streams and a SQL function body.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that strengthen the next word.
INTENSIFIERS = ("very", "really", "so")
# Words that flip the next word (or the next intensified word).
NEGATORS = ("not", "no", "never")
# Label thresholds on the score read as a double.
POSITIVE_ABOVE = 0.2
NEGATIVE_BELOW = -0.2
HIT_LIMIT = 10000


def sql_string(value: str) -> str:
    """A Spark SQL string literal for any text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in_list(words: Iterable[str]) -> str:
    return "(" + ", ".join(sql_string(w) for w in words) + ")"


def lexicon_map_sql(lexicon: Mapping[str, int]) -> str:
    """A Spark SQL map literal from word to weight."""
    if not lexicon:
        return "cast(map() as map<string, int>)"
    pairs = ", ".join(f"{sql_string(w)}, {int(v)}" for w, v in sorted(lexicon.items()))
    return f"map({pairs})"


def score_sql(text_sql: str, lexicon: Mapping[str, int],
              intensifiers: Iterable[str] = INTENSIFIERS,
              negators: Iterable[str] = NEGATORS) -> str:
    """SQL text of the FLOAT sentiment score of the SQL expression ``text_sql``.

    Most tokens are not in the lexicon, so each token is first tested against
    the lexicon words as a hashed IN-set; only hits pay for the map lookup.
    """
    lex = lexicon_map_sql(lexicon)
    words = _in_list(sorted(lexicon)) if lexicon else "(NULL)"
    intens = _in_list(intensifiers)
    negs = _in_list(negators)
    hit = (
        f"CASE WHEN t_ IN {words} THEN "
        f"least(greatest(element_at({lex}, t_)"
        f" * (CASE WHEN get(toks_, i_ - 1) IN {intens} THEN 13 ELSE 10 END)"
        f" * (CASE WHEN get(toks_, i_ - 1) IN {negs}"
        f" OR (get(toks_, i_ - 1) IN {intens} AND get(toks_, i_ - 2) IN {negs})"
        f" THEN -5 ELSE 10 END), -{HIT_LIMIT}), {HIT_LIMIT}) END"
    )
    hits = f"filter(transform(toks_, (t_, i_) -> {hit}), h_ -> h_ IS NOT NULL)"
    per_text = (
        f"transform(array({hits}), hs_ -> CASE WHEN size(hs_) = 0 THEN CAST(0.0 AS FLOAT) "
        f"ELSE CAST(aggregate(hs_, 0L, (a_, h_) -> a_ + h_) / ({HIT_LIMIT}.0D * size(hs_)) AS FLOAT) "
        f"END)[0]"
    )
    bound = (
        f"transform(array(regexp_extract_all(lower({text_sql}), '\\\\p{{L}}+', 0)), "
        f"toks_ -> {per_text})[0]"
    )
    return f"coalesce({bound}, CAST(0.0 AS FLOAT))"


def label_sql(score_sql_text: str) -> str:
    """SQL text of the label of a FLOAT score."""
    return (
        f"CASE WHEN CAST({score_sql_text} AS DOUBLE) > {POSITIVE_ABOVE}D THEN 'positive' "
        f"WHEN CAST({score_sql_text} AS DOUBLE) < {NEGATIVE_BELOW}D THEN 'negative' "
        f"ELSE 'neutral' END"
    )


def score(text: str, lexicon: Mapping[str, int]) -> Column:
    """Column of the FLOAT sentiment score of column ``text``."""
    return F.expr(score_sql(f"`{text}`", lexicon))


# Every label the scorer gives, in code-point order.
LABELS = ("negative", "neutral", "positive")


def label(score_col: Column) -> Column:
    """positive above 0.2, negative below -0.2, else neutral (score read as a double)."""
    s = score_col.cast("double")
    return (F.when(s > F.lit(POSITIVE_ABOVE), F.lit("positive"))
            .when(s < F.lit(NEGATIVE_BELOW), F.lit("negative"))
            .otherwise(F.lit("neutral")))
