"""DuckDB SQL fragments shared by the reference SQL of the queries.

The reference SQL states, independently of the Spark code, what a query
returns; tests run it in DuckDB over the same tables and compare. These
fragments restate the text rules in DuckDB's dialect.
"""

from chorus.functions.moderation import HATE_KEYWORDS
from chorus.functions.text import STOP_WORDS


def _quoted(words) -> str:
    return ", ".join("'" + w + "'" for w in words)


STOP_LIST = _quoted(STOP_WORDS)
KEYWORD_LIST = _quoted(HATE_KEYWORDS)


def lowered(col: str) -> str:
    """Lower-casing as Java does it: a dotted capital I becomes i + combining dot."""
    return f"lower(replace({col}, 'İ', 'i' || chr(775)))"


def flag(col: str) -> str:
    """The keyword substring flag of a comment column, never null."""
    tests = " OR ".join(f"contains({lowered(col)}, '{k}')" for k in HATE_KEYWORDS)
    return f"coalesce({tests}, false)"


def is_word(col: str) -> str:
    """A token that counts as a word."""
    return f"(length({col}) > 2 AND {col} NOT IN ({STOP_LIST}))"


def words_of(table: str, keep: str = "") -> str:
    """One row per word occurrence of ``table`` (with ``keep`` columns)."""
    extra = f"{keep}, " if keep else ""
    return (f"(SELECT {extra}w AS word FROM (SELECT {extra}unnest(string_split(comment, ' ')) AS w "
            f"FROM {table} WHERE comment IS NOT NULL) WHERE {is_word('w')})")


def sentiment_scores(table: str = "chat_comments") -> str:
    """Every row of ``table`` with sentiment_score and sentiment, scored from ``lexicon``."""
    intens = "('very', 'really', 'so')"
    negs = "('not', 'no', 'never')"
    return f"""(
WITH c AS (SELECT row_number() OVER () AS rid, * FROM {table}),
t AS (SELECT rid, regexp_extract_all({lowered('comment')}, '\\p{{L}}+') AS toks FROM c),
p AS (SELECT rid, toks, unnest(generate_series(1, len(toks))) AS i FROM t WHERE len(toks) > 0),
h AS (SELECT p.rid, greatest(least(l.weight
        * (CASE WHEN i > 1 AND toks[i - 1] IN {intens} THEN 13 ELSE 10 END)
        * (CASE WHEN i > 1 AND (toks[i - 1] IN {negs}
                 OR (toks[i - 1] IN {intens} AND i > 2 AND toks[i - 2] IN {negs}))
           THEN -5 ELSE 10 END), 10000), -10000) AS hit
      FROM p JOIN lexicon l ON l.word = p.toks[p.i]),
s AS (SELECT rid, sum(hit)::DOUBLE AS total, count(*) AS n FROM h GROUP BY rid),
scored AS (
  SELECT c.*, coalesce((s.total / (10000.0::DOUBLE * s.n))::FLOAT, 0.0::FLOAT) AS sentiment_score
  FROM c LEFT JOIN s ON c.rid = s.rid)
SELECT * EXCLUDE (rid),
  CASE WHEN sentiment_score::DOUBLE > 0.2 THEN 'positive'
       WHEN sentiment_score::DOUBLE < -0.2 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM scored)"""
