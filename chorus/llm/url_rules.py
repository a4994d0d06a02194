"""Judge URLs by many pattern rules while running only the few that can match.

Each rule is filed under the one of its literal tokens that is rarest among the
URLs at hand. A URL's own tokens fetch the rules to try, and only those run
their regular expressions, so the cost per URL does not follow the rule count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = r"[A-Za-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """A verdict for URLs whose host and path match; the highest ``rank`` wins, then the first rule.

    ``tokens`` are texts that stand as whole tokens in every URL that matches.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int = 0


def place_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for a host, its subdomains, and the paths that start with ``path``; longer ones win."""
    whole = re.findall(TOKEN, host.lower()) + re.findall(TOKEN + r"(?![A-Za-z0-9]|$)", path)
    pattern = rf"(?:[^/]*\.)?{re.escape(host.lower())}{re.escape(path)}"
    return Rule(host + path, verdict, pattern, tuple(whole), 1_000_000 + len(host + path))


def word_rule(verdict: str, words: str) -> Rule:
    """A rule for URLs that hold these words next to each other, in any case, as whole tokens of the host."""
    found = re.findall(TOKEN, words.lower())
    near = "[^A-Za-z0-9/]+".join(map(re.escape, found))
    return Rule(words, verdict, rf"(?:[^/]*[^A-Za-z0-9/])?{near}(?![A-Za-z0-9])", tuple(found))


def host_and_path(url: str | None) -> tuple[str, str]:
    """The lower-cased host and the path of a URL; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """All rows of ``pages`` with a struct column ``judged``: host, path, rule, verdict.

    ``rule`` is the name of the rule that decided, or null where none matched
    and the verdict is ``otherwise``. Null URLs and those without ``://`` have
    an empty host and path, which no rule matches. A column that is already
    named ``judged`` is replaced.
    """
    wanted = sorted({t for r in rules for t in r.tokens})
    tokens = F.explode(F.array_distinct(F.regexp_extract_all("url", F.lit(TOKEN), F.lit(0)))).alias("token")
    seen = pages.select(tokens).groupBy(F.lower("token").alias("token")).count()
    # One row for each token of the rules at most.
    counts = {r["token"]: r["count"] for r in seen.where(F.col("token").isin([t.lower() for t in wanted])).collect()}
    index: dict[str, list[int]] = defaultdict(list)
    for at, rule in enumerate(rules):
        if not rule.tokens:
            raise ValueError(f"rule {rule.name!r} has no whole token to file it under")
        index[min(rule.tokens, key=lambda t: (counts.get(t.lower(), 0), t))].append(at)

    def judge(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compiled = [re.compile(r.pattern) for r in rules]
        for batch in urls:
            rows = []
            for url in batch:
                host, path = host_and_path(url)
                place = host + path
                tried = {k for t in set(re.findall(TOKEN, place)) for k in index.get(t, ())} if host else ()
                best = max((k for k in tried if compiled[k].match(place)), key=lambda k: (rules[k].rank, -k), default=None)
                rows.append((host, path, None, otherwise) if best is None
                            else (host, path, rules[best].name, rules[best].verdict))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    judged = F.pandas_udf(judge, "host string, path string, rule string, verdict string")
    return pages.withColumn("judged", judged("url"))
