"""Scores equal those of a suffix tree built in plain Python, with contexts as long as the texts call for."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from chorus.llm import language_model

END = None


def plain_scores(texts, held_out):
    """(scores, longest context) by looking up the longest known context before each token."""
    off_text = [[*t.lower().split(), END] for t in texts]
    train = [t for t, out in zip(off_text, held_out) if not out]
    words = Counter(w for t in train for w in t)
    tokens, once, twice = words.total(), *(sum(n == k for n in words.values()) for k in (1, 2))
    off = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
    chance_of = lambda w: math.log10((words[w] - off) / tokens if words[w] else off * len(words) / tokens)
    known = {(w,): (n, chance_of(w)) for w, n in words.items() if n >= 4}
    seen, weights, length = {}, {}, 1
    while True:
        runs = Counter(tuple(t[k:k + length + 1]) for t in train for k in range(len(t) - length))
        by = defaultdict(dict)
        for run, n in runs.items():
            if n >= 4 and run[:-1] in known and run[1:] in known:
                by[run[:-1]][run] = n
        kept, longer = {}, {}
        for context, found in by.items():
            total = known[context][0]
            chances = {r: math.log10((n - 0.5) / total) for r, n in found.items()}
            left, shorter_left = (max(1e-9, 1 - sum(10 ** x for x in xs)) for xs in (chances.values(), [known[r[1:]][1] for r in found]))
            weight = math.log10(left / shorter_left)
            gain = sum(n * (chances[r] - known[r[1:]][1]) for r, n in found.items()) + max(0, total - sum(found.values())) * weight
            passes = gain * math.log(10) > 0.5 * len(found) * math.log(total)
            if passes:
                kept[context] = weight
            longer |= {r: (n, chances[r] if passes else known[r[1:]][1]) for r, n in found.items()}
            seen |= {r: chances[r] for r in found if passes}
        weights |= kept
        known, length = longer, length + 1
        if all(len(found) == 1 for found in by.values()):
            break

    def score(context, word):
        if not context:
            return chance_of(word)
        if context in weights:
            return seen[(*context, word)] if (*context, word) in seen else weights[context] + score(context[1:], word)
        return score(context[1:], word)

    return [sum(score(tuple(t[max(0, k - length + 1):k]), w) for k, w in enumerate(t)) for t in off_text], max(map(len, weights))


def test_scores_equal_a_plain_suffix_tree(spark, monkeypatch):
    """Made-up chains of words in which the fourth word depends on the first."""
    monkeypatch.setattr(language_model, "LEAST_LEFT", 0)
    rng, texts = random.Random(2), []
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(0, 12)):
            first = rng.choice("xyz")
            parts += [first, "a", "b", "c", first * 2] if rng.random() < 0.9 else [rng.choice("abcdefgh") for _ in range(3)]
        texts.append(" ".join(parts))
    held_out = [k % 5 == 0 for k in range(len(texts))]
    expected, longest = plain_scores(texts, held_out)
    rows = spark.createDataFrame([(k, t, h) for k, (t, h) in enumerate(zip(texts, held_out))], "doc_id long, text string, held_out boolean")
    got = {r.doc_id: r.score for r in language_model.score_documents(rows).collect()}
    assert longest > 3
    assert [got[k] for k in range(len(texts))] == pytest.approx(expected, abs=1e-6)


def test_rare_words_meet_their_values_in_turns(spark, monkeypatch):
    """Each turn looks up the rare words of its own share of the texts only, and the shares add up to all known words."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefgh", k=20)) for _ in range(60)]
    held_out = [k % 5 == 0 for k in range(len(texts))]
    expected, _ = plain_scores(texts, held_out)
    shares, saved = [], language_model.saved

    def noted(table, name):
        written = saved(table, name)
        if name == "rare-sums":
            shares.append(written)
        return written

    monkeypatch.setattr(language_model, "saved", noted)
    monkeypatch.setattr(language_model, "LEAST_LEFT", 0)
    monkeypatch.setattr(language_model, "COMMON_SHARE", 2)  # no word is common
    rows = spark.createDataFrame([(k, t, h) for k, (t, h) in enumerate(zip(texts, held_out))], "doc_id long, text string, held_out boolean")
    got = {r.doc_id: r for r in language_model.score_documents(rows).collect()}
    assert [got[k].score for k in range(len(texts))] == pytest.approx(expected, abs=1e-6)
    assert len(shares) == language_model.TURNS
    known = [s.agg({"rare_known": "sum"}).first()[0] or 0 for s in shares]
    assert sum(known) == sum(r.n_known for r in got.values()) > max(known)


def test_rare_runs_take_few_bytes_between_tasks():
    """A run of words goes on as half a key until it may be frequent, and copies beyond the least count are left out."""
    rng = random.Random(6)
    texts = [" ".join(rng.sample([f"w{k}" for k in range(1000)], k=900)) for _ in range(20)] + ["again and"] * 50
    batch = pa.RecordBatch.from_pydict({"text": texts, "held_out": [False] * len(texts)})
    packed, = language_model._packed(None, 1, 4)(iter([batch]))
    found = pa.concat_tables(language_model._unpacked(1)(pa.Table.from_batches([packed.slice(k, 1)])) for k in range(4)).to_pylist()
    words = Counter(w for t in texts for w in [*t.split(), END])
    assert sorted(r["n"] for r in found if r["n"]) == sorted(words.values())
    pairs = Counter(p for t in texts for p in zip(t.split(), [*t.split()[1:], END]))
    assert sum(len(x) for x in packed["longer"].to_pylist()) == 4 * sum(min(n, language_model.LEAST_COUNT) for n in pairs.values())
    assert sum(r["n"] == 0 for r in found) == sum(n >= language_model.LEAST_COUNT for n in pairs.values())
