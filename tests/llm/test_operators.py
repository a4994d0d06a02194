"""Training-data operators against plain Python versions, known passages and held-out rows.

All texts, keys and passwords here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chorus.llm import (decontaminate, language, language_model, merkle, mixing, quality, secrets, toxicity,
                        url_rules)

LONG = "lorem ipsum dolor " * 20_000
ODD = [None, "", " \t\n", "a", "é " * 5, "\U0001f600 x\x00y", "same words here", "same words here", LONG]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts, **more):
    """Rows with ids, the texts, and columns whose names could clash with an operator's own."""
    rows = [(n, t, f"s{n % 3}" if n % 4 else None, "x", 1) for n, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, value string, size int").repartition(3)
    return df.withColumns(more)


def prose(rng, vocabulary, n):
    return " ".join(rng.choice(vocabulary) for _ in range(n))


def made_words(rng, letters, n=150):
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(3, 9))) for _ in range(n)]


def test_scores_of_word_frequencies_and_contexts(spark):
    rng = random.Random(1)
    texts = ODD + [" ".join(w for _ in range(12) for w in rng.choice((("red", "Fox", "runs"), ("old", "dog", "sleeps"))))
                   for _ in range(150)]
    df = table(spark, texts, held_out=F.col("doc_id") % 7 == 2)
    got = {r.doc_id: r for r in language_model.score_documents(df).collect()}
    tokens = [[*(w.lower() if w.isascii() else w for w in WORD.findall(t or "")), None] for t in texts]
    seen = Counter(w for n, ws in enumerate(tokens) if n % 7 != 2 for w in ws)
    total = sum(seen.values())
    for n, ws in enumerate(tokens):
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in ws)
        assert (got[n].n_tokens, got[n].n_known, got[n].train_tokens) == (len(ws), sum(w in seen for w in ws), total)
        assert got[n].base_score == pytest.approx(base) and got[n].score < 0
    held = [r for r in got.values() if r.held_out and r.n_tokens == 37]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)


def test_chances_of_the_next_word_sum_to_one(spark):
    rng = random.Random(2)
    texts = [prose(rng, ["a", "b", "c", "d"], 30) for _ in range(60)]
    texts += [f"a b {w}" for w in ("a", "b", "c", "d", "")]
    df = table(spark, texts, held_out=F.col("doc_id") >= 60)
    scores = {texts[r.doc_id]: r.score for r in language_model.score_documents(df).collect() if r.held_out}
    # Each score ends with the chance of the end after the last word, so one more word costs at least its own chance.
    assert all(scores[f"a b {w}"] < 0 for w in "abcd")
    assert sum(10 ** (s - max(scores.values())) for s in scores.values()) < 10


def test_contexts_stay_when_the_corpus_grows(spark, monkeypatch):
    rng = random.Random(12)
    words = made_words(rng, "abcdefgh", 2000)
    texts = [f"{prose(rng, words, 20)} kiwi lemon" for _ in range(9)] + [prose(rng, words, 10_000) for _ in range(120)]
    df = table(spark, texts, held_out=F.col("doc_id") == 0)
    in_join = {r.doc_id: r for r in language_model.score_documents(df).collect()}
    # Eight of 1.2 million tokens are enough for "lemon" to be expected after "kiwi".
    assert in_join[0].score > in_join[0].base_score + 4
    monkeypatch.setattr(language_model, "COMMON_SHARE", 0)
    assert {n: r.score for n, r in in_join.items()} == pytest.approx(
        {r.doc_id: r.score for r in language_model.score_documents(df).collect()})


def test_mix_reaches_the_targets(spark):
    rng = random.Random(3)
    df = table(spark, ODD[:-1] + [prose(rng, ["w"], rng.randrange(1, 60)) for _ in range(900)])
    rows = mixing.mix_sources(df, (5, 2, 1)).collect()
    assert len(rows) == df.count() and rows == mixing.mix_sources(df, (5, 2, 1)).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.mix.size == len(WORD.findall(r.text or "")) and 0 <= r.mix.copies <= 3
        size[r.source] += r.mix.size
        taken[r.source] += r.mix.size * r.mix.copies
        target[r.source] = r.mix.target
    # Sources in code-point order, null last: weights 5, 2, 1 and 5 again.
    weight, want, left = dict(zip([*sorted(s for s in size if s), None], (5, 2, 1, 5))), {}, sum(size.values())
    while len(want) < len(size):
        free = {s: weight[s] for s in size if s not in want}
        over = [s for s in free if left * free[s] / sum(free.values()) > 3 * size[s]]
        for s in over or free:
            want[s] = 3 * size[s] if over else left * free[s] / sum(free.values())
        left -= sum(want[s] for s in over)
    for s in size:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 60
    assert mixing.mix_sources(df.limit(0), (1,)).collect() == []


def test_language_training_holds_its_sample_in_flat_arrays(spark):
    rng = random.Random(15)
    words = [made_words(rng, letters, 400) for letters in ("abcdefghijkl", "mnopqrstuvwx")]
    df = table(spark, [prose(rng, words[n % 2], 400) for n in range(600)], lang=F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("mm"))
    tracemalloc.start()
    try:
        model = language.train(df)
        assert model.languages == ["aa", "mm"] and tracemalloc.get_traced_memory()[1] < 16e6
    finally:
        tracemalloc.stop()


def test_languages_of_rows_kept_apart(spark):
    rng = random.Random(4)
    words = {"aa": made_words(rng, "abcdefgh"), "bb": made_words(rng, "hijklmno"), "cc": made_words(rng, "èéêstuvw")}
    texts = [prose(rng, words[k], 25) for _ in range(60) for k in words]
    df = table(spark, texts + ODD, lang=F.element_at(F.array(*map(F.lit, words)), (F.col("doc_id") % 3 + 1).cast("int")))
    model = language.train(df.where("doc_id % 5 > 0 AND doc_id < 180"))
    got = {r.doc_id: r for r in language.identify(df, model).collect()}
    assert all(got[n].language.lang == got[n].lang for n in range(180))
    assert {got[180 + n].language.lang for n in range(3)} == {"und"} and len(got) == df.count()
    assert all(0 <= r.language.score <= 1 for r in got.values())
    untrained = language.identify(df, language.train(df.limit(0))).collect()
    assert {r.language.lang for r in untrained} == {"und"}


def test_quality_of_rows_kept_apart(spark):
    rng = random.Random(5)
    words = made_words(rng, "abcdefgh")
    texts = [". ".join(prose(rng, words, 9) for _ in range(5)) if n % 2 else prose(rng, ["$$#", "1x9", "win", "win"], 40)
             for n in range(240)]
    stats = quality.document_statistics(table(spark, texts + ODD, label=F.when(F.col("doc_id") < 180, F.col("doc_id") % 2)))
    got = {r.doc_id: r.score for r in quality.score(stats, quality.train(stats)).collect()}
    assert len(got) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in got.values())
    assert min(got[n] for n in range(181, 240, 2)) > 0.7 > 0.3 > max(got[n] for n in range(180, 240, 2))
    assert quality.score(stats, quality.train(stats.limit(0))).where("score BETWEEN 0 AND 1").count() == len(got)


def test_passages_of_a_benchmark_with_edits(spark):
    rng = random.Random(6)
    words = made_words(rng, "abcdefghijklmnop", 400)
    items = [prose(rng, words, 60) for _ in range(12)]
    clean = [prose(rng, words, 200) for _ in range(40)]
    edited = [" ".join("zz" if k % 23 == 5 else w for k, w in enumerate(item.split())) for item in items]
    texts = [f"{prose(rng, words, 50)} {x.upper() if n % 2 else x}, {prose(rng, words, 50)}" for n, x in enumerate(items + edited)]
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "tiny")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table(spark, texts + clean + ODD), bench).collect()}
    assert got == {(n, n % 12) for n in range(24)}
    assert decontaminate.find_leaks(table(spark, ODD), bench.limit(0)).collect() == []


def test_excerpts_of_thirteen_words():
    rng = random.Random(13)
    words = made_words(rng, "abcdefghijklmnop", 400)
    item = prose(rng, words, 70).split()
    index = decontaminate.cut_items([(5, " ".join(item))])
    for k in range(len(item) - 12):
        text = f"{prose(rng, words, 30)} {' '.join(item[k:k + 13])} {prose(rng, words, 30)}"
        assert {found for _, found, *_ in decontaminate.leaks([text], index)} == {5}, k


def test_bands_equal_the_definition():
    rng = random.Random(14)
    words = made_words(rng, "abcdefgh", 60)
    items = [prose(rng, words, 70) for _ in range(4)]
    index = decontaminate.cut_items(list(enumerate(items)))
    assert (np.diff(index.gram) > 0).all()  # each q-gram is looked up once, in however many passages it stands
    text = " ".join(prose(rng, words, 40) + " " + item[k * 30:] for k, item in enumerate(items))
    codes = np.r_[np.zeros(decontaminate.GAP, np.uint8), decontaminate.letters(text)[0]]
    want, gram = set(), decontaminate.grams(codes)
    for p, (length, span) in enumerate(zip(index.length, index.span)):
        own = decontaminate.grams(index.text[p, :length])
        shared = Counter(((np.nonzero(gram[:, None] == own)[0] - np.nonzero(gram[:, None] == own)[1]) + decontaminate.PASSAGE) // span)
        want |= {(p, step * span - decontaminate.PASSAGE) for hit in shared for step in (hit - 1, hit)
                 if shared[step] + shared[step + 1] >= index.bound[p]}
    found = list(zip(*(x.tolist() for x in decontaminate.shared_bands(codes, index))))
    assert len(found) == len(set(found)) and set(found) == want and want


def all_stretches(values):
    """Maximal stretches by definition: take the best one, then look on both sides of it."""
    best = max(((sum(values[a:b]), a - b, a, b) for a in range(len(values)) for b in range(a + 1, len(values) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    _, _, a, b = best
    return all_stretches(values[:a]) + [(a, b)] + [(x + b, y + b) for x, y in all_stretches(values[b:])]


def test_stretches_equal_the_definition():
    rng = np.random.default_rng(7)
    for _ in range(200):
        values = rng.normal(-0.3, 1, rng.integers(0, 14))
        assert [(a, b) for a, b, _ in toxicity.stretches(values)] == all_stretches(values.tolist())


def test_toxic_passages_of_rows_kept_apart(spark):
    rng = random.Random(8)
    words, bad = made_words(rng, "abcdefgh"), ["grrblat", "snorkfip", "vexmudge"]
    texts = [prose(rng, words, 60) + (" " + prose(rng, bad, 4) + " " + prose(rng, words, 60)) * (n % 4 == 0) for n in range(400)]
    df = table(spark, texts + ODD)
    labels = df.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
    got = {r.doc_id: r.toxicity for r in toxicity.find_passages(df, toxicity.train(df.where("doc_id < 300"), labels)).collect()}
    assert all((got[n].score >= 0.5) == (n % 4 == 0) for n in range(300, 400))
    assert all((p.first, p.end) == (60, 64) for n in range(300, 400, 4) for p in got[n].passages)
    assert all(got[400 + n].score < 0.5 for n in range(len(ODD)))
    assert toxicity.find_passages(df, toxicity.train(df.limit(0), labels)).where("toxicity.score >= 0.5").count() == 0


def test_secrets_equal_plain_patterns(spark):
    rng = random.Random(9)
    parts = ["password=", "Token : ", "api_key\"='", "secret:", "abc", "AKIA", "A1B2C3D4E5F6G7H8", "deadbeef01", "deadbeef0123456789abcdef",
             " ", "\n", "é\U0001f600", "=", "x.y-z"]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 12))) for _ in range(500)]
    key = "q7Zp2LmX9vTr4KsW8nBd"
    found = {r.doc_id: r for r in secrets.find_secrets(table(spark, texts + [f"see {key} now"])).collect()}
    for n, text in enumerate(texts):
        want = []
        for rank, (kind, pattern, group, least) in enumerate(secrets.SHAPES):
            want += [(m.start(), rank, m.end(), kind, m[0]) for m in re.finditer(
                pattern if rank else pattern.replace("(?i:", "(?ai:"), text or "") if len(m[group]) >= least]
        assert [tuple(s) for s in found[n].secrets if s.kind != "entropy"] == sorted(want), text
    assert [(s.kind, s.start, s.end) for s in found[len(texts)].secrets] == [("entropy", 4, 24)]


def test_random_keys_of_every_alphabet(spark):
    rng = random.Random(14)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    for alphabet in (lower + digits, upper + digits, lower + upper + digits):
        keys = ["".join(rng.choice(alphabet) for _ in range(20)) for _ in range(400)]
        keys = [k for k in keys if set(k) & set(digits)]
        rows = secrets.find_secrets(table(spark, [f"see {k} now" for k in keys])).collect()
        assert sum([(s.start, s.end) for s in r.secrets] == [(4, 24)] for r in rows) > 0.94 * len(keys)
    plain = ["blog/top-10-tips-for-travel-in-2024", "docs/v2/getting-started/install-guide", "news/2024/05/some-long-title-of-a-page"]
    assert all(not r.secrets for r in secrets.find_secrets(table(spark, plain)).collect())


def test_keys_beside_allowed_and_known_parts(spark):
    key = "q7Zp2LmX9vTr4KsW8nBd"  # made up, as are the others
    before = ["v1/123e4567-e89b-12d3-a456-426614174000/", "files/2024/05/", "example/", "0123456789abcdef01234567/"]
    texts = [f"\U0001f600 {b}{key} end" for b in before]
    rows = secrets.find_secrets(table(spark, texts)).withColumn("clean", secrets.redacted(F.col("text"), F.col("secrets"))).collect()
    for r in rows:
        assert key not in r.clean and r.clean.endswith("[secret] end"), r.clean
        assert all(r.text[s.start:s.end] == s.value for s in r.secrets)


def test_window_entropy_equals_its_definition(spark):
    rng = random.Random(10)
    sizes = [*(rng.randrange(20, 50) for _ in range(100)), 1018, 1019, 1020, 1021, 2019, 2020, 60_000]
    values = ["a" * (n - 30 if n > 100 else 0) + "".join(rng.choice("abcdE12345") for _ in range(min(n, 30 if n > 100 else n))) for n in sizes]

    def entropy(v):
        return max(-sum(c / 20 * math.log2(c / 20) for c in Counter(v[k:k + 20]).values()) for k in range(len(v) - 19))

    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(secrets.window_entropy(F.col("v"))).collect()] == pytest.approx([*map(entropy, values)])


def test_url_rules_equal_trying_all(spark):
    hosts = ["example.com", "www.example.com", "a.net", "net", "spam.org", "notexample.com", "EXAMPLE.com", "com"]
    urls = [f"http{s}://{h}{p}" for s in ("", "s") for h in hosts for p in ("", "/", "/en/", "/en/x?y", "/es/", "/fr", "?q=/en/", "#a")]
    urls += [None, "", "example.com/en/", "://", "x://", LONG]
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_rules.judge_urls(df, [url_rules.place_rule(*r) for r in rules]).collect()
    for r in got:
        host, path = r.judged.host, r.judged.path
        fit = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.judged.rule, r.judged.verdict) == (max(fit)[1:] if fit else (None, "allow")), r.url
    assert len(got) == len(urls)


def test_fingerprints_tell_equal_and_edited_texts(spark):
    rng = random.Random(11)
    sections = ["\n".join(prose(rng, made_words(rng, "abcdefgh"), 30) for _ in range(3)) for _ in range(4)]
    text = "\n\n".join(sections)
    edited = text.replace(sections[2], sections[2].replace("\n", " changed\n", 1))
    texts = ODD[:-1] + [text, edited, text]
    rows = table(spark, texts).withColumn("mark", merkle.fingerprint(F.col("text"))).collect()
    marks = {r.doc_id: r.mark for r in rows}
    for a in marks:
        for b in marks:
            assert (marks[a] == marks[b]) == ((texts[a] or "") == (texts[b] or ""))
    n = len(ODD) - 1
    pair = spark.createDataFrame([(marks[n], marks[n + 1]), (marks[n], marks[n + 2]), (marks[n], marks[3])], "a string, b string")
    got = pair.select(merkle.likeness(F.col("a"), F.col("b")), merkle.edited_paragraphs(F.col("a"), F.col("b"))).collect()
    assert 0.9 < got[0][0] < 1 and got[0][1] == [6] and got[1][0] == 1 and got[1][1] == [] and got[2][0] == 0
