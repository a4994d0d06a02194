"""Tell the language of texts from their character n-grams.

A multinomial logistic regression on TF-IDF weights of hashed n-grams, trained
by follow-the-regularised-leader. Its L1 penalty leaves most weights at zero,
and a temperature fitted on documents set aside makes the scores honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.batches import pieces

FEATURES = 1 << 15
#: At most about this many documents of each language train the weights; the
#: document frequencies behind the IDF count every training document.
SAMPLE_PER_LANGUAGE = 1000
ROUNDS = 4
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.02, 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Weights by feature and language; ``languages`` is empty when there was nothing to learn from."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed run of one to three characters occurs; ASCII other than letters counts as blank."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    chars = np.where((chars < 128) & ((chars < 97) | (chars > 122)), np.uint32(32), chars)
    one = chars * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[1:] >> np.uint32(7))) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ (one[2:] >> np.uint32(3))) * np.uint32(0xC2B2AE35)
    return np.bincount(np.concatenate([one, two, three]) >> np.uint32(17), minlength=FEATURES)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, docs = np.zeros(FEATURES, np.int64), 0
    for batch in pieces(batches):
        for text in batch.column("text").to_pylist():
            held += ngram_counts(text) > 0
            docs += 1
    names = np.r_[np.arange(FEATURES), -1]
    yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(np.r_[held, docs])], ["feature", "docs"])


def features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's features and their TF-IDF weights, scaled to length 1."""
    counts = ngram_counts(text)
    at = np.flatnonzero(counts)
    weights = np.log1p(counts[at]) * idf[at]
    return at, weights / max(np.sqrt(weights @ weights), 1e-9)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(rows: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int) -> np.ndarray:
    """Follow-the-regularised-leader over the rows in a fixed shuffled order."""
    z, n = np.zeros((FEATURES, n_classes)), np.zeros((FEATURES, n_classes))

    def weights(z, n):
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    order = np.random.default_rng(0)
    for _ in range(ROUNDS):
        for k in order.permutation(len(rows)):
            at, x = rows[k]
            w = weights(z[at], n[at])
            error = softmax(x @ w)
            error[classes[k]] -= 1
            step = np.outer(x, error)
            grown = n[at] + step ** 2
            z[at] += step - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    return weights(z, n)


def best_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The temperature that makes the true languages of the rows likeliest."""
    def loss(t):
        return -np.log(np.maximum(softmax(logits / t)[np.arange(len(classes)), classes], 1e-12)).mean()

    return min((0.05 * 1.15 ** k for k in range(35)), key=loss) if len(classes) else 1.0


def train(docs: DataFrame) -> LanguageModel:
    """A model from documents (doc_id, text, lang); rows with a null text or lang, or no letter, teach nothing."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    # Results come as Arrow tables, a few flat arrays; as Python numbers they would take many times their size.
    counted = (usable.select("text").mapInArrow(_document_frequencies, "feature long, docs long")
               .groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow())
    frequency = np.zeros(FEATURES + 1, np.int64)
    frequency[counted["feature"].to_numpy()] = counted["docs"].to_numpy()  # -1, all documents, is the last
    n = int(frequency[-1])
    per_language = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not per_language:
        return LanguageModel([], np.zeros(FEATURES), np.zeros((FEATURES, 0)), 1.0)
    idf = np.log((1 + n) / (1 + frequency[:-1])) + 0.1
    languages = sorted(per_language)
    share = F.element_at(F.create_map(*(F.lit(x) for k in languages
                                        for x in (k, min(1.0, SAMPLE_PER_LANGUAGE / per_language[k])))), F.col("lang"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_003)) < share * 1_000_003

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = [features(t, idf) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("lang").cast(pa.string()),
                 pa.array([a.astype(np.int32) for a, _ in rows], pa.list_(pa.int32())),
                 pa.array([v.astype(np.float32) for _, v in rows], pa.list_(pa.float32()))],
                ["doc_id", "lang", "at", "value"])

    sample = (usable.where(drawn).mapInArrow(sparse, "doc_id long, lang string, at array<int>, value array<float>")
              .toArrow().combine_chunks())
    order = np.argsort(sample["doc_id"].to_pandas().to_numpy(), kind="stable")  # nulls last
    at, value = (sample[c].combine_chunks() for c in ("at", "value"))
    offsets, at, value = at.offsets.to_numpy(), at.values.to_numpy(), value.values.to_numpy()
    rows = [(at[offsets[k]:offsets[k + 1]], value[offsets[k]:offsets[k + 1]]) for k in order]
    names = sample["lang"].to_pylist()
    classes = np.array([languages.index(names[k]) for k in order], int)
    aside = np.arange(len(rows)) % 5 == 4
    weights = fit([r for r, a in zip(rows, aside) if not a], classes[~aside], len(languages))
    logits = np.array([v @ weights[a] for (a, v), out in zip(rows, aside) if out]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights.astype(np.float32), best_temperature(logits, classes[aside]))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All rows of ``docs`` with a struct column ``language``: lang and score (0 to 1).

    A null text, one without a letter, and any text when the model has learned
    no language, is ``und`` with score 0. A column already named ``language``
    is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES rows, one column a language

    def guess(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for batch in texts:
            out = []
            for text in batch:
                if not m.languages or not text or not any(map(str.isalpha, text)):
                    out.append(("und", 0.0))
                    continue
                at, x = features(text, m.idf)
                chances = softmax(x @ m.weights[at] / m.temperature)
                best = int(chances.argmax())
                out.append((m.languages[best], float(chances[best])))
            yield pd.DataFrame(out, columns=["lang", "score"])

    return docs.withColumn("language", F.pandas_udf(guess, "lang string, score double")("text"))
