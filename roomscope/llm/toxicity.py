"""Score toxicity with a factorization machine over hashed terms.

The terms of a text are its words and their first letters, so that inflected
forms meet.  A linear model adds up their weights; the factorization machine
also learns a small vector per term, whose products weigh each pair of terms,
such as an insult next to the mention of a group.

The model is fitted on a bounded sample of labelled rows and is small; scoring
runs over all documents without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Labelled rows that the model is fitted on, at most; chosen by a hash of the id.
MAX_TRAINING_ROWS = 16_000
# Terms that get weights: those whose presence separates the classes best.
MAX_TERMS = 1024
FACTORS = 4
TRAINING_STEPS = 400
WORD = re.compile(r"[^\W\d_]+")
# Words whose terms a task remembers before it starts afresh.
CACHED_WORDS = 500_000


def word_terms(word: str) -> list[int]:
    """The hashed terms of one lower-case word: itself and its beginnings."""
    forms = [word] + [f"{word[:n]}*" for n in (5, 7) if len(word) > n]
    return [crc32(form.encode("utf-8", "replace")) for form in forms]


def text_terms(text: str | None) -> tuple[Counter[int], int]:
    """How often each hashed term occurs in a text, and its number of words."""
    words = Counter(WORD.findall((text or "").lower()))
    terms: Counter[int] = Counter()
    for word, n in words.items():
        for term in word_terms(word):
            terms[term] += n
    return terms, words.total()


def weight(count: int, n_words: int) -> float:
    """A term's input value: it grows with its share of the text's words."""
    return min(3.0, float(np.log1p(100 * count / (n_words + 20))))


@dataclass
class ToxicityModel:
    """Bias, and per term a weight and a vector of factors."""

    terms: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, counts: dict[int, int], n_words: int) -> float:
        """Probability of toxicity, given counts by position in ``terms``."""
        out = self.bias
        if counts:
            x = np.array([weight(n, n_words) for n in counts.values()])
            at = list(counts)
            scaled = self.factors[at] * x[:, None]
            out += x @ self.weights[at] + 0.5 * float((scaled.sum(0) ** 2 - (scaled ** 2).sum(0)).sum())
        return float(1 / (1 + np.exp(-np.clip(out, -30, 30))))


def _train(x: np.ndarray, y: np.ndarray, terms: dict[int, int]) -> ToxicityModel:
    """Logistic loss, small batches, Adam steps; the same rows give the same model."""
    rng = np.random.default_rng(0)
    rate = (y.sum() + 1) / (len(y) + 2)
    params = [np.array([np.log(rate / (1 - rate))]), np.zeros(x.shape[1]), rng.normal(size=(x.shape[1], FACTORS)) * 0.05]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, TRAINING_STEPS + 1 if len(set(y)) == 2 else 1):
        rows = rng.choice(len(y), min(512, len(y)), replace=False)
        a, a2 = x[rows], x[rows] ** 2
        bias, w, v = params
        sums = a @ v
        out = bias + a @ w + 0.5 * ((sums ** 2).sum(1) - (a2 @ v ** 2).sum(1))
        error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - y[rows]) / len(rows)
        gradients = [np.array([error.sum()]), a.T @ error + 1e-4 * w,
                     a.T @ (error[:, None] * sums) - v * (a2.T @ error)[:, None] + 1e-4 * v]
        for i, g in enumerate(gradients):
            mean[i] = 0.9 * mean[i] + 0.1 * g
            square[i] = 0.99 * square[i] + 0.01 * g ** 2
            params[i] = params[i] - 0.02 * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(terms, float(params[0][0]), params[1], params[2])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit the model on at most ``max_rows`` rows of ``labels`` (``doc_id``,
    ``toxic`` 0 or 1) and the texts of their documents.

    Rows without an id or a label are left out, and a document that is
    labelled twice counts once, as toxic if either label says so.  Without
    rows of both classes every text scores the share of toxic rows.
    """
    sample = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic].update(text_terms(text)[0].keys())
            terms = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"term": terms, "clean": [seen[0][t] for t in terms], "toxic": [seen[1][t] for t in terms]})

    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = max(1, sizes.get(1, 0)), max(1, sizes.get(0, 0))
    apart = F.abs(F.col("toxic") / toxic - F.col("clean") / clean) / F.sqrt(F.col("toxic") + F.col("clean") + 2)
    best = (rows.mapInPandas(count, "term long, clean long, toxic long")
            .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where("clean + toxic >= 5").orderBy(apart.desc(), "term").limit(MAX_TERMS))
    terms = {r["term"]: i for i, r in enumerate(best.select("term").collect())}

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at, values = [], []
            for text in batch["text"]:
                counts, n_words = text_terms(text)
                own = sorted((terms[t], n) for t, n in counts.items() if t in terms)
                at.append([i for i, _ in own])
                values.append([weight(n, n_words) for _, n in own])
            yield pd.DataFrame({"toxic": batch["toxic"], "at": at, "x": values})

    train = rows.mapInPandas(describe, "toxic int, at array<int>, x array<float>").toPandas()
    train = train.iloc[sorted(range(len(train)), key=lambda i: (train["toxic"][i], list(train["at"][i]), list(train["x"][i])))]
    x = np.zeros((len(train), len(terms)), dtype=np.float32)
    for row, at, values in zip(x, train["at"], train["x"]):
        row[np.asarray(at, dtype=int)] = values
    return _train(x, train["toxic"].to_numpy(dtype=float), terms)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The model's score for each text, 0 to 1; null and empty texts get the
    score of a text without any known term."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, list[int]] = {}
        for texts in batches:
            out = []
            for value in texts:
                words = Counter(WORD.findall((value or "").lower()))
                counts: dict[int, int] = {}
                for word, n in words.items():
                    at = known.get(word)
                    if at is None:
                        if len(known) >= CACHED_WORDS:
                            known.clear()
                        at = known[word] = [model.terms[t] for t in word_terms(word) if t in model.terms]
                    for i in at:
                        counts[i] = counts.get(i, 0) + n
                out.append(model.score(counts, words.total()))
            yield pd.Series(out, dtype=float)

    return score(text)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every stored document.  A fifth of the documents, chosen by
    a checksum of the id, never lends its labels and is marked ``held_out``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~_held_out()))
    scored = docs.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
                         toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The rows of ``docs`` that score below one half, with all their columns.
    The model learns from the stored labels of the documents at hand."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~_held_out()))
    return docs.where(toxicity_score(model, F.col("text")) < 0.5)
