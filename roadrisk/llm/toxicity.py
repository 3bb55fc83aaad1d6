"""Toxicity scores from positive and unlabelled examples.

Only some toxic documents are known, and nothing is known of the rest.  A
linear model over words and word beginnings minimises the non-negative
positive-unlabelled risk: the unlabelled documents count as clean, less the
share of toxic ones that the class prior expects among them, and that
difference is not allowed below zero.

Spark counts words and scores texts.  The numpy fit sees at most
``SAMPLE`` documents of either kind, each as the numbers of its features.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.shared import WHITE_SPACE, fixed

#: Most documents of either kind in a fit, and most features of a model.
SAMPLE, FEATURES = 20_000, 4096
THRESHOLD = 0.3
#: A feature counts if chance gives so many toxic documents with it less often than once in e to this power.
SURPRISE = 10
#: Word beginnings of these lengths are features too, for inflected and compound words.
BEGINNINGS = (4, 5, 6, 7, 8)
WORDS = re.compile(r"\w+")
#: A word takes about 250 bytes; every Python worker has a cache of its own.
CACHED_WORDS = 100_000


def features_of(word: str) -> list[str]:
    """The word itself and its beginnings, which end in a hyphen."""
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) >= n)]


class FeatureNumbers(dict):
    """Known feature numbers by word, worked out once for each word."""

    def __init__(self, numbers: dict[str, int]):
        super().__init__()
        self.numbers = numbers

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = tuple(self.numbers[x] for x in features_of(word) if x in self.numbers)
        return found

    def in_text(self, text: str | None) -> list[int]:
        words = set(WORDS.findall((text or "").lower()))
        return sorted(set().union(*filter(None, map(self.__getitem__, words))))


def _feature_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = {True: Counter(), False: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(WORDS.findall((text or "").lower()))
            counts[toxic].update({x for word in words for x in features_of(word)})
        names = list(counts[True] | counts[False])
        yield pd.DataFrame({"feature": names, "in_toxic": [counts[True][x] for x in names], "in_rest": [counts[False][x] for x in names]})


def telling_features(sample: DataFrame) -> list[str]:
    """Features that occur in more of the toxic documents than chance explains, the most telling first."""
    counts = (
        sample.mapInPandas(_feature_counts, "feature string, in_toxic long, in_rest long")
        .groupBy("feature").agg(F.sum("in_toxic").alias("p"), F.sum("in_rest").alias("u"))
        .filter("p >= 3")
    )
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    expected = (F.col("u") + 1) * sizes.get(True, 0) / (sizes.get(False, 0) + 1)
    # logarithm of how unlikely the count is for a Poisson variable
    surprise = F.col("p") * F.log(F.col("p") / expected) - (F.col("p") - expected)
    ranked = counts.filter(F.col("p") > expected).withColumn("surprise", surprise).filter(F.col("surprise") > SURPRISE).orderBy(F.desc("surprise"), "feature")
    return [row["feature"] for row in ranked.limit(FEATURES).collect()]


def fit_positive_unlabelled(known: list[list[int]], unlabelled: list[list[int]], n_features: int, prior: float,
                            steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept with the least non-negative risk, by full-batch Adam on the logistic loss."""
    docs = [*known, *unlabelled]
    row = np.repeat(np.arange(len(docs)), [len(x) for x in docs])
    col = np.fromiter((f for x in docs for f in x), dtype=np.int64, count=len(row))
    is_known = np.arange(len(docs)) < len(known)
    w = np.zeros(n_features + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    per_known, per_rest = prior / max(len(known), 1), 1 / max(len(unlabelled), 1)
    for step in range(1, steps + 1):
        logit = np.bincount(row, weights=w[col], minlength=len(docs)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        as_clean = np.logaddexp(0, logit)
        clean_risk = per_rest * as_clean[~is_known].sum() - per_known * as_clean[is_known].sum()
        if clean_risk >= 0:
            slope = np.where(is_known, per_known * (p - 1) - per_known * p, per_rest * p)
        else:  # the estimate has gone below what a risk can be: step back
            slope = np.where(is_known, per_known * p, -per_rest * p)
        grad = np.append(np.bincount(col, weights=slope[row], minlength=n_features), slope.sum()) + decay * w
        mean, spread = 0.9 * mean + 0.1 * grad, 0.999 * spread + 0.001 * grad**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


class ToxicityModel:
    """A fitted model; ``score`` is a column expression over texts."""

    def __init__(self, features: list[str], weights: np.ndarray, intercept: float):
        self.numbers = {x: i for i, x in enumerate(features)}
        self.weights, self.intercept = weights, intercept

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1; null and empty texts get the score of a text without known words."""
        numbers, weights, intercept = FeatureNumbers(self.numbers), self.weights, self.intercept

        @F.pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            logits = np.array([intercept + weights[numbers.in_text(x)].sum() for x in texts])
            return pd.Series(1 / (1 + np.exp(-np.clip(logits, -500, 500))))

        return toxicity(text)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on the documents that ``labels`` (``doc_id, toxic``) marks as toxic, and on any others as unlabelled text.

    Documents sampled for the fit are chosen by a hash of their identifier, so
    the same input gives the same model.  The class prior is the toxic share
    of the labels.  Without a known toxic document every score is 0.
    """
    marks = labels.filter("toxic is not null").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    if not marks["toxic"]:
        return ToxicityModel([], np.zeros(0), -np.inf)
    known = labels.filter("toxic = 1").select(F.col("doc_id").alias("_id"), F.lit(True).alias("toxic")).distinct()
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    chance = F.pmod(F.xxhash64("_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    positive = texts.join(known.filter(chance < SAMPLE / marks["toxic"]), "_id").select("text", "toxic")
    rest = texts.filter(chance < SAMPLE / max(texts.count(), 1)).select("text", F.lit(False).alias("toxic"))
    # Copies of a document would make all of its words look telling.  Near
    # copies mostly share the run of three words whose hash is smallest.
    run = lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
    sample = positive.unionByName(rest).withColumn("words", F.split("text", WHITE_SPACE))
    sample = sample.withColumn("run", F.array_min(F.transform("words", run)))
    sample = fixed(sample.dropDuplicates(["toxic", "run"]).select("text", "toxic"))
    features = telling_features(sample)
    numbers = FeatureNumbers({x: i for i, x in enumerate(features)})

    @F.pandas_udf("array<int>")
    def numbered(text: pd.Series) -> pd.Series:
        return text.map(numbers.in_text)

    rows = sample.select("toxic", numbered("text").alias("found")).collect()
    found = {kind: [row["found"] for row in rows if row["toxic"] == kind] for kind in (True, False)}
    prior = min(max(marks["toxic"] / marks["n"], 1e-4), 0.5)
    return ToxicityModel(features, *fit_positive_unlabelled(found[True], found[False], len(features), prior))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those scored at or above ``THRESHOLD``; columns are unchanged."""
    return docs.filter(train(docs, labels, id_col, text_col).score(docs[text_col]) < THRESHOLD)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole ``documents`` table from a model that never saw a quarter of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = train(docs.filter(~held_out), labels.filter(~held_out))
    score = model.score(F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
