"""Quality scores from an ensemble of simple rules.

Shallow trees over text statistics are grown on labelled documents.  Every
path through a tree is a rule, such as "many capitals and few line ends".  A
logistic model with a lasso penalty keeps the rules that matter, and the
result is one Spark column expression, so scoring needs no Python.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.shared import WHITE_SPACE, fixed

TREES, DEPTH, PENALTY = 12, 3, 1e-3
THRESHOLD = 0.3


def text_statistics(text: Column) -> dict[str, Column]:
    """Measures of a text's form; shares are of its characters, words or lines.  All are 0 for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.char_length(text), F.lit(1))
    share = lambda pattern: 1 - F.char_length(F.regexp_replace(text, pattern, "")) / length
    words, lines = F.split(text, WHITE_SPACE), F.split(text, "\n")
    measured = {
        "length": F.log1p(F.char_length(text)),
        "capitals": share(r"\p{Lu}+"),
        "symbols": share(r"[^\p{L}\p{N}\s.,]+"),
        "digits": share(r"[0-9]+"),
        "word_length": length / F.size(words),
        "repeated_words": 1 - F.size(F.array_distinct(words)) / F.size(words),
        "repeated_lines": 1 - F.size(F.array_distinct(lines)) / F.size(lines),
    }
    return {name: F.when(text == "", 0.0).otherwise(value.cast("double")) for name, value in measured.items()}


def tree_rules(forest_text: str, names: list[str]) -> list[str]:
    """Conditions of all paths in a printed forest, as distinct SQL predicates."""
    rules: dict[str, None] = {}
    path: list[str] = []
    for line in forest_text.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if line.strip().startswith("Tree"):
            path, outer = [], None
        elif found:
            outer = len(found[1]) if outer is None else outer
            path = [*path[: len(found[1]) - outer], f"{names[int(found[2])]} {found[3]} {float(found[4])!r}D"]
            rules[" AND ".join(path)] = None
    return list(rules)


def measured_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the statistics of each text, one small row for each document."""
    return fixed(docs.select(F.col(id_col).alias("doc_id"), *[value.alias(name) for name, value in text_statistics(F.col(text_col)).items()]))


class QualityModel:
    """Weighted rules over the columns of ``measured_documents``."""

    def __init__(self, rules: dict[str, float], intercept: float):
        self.rules, self.intercept = rules, intercept

    def score(self) -> Column:
        """Probability of good quality from 0 to 1."""
        logit = reduce(lambda total, rule: total + F.when(F.expr(rule), self.rules[rule]).otherwise(0.0), self.rules, F.lit(self.intercept))
        return 1 / (1 + F.exp(-logit))


def train(measured: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all documents that ``labels`` (``doc_id, quality``) marks with 0 or 1.

    With one kind of label only, or none, the score is constant.
    """
    marks = labels.filter("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    names = [name for name in measured.columns if name != "doc_id"]
    sample = fixed(measured.join(marks, "doc_id").select("label", *names))
    kinds = [row["label"] for row in sample.select("label").distinct().collect()]
    if len(kinds) < 2:
        return QualityModel({}, 0.0 if not kinds else 10.0 if kinds[0] else -10.0)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="0.6", seed=1).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    )
    rules = tree_rules(forest.toDebugString, names)
    holds = sample.select("label", *[F.expr(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    vectors = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(holds)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False).fit(fixed(vectors.select("label", "features")))
    return QualityModel({rule: float(w) for rule, w in zip(rules, lasso.coefficients) if w}, lasso.intercept)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole ``documents`` table from a model that never saw a fifth of the labels."""
    measured = measured_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    score = train(measured, labels.filter(~held_out)).score()
    return measured.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
