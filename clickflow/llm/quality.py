"""Document quality as a sparse ensemble of readable rules.

Trees grown on text statistics give candidate rules: each path from the root is a
conjunction of comparisons.  A logistic regression with an L1 penalty weighs the rules and
drops most of them.  What is left becomes one Spark column expression over the statistics,
so scoring is plain column arithmetic in the scan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import read_corpus, saved

TRAINING_ROWS = 20_000   # labelled rows the rules are learnt from, at most
TREES = 24
TREE_DEPTH = 3
PENALTY = 0.002
FOLDS, HELD_OUT_FOLD = 3, 1

Condition = tuple[str, str, float]


@dataclass(frozen=True)
class Rules:
    """Weighted conjunctions of (statistic, "<=" or ">", threshold)."""
    intercept: float
    weights: dict[tuple[Condition, ...], float]

    def score(self) -> Column:
        """Probability of good quality from the statistics' columns."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(_holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _occurrences(text: Column, char: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char), F.lit("")))


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; all are 0 for an empty one."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.octet_length(text), F.lit(1))
    words = _occurrences(text, " ") + _occurrences(text, "\n") + 1
    shares = {
        "symbols": sum((_occurrences(text, c) for c in "$&%#"), _occurrences(text, "*")) / size,
        "bars": _occurrences(text, "|") / size,
        "exclamations": _occurrences(text, "!") / size,
        "full_stops": _occurrences(text, ".") / size,
        "line_ends": _occurrences(text, "\n") / size,
        "capital_runs": F.regexp_count(text, F.lit("[A-Z]{2,}")) / words,
        "digit_runs": F.regexp_count(text, F.lit("[0-9]+")) / words,
        "repeated_words": F.regexp_count(text, F.lit(r"(?<!\S)(\S++)\s\1(?!\S)")) / words,
        "word_length": size / words,
        "words": words,
    }
    return {name: F.when(text == "", F.lit(0.0)).otherwise(c.cast("double")) for name, c in shares.items()}


def _holds(rule: tuple[Condition, ...]) -> Column:
    tests = [F.col(name) <= at if sign == "<=" else F.col(name) > at for name, sign, at in rule]
    out = tests[0]
    for test in tests[1:]:
        out = out & test
    return out


def tree_rules(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """Every path from the root of a printed Spark tree down to some node."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1]) - 2
            path[depth:] = [(names[int(found[2])], found[3], float(found[4]))]
            rules.add(tuple(sorted(path)))
    return rules


def fit_rules(sample: DataFrame, names: list[str]) -> Rules:
    """Learn rules from rows of statistics and a 0/1 ``label``.

    With one class only, or no rows, the ensemble is a constant: 0.99, 0.01 or 0.5.
    """
    seen = {r[0] for r in sample.select("label").distinct().collect()}
    if len(seen) < 2:
        return Rules({(1.0,): 4.6, (0.0,): -4.6}.get(tuple(seen), 0.0), {})
    vectors = VectorAssembler(inputCols=names, outputCol="vector").transform(sample)
    forest = RandomForestClassifier(
        featuresCol="vector", labelCol="label", numTrees=TREES, maxDepth=TREE_DEPTH, seed=1,
        featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted(set().union(*(tree_rules(t.toDebugString, names) for t in forest.trees)))
    held = sample.select("label", *(_holds(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)))
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="rules").transform(held).select("label", "rules")
    model = LogisticRegression(featuresCol="rules", labelCol="label", elasticNetParam=1.0,
                               regParam=PENALTY, maxIter=60, standardization=False).fit(held.cache())
    held.unpersist()
    weights = {r: float(w) for r, w in zip(rules, model.coefficients) if w}
    return Rules(float(model.intercept), weights)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that nothing is learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Rules:
    """Rules from at most ``rows`` labelled documents outside the held-out fold.

    The rows are those with the smallest hashed ids, so the same ones every time.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    stats = statistics(F.col("text"))
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("label", *(c.alias(n) for n, c in stats.items())))
    return fit_rules(saved(sample, "quality-sample").coalesce(4), list(stats))


def quality_scores(docs: DataFrame, rules: Rules) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row; null texts count as empty."""
    stats = docs.select("doc_id", *(c.alias(n) for n, c in statistics(F.col("text")).items()))
    return (stats.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"),
                         rules.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def good_documents(docs: DataFrame, rules: Rules) -> DataFrame:
    """The rows of ``docs`` with a score of at least 0.5, unchanged."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")
    stats = docs.select(row, *(c.alias(n) for n, c in statistics(F.col("text")).items()))
    return stats.where(rules.score() >= 0.5).select("_row.*")


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_corpus(spark, data_dir, "documents")
    return quality_scores(docs, learn(docs, read_corpus(spark, data_dir, "labels")))
