"""Text quality by a sparse ensemble of rules.

Every text is described by a few statistics. Shallow trees over the labelled ones propose
rules: each path from a root is a conjunction of conditions on statistics. A lasso-penalised
logistic regression keeps the few rules that matter, and these are compiled into one
column expression, so that scoring runs inside Spark's generated code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.llm.common import held_out, table, written
from cartpulse.llm.labels import training_labels


def statistics(text: Column) -> dict[str, Column]:
    """What the rules can look at; every value is a number, also for null and empty texts."""
    text = F.coalesce(text, F.lit(""))

    def left(pattern: str) -> Column:
        """Characters that remain without the pattern's matches."""
        return F.char_length(F.regexp_replace(text, pattern, ""))

    chars = F.greatest(F.char_length(text), F.lit(1))
    words = F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1))
    return {
        "words": F.log1p(F.regexp_count(text, F.lit(r"\S+"))),
        "word_length": left(r"\s+") / words,
        "symbols": left(r"[\p{L}\p{N}\s]+") / words,
        "capitals": left(r"[^\p{Lu}]+") / chars,
        "digits": left(r"[^\p{N}]+") / chars,
        "line_breaks": left(r"[^\n]+") / words,
        "sentence_ends": F.regexp_count(text, F.lit(r"[.!?](?!\S)")) / words,
        # Words that are followed by themselves.
        "stutter": F.regexp_count(text, F.lit(r"(?<!\S)(\S++)(?=\s\1(?!\S))")) / words,
    }


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions ``(statistic, is above, threshold)`` and its weight."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        return reduce(and_, [F.col(name) > at if above else F.col(name) <= at for name, above, at in self.conditions])


@dataclass(frozen=True)
class RuleEnsemble:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self) -> Column:
        """The probability of a good text, over the columns of ``statistics``."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.column(), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str, names: list[str]) -> set[tuple]:
    """The conditions on the way to every node of a forest, from its printed form."""
    found, path = set(), []
    for line in description.splitlines():
        test = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", line)
        if line.lstrip().startswith("Tree "):
            path = []
        elif test:
            while path and path[-1][0] >= len(test[1]):
                path.pop()
            path.append((len(test[1]), (names[int(test[2])], test[3] == ">", float(test[4]))))
            found.add(tuple(sorted({condition for _, condition in path})))
    return found


def fit_rules(rows: DataFrame, names: list[str], trees: int = 20, depth: int = 3, penalty: float = 0.001,
              seed: int = 7) -> RuleEnsemble:
    """Learn the ensemble from rows with the statistics and a ``label`` of 0 or 1.

    With one kind of label only, or none, there are no rules and the intercept says how common label 1
    is (half, without any row).
    """
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleEnsemble((), 5.0 if counts.get(1.0) else -5.0 if counts else 0.0)
    data = VectorAssembler(inputCols=names, outputCol="statistics").transform(rows).select("label", "statistics", *names)
    forest = RandomForestClassifier(featuresCol="statistics", numTrees=trees, maxDepth=depth, minInstancesPerNode=5,
                                    featureSubsetStrategy="all", subsamplingRate=0.7, seed=seed).fit(data)
    rules = [Rule(conditions) for conditions in sorted(tree_rules(forest.toDebugString, names))]
    if not rules:
        good = counts[1.0] / sum(counts.values())
        return RuleEnsemble((), float(good * 10 - 5))
    matched = data.select("label", F.array(*[rule.column().cast("double") for rule in rules]).alias("matched"))
    from pyspark.ml.functions import array_to_vector
    lasso = LogisticRegression(featuresCol="matches", elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
        matched.select("label", array_to_vector("matched").alias("matches")))
    weights = lasso.coefficients.toArray()
    return RuleEnsemble(tuple(Rule(r.conditions, float(w)) for r, w in zip(rules, weights) if w), float(lasso.intercept))


def score_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id, held_out, score`` and the statistics of every row of ``docs``.

    Rules are learned from at most ``most_rows`` labelled ids that aren't held out. Null texts count as
    empty; empty texts are scored by their statistics like all others. Repeated rows stay.
    """
    stats = statistics(F.col(text_col))
    measured = written(docs.select(F.col(id_col).alias("id"), *[c.cast("double").alias(n) for n, c in stats.items()]),
                       "statistics")
    known = F.broadcast(training_labels(labels, "quality", most_rows))
    model = fit_rules(written(measured.join(known, F.col("id") == F.col("label_id")), "labelled"), list(stats))
    return measured.select("id", held_out("id").alias("held_out"), model.score().alias("score"), *stats)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is a good text; 1 is predicted from a score of 0.7."""
    scored = score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return scored.select(F.col("id").alias("doc_id"), "held_out", "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
