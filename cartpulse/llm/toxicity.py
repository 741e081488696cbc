"""Toxicity by a factorization machine over hashed terms.

A term alone may be harmless and toxic beside another one. The machine gives each hashed
term a weight and a short vector; the product of two vectors is the weight of the pair, so
combinations count that a sum of single weights misses.

Only terms whose share differs clearly between labelled toxic and other texts enter the
machine, so a long text can't collect a score from the noise of thousands of rare words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.llm.common import held_out, table, written
from cartpulse.llm.hashing import cuts, term_hashes
from cartpulse.llm.labels import training_labels

#: Terms are numbered by this many bits of their hash.
TERM_BITS = 22
#: Besides whole words, their first bytes in these numbers are terms, so that inflected and compound forms share some.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Bytes of text that a task hashes at a time; what it holds is up to a hundred times that.
CHUNK = 1 << 18


def document_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All hashed terms of the texts, and the number of the text that each is from."""
    hashes, owner = term_hashes(texts, BEGINNINGS)
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64), owner


def pieces(texts: pa.Array) -> list[pa.Array]:
    """The array in slices of about ``CHUNK`` bytes."""
    return [texts.slice(a, b - a) for a, b in cuts(texts, CHUNK)]


def distinct_terms(texts: pa.Array) -> pa.Array:
    """The distinct hashed terms of each text."""
    found = []
    for part in pieces(texts):
        terms, owner = document_terms(part)
        keys = np.unique((owner << TERM_BITS) | terms)
        ends = np.searchsorted(keys >> TERM_BITS, np.arange(len(part) + 1))
        found.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys & ((1 << TERM_BITS) - 1), pa.int32())))
    return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))


@dataclass(frozen=True)
class TermMachine:
    """Hashed terms in ascending order with their weights and vectors."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        scores, place = [], np.full(1 << TERM_BITS, -1, np.int16)
        place[self.terms] = np.arange(len(self.terms))
        for part in pieces(texts):
            terms, owner = document_terms(part)
            at = place[terms]
            known = at >= 0
            pairs = np.unique(owner[known] * len(self.terms) + at[known])  # a term counts once in a text
            doc, term = np.divmod(pairs, max(1, len(self.terms)))
            total = self.intercept + np.bincount(doc, self.weights[term], len(part))
            for factor in self.vectors.T:
                total += (np.bincount(doc, factor[term], len(part)) ** 2 - np.bincount(doc, factor[term] ** 2, len(part))) / 2
            scores.append(1 / (1 + np.exp(-np.clip(total, -50, 50))))
        return np.concatenate(scores) if scores else np.zeros(0)

    def score(self, text: Column) -> Column:
        """The probability that a text is toxic; that of the intercept for null and empty texts."""
        def scores(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return F.arrow_udf(scores, "double")(text)


def telling_terms(rows: DataFrame, least_texts: int, least_deviation: float, most_terms: int) -> list[int]:
    """Terms whose share among toxic texts differs from that among others by several standard deviations."""
    totals = rows.agg(F.sum("label").alias("toxic"), F.count("*").alias("texts")).first()
    toxic, texts = totals["toxic"] or 0.0, totals["texts"]
    if not 0 < toxic < texts:
        return []
    share = toxic / texts
    counts = rows.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), F.sum("label").alias("k")).filter(F.col("n") >= least_texts)
    deviation = F.abs(F.col("k") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    best = (counts.withColumn("deviation", deviation).filter(F.col("deviation") >= least_deviation)
                  .orderBy(F.desc("deviation"), "term").limit(most_terms))
    return sorted(r["term"] for r in best.collect())


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000, most_terms: int = 512, least_texts: int = 5,
                 least_deviation: float = 6.0, factors: int = 4, seed: int = 7, id_col: str = "doc_id",
                 text_col: str = "text") -> TermMachine:
    """Learn from at most ``most_rows`` labelled ids that aren't held out, with at most ``most_terms`` terms.

    With one kind of label only, or none, every text gets the same score.
    """
    known = F.broadcast(training_labels(labels, "toxic", most_rows))
    rows = written(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                       .join(known, F.col("id") == F.col("label_id"))
                       .select("label", F.arrow_udf(distinct_terms, "array<int>")("text").alias("terms")), "terms")
    terms = telling_terms(rows, least_texts, least_deviation, most_terms)
    if not terms:
        share = rows.agg(F.avg("label")).first()[0]
        odds = np.log((share + 0.001) / (1.001 - share)) if share is not None else -5.0
        return TermMachine(np.zeros(0, np.int64), np.zeros(0), np.zeros((0, factors)), float(odds))
    def present(found: pa.Array) -> pa.Array:
        owner, values = pc.list_parent_indices(found).to_numpy(), pc.list_flatten(found).to_numpy()
        known = np.isin(values, terms)
        cells = np.zeros((len(found), len(terms)))
        cells[owner[known], np.searchsorted(terms, values[known])] = 1
        return pa.FixedSizeListArray.from_arrays(pa.array(cells.ravel()), len(terms)).cast(pa.list_(pa.float64()))

    features = written(rows.coalesce(4).select("label", F.arrow_udf(present, "array<double>")("terms").alias("present")), "present")
    data = features.select("label", array_to_vector("present").alias("features")).persist(StorageLevel.MEMORY_AND_DISK)
    model = FMClassifier(factorSize=factors, regParam=1e-3, maxIter=100, stepSize=0.1, tol=1e-5, seed=seed).fit(data)
    data.unpersist()
    return TermMachine(np.array(terms, np.int64), model.linear.toArray(), model.factors.toArray(), float(model.intercept))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; 1 is predicted from a score of 0.3."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, table(spark, data_dir, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
                .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
