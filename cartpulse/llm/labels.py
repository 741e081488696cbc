"""The labelled rows that text classifiers learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpulse.llm.common import held_out


def training_labels(labels: DataFrame, column: str, most_rows: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``most_rows`` pairs ``label_id, label``, chosen by a hash of the id.

    Held-out ids, null ids and null labels are left out; an id that is labelled several times counts
    as 1 if any of its labels is 1.
    """
    rows = (labels.select(F.col(id_col).alias("label_id"), F.col(column).cast("double").alias("label"))
                  .filter(F.col("label_id").isNotNull() & F.col("label").isin(0.0, 1.0) & ~held_out("label_id")))
    return rows.groupBy("label_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("label_id")).limit(most_rows)
