"""Output shaping: every report leaves with exactly its declared columns and types. And the dealing out of rows by their number."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Rows that meet in one task where equal rows must be brought together.
ROWS_PER_TASK = 1_250_000


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of ``ddl`` in order, cast to the declared types."""
    schema = StructType.fromDDL(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stack(df: DataFrame, keep: list[str], pairs: list[tuple[str, str]],
          name_col: str, value_col: str) -> DataFrame:
    """Unpivot ``(label, column)`` pairs into long rows with a generator, no shuffle."""
    arr = F.array(*[F.struct(F.lit(label).alias("k"), F.col(c).alias("v")) for label, c in pairs])
    return (df.select(*keep, F.inline(arr))
              .withColumnRenamed("k", name_col)
              .withColumnRenamed("v", value_col))


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt out by ``keys`` into so many parts that a larger table means more tasks, not larger ones.

    A grouping by these keys then happens where the rows are, and no task gathers groups before they are dealt out.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))
    return df.repartition(parts, *keys)
