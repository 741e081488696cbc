"""Pieces that the text operators share: tokens, fingerprints, written intermediate tables."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.session import shared_root


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
             .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the ids whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def work_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, inside the folder that all executors share."""
    return f"{shared_root(spark)}/cartpulse/llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder: computed once, and safe when executors are lost."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_digest(id_col: str, text_col: str) -> Column:
    """128 bits that stand for a document's id and text; rows that are equal in both share them."""
    row_id = F.coalesce(F.col(id_col).cast("string"), F.lit("\u0000"))
    return F.unhex(F.md5(F.concat(row_id, F.lit("\u0001"), text_or_empty(text_col)).cast("binary")))
