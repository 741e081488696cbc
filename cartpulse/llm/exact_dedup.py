"""Exact de-duplication: documents that are equal up to white space keep one row.

Texts are grouped by the 128-bit digest of their normalised form *and* the text
itself, so the grouping compares bytes and a digest collision can't merge two
texts. The grouping is a partial aggregate: a text copied a million times leaves
each task as one row. Rows find their group again by the two digests they carry,
which is a small join, whatever the length of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.llm.common import table


def normalised(text: Column) -> Column:
    """Every run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. The smallest id of a
    group stays (null ids sort last and never win against a value). Where several
    rows share that smallest id, every one of them is marked kept: ids are taken to
    name documents. An empty table gives an empty result.
    """
    rows = (docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("body"))
                .select("doc_id", "body", F.unhex(F.md5(F.col("body").cast("binary"))).alias("digest"),
                        F.unhex(F.sha2(F.col("body").cast("binary"), 256)).alias("sha")))
    groups = (rows.groupBy("digest", "sha", "body")
                  .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                  .select(F.col("digest").alias("g_digest"), F.col("sha").alias("g_sha"), "keep_id", "group_size"))
    same = (F.col("digest") == F.col("g_digest")) & (F.col("sha") == F.col("g_sha"))
    return (rows.drop("body").join(groups, same)
                .select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("sha")).alias("text_sha256")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_groups(table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = r"""
WITH d AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents
), g AS (
    SELECT body, min(doc_id) AS keep_id, count(*) AS group_size FROM d GROUP BY body
)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(body) AS text_sha256
FROM d JOIN g USING (body)
"""
