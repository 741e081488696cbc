"""From a crawl of documents to token files: filter, de-duplicate, decontaminate, mix, encode.

Each stage takes what the one before it kept, reread from the shared folder, and returns
the columns of ``documents``, whatever they are; the last returns where each document lies in the token files.
An empty table passes through all stages and gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.llm.common import table, written
from cartpulse.llm.curriculum import training_order
from cartpulse.llm.decontamination import decontaminated
from cartpulse.llm.near_duplicates import without_near_duplicates
from cartpulse.llm.token_files import read_token_files, tokenizer_file, write_token_files
from cartpulse.llm.toxicity import fit_toxicity

#: Documents at or above this probability are rejected as toxic.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the labels' toxicity model doesn't reject.

    Null and empty texts hold none of its terms and get its base score. Repeated rows stay or go together.
    """
    model = fit_toxicity(docs, table(spark, data_dir, "labels"))
    return docs.filter(model.score(F.col("text")) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares most of its word shingles, that with the smallest id.

    Null texts and texts without words are like no other and stay. Of rows equal in id and text one stays.
    """
    return without_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any word window of a benchmark item. Null and empty texts hold none and stay."""
    return decontaminated(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, sources by weight: some are repeated, others left out.

    Documents without words are left out, null sources count as one source, and equal rows are used equally often.
    """
    return training_order(docs, position_col="__position").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files in the order in which the mix is stored. Null and empty texts have only the end id; every row is encoded."""
    stored = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return read_token_files(write_token_files(docs, tokenizer_file(), order_by=stored),
                            docs.schema["doc_id"].dataType.simpleString())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mix", mix_sources),
    ("token files", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
