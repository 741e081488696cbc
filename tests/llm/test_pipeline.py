"""The stages of the corpus pipeline on rows with nulls, repeats and columns of their own."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture()
def folder(data_root):
    return os.path.join(data_root, "odd")


def test_stages_keep_the_columns_of_odd_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("position", F.lit("own")).withColumn("tree", F.lit(1)).repartition(2)
    kept = docs.persist()
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.written(stage(spark, kept, folder), "stage")
        if name == "token files":
            assert out.count() == kept.count()
        else:
            assert out.dtypes == docs.dtypes and 0 < out.select("doc_id").distinct().count() <= kept.select("doc_id").distinct().count()
            assert out.join(docs, "doc_id", "left_anti").isEmpty() and out.filter("position != 'own'").isEmpty()
        kept = out


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_pass_an_empty_table_on(spark, folder, name):
    nothing = corpus_pipeline.written(spark.read.parquet(f"{folder}/documents.parquet").filter("false"), "nothing")
    assert dict(corpus_pipeline.STAGES)[name](spark, nothing, folder).count() == 0
