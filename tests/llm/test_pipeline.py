"""The corpus pipeline, stage by stage, on documents with nulls, repeated rows and odd extra columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardrisk.llm.storage import stored

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def odd_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").where("doc_id < 400")
    hollow = spark.createDataFrame([(None, None, None, None, None), (9001, "", None, None, 0), (9002, None, "en", "web", None)], docs.schema)
    return docs.unionByName(docs.where("doc_id < 20")).unionByName(hollow)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_keeps_columns_of_any_name(spark, odd, odd_documents, name, stage):
    clashing = ["extra_id", "later", "n", "rep", "tokens", "block", "weight", "mix_source", "quality_score", "slot_group", "first_slot", "group_row"]
    docs = odd_documents.select("*", *(F.col("doc_id").cast("string").alias(c) for c in clashing))
    kept = stored(stage(spark, docs, odd), "stage-test")
    new = ["shard", "slot"] if name == corpus_pipeline.STAGES[-1][0] else []
    assert kept.columns == [*DOCUMENT_COLUMNS, *clashing, *new]
    assert kept.count() > 0 and kept.where(" or ".join(f"{c} is distinct from cast(doc_id as string)" for c in clashing)).isEmpty()
    assert kept.select(*DOCUMENT_COLUMNS).exceptAll(odd_documents.unionByName(odd_documents)).isEmpty()  # unchanged, and at most twice
    assert stage(spark, docs.where("false"), odd).isEmpty()


def test_pipeline_leaves_no_copies_of_a_text_but_repetitions(spark, odd):
    rows = corpus_pipeline.run(spark, odd)
    assert rows.columns == [*DOCUMENT_COLUMNS, "shard", "slot"]
    texts = rows.where("trim(text) != ''").groupBy("text").agg(F.countDistinct("doc_id").alias("ids"), F.count("*").alias("n"))
    assert texts.where("ids > 1 or n > 2").isEmpty() and not texts.isEmpty()
    sizes = rows.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last"))
    assert sizes.where("n != slots or last != n - 1").isEmpty()
