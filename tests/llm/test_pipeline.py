"""The corpus pipeline from documents to sequences."""

import os

from corpus_rows import odd_documents

import corpus_pipeline
from quarry.llm import simhash


def test_stages_narrow_the_corpus(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, root).collect(), docs.schema)
        assert docs.columns == columns and 0.6 * before < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == before


def test_one_row_of_each_group_stays(spark):
    docs = odd_documents(spark).where("doc_id is not null or text is not null")
    kept = simhash.keep_one_per_group(docs)
    groups = simhash.near_duplicate_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.select("doc_id").collect() if r[0] is not None) == sorted(
        r[0] for r in groups.select("component_id").distinct().collect() if r[0] is not None
    )
