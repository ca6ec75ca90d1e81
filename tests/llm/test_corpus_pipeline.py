"""The corpus pipeline, stage by stage, on documents with odd rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from versionist.session import run_folder


def test_a_second_run_goes_on_where_the_first_stopped(spark, monkeypatch):
    ran, fails = [], [True]

    def stage(name):
        def apply(spark, docs, tables_dir):
            ran.append(name)
            if name == "b" and fails.pop():
                raise RuntimeError("made-up failure for the test")
            return docs.withColumn(name, docs.doc_id)

        return name, apply

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b"), stage("c")])
    tables, folder = run_folder(spark, "resume_tables"), run_folder(spark, "resume")
    spark.range(3).withColumnRenamed("id", "doc_id").write.parquet(f"{tables}/documents.parquet")
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, tables, folder)
    fails.append(False)
    assert corpus_pipeline.run(spark, tables, folder).columns == ["doc_id", "a", "b", "c"]
    assert ran == ["a", "b", "b", "c"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_stage_keeps_the_columns_and_only_removes(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.dtypes == docs.dtypes
        assert 0.8 * docs.count() <= kept.count() <= docs.count()
        docs = kept
    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").distinct().collect()}
