"""The corpus pipeline on the small tables."""

from __future__ import annotations

import duckdb

import corpus_pipeline


def test_each_stage_keeps_columns_and_drops_only_what_it_should(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        path = f"{tmp_path}/{name}"
        out = stage(spark, docs, odd)
        if name != "packing":
            assert out.columns == docs.columns
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    everything = {x for (x,) in duckdb.sql(f"SELECT doc_id FROM '{odd}/documents.parquet'").fetchall()}
    assert everything > kept[0] > kept[1] > kept[2] == kept[3]
    texts = duckdb.sql(f"SELECT count(DISTINCT coalesce(text, '')) FROM '{odd}/documents.parquet'").fetchall()[0][0]
    assert 0.8 * texts < len(kept[1]) <= texts


def test_empty_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, odd)
        assert out.count() == 0
