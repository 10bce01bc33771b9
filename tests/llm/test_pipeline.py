"""The corpus pipeline from documents to packed pieces, over repeated and over missing documents."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def stored(spark, folder, change):
    """The smallest tables with ``change`` applied to the documents."""
    for name in ("documents", "labels"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        (change(table) if name == "documents" else table).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_repeated_documents_are_packed_once(spark, scratch):
    tables = stored(spark, scratch, lambda d: d.unionByName(d.withColumn("doc_id", d.doc_id + 1_000_000)))
    pieces = corpus_pipeline.run(spark, tables).collect()
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    texts = {r.doc_id: (r.text or "").lower() for r in documents}
    packed = {r.doc_id for r in pieces}
    assert packed and packed <= set(texts) and len({texts[i] for i in packed}) == len(packed)
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096


def test_no_documents(spark, scratch):
    assert corpus_pipeline.run(spark, stored(spark, scratch, lambda d: d.limit(0))).collect() == []
