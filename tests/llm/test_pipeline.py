"""The corpus pipeline end to end."""

from __future__ import annotations

import re
from array import array

import corpus_pipeline
from fleetpulse.llm.packing import encoder
from fleetpulse.llm.vocabulary import vocabulary_file


def test_pipeline(spark, sf001):
    source = spark.read.parquet(f"{sf001}/documents.parquet")
    docs, kept = source, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == source.columns and docs.dtypes == source.dtypes
        docs = docs.cache()
        kept[name] = docs.count()
    assert source.count() >= kept["language"] > kept["near copies"] == kept["secrets"] <= kept["mixing"]
    assert kept["language"] > 0.98 * source.where("text rlike '[a-z]'").count()
    assert docs.select("doc_id").distinct().count() == kept["secrets"]
    assert docs.where(r"text rlike '[0-9a-f]{24}'").count() == 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    decoded = encoder(vocabulary_file("byte_bpe_50k.tiktoken"))
    packed = corpus_pipeline.pack(spark, docs, sf001)
    one = packed.where("start = 0 AND length < 1000").groupBy("doc_id").count().where("count = 1").first().doc_id
    ids = array("I", bytes(packed.where(f"doc_id = {one} AND piece = 0").first().ids))
    assert re.sub(r"\s+", "", texts[one]).startswith(re.sub(r"\s+", "", decoded.decode(ids[:-1].tolist())))


def test_evenly_mixed_languages_are_kept(spark, sf001):
    """Texts joined from documents in every language, a passage of each."""
    source = spark.read.parquet(f"{sf001}/documents.parquet")
    parts = {}
    for r in source.where("length(text) > 400").orderBy("doc_id").collect():
        parts.setdefault(r.lang, []).append(r.text[:400])
    assert len(parts) >= 3
    mixed = [(-1 - i, " ".join(texts)) for i, texts in enumerate(zip(*parts.values(), strict=False))][:20]
    rows = spark.createDataFrame(mixed, "doc_id long, text string")
    docs = source.unionByName(rows, allowMissingColumns=True)
    kept = corpus_pipeline.keep_known_languages(spark, docs, sf001).where("doc_id < 0")
    assert kept.count() == len(mixed) > 0


def test_odd_rows_and_an_empty_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(100)
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            rows = stage(spark, rows, odd)
        rows.count()
