"""Mixing: budgets met to within one document, whole passes, limits kept."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm.mixing import mix_sources, mixed_documents

SIZES = {"big": 700, "mid": 200, None: 60, "small": 40}


@pytest.fixture(scope="module")
def docs(spark):
    rows, n = [], 0
    for source, count in SIZES.items():
        for _ in range(count):
            rows.append((n, source, "word " * 10, "old"))
            n += 1
    rows += [(n, "empty", None, "old"), (n + 1, "empty", "", "old")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, epoch string")


def taken(mix):
    return Counter(r.source for r in mix.select("source").collect())


def test_repeats_up_to_the_limit_and_loses_nothing(docs):
    mix = mix_sources(docs, max_repeats=3.0)
    rows = mix.collect()
    assert {r.doc_id for r in rows} == set(range(1002))
    count = taken(mix)
    assert count["big"] == 700 and count["small"] in (119, 120) and count["empty"] == 2
    # All shares are raised to one exponent.
    x = math.log(3 * 40 / 700) / math.log(40 / 700)
    assert abs(count["mid"] - 700 * (200 / 700) ** x) <= 2
    epochs = defaultdict(set)
    for r in rows:
        assert 0 <= r.position <= 1
        epochs[r.doc_id].add(r.epoch)
    assert all(e == set(range(len(e))) for e in epochs.values())


def test_target_entropy_and_budget(docs):
    count = taken(mix_sources(docs, target_entropy=1.2, budget=4000))
    words = sum(count.values()) - count["empty"]
    assert 390 <= words <= 400
    shares = [count[s] / words for s in SIZES]
    assert abs(-sum(p * math.log(p) for p in shares) - 1.2) < 0.02


def test_order_mixes_sources_throughout(docs):
    first = mix_sources(docs, max_repeats=3.0).where("position < 0.5 AND source = 'big'").count()
    assert 300 <= first <= 400


def test_repeated_rows_and_empty_tables(spark, docs):
    twice = docs.union(docs.where("source = 'small'"))
    assert taken(mix_sources(twice, max_repeats=1.0)) == taken(twice)
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs.where("source = 'empty'")).count() == 2


def test_texts_without_spaces_count_in_full(spark):
    """Sources of equal size in tokens stay as they are, whatever separates their words."""
    texts = {"spaced": "word " * 10, "joined": "word" * 10, "chinese": "\u5b57" * 5, "digits": "12" * 10}
    rows = [(n, source, text) for source, text in texts.items() for n in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert taken(mix_sources(docs)) == dict.fromkeys(texts, 50)


def test_runs_without_python_workers(docs):
    plan = mix_sources(docs.withColumn("n", F.lit(1)))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_mixed_documents_keep_all(spark, sf001):
    ids = {r.doc_id for r in mixed_documents(spark, sf001).collect()}
    assert len(ids) == spark.read.parquet(f"{sf001}/documents.parquet").count()
