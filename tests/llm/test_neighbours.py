"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fleetpulse.llm import neighbours
from fleetpulse.llm.neighbours import nearest_rows


def brute_force(rows, asked, found=5):
    usable = {i: np.array(v, float) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    out = []
    for q, a in usable.items():
        if asked(q):
            scores = [(-(a @ b) / np.sqrt(a @ a) / np.sqrt(b @ b), i) for i, b in usable.items() if i != q and len(b) == len(a)]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:found], 1)]
    return out


def test_odd_vectors_exactly(spark):
    """A small table is one group, so everything is found: copies, ties, vectors that take no part."""
    rng = np.random.default_rng(1)
    vectors = [rng.normal(size=4).round(1).tolist() for _ in range(40)]
    vectors += [vectors[3]] * 9 + [None, [0.0] * 4, [float("nan")] * 4, [1.0, None, 0.0, 0.0], [1.0, 2.0], [3.0, 2.0], []]
    rows = list(enumerate(vectors))
    table = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<double>, rank int")
    got = nearest_rows(table, F.col("vec_id") % 3 == 0).orderBy("query_id", "rank").collect()
    want = sorted(brute_force(rows, lambda i: i % 3 == 0))
    assert [(r.query_id, r.rank, round(r.score, 9)) for r in got] == [(q, k, round(s, 9)) for q, k, _, s in want]
    assert {r.vec_id for r in got if r.query_id == 3} == {40, 41, 42, 43, 44}
    assert nearest_rows(table.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_and_ids(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0]), (None, [1.0, 0.0])]
    got = nearest_rows(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert sorted((r.query_id, r["rank"], r.vec_id, round(r.score, 6)) for r in got.collect()) == [(0, 1, 1, 0.707107), (0, 2, 2, 0.0)]


def test_recall_over_many_groups(spark, data_root, monkeypatch):
    """With groups far smaller than the table, the graph has to be refined to find neighbours."""
    monkeypatch.setattr(neighbours, "GROUP_ROWS", 300)
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    got = {(r.query_id, r.vec_id) for r in nearest_rows(table, F.col("vec_id") % 50 == 0).collect()}
    want = {(q, i) for q, _, i, _ in brute_force(rows, lambda i: i % 50 == 0)}
    assert len(got & want) >= 0.9 * len(want)
