"""Links between embeddings against all cosines by brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fleetpulse.llm import vector_groups
from fleetpulse.llm.vector_groups import embedding_groups, linked_pairs, similar_vectors
from fleetpulse.llm.vectors import unit_rows


def expected(ids, vectors, labels):
    """Links and smallest reachable id by comparing everything."""
    ok = [
        v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
        for v, label in zip(vectors, labels, strict=True)
    ]
    links = {i: set() for i in range(len(ids))}
    for i in range(len(ids)):
        for j in range(i):
            if ok[i] and ok[j] and labels[i] == labels[j] and len(vectors[i]) == len(vectors[j]):
                a, b = np.array(vectors[i], float), np.array(vectors[j], float)
                if a @ b / np.sqrt(a @ a) / np.sqrt(b @ b) >= 0.98:
                    links[i].add(j)
                    links[j].add(i)
    low = list(ids)
    changed = True
    while changed:
        changed = False
        for i, near in links.items():
            best = min([low[i], *(low[j] for j in near)])
            changed |= best != low[i]
            low[i] = best
    return sorted((ids[i], len(links[i]), low[i], low[i] == ids[i]) for i in range(len(ids)))


@pytest.mark.parametrize("unit_rows", [20_000, 25])
def test_odd_vectors(spark, monkeypatch, unit_rows):
    """Small units force labels to be cut into cells and slices."""
    monkeypatch.setattr(vector_groups, "UNIT_ROWS", unit_rows)
    monkeypatch.setattr(vector_groups, "CENTRES", 5)
    rng = np.random.default_rng(2)
    vectors, labels = [], []
    for _ in range(25):
        centre = rng.normal(size=8)
        for _ in range(rng.choice([1, 3, 12])):
            vectors.append((centre + rng.normal(size=8) * rng.choice([0, 0.05, 0.15])).astype(np.float32).tolist())
            labels.append(int(rng.choice([1, 1, 1, 2])))
    odd = [None, [0.0] * 8, [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [float("inf")] * 8, [1.0] * 8, [2.0] * 8, [1.0] * 4, []]
    vectors += odd + [vectors[0]]
    labels += [1] * len(odd) + [None]
    ids = rng.permutation(len(vectors)).tolist()
    table = spark.createDataFrame(list(zip(ids, vectors, labels, strict=True)), "vec_id long, embedding array<float>, label int")
    got = sorted(tuple(r) for r in similar_vectors(table).collect())
    assert got == expected(ids, vectors, labels)
    assert similar_vectors(table.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    one, two, far = [1.0, 0.0], [1.0, 0.05], [0.0, 1.0]
    rows = [(5, one, 1), (5, far, 1), (3, two, 1), (3, two, 1), (None, far, 1), (None, [-1.0, 0.0], 1), (7, far, 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted((tuple(r) for r in similar_vectors(table).collect()), key=str)
    want = [(5, 2, 3, False), (5, 1, 5, True), (3, 2, 3, True), (3, 2, 3, True), (None, 1, 5, False), (None, 0, None, False), (7, 0, 7, True)]
    assert got == sorted(want, key=str)


def test_pairs_between_two_sets():
    rng = np.random.default_rng(4)
    one = rng.normal(size=(300, 6))
    two = np.concatenate([one[:100] + rng.normal(size=(100, 6)) * 0.1, rng.normal(size=(50, 6))])
    one, two = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (one, two))
    got = {(int(i), int(j)) for a, b in linked_pairs(one, two, 0.98) for i, j in zip(a, b, strict=True)}
    assert got == {(int(i), int(j)) for i, j in zip(*np.nonzero(one @ two.T >= 0.98), strict=True)}


@pytest.mark.parametrize("least_cosine", [0.98, 1 - 1e-12])
def test_parallel_vectors_are_linked(least_cosine):
    """Rounding can put a vector and its double, or one differing in a last bit, at distance 0."""
    rng = np.random.default_rng(5)
    one = rng.normal(size=(500, 64)).astype(np.float32)
    nearly = one.copy()
    nearly[:, 0] = np.nextafter(nearly[:, 0], np.float32(np.inf))
    for other in (2 * one, 3 * one, nearly):
        rows = unit_rows(pd.Series([*one, *other]))
        got = {(int(i), int(j)) for a, b in linked_pairs(rows, None, least_cosine) for i, j in zip(a, b, strict=True)}
        assert {(min(p), max(p)) for p in got} == {(i, i + 500) for i in range(500)}
        alone = [sum(len(a) for a, _ in linked_pairs(rows[[i, i + 500]], None, least_cosine)) for i in range(500)]
        assert alone == [1] * 500


def test_embedding_groups(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    got = sorted(tuple(r) for r in embedding_groups(spark, sf001).collect())
    assert got == expected([r.vec_id for r in rows], [r.embedding for r in rows], [r.label for r in rows])
