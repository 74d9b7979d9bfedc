"""Periodic runs against a search that tries every start and period."""

from __future__ import annotations

import random

import numpy as np

from fleetpulse.llm.periodic import CommonLengths, repetition_report, repetitions, runs_and_rest


def runs_by_trying(words, least_repeats=4):
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, least_repeats * period):
                found.setdefault((start, end - start), period)
            start = max(end - period, start) + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def rest_by_trying(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in gone)


def made_up_texts(rng, count):
    """Random words from small vocabularies, with phrases repeated in the middle."""
    for _ in range(count):
        words = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            at, phrase = rng.randint(0, len(words)), [rng.choice("abc") for _ in range(rng.randint(1, 7))]
            words[at:at] = (phrase * 9)[: rng.randint(1, 9 * len(phrase))]
        yield words


def test_common_lengths_of_all_pairs():
    rng = random.Random(1)
    for _ in range(60):
        words = np.array([rng.randint(0, rng.randint(0, 2)) for _ in range(rng.randint(1, 90))] + [99])
        i, j = (x.ravel() for x in np.meshgrid(*[np.arange(len(words))] * 2))
        i, j = i[i != j], j[i != j]
        expected = [next(k for k in range(len(words)) if words[a + k] != words[b + k]) for a, b in zip(i, j, strict=True)]
        assert CommonLengths(words)(i, j).tolist() == expected


def test_runs_and_rest_against_trying_all():
    rng = random.Random(2)
    texts = list(made_up_texts(rng, 1500))
    runs, rest = runs_and_rest([" ".join(words) for words in texts])
    for words, found, left in zip(texts, runs, rest, strict=True):
        assert found == runs_by_trying(words)
        assert left == rest_by_trying(words, found)
    assert sum(map(len, runs)) > 1000


def test_long_texts_stay_fast():
    """One word, or one phrase after other words, over a whole long text."""
    same = " ".join(["again"] * 60_000)
    phrase = " ".join([str(k) for k in range(500)] + [f"w{k % 37}" for k in range(60_000)])
    runs, rest = runs_and_rest([same, phrase])
    assert runs == [[(0, 60_000, 1)], [(500, 60_000, 37)]]
    assert [len(text.split()) for text in rest] == [1, 537]


def test_column_and_report(spark):
    docs = spark.createDataFrame(
        [(1, "x  la la\tla la la la y", "kept"), (2, None, None), (3, "", ""), (1, "la la la la la", ""), (None, "a b " * 4, "")],
        "doc_id long, text string, found string",
    )
    rows = docs.withColumn("found", repetitions("text")).select("doc_id", "found.*").collect()
    assert [[tuple(run) for run in row.runs] for row in rows] == [[(1, 6, 1)], [], [], [], [(0, 8, 2)]]
    assert [row.collapsed for row in rows] == ["x la y", "", "", "la la la la la", "a b"]
    report = repetition_report(docs).collect()
    assert [tuple(row)[:6] for row in report] == [(1, 1, 1, 6, 1, 6000), (2, 0, None, None, None, None), (3, 0, None, None, None, None),
                                                  (1, 0, None, None, None, None), (None, 1, 0, 8, 2, 4000)]
    assert repetition_report(docs.limit(0)).count() == 0


def test_strongest_run_is_exact_and_first(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b " + "c d " * 6 + "e " * 6 + "f")], "doc_id long, text string")
    row = repetition_report(docs).first()
    assert (row.n_runs, row.start, row.length, row.period) == (3, 0, 6, 1)
