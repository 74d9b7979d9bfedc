"""Class-based scores against plain recounts of small made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from fleetpulse.llm.word_classes import END, Neighbours, best_class, document_scores, learn_classes, scored_texts


def sentences(rng, count):
    """Made-up texts in which articles, nouns and verbs take turns."""
    kinds = [["the", "a", "one"], [f"noun{k}s" for k in range(40)], [f"verb{k}ed" for k in range(40)]]
    return [" ".join(rng.choice(kinds[k % 3]) for k in range(3 * rng.randint(2, 12))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    return sentences(random.Random(5), 300) + [None, "", "  Only\tONCE \n", "The the"]


def likelihood(pairs):
    def f(x):
        return (x * np.log(np.maximum(x, 1))).sum()

    return f(pairs) - f(pairs.sum(axis=0)) - f(pairs.sum(axis=1))


def test_best_class_against_trying_all():
    """Moves a word through all classes and counts the pairs anew each time."""
    rng = np.random.default_rng(1)
    moved = 0
    for _ in range(200):
        words, classes = 8, 4
        counts = rng.integers(0, 6, (words, words)) * rng.integers(0, 2, (words, words))
        class_of = np.append(rng.integers(0, classes, words - 1), classes)

        def pairs_with(classed, counts=counts):
            pairs = np.zeros((classes + 1, classes + 1))
            np.add.at(pairs, (classed[:, None], classed[None, :]), counts)
            return pairs

        item = int(rng.integers(0, words - 1))
        others = np.arange(words) != item
        after = np.bincount(class_of[others], counts[item][others], classes + 1)
        before = np.bincount(class_of[others], counts[:, item][others], classes + 1)
        rest, neighbours = pairs_with(class_of), Neighbours(after, before, counts[item, item])
        neighbours.count_in(rest, class_of[item], -1)
        best = best_class(rest, class_of[item], neighbours)
        tried = [likelihood(pairs_with(np.where(others, class_of, k))) for k in range(classes)]
        assert tried[best] == pytest.approx(max(tried))
        moved += best != class_of[item]
    assert moved > 50


@pytest.mark.parametrize("frequent_words", [1, 30, 1000])
def test_scores_against_recounting(spark, texts, frequent_words):
    """The same whether a word's count is looked up in the task or joined, also for texts and words not learned from."""
    docs = spark.createDataFrame([(k % 250, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, word string")
    new = spark.createDataFrame([(None, "the unseen noun1s", "x"), (7, "the unseen noun1s " * 3, "x")], docs.schema)
    model = learn_classes(docs.select("text"), classes=6, sweeps=4, frequent_words=frequent_words, classed_words=1)
    split = [(text or "").lower().split() for text in texts]
    counts = Counter(word for words in split for word in words)
    total, distinct = sum(counts.values()) + len(texts), len(counts) + 1
    assert (model.tokens, model.distinct) == (total, distinct)

    def expected(text):
        words = (text or "").lower().split()
        each = [counts[word] for word in words] + [len(texts)]
        base = sum(math.log10((c + 0.5) / (total + 0.5 * (distinct + 1))) for c in each)
        top = min(counts, key=lambda word: (-counts[word], word))
        items = [0 if word == top else END - 65536 + int.from_bytes(word.encode()[-2:]) for word in words] + [END]
        classes = model.class_of[items]
        score = sum(model.transitions[a, b] for a, b in zip([model.class_of[END], *classes], classes))
        score += sum(model.within[k] + math.log10(c) if c else model.unseen[k] for k, c in zip(classes, each[:-1]))
        return len(each), sum(c > 0 for c in each), round(base, 6), round(score, 6)

    rows = scored_texts(docs.unionByName(new), model).collect()
    found = Counter((row.doc_id, row.n_tokens, row.n_known, round(row.base_score, 6), round(row.score, 6)) for row in rows)
    asked = [(k % 250, text) for k, text in enumerate(texts)] + [(row.doc_id, row.text) for row in new.collect()]
    assert found == Counter((k, *expected(text)) for k, text in asked)


def test_probabilities_add_up_to_one(spark, texts):
    """After any class, over all known words, the end, and a new word of each class."""
    model = learn_classes(spark.createDataFrame([(text,) for text in texts], "text string"), classes=5, sweeps=4)
    classes = model.class_of[model.items[:-1]]
    words = 10 ** (model.within[classes] + np.log10(model.frequent_counts))
    each = np.bincount(classes, words, 6) + 10**model.unseen
    each[5] = 1
    assert (10**model.transitions) @ each == pytest.approx(np.ones(6))


def test_classes_beat_counts_on_unseen_texts(spark, texts):
    model = learn_classes(spark.createDataFrame([(text,) for text in texts], "text string"), classes=8)
    new = spark.createDataFrame(list(enumerate(sentences(random.Random(6), 50))), "doc_id long, text string")
    gains = [(row.score - row.base_score) / row.n_tokens for row in scored_texts(new, model).collect()]
    assert len(gains) == 50 and min(gains) > 0.2


def test_no_texts_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string")
    docs = spark.createDataFrame([(1, "new words"), (2, None)], "doc_id long, text string")
    model = learn_classes(empty, classes=3)
    assert all(row.n_known == 0 and row.base_score == 0 and row.score < 0 for row in scored_texts(docs, model).collect())
    assert scored_texts(docs.limit(0), model).count() == 0


def test_report_of_a_table(spark, tmp_path, texts):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_scores(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) and 0 < sum(row.held_out for row in rows) < len(texts) / 2
