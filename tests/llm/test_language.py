"""Language identification: held-out accuracy, switches inside a text, odd texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fleetpulse.llm.language import document_languages, label_words, language, learn_languages, posteriors, predict


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


@pytest.fixture(scope="module")
def model(docs):
    return learn_languages(docs.where("doc_id % 2 = 0"))


def test_forward_backward_equals_all_paths():
    rng = np.random.default_rng(3)
    scores, steps = rng.normal(size=(4, 1, 2)), rng.normal(size=(2, 2))
    chances, moved = posteriors(scores, np.ones((4, 1), bool), steps, counts_steps=True)
    want, want_moved, total = np.zeros((4, 2)), np.zeros((2, 2)), 0.0
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(scores[t, 0, s] for t, s in enumerate(path)) + sum(steps[a, b] for a, b in zip(path, path[1:])))
        total += weight
        for t, s in enumerate(path):
            want[t, s] += weight
        for a, b in zip(path, path[1:]):
            want_moved[a, b] += weight
    assert np.allclose(chances[:, 0], want / total) and np.allclose(moved, want_moved / total)


@pytest.mark.parametrize("size", [3, 5, 20])
def test_linked_chains_equal_one(size):
    """61 words and seven more, in chains of ``size`` words or in one each; the last chain of the first text isn't full."""
    rng = np.random.default_rng(size)
    steps = np.log(np.eye(3) * 20 + 1)  # languages that seldom change, so that words far back matter
    linked, parts, whole = [], [], []
    for words in (61, 7):
        scores = rng.normal(size=(words, 1, 3))
        whole.append(posteriors(scores, np.ones((words, 1), bool), steps)[0][:, 0])
        parts += [scores[at : at + size, 0] for at in range(0, words, size)]
        linked += [at > 0 for at in range(0, words, size)]
    real = np.arange(size)[:, None] < [len(part) for part in parts]
    scores = np.zeros((*real.shape, 3))
    for chain, part in enumerate(parts):
        scores[: len(part), chain] = part
    chances, _ = posteriors(scores, real, steps, linked=np.array(linked))
    assert np.allclose(chances.swapaxes(0, 1)[real.T], np.concatenate(whole), atol=1e-3)


def test_held_out_accuracy(spark, sf001, docs):
    got = document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id")
    right, rows = got.where("held_out").selectExpr("avg(int(lang = lang_pred))", "count(*)").first()
    assert rows > 200 and right > 0.95
    assert got.where("score < 0 OR score > 1").count() == 0


def test_words_of_a_text_that_switches(docs, model):
    held = docs.where("doc_id % 2 = 1 AND length(text) > 1000")
    one, two = (held.where(f"lang = '{lang}'").orderBy("doc_id").first().text for lang in ("en", "de"))
    one, two = (" ".join(text.split()[:100]) for text in (one, two))
    labels = [lang for _, lang, _ in label_words(f"{one} {two}", model)]
    half = len(label_words(one, model))
    assert np.mean([x == "en" for x in labels[:half]]) > 0.85
    assert np.mean([x == "de" for x in labels[half:]]) > 0.85


def test_odd_texts(spark, docs, model):
    long = docs.where("lang = 'en'").first().text * 300
    texts = pd.Series([None, "", " 12 «»…", "a", long, "the", "the", "x" * 3_000_000])
    got = predict(texts, model)
    assert got["lang"][:3].tolist() == ["und"] * 3 and got["score"][:3].tolist() == [0, 0, 0]
    assert got["lang"][4] == "en" and set(got["lang"][3:]) <= set(model.languages)
    assert got["lang"][5] == got["lang"][6]
    unlabelled = learn_languages(docs.withColumn("lang", docs["lang"].substr(9, 9)).where("false"))
    assert predict(texts, unlabelled)["lang"].tolist() == ["und"] * len(texts)
    clash = spark.createDataFrame([(1, None, 2)], "lang int, text string, score int")
    assert clash.select(language("text", model).alias("x")).first().x.lang == "und"


def test_rare_languages_and_long_documents_teach(spark):
    """One language in 20 of 5,000 documents, and another in a single long one."""
    rows = [(k, "the cat and the dog", "en") for k in range(5000)] + [(k, "el gato y el perro " * 10, "es") for k in range(20)]
    rows.append((9, "le chat et le chien " * 5000, "fr"))
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert list(predict(pd.Series(["y el gato", "et le chien", "the dog"]), model)["lang"]) == ["es", "fr", "en"]
