"""Licence notices against a plain search over words, and expressions against hand-made results."""

from __future__ import annotations

import re

import pytest

from fleetpulse.llm.licenses import NAMES, document_licenses, evaluate, licenses, scan


def plain(text):
    """Words, and where the base phrases start, by looking at every word."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = []
    for phrase, label in NAMES.items():
        parts = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    return len(words), sorted(found)


ODD = [
    None,
    "",
    "-- ..",
    "MIT license",
    "the MIT-License, mit license mit LICENSE; submit license mit licenses",
    "GNU Lesser General\nPublic   License é mit license Apache/License",
    "mit license " * 20_000,
]


@pytest.mark.parametrize("text", ODD, ids=range(len(ODD)))
def test_names_are_found_where_their_words_stand(text):
    n_words, found, _ = scan(text)
    assert (n_words, sorted((f["word"], f["label"]) for f in found if f["kind"] == "name")) == plain(text)


@pytest.mark.parametrize(
    ("expression", "accepted", "named"),
    [
        ("MIT", True, {"mit"}),
        ("GPL-2.0-only OR MIT", True, {"gpl-2.0-only", "mit"}),
        ("MIT AND GPL-2.0-only OR ISC", True, {"mit", "gpl-2.0-only", "isc"}),
        ("MIT AND (GPL-2.0-only OR LGPL-2.1+)", False, {"mit", "gpl-2.0-only", "lgpl-2.1+"}),
        ("(gpl-2.0 WITH Classpath-exception-2.0 or apache-2.0) and MIT */ text", True, {"gpl-2.0", "apache-2.0", "mit"}),
    ],
)
def test_expressions(expression, accepted, named):
    assert evaluate(expression) == (accepted, named)


@pytest.mark.parametrize("broken", ["", "OR MIT", "MIT AND", "(MIT", ")", "()"])
def test_broken_expressions_say_nothing(broken):
    assert evaluate(broken) is None


def test_tags_and_clashing_columns(spark):
    text = "// SPDX-License-Identifier: MIT OR GPL-3.0-only\n// spdx-license-identifier: (\nBSD License"
    docs = spark.createDataFrame([(1, text, 5), (2, None, 5)], "doc_id long, text string, found int")
    one, two = (r.x for r in docs.select(licenses("text").alias("x")).collect())
    assert one.accepted is True and two.accepted is None and two.found == []
    assert {(f.kind, f.label) for f in one.found} == {("tag", "mit"), ("tag", "gpl-3.0-only"), ("notice", "bsd")}


def test_document_licenses(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = document_licenses(spark, sf001).collect()
    assert {r.doc_id for r in got} == texts.keys() and any(r.n_base for r in got)
    for r in got:
        n_words, found = plain(texts[r.doc_id])
        at = [word for word, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n_words, len(at), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_prose_behind_a_tag_is_no_licence():
    for text in ("Add SPDX-License-Identifier tags are useful", "SPDX-License-Identifier:\nmit", "SPDX-License-Identifier: see below"):
        assert scan(text)[1:] == ([], None)
    assert [f["label"] for f in scan("SPDX-License-Identifier: LicenseRef-Own OR GPL-2.0+")[1]] == ["gpl-2.0+", "licenseref-own"]
