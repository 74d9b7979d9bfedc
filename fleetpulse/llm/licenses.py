"""Find licence notices in text, and evaluate licence expressions.

One Aho-Corasick automaton finds all phrases at once in a text's words, whatever
stands between them. Behind an identifier tag follows an expression such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause``, which a
shunting-yard parser evaluates against the accepted licences.
"""

from __future__ import annotations

import re
from functools import cache
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.batches import text_udf
from fleetpulse.sources.tables import read_table

# Names of licences, with their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further notices that tell a licence, with their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "boost software license": "bsl",
    "licensed under cc by": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this software is provided as is without any express or implied warranty": "zlib",
    "licensed under the apache license": "apache",
    "common development and distribution license": "cddl",
    "european union public licence": "eupl",
    "gnu free documentation license": "gfdl",
    "sil open font license": "ofl",
    "server side public license": "sspl",
    "do what the fuck you want to public license": "wtfpl",
    "python software foundation license": "psf",
    "artistic license": "artistic",
}
TAG = "spdx license identifier"
TAGGED = re.compile(r"(?ai:SPDX-License-Identifier)[ \t]*:[ \t]*([^\r\n]*)")
EXPRESSION = re.compile(r"\(|\)|[A-Za-z0-9][A-Za-z0-9.+:-]*")
BINDING = {"or": 1, "and": 2, "with": 3}
ACCEPTED = frozenset({"mit", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "isc", "cc0-1.0", "unlicense", "zlib", "0bsd"})
# Identifiers that a tag may name, besides those that begin with "LicenseRef-"; a version may end in "+".
KNOWN = ACCEPTED | frozenset(
    """
    0bsd afl-2.1 afl-3.0 agpl-1.0-only agpl-3.0 agpl-3.0-only agpl-3.0-or-later apache-1.0 apache-1.1 apache-2.0 apsl-2.0
    artistic-1.0 artistic-2.0 bsd-1-clause bsd-2-clause bsd-2-clause-patent bsd-3-clause bsd-3-clause-clear bsd-4-clause bsl-1.0
    busl-1.1 cc-by-3.0 cc-by-4.0 cc-by-nc-3.0 cc-by-nc-4.0 cc-by-nc-nd-4.0 cc-by-nc-sa-4.0 cc-by-nd-4.0 cc-by-sa-3.0 cc-by-sa-4.0
    cc0-1.0 cddl-1.0 cddl-1.1 cecill-2.1 cpl-1.0 ecl-2.0 epl-1.0 epl-2.0 eupl-1.1 eupl-1.2 gfdl-1.3-only gfdl-1.3-or-later
    gpl-1.0-only gpl-1.0-or-later gpl-2.0 gpl-2.0-only gpl-2.0-or-later gpl-3.0 gpl-3.0-only gpl-3.0-or-later isc
    lgpl-2.0-only lgpl-2.0-or-later lgpl-2.1 lgpl-2.1-only lgpl-2.1-or-later lgpl-3.0 lgpl-3.0-only lgpl-3.0-or-later
    lppl-1.3c mit mit-0 mpl-1.1 mpl-2.0 mpl-2.0-no-copyleft-exception ms-pl ms-rl mulanpsl-2.0 ncsa odbl-1.0 ofl-1.1 openssl
    osl-3.0 php-3.01 postgresql psf-2.0 python-2.0 sspl-1.0 unicode-dfs-2016 unlicense upl-1.0 vim w3c wtfpl x11 zlib zpl-2.1
    """.split()
)
# How sure a finding of each kind makes us that the text is under that licence.
CERTAINTY = {"tag": 1.0, "name": 0.9, "notice": 0.7}

# Lower-case ASCII letters, digits and all non-ASCII characters make words.
WORDS = bytes(b if b >= 128 or chr(b).isdigit() or "a" <= chr(b) <= "z" else 32 for b in range(256))
FOUND = "n_words long, found array<struct<kind:string, label:string, word:long>>, accepted boolean"


class Verdict(NamedTuple):
    """What an expression says: whether accepted licences suffice, and the licences it names."""

    accepted: bool
    licenses: frozenset[str]


def evaluate(expression: str, accepted: frozenset[str] = ACCEPTED) -> Verdict | None:
    """Evaluate a licence expression; ``with`` binds tighter than ``and``, and that tighter than ``or``.

    A licence with an exception is accepted where the licence is. Text after the
    end of the expression is ignored. None if there is no well-formed expression,
    or if it names something that isn't in ``KNOWN``.
    """
    values: list[Verdict] = []
    waiting: list[str] = []

    def apply() -> None:
        joint, right, left = waiting.pop(), values.pop(), values.pop()
        if joint == "with":
            values.append(left)
        else:
            both = (left.accepted, right.accepted)
            values.append(Verdict(any(both) if joint == "or" else all(both), left.licenses | right.licenses))

    after_value = False
    for token in EXPRESSION.findall(expression):
        word = token.lower()
        if after_value and word in BINDING:
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[word]:
                apply()
            waiting.append(word)
            after_value = False
        elif after_value and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif after_value:
            break
        elif word == "(":
            waiting.append(word)
        elif word in BINDING or word == ")":
            return None
        elif word.removesuffix("+") not in KNOWN and not word.startswith("licenseref-") and waiting[-1:] != ["with"]:
            return None
        else:
            values.append(Verdict(word in accepted, frozenset([word])))
            after_value = True
    if not after_value or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


@cache
def phrases() -> ahocorasick.Automaton:
    """All phrases, each between spaces, with kind, label and length."""
    automaton = ahocorasick.Automaton()
    for kind, labels in (("name", NAMES), ("notice", NOTICES), ("tag", {TAG: TAG})):
        for phrase, label in labels.items():
            automaton.add_word(f" {phrase} ", (kind, label, len(phrase)))
    automaton.make_automaton()
    return automaton


def scan(text: str | None) -> tuple[int, list[dict], bool | None]:
    """Number of words, findings by place, and whether all tagged expressions are accepted (null without any)."""
    words = (text or "").encode().lower().translate(WORDS).split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    found, tagged, at, word = [], False, 0, -1
    matches = sorted((end - size, kind, label) for end, (kind, label, size) in phrases().iter(joined))
    for start, kind, label in matches:
        word += joined.count(" ", at, start)
        at = start
        if kind == "tag":
            tagged = True
        else:
            found.append({"kind": kind, "label": label, "word": word})
    verdicts = [evaluate(m[1]) for m in TAGGED.finditer(text)] if tagged else []
    verdicts = [v for v in verdicts if v]
    found += [{"kind": "tag", "label": name, "word": None} for v in verdicts for name in sorted(v.licenses)]
    return len(words), found, all(v.accepted for v in verdicts) if verdicts else None


def licenses(text: str) -> Column:
    """``struct<n_words, found, accepted>`` of text column ``text``, as :func:`scan` gives it; null is empty text."""

    @text_udf(FOUND)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(t) for t in texts], columns=["n_words", "found", "accepted"]).astype({"accepted": object})

    return of(F.col(text))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, where licences are named, and the labels of all notices."""
    docs = read_table(spark, folder, "documents").select("doc_id", licenses("text").alias("x"))
    docs = docs.select("doc_id", "x.*").withColumn("names", F.filter("found", lambda f: f.kind == "name"))

    def labels(found: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{found}.label"))), ",")

    certainty = F.create_map(*[F.lit(x) for pair in CERTAINTY.items() for x in pair])
    return docs.select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.word").alias("first_word"),
        F.array_max("names.word").alias("last_word"),
        labels("names").alias("base_labels"),
        labels("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("found.kind", lambda kind: certainty[kind])), F.lit(0.0)).alias("score"),
        "accepted",
    )
