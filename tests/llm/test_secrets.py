"""Secret scan: the rules against plain regular expressions, and formats learned from examples.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm.secrets import Formats, document_secrets, findings, learn_format, learn_formats, masked, ordinary_pairs, secrets

KEY = "AKIA" + "Q7" * 8
HEX = "0123456789abcdef" * 2
ODD = [
    None,
    "",
    "nothing here",
    f'token = "{HEX}" and {KEY}.',
    "password=short secret : longer_value passwd='x' API-KEY=abcdef api_key=ABC/+=12",
    "secret=token: abcdefgh",
    "PaSsWoRd=abcdef toKen=abcdef ſecret=abcdef",
    f"é日本 {HEX}{HEX} {KEY}lower {'AKIA' * 6} AKIA{'0' * 15}",
    "x" * 200_000 + " apikey: " + "z9" * 40,
    "1" * 30 + " " + "1" * 22,
]


def plain(text):
    """The rules as written down: match, then drop what is too short."""
    text, found = text or "", []
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


@pytest.mark.parametrize("text", ODD, ids=range(len(ODD)))
def test_rules_find_what_plain_expressions_find(text):
    assert [f"{s['kind']}:{s['start']}:{s['end']}" for s in findings(text, {})] == plain(text)


def test_learned_format_accepts_its_kind_only():
    draw = random.Random(1)
    keys = ["KX-" + "".join(draw.choices("ABC123", k=20)) for _ in range(300)]
    learned = learn_format(keys)
    assert 3 <= len(learned.ends) < 40
    new = "KX-" + "".join(draw.choices("ABC123", k=20))
    assert learned.score(new) > learned.least - 0.3
    assert learned.score("KY" + new[2:]) == learned.score("thereisnothinghere12") == float("-inf")
    found = findings(f"see {keys[0]} here", {"assign": learned})
    assert [(s["kind"], s["start"], s["end"]) for s in found] == [("like_assign", 4, 27)]


PROSE = """The well-known page12 of docs/index.html and/or README.txt, as of 2024-01-02, has 3rd-party items, e.g. item_7.
Reading the following section explains everything about ordinary sentences. See example.com/about/contact-us for more. """


def test_short_and_touching_credentials_are_found():
    """Made-up keys that stand alone, end a sentence, or lie in a path or an assignment."""
    draw = random.Random(3)
    letters = string.ascii_letters + string.digits

    def key(size, more=""):
        return "q7" + "".join(draw.choices(letters + more, k=size - 2))

    short = Formats({"assign": learn_format([key(12) for _ in range(500)])}, ordinary_pairs([PROSE]))
    long = Formats({"assign": learn_format([key(32, "/") for _ in range(500)])}, ordinary_pairs([PROSE]))
    for formats, new in ((short, [key(12) for _ in range(100)]), (long, [key(32, "/") for _ in range(100)])):
        for around in ("see {} here", "It is {}.", "http://example.com/v1/{}/list", "id={}", f"{KEY}/{{}}"):
            hits = 0
            for value in new:
                text = around.format(value)
                at = text.index(value)
                hits += any(s["start"] <= at and s["end"] >= at + len(value) for s in findings(text, formats))
            assert hits >= 90, around
        assert findings(PROSE, formats) == []


def test_ordinary_text_is_no_credential():
    """Made-up passwords of every kind of character, from which any word could be built."""
    draw = random.Random(4)
    values = ["".join(draw.choices(string.ascii_letters + string.digits + "-_./", k=draw.randint(6, 16))) for _ in range(1000)]
    formats = Formats({"assign": learn_format(values)}, ordinary_pairs([PROSE]))
    assert findings(PROSE, formats) == []
    new = ["".join(draw.choices(string.ascii_letters + string.digits, k=12)) for _ in range(100)]
    assert sum(bool(findings(f"see {v} here", formats)) for v in new) >= 50


def test_masking(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, found string")
    got = docs.select("text", masked("text", {}).alias("m")).collect()
    for r in got:
        assert (r.m is None) == (r.text is None)
        assert plain(r.m) == []
    assert got[3].m == "[secret]\" and [secret]."
    assert docs.select(secrets("text", {}).alias("s")).where("size(s) = 0").count() == 4
    assert learn_formats(docs.limit(0)) == {}


def test_formats_of_rare_kinds_are_learned(spark):
    """Twelve made-up keys among 60,000 documents, most of which hold a hash."""
    rare = F.when(F.col("id") % 5000 == 7, F.concat(F.lit("AKIA"), F.upper(F.substring(F.md5(F.col("id").cast("string")), 1, 16))))
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.coalesce(rare, F.md5(F.concat(F.lit("x"), F.col("id").cast("string")))).alias("text"))
    formats = learn_formats(docs)
    assert formats.keys() == {"access", "hex"}


def test_document_secrets(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = document_secrets(spark, sf001).collect()
    assert {r.doc_id for r in got} == texts.keys()
    for r in got:
        want = plain(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) <= set(filter(None, r.spans.split(",")))
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(w.startswith(k) for w in want) for k in ("assign", "access", "hex")]
    assert sum(r.n_assign for r in got)


def test_a_format_has_its_length_and_its_characters():
    """From 130 made-up values of 40 random characters behind a prefix."""
    rng = random.Random(8)

    def value(size=36, signs=string.ascii_letters + string.digits):
        return "key_" + "".join(rng.choices(signs, k=size))

    learned = learn_format(sorted(value() for _ in range(130)))
    new = [learned.score(value()) >= learned.least for _ in range(300)]
    assert len(learned.steps) > 30 and sum(new) > 280
    assert not any(learned.score(value(size)) >= learned.least for size in (20, 34, 37, 60) for _ in range(50))
    assert not any(learned.score("".join(rng.choices(string.ascii_letters, k=40))) >= learned.least for _ in range(50))


def test_every_value_and_all_text_count(spark):
    """6,000 made-up values, one of them long, among made-up words."""
    rng = random.Random(5)
    signs = string.ascii_letters + string.digits + "+/"
    values = ["".join(rng.choices(signs, k=rng.choice((20, 24)))) for _ in range(5_999)] + ["".join(rng.choices(signs, k=900))]
    texts = [f"{'word' * (i % 3)} token={value} number-{i}" for i, value in enumerate(values)]
    learned = learn_formats(spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string"))
    want = learn_format(values)
    assert (learned["assign"].shortest, learned["assign"].longest) == (20, 900)
    assert learned["assign"].least == pytest.approx(want.least)
    assert sorted(map(len, learned["assign"].steps)) == sorted(map(len, want.steps))
    assert sum(learned["assign"].score(v) >= want.least - 1e-9 for v in values) > 5_990
    assert learned.ordinary == pytest.approx(ordinary_pairs(texts))
    assert learned.ordinary["r-"] > learned.ordinary["w-"]
