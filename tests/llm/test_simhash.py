"""SimHash groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from fleetpulse.llm import simhash
from fleetpulse.llm.components import connected_components


def plain_fingerprint(text):
    for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ":
        text = text.replace(letter, letter.lower())
    for space in "\t\n\x0b\x0c\r":
        text = text.replace(space, " ")
    words = [w for w in text.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            if low[a] != m or low[b] != m:
                low[a] = low[b] = m
                changed = True
    return low


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "a b c", "É é x ÀB c\x0bd\x1ce f g", "to be or not to be " * 40])
def test_fingerprint_of_whole_text(text):
    assert simhash.text_fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("group_codes", [100_000, 20])
def test_links_equal_brute_force(spark, monkeypatch, group_codes):
    """Random codes in clusters of near ones; small groups force crowded values into slices."""
    monkeypatch.setattr(simhash, "GROUP_CODES", group_codes)
    draw = random.Random(5)
    codes = set()
    for _ in range(60):
        code = draw.getrandbits(64)
        for _ in range(draw.choice([1, 2, 12])):
            codes.add(code)
            code ^= sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4)))
    codes |= {0, 1, 2**64 - 1, 2**63, 7}
    codes = sorted(codes)
    rows = [(int(np.uint64(c).astype(np.int64)), i) for i, c in enumerate(codes)]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "fingerprint long, node long"), 2)
    got = {r.node: r.component for r in connected_components(links).collect()}
    pairs = [(i, j) for i, a in enumerate(codes) for j, b in enumerate(codes[:i]) if (a ^ b).bit_count() <= 2]
    want = smallest_reachable(range(len(codes)), pairs)
    assert pairs and {n: got.get(n, n) for n in want} == want


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (500, 500), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_odd_documents(spark):
    # Made-up texts: null, blank, repeated rows, near and exact copies, a clashing column.
    body = " ".join(f"w{i}" for i in range(4000))
    texts = [(9, None), (4, " \n"), (5, body), (6, body), (6, body), (7, body + " end"), (8, "other text here")]
    docs = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, component_id string")
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    near = (simhash.text_fingerprint(body) ^ simhash.text_fingerprint(body + " end")).bit_count() <= 2
    assert got == sorted([(9, 4), (4, 4), (5, 5), (6, 5), (6, 5), (7, 5 if near else 7), (8, 8)])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    # Made-up texts; ids that are missing or stand for two texts lose no text.
    body = " ".join(f"w{i}" for i in range(4000))
    texts = [(5, body), (5, "some other text"), (5, "some other text"), (None, "no id here"), (None, "nor here at all"), (None, body), (8, body)]
    docs = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, group string")
    got = [tuple(r) for r in simhash.without_near_duplicates(docs).collect()]
    want = [(5, body, "x"), (5, "some other text", "x"), (None, "no id here", "x"), (None, "nor here at all", "x")]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


def test_document_groups(spark, sf001):
    got = simhash.document_groups(spark, sf001).collect()
    codes = {r.doc_id: int(r.fingerprint, 16) for r in got}
    ids = np.array(sorted(codes))
    bits = np.array([codes[i] for i in ids.tolist()], np.uint64)
    close = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 2
    pairs = [(int(ids[i]), int(ids[j])) for i, j in zip(*np.nonzero(np.triu(close, 1)), strict=True)]
    assert {r.doc_id: r.component_id for r in got} == smallest_reachable(ids.tolist(), pairs)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(40).collect()}
    assert all(codes[i] == plain_fingerprint(t or "") for i, t in texts.items())
