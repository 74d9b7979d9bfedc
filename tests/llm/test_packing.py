"""Packing: exact token round trip, gapless sequences, and the same fill as plain best-fit decreasing."""

from __future__ import annotations

import os
import random
from array import array
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from fleetpulse.llm.packing import SPECIAL_TOKENS, best_fit_pack, best_fit_runs, pack_documents, packed_pieces, token_ids
from fleetpulse.llm.vocabulary import vocabulary_file


def plain_best_fit(sizes, capacity):
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= size]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= size
        else:
            rooms.append(capacity - size)
    return Counter(rooms)


@pytest.mark.parametrize("seed", range(30))
def test_runs_fill_sequences_as_plain_best_fit_does(seed):
    draw = random.Random(seed)
    capacity = draw.choice([1, 7, 16, 50])
    sizes = [draw.randint(1, draw.choice([3, capacity]) if capacity > 3 else capacity) for _ in range(draw.randint(0, 200))]
    filled, placed = defaultdict(list), Counter()
    for run in best_fit_runs(Counter(sizes), capacity):
        for i in range(run.end_rank - run.first_rank):
            filled[run.first_sequence + i].append((run.offset, run.size))
        placed[run.size] += run.end_rank - run.first_rank
    assert placed == Counter(sizes)
    for parts in filled.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= capacity
    assert Counter(capacity - sum(s for _, s in p) for p in filled.values()) == plain_best_fit(sizes, capacity)


def test_documents_come_back_whole(spark):
    # Made-up texts: empty, null, long, with repeated rows and a clashing column.
    texts = [None, "", "a", "Hello  world!\n\n <|endoftext|> #é" * 3, "long word " * 700, "x" * 9000, "same", "same"]
    rows = [(i if t != "same" else 6, t, "old") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    got = pack_documents(docs, vocabulary_file("byte_bpe_50k.tiktoken"), 64, SPECIAL_TOKENS).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        ids = array("I", bytes(r.ids))
        assert len(ids) == r.length <= 64
        by_doc[r.doc_id].append((r.piece, r.start, ids))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for key, text, _ in rows[:6]:
        pieces = sorted(by_doc[key])
        joined = [x for _, _, ids in pieces for x in ids]
        assert joined == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(len(ids) == 64 for _, _, ids in pieces[1:])
        assert [s for _, s, _ in pieces] == [sum(len(p[2]) for p in pieces[:i]) for i in range(len(pieces))]
    assert len(by_doc[6]) == 2
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length


def test_very_long_white_space():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    space = " " * 1_200_000
    for text in (space, f"{space}a", f"a {space}\n{space}\tb c", f"a\x1c{space}\u3000", f"{space}\x1c d"):
        assert token_ids(text, vocabulary_file("byte_bpe_50k.tiktoken")).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_rows_that_cannot_fit_stay_without_a_place(spark):
    items = spark.createDataFrame([(1, 5), (2, None), (3, 0), (4, 11), (5, 10)], "k int, n int")
    got = {r.k: (r.sequence_id, r.offset) for r in best_fit_pack(items, "n", 10).collect()}
    assert [got[k] for k in (2, 3, 4)] == [(None, None)] * 3
    assert got[1][1] == got[5][1] == 0 and got[1][0] != got[5][0]
    assert best_fit_pack(items.limit(0), "n", 10).count() == 0


def test_packs_nearly_full_sequences(spark, sf001):
    got = packed_pieces(spark, sf001)
    tokens, used = got.selectExpr("sum(length)", "count(DISTINCT sequence_id)").first()
    assert used <= 1.02 * tokens / 1024 + 1
