"""Token alignment against offsets compared one by one."""

from __future__ import annotations

import base64
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetpulse.llm.alignment import align_texts, aligned, with_link_counts
from fleetpulse.llm.vocabulary import vocabulary_file

TEXTS = [
    None,
    "",
    " ",
    "word",
    "Two  spaces,\n new lines \n\n and\ttabs.  ",
    "naïve Ünïcode 漢字 😀 x́ text",
    "a ▁ sign that stands for spaces",
    "<|endoftext|> and <s> are </s> plain <0x0A> text",
    " leading space",
    "nul\x00 and \x1c separators \x85   wide",
    "1234567 89, 'tis don't WE'LL " * 40,
]


@pytest.fixture(scope="module")
def files():
    return vocabulary_file("byte_bpe_50k.tiktoken"), vocabulary_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def by_comparing(files):
    """Groups and links of one text, from whole texts and their tokens' bytes."""
    first = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    with open(files[0], "rb") as lines:
        spelled = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}

    def align(text):
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [spelled[k] for k in a]
        bytes_b = [bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode() for k in b]
        if not text or b"".join(bytes_a) != b"".join(bytes_b) or b"".join(bytes_a) != (" " + text).encode():
            return 0, 0, "", []
        groups, links, at_a, at_b, left, right = [], [], 0, 0, [], []
        end_a = end_b = 0
        while at_a < len(a) or at_b < len(b):
            if end_a <= end_b:
                end_a, left, at_a = end_a + len(bytes_a[at_a]), [*left, a[at_a]], at_a + 1
            else:
                end_b, right, at_b = end_b + len(bytes_b[at_b]), [*right, b[at_b]], at_b + 1
            if end_a == end_b:
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                links.append((left[-1], right[-1]))
                left, right = [], []
        return len(a), len(b), ";".join(groups), links

    return align


def random_texts(count):
    rng = random.Random(3)
    signs = ["a", "the", "ing", " ", " ", "  ", "\n", "é", "漢", "7", ".", "'s", "▁", "\x1f", "　", "Straße"]
    return ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(count)]


def test_each_text_against_comparing(files, by_comparing):
    texts = TEXTS + random_texts(600)
    for text, found in zip(texts, align_texts(texts, *files).to_pylist(), strict=True):
        n_a, n_b, groups, links = by_comparing(text)
        assert (found["n_a"], found["n_b"], found["groups"]) == (n_a, n_b, groups), repr(text)
        assert found["n_links"] == found["n_groups"] == len(links)
        assert {(p["a"], p["b"]): p["links"] for p in found["pairs"]} == Counter(links)


@pytest.mark.parametrize("common_pairs", [0, 20, 100_000])
def test_counts_over_all_documents(spark, files, by_comparing, common_pairs):
    """However many pairs are looked up in the tasks, and with repeated and missing ids."""
    texts = TEXTS + random_texts(50) + ["word word", "word"]
    docs = spark.createDataFrame([(k % 40 or None, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, pairs string")
    links = [by_comparing(text)[3] for text in texts]
    counts = Counter(pair for found in links for pair in found)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = Counter(
        (k % 40 or None, len(found), sum(counts[p] == most[p[1]] for p in found), sum(counts[p] for p in found)) for k, found in enumerate(links)
    )
    rows = with_link_counts(aligned(docs, *files).drop("groups"), common_pairs).select("doc_id", "n_links", "n_best", "count_sum").collect()
    assert Counter(map(tuple, rows)) == expected
    assert with_link_counts(aligned(docs.limit(0), *files)).count() == 0
