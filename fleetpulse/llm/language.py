"""Identify languages word by word, in text that may switch between them.

A linear-chain conditional random field scores each word by its affixes, its
letter trigrams and a lexicon of short words, and each step between words by a
learned transition. Forward-backward gives every word a probability per
language; a document's language is the one with the largest share of its words.

Features are looked up by hash in one weight table, so that whole batches of
text are scored in a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.batches import text_udf
from fleetpulse.sources.tables import read_table

UNDETERMINED = "und"
# The model learns from up to this many passages of each language, of so many characters.
SAMPLE_PASSAGES = 900
PASSAGE_CHARS = 3_000
# Words in one chain (longer texts have several, linked), and words of one document in a row while learning, so that switches are seen.
CHAIN = 64
# Smaller changes of a probability don't matter to the words after.
LEAST_NEWS = 1e-5
RUN = 16
TABLE_BITS = 16
# Bytes of text scored at a time; bounds a task's memory.
BLOCK_BYTES = 500_000
EPOCHS = 6
CHAINS_PER_STEP = 1_000
RATE = 0.5

IS_LETTER = np.zeros(256, bool)
IS_LETTER[ord("a") : ord("z") + 1] = True
IS_LETTER[128:] = True
SPACE = 32


class Model(NamedTuple):
    """Languages, feature weights by language and hash, and transition scores from and to each language."""

    languages: list[str]
    weights: np.ndarray
    steps: np.ndarray


class Words(NamedTuple):
    """The words of a block of text: where they lie, and their features as places in the weight table."""

    starts: np.ndarray
    ends: np.ndarray
    trigrams: np.ndarray
    others: np.ndarray


def _place(*parts: np.ndarray) -> np.ndarray:
    mixed = np.zeros(len(parts[0]), np.uint32)
    for part in parts:
        mixed = (mixed ^ part) * np.uint32(0x9E3779B1)
    return mixed >> np.uint32(32 - TABLE_BITS)


def words_of(block: bytes) -> Words:
    """Words (runs of lower-case letters) of UTF-8 text that begins and ends with spaces."""
    raw = np.frombuffer(block, np.uint8)
    letters = IS_LETTER[raw]
    turns = np.flatnonzero(letters[1:] != letters[:-1]) + 1
    starts, ends = turns[::2], turns[1::2]
    chars = np.concatenate([np.where(letters, raw, SPACE), np.full(8, SPACE)]).astype(np.uint32)
    trigrams = _place(chars[:-8] | chars[1:-7] << 8 | chars[2:-6] << 16)
    sizes = ends - starts
    low, high = np.zeros((2, len(starts)), np.uint32)
    for i in range(4):
        low |= np.where(i < sizes, chars[starts + i], 0).astype(np.uint32) << np.uint32(8 * i)
        high |= np.where(i + 4 < sizes, chars[starts + i + 4], 0).astype(np.uint32) << np.uint32(8 * i)
    tail = np.zeros(len(starts), np.uint32)
    for i in range(3):
        tail |= np.where(i < sizes, chars[np.maximum(ends - 1 - i, 0)], 0).astype(np.uint32) << np.uint32(8 * i)
    kind = np.ones(len(starts), np.uint32)
    lexicon = np.where(sizes <= 8, _place(low, high, kind), _place(kind * 2))
    others = np.stack([_place(low & 0xFFFFFF, kind * 3), _place(tail, kind * 4), lexicon])
    return Words(starts, ends, trigrams, others)


def word_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """Feature score of every word in every language."""
    out = np.empty((len(words.starts), len(weights)), np.float32)
    spans = np.stack([words.starts - 1, words.ends - 1], axis=1).ravel()
    for i, row in enumerate(weights):
        sums = np.add.reduceat(row[words.trigrams], spans)[::2] if len(spans) else 0
        out[:, i] = sums + row[words.others].sum(axis=0)
    return out


def _messages(local: np.ndarray, real: np.ndarray, moves: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each word learns from those before it, and the same with its own scores.

    Nothing is learned from words that a chain doesn't have. A ``linked`` chain learns from the
    one before it as if both were one: its words are done again for as long as that changes anything,
    which it soon doesn't, as words far back hardly matter.
    """
    learned, known = np.ones_like(local), np.empty_like(local)
    for t in range(len(local)):
        if t:
            learned[t] = np.where(real[t - 1, :, None], known[t - 1] @ moves, 1)
        now = learned[t] * local[t]
        known[t] = now / now.sum(axis=1, keepdims=True)
    told = np.ones(local.shape[1:], local.dtype)
    after = np.flatnonzero(linked)
    while len(after):
        news = known[-1, after - 1] @ moves
        news /= news.sum(axis=1, keepdims=True)
        again = np.abs(news - told[after]).max(axis=1) > LEAST_NEWS
        chains, news = after[again], news[again]
        if not len(chains):
            break
        told[chains] = news
        for t in range(len(local)):
            if t:
                news = np.where(real[t - 1, chains, None], known[t - 1, chains] @ moves, 1)
            now = news * local[t, chains]
            now /= now.sum(axis=1, keepdims=True)
            changed = np.abs(now - known[t, chains]).max(axis=1) > LEAST_NEWS
            learned[t, chains], known[t, chains] = news, now
            chains = chains[changed]
            if not len(chains):
                break
    return learned, known


def posteriors(
    scores: np.ndarray, real: np.ndarray, steps: np.ndarray, counts_steps: bool = False, linked: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray | None]:
    """Forward-backward over chains.

    ``scores`` is word x chain x language; ``real`` marks the words that chains
    have, and ``linked`` the chains that go on from the one before. Returns each word's probabilities and,
    if asked, the expected number of steps from each language to each other within chains.
    """
    local = np.where(real[:, :, None], np.exp(scores - scores.max(axis=2, keepdims=True)), 1)
    moves = np.exp(steps).astype(local.dtype)
    linked = np.zeros(local.shape[1], bool) if linked is None else linked
    forward = _messages(local, real, moves, linked)[1]
    # Backward is the same from the other end: the chain after comes before.
    other_end = np.roll(linked[::-1], 1)
    backward = _messages(local[::-1, ::-1], real[::-1, ::-1], moves.T, other_end)[0][::-1, ::-1]
    chances = forward * backward
    chances /= chances.sum(axis=2, keepdims=True)
    if not counts_steps:
        return chances, None
    after = local[1:] * backward[1:]
    whole = np.einsum("tci,ij,tcj->tc", forward[:-1], moves, after, optimize=True)
    share = real[1:] / np.maximum(whole, 1e-30)
    expected = np.einsum("tci,tcj->ij", forward[:-1] * share[:, :, None], after, optimize=True) * moves
    return chances, expected


def _chains(group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of each word in chains of up to ``CHAIN`` words that never span two groups (sorted numbers).

    Also tells for every chain whether it goes on from the one before.
    """
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[first, len(group)])
    within = np.arange(len(group)) - np.repeat(first, sizes)
    before = np.cumsum(np.r_[0, -(-sizes // CHAIN)])
    linked = np.ones(before[-1], bool)
    linked[before[:-1]] = False
    return within % CHAIN, np.repeat(before[:-1], sizes) + within // CHAIN, linked


def word_chances(words: Words, group: np.ndarray, model: Model) -> np.ndarray:
    """Probability of each language for every word; words of different groups are independent."""
    at, chain, linked = _chains(group)
    scores = np.zeros((CHAIN, len(linked), len(model.languages)), np.float32)
    scores[at, chain] = word_scores(words, model.weights)
    real = np.zeros((CHAIN, len(linked)), bool)
    real[at, chain] = True
    return posteriors(scores, real, model.steps, linked=linked)[0][at, chain]


def learn(texts: list[str], labels: list[str]) -> Model:
    """Fit the model to documents in one language each, by stochastic gradient steps (Adagrad)."""
    languages = sorted(set(labels))
    number = {language: i for i, language in enumerate(languages)}
    parsed = [words_of(b" " + text.lower().encode() + b" ") for text in texts]
    runs = [(d, w) for d, words in enumerate(parsed) for w in range(0, len(words.starts), RUN)]
    order = np.random.default_rng(0).permutation(len(runs))
    model = Model(languages, np.zeros((len(languages), 1 << TABLE_BITS), np.float32), np.zeros((len(languages),) * 2))
    seen = [np.full_like(model.weights, 1e-2), np.full_like(model.steps, 1e-2)]
    per_step = CHAINS_PER_STEP * CHAIN // RUN
    batches = [_joined(parsed, [runs[i] for i in order[at : at + per_step]], labels, number) for at in range(0, len(order), per_step)]
    for _ in range(EPOCHS):
        for words, truth in batches:
            _improve(model, seen, words, truth)
    return model


def _joined(parsed: list[Words], runs: list[tuple[int, int]], labels: list[str], number: dict[str, int]) -> tuple[Words, np.ndarray]:
    """The words of several runs as one block, and their languages."""
    starts, ends, trigrams, others, truth, at = [], [], [], [], [], 1
    for d, w in runs:
        words, part = parsed[d], slice(w, w + RUN)
        low, high = int(words.starts[part][0]), int(words.ends[part][-1])
        starts.append(words.starts[part] - low + at)
        ends.append(words.ends[part] - low + at)
        trigrams.append(words.trigrams[low - 1 : high])
        others.append(words.others[:, part])
        truth.append(np.full(len(starts[-1]), number[labels[d]]))
        at += high - low + 1
    joined = Words(np.concatenate(starts), np.concatenate(ends), np.concatenate(trigrams), np.concatenate(others, axis=1))
    return joined, np.concatenate(truth)


def _improve(model: Model, seen: list[np.ndarray], words: Words, truth: np.ndarray) -> None:
    """One gradient step: seen minus expected counts of every feature and transition."""
    at, chain, linked = _chains(np.zeros(len(truth), np.int64))
    size = len(model.languages)
    scores = np.zeros((CHAIN, len(linked), size), np.float32)
    scores[at, chain] = word_scores(words, model.weights)
    real = np.zeros((CHAIN, len(linked)), bool)
    real[at, chain] = True
    chances, expected = posteriors(scores, real, model.steps, counts_steps=True)
    missing = (np.eye(size)[truth] - chances[at, chain]) / len(truth)
    spans = words.ends - words.starts
    rows = np.repeat(np.arange(len(truth)), spans)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(spans) - spans, spans) + np.repeat(words.starts - 1, spans)
    gradient = np.empty_like(model.weights)
    for i in range(size):
        gradient[i] = np.bincount(words.trigrams[places], missing[rows, i], 1 << TABLE_BITS)
        for feature in words.others:
            gradient[i] += np.bincount(feature, missing[:, i], 1 << TABLE_BITS)
    inside = chain[1:] == chain[:-1]
    taken = np.bincount((truth[:-1] * size + truth[1:])[inside], minlength=size * size).reshape(size, size)
    for value, total, step in zip((model.weights, model.steps), seen, (gradient, (taken - expected) / len(truth)), strict=True):
        total += step * step
        value += RATE * step / np.sqrt(total)


def _blocks(texts: pd.Series) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Texts joined to blocks of about ``BLOCK_BYTES``: the bytes, where each part starts, and its row."""
    parts, starts, rows, size = [], [], [], 1
    for row, text in enumerate(texts):
        data = (text or "").lower().encode()
        at = 0
        while at < len(data):
            cut = data.find(b" ", at + BLOCK_BYTES)
            part = data[at : cut if cut >= 0 else len(data)]
            at += len(part)
            starts.append(size)
            rows.append(row)
            parts.append(part)
            size += len(part) + 1
            if size > BLOCK_BYTES:
                yield b" " + b" ".join(parts) + b" ", np.array(starts), np.array(rows)
                parts, starts, rows, size = [], [], [], 1
    if parts:
        yield b" " + b" ".join(parts) + b" ", np.array(starts), np.array(rows)


def predict(texts: pd.Series, model: Model) -> pd.DataFrame:
    """``lang``, ``score`` (its share of the words) and ``sure`` per text; ``und`` and 0 for a text without letters.

    ``sure`` is the mean probability of each word's own likeliest language, high also where languages switch.
    """
    if not model.languages:
        return pd.DataFrame({"lang": UNDETERMINED, "score": 0.0, "sure": 0.0}, index=range(len(texts)))
    totals, sure = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    for block, starts, rows in _blocks(texts):
        words = words_of(block)
        part = np.searchsorted(starts, words.starts, "right") - 1
        chances = word_chances(words, part, model)
        for i in range(len(model.languages)):
            totals[:, i] += np.bincount(rows[part], chances[:, i], len(texts))
        sure += np.bincount(rows[part], chances.max(axis=1), len(texts))
    count = totals.sum(axis=1)
    known = np.array([n > 0 and (t.isascii() or any(map(str.isalpha, t))) for n, t in zip(count, texts, strict=True)], bool)
    best = totals.argmax(axis=1)
    names = np.array([*model.languages, UNDETERMINED], dtype=object)
    shares = [np.divide(x, count, out=np.zeros(len(texts)), where=count > 0) for x in (totals.max(axis=1), sure)]
    score, sure = (np.where(known, np.minimum(share, 1), 0.0) for share in shares)
    return pd.DataFrame({"lang": names[np.where(known, best, -1)], "score": score, "sure": sure})


def label_words(text: str, model: Model) -> list[tuple[str, str, float]]:
    """Each word of one text (in lower case) with its likeliest language and that language's probability."""
    block = b" " + text.lower().encode() + b" "
    words = words_of(block)
    chances = word_chances(words, np.zeros(len(words.starts), np.int64), model)
    return [
        (block[a:b].decode(), model.languages[c.argmax()], float(c.max()))
        for a, b, c in zip(words.starts.tolist(), words.ends.tolist(), chances, strict=True)
    ]


def learn_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> Model:
    """Fit the model to a sample of the labelled documents in ``docs``; null texts and labels teach nothing.

    Of each language, up to ``SAMPLE_PASSAGES`` are drawn by hash from documents of any length.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("text"), F.lit(PASSAGE_CHARS))).alias("at")
    labelled = docs.select(F.col(doc_id).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("length(text) > 0 AND lang IS NOT NULL")
    share = F.lit(1.05 * SAMPLE_PASSAGES) / F.sum(F.ceil(F.length("text") / PASSAGE_CHARS))
    shares = labelled.groupBy("lang").agg(share.alias("share"))
    placed = labelled.select("*", at).withColumn("place", F.xxhash64("key", "at"))
    drawn = placed.join(F.broadcast(shares), "lang").where(F.pmod("place", F.lit(1 << 30)) < F.col("share") * (1 << 30))
    passages = drawn.select("key", "place", "lang", F.substring("text", F.col("at"), F.lit(PASSAGE_CHARS)).alias("text"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("place", "text"))
    rows = passages.withColumn("nth", nth).where(F.col("nth") <= SAMPLE_PASSAGES).orderBy("lang", "nth").toPandas()
    return learn(rows["text"].tolist(), rows["lang"].tolist())


def language(text: str, model: Model) -> Column:
    """``struct<lang, score, sure>`` of text column ``text``, as :func:`predict` gives it."""

    @text_udf("lang string, score double, sure double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return predict(texts, model)

    return of(F.col(text))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language. A third of the documents is held out of learning, to measure accuracy on."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
