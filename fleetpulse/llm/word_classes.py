"""Score texts by a bigram model over word classes, learned from the texts themselves.

Exchange clustering puts each word into the class that makes the corpus most likely,
given the classes of all other words. What a text gets is the probability of each
class after the one before, times that of the word within its class.

Frequent words are classed one by one, all others together with those that end alike,
so that every word has a class, also one never seen. Words and word pairs are counted by Spark over
all texts. A sweep over the pairs then moves words in parallel, half of them at a time.

The counts of the most frequent words go to every task. Each of the others is rare by
definition, so Spark joins their counts by word without a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.batches import limit_batches
from fleetpulse.plans.publish import materialize
from fleetpulse.sources.tables import read_table

CLASSES = 100
SWEEPS = 10
# Words whose counts every task gets, and those among them that are classed one by one.
FREQUENT_WORDS = 300_000
CLASSED_WORDS = 30_000
LEAST_COUNT = 10
# Counts that a task gathers before it hands them on.
HELD_COUNTS = 1_000_000
# Words end in one of 65,536 pairs of bytes. The end of a text is an item of its own.
END = CLASSED_WORDS + (1 << 16)
# Arrow types of a text's sums, and of what its rarer words add.
SUMS = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
RARE = [pa.binary(), pa.int64(), pa.int32()]
RARE_FIELDS = ["_row", "word", "class"]


class ClassModel(NamedTuple):
    """What scoring needs. Item numbers stand for frequent words, endings and the end of a text."""

    counts: DataFrame  # word, count: all words
    frequent: pa.Array  # words by rank
    frequent_counts: np.ndarray
    items: np.ndarray  # by rank
    class_of: np.ndarray  # by item
    transitions: np.ndarray  # log10 probabilities, from class to class
    within: np.ndarray  # by class, log10 of a word's probability in it, without the word's own count
    unseen: np.ndarray  # by class, log10 of the probability that a word of it is new
    texts: int
    tokens: int  # with one end for each text
    distinct: int


class Words(NamedTuple):
    """The words of several texts, one after the other, and which text each is from."""

    words: pa.Array
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Runs of anything but ASCII white space, with ASCII letters as small ones."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        words, found = split.flatten(), pc.list_parent_indices(split)
        real = pc.greater(pc.binary_length(words), 0)
        return cls(words.filter(real).cast(pa.binary()), found.filter(real).to_numpy().astype(np.int64))

    def ranks_and_items(self, frequent: pa.Array, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the words (-1: not frequent) and their items; ``items`` has those of frequent words, and one more."""
        ranks = pc.fill_null(pc.index_in(self.words, frequent), -1).to_numpy().astype(np.int64)
        return ranks, np.where(ranks < 0, endings(self.words), items[ranks])

    def with_ends(self, items: np.ndarray, texts: int) -> np.ndarray:
        """The items of the words of so many texts, with an end before the first text and after each."""
        row = np.full(len(items) + texts + 1, END)
        row[np.arange(1, len(items) + 1) + self.texts] = items
        return row


def endings(words: pa.Array) -> np.ndarray:
    """The item of each word's last two bytes, or of its only one."""
    if not len(words):
        return np.zeros(0, np.int64)
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8).astype(np.int64)
    return CLASSED_WORDS + data[offsets[1:] - 1] + np.where(np.diff(offsets) > 1, data[offsets[1:] - 2] << 8, 0)


def count_words(texts: DataFrame) -> DataFrame:
    """``word, count`` over the only column of ``texts``."""

    def merged(held: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = pa.concat_tables(held).group_by("word").aggregate([("count", "sum")])
        return sums.select(["word", "count_sum"]).rename_columns(["word", "count"]).to_batches()

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [pa.table({"word": pa.array([], pa.binary()), "count": pa.array([], pa.int64())})]
        for batch in batches:
            held.append(pa.table(Words.of(batch.column(0)).words.value_counts().flatten(), ["word", "count"]))
            if sum(map(len, held)) > HELD_COUNTS:
                yield from merged(held)
                held = held[:1]
        yield from merged(held)

    limit_batches()
    return texts.mapInArrow(count_all, "word binary, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


def count_pairs(texts: DataFrame, frequent: pa.Array, items: np.ndarray) -> DataFrame:
    """``before, item, count`` of neighbouring items. A text begins behind the end of another."""
    known = texts.sparkSession.sparkContext.broadcast((frequent, items))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.of(batch.column(0))
            flat = words.with_ends(words.ranks_and_items(*known.value)[1], len(batch))
            pairs, counts = np.unique(flat[:-1] * (END + 1) + flat[1:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "count"])

    limit_batches()
    summed = texts.mapInArrow(count, "pair bigint, count bigint").groupBy("pair").agg(F.sum("count").alias("count"))
    return summed.select(F.expr(f"int(pair div {END + 1})").alias("before"), F.expr(f"int(pair % {END + 1})").alias("item"), "count")


def class_pairs(pairs: DataFrame, class_of: np.ndarray) -> np.ndarray:
    """How often each class follows each other one."""
    size = int(class_of[END]) + 1
    known = pairs.sparkSession.sparkContext.broadcast(class_of)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size * size, np.int64)
        for batch in batches:
            before, item, count = (column.to_numpy() for column in batch.columns)
            np.add.at(sums, known.value[before] * size + known.value[item], count)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums[cells])], ["cell", "count"])

    sums = np.zeros(size * size)
    for cell, count in pairs.mapInArrow(add, "cell bigint, count bigint").groupBy("cell").agg(F.sum("count")).collect():
        sums[cell] = count
    return sums.reshape(size, size)


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


class Neighbours(NamedTuple):
    """How often each class follows and precedes an item, and how often the item follows itself."""

    after: np.ndarray
    before: np.ndarray
    itself: int

    def count_in(self, pairs: np.ndarray, own: int, times: int) -> None:
        """Add the item's pairs to the counts of class ``own``, or take them out with ``times`` -1."""
        pairs[own] += times * self.after
        pairs[:, own] += times * self.before
        pairs[own, own] += times * self.itself


def best_class(rest: np.ndarray, own: int, item: Neighbours) -> int:
    """The class in which an item makes the corpus most likely, all else being equal.

    ``rest`` counts class pairs without those of the item, which is in class ``own``. The
    last class is the end of a text and takes no items.
    """
    after, before, itself = item
    follows, leads = np.flatnonzero(after), np.flatnonzero(before)
    old, new = rest[:, follows], rest[leads]
    gain = (_x_log_x(old + after[follows]) - _x_log_x(old)).sum(axis=1)
    gain += (_x_log_x(new + before[leads, None]) - _x_log_x(new)).sum(axis=0)
    # Pairs within the class count both ways at once.
    within = rest.diagonal()
    gain += _x_log_x(within + after + before + itself) + _x_log_x(within) - _x_log_x(within + after) - _x_log_x(within + before)
    # Totals of the classes without the item, which its neighbours keep wherever it goes.
    for total, more in ((rest.sum(axis=1) + before, after.sum() + itself), (rest.sum(axis=0) + after, before.sum() + itself)):
        gain -= _x_log_x(total + more) - _x_log_x(total)
    best = int(np.argmax(gain[:-1]))
    return best if gain[best] > gain[own] + 1e-6 else own


def exchange(contexts: DataFrame, pairs: np.ndarray, class_of: np.ndarray, turn: int) -> dict[int, int]:
    """New classes of the items that a sweep moves: every other one, by turns.

    Each task sees its own moves at once, and those of other tasks in the next sweep.
    """
    known = contexts.sparkSession.sparkContext.broadcast((pairs, class_of))

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, class_of = (x.copy() for x in known.value)
        for batch in batches:
            moved = []
            for item, around in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                other, count = (column.to_numpy() for column in around.values.flatten())
                follows, other = other >= 0, np.where(other >= 0, other, -1 - other)
                itself = other == item
                sides = (np.bincount(class_of[other[s]], count[s], len(pairs)) for s in (follows & ~itself, ~follows & ~itself))
                neighbours, own = Neighbours(*sides, count[follows & itself].sum()), class_of[item]
                neighbours.count_in(pairs, own, -1)
                best = best_class(pairs, own, neighbours)
                neighbours.count_in(pairs, best, 1)
                if best != own:
                    class_of[item] = best
                    moved.append((item, best))
            columns = np.array(moved, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "class"])

    movable = contexts.where((F.col("item") % 2 == turn % 2) & (F.col("item") != END))
    # Bounded by the number of items.
    return {row[0]: row[1] for row in movable.mapInArrow(move, "item bigint, class bigint").collect()}


def learn_classes(
    texts: DataFrame, classes: int = CLASSES, sweeps: int = SWEEPS, frequent_words: int = FREQUENT_WORDS, classed_words: int = CLASSED_WORDS
) -> ClassModel:
    """Learn from all rows of ``texts``, which has one column."""
    counts = materialize(count_words(texts), "words")
    n_texts = texts.count()
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("count"), "word").limit(frequent_words).toArrow()
    frequent_counts = top["count"].to_numpy()
    frequent = pa.array(top["word"].to_pylist(), pa.binary())
    own = min(classed_words, CLASSED_WORDS, int((frequent_counts >= LEAST_COUNT).sum()))
    items = np.append(np.where(np.arange(len(frequent)) < own, np.arange(len(frequent)), endings(frequent)), END)

    pairs = materialize(count_pairs(texts, frequent, items), "word-pairs")
    # Items after this one as they are, those before it as -1, -2, ...
    around = pairs.select(F.col("before").alias("of"), F.col("item").alias("other"), "count").unionByName(
        pairs.select(F.col("item").alias("of"), (-1 - F.col("before")).alias("other"), "count")
    )
    contexts = materialize(around.groupBy(F.col("of").alias("item")).agg(F.collect_list(F.struct("other", "count"))), "contexts")

    class_of = np.arange(END + 1) % classes
    class_of[END] = classes
    seen = class_pairs(pairs, class_of)
    for turn in range(sweeps):
        for item, best in exchange(contexts, seen, class_of, turn).items():
            class_of[item] = best
        seen = class_pairs(pairs, class_of)

    size = seen.sum(axis=0)
    share = (size + 1 / len(size)) / (size.sum() + 1)
    transitions = (seen + len(size) * share) / (seen.sum(axis=1, keepdims=True) + len(size))
    # New words are expected where many words occur just once.
    once = np.zeros(len(size))
    last_bytes = F.expr("int(conv(hex(substring(word, -2)), 16, 10))")
    for ending, n in counts.where("count = 1").groupBy(last_bytes).count().collect():
        once[class_of[CLASSED_WORDS + ending]] += n
    unseen = np.where(size > 0, (once + 0.5) / (size + 1), 1)
    within = np.log10(np.where(size > 0, 1 - unseen, 1) / np.maximum(size, 1))
    return ClassModel(
        counts,
        frequent,
        frequent_counts,
        items,
        class_of,
        np.log10(transitions),
        within,
        np.log10(unseen),
        n_texts,
        tokens + n_texts,
        distinct + (n_texts > 0),
    )


def scored_texts(docs: DataFrame, model: ClassModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``doc_id``, how likely its whole text is.

    ``n_tokens`` counts words between ASCII white space and one end, ``n_known`` those that
    the model has seen. ``score`` is log10 of the text's probability by the model,
    ``base_score`` that by the words' counts alone, and ``perplexity`` that of a token.
    ASCII letters count as small ones; null texts are empty. Repeated documents stay apart.
    """
    spark = docs.sparkSession
    size = float(model.tokens + 0.5 * (model.distinct + 1))
    known = spark.sparkContext.broadcast(model._replace(counts=None))
    kind = docs.schema[doc_id].dataType.simpleString()
    fields = ["_row", "doc_id", "n_tokens", "n_known", "base_score", "score", "word", "times", "class"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = known.value
        for batch in batches:
            rows, ids, texts = batch.columns
            words = Words.of(texts)
            ranks, items = words.ranks_and_items(m.frequent, m.items)
            classes = m.class_of[words.with_ends(items, len(texts))]
            seen, ends = ranks >= 0, np.arange(len(texts))
            times = m.frequent_counts[ranks[seen]]
            text_of = np.concatenate([words.texts[seen], ends])
            counts = np.append(times, np.full(len(texts), m.texts))
            # Words and ends alike follow something.
            likely = m.transitions[classes[:-1], classes[1:]]
            owner = np.repeat(ends, np.bincount(words.texts, minlength=len(texts)) + 1)
            own_class = m.class_of[items]
            sums = [
                np.bincount(owner, minlength=len(texts)),
                np.bincount(text_of[counts > 0], minlength=len(texts)),
                np.bincount(text_of, np.log10((counts + 0.5) / size), len(texts)),
                np.bincount(owner, likely, len(texts)) + np.bincount(words.texts[seen], m.within[own_class[seen]] + np.log10(times), len(texts)),
            ]
            columns = [rows, ids] + [pa.array(c, t) for c, t in zip(sums, SUMS, strict=True)]
            yield pa.RecordBatch.from_arrays(columns + [pa.nulls(len(rows), t) for t in RARE], fields)
            rare = pa.table([rows.take(pa.array(words.texts[~seen])), words.words.filter(pa.array(~seen)), pa.array(own_class[~seen], pa.int32())], RARE_FIELDS)
            for part in rare.group_by(RARE_FIELDS).aggregate([([], "count_all")]).to_batches():
                empty = [pa.nulls(len(part), t) for t in (ids.type, *SUMS)]
                columns = [part.column(c) for c in ("_row", "word", "count_all", "class")]
                yield pa.RecordBatch.from_arrays([columns[0], *empty, *columns[1:]], fields)

    limit_batches()
    texts = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    parts = texts.mapInArrow(
        score,
        f"_row bigint, doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double, word binary, times bigint, class int",
    )
    # Rows without a word get a key each, which no word equals, so that they don't meet in one task.
    keyed = parts.withColumn("_key", F.expr("coalesce(word, encode(concat(' ', _row), 'utf-8'))"))
    classes = spark.createDataFrame(
        [(k, float(a), float(b)) for k, (a, b) in enumerate(zip(model.within, model.unseen, strict=True))], "class int, within double, unseen double"
    )
    joined = keyed.join(model.counts.withColumnRenamed("word", "_key"), "_key", "left").join(F.broadcast(classes), "class", "left")
    added = joined.select(
        "_row",
        "doc_id",
        "n_tokens",
        F.expr("coalesce(n_known, if(count > 0, times, 0))").alias("n_known"),
        F.coalesce("base_score", F.col("times") * F.log10((F.coalesce("count", F.lit(0)) + 0.5) / size)).alias("base_score"),
        F.expr("coalesce(score, times * coalesce(within + log10(count), unseen))").alias("score"),
    )
    sums = added.groupBy("_row").agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
    return sums.drop("_row").withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def held_out(doc_id: str | Column, parts: int = 5) -> Column:
    """Whether a document is kept from learning: every fifth or so, by its id. Documents without one are learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 1, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's text is, by a model of the documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = learn_classes(docs.where(~held_out("doc_id")).select("text"))
    scores = scored_texts(docs, model).withColumns({"held_out": held_out("doc_id"), "train_tokens": F.lit(model.tokens).cast("long")})
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
