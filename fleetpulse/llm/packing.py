"""Pack tokenized documents into as few fixed-length training sequences as possible.

Best-fit decreasing puts each piece, longest first, into the open sequence with
the least room that still fits it. Pieces of equal length are interchangeable,
so the packing is decided on the number of pieces of each length: at most
``capacity`` numbers, however large the corpus is. A segment tree over the
remaining capacities finds the tightest open sequences. The decisions come back
as runs ("pieces 500 to 799 of length 120 go to sequences 40 to 339, at offset
900"), and Spark places every piece by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.llm.batches import limit_batches
from fleetpulse.llm.vocabulary import vocabulary_file
from fleetpulse.plans.publish import materialize
from fleetpulse.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 2
# Strings that the tokenizer of byte_bpe_50k takes for a token of their own.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# Pieces ranked together in one window group.
GROUP_ROWS = 100_000
# Bytes of token ids handed back to Spark at a time.
OUTPUT_BYTES = 8_000_000
# How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space so long that looking ahead from its end could exhaust the pattern's stack.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


class Run(NamedTuple):
    """Pieces ``first_rank`` to ``end_rank - 1`` of one size lie in consecutive sequences, at one offset."""

    size: int
    first_rank: int
    end_rank: int
    first_sequence: int
    offset: int


class OpenSequences:
    """Sequences with room left, by remaining capacity, under a segment tree of which capacities occur."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.occurs = [False] * (2 * self.width)
        self.groups: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.groups[room].append((first, count))
            self._mark(room, True)

    def take(self, room: int) -> tuple[int, int]:
        group = self.groups[room].pop()
        if not self.groups[room]:
            self._mark(room, False)
        return group

    def tightest(self, size: int) -> int | None:
        """The smallest remaining capacity of at least ``size`` that occurs."""
        node = self.width + size
        while not self.occurs[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node + (not self.occurs[2 * node])
        return node - self.width

    def _mark(self, room: int, occurs: bool) -> None:
        node = self.width + room
        self.occurs[node] = occurs
        while node > 1:
            node >>= 1
            self.occurs[node] = self.occurs[2 * node] or self.occurs[2 * node + 1]


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing over ``counts`` (pieces by size, 1 to ``capacity``)."""
    runs, is_open, sequences = [], OpenSequences(capacity), 0
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            room = is_open.tightest(size)
            if room is None:
                room = capacity
                first, count = sequences, -(-left // (capacity // size))
                sequences += count
            else:
                first, count = is_open.take(room)
            # The tightest sequence stays the tightest until no further piece of this size fits.
            each = room // size
            full = min(count, left // each)
            rest = min(left - full * each, each) if full < count else 0
            for layer in range(each):
                here = full + (layer < rest)
                if here:
                    runs.append(Run(size, rank, rank + here, first, capacity - room + layer * size))
                    rank += here
            is_open.add(room - each * size, first, full)
            if rest:
                is_open.add(room - rest * size, first + full, 1)
            is_open.add(room, first + full + bool(rest), count - full - bool(rest))
            left -= full * each + rest
    return runs


def best_fit_pack(items: DataFrame, size: str, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``items`` by its ``size``.

    Offsets in a sequence are gapless from 0. Repeated rows are packed one by
    one. Rows whose size is null, below 1 or above ``capacity`` stay, with nulls.
    Columns of ``items`` called ``sequence_id`` or ``offset`` are replaced.
    ``items`` is read more than once, so pass a table or something cheap.
    """
    spark = items.sparkSession
    items = items.drop("sequence_id", "offset")
    columns = items.columns
    fits = F.col(size).between(1, capacity)
    counts = {r[0]: r[1] for r in items.where(fits).groupBy(F.col(size).cast("int")).count().collect()}
    runs = spark.createDataFrame(
        best_fit_runs(counts, capacity),
        "_size int, _from long, _to long, _sequence long, _offset long",
    )
    groups = 1 + sum(counts.values()) // GROUP_ROWS
    dealt = items.withColumns({"_hash": F.xxhash64(*columns), "_size": F.when(fits, F.col(size).cast("int"))})
    dealt = dealt.withColumn("_group", F.pmod("_hash", F.lit(groups)).cast("int"))
    before = Window.partitionBy("_size").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.where("_size IS NOT NULL")
        .groupBy("_size", "_group")
        .count()
        .select("_size", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("_size", "_group").orderBy("_hash")
    ranked = (
        dealt.withColumn("_row", F.row_number().over(within))
        .join(starts, ["_size", "_group"], "left")
        .withColumn("_rank", F.col("_start") + F.col("_row") - 1)
        .withColumnRenamed("_size", "_own")
    )
    # The runs are bounded by the capacity, not by the data.
    placed = ranked.join(F.broadcast(runs), F.expr("_own = _size AND _rank >= _from AND _rank < _to"), "left")
    return placed.select(
        *columns,
        (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"),
        F.col("_offset").alias("offset"),
    )


@cache
def encoder(vocabulary: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """Byte-level BPE from a rank file, loaded once per Python process."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str, vocabulary: str, special: dict[str, int] | None = None) -> array:
    """Ids of a whole text. Strings in ``special`` get their id there; without it they are plain text.

    Very long white space is encoded apart: all of it is one piece, but for its
    last character, which goes with the text behind it.
    """
    ids, at, encode = array("I"), 0, encoder(vocabulary).encode_ordinary
    if special and any(name in text for name in special):
        for part in re.split(f"({'|'.join(map(re.escape, special))})", text):
            ids.extend([special[part]] if part in special else token_ids(part, vocabulary))
        return ids
    for space in LONG_SPACE.finditer(text):
        start, end = space.start(), space.end() - (space.end() < len(text))
        ids.extend(encode(text[at:start]))
        ids.extend(encoder(vocabulary, r"\s+").encode_ordinary(text[start:end]))
        at = end
    ids.extend(encode(text[at:]))
    return ids


def token_pieces(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    doc_id: str = "doc_id",
    text: str = "text",
    special: dict[str, int] | None = None,
) -> DataFrame:
    """Tokenize whole texts (with ``special`` as in :func:`token_ids`) and cut only those longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids``; ``ids`` are the token ids as
    little-endian unsigned 32-bit numbers. Each document ends with ``end_id``; a
    null text is an empty one. All pieces of a cut document but the first are full.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, waiting = [], 0
            for key, body in zip(batch["doc_id"], batch["text"], strict=True):
                tokens = token_ids(body or "", vocabulary, special)
                tokens.append(end_id)
                start, end = 0, (len(tokens) - 1) % capacity + 1
                piece = 0
                while start < len(tokens):
                    rows.append((key, piece, start, end - start, tokens[start:end].tobytes()))
                    piece, start, end = piece + 1, end, end + capacity
                waiting += 4 * len(tokens)
                if waiting > OUTPUT_BYTES:
                    yield pd.DataFrame(rows, columns=names)
                    rows, waiting = [], 0
            yield pd.DataFrame(rows, columns=names)

    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType)])
    schema = T.StructType(schema.fields + T.StructType.fromDDL("piece int, start long, length long, ids binary").fields)
    names = schema.fieldNames()
    limit_batches()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(cut, schema)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, special: dict[str, int] | None = None) -> DataFrame:
    """Packed sequences with their token ids: one row per piece, as in :func:`token_pieces`, and its place."""
    return best_fit_pack(materialize(token_pieces(docs, vocabulary, capacity, special=special), "pieces"), "length", capacity)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum in place of its token ids."""
    pieces = token_pieces(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"), special=SPECIAL_TOKENS)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return best_fit_pack(materialize(digests, "pieces"), "length", SEQUENCE_TOKENS)
