"""Align the tokens of two tokenizers: where both end at the same byte, their tokens are linked.

Each batch of texts goes through Arrow: lists of token ids are flattened beside the
numbers of their documents, running sums within each document give every token's end, a
hash join on document and end links the two tokenizers, and grouping counts the links of
every pair of ids. Spark adds these counts up over all texts, and then tells each
document how common its links are.

The most common pairs go to every task. Each of the others is rare by
definition, so Spark joins them by pair without a hot key.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.batches import limit_batches
from fleetpulse.llm.packing import encoder, token_ids
from fleetpulse.llm.vocabulary import vocabulary_file
from fleetpulse.plans.publish import materialize
from fleetpulse.sources.tables import read_table

# Characters aligned at a time, and pairs whose counts every task gets.
SLICE_CHARACTERS = 1_500_000
COMMON_PAIRS = 200_000
# Longer units may hold very long white space, which needs care.
LONG_UNIT = 5000
# A space inside the text and behind a character that isn't white space: no token of either tokenizer goes across its front.
UNIT_BORDER = re.compile(r"(?<=\S) (?!\Z)")
# What stands before an id in a document's groups: nothing, another group, another token, the other tokenizer.
SEPARATORS = ["", ";", ",", "|"]
NONE, GROUP, TOKEN, SIDE = range(4)

ALIGNED = """n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,
             pairs array<struct<a: int, b: int, links: bigint>>"""


@cache
def _byte_tokens(vocabulary: str) -> pa.Array:
    """Bytes of every id in a rank file."""
    with open(vocabulary, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return pa.array([ranks.get(k, b"") for k in range(max(ranks) + 1)], pa.binary())


@cache
def _piece_model(model: str) -> tuple[sentencepiece.SentencePieceProcessor, pa.Array]:
    """The tokenizer and the bytes of its pieces."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    names = [pieces.id_to_piece(k) for k in range(pieces.get_piece_size())]
    spelled = [bytes([int(n[3:5], 16)]) if pieces.is_byte(k) else n.replace("▁", " ").encode() for k, n in enumerate(names)]
    return pieces, pa.array(spelled, pa.binary())


@cache
def _numbers(size: int) -> pa.Array:
    """Every id in decimal, after every separator."""
    return pa.array([f"{before}{k}" for before in SEPARATORS for k in range(size)], pa.string())


def _lists(rows: list) -> pa.ListArray:
    """Like ``pa.array``, faster for many short lists of ids."""
    offsets = np.cumsum([0] + [len(row) for row in rows])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.fromiter(chain.from_iterable(rows), np.int32, offsets[-1])))


def _spelled(lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, tokens.take(lists.values)), b"")


def _token_table(lists: pa.ListArray, unit: np.ndarray, doc: np.ndarray, tokens: pa.Array, name: str) -> pa.Table:
    """Tokens of the units in their order, with document, end byte in it and place."""
    found = lists.take(pa.array(unit))
    ids = found.flatten()
    docs = doc[pc.list_parent_indices(found).to_numpy()]
    ends = np.cumsum(pc.binary_length(tokens).to_numpy()[ids.to_numpy()], dtype=np.int64)
    first = np.flatnonzero(np.diff(docs, prepend=-1))
    before = np.concatenate([[0], ends])[first]
    ends -= np.repeat(before, np.diff(np.append(first, len(docs))))
    return pa.table({"doc": docs, "end": ends, name: ids, f"at_{name}": np.arange(len(docs))})


def _written_groups(a: pa.Table, b: pa.Table, links: pa.Table, n_docs: int, size: int) -> pa.Array:
    """Per document its groups as text; ``links`` in order close one group each."""
    last_a, last_b = links["at_a"].to_numpy(), links["at_b"].to_numpy()
    in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    new_doc = np.diff(links["doc"].to_numpy(), prepend=-1) != 0
    place_a = np.arange(a.num_rows) + np.repeat(last_b + 1 - in_b, in_a)
    place_b = np.arange(b.num_rows) + np.repeat(last_a + 1, in_b)
    before_a, before_b = np.full(a.num_rows, TOKEN), np.full(b.num_rows, TOKEN)
    before_a[last_a + 1 - in_a] = np.where(new_doc, NONE, GROUP)
    before_b[last_b + 1 - in_b] = SIDE
    written, docs = np.empty((2, a.num_rows + b.num_rows), np.int64)
    for table, name, place, before in ((a, "a", place_a, before_a), (b, "b", place_b, before_b)):
        written[place] = before * size + table[name].to_numpy()
        docs[place] = table["doc"].to_numpy()
    offsets = np.searchsorted(docs, np.arange(n_docs + 1))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), _numbers(size).take(pa.array(written))), "")


def align_texts(texts: list[str | None], vocabulary: str, model: str) -> pa.StructArray:
    """One ``ALIGNED`` struct for each text."""
    pieces, tokens_b = _piece_model(model)
    tokens_a = _byte_tokens(vocabulary)
    split = [UNIT_BORDER.split(text) if text else [] for text in texts]
    doc = np.repeat(np.arange(len(texts)), [len(units) for units in split])
    units = pa.array([unit for units in split for unit in units], pa.string()).dictionary_encode()
    different, unit = units.dictionary.to_pylist(), units.indices.to_numpy()
    encode = encoder(vocabulary).encode_ordinary
    lists_a = _lists([encode(" " + text) if len(text) < LONG_UNIT else token_ids(" " + text, vocabulary) for text in different])
    lists_b = _lists(pieces.encode(different, num_threads=1))

    # Texts that a tokenizer doesn't spell out again have no tokens.
    spaced = pa.array([b" " + text.encode() for text in different], pa.binary())
    faithful = pc.and_(pc.equal(_spelled(lists_a, tokens_a), spaced), pc.equal(_spelled(lists_b, tokens_b), spaced))
    lost = np.zeros(len(texts), bool)
    lost[doc[~np.asarray(faithful, bool)[unit]]] = True
    unit, doc = unit[~lost[doc]], doc[~lost[doc]]

    a, b = _token_table(lists_a, unit, doc, tokens_a, "a"), _token_table(lists_b, unit, doc, tokens_b, "b")
    links = a.join(b, ["doc", "end"], join_type="inner", use_threads=False).sort_by("at_a")
    pairs = links.group_by(["doc", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc")
    starts = np.searchsorted(pairs["doc"].to_numpy(), np.arange(len(texts) + 1))
    pair = pa.StructArray.from_arrays([pairs[c].combine_chunks() for c in ("a", "b", "count_all")], ["a", "b", "links"])
    n_a, n_b, n_links = (pa.array(np.bincount(t["doc"].to_numpy(), minlength=len(texts))) for t in (a, b, links))
    return pa.StructArray.from_arrays(
        [
            n_a,
            n_b,
            n_links,
            n_links,
            _written_groups(a, b, links, len(texts), max(len(tokens_a), len(tokens_b))),
            pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pair),
        ],
        ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs"],
    )


def aligned(docs: DataFrame, vocabulary: str, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``doc_id``, how its tokens align, and which ids are linked how often.

    ``vocabulary`` is a rank file of byte-level BPE (A), ``model`` a sentencepiece model
    that adds a space in front (B). Strings of special tokens are plain text. ``groups``
    lists the ids between the bytes where tokens of both end, such as ``1,2|7;3|8,9``.
    Null and empty texts, and those a tokenizer doesn't spell out again, have no
    tokens: zeros, and empty groups.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy()
            part = np.cumsum(lengths) // SLICE_CHARACTERS
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if end > start:
                    found = align_texts(texts[start:end].to_pylist(), vocabulary, model)
                    yield pa.RecordBatch.from_arrays([ids[start:end], *found.flatten()], ["doc_id", *[f.name for f in found.type]])

    limit_batches()
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(align, f"doc_id {kind}, {ALIGNED}")


def pair_counts(found: DataFrame) -> DataFrame:
    """How many links of all documents hold each pair ``a, b``: ``links``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.Table.from_struct_array(batch.column(0).flatten())
            sums = pairs.group_by(["a", "b"], use_threads=False).aggregate([("links", "sum")])
            yield from sums.rename_columns(["a", "b", "links"]).to_batches()

    limit_batches()
    partial = found.select("pairs").mapInArrow(count, "a int, b int, links bigint")
    return partial.groupBy("a", "b").agg(F.sum("links").alias("links"))


def with_link_counts(found: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Replace ``pairs`` by how common each document's links are among all documents.

    ``count_sum`` adds up the counts of the links' pairs. ``n_best`` is the number of
    links whose ``a`` is the one most often linked to their ``b``, ties included.
    ``found`` is read more than once, so pass a table. Repeated documents stay apart.
    """
    spark = found.sparkSession
    numbered = materialize(found.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = materialize(pair_counts(numbered), "pair-counts")
    # Bounded by the vocabulary, and by the parameter.
    best = {b: links for b, links in counts.groupBy("b").agg(F.max("links")).toLocalIterator()}
    most = np.zeros(max(best, default=0) + 1, np.int64)
    most[list(best)] = list(best.values())
    common = counts.orderBy(F.desc("links"), "a", "b").limit(common_pairs).toPandas()
    key = (common["a"].to_numpy(np.int64) << 32) + common["b"].to_numpy(np.int64)
    order = np.argsort(key)
    known = spark.sparkContext.broadcast((np.append(key[order], -1), np.append(common["links"].to_numpy(np.int64)[order], 0), most))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, links, most = known.value
        for batch in batches:
            row, pairs = batch.columns
            a, b, n = (x.to_numpy() for x in pairs.flatten().flatten())
            wanted = (a.astype(np.int64) << 32) + b
            at = np.searchsorted(keys[:-1], wanted)
            here = keys[at] == wanted
            count = np.where(here, links[at], 0)
            sums = [np.concatenate([[0], np.cumsum(x)]) for x in (n * count, n * (here & (count == most[b])), ~here)]
            ends = np.cumsum(np.append(0, pc.list_value_length(pairs).to_numpy()))
            total, n_best, others = (np.diff(s[ends]) for s in sums)
            rare = pa.StructArray.from_arrays([pa.array(x[~here]) for x in (a, b, n)], ["a", "b", "n"])
            rare = pa.ListArray.from_arrays(pa.array(np.cumsum(np.append(0, others)), pa.int32()), rare)
            yield pa.RecordBatch.from_arrays([row, pa.array(n_best), pa.array(total), rare], ["_row", "n_best", "count_sum", "rare"])

    looked_up = numbered.select("_row", "pairs").mapInArrow(
        look_up, "_row bigint, n_best bigint, count_sum bigint, rare array<struct<a: int, b: int, n: bigint>>"
    )
    looked_up = materialize(looked_up, "link-counts")
    highest = counts.groupBy("b").agg(F.max("links").alias("most"))
    rare = looked_up.select("_row", F.inline("rare")).join(counts, ["a", "b"]).join(F.broadcast(highest), "b")
    rare = rare.select("_row", F.expr("if(links = most, n, 0)").alias("n_best"), F.expr("n * links").alias("count_sum"))
    sums = looked_up.drop("rare").unionByName(rare).groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return numbered.drop("pairs").join(sums, "_row").drop("_row")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece tokenizer align in every document."""
    docs = read_table(spark, folder, "documents")
    found = aligned(docs, vocabulary_file("byte_bpe_50k.tiktoken"), vocabulary_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = with_link_counts(found.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
