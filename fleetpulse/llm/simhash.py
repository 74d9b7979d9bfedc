"""Group documents whose SimHash fingerprints differ in few bits.

Two fingerprints within ``n`` bits agree on at least one of ``n + 1`` blocks of
bits, so fingerprints are dealt out by each block and compared only inside a
task. There they are sorted by Gray rank, which puts codes that share long bit
patterns side by side, under an index of nested groups. A node keeps the bits
its whole group shares; two groups whose shared bits already differ too much are
dropped together, and what is left is settled one level further down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.batches import text_udf
from fleetpulse.llm.components import connected_components
from fleetpulse.plans.publish import materialize
from fleetpulse.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Distinct fingerprints compared in one task; a block value with more is cut into slices.
GROUP_CODES = 100_000
FANOUT = 8
# Group pairs opened at a time, and shingles summed at a time: bounds on a task's memory.
PAIRS_AT_ONCE = 16_384
SHINGLES_AT_ONCE = 65_536


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one whole text, unsigned.

    ASCII letters are lower-cased and words split at ASCII white space. A text
    with fewer words than a shingle is one shingle; without any words it is 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    count = max(1, len(tokens) - words + 1)
    spans = zip(starts[:count].tolist(), ends[min(words, len(tokens)) - 1 :].tolist(), strict=True)
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), "<u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        block = hashes[at : at + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of text column ``text`` as a signed 64-bit number."""

    @text_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        codes = np.fromiter((text_fingerprint(t, words) for t in texts), np.uint64, len(texts))
        return pd.Series(codes.view(np.int64))

    return of(F.col(text))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray-code order, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def close_pairs(codes: np.ndarray, max_bits: int, same: np.uint64) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``codes`` (in Gray order) within ``max_bits`` bits that agree on the bits of ``same``."""
    levels = [(codes, codes)]
    while len(levels[-1][0]) > 1:
        every, some = levels[-1]
        cuts = np.arange(0, len(every), FANOUT)
        levels.append((np.bitwise_and.reduceat(every, cuts), np.bitwise_or.reduceat(some, cuts)))
    step = np.arange(FANOUT)
    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        level, left, right = waiting.pop()
        every, some = levels[level]
        shared = ~(every[left] ^ some[left]) & ~(every[right] ^ some[right])
        differ = (every[left] ^ every[right]) & shared
        near = ((differ & same) == 0) & (np.bitwise_count(differ) <= max_bits)
        left, right = left[near], right[near]
        if level == 0:
            yield left[left < right], right[left < right]
            continue
        below = len(levels[level - 1][0])
        for at in range(0, len(left), PAIRS_AT_ONCE):
            one = left[at : at + PAIRS_AT_ONCE, None, None] * FANOUT + step[:, None]
            two = right[at : at + PAIRS_AT_ONCE, None, None] * FANOUT + step
            one, two = (x.ravel() for x in np.broadcast_arrays(one, two))
            real = (one <= two) & (two < below)
            waiting.append((level - 1, one[real], two[real]))


def merge(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of ``left`` and ``right`` in ``root``, which gives each index its group's smallest one."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def fingerprint_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between nodes whose fingerprints are within ``max_bits`` bits.

    ``codes`` has distinct ``fingerprint`` values, each with its ``node``. Instead
    of all pairs, each task returns links that connect the same groups.
    """
    edges = np.linspace(0, 64, max_bits + 2).astype(int)
    masks = [((1 << int(hi)) - (1 << int(lo))) for lo, hi in zip(edges, edges[1:], strict=False)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    blocks = F.array(*[F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    keyed = codes.select("fingerprint", "node", F.explode(blocks).alias("key")).select("fingerprint", "node", "key.*")
    crowded = keyed.groupBy("block", "bits").count().where(F.col("count") > GROUP_CODES)
    crowded = crowded.select("block", "bits", F.ceil(F.col("count") / GROUP_CODES).alias("slices"))
    cells = 1 + codes.count() // GROUP_CODES
    # A crowded value is cut into slices, and each pair of slices meets in a task of its own.
    sliced = keyed.join(crowded, ["block", "bits"], "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    sliced = sliced.withColumn("own", F.pmod(F.xxhash64("fingerprint"), "slices"))
    sliced = sliced.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    meeting = F.xxhash64("bits", F.least("own", "other"), F.greatest("own", "other"))
    cell = F.when(F.col("slices") == 1, F.pmod(F.xxhash64("bits"), F.lit(cells))).otherwise(meeting)

    def link(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        block = key[0]
        top = int(edges[block + 1]) % 64
        turned = group["fingerprint"].to_numpy().astype(np.int64).view(np.uint64)
        if top:
            turned = (turned << np.uint64(64 - top)) | (turned >> np.uint64(top))
        order = np.argsort(gray_rank(turned))
        turned, nodes = turned[order], group["node"].to_numpy()[order]
        width = int(edges[block + 1] - edges[block])
        same = np.uint64(((1 << width) - 1) << (64 - width))
        root = np.arange(len(turned))
        for left, right in close_pairs(turned, max_bits, same):
            merge(root, left, right)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})

    kind = codes.schema["node"].dataType.simpleString()
    return (
        sliced.select("block", cell.alias("cell"), "fingerprint", "node")
        .groupBy("block", "cell")
        .applyInPandas(link, f"a {kind}, b {kind}")
    )


def _grouped(docs: DataFrame, words: int, max_bits: int, doc_id: str, text: str) -> DataFrame:
    """Per row of ``docs``: id, fingerprint, ``row`` and ``check`` (hashes of id and text), ``group`` and ``component_id``."""
    hashes = F.xxhash64(doc_id, text).alias("row"), F.hash(text, doc_id).alias("check")
    marked = materialize(docs.select(F.col(doc_id).alias("doc_id"), *hashes, fingerprint(text, words).alias("fingerprint")), "prints")
    codes = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "codes")
    links = fingerprint_links(codes.select("fingerprint", F.col("fingerprint").alias("node")), max_bits)
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    named = codes.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    lowest = named.groupBy("group").agg(F.min("first").alias("component_id"))
    return marked.join(named.select("fingerprint", "group").join(lowest, "group"), "fingerprint")


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (signed) and ``component_id``.

    The component is the smallest ``doc_id`` reachable over fingerprints within
    ``max_bits`` bits. Null and blank texts share fingerprint 0 and are linked
    like any other. Repeated rows stay. Rows are linked by their texts alone, so
    documents that share an id can be in different components; a component
    without any id has a null name.
    """
    return _grouped(docs, words, max_bits, doc_id, text).select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The row of ``docs`` with the smallest id of each group that :func:`near_duplicates` finds.

    Groups without any id keep a row too. Rows with equal id and text count as one.
    """
    order = F.struct(F.col("doc_id").isNull().alias("absent"), "doc_id", F.col("row").alias("_row"), F.col("check").alias("_check"))
    firsts = _grouped(docs, words, max_bits, doc_id, text).groupBy("group").agg(F.min(order).alias("first"))
    marked = docs.withColumns({"_row": F.xxhash64(doc_id, text), "_check": F.hash(text, doc_id)})
    kept = marked.join(firsts.select("first._row", "first._check"), ["_row", "_check"], "left_semi")
    return kept.dropDuplicates(["_row", "_check"]).select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and near-duplicate group."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
