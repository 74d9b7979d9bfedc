"""Approximate nearest neighbours by cosine, over a neighbour graph that Spark joins refine.

A graph with each vector's best neighbours so far begins within groups of vectors on
the same sides of random planes. NN-descent then improves it: neighbours of
neighbours are likely neighbours, so each node introduces the nodes next to it to
each other, round after round, until hardly anything changes. A search walks the
graph greedily: from the nodes closest to a query to their neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.vectors import comparable, unit_rows
from fleetpulse.plans.publish import materialize
from fleetpulse.sources.tables import read_table

FOUND = 5
NEIGHBOURS = 32
# Groupings by random planes, and vectors in one group.
GROUPINGS = 6
GROUP_ROWS = 4_000
# Refinement ends when less than this share of the graph is new.
LEAST_NEW = 0.02
# Nodes a search keeps, and how many of them it walks on from at a time.
KEPT = 128
WALKED = 32


def _directions(vectors: pd.Series) -> pd.Series:
    """Unit vectors as 16-bit floats: precise enough to walk by, and half as much to shuffle."""
    out = pd.Series([b""] * len(vectors), index=vectors.index)
    lengths = vectors.map(len)
    for n in lengths.unique():
        same = vectors[lengths == n]
        out[same.index] = [row.tobytes() for row in unit_rows(same).astype(np.float16)]
    return out


def _matrix(directions) -> np.ndarray:
    joined = np.frombuffer(b"".join(directions), np.float16)
    return joined.reshape(len(directions), -1).astype(np.float32)


def _best(edges: DataFrame, key: str, count: int) -> DataFrame:
    """The ``count`` rows with the largest cosines per ``key``."""
    order = Window.partitionBy(key).orderBy(F.desc("cosine"), "near")
    return edges.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= count).drop("_place")


def _first_edges(nodes: DataFrame) -> DataFrame:
    """Each node's best neighbours within every group it falls into."""
    planes = max(0, math.ceil(math.log2(max(1, nodes.count()) / GROUP_ROWS)))

    @F.pandas_udf("array<long>")
    def sides(directions: pd.Series) -> pd.Series:
        out = np.zeros((len(directions), GROUPINGS), np.int64)
        lengths = directions.map(len).to_numpy()
        for n in np.unique(lengths):
            rows = _matrix(directions[lengths == n].tolist())
            for g in range(GROUPINGS):
                normal = np.random.default_rng(g).normal(size=(rows.shape[1], planes))
                out[lengths == n, g] = (rows @ normal > 0) @ (1 << np.arange(planes))
        return pd.Series(list(out))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        rows, ids = _matrix(group["direction"].tolist()), group["node"].to_numpy()
        count = min(NEIGHBOURS, len(ids) - 1)
        if not count:
            return pd.DataFrame({"node": [], "near": [], "cosine": []})
        cosines = rows @ rows.T
        np.fill_diagonal(cosines, -2)
        best = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        values = np.take_along_axis(cosines, best, axis=1)
        return pd.DataFrame({"node": np.repeat(ids, count), "near": ids[best].ravel(), "cosine": values.ravel()})

    key = ["size", "grouping", "side"]
    dealt = nodes.select("node", "direction", F.length("direction").alias("size"), F.posexplode(sides("direction")).alias("grouping", "side"))
    dealt = materialize(dealt, "groups")
    # Many vectors may lie on the same sides; such a group is cut at random, anew in each grouping.
    slices = dealt.groupBy(*key).agg(F.ceil(F.count("*") / (2 * GROUP_ROWS)).alias("slices"))
    dealt = dealt.join(slices, key).withColumn("slice", F.pmod(F.xxhash64("node", "grouping"), "slices"))
    return dealt.groupBy(*key, "slice").applyInPandas(compare, "node long, near long, cosine float")


def _both_ways(graph: DataFrame) -> DataFrame:
    """The edges of ``graph``, and the best ones that lead to each node, turned around."""
    back = graph.select(F.col("near").alias("node"), F.col("node").alias("near"), "cosine", "new")
    return graph.select("node", "near", "cosine", "new").union(_best(back, "node", NEIGHBOURS))


def _introduced(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Better edges among the neighbours of each node, in both directions, with one new edge at least."""

    def introduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ones, others, values = [], [], []
            for members in batch["members"]:
                rows = _matrix([m["direction"] for m in members])
                ids = np.array([m["near"] for m in members])
                new = np.array([m["new"] for m in members])
                worst = np.array([m["worst"] for m in members], np.float32)
                cosines = rows @ rows.T
                better = (cosines > worst[:, None]) & (new[:, None] | new) & (ids[:, None] != ids)
                i, j = np.nonzero(better)
                ones.append(ids[i])
                others.append(ids[j])
                values.append(cosines[i, j])
            if ones:
                yield pd.DataFrame({"node": np.concatenate(ones), "near": np.concatenate(others), "cosine": np.concatenate(values)})

    active = _both_ways(graph).groupBy("node", "near").agg(F.max("new").alias("new"))
    worst = graph.groupBy(F.col("node").alias("near")).agg(F.min("cosine").alias("worst"))
    known = nodes.select(F.col("node").alias("near"), "direction").join(worst, "near")
    members = active.join(known, "near").groupBy("node")
    members = members.agg(F.collect_list(F.struct("near", "new", "worst", "direction")).alias("members"), F.max("new").alias("new"))
    return members.where("new").select("members").mapInPandas(introduce, "node long, near long, cosine float")


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """``node, near, cosine``: about the ``NEIGHBOURS`` nearest of every node (``node, direction``)."""
    first = _first_edges(nodes).groupBy("node", "near").agg(F.max("cosine").alias("cosine"))
    graph = materialize(_best(first, "node", NEIGHBOURS).withColumn("new", F.lit(True)), "graph")
    while True:
        found = _introduced(graph, nodes).withColumn("new", F.lit(True))
        merged = graph.withColumn("new", F.lit(False)).unionByName(found).groupBy("node", "near")
        merged = merged.agg(F.max("cosine").alias("cosine"), F.min("new").alias("new"))
        graph = materialize(_best(merged, "node", NEIGHBOURS), "graph")
        new, edges = graph.agg(F.count_if("new"), F.count("*")).first()
        if new <= LEAST_NEW * edges:
            return graph.drop("new")


def _cosine(one: str, other: str) -> Column:
    @F.pandas_udf("float")
    def of(a: pd.Series, b: pd.Series) -> pd.Series:
        out, lengths = np.zeros(len(a), np.float32), a.map(len).to_numpy()
        for n in np.unique(lengths):
            same = lengths == n
            out[same] = np.einsum("ij,ij->i", _matrix(a[same].tolist()), _matrix(b[same].tolist()))
        return pd.Series(out)

    return of(F.col(one), F.col(other))


def walk(graph: DataFrame, nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """``query, near``: the ``KEPT`` closest nodes that a greedy walk from each ``query`` (a node) comes upon."""
    ways = _both_ways(graph.withColumn("new", F.lit(False)))
    graph = materialize(ways.select("node", F.col("near").alias("next")).distinct(), "ways")
    asked = queries.join(nodes, F.col("query") == F.col("node")).select("query", F.col("direction").alias("asked"))
    asked = materialize(asked, "asked")
    targets = nodes.select(F.col("node").alias("near"), "direction")
    kept = asked.select("query", F.col("query").alias("near"), F.lit(1.0).cast("float").alias("cosine"), F.lit(False).alias("done"))
    kept = materialize(kept, "walk")
    while not kept.where("NOT done").isEmpty():
        turn = F.row_number().over(Window.partitionBy("query", "done").orderBy(F.desc("cosine"), "near"))
        kept = kept.withColumn("go", ~F.col("done") & (turn <= WALKED))
        steps = kept.where("go").join(graph, F.col("near") == F.col("node")).select("query", F.col("next").alias("near")).distinct()
        steps = steps.join(kept.select("query", "near"), ["query", "near"], "left_anti")
        seen = steps.join(targets, "near").join(asked, "query").select("query", "near", _cosine("asked", "direction").alias("cosine"))
        kept = kept.select("query", "near", "cosine", (F.col("done") | F.col("go")).alias("done"))
        kept = materialize(_best(kept.union(seen.withColumn("done", F.lit(False))), "query", KEPT), "walk")
    return kept.select("query", "near")


def nearest_rows(
    vectors: DataFrame, queries: Column, found: int = FOUND, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the rows of ``vectors`` that ``queries`` selects by ``vec_id``.

    The score is the cosine in double precision; ties go to the smaller id. The
    other rows are the candidates. Equal vectors share a node of the graph, and each
    of them can be found. Vectors without a direction take no part; vectors of
    different lengths never meet. Ids are whole numbers. Repeated rows count once,
    and an id with several vectors counts with its best match.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    rows = rows.where(comparable("vector") & F.col("vec_id").isNotNull()).distinct()
    # A node's smallest ids are all of its rows that a result can need.
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    first = rows.withColumn("copy", copies).where(F.col("copy") <= found + 1)
    first = first.withColumn("row", F.monotonically_increasing_id())
    first = first.withColumn("node", F.min("row").over(Window.partitionBy("vector"))).drop("row")
    first = materialize(first, "rows")
    nodes = materialize(first.where("copy = 1").select("node", F.pandas_udf(_directions, "binary")("vector").alias("direction")), "nodes")
    named = first.where("copy = 1").select("vector", "node")
    asked = materialize(rows.where(queries).join(named, "vector").select(F.col("vec_id").alias("query_id"), "node"), "queries")
    walked = walk(neighbour_graph(nodes), nodes, asked.select(F.col("node").alias("query")).distinct())

    @F.pandas_udf("double")
    def score(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_exact(x, y) for x, y in zip(a, b, strict=True)], dtype=float)

    ends = walked.join(named.select(F.col("node").alias("query"), F.col("vector").alias("asked")), "query")
    ends = ends.join(named.select(F.col("node").alias("near"), "vector"), "near")
    scored = ends.select("query", "near", score("asked", "vector").alias("score"))
    pairs = asked.join(scored, asked["node"] == scored["query"]).select("query_id", "near", "score")
    pairs = pairs.join(first.select(F.col("node").alias("near"), "vec_id"), "near").where("vec_id <> query_id")
    pairs = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= found)


def _exact(a: np.ndarray, b: np.ndarray) -> float:
    a, b = np.asarray(a, np.float64), np.asarray(b, np.float64)
    return float(a @ b / (math.sqrt(a @ a) * math.sqrt(b @ b)))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding, among all others."""
    return nearest_rows(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
