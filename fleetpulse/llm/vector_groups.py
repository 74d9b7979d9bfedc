"""Link embeddings of one label whose cosine reaches a threshold, exactly.

Equal vectors are taken together first. A cover tree has nested levels: the
centres of each level cover all vectors within half the radius of the level
above. Two trees are walked together from their roots, and a pair of nodes is
dropped with everything below it when their centres are further apart than the
threshold and both covering radii allow.

Labels too large for one task are cut by the top of such a tree: vectors go to
the nearest of a few centres, and only cells close enough to share a pair meet.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components
from fleetpulse.llm.sampling import bounded_sample
from fleetpulse.llm.simhash import merge
from fleetpulse.llm.vectors import comparable, unit_rows
from fleetpulse.plans.publish import materialize
from fleetpulse.sources.tables import read_table

LEAST_COSINE = 0.98
# Vectors in one side of a comparison, and centres that cut larger labels.
UNIT_ROWS = 20_000
CENTRES = 256
RADII = (1.0, 0.5, 0.25, 0.125)
# Vectors tried as centres together, and distances held at a time.
TRIED = 256
DISTANCES = 4_000_000
# Rounded cosines of almost parallel vectors can put them this much closer or further apart.
SLACK = 1e-6


class Level(NamedTuple):
    """Nodes: their centres, covering radii, numbers of vectors, and where their children start in the next level."""

    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    children: np.ndarray


def apart(cosines: np.ndarray) -> np.ndarray:
    """Distance of unit vectors with these cosines."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _cover(rows: np.ndarray, members: np.ndarray, radius: float) -> list[np.ndarray]:
    """Split ``members`` into groups within ``radius`` of their first one; the first member stays a centre."""
    groups = []
    while len(members):
        tried = members[:TRIED]
        near = apart(rows[tried] @ rows[tried].T) <= radius
        chosen, covered = [], np.zeros(len(tried), bool)
        for i in range(len(tried)):
            if not covered[i]:
                chosen.append(i)
                covered |= near[i]
        away = apart(rows[members] @ rows[tried[chosen]].T)
        away[chosen, np.arange(len(chosen))] = -1
        best = away.argmin(axis=1)
        least = away[np.arange(len(members)), best]
        order = np.lexsort((least, best))
        order = order[least[order] <= radius]
        groups += np.split(members[order], np.flatnonzero(np.diff(best[order])) + 1)
        members = members[least > radius]
    return groups


def cover_tree(rows: np.ndarray) -> list[Level]:
    """Levels from a single root down to the single vectors."""
    groups, levels = [np.arange(len(rows))], []
    for radius in (*RADII, 0.0):
        centres = np.array([g[0] for g in groups])
        radii = np.array([apart(rows[g] @ rows[g[0]]).max() if len(g) > 1 else 0.0 for g in groups])
        if radius:
            below = [_cover(rows, g, radius) if len(g) > 1 else [g] for g in groups]
        else:
            below = [np.split(g, len(g)) for g in groups]
        levels.append(Level(centres, radii, np.array([*map(len, groups)]), np.cumsum([0, *map(len, below)])))
        groups = [g for part in below for g in part]
    levels.append(Level(np.concatenate(groups), np.zeros(len(rows)), np.ones(len(rows), int), np.arange(0)))
    return levels


def linked_pairs(one: np.ndarray, two: np.ndarray | None, least_cosine: float):
    """Yield index pairs of linked rows, in parts: between ``one`` and ``two``, or within ``one``."""
    within = two is None
    two = one if within else two
    first = cover_tree(one)
    second = first if within else cover_tree(two)
    reach = float(apart(np.float64(least_cosine))) + SLACK
    pairs = {0: np.zeros(1, np.int64)}
    for depth in range(len(first) - 1):
        (above, a), (below, b) = first[depth : depth + 2], second[depth : depth + 2]
        last, found = depth == len(first) - 2, {}
        for left, rights in pairs.items():
            ups = np.arange(above.children[left], above.children[left + 1])
            downs = np.concatenate([np.arange(below.children[r], below.children[r + 1]) for r in rights])
            step = max(1, DISTANCES // len(downs))
            for at in range(0, len(ups), step):
                part = ups[at : at + step]
                cosines = one[a.centres[part]] @ two[b.centres[downs]].T
                if last:
                    close = cosines >= least_cosine
                else:
                    close = apart(cosines) <= reach + a.radii[part, None] + b.radii[downs]
                if within:
                    close &= part[:, None] < downs if last else part[:, None] <= downs
                    if not last:
                        # A node with a single vector has no pair within itself.
                        close &= (part[:, None] != downs) | (a.sizes[part, None] > 1)
                if last:
                    i, j = np.nonzero(close)
                    if len(i):
                        yield a.centres[part[i]], b.centres[downs[j]]
                else:
                    found |= {int(p): downs[row] for p, row in zip(part, close, strict=True) if row.any()}
        pairs = found


def _links(least_cosine: float):
    def link(group: pd.DataFrame) -> pd.DataFrame:
        nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        rows = unit_rows(group["vector"])
        side = group["side"].to_numpy()
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        root, count = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
        if len(left):
            for a, b in linked_pairs(rows[left], rows[right] if len(right) else None, least_cosine):
                a, b = left[a], right[b] if len(right) else left[b]
                count += np.bincount(a, copies[b], len(nodes)).astype(np.int64)
                count += np.bincount(b, copies[a], len(nodes)).astype(np.int64)
                merge(root, a, b)
        linked = np.flatnonzero(count)
        return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]], "n": count[linked]})

    return link


def _meetings(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """``vectors`` with the ``meeting`` each copy goes to and its ``side`` there.

    Every pair of vectors that can be linked meets exactly once.
    """
    group = ["label", "size"]
    totals = vectors.groupBy(*group).agg(F.count("*").alias("rows"))
    vectors = vectors.join(totals, group)
    large = vectors.where(F.col("rows") > UNIT_ROWS)
    centres = [r.vector for r in bounded_sample(large.select("node", "vector"), "node", CENTRES).collect()]
    sizes = {len(c) for c in centres}
    units = {n: unit_rows(pd.Series([np.array(c) for c in centres if len(c) == n])) for n in sizes}

    @F.pandas_udf("cell int, away double")
    def nearest(rows: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(rows), 2))
        lengths = rows.map(len).to_numpy()
        for n in np.unique(lengths):
            at = np.flatnonzero(lengths == n)
            if n in units:
                cosines = unit_rows(rows.iloc[at]) @ units[n].T
                out[at, 0], out[at, 1] = cosines.argmax(axis=1), apart(cosines.max(axis=1))
        return pd.DataFrame({"cell": out[:, 0].astype(int), "away": out[:, 1]})

    if centres:
        small = vectors.where(F.col("rows") <= UNIT_ROWS).withColumn("near", F.struct(F.lit(0).alias("cell"), F.lit(0.0).alias("away")))
        vectors = materialize(large.withColumn("near", nearest("vector")).unionByName(small), "cells")
    else:
        vectors = vectors.withColumn("near", F.struct(F.lit(0).alias("cell"), F.lit(0.0).alias("away")))
    vectors = vectors.select("node", "copies", "vector", *group, "near.*")

    cells = vectors.groupBy(*group, "cell").agg(F.max("away").alias("radius"), F.count("*").alias("rows"))
    cells = cells.withColumn("slices", F.ceil(F.col("rows") / UNIT_ROWS))
    parts = cells.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    parts = parts.select(*group, F.struct("cell", "slice").alias("part"), "radius", "cell")
    gaps = [(n, i, j, float(d)) for n, u in units.items() for i, row in enumerate(apart(u @ u.T)) for j, d in enumerate(row) if i != j]
    gap = vectors.sparkSession.createDataFrame(gaps, "size int, cell int, to_cell int, gap double")
    other = parts.select(*group, F.col("part").alias("to"), F.col("radius").alias("to_radius"), F.col("cell").alias("to_cell"))
    # At most CENTRES squared distances.
    both = parts.join(other, group).where("part <= to").join(F.broadcast(gap), ["size", "cell", "to_cell"], "left")
    reach = float(apart(np.float64(least_cosine))) + SLACK
    both = both.where(F.coalesce("gap", F.lit(0.0)) <= F.col("radius") + F.col("to_radius") + reach)
    ends = F.when(F.col("part") == F.col("to"), F.array(F.struct(F.lit(0).alias("side"), F.col("part").alias("part")))).otherwise(
        F.array(F.struct(F.lit(0).alias("side"), F.col("part").alias("part")), F.struct(F.lit(1).alias("side"), F.col("to").alias("part")))
    )
    meeting = F.struct(*group, "part", "to").alias("meeting")
    ends = both.select(*group, meeting, F.explode(ends).alias("end")).select(*group, "meeting", "end.side", "end.part.*")
    sliced = vectors.join(cells.select(*group, "cell", "slices"), [*group, "cell"])
    sliced = sliced.withColumn("slice", F.pmod(F.xxhash64("node"), "slices"))
    return sliced.join(ends, [*group, "cell", "slice"]).select("meeting", "side", "node", "copies", "vector")


def similar_vectors(
    vectors: DataFrame, least_cosine: float = LEAST_COSINE, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors of the same label within the threshold,
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    that one. Vectors without a label or a direction, or of another length, have no
    links. Repeated rows and rows without an id count as vectors of their own.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    rows = rows.withColumn("size", F.when(comparable("vector") & F.col("label").isNotNull(), F.size("vector")))
    key = ["label", "size", "vector"]
    distinct = rows.where("size IS NOT NULL").groupBy(*key).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    distinct = materialize(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")
    met = _meetings(distinct, least_cosine).groupBy("meeting")
    links = materialize(met.applyInPandas(_links(least_cosine), "a long, b long, n long"), "vector-links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    named = distinct.join(counts, "node", "left").join(connected_components(links), "node", "left")
    named = named.select(
        *key, "first", F.coalesce("component", "node").alias("group"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n")
    )
    lowest = named.groupBy("group").agg(F.min("first").alias("lowest"))
    found = rows.join(named.join(lowest, "group").select(*key, "n", "lowest"), key, "left")
    component = F.coalesce("lowest", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, within their labels."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
