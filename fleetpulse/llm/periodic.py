"""Find passages that repeat a phrase over and over, and reduce each to one phrase.

A run is a stretch of consecutive words that repeats with a smallest period, at least
``least_repeats`` times over, and that neither neighbour extends. For every period,
words are compared on a grid one period apart: a run of that period holds several
neighbouring grid points, and how far the text goes on alike from two of them gives its end.

That length comes from a sample of suffixes. Positions in a difference cover are so
spread that from any two positions some short distance leads to two sampled ones.
So only those suffixes are sorted; a few words are compared up to them, and a
range minimum over the sorted suffixes' common lengths gives the rest.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.batches import limit_batches

LEAST_WORDS = 6
LEAST_REPEATS = 4
# Differences between these numbers give every number modulo 13.
COVER, MODULUS = np.array([0, 1, 3, 9]), 13
# Pairs of positions compared at a time.
BLOCK_PAIRS = 1_000_000

FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _steps_to_cover() -> np.ndarray:
    """The least step from two positions, by their remainders, to two covered ones."""
    covered = np.isin(np.arange(2 * MODULUS) % MODULUS, COVER)
    both = [[np.argmax(covered[i : i + MODULUS] & covered[j : j + MODULUS]) for j in range(MODULUS)] for i in range(MODULUS)]
    return np.array(both)


STEPS = _steps_to_cover()
SLOT = np.searchsorted(COVER, np.arange(MODULUS))


class CommonLengths:
    """How many words from two positions on are equal, for any positions of ``words``.

    ``words`` are numbers; its last one must occur nowhere else.
    """

    def __init__(self, words: np.ndarray):
        blocks = -(-len(words) // MODULUS) + 1
        self.words = -1 - np.arange((blocks + 1) * MODULUS)  # all different behind the last word
        self.words[: len(words)] = words
        sampled = (np.arange(blocks)[:, None] * MODULUS + COVER).ravel()

        names = self.words[sampled]
        for step in range(1, MODULUS):
            names = self._joint_names(names, self.words[sampled + step])
        # Names of ever longer stretches: level k names 13 * 2**k words.
        levels, shift = [names], len(COVER)
        while names.max() < len(names) - 1 and shift < len(names):
            behind = np.zeros_like(names)
            behind[:-shift] = names[shift:] + 1
            names = self._joint_names(names, behind)
            levels.append(names)
            shift *= 2

        order = np.argsort(names, kind="stable")
        self.rank = np.empty_like(order)
        self.rank[order] = np.arange(len(order))
        self.minima = [self._neighbours_common(levels, order[:-1], order[1:], sampled)]
        width = 1
        while 2 * width <= len(self.minima[0]):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    @staticmethod
    def _joint_names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Numbers from 0 for pairs, in their order."""
        low = second.min()
        return np.unique(first * (second.max() - low + 1) + (second - low), return_inverse=True)[1]

    def _neighbours_common(self, levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, sampled: np.ndarray) -> np.ndarray:
        a, b, common = a.copy(), b.copy(), np.zeros(len(a), np.int32)
        for level in reversed(range(len(levels))):
            names = levels[level]
            inside = np.maximum(a, b) < len(names)
            same = np.zeros(len(a), bool)
            same[inside] = names[a[inside]] == names[b[inside]]
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
            common[same] += MODULUS << level
        inside = np.flatnonzero(np.maximum(a, b) < len(sampled))
        common[inside] += self._direct(sampled[a[inside]], sampled[b[inside]], np.full(len(inside), MODULUS))
        return common

    def _direct(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``i`` and ``j`` on, compared one by one up to ``most``."""
        common = np.zeros(len(i), np.int64)
        going = np.arange(len(i))
        for step in range(MODULUS):
            going = going[(most[going] > step)]
            going = going[self.words[i[going] + step] == self.words[j[going] + step]]
            if not len(going):
                break
            common[going] += 1
        return common

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For every two positions ``i`` and ``j``, which must differ."""
        steps = STEPS[i % MODULUS, j % MODULUS]
        common = self._direct(i, j, steps)
        on = np.flatnonzero(common == steps)
        a, b = (self.rank[self._sample(x[on] + steps[on])] for x in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            here = level == k
            minima = self.minima[k]
            common[on[here]] += np.minimum(minima[low[here]], minima[high[here] - (1 << int(k))])
        return common

    @staticmethod
    def _sample(positions: np.ndarray) -> np.ndarray:
        return positions // MODULUS * len(COVER) + SLOT[positions % MODULUS]


def _ramps(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def find_runs(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """Runs as ``(start, length, period)`` in texts that lie one after the other in ``words``.

    Text ``k`` has ``sizes[k]`` words from ``starts[k]`` on, and then a number that occurs nowhere else.
    """
    periods = sizes // least_repeats
    text = np.repeat(np.arange(len(sizes)), periods)
    period = _ramps(periods) + 1
    points = (sizes[text] - 1) // period
    if not len(points):
        return []
    common = CommonLengths(words)
    runs, by_end = [], defaultdict(list)
    block = np.cumsum(points) // BLOCK_PAIRS
    for cut in np.split(np.arange(len(points)), np.flatnonzero(np.diff(block)) + 1):
        p = np.repeat(period[cut], points[cut])
        nth = _ramps(points[cut])
        at = np.repeat(starts[text[cut]], points[cut]) + nth * p
        alike = common(at, at + p)
        enters = np.ones(len(at), bool)
        enters[1:] = (nth[1:] == 0) | (alike[:-1] < p[1:])
        for k in np.flatnonzero(enters & (alike > (least_repeats - 2) * p)):
            start, q = int(at[k]), int(p[k])
            end = start + q + int(alike[k])
            # A stretch with a smaller period shows up again at its multiples.
            if any(begin <= start and q % smaller == 0 for begin, smaller in by_end[end]):
                continue
            if nth[k]:
                differ = np.flatnonzero(words[start - q : start] != words[start : start + q])
                start += int(differ[-1]) + 1 - q
            if end - start >= max(LEAST_WORDS, least_repeats * q):
                by_end[end].append((start, q))
                runs.append((start, end - start, q))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def runs_and_rest(texts: list[str | None], least_repeats: int = LEAST_REPEATS) -> tuple[list[list[tuple[int, int, int]]], list[str]]:
    """For each text its runs, numbered in its own words, and the text without their repetitions."""
    split = [(text or "").encode().split() for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    flat = np.empty(int(sizes.sum()) + len(sizes), object)
    ends = starts + sizes
    flat[ends] = range(len(sizes))  # numbers equal no word, so no stretch goes on into the next text
    inside = np.ones(len(flat), bool)
    inside[ends] = False
    flat[inside] = [word for words in split for word in words]
    numbers = pd.factorize(flat)[0]

    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(numbers, starts, sizes, least_repeats):
        text = int(np.searchsorted(starts, start, "right")) - 1
        runs[text].append((start - int(starts[text]), length, period))
    rest = []
    for words, found in zip(split, runs, strict=True):
        if found:
            kept = np.ones(len(words), bool)
            for start, length, period in found:
                kept[start + period : start + length] = False
            words = [words[k] for k in np.flatnonzero(kept)]
        rest.append(b" ".join(words).decode())
    return runs, rest


def repetitions(text: str | Column, least_repeats: int = LEAST_REPEATS) -> Column:
    """The runs of a text and what is left of it when each keeps its first period only.

    Words are what stands between ASCII white space. ``runs`` has ``start`` (a word's number from 0), ``length`` and
    ``period`` in words, by start and then period; a run has at least 6 words. ``collapsed``
    joins the remaining words by single spaces. Both are empty for a null or empty text.
    """

    def search(texts: pa.Array) -> pa.Array:
        runs, rest = runs_and_rest(texts.to_pylist(), least_repeats)
        columns = np.array([run for found in runs for run in found], np.int64).reshape(-1, 3).T
        spans = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        offsets = np.cumsum([0] + [len(found) for found in runs])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans), pa.array(rest, pa.string())], ["runs", "collapsed"]
        )

    limit_batches()
    return F.arrow_udf(search, FOUND)(text)


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the run with the most repetitions, and checksums of all runs and of the rest."""
    found = docs.select("doc_id", repetitions("text").alias("found")).select("doc_id", "found.*")

    def stronger(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    strongest = F.reduce("runs", F.get("runs", F.lit(0)), stronger)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", strongest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
