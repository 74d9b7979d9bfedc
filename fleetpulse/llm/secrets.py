"""Find credentials in text: fixed rules, plus formats learned from credentials already found.

The rules label credentials in all documents. For each kind, the places in all of
its values are counted and generalized into a probabilistic automaton: places whose
continuations are statistically alike are merged into states (the ALERGIA method). The
automata then score the runs of credential characters in every text, whole and
between separators. What is at least as likely per character as the known values
becomes a finding too; short runs and parts must also be unlike ordinary text.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.batches import text_udf
from fleetpulse.plans.publish import materialize
from fleetpulse.sources.tables import read_table

# The rules, in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN_VALUE_CHARS = 6
# The other rules can only match inside a long run of credential characters.
LONG_CHARS = 20
LONG_RUN = re.compile(r"[A-Za-z0-9+/_.=-]{20,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Places in a value are told apart up to this character; those beyond it are told apart by the last separator only.
PLACES = 200
# Confidence of the test that keeps two states apart, and the fewest examples that make a format.
MERGE_ALPHA = 0.01
LEAST_EXAMPLES = 10

# Where a credential can touch its neighbours, and what joins words and numbers.
SEPARATORS = "./="
JOINTS = str.maketrans("", "", "+/_.=-")
SHAPE = str.maketrans(dict.fromkeys(string.ascii_letters + string.digits, "x"))
SHAPES = "x+/_.=-"
SYMBOLS = string.ascii_letters + string.digits + "+/_.=- "
# The number of each byte's symbol; bytes of other characters count as spaces.
SYMBOL_OF_BYTE = np.array([SYMBOLS.find(chr(i)) % len(SYMBOLS) for i in range(256)], np.uint16)
PAIR_CHARS = 1_000_000

FINDINGS = "array<struct<kind:string, start:int, end:int, score:double>>"
MASK = "[secret]"


class Span(NamedTuple):
    """A finding: code points ``start`` to ``end - 1`` of the text, and where the credential itself starts."""

    start: int
    order: int
    end: int
    value: int


def rule_findings(text: str) -> list[Span]:
    """What the rules find in a whole text, in order."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        for m in ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= ASSIGN_VALUE_CHARS:
                found.append(Span(m.start(), 0, m.end(), m.start(2)))
    for run in LONG_RUN.finditer(text):
        for order, rule in ((1, ACCESS), (2, HEX)):
            found += [Span(m.start(), order, m.end(), m.start()) for m in rule.finditer(text, *run.span())]
    return sorted(found)


def count_pairs(texts: Iterable[str | None]) -> np.ndarray:
    """How often each symbol follows each other in ``texts``, outside of what the rules find.

    Runs of credential characters begin and end with a space.
    """
    size = len(SYMBOLS)
    counts = np.zeros(size * size, np.int64)
    for text in texts:
        text = text or ""
        at, parts = 0, [""]
        for s in rule_findings(text):
            parts.append(text[at : s.start])
            at = max(at, s.end)
        symbols = SYMBOL_OF_BYTE[np.frombuffer(" ".join([*parts, text[at:], ""]).encode(), np.uint8)]
        for start in range(0, len(symbols) - 1, PAIR_CHARS):
            piece = symbols[start : start + PAIR_CHARS + 1]
            counts += np.bincount(piece[:-1] * np.uint16(size) + piece[1:], minlength=size * size)
    counts[-1] = 0  # two spaces
    return counts


def pair_chances(counts: np.ndarray) -> dict[str, float]:
    """Log probability of each symbol after each other."""
    table = counts.reshape(len(SYMBOLS), -1) + 1
    chances = np.log(table / table.sum(axis=1, keepdims=True))
    return {a + b: float(chances[i, j]) for i, a in enumerate(SYMBOLS) for j, b in enumerate(SYMBOLS)}


def ordinary_pairs(texts: Iterable[str]) -> dict[str, float]:
    """Log probability of each symbol after each other in ``texts``, as :func:`count_pairs` counts them."""
    return pair_chances(count_pairs(texts))


class Format(NamedTuple):
    """A probabilistic automaton: per state, the log probability of ending and of each next character.

    ``least`` is the lowest score of the known values, ``shortest`` and ``longest`` are their lengths.
    """

    ends: list[float]
    steps: list[dict[str, tuple[int, float]]]
    least: float
    shortest: int
    longest: int

    def score(self, value: str) -> float:
        """Mean log probability per character of ``value``; minus infinity if it has another format."""
        state, total = 0, 0.0
        for char in value:
            if char not in self.steps[state]:
                return -math.inf
            state, chance = self.steps[state][char]
            total += chance
        return (total + self.ends[state]) / (len(value) + 1)

    def part(self, text: str, start: int, end: int, cut: bool, ordinary: dict[str, float]) -> tuple[int, float] | None:
        """End and score of the longest value that starts at ``start`` and ends at a separator or at ``end``.

        ``cut`` tells that a value cannot end at ``end``. Values over several separators are
        sought up to the length of the longest known one, or ``PLACES``. Ordinary words and numbers do not count.
        """
        state, total, usual, before, found, parts = 0, 0.0, 0.0, " ", None, 0
        for at in range(start, end + 1):
            size = at - start
            if parts and size > min(self.longest, PLACES):
                break
            if (at == end and not cut) or (at < end and text[at] in SEPARATORS):
                parts += 1
                score = (total + self.ends[state]) / (size + 1)
                unusual = score > (usual + ordinary[before + " "]) / (size + 1)
                if size >= self.shortest and score >= self.least and unusual and not _plain(text[start:at].translate(JOINTS)):
                    found = at, score
            if at == end or text[at] not in self.steps[state]:
                break
            state, chance = self.steps[state][text[at]]
            total += chance
            usual += ordinary[before + text[at]]
            before = text[at]
        return found


def _plain(value: str) -> bool:
    """True for letters alone and digits alone."""
    return not value or value.isalpha() or value.isdigit()


def _next_place(place: int, shape: str) -> int:
    """The place after ``shape``: how far into the value it is, the last separator before it, and how far back that is."""
    rest, since = divmod(place, PLACES + 1)
    depth, last = divmod(rest, len(SHAPES))
    last, since = (last, since + 1) if shape == "x" else (SHAPES.index(shape), 0)
    if depth >= PLACES:
        since = 0
    return (min(depth + 1, PLACES) * len(SHAPES) + last) * (PLACES + 1) + min(since, PLACES)


class _Places(dict[tuple[int, str], int]):
    """Places by the one before and the shape between them, worked out once."""

    def __missing__(self, step: tuple[int, str]) -> int:
        self[step] = _next_place(*step)
        return self[step]


_ONWARD = _Places()


def places(value: str) -> list[int]:
    """The place of each character of a value, and of its end."""
    return [*accumulate(value.translate(SHAPE), lambda place, shape: _ONWARD[place, shape], initial=0)]


def count_shapes(values: Iterable[str]) -> Counter[tuple[int, str]]:
    """How often each shape stands at each place; an empty one is the end."""
    counts: Counter[tuple[int, str]] = Counter()
    for value in values:
        counts.update(zip(places(value), [*value.translate(SHAPE), ""], strict=True))
    return counts


def count_characters(values: Iterable[str], states: dict[int, int]) -> Counter[tuple[int, str]]:
    """How often each character follows each state; an empty one is the end."""
    counts: Counter[tuple[int, str]] = Counter()
    for value in values:
        counts.update(zip(map(states.__getitem__, places(value)), [*value, ""], strict=True))
    return counts


class _Graph:
    """Places with the number of values through and ending at each, merged step by step."""

    def __init__(self, counts: dict[tuple[int, str], int]):
        self.through: dict[int, int] = defaultdict(int)
        self.ending: dict[int, int] = defaultdict(int)
        self.next: dict[int, dict[str, int]] = defaultdict(dict)
        self.merged: dict[int, int] = {}
        self.settled = {0: None}
        for (place, shape), n in counts.items():
            self.through[place] += n
            if shape:
                self.next[place][shape] = _ONWARD[place, shape]
            else:
                self.ending[place] += n
        # How many values go on with a shape: places further on are shared, so this is no count of theirs.
        self.steps = {place: {shape: counts[place, shape] for shape in after} for place, after in self.next.items()}

    def state(self, place: int) -> int:
        """The place that stands for all those merged with ``place``."""
        while place in self.merged:
            place = self.merged[place]
        return place

    def alike(self, a: int, b: int) -> bool:
        """Hoeffding test that two states end and continue alike, down to where their values part."""
        waiting, seen = [(a, b)], set()
        while waiting:
            a, b = map(self.state, waiting.pop())
            if a == b or (a, b) in seen:
                continue
            seen.add((a, b))
            n, m = self.through[a], self.through[b]
            bound = math.sqrt(0.5 * math.log(2 / MERGE_ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ending[a] / n - self.ending[b] / m) > bound:
                return False
            x, y = self.steps.get(a, {}), self.steps.get(b, {})
            for shape in x.keys() | y.keys():
                if abs(x.get(shape, 0) / n - y.get(shape, 0) / m) > bound:
                    return False
                if shape in x and shape in y:
                    waiting.append((self.next[a][shape], self.next[b][shape]))
        return True

    def fold(self, into: int, state: int) -> None:
        """Merge two states, and those that the same shapes lead to."""
        waiting = [(into, state)]
        while waiting:
            into, state = map(self.state, waiting.pop())
            if into == state:
                continue
            if state in self.settled and into not in self.settled:
                into, state = state, into
            self.merged[state] = into
            self.through[into] += self.through[state]
            self.ending[into] += self.ending[state]
            steps = self.steps.setdefault(into, {})
            for shape, after in self.next[state].items():
                steps[shape] = steps.get(shape, 0) + self.steps[state][shape]
                if shape in self.next[into]:
                    waiting.append((self.next[into][shape], after))
                else:
                    self.next[into][shape] = after


def merge_places(counts: dict[tuple[int, str], int]) -> tuple[dict[int, int], list[dict[str, int]]]:
    """Merge alike places, from the start outwards: the state of each place, and where each shape leads from each state.

    Letters and digits count alike in a shape, so that values of one format share their
    places and its length is learned; then each state learns its own characters.
    """
    graph = _Graph(counts)
    while border := [to for s in graph.settled for _, to in sorted(graph.next[graph.state(s)].items()) if graph.state(to) not in graph.settled]:
        for place in border:
            state = graph.state(place)
            if state in graph.settled:
                continue
            twin = next((s for s in graph.settled if s not in graph.merged and graph.alike(s, state)), None)
            if twin is None:
                graph.settled[state] = None
            else:
                graph.fold(twin, state)
    row = {state: i for i, state in enumerate(dict.fromkeys(map(graph.state, graph.settled)))}
    steps = [{shape: row[graph.state(to)] for shape, to in graph.next[state].items()} for state in row]
    return {place: row[graph.state(place)] for place, _ in counts}, steps


class Draft(NamedTuple):
    """An automaton without its limits: what :class:`Format` holds, the state of each place, and the
    log probability of each known character as if its value were new."""

    states: dict[int, int]
    ends: list[float]
    steps: list[dict[str, tuple[int, float]]]
    known: dict[tuple[int, str], float]

    def limits(self, values: Iterable[str]) -> tuple[float, int, int]:
        """Lowest score, least and greatest length of known values.

        Each is scored as if it were new, so that new ones of its format score alike.
        """
        least, shortest, longest = math.inf, math.inf, 0
        for value in values:
            path = [self.states[place] for place in places(value)]
            score = (sum(map(self.known.__getitem__, zip(path, value))) + self.ends[path[-1]]) / (len(value) + 1)
            least, shortest, longest = min(least, score), min(shortest, len(value)), max(longest, len(value))
        return least, shortest, longest


def draft(states: dict[int, int], steps: list[dict[str, int]], taken: dict[tuple[int, str], int]) -> Draft:
    """Probabilities from the number of times that each character follows each state.

    Every character that the values hold anywhere can stand wherever its shape can, with a small chance.
    """
    visits: dict[int, int] = defaultdict(int)
    shaped: dict[tuple[int, str], int] = defaultdict(int)
    alphabet: dict[str, set[str]] = defaultdict(set)
    for (state, char), n in taken.items():
        visits[state] += n
        if char:
            shaped[state, char.translate(SHAPE)] += n
            alphabet[char.translate(SHAPE)].add(char)

    def chance(state: int, char: str, but: int = 0) -> float:
        """Log probability of a character, without ``but`` of its occurrences."""
        shape = char.translate(SHAPE)
        seen, size = shaped[state, shape] - but, len(alphabet[shape])
        return math.log(shaped[state, shape] / visits[state]) + math.log((taken.get((state, char), 0) - but + 0.5) / (seen + 0.5 * size))

    ends = [math.log(taken[s, ""] / visits[s]) if taken.get((s, "")) else -math.inf for s in range(len(steps))]
    onward = [{c: (to, chance(s, c)) for shape, to in after.items() for c in alphabet[shape]} for s, after in enumerate(steps)]
    return Draft(states, ends, onward, {(s, c): chance(s, c, but=1) for s, c in taken if c})


def learn_format(values: list[str]) -> Format:
    """The format of ``values``, as :func:`learn_formats` learns it from a table."""
    states, steps = merge_places(count_shapes(values))
    learned = draft(states, steps, count_characters(values, states))
    return Format(learned.ends, learned.steps, *learned.limits(values))


class Formats(dict[str, Format]):
    """Formats by kind, and how ``ordinary`` text goes on from symbol to symbol."""

    def __init__(self, formats: dict[str, Format], ordinary: dict[str, float] | None = None):
        super().__init__(formats)
        self.ordinary = ordinary or ordinary_pairs([])


def _lookalikes(text: str, found: list[Span], formats: Formats) -> Iterator[tuple[int, int, str, float]]:
    """Start, end, kind and score of what looks like a known format and overlaps no rule's finding."""
    starts, ends = [s.start for s in found], [*accumulate((s.end for s in found), max)]
    shortest = min(LONG_CHARS, *(f.shortest for f in formats.values()))
    for run in re.finditer(rf"[A-Za-z0-9+/_.=-]{{{shortest},}}", text):
        (start, end), value = run.span(), run[0]
        if _plain(value):
            continue
        before = bisect_left(starts, end)
        if len(value) >= LONG_CHARS and not (before and ends[before - 1] > start):
            scores = {kind: f.score(value) for kind, f in formats.items()}
            best = max(scores, key=lambda kind: scores[kind] - formats[kind].least)
            if scores[best] >= formats[best].least:
                yield start, end, best, scores[best]
                continue
        free = start
        for at in [start, *(i + 1 for i in range(start, end) if text[i] in SEPARATORS)]:
            before = bisect_right(starts, at)
            if at < free or end - at < shortest or (before and ends[before - 1] > at):
                continue
            stop = min(end, starts[before]) if before < len(starts) else end
            parts = [(f.part(text, at, stop, stop < end, formats.ordinary), kind) for kind, f in formats.items()]
            if parts := [(*part, kind) for part, kind in parts if part]:
                free, score, kind = max(parts, key=lambda p: (p[0], p[1] - formats[p[2]].least))
                yield at, free, kind, score


def findings(text: str | None, formats: dict[str, Format]) -> list[dict]:
    """All findings in a whole text, in order: those of the rules, then what looks like a known format.

    ``score`` is the likelihood per character under the kind's format, null
    where the kind has none. A learned finding is named ``like_<kind>``; it never
    overlaps a rule's finding.
    """
    text = text or ""
    found = rule_findings(text)
    out = []
    for s in found:
        score = formats[KINDS[s.order]].score(text[s.value : s.end]) if KINDS[s.order] in formats else None
        out.append((s.start, s.order, s.end, KINDS[s.order], score))
    if formats:
        known = formats if isinstance(formats, Formats) else Formats(formats)
        out += [(start, len(KINDS), end, f"like_{kind}", score) for start, end, kind, score in _lookalikes(text, found, known)]
    return [
        {"kind": kind, "start": start, "end": end, "score": None if score is None else math.exp(score)}
        for start, _, end, kind, score in sorted(out, key=lambda x: x[:3])
    ]


def _counted(known: DataFrame, count: Callable[[str, Iterable[str]], Counter[tuple[int, str]]]) -> dict[str, dict[tuple[int, str], int]]:
    """Sums of what ``count`` counts in the values of each kind."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter[tuple[int, str]]] = defaultdict(Counter)
        for batch in batches:
            for kind, values in batch.groupby("kind")["value"]:
                counts[kind].update(count(kind, values))
        rows = [(kind, state, sign, n) for kind, found in counts.items() for (state, sign), n in found.items()]
        yield pd.DataFrame(rows, columns=["kind", "state", "sign", "n"])

    sums: dict[str, dict[tuple[int, str], int]] = defaultdict(dict)
    parts = known.mapInPandas(of, "kind string, state long, sign string, n long")
    for r in parts.groupBy("kind", "state", "sign").agg(F.sum("n").alias("n")).orderBy("kind", "state", "sign").collect():
        sums[r.kind][r.state, r.sign] = r.n
    return sums


def learn_formats(docs: DataFrame, text: str = "text") -> Formats:
    """Formats of the credentials that the rules find in all of ``docs``.

    Every different value counts, and so does all text around them. Spark counts; only the
    counts, whose number does not grow with the documents, are brought together.
    A kind with fewer than ``LEAST_EXAMPLES`` values gets no format.
    """

    @text_udf("array<struct<kind:string, value:string>>")
    def labelled(texts: pd.Series) -> pd.Series:
        out = []
        for body in texts:
            spans = rule_findings(body or "")
            out.append([{"kind": KINDS[s.order], "value": body[s.value : s.end]} for s in spans])
        return pd.Series(out)

    known = materialize(docs.select(F.inline(labelled(text))).distinct(), "credentials")
    common = [r.kind for r in known.groupBy("kind").count().where(F.col("count") >= LEAST_EXAMPLES).collect()]
    if not common:
        return Formats({})
    known = known.where(F.col("kind").isin(common))
    merged = {kind: merge_places(counts) for kind, counts in _counted(known, lambda _, values: count_shapes(values)).items()}
    states = {kind: of for kind, (of, _) in merged.items()}
    taken = _counted(known, lambda kind, values: count_characters(values, states[kind]))
    drafts = {kind: draft(*merged[kind], taken[kind]) for kind in sorted(merged)}

    def limits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(kind, *drafts[kind].limits(values)) for kind, values in batch.groupby("kind")["value"]]
            yield pd.DataFrame(rows, columns=["kind", "least", "shortest", "longest"])

    found = known.mapInPandas(limits, "kind string, least double, shortest int, longest int")
    found = found.groupBy("kind").agg(F.min("least"), F.min("shortest"), F.max("longest"))
    bounds = {kind: limit for kind, *limit in found.collect()}
    formats = {kind: Format(d.ends, d.steps, *bounds[kind]) for kind, d in drafts.items()}

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = sum((count_pairs(batch["text"]) for batch in batches), np.zeros(len(SYMBOLS) ** 2, np.int64))
        yield pd.DataFrame({"pair": counts.nonzero()[0], "n": counts[counts.nonzero()]})

    ordinary = np.zeros(len(SYMBOLS) ** 2, np.int64)
    for r in docs.select(F.col(text).alias("text")).mapInPandas(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        ordinary[r.pair] = r.n
    return Formats(formats, pair_chances(ordinary))


def secrets(text: str, formats: dict[str, Format]) -> Column:
    """All findings in text column ``text``, as :func:`findings` lists them; none in a null text."""

    @text_udf(FINDINGS)
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([findings(t, formats) for t in texts])

    return of(F.col(text))


def masked(text: str, formats: dict[str, Format]) -> Column:
    """Text column ``text`` with every finding replaced by ``MASK``; a null text stays null."""

    def mask(body: str | None) -> str | None:
        parts, at = [], 0
        for s in findings(body, formats):
            if s["end"] > at:
                if s["start"] >= at:
                    parts += [body[at : s["start"]], MASK]
                at = s["end"]
        return "".join([*parts, body[at:]]) if parts else body

    @text_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([mask(t) for t in texts], dtype=object)

    return of(F.col(text))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: findings by rule, a digest of the rules' findings, and all findings as text."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", secrets("text", learn_formats(docs)).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    rules = F.filter("found", lambda s: s.kind.isin(*KINDS))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(rules), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
