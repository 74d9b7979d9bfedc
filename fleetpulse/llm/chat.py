"""Recover who says what in plain-text chat transcripts, and render the turns in one format.

Transcripts mark speakers in many ways, or now and then not at all. A hidden Markov
model has two states per role, the first line of a turn and the lines after it.
Each state has its own mix of line features: the speaker marker, blank lines,
length, a question mark. The Viterbi path gives each line its role.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.sampling import bounded_sample

# The model learns from up to this many passages of transcripts, each of up to so many lines.
SAMPLE_PASSAGES = 2_000
SAMPLE_LINES = 1_000
SMOOTHING = 0.5
# "User:", or a word within brackets, bars, stars or behind number signs.
MARKER = re.compile(r"\s*(?:([A-Za-z]{1,14})\s?:|[#<\[(*|]{1,4}\s?([A-Za-z]{1,14})\s?[|>\])*:]{0,4})(?:\s+|$)")
TURNS = "array<struct<role:string, text:string>>"


class Model(NamedTuple):
    """Roles, and log probabilities: of starting, of each step, and of each feature's values, by state."""

    roles: list[str]
    start: np.ndarray
    steps: np.ndarray
    features: list[dict[object, np.ndarray]]


def line_features(lines: list[str]) -> list[tuple]:
    """Marker word, length class, final question mark and whether the line before is blank, per line."""
    out, blank = [], True
    for line in lines:
        marked = MARKER.match(line)
        word = (marked[1] or marked[2]).lower() if marked else ""
        size = len(line.strip())
        out.append((word, size.bit_length(), line.rstrip().endswith("?"), blank))
        blank = size == 0
    return out


def learn(transcripts: list[list[tuple[str, str, bool]]]) -> Model:
    """Count steps and features in transcripts of lines with their role and whether they begin a turn."""
    roles = sorted({role for lines in transcripts for _, role, _ in lines})
    state = {(role, begins): 2 * i + (not begins) for i, role in enumerate(roles) for begins in (True, False)}
    size = len(state)
    start, steps = np.full(size, SMOOTHING), np.full((size, size), SMOOTHING)
    counts = [Counter() for _ in range(4)]
    for lines in transcripts:
        path = [state[role, begins] for _, role, begins in lines]
        for i, (here, values) in enumerate(zip(path, line_features([text for text, _, _ in lines]), strict=True)):
            if i:
                steps[path[i - 1], here] += 1
            else:
                start[here] += 1
            for count, value in zip(counts, values, strict=True):
                count[value, here] += 1
    features = []
    for count in counts:
        table = {value: np.full(size, SMOOTHING) for value, _ in count} | {None: np.full(size, SMOOTHING)}
        for (value, here), n in count.items():
            table[value][here] += n
        total = sum(table.values())
        features.append({value: np.log(row / total) for value, row in table.items()})
    # No transcript begins, and no role changes, in the middle of a turn.
    start[1::2] = 0
    for here in range(1, size, 2):
        steps[np.arange(size) // 2 != here // 2, here] = 0
    with np.errstate(divide="ignore"):
        return Model(roles, np.log(start / max(start.sum(), 1)), np.log(steps / steps.sum(axis=1, keepdims=True)), features)


def line_states(lines: list[str], model: Model) -> list[tuple[str, bool]]:
    """The likeliest role of every line, and whether it begins a turn (Viterbi)."""
    score, back = None, []
    for values in line_features(lines):
        seen = sum(table.get(value, table[None]) for table, value in zip(model.features, values, strict=True))
        if score is None:
            score = model.start + seen
            continue
        ways = score[:, None] + model.steps
        back.append(ways.argmax(axis=0))
        score = ways.max(axis=0) + seen
    path = [int(score.argmax())]
    for best in reversed(back):
        path.append(int(best[path[-1]]))
    return [(model.roles[s // 2], s % 2 == 0) for s in reversed(path)]


def parse(text: str | None, model: Model) -> list[dict]:
    """The turns of a transcript, in order, without their speaker markers; none in a null or blank text."""
    if not text or not text.strip() or not model.roles:
        return []
    lines, turns = text.split("\n"), []
    for line, (role, begins) in zip(lines, line_states(lines, model), strict=True):
        if begins:
            marked = MARKER.match(line)
            if marked and (marked[1] or marked[2]).lower() in model.features[0]:
                line = line[marked.end() :]
            turns.append((role, [line]))
        else:
            turns[-1][1].append(line)
    return [{"role": role, "text": "\n".join(body).strip()} for role, body in turns]


def learn_roles(labelled: DataFrame, key: str, lines: str = "lines") -> Model:
    """Fit the model to a sample of transcripts whose ``lines`` are an array of ``text, role, begins``.

    Long transcripts teach by passages from anywhere in them. Those with a null line or role teach nothing.
    """
    whole = labelled.select(F.col(key).alias("key"), F.col(lines).alias("lines")).where(F.size("lines") > 0)
    whole = whole.where(F.forall("lines", lambda x: x.text.isNotNull() & x.role.isNotNull() & x.begins.isNotNull()))
    begins = F.explode(F.sequence(F.lit(1), F.greatest(F.size("lines"), F.lit(1)), F.lit(SAMPLE_LINES)))
    passages = whole.select("*", begins.alias("at")).select(F.struct("key", "at").alias("key"), F.slice("lines", F.col("at"), SAMPLE_LINES).alias("lines"))
    rows = bounded_sample(passages, "key", SAMPLE_PASSAGES).collect()
    return learn([[(x.text, x.role, x.begins) for x in r.lines] for r in rows])


def turns(text: str, model: Model) -> Column:
    """The turns of transcript column ``text``, as :func:`parse` gives them."""

    @F.pandas_udf(TURNS)
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([parse(t, model) for t in texts])

    return of(F.col(text))


def rendered(turns: str | Column) -> Column:
    """Turns in the canonical format: the role in a tag, the text, and an end tag."""
    tagged = F.transform(turns, lambda t: F.concat(F.lit("<|"), t.role, F.lit("|>\n"), t.text, F.lit("\n<|end|>\n")))
    return F.array_join(tagged, "")
