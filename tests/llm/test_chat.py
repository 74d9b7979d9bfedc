"""Roles recovered from transcripts. All turns are made up for the tests."""

from __future__ import annotations

import random

import pytest

from fleetpulse.llm.chat import learn, learn_roles, parse, rendered, turns

MARKERS = [("User: ", "Assistant: "), ("[human] ", "[bot] "), ("### Question\n", "### Answer\n")]


def transcript(draw):
    """Lines with role and begin; some turns have no marker but follow a blank line."""
    style, lines, said = draw.choice(MARKERS), [], []
    for turn in range(draw.randint(1, 6)):
        role = ("user", "assistant")[turn % 2]
        question = " ".join(draw.choices(["how", "why", "what", "works"], k=4)) + "?"
        body = question if role == "user" else "\n".join(["it works like this " * draw.randint(1, 5)] * draw.randint(1, 3)).strip()
        marker = style[turn % 2] if turn == 0 or draw.random() < 0.85 else ""
        text = marker + body + "\n"
        lines += [(line, role, i == 0) for i, line in enumerate(text.split("\n"))]
        said.append({"role": role, "text": "\n".join(x.strip() for x in body.split("\n"))})
    return lines, said


@pytest.fixture(scope="module")
def model():
    draw = random.Random(0)
    return learn([transcript(draw)[0] for _ in range(200)])


def test_recovers_unseen_transcripts(model):
    draw, right = random.Random(9), 0
    for _ in range(100):
        lines, said = transcript(draw)
        found = parse("\n".join(text for text, _, _ in lines), model)
        right += [(t["role"], " ".join(t["text"].split())) for t in found] == [(t["role"], " ".join(t["text"].split())) for t in said]
    assert right >= 95


def test_odd_transcripts(spark, model):
    texts = [None, "", " \n\n", "no marker at all", "User: a?\n\nAssistant: b\n\nUser: c?\n", "Assistant: x\n" + "line\n" * 20_000]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "k int, text string, role string")
    got = [r.t for r in table.select(turns("text", model).alias("t")).collect()]
    assert got[:3] == [[], [], []] and len(got[3]) == 1 and [t.role for t in got[4]] == ["user", "assistant", "user"]
    assert sum(len(t.text) for t in got[5]) > 90_000
    chat = spark.createDataFrame([([("user", "hi"), ("assistant", "yes")],)], "t array<struct<role:string, text:string>>")
    assert chat.select(rendered("t")).first()[0] == "<|user|>\nhi\n<|end|>\n<|assistant|>\nyes\n<|end|>\n"


def test_learns_from_a_table(spark):
    draw = random.Random(3)
    rows = [(i, transcript(draw)[0]) for i in range(50)] + [(99, None), (98, []), (97, [(None, "user", True)])]
    table = spark.createDataFrame(rows, "k int, lines array<struct<text:string, role:string, begins:boolean>>")
    assert learn_roles(table, "k").roles == ["assistant", "user"]
    assert parse("User: hello", learn_roles(table.limit(0), "k")) == []


def test_long_transcripts_teach(spark):
    """A single transcript of 2,500 lines, whose roles begin to alternate after the first thousand."""
    lines = [("User: hi", "user", True)] * 1000 + [("Agent: yes", "agent", True), ("User: why?", "user", True)] * 750
    table = spark.createDataFrame([(1, lines)], "k int, lines array<struct<text:string, role:string, begins:boolean>>")
    model = learn_roles(table, "k")
    assert [t["role"] for t in parse("User: why?\nAgent: yes\nUser: why?", model)] == ["user", "agent", "user"]
