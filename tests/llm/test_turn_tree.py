"""The tree of shared beginnings against a plain one. All chat turns are made up for the test."""

import hashlib
import random

import pytest

from ablift.llm.turn_tree import build_turn_tree, gather_turns

SCHEMA = "conv_id long, turns array<struct<role string, text string>>"


def plain_tree(talks):
    members, ends = {}, {}
    for conv_id, turns in talks:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
        ends.setdefault(turns, []).append(conv_id)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    rows, sums = [], {}
    for node in sorted(members, key=len, reverse=True):
        below = [sums[c] for c in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        sums[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below), *sums[node],
                     hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def talks():
    chance = random.Random(6)
    texts = ["hi", "how are you?", "日本 é", "", None, "fine"]
    talks = [(i, [(chance.choice(["user", "assistant", None]), chance.choice(texts)) for _ in range(chance.choice([0, 1, 2, 3, 5, 9]))]) for i in range(200)]
    long = [("user", chance.choice(texts)) for _ in range(40)]
    talks += [(1000 + i, long[:chance.randint(7, 40)] + [("assistant", str(chance.randint(0, 2)))] * chance.randint(0, 3)) for i in range(150)]
    return talks + [(20_000 + i, [("user", "same")]) for i in range(50)] + [(3, [("user", "hi")]), (900, None)]


@pytest.mark.parametrize("crowded", [1_000_000, 100])
def test_tree_equals_a_plain_one(spark, talks, crowded):
    got = build_turn_tree(spark.createDataFrame([*talks, (None, [("user", "hi")])], SCHEMA).repartition(5), crowded)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_tree(talks)


def test_turns_in_order(spark):
    rows = [(1, 2, "b", "x", 0), (1, None, None, None, 0), (1, 1, "a", "y", 0), (1, 2, "a", None, 0), (None, 1, "a", "z", 0)]
    got = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in got] == [(1, [("", ""), ("a", "y"), ("a", ""), ("b", "x")])]


def test_no_conversations(spark):
    assert build_turn_tree(spark.createDataFrame([], SCHEMA)).count() == 0
