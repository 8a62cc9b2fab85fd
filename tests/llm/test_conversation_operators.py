"""Shared openings and repair of conversations, on turns made up for the test."""

import random

import numpy as np
import pytest

from callscore.llm.centroids import subtree_sums
from callscore.llm.prefix_trie import shared_openings
from callscore.llm.turn_repair import END, costs_to_go, repair_turns, trace

TURNS = "conv_id long, place long, turn long, role string, text string, words int, keys string"


def turns_of(spark, talks):
    rows = [(conv, k, k, role, text, 7, "clash") for conv, talk in talks.items() for k, (role, text) in enumerate(talk)]
    return spark.createDataFrame(rows, TURNS), spark.createDataFrame([(conv,) for conv in talks], "conv_id long")


@pytest.mark.parametrize("reach", [1, 3, 10_000])
def test_subtree_sums_equal_sums_from_the_leaves_up(reach):
    draw = random.Random(reach)
    up = np.array([k if draw.random() < 0.01 else draw.randrange(max(0, k - reach), k or 1) for k in range(3000)])
    values = np.array([[draw.randrange(9), 1] for _ in up])
    wanted, weight = values.copy(), np.ones(len(up), np.int64)
    for k in reversed(range(len(up))):
        if up[k] != k:
            wanted[up[k]] += wanted[k]
            weight[up[k]] += weight[k]
    assert np.array_equal(subtree_sums(up, weight, values), wanted)


def test_openings_of_few_conversations(spark):
    hello, bye = ("user", "hello there you"), ("assistant", "bye now")
    talks = {4: [hello, bye], 2: [hello, bye], 7: [hello], 9: [], 5: [(None, None), bye]}
    out = shared_openings(*turns_of(spark, talks)).drop("ends_sha256").collect()
    assert sorted(map(tuple, out)) == [
        (2, 0, None, 5, 2, 2, 8), (2, 1, 2, 3, 1, 1, 8), (2, 2, 2, 2, 0, 1, 2), (5, 1, 2, 1, 1, 1, 0), (5, 2, 5, 1, 0, 1, 0)]


def test_openings_with_one_long_and_many_equal_conversations(spark):
    talks = {0: [("user", f"turn {k}") for k in range(300)]} | {k: [("user", "same start"), ("assistant", str(k % 3))] for k in range(1, 200)}
    nodes = {(row.depth, row.conv_id): row for row in shared_openings(*turns_of(spark, talks)).collect()}
    assert len(nodes) == 1 + 300 + 1 + 3
    assert nodes[0, 0].n_leaves == 4 and nodes[1, 1].n_leaves == 3
    assert nodes[0, 0].saved_tokens == nodes[1, 1].saved_tokens == 198 * 2 + (199 - 3)


def test_no_conversations(spark):
    turns, ids = turns_of(spark, {})
    assert shared_openings(turns, ids).count() == 0
    assert [part.count() for part in repair_turns(turns, ids)] == [0, 0]


def test_costs_soon_differ_by_a_constant_only():
    draw = random.Random(1)
    codes = bytes(draw.choice([0, 1, 2, 3, 6, 7, 10]) for _ in range(200))
    one, other = costs_to_go(codes, END)[0], costs_to_go(codes, (0, 0, 0, 0))[0]
    assert len({a - b for a, b in zip(one, other)}) == 1


def test_edits_of_short_conversations():
    assert trace(b"", END, 0, True) == ("", 0, 0, [])
    assert trace(bytes([1, 2, 3]), END, 0, True)[:2] == ("KKK", 0)
    assert trace(bytes([2]), END, 0, True)[:2] == ("KI", 2)
    assert trace(bytes([1]), END, 0, True)[:2] == ("D", 3)
    assert trace(bytes([2, 10, 3]), END, 0, True)[:2] == ("KDK", 3)


def test_chunks_give_the_repair_of_the_whole_conversation(spark):
    draw = random.Random(5)
    talks = {conv: [(draw.choice(["user", "assistant", "system", None, "tool"]), draw.choice(["Yes.", "No", "", " \n", None, f"Well, {k}!"]))
                    for k in range(length)] for conv, length in enumerate([40, 0, 1, 3, 90, 7])}
    talks[6] = [("user", "again and again.")] * 30 + [("assistant", "Once.")]
    talks[7] = [("user", f"Only users, {k}.") for k in range(61)]
    turns, ids = turns_of(spark, talks)
    whole, pieces = (repair_turns(turns, ids, chunk) for chunk in (4096, 8))
    assert sorted(whole[0].collect()) == sorted(pieces[0].collect())
    said = [[tuple(row) for row in part[1].orderBy("conv_id", "place").select("conv_id", "role", "text").collect()] for part in (whole, pieces)]
    assert said[0] == said[1]
    roles = "".join(role[0] for conv, role, _ in said[0] if conv == 4)
    assert roles.removeprefix("s").replace("ua", "") == ""


def test_rows_without_numbers_or_ids(spark):
    rows = [(1, None, "user", "First?"), (1, 5, "assistant", "Last."), (None, 1, "user", "Lost."), (1, 2, "assistant", "Middle")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report, repaired = repair_turns(turns, turns)
    assert [tuple(row) for row in report.collect()] == [(1, 2, 0, 0, 1, 1, 3, "KDK")]
    assert [row.text for row in repaired.orderBy("place").collect()] == ["First?", "Last."]
