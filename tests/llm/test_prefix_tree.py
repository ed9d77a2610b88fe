import hashlib
import random

import numpy as np
import pytest

from landwise.llm.prefix_tree import common_turns, prefix_tree, reach_left, reach_right, sparse_table

SCHEMA = "conv_id bigint, turn bigint, role string, text string, id string, path int"


def brute_force(conversations):
    """Sorted node rows of {id: [(role, text), ...]}."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    out = []
    for node, ids in members.items():
        under = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in under if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n)
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                    sum(bool(m) and m[:-1] == node for m in members), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_conversations(dice, n):
    texts = ["", "hi", "héllo", "so?", "x" * 50]
    out = {}
    for i in dice.sample(range(10 * n), n):
        known = list(out.values())
        head = dice.choice(known)[:dice.randrange(6)] if known and dice.random() < 0.7 else []
        out[i] = head + [(dice.choice(["user", "assistant", ""]), dice.choice(texts)) for _ in range(dice.randrange(4))]
    for i in range(n):
        out[100 * n + i] = [("user", "the same"), ("assistant", "answer")]
    return out


@pytest.mark.parametrize("block_turns", [20, 1 << 18])
def test_equals_brute_force(spark, block_turns):
    # Chat turns made up for the test.
    dice = random.Random(block_turns)
    conversations = made_up_conversations(dice, 60)
    conversations[7777777] = [("user", f"turn {k}") for k in range(300)]
    conversations[7777778] = conversations[7777777][:299] + [("user", "other end")]
    rows = [(i, t, *turn, "x", 0) for i, turns in conversations.items() for t, turn in enumerate(turns)]
    rows = [(i, None if t == 0 else t, r or None, x or None, *rest) for i, t, r, x, *rest in rows] + [(None, 1, "user", "lost", "x", 0)]
    dice.shuffle(rows)
    ids = spark.createDataFrame([(i, 1) for i in conversations], "conv_id bigint, id int")
    got = prefix_tree(spark.createDataFrame(rows, SCHEMA), ids, block_turns=block_turns).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(conversations)


def test_turnless_repeated_and_missing_rows(spark):
    turns = spark.createDataFrame([(1, 2, "b", "x", "", 0), (1, 2, "b", "x", "", 0), (1, 2, "a", "y", "", 0)], SCHEMA)
    assert [(r.depth, r.n_convs, r.n_children, r.n_leaves, r.saved) for r in prefix_tree(turns).orderBy("depth").collect()] == [
        (0, 1, 1, 1, 0), (1, 1, 1, 1, 0), (2, 1, 1, 1, 0), (3, 1, 0, 1, 0)]
    nothing = turns.limit(0)
    assert prefix_tree(nothing).collect() == []
    ids = spark.createDataFrame([(5,), (12,), (5,)], "conv_id bigint")
    (root,) = prefix_tree(nothing, ids).collect()
    assert tuple(root) == (5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,12").hexdigest())


def test_reach_of_common_beginnings():
    dice = np.random.default_rng(3)
    shared = dice.integers(0, 6, 200)
    shared[0] = -1
    table = sparse_table(shared, -2)
    row, depth = (x.ravel() for x in np.meshgrid(np.arange(200), np.arange(7)))
    left, right = reach_left(table, row, depth), reach_right(table, row, depth)
    for r, d, a, b in zip(row, depth, left, right, strict=True):
        assert (shared[a + 1:r + 1] >= d).all() and (a == 0 or shared[a] < d)
        assert (shared[r + 1:b + 1] >= d).all() and (b == 199 or shared[b + 1] < d)


def test_common_turns():
    paths = [[], [3], [3, 4], [3, 4, 5], [3, 4, 6, 1], [9]]
    turns = np.array([[0, t] for p in paths for t in p], dtype="<u8")
    length = np.array(list(map(len, paths)))
    assert common_turns(turns, np.cumsum(length) - length, length).tolist() == [-1, 0, 1, 2, 2, 0]
