"""The prefix tree of conversations against one built node by node."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from carestar.llm import trie
from carestar.llm.trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth string, size string"


def conversations(spark, rows):
    return spark.createDataFrame([(*row, "a", "b", "c") for row in rows], SCHEMA)


def slow_trie(rows, more_ids=()):
    said = {c: [] for c in more_ids}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            said.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(said):
        turns = tuple(turn[2:] for turn in sorted(said[conv_id]))
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, tokens = defaultdict(int), defaultdict(int)
    for node, of_node in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            tokens[node[:depth]] += (len(of_node) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (
            of_node[0], len(node), members[node[:-1]][0] if node else None, len(of_node), children[node], leaves[node], tokens[node],
            sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        )
        for node, of_node in members.items()
    )


def generated(seed, count):
    """Made-up chat turns: common openings, one long conversation, numbers with gaps and nulls."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        turns = [(rng.choice(["user", "assistant", None]), rng.choice(["hello", "", None, "é"])) for _ in range(rng.randint(1, 7))]
        if i % 3 == 0:
            turns = [("user", "the same start"), ("assistant", "and reply")] + turns
        rows += [(i * 7, k * 3 if k else None, *turn) for k, turn in enumerate(turns)]
    rows += [(5000 + i, k, "user", f"step {k}") for i in range(2) for k in range(60 + i)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [1024, 4])
def test_matches_tree_built_node_by_node(spark, monkeypatch, block):
    monkeypatch.setattr(trie, "TURNS_PER_BLOCK", block)
    monkeypatch.setattr(trie, "IDS_PER_CHUNK", block)
    rows = generated(block, 60) + [(None, 1, "user", "no id"), (5000, 3, "user", "step 3"), (14, None, None, None)]
    more = spark.createDataFrame([(0,), (9001,), (9001,), (9000,), (None,)], "conv_id long")
    found = conversation_trie(conversations(spark, rows), more).collect()
    assert sorted(map(tuple, found), key=str) == sorted(slow_trie(rows, [9000, 9001]), key=str)


def test_empty_table(spark):
    assert conversation_trie(conversations(spark, [])).count() == 0
