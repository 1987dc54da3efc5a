"""The prefix trie against plain Python, on small made-up conversations."""

import hashlib
import random

import pytest

from stratus.llm import tries

SCHEMA = "conv_id bigint, turn int, role string, text string, Code string, shard int"


def plain_trie(conversations):
    members, children = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, tokens, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below, all_members = children.get(node, []), members[node]
        leaves[node] = sum(leaves[b] for b in below) or 1
        tokens[node] = sum(tokens[b] for b in below) + (len(all_members) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(all_members) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(all_members), len(node), parent, len(all_members), len(below), leaves[node], tokens[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def conversations():
    """Made-up chat turns: few different ones, so that openings are shared; a third of the conversations are copies of one."""
    r = random.Random(8)
    turn = lambda: (r.choice(["user", "assistant", ""]), r.choice(["hello", "yes", "Ünï", "", "a longer answer"]))
    out = {i: [turn() for _ in range(r.choice([1, 2, 3, 6]))] for i in range(600)}
    out |= {i: [("user", "hello"), ("assistant", "yes")] for i in range(600, 900)}
    out |= {-5: [turn() for _ in range(300)], 901: [], 902: []}
    return out


@pytest.mark.parametrize("shard_turns", [20, 500_000])
def test_trie_equals_a_plain_one(spark, conversations, shard_turns):
    rows = [(c, i if i else None, role or None, text or None, "extra", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c, 1) for c in conversations] + [(901, 2), (None, 3)], "conv_id bigint, turn int")
    got = tries.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), ids, shard_turns=shard_turns).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_trie(conversations)


def test_no_ids_and_repeated_turns(spark):
    turns = spark.createDataFrame([(None, 0, "user", "lost", "", 0), (1, 0, "user", "b", "", 0), (1, 0, "user", "a", "", 0), (1, 0, "user", "a", "", 0)], SCHEMA)
    got = tries.prefix_trie(turns).orderBy("depth").collect()
    assert [(r["conv_id"], r["depth"], r["n_convs"], r["n_children"]) for r in got] == [(1, 0, 1, 1), (1, 1, 1, 1), (1, 2, 1, 1), (1, 3, 1, 0)]
    assert tries.prefix_trie(turns.where("conv_id is null")).collect() == [] == tries.prefix_trie(turns.limit(0)).collect()
