"""The trie of conversation beginnings against one built turn by turn, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from barnacle.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def expected(rows: list[tuple]) -> list[tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(x)) for c, x in turns.items()}
    members = defaultdict(list)
    for c, sequence in sorted(whole.items()):
        for d in range(len(sequence) + 1):
            members[sequence[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node):
        yield node
        for child in children[node]:
            yield from subtree(child)

    out = []
    for node, convs in members.items():
        below = list(subtree(node))
        saved = sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in below if x)
        ends = ",".join(str(c) for c in convs if len(whole[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        out.append((convs[0], len(node), parent, len(convs), len(children[node]), sum(not children[x] for x in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(conversations) -> list[tuple]:
    return sorted(map(tuple, prefix_trie.prefix_trie(prefix_trie.turn_lists(conversations)).collect()), key=str)


def conversations(seed: int) -> list[tuple]:
    pick = random.Random(seed)
    rows = [(None, 0, "user", "no id", "x"), (900, None, None, None, "x"), (900, 1, "user", "", "x")]
    for c in pick.sample(range(800), 300):
        # A third are one and the same conversation; few texts, so that beginnings are shared.
        texts = ["hello there", "a b  c"] if c % 3 == 0 else pick.choices(["hello there", "yes", "a b\tc", ""], k=pick.choice([1, 2, 3, 9]))
        rows += [(c, i, "user" if i % 2 == 0 else "assistant", t, "x") for i, t in enumerate(texts)]
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_equal_those_of_a_plain_trie(spark, seed):
    rows = conversations(seed)
    assert found(spark.createDataFrame(rows, SCHEMA)) == expected(rows)


def test_one_conversation_and_none(spark):
    rows = [(5, i, "user", f"turn {i}", "x") for i in range(300)]
    assert found(spark.createDataFrame(rows, SCHEMA)) == expected(rows)
    assert found(spark.createDataFrame([], SCHEMA)) == []


def test_conversations_without_turns_are_members_of_the_root(spark):
    rows = spark.createDataFrame([(3, None), (2, []), (4, [("0" * 32, 6)])], "conv_id long, turns array<struct<digest: string, words: int>>")
    got = sorted(map(tuple, prefix_trie.prefix_trie(rows).collect()))
    ends = [hashlib.sha256(x).hexdigest() for x in (b"2,3", b"4")]
    assert got == [(2, 0, None, 3, 1, 1, 0, ends[0]), (4, 1, 2, 1, 0, 1, 0, ends[1])]
