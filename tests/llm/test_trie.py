"""The trie of conversations against a plain-Python version. All turns are made up for these tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from shelterlake.llm.radix import Sequence, build
from shelterlake.llm.trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _talks(turns: list[tuple], ids: list[int]) -> dict:
    talks = {i: [] for i in ids}
    for conv, turn, role, text, _ in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        talks.setdefault(conv, []).append((role or "", text or ""))
    return {c: tuple(t) for c, t in talks.items()}


def _brute(talks: dict) -> set[tuple]:
    members = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[:-1] == m for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = ",".join(str(c) for c in sorted(convs) if talks[c] == node)
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return rows


def _some_turns() -> list[tuple]:
    rng = random.Random(3)
    turns = [(None, 0, "user", "no conversation", None), (-9, None, None, None, None), (-9, 4, "user", "é", None)]
    for conv in range(160):
        text = lambda: rng.choice(["yes", "no", "maybe é", ""]) * rng.choice([1, 1, 7])
        words = ["Hello"] * (conv % 3 > 0) + [text() for _ in range(rng.randrange(5))]
        turns += [(conv * 97, i, "assistant" if i % 2 else "user", w, "x") for i, w in enumerate(words)]
    return turns + [(20_000 + i, t, "user", "copy", None) for i in range(300) for t in range(40)]


@pytest.mark.parametrize("turns_in_tree", [1, 7, 100_000])
def test_matches_brute_force(spark, turns_in_tree):
    turns, ids = _some_turns(), [90_001, 90_002]
    talks = _talks(turns, ids)
    table = spark.createDataFrame(turns, SCHEMA)
    known = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    out = [tuple(r) for r in conversation_trie(table, known, turns_in_tree).collect()]
    assert len(out) == len(set(out)) and set(out) == _brute(talks)


def test_only_conversations_with_turns_if_none_are_named(spark):
    turns = [(1, 0, "user", "Hi", None), (1, 0, "user", "Hi", None), (2, 0, "user", "Hi", None)]
    out = {tuple(r) for r in conversation_trie(spark.createDataFrame(turns, SCHEMA)).collect()}
    assert out == _brute(_talks(turns, []))
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_layouts_keep_all_children():
    keys = [bytes([b, c]) for b in range(0, 256, 2) for c in range(b % 80)]
    random.Random(1).shuffle(keys)
    sequences = {k: Sequence(k, [], 1, 0, "") for k in keys}
    root = build(sequences.values())
    for key, sequence in sequences.items():
        node, at = root, 0
        while at < len(key):
            node = node.child(key[at])
            assert key.startswith(node.path, at)
            at += len(node.path)
        assert node.end is sequence
