"""Nodes of the prefix tree against a direct count."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from weblake.llm import conversation_tree as C

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    out = []
    for path, ids in members.items():
        under = [p for p in members if p[: len(path)] == path]
        with_child = {p[:-1] for p in members if p}
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in under if p)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(path))
        out.append((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), sum(len(p) == len(path) + 1 for p in under), sum(p not in with_child for p in under), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def rows_of(conversations):
    # Made-up chat turns, in no order.
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return rows


def test_tree(spark, monkeypatch):
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["hi", "é漢", "", "a longer text"]))
    conversations = {i * 3: [turn() for _ in range(rng.randrange(1, 6))] for i in range(150)}
    conversations |= {1000 + i: [("user", "hi"), ("assistant", "same")] for i in range(80)}  # many copies
    conversations |= {2000 + i: [("user", "hi"), ("assistant", "same"), ("user", str(i))] for i in range(60)}  # many branches
    table = spark.createDataFrame(rows_of(conversations), "conv_id long, turn long, role string, text string, path string")
    want = brute(conversations)
    for size in (C.SHARD_TURNS, 40):
        monkeypatch.setattr(C, "SHARD_TURNS", size)
        tree = C.prefix_tree(C.numbered_turns(table))
        assert tree.columns == COLUMNS
        assert sorted(map(tuple, tree.collect()), key=str) == want


def test_odd_turns(spark):
    rows = [(1, None, None, "b"), (1, 0, "u", None), (1, 0, "a", "x"), (2, 5, "", "b"), (2, 5, "", "b"), (None, 1, "u", "z")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = {1: [("", "b"), ("a", "x"), ("u", "")], 2: [("", "b"), ("", "b")]}
    assert sorted(map(tuple, C.prefix_tree(C.numbered_turns(table)).collect()), key=str) == brute(want)
    assert C.prefix_tree(C.numbered_turns(table.limit(0))).count() == 0


def test_conversations_without_turns(spark):
    table = spark.createDataFrame([(7, []), (3, [])], "conv_id long, turns array<struct<turn: binary, size: long>>")
    assert list(map(tuple, C.prefix_tree(table).collect())) == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,7").hexdigest())]


def test_double_array():
    rng = random.Random(6)
    sequences = sorted({tuple(rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(rng.randrange(6))) for _ in range(300)})
    trie, numbers, nodes = C._grown([list(s) for s in sequences])
    prefixes = {s[:i] for s in sequences for i in range(len(s) + 1)}
    assert len(nodes) == len({n for n, _, _ in nodes}) == len(prefixes)
    for path in prefixes:
        node = 0
        for turn in path:
            node = trie.child(node, numbers[turn])
        assert {t for t in numbers if trie.child(node, numbers[t]) >= 0} == {t for t in numbers if (*path, t) in prefixes}
