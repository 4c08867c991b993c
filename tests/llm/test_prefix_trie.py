"""The trie of conversations against one built turn by turn; all turns are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from revmine.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, path string"


def by_hand(rows, also=()):
    said = {c: [] for c in also}
    for c, turn, role, text in rows:
        if c is not None:
            said.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: tuple(t[2:] for t in sorted(turns, key=lambda t: t[:2])) for c, turns in said.items()}
    nodes = {}
    for c, turns in told.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(c)
    children = {}
    for node in nodes:
        if node:
            children.setdefault(node[:-1], []).append(node)
    found = []

    def visit(node):
        below = [visit(child) for child in children.get(node, ())]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves = sum(b[0] for b in below) or 1
        saved = sum(b[1] for b in below) + (len(nodes[node]) - 1) * words
        ends = ",".join(map(str, sorted(c for c in nodes[node] if len(told[c]) == len(node))))
        found.append((min(nodes[node]), len(node), min(nodes[node[:-1]]) if node else None, len(nodes[node]), len(children.get(node, ())),
                      leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    if nodes:
        visit(())
    return sorted(found, key=str)


def table(spark, rows):
    return spark.createDataFrame([(*r, "other", None) for r in rows], SCHEMA).repartition(3)


def check(spark, rows, also=None):
    names = None if also is None else spark.createDataFrame([(c,) for c in also], "conv_id long")
    found = sorted((tuple(r) for r in prefix_trie.prefix_trie(table(spark, rows), names).collect()), key=str)
    assert found == by_hand(rows, also or ())


def test_two_fattest(spark):
    pairs = [(a, b) for a in range(40) for b in range(a + 1, 41)]
    rows = spark.createDataFrame(pairs, "a int, b int").select("a", "b", prefix_trie.two_fattest(F.col("a"), F.col("b"))).collect()
    assert all(f == max(range(a + 1, b + 1), key=lambda x: x & -x) for a, b, f in rows)


def test_trie_of_odd_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE", 4)
    numbers = random.Random(3)
    rows = []
    for c in range(60):
        turns = [numbers.choice("ab") + " x" * numbers.randrange(3) for _ in range(numbers.randrange(1, 8))]
        rows += [(c, i, "user" if i % 2 else "assistant", t) for i, t in enumerate(turns)]
    long = [(i, "user", f"turn {i} " * 3) for i in range(70)]
    for c, n in ((100, 70), (101, 64), (102, 64), (103, 33), (104, 1), (-7, 70)):
        rows += [(c, *t) for t in long[:n]]
    rows += [(105, *t) for t in long[:40]] + [(105, 40, "user", "other"), (105, 41, None, None), (106, None, None, None), (106, 0, "", ""), (None, 0, "user", "nobody's")]
    check(spark, rows, also=[1, 500, 501])


def test_only_silent_conversations_or_none(spark):
    check(spark, [], also=[4, 3])
    check(spark, [], also=[])
    check(spark, [(1, 0, "user", "word " * 50_000)])
