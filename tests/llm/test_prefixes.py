"""The tree of conversation beginnings against one built from dictionaries."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from reachlens.llm.prefixes import SlotTable, prefix_tree

CONVERSATIONS = "conv_id bigint, turns array<struct<role:string,text:string>>, node string, depth int"


def plain_tree(conversations):
    """All nodes from first principles."""
    members, ends = {}, {}
    for conv_id, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or ())
        ends.setdefault(path, []).append(conv_id)
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text))
    children = {node: [m for m in members if m and m[:-1] == node] for node in members}
    rows = []
    for node in members:
        below = [m for m in members if m[:len(node)] == node]
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), sum(not children[m] for m in below),
                     sum((len(members[m]) - 1) * words(m[-1][1]) for m in below if m),
                     hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("least_busy", [0, 5, 40, 10_000])
def test_tree_equals_plain_one(spark, least_busy):
    """Made-up turns from a small set, so that many conversations share beginnings."""
    rng = random.Random(4)
    texts = ["hello there", "yes", "", None, "a  b\x1fc \t d", "é ß x"]
    conversations = [(i, [(rng.choice(["user", "bot", None]), rng.choice(texts[:k])) for _ in range(rng.randint(0, 5))])
                     for i, k in enumerate(rng.choices([1, 2, 6], k=150))]
    conversations += [(i, [("user", "copy me"), ("bot", "same again")]) for i in range(200, 320)]
    conversations += [(400, None), (401, []), (402, [("user", "long") for _ in range(120)]), (-7, [("us", "er")]),
                      (403, [("u", "ser")])]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in conversations], CONVERSATIONS).repartition(6)
    found = prefix_tree(table, least_busy=least_busy, busy_share=0.0)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_tree(conversations)


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], CONVERSATIONS)).count() == 0


def test_slots_are_minimal_and_checked():
    digests = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    table = SlotTable(digests[:4000])
    assert sorted(table.find(digests[:4000])) == list(range(4000))
    assert (table.find(digests[4000:]) == -1).all()
