"""Connected components against a brute-force union-find."""

from __future__ import annotations

import random

from reachlens.operators.graph import connected_components
from reachlens.plans.linked import customer_links, linked_customer_groups


def _brute_force(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    # A long chain (deep component), a star, a cycle, repeated and reversed edges, and noise.
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    edges += [("s000", f"s{i:03d}") for i in range(1, 25)]
    edges += [("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("c2", "c1"), ("c1", "c2")]
    edges += [(f"r{rng.randrange(60):02d}", f"r{rng.randrange(60):02d}") for _ in range(50)]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _brute_force(edges)


def test_linked_groups_from_cards_accounts_and_transactions(spark):
    # Invented ids: K1 belongs to C1 on C2's account, and C3 paid with C2's card K2.
    cards = spark.createDataFrame([("K1", "C1", "A2"), ("K2", "C2", "A2"), ("K3", "C5", None)],
                                  "card_id string, customer_id string, account_id string")
    accounts = spark.createDataFrame([("A2", "C2"), ("A5", "C5")],
                                     "account_id string, customer_id string")
    txns = spark.createDataFrame([("C3", "K2"), ("C3", "K2"), ("C5", "K3"), (None, "K1"),
                                  ("C9", "K404")], "customer_id string, card_id string")
    links = {tuple(sorted(r)) for r in customer_links(cards, accounts, txns).collect()}
    assert links == {("C1", "C2"), ("C2", "C3")}
    groups = {r.customer_id: (r.group_id, r.group_size)
              for r in linked_customer_groups(cards, accounts, txns).collect()}
    assert groups == {"C1": ("C1", 3), "C2": ("C1", 3), "C3": ("C1", 3)}
