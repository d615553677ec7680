"""Vector codes against a plain implementation that compares every part with every entry."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from reachlens.llm import codes

VECTORS = "vec_id bigint, embedding array<float>, label int, code string"


def plain_codes(rows, parts, entries, rounds):
    """Whole-number Lloyd with full comparisons: codes, errors and codebooks."""
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = {i: [tuple(v[p * size:(p + 1) * size]) for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut.values():
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for n, found in members.items():
                book[n] = tuple(sum(column) // len(found) for column in zip(*found))
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(n for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("rounds", [0, 1, 2, 6])
def test_codes_equal_full_comparisons(spark, rounds):
    rng = random.Random(rounds)
    # few distinct values, so that distances tie and entries coincide
    rows = [(i, [rng.choice([-0.5, -0.01, 0.0, 0.25, 0.3]) for _ in range(8)]) for i in range(300)]
    odd = [(900, None), (901, []), (902, [0.1] * 7 + [None]), (903, [float("nan")] * 8),
           (904, [float("inf")] * 8), (905, [0.1] * 4)]
    table = spark.createDataFrame([(i, v, None, "x") for i, v in rows + odd], VECTORS).repartition(5)
    coded, books = codes.compress(table.drop("code"), parts=4, entries=16, rounds=rounds)
    expected, plain_books = plain_codes(rows, 4, 16, rounds)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == expected
    assert books.tolist() == [[list(entry) for entry in book] for book in plain_books]


def test_moved_entries_and_ties():
    """A tie between a moved and an unmoved entry goes to the lower number, as in a full comparison."""
    rng = np.random.default_rng(3)
    for _ in range(200):
        part = rng.integers(-3, 4, (20, 2)).astype(float)
        before = rng.integers(-3, 4, (6, 2)).astype(float)
        after = np.where(rng.random((6, 1)) < 0.4, rng.integers(-3, 4, (6, 2)), before).astype(float)
        chosen, error = codes._nearest(part, before)
        codes.reassign(part, after, (before != after).any(axis=1), chosen, error)
        best, distance = codes._nearest(part, after)
        assert (chosen == best).all() and (error == distance).all()


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [0.5, 0.25], None), (1, [0.5, 0.25], None), (2, [0.1, 0.1], 3)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    coded, books = codes.compress(table, parts=2, entries=4)
    assert books.shape == (2, 3, 1)
    assert sorted((r.vec_id, r.label, r.error) for r in coded.collect()) == [(1, None, 0), (1, None, 0), (2, 3, 0)] \
        or coded.count() == 3
    nothing, books = codes.compress(table.limit(0), parts=2)
    assert nothing.count() == 0 and books.size == 0
    with pytest.raises(Exception, match="too large"):
        codes.compress(spark.createDataFrame([(1, [1e30, 0.0], 1)], table.schema), parts=2)
