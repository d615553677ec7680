"""Source mixes: targets against a plain calculation, copies and positions against their definition."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reachlens.llm.curriculum import Share, due_at, mix_sources, training_order

SHARES = (Share(5, (3.0, 2.0, 1.0)), Share(2), Share(1, (0.0, 4.0)))
DOCS = "doc_id bigint, text string, source string, size string, position int"


def plain_targets(sizes, weights, repeats):
    """Share out all words; whatever exceeds a source's limit is shared again by weight."""
    targets, open_ = {}, set(sizes)
    while open_:
        rest = sum(sizes.values()) - sum(targets.values())
        level = rest / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > repeats * sizes[s]}
        if not full:
            return targets | {s: level * weights[s] for s in open_}
        targets |= {s: float(repeats * sizes[s]) for s in full}
        open_ -= full
    return targets


@pytest.fixture(scope="module")
def mixed(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), rng.choice(["b", "b", "b", "Z", "é", None]), "x", 1)
            for i in range(400)]
    rows += [(1000, None, "b", "x", 1), (1001, "\x0b \t", "empty", "x", 1), (1002, "one\x85word \x1f x", "tiny", "x", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    return rows, docs, mix_sources(docs.repartition(7), SHARES, block_rows=20).collect()


def test_targets_are_met_to_the_word(mixed):
    rows, _, found = mixed
    assert {r.doc_id for r in found} == {r[0] for r in rows} and len(found) == len(rows)
    sizes, taken = {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert r.taken == sum(c.words for c in r.copies) <= 3 * r.size
    names = sorted(sizes, key=lambda s: (s is None, s))
    expected = plain_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, 3)
    assert sizes["tiny"] == 3 and sizes["empty"] == 0
    for r in found:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
    assert taken == {s: round(t) for s, t in expected.items()}


def test_positions_follow_the_schedule(mixed):
    """By any moment, each source has given the share of its words that its rates add up to."""
    _, _, found = mixed
    names = sorted({r.source for r in found}, key=lambda s: (s is None, s))
    for i, name in enumerate(names):
        rates = SHARES[i % 3].rates
        copies = sorted((c.position, c.words) for r in found if r.source == name for c in r.copies)
        total = sum(words for _, words in copies)
        for moment in (0.1, 0.5, 0.8) if total > 500 else ():
            fine = [(k + 0.5) / 10_000 for k in range(10_000)]
            rate = lambda t: rates[int(t * (len(rates) - 1))] + (t * (len(rates) - 1) % 1) * (
                rates[int(t * (len(rates) - 1)) + 1] - rates[int(t * (len(rates) - 1))])
            due = sum(rate(t) for t in fine if t < moment) / sum(map(rate, fine))
            assert sum(w for p, w in copies if p < moment) / total == pytest.approx(due, abs=40 / total + 0.001)


def test_order_reruns_and_empty_table(spark, mixed):
    _, docs, found = mixed
    again = mix_sources(docs.repartition(2), SHARES, block_rows=1000)
    assert sorted(again.collect(), key=lambda r: r.doc_id) == sorted(found, key=lambda r: r.doc_id)
    order = training_order(again).collect()
    assert [r.position for r in order] == sorted(r.position for r in order)
    assert sum(r.words for r in order) == sum(r.taken for r in found)
    assert mix_sources(docs.limit(0), SHARES).count() == 0


def test_due_at_inverts_the_schedule(spark):
    moments = spark.range(101).select((F.col("id") / 100).alias("t"))
    done = 3 * F.col("t") - F.col("t") ** 2  # the integral of 3 - 2t
    rows = moments.select("t", due_at(done / 2, (3.0, 2.0, 1.0)).alias("found")).collect()
    assert all(r.found == pytest.approx(r.t, abs=1e-9) for r in rows)
