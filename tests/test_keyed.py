"""Tables kept batch by batch: winners, vanished keys, counters, replays and compaction."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from reachlens.streaming.incremental import ConversionState, HourlyVolume, StagedFeed
from test_golden import AS_OF, FEEDS, _frame

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType()),
                       T.StructField("g", T.StringType())])


def _folder():
    return tempfile.mkdtemp(prefix="keyed-", dir="/tmp") + "/t"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _read(table):
    return sorted(tuple(r) for r in table.read().collect())


def test_a_batch_changes_only_what_its_rows_replace(spark):
    # invented purchases of one customer
    staged = StagedFeed(spark, _folder(), "raw_transactions", AS_OF)
    staged.merge(_frame(spark, "raw_transactions", """
T1,C1,K1,M1,2026-05-10 10:00:00,100,CLP,3,approved,purchase
T2,C1,K1,M1,2026-05-10 10:00:00,200,CLP,3,approved,purchase
T3,C1,K1,M1,2026-05-10 10:00:00,300,CLP,3,approved,purchase
T4,C1,K1,M1,2026-05-10 10:00:00,400,CLP,3,approved,purchase"""), 1)
    staged.merge(_frame(spark, "raw_transactions", "T2,C1,K1,M1,2026-05-11 10:00:00,210,CLP,3,approved,purchase"), 2)
    # T1 comes again unchanged, T2 gets a newer version, T3 an older one, T5 is new
    winners = staged.winners(_frame(spark, "raw_transactions", """
T1,C1,K1,M1,2026-05-10 10:00:00,100,CLP,3,approved,purchase
T2,C1,K1,M1,2026-05-12 10:00:00,220,CLP,3,approved,purchase
T3,C1,K1,M1,2026-05-09 10:00:00,310,CLP,3,approved,purchase
T5,C1,K1,M1,2026-05-10 10:00:00,500,CLP,3,approved,purchase"""))
    assert {(r.transaction_id, int(r.amount), r.change) for r in staged.changes(winners).collect()} == {
        ("T2", 210, -1), ("T2", 220, 1), ("T5", 500, 1)}


def _counted(spark, raw):
    """A feed, and a counter of how many of its rows are read."""
    reads = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def seen(_):
        reads.add(1)
        return True

    return raw.filter(seen(F.col(raw.columns[0]))), reads


def test_a_batch_of_both_feeds_is_read_once(spark):
    sources = {feed: _frame(spark, feed, text) for feed, text in FEEDS.items()}
    state = ConversionState(spark, _folder(), sources, AS_OF)
    events, event_reads = _counted(spark, sources["raw_campaign_events"])
    transactions, transaction_reads = _counted(spark, sources["raw_transactions"])
    state.apply(events, transactions, 1)
    assert event_reads.value == sources["raw_campaign_events"].count()
    assert transaction_reads.value == sources["raw_transactions"].count()


def test_hourly_volume_reads_a_batch_once(spark):
    raw = _frame(spark, "raw_transactions", FEEDS["raw_transactions"])
    transactions, reads = _counted(spark, raw)
    HourlyVolume(spark, _folder(), AS_OF).apply(transactions, 1)
    assert reads.value == raw.count()
