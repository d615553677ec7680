"""Builds, exports, landing and incremental maintenance against the batch models."""

from __future__ import annotations

import os
import tempfile
from types import SimpleNamespace

import pytest

from reachlens import jobs
from reachlens.sources.raw import MissingColumnError, conform
from reachlens.streaming import incremental


def _scratch():
    return tempfile.mkdtemp(prefix="reachlens-test-", dir="/tmp")


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.001")


def test_upserts_by_arrival_day_equal_staging(spark, sample):
    got = jobs.upsert_transactions_incremental(spark, sample, cutoff="2026-07-20 00:00:00",
                                               out_dir=_scratch())
    assert _same(got, jobs.stg_transactions(spark, sample))
    events = jobs.upsert_campaign_events_incremental(spark, sample, cutoff="2026-07-20 00:00:00",
                                                     out_dir=_scratch())
    assert _same(events, jobs.stg_campaign_events(spark, sample))


def test_incremental_mart_equals_batch_mart(spark, sample):
    got = jobs.refresh_conversion_mart_incremental(spark, sample, cutoff="2026-07-25 00:00:00",
                                                   out_dir=_scratch())
    assert _same(got, jobs.mart_campaign_conversion(spark, sample))


def test_mart_refresh_applies_the_last_week_by_day(spark, sample, monkeypatch):
    """Without a cutoff, all that arrives from a week before the clock on comes in daily batches."""
    cutoffs = []

    def refresh(spark, sources, folder, as_of, cutoff):
        cutoffs.append(cutoff)
        return SimpleNamespace(mart=SimpleNamespace(read=lambda: None))

    monkeypatch.setattr(incremental, "refresh_by_arrival_day", refresh)
    jobs.refresh_conversion_mart_incremental(spark, sample, as_of="2026-07-01 00:00:00",
                                             out_dir=_scratch())
    assert cutoffs == ["2026-06-24 00:00:00"]


def test_landing_refuses_a_missing_column(spark):
    # An invented feed file that lost its amount column.
    df = spark.createDataFrame([("TX1", "C1")], "transaction_id string, customer_id string")
    with pytest.raises(MissingColumnError):
        conform(df, "raw_transactions")


def test_organic_baseline_is_empty_for_an_invalid_campaign(spark, sample):
    assert jobs.organic_conversion_baseline(spark, sample, campaign_id="CPG2606BAD").count() == 0
    assert jobs.report_conversion_by_segment(spark, sample, campaign_id="nope").count() == 0
