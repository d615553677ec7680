"""Conversion under other rules against one pass over the rows per rule."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from reachlens import jobs


def test_every_combination_equals_its_own_count(spark, data_root):
    sample = os.path.join(data_root, "sf0.001")
    got = jobs.conversion_rule_comparison(spark, sample, installments=(3, 12, 3), post_days=(21, 0, 7)).collect()
    mart = jobs.mart_campaign_conversion(spark, sample).collect()
    bought = jobs.fact_transaction(spark, sample).filter("is_valid_transaction").select(
        "customer_id", "transaction_day", "installments", "amount").collect()
    by_customer = {}
    for row in bought:
        by_customer.setdefault(row.customer_id, []).append(row)
    assert len(got) == 6 * len({r.campaign_id for r in mart})
    for row in got:
        pairs = [r for r in mart if r.campaign_id == row.campaign_id]
        counted = [[t for t in by_customer.get(p.customer_id, []) if t.installments == row.installments
                    and p.start_date <= t.transaction_day <= p.end_date + dt.timedelta(days=row.post_days)] for p in pairs]
        assert (row.impacted, row.converted, row.num_txn) == (len(pairs), sum(map(bool, counted)), sum(map(len, counted)))
        assert row.total_amount == sum(t.amount for found in counted for t in found)
        assert row.conversion_rate_pct == pytest.approx(100 * row.converted / row.impacted, abs=0.00501)
    metrics = {r.campaign_id: r for r in jobs.campaign_metrics(spark, sample).collect()}
    for row in got:
        if (row.installments, row.post_days) == (3, 0):
            official = metrics[row.campaign_id]
            assert (row.converted, row.conversion_rate_pct, row.num_txn, row.total_amount) == (
                official.converted, official.conversion_rate_pct, official.num_txn, official.total_amount)
