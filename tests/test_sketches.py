"""Sketch estimates against exact answers over the sample transactions."""

from __future__ import annotations

import math
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from reachlens.plans import approx
from reachlens.plans.models import Warehouse


def _warehouse(spark, data_root):
    return Warehouse.from_path(spark, os.path.join(data_root, "sf0.01"))


def test_quantiles_within_rank_tolerance(spark, data_root):
    wh = _warehouse(spark, data_root)
    got = {r.merchant_category: r for r in
           approx.approx_amount_quantiles_by_category(wh.transactions, wh.dim_merchant).collect()}
    valid = (wh.transactions.filter("is_valid_transaction")
             .join(wh.dim_merchant.select("merchant_id", "merchant_category"), "merchant_id", "left")
             .select("merchant_category", F.col("amount").cast("double").alias("amount")))
    ranked = valid.withColumn("rank", F.row_number().over(
        Window.partitionBy("merchant_category").orderBy("amount")))
    groups = {}
    for r in ranked.collect():
        groups.setdefault(r.merchant_category, []).append(r.amount)
    assert set(got) == set(groups)
    for category, amounts in groups.items():
        amounts.sort()
        n = len(amounts)
        assert got[category].n == n
        for q, value in ((0.5, got[category].p50), (0.9, got[category].p90),
                         (0.99, got[category].p99)):
            exact_rank = max(1, math.ceil(q * n))
            low = amounts[max(0, exact_rank - 1 - math.ceil(0.01 * n))]
            high = amounts[min(n - 1, exact_rank - 1 + math.ceil(0.01 * n))]
            assert low <= value <= high


def test_distinct_cards_per_day_within_five_percent(spark, data_root):
    wh = _warehouse(spark, data_root)
    got = {r.day: r.approx_cards for r in approx.approx_daily_active_cards(wh.stg_transactions).collect()}
    exact = {r.day: r.n for r in wh.stg_transactions
             .filter(F.col("is_valid_transaction") & F.col("card_id").isNotNull())
             .groupBy(F.col("transaction_date").cast("date").alias("day"))
             .agg(F.count_distinct("card_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_hitters_include_the_marketplace(spark, data_root):
    wh = _warehouse(spark, data_root)
    valid = wh.stg_transactions.filter(F.col("is_valid_transaction")
                                       & F.col("merchant_id").isNotNull())
    n = valid.count()
    exact = {r.merchant_id: r["count"] for r in valid.groupBy("merchant_id").count().collect()}
    got = {r.merchant_id: r.approx_txn
           for r in approx.approx_heavy_hitter_merchants(wh.stg_transactions).collect()}
    assert "MR0000000001" in got
    assert all(m in got for m, c in exact.items() if c > 0.01 * n)
    assert all(exact[m] >= 0.008 * n for m in got)
    assert all(abs(got[m] - exact[m]) <= 0.02 * exact[m] for m in got)
