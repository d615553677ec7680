"""Propensity scores are judged on a held-out campaign; segments against the best of many plain k-means runs."""

from __future__ import annotations

import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from reachlens import jobs
from reachlens.plans.models import Warehouse
from reachlens.plans.propensity import customer_spend_segments, earlier_activity
from reachlens.session import written

FLAGSHIP = "CPG2605CUO3"


@pytest.fixture(scope="module")
def stored(spark, data_root):
    wh = Warehouse.from_path(spark, os.path.join(data_root, "sf0.01"))
    for name in ("stg_customers", "stg_transactions", "mart_campaign_conversion"):
        wh.substitute(name, written(wh.table(name), name))
    return wh


def test_propensity_ranks_nearly_as_well_as_earlier_purchases(spark, stored):
    scored = jobs.conversion_propensity_model(spark, stored)
    assert scored.count() == stored.mart_campaign_conversion.filter(F.col("campaign_id") == FLAGSHIP).count()
    assert scored.filter(~F.col("propensity").between(0, 1)).isEmpty()
    start = stored.stg_campaigns.filter(F.col("campaign_id") == FLAGSHIP).first().start_date
    bought = (stored.transactions.filter(F.col("is_valid_transaction") & (F.col("transaction_day") < F.lit(start)))
              .groupBy("customer_id").agg(F.count("*").cast("double").alias("earlier")))
    rows = scored.join(bought, "customer_id", "left").fillna(0.0, ["earlier"]).withColumn(
        "label", F.col("is_converted").cast("double"))
    area = lambda column: BinaryClassificationEvaluator(rawPredictionCol=column, labelCol="label").evaluate(rows)
    assert area("propensity") > area("earlier") - 0.03
    mean = rows.agg(F.avg("propensity"), F.avg("label")).first()
    assert abs(mean[0] - mean[1]) < 0.1


def test_propensity_ignores_what_comes_after_the_start(spark, data_root, stored):
    start = stored.stg_campaigns.filter(F.col("campaign_id") == FLAGSHIP).first().start_date
    mart = stored.mart_campaign_conversion
    before = earlier_activity(mart, stored.transactions.filter(F.col("transaction_day") < F.lit(start)))
    usual = earlier_activity(mart, stored.transactions)
    of_flagship = lambda rows: sorted(tuple(r) for r in rows.filter(F.col("campaign_id") == FLAGSHIP).collect())
    assert of_flagship(before) == of_flagship(usual) != []


@pytest.mark.parametrize("campaign_id, rows", [("CPG2601BIEN", True), ("no such campaign", False)])
def test_first_campaign_has_no_propensity(spark, stored, campaign_id, rows):
    scored = jobs.conversion_propensity_model(spark, stored, campaign_id)
    assert scored.filter(F.col("propensity").isNotNull()).isEmpty() and scored.isEmpty() != rows


def plain_k_means(points, k, starts=60):
    """The smallest sum of squared distances that any start reaches."""
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(60):
            nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i] for i in range(k)])
        best = min(best, ((points - centres[nearest]) ** 2).sum())
    return best


def test_segments_are_compact(spark, stored):
    rows = jobs.customer_spend_segments(spark, stored).collect()
    categories = {r.merchant_id: r.merchant_category for r in stored.dim_merchant.collect()}
    known = {r.customer_id for r in stored.stg_customers.select("customer_id").collect()}
    totals = {}
    for t in stored.stg_transactions.filter("is_valid_transaction").collect():
        if t.customer_id in known:
            spend = totals.setdefault(t.customer_id, {"n": 0, "all": Decimal(0), "installments": Decimal(0)})
            spend["n"] += 1
            for part in ["all", ("category", categories.get(t.merchant_id))] + ["installments"] * ((t.installments or 0) > 1):
                spend[part] = spend.get(part, 0) + t.amount
    assert {r.customer_id: (r.num_txn, r.valid_spend) for r in rows} == {c: (s["n"], s["all"]) for c, s in totals.items()}
    parts = ["installments", *sorted({p for s in totals.values() for p in s if isinstance(p, tuple)}, key=str)]
    points = np.array([[float(totals[r.customer_id].get(p, 0) / r.valid_spend) for p in parts] for r in rows])
    assert np.allclose(points[:, 0], [r.installment_share for r in rows])
    segments = np.array([r.segment for r in rows])
    assert set(segments) == {1, 2, 3, 4, 5}
    means = np.array([points[segments == s].mean(axis=0) for s in range(1, 6)])
    distances = ((points[:, None] - means) ** 2).sum(axis=2)
    own = distances[np.arange(len(rows)), segments - 1]
    assert (own <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert own.sum() <= 1.1 * plain_k_means(points, 5)


def test_few_different_customers_are_their_own_segments(spark):
    """Made-up spending: two customers alike, one at an unknown merchant, one unknown customer."""
    bought = [("A", "M", 10, 3), ("B", "M", 7, 2), ("C", "X", 5, None), ("D", "M", 5, 1), ("Z", "M", 5, 1)]
    transactions = spark.createDataFrame([(c, m, Decimal(a), i, True) for c, m, a, i in bought],
                                         "customer_id string, merchant_id string, amount decimal(18,2), "
                                         "installments int, is_valid_transaction boolean")
    customers = spark.createDataFrame([(c,) for c in "ABCDE"], "customer_id string")
    merchants = spark.createDataFrame([("M", "travel")], "merchant_id string, merchant_category string")
    rows = {r.customer_id: r.segment for r in customer_spend_segments(customers, transactions, merchants).collect()}
    assert sorted(rows) == list("ABCD") and rows["A"] == rows["B"]
    assert {rows["A"], rows["C"], rows["D"]} == {1, 2, 3}
    assert customer_spend_segments(customers, transactions.limit(0), merchants).count() == 0
