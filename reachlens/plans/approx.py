"""Approximate counts that are cheap enough to refresh often.

The set of groups is always exact; only the measures are estimated, with
sketches that Spark merges map-side (HyperLogLog++ for distinct counts, a
Greenwald-Khanna summary for quantiles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from reachlens.plans.analytics import with_category

# Quantiles reported for transaction amounts.
AMOUNT_QUANTILES = (0.5, 0.9, 0.99)

# Share of valid transactions above which a merchant is reported as a heavy hitter.
HEAVY_HITTER_SHARE = 0.009


def approx_reach_by_channel(fact_events: DataFrame) -> DataFrame:
    """Estimated distinct customers sent a message, per campaign and channel."""
    sends = fact_events.filter((F.col("event_type") == "sent") & F.col("campaign_exists")
                               & F.col("customer_exists"))
    return (sends.groupBy("campaign_id", "channel")
                 .agg(approx_distinct("customer_id").alias("approx_customers")))


def approx_amount_quantiles_by_category(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid amounts per category."""
    valid = with_category(transactions.filter(F.col("is_valid_transaction")), merchants)
    sketch = (valid.groupBy("merchant_category")
                   .agg(F.count(F.lit(1)).alias("n"),
                        approx_quantiles(F.col("amount").cast("double"), AMOUNT_QUANTILES)
                        .alias("_q")))
    return sketch.select("merchant_category", "n",
                         F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                         F.col("_q")[2].alias("p99"))


def approx_heavy_hitter_merchants(transactions: DataFrame,
                                  share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Merchants taking more than ``share`` of valid transactions (the marketplace included).

    The threshold sits between the 0.8% a merchant must exceed to be
    reported and the 1% above which it must be.
    """
    valid = transactions.filter(F.col("is_valid_transaction")).select("merchant_id")
    return (heavy_hitters(valid, "merchant_id", share)
            .select("merchant_id", F.col("n").cast("double").alias("approx_txn")))


def approx_daily_active_cards(transactions: DataFrame) -> DataFrame:
    """Estimated distinct cards with a valid transaction, per calendar day."""
    valid = transactions.filter(F.col("is_valid_transaction") & F.col("card_id").isNotNull())
    return (valid.groupBy(F.col("transaction_date").cast("date").alias("day"))
                 .agg(approx_distinct("card_id").alias("approx_cards")))
