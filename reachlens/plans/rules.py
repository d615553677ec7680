"""Campaign conversion under other rules: instalment counts and longer attribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.functions.columns import rate_pct
from reachlens.plans.marts import AMOUNT_SUM, campaign_lookup


def conversion_rule_comparison(mart: DataFrame, transactions: DataFrame,
                               installments: Sequence[int] = (3, 6, 12),
                               post_days: Sequence[int] = (0, 7, 21)) -> DataFrame:
    """One row per campaign, number of instalments and days of attribution after the end.

    Purchases are read once: each is filed under the shortest attribution
    that includes it, and the figures of a longer one are those of all shorter
    ones plus its own.  A customer counts as converted from the shortest one
    that includes any of their purchases.
    """
    counts = sorted(set(installments))
    after = sorted(set(post_days))
    if after and after[0] < 0:
        raise ValueError("attribution can't end before the campaign")
    # bounded by the campaign list, which is maintained by hand
    campaigns = mart.groupBy("campaign_id").agg(
        F.count("*").alias("impacted"), F.first("start_date").alias("start_date"), F.first("end_date").alias("end_date"))
    late = F.datediff("transaction_day", "end_date")
    shortest = F.least(*[F.when(late <= d, d) for d in after], F.lit(None).cast("int"))
    days = campaigns.select("campaign_id", "end_date", F.explode(F.sequence(
        "start_date", F.date_add("end_date", after[-1]))).alias("transaction_day")).select(
        "campaign_id", "transaction_day", shortest.alias("post_days"))

    bought = (transactions.filter(F.col("is_valid_transaction") & F.col("installments").isin(counts))
              .select("customer_id", "transaction_day", "installments", "amount")
              .join(campaign_lookup(days), "transaction_day")
              .groupBy("campaign_id", "customer_id", "installments", "post_days")
              .agg(F.count("*").alias("num_txn"), F.sum("amount").cast(AMOUNT_SUM).alias("amount")))
    reached = bought.join(mart.select("campaign_id", "customer_id"), ["campaign_id", "customer_id"])
    customers = reached.groupBy("campaign_id", "customer_id", "installments").agg(
        F.min("post_days").alias("post_days")).select(
        "campaign_id", "installments", "post_days", F.lit(1).alias("converted"), F.lit(0).alias("num_txn"),
        F.lit(0).cast(AMOUNT_SUM).alias("amount"))
    purchases = reached.select("campaign_id", "installments", "post_days", F.lit(0).alias("converted"), "num_txn", "amount")
    filed = purchases.unionByName(customers).groupBy("campaign_id", "installments", "post_days").agg(
        F.sum("converted").alias("converted"), F.sum("num_txn").alias("num_txn"), F.sum("amount").alias("amount"))

    # what is filed under one attribution counts for every longer one too
    longer = F.filter(F.array(*map(F.lit, after)), lambda d: d >= F.col("post_days"))
    totals = filed.withColumn("post_days", F.explode(longer)).groupBy("campaign_id", "installments", "post_days").agg(
        *[F.sum(c).alias(c) for c in ("converted", "num_txn", "amount")])
    grid = campaigns.select("campaign_id", "impacted", F.explode(F.array(*map(F.lit, counts))).alias("installments")).select(
        "*", F.explode(F.array(*map(F.lit, after))).alias("post_days"))
    converted = F.coalesce("converted", F.lit(0)).alias("converted")
    return grid.join(totals, ["campaign_id", "installments", "post_days"], "left").withColumn("converted", converted).select(
        "campaign_id", "installments", "post_days", "impacted", "converted",
        rate_pct("converted", "impacted").alias("conversion_rate_pct"),
        F.coalesce("num_txn", F.lit(0)).alias("num_txn"),
        F.coalesce("amount", F.lit(0)).cast(AMOUNT_SUM).alias("total_amount"))
