"""The five campaign reports for all campaigns at once, as one long table of figures.

Each report is grouped by campaign instead of being run once per campaign, so
the mart and the facts are scanned a fixed number of times however many
campaigns there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.functions.columns import rate_pct, round_half_away
from reachlens.operators.frames import rank_within
from reachlens.plans.marts import AMOUNT_SUM, attributed_transactions
from reachlens.plans.models import Warehouse
from reachlens.plans.reports import count_where


def _long(figures: DataFrame, report: str, item: Column, metrics: Sequence[str]) -> DataFrame:
    """One row per metric; NULL values keep their row."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return figures.select("campaign_id", F.lit(report).alias("report"), item.cast("string").alias("item"),
                          F.explode(pairs).alias("pair")).select("campaign_id", "report", "item", "pair.*")


def _average(total: str, count: str) -> Column:
    return round_half_away(F.try_divide(F.col(total).cast("double"), F.col(count).cast("double")), 0)


def all_campaign_reports(stored: Warehouse, k: int = 10) -> DataFrame:
    """campaign_id, report, item, metric and value, for every campaign in the mart.

    ``report`` is the name of the report function, ``item`` its group
    (segment, merchant or channel; NULL for the reports of one row) and
    ``metric`` one of its numeric columns.
    """
    mart = stored.mart_campaign_conversion
    nothing = F.lit(None)

    headline = mart.groupBy("campaign_id").agg(
        F.count("*").alias("impacted"), count_where("has_interacted").alias("interacted"),
        count_where("is_converted").alias("converted"),
        # NULL, not 0, where nobody converted
        F.sum(F.when(F.col("is_converted"), F.col("num_valid_3cuota_txn"))).alias("num_txn"),
        F.sum(F.when(F.col("is_converted"), F.col("amount_3cuota_clp"))).alias("total_amount"))
    headline = headline.withColumn("conversion_rate_pct", rate_pct("converted", "impacted")).withColumn(
        "avg_ticket", _average("total_amount", "num_txn"))

    segments = (mart.join(stored.dim_customer.select("customer_id", "risk_segment"), "customer_id", "left")
                .groupBy("campaign_id", "risk_segment")
                .agg(F.count("*").alias("impacted"), count_where("is_converted").alias("converted"))
                .withColumn("conversion_rate_pct", rate_pct("converted", "impacted")))

    merchants = (attributed_transactions(mart, stored.fact_transaction).groupBy("campaign_id", "merchant_id")
                 .agg(F.count("*").alias("num_txn"), F.sum("amount").cast(AMOUNT_SUM).alias("total_amount"))
                 .join(stored.dim_merchant.select("merchant_id"), "merchant_id"))
    merchants = rank_within(merchants, ["campaign_id"], [F.desc_nulls_last("total_amount"), F.asc("merchant_id")],
                            k).withColumn("avg_ticket", _average("total_amount", "num_txn"))

    sends = (stored.fact_campaign_event.filter(F.col("event_type") == "sent")
             .select("campaign_id", "channel", "customer_id").distinct())
    channels = (sends.join(mart.select("campaign_id", "customer_id", "has_interacted", "is_converted"),
                           ["campaign_id", "customer_id"])
                .groupBy("campaign_id", "channel")
                .agg(F.count("*").alias("impacted"), count_where("has_interacted").alias("interacted"),
                     count_where("is_converted").alias("converted")))

    return reduce(DataFrame.unionByName, [
        _long(headline, "report_conversion_summary", nothing,
              ["impacted", "interacted", "converted", "conversion_rate_pct"]),
        _long(headline, "report_converter_ticket", nothing, ["converted", "num_txn", "total_amount", "avg_ticket"]),
        _long(segments, "report_conversion_by_segment", F.col("risk_segment"),
              ["impacted", "converted", "conversion_rate_pct"]),
        _long(merchants, "report_top_merchants", F.col("merchant_id"), ["num_txn", "total_amount", "avg_ticket"]),
        _long(channels, "report_channel_funnel", F.col("channel"), ["impacted", "interacted", "converted"]),
    ])
