"""Runnable jobs: each takes a session and the folder (or database) of raw feeds.

A job reads the seven ``raw_*`` feeds under ``root``, builds the models it
needs lazily and returns its result as a ``DataFrame``; the caller decides
whether to collect, show or write it.  ``as_of`` defaults to the session
setting ``reachlens.as_of`` or else the current time, and
``campaign_id`` to the flagship campaign.

Jobs over models also take a ``Warehouse`` in place of ``root``: given
``Warehouse.from_published(spark, folder)``, reports and analyses scan the
published tables instead of staging the feeds again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.params import DEFAULT_CAMPAIGN, resolve_as_of
from reachlens.session import Scratch, shared_dir
from reachlens.sources.raw import EVENT_FEEDS, FEEDS, load_sources
from reachlens.sources.releases import publish_table, releases
from reachlens.streaming import incremental
from reachlens.plans import (
    analytics, approx, attribution, linked, marts, planning, propensity, quality, reports, rules,
    staging, timeline, warehouse,
)
from reachlens.plans.campaign_reports import all_campaign_reports
from reachlens.plans.models import STAGING_TABLES, Warehouse


def _wh(spark: SparkSession, root: str | Warehouse, as_of: str | None) -> Warehouse:
    return root if isinstance(root, Warehouse) else Warehouse.from_path(spark, root, as_of)


def _output(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """Where a job writes: the given folder, else a new folder in the shared checkpoint area."""
    if out_dir:
        return out_dir
    return os.path.join(shared_dir(spark), job, uuid.uuid4().hex)


def _published(spark: SparkSession, out_dir: str | None) -> str:
    """Where tables are published: the given folder, else the setting ``reachlens.publish_dir``.

    There a table keeps its place and each publish replaces the one before.
    Without either, tables go to a new folder in the shared checkpoint area.
    """
    return _output(spark, "published", out_dir or spark.conf.get("reachlens.publish_dir", None))


# staging
def stg_customers(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Typed, deduplicated customers."""
    return _wh(spark, root, as_of).stg_customers


def stg_accounts(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Typed, deduplicated accounts."""
    return _wh(spark, root, as_of).stg_accounts


def stg_cards(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Typed, deduplicated cards."""
    return _wh(spark, root, as_of).stg_cards


def stg_merchants(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Normalised merchants keeping the alphabetically first name."""
    return _wh(spark, root, as_of).stg_merchants


def stg_campaigns(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Typed campaigns with their date-range flag."""
    return _wh(spark, root, as_of).stg_campaigns


def stg_campaign_events(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Typed, deduplicated campaign message events."""
    return _wh(spark, root, as_of).stg_campaign_events


def stg_transactions(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Typed, deduplicated transactions with the shared validity flag."""
    return _wh(spark, root, as_of).stg_transactions


# dimensions, facts, mart
def dim_customer(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Customer dimension with age and number of cards."""
    return _wh(spark, root, as_of).dim_customer


def dim_merchant(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Merchant dimension."""
    return _wh(spark, root, as_of).dim_merchant


def fact_transaction(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Transaction fact with day and existence flags."""
    return _wh(spark, root, as_of).fact_transaction


def fact_campaign_event(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Campaign event fact with day, existence and in-window flags."""
    return _wh(spark, root, as_of).fact_campaign_event


def campaign_engagement(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per campaign and customer: sent, opened, clicked and first send."""
    return _wh(spark, root, as_of).campaign_engagement


def campaign_audience(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Customers reached by each valid campaign."""
    return _wh(spark, root, as_of).campaign_audience


def attributed_purchases(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per reached pair, qualifying purchase count and amount."""
    return _wh(spark, root, as_of).attributed_purchases


def mart_campaign_conversion(spark: SparkSession, root: str,
                             as_of: str | None = None) -> DataFrame:
    """The conversion mart."""
    return _wh(spark, root, as_of).mart_campaign_conversion


def attribution_post_window(spark: SparkSession, root: str, post_days: int = 21,
                            as_of: str | None = None) -> DataFrame:
    """The conversion mart with attribution extended past each campaign's end."""
    return _wh(spark, root, as_of).mart_with_post_window(post_days)


# reports
def report_conversion_summary(spark: SparkSession, root: str,
                              campaign_id: str = DEFAULT_CAMPAIGN,
                              as_of: str | None = None) -> DataFrame:
    """Headline reach, interaction and conversion of one campaign."""
    return reports.report_conversion_summary(_wh(spark, root, as_of).mart_campaign_conversion,
                                             campaign_id)


def report_conversion_by_segment(spark: SparkSession, root: str,
                                 campaign_id: str = DEFAULT_CAMPAIGN,
                                 as_of: str | None = None) -> DataFrame:
    """Conversion of one campaign by risk segment."""
    wh = _wh(spark, root, as_of)
    return reports.report_conversion_by_segment(wh.mart_campaign_conversion, wh.dim_customer,
                                                campaign_id)


def report_conversion_by_attribute(spark: SparkSession, root: str,
                                   campaign_id: str = DEFAULT_CAMPAIGN,
                                   as_of: str | None = None) -> DataFrame:
    """Conversion of one campaign by each customer attribute."""
    wh = _wh(spark, root, as_of)
    return reports.report_conversion_by_attribute(wh.mart_campaign_conversion, wh.dim_customer,
                                                  campaign_id)


def report_converter_ticket(spark: SparkSession, root: str,
                            campaign_id: str = DEFAULT_CAMPAIGN,
                            as_of: str | None = None) -> DataFrame:
    """Totals and average ticket of one campaign's converters."""
    return reports.report_converter_ticket(_wh(spark, root, as_of).mart_campaign_conversion,
                                           campaign_id)


def report_top_merchants(spark: SparkSession, root: str, campaign_id: str = DEFAULT_CAMPAIGN,
                         k: int = 10, as_of: str | None = None) -> DataFrame:
    """The top known merchants by attributed spend for one campaign."""
    wh = _wh(spark, root, as_of)
    return reports.report_top_merchants(wh.mart_campaign_conversion, wh.transactions,
                                        wh.dim_merchant, campaign_id, k)


def report_channel_funnel(spark: SparkSession, root: str, campaign_id: str = DEFAULT_CAMPAIGN,
                          as_of: str | None = None) -> DataFrame:
    """Reach, interaction and conversion per channel for one campaign."""
    wh = _wh(spark, root, as_of)
    return reports.report_channel_funnel(wh.fact_campaign_event, wh.mart_campaign_conversion,
                                         campaign_id)


def campaign_metrics(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The official per-campaign metrics."""
    return reports.campaign_metrics(_wh(spark, root, as_of).mart_campaign_conversion)


# analyses
def customer_activity_summary(spark: SparkSession, root: str,
                              as_of: str | None = None) -> DataFrame:
    """Per customer: cards, valid spending, merchants used and campaigns reached."""
    wh = _wh(spark, root, as_of)
    return analytics.customer_activity_summary(wh.dim_customer, wh.transactions,
                                               wh.mart_campaign_conversion)


def monthly_spend_by_category(spark: SparkSession, root: str,
                              as_of: str | None = None) -> DataFrame:
    """Valid spending per month and merchant category."""
    wh = _wh(spark, root, as_of)
    return analytics.monthly_spend_by_category(wh.transactions, wh.dim_merchant)


def installment_mix_by_month(spark: SparkSession, root: str,
                             as_of: str | None = None) -> DataFrame:
    """Valid purchases per month and number of instalments."""
    return analytics.installment_mix_by_month(_wh(spark, root, as_of).stg_transactions)


def campaign_daily_funnel(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per campaign and day: customers sent, opened and clicked."""
    return analytics.campaign_daily_funnel(_wh(spark, root, as_of).fact_campaign_event)


def campaign_daily_attribution(spark: SparkSession, root: str,
                               as_of: str | None = None) -> DataFrame:
    """Attributed purchases and converting customers per campaign and day."""
    wh = _wh(spark, root, as_of)
    return analytics.campaign_daily_attribution(wh.campaign_audience, wh.transactions)


def campaign_overlap_attribution(spark: SparkSession, root: str,
                                 as_of: str | None = None) -> DataFrame:
    """Transactions claimed by more than one campaign."""
    wh = _wh(spark, root, as_of)
    return analytics.campaign_overlap_attribution(wh.campaign_audience, wh.transactions)


def campaign_reach_overlap(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Customers shared by each pair of campaigns."""
    return analytics.campaign_reach_overlap(_wh(spark, root, as_of).campaign_audience)


def category_lift_during_campaign(spark: SparkSession, root: str,
                                  campaign_id: str = DEFAULT_CAMPAIGN, days: int = 21,
                                  as_of: str | None = None) -> DataFrame:
    """Per category: audience spending per day during versus before one campaign."""
    wh = _wh(spark, root, as_of)
    return analytics.category_lift_during_campaign(wh.campaign_audience, wh.transactions,
                                                   wh.dim_merchant, campaign_id, days)


def top_customers_by_attributed_amount(spark: SparkSession, root: str, k: int = 10,
                                       as_of: str | None = None) -> DataFrame:
    """The top converted customers by attributed spend in each campaign."""
    return analytics.top_customers_by_attributed_amount(
        _wh(spark, root, as_of).mart_campaign_conversion, k)


def refund_rate_by_merchant(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Approved purchases against approved refunds per known merchant."""
    wh = _wh(spark, root, as_of)
    return analytics.refund_rate_by_merchant(wh.transactions, wh.dim_merchant)


def card_portfolio_by_region(spark: SparkSession, root: str,
                             as_of: str | None = None) -> DataFrame:
    """Cards by holder region, card type and status."""
    wh = _wh(spark, root, as_of)
    return analytics.card_portfolio_by_region(wh.stg_cards, wh.dim_customer)


def retarget_unconverted_audience(spark: SparkSession, root: str,
                                  campaign_id: str = DEFAULT_CAMPAIGN,
                                  as_of: str | None = None) -> DataFrame:
    """Interacting but unconverted customers of one campaign, with their last channel."""
    wh = _wh(spark, root, as_of)
    return analytics.retarget_unconverted_audience(wh.mart_campaign_conversion,
                                                   wh.fact_campaign_event, wh.dim_customer,
                                                   campaign_id)


def organic_conversion_baseline(spark: SparkSession, root: str,
                                campaign_id: str = DEFAULT_CAMPAIGN,
                                as_of: str | None = None) -> DataFrame:
    """Conversion of the reached audience against all other known customers."""
    wh = _wh(spark, root, as_of)
    return analytics.organic_conversion_baseline(wh.stg_campaigns, wh.dim_customer,
                                                 wh.mart_campaign_conversion, wh.transactions,
                                                 campaign_id)


def time_to_first_purchase(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Hours from first message to first attributed purchase per converter."""
    wh = _wh(spark, root, as_of)
    return analytics.time_to_first_purchase(wh.mart_campaign_conversion, wh.transactions)


def quarantine_invalid_transactions(spark: SparkSession, root: str,
                                    as_of: str | None = None) -> DataFrame:
    """Invalid staged transactions with their reasons."""
    return analytics.quarantine_invalid_transactions(_wh(spark, root, as_of).stg_transactions)


def campaign_period_activity(spark: SparkSession, root: str, days: int = 21,
                             as_of: str | None = None) -> DataFrame:
    """Valid spending of reached customers before, during and after each campaign."""
    wh = _wh(spark, root, as_of)
    return analytics.campaign_period_activity(wh.campaign_audience, wh.transactions, days)


# quality
def _tables(wh: Warehouse, names) -> dict[str, DataFrame]:
    return {name: wh.table(name) for name in names}


CHECK_SCHEMA = ("model string, test string, column_name string, severity string, "
                "failures bigint, status string")


def check_suite(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The 31 declared tests over the built tables, graded PASS, WARN or ERROR.

    The tables are written layer by layer and tested as stored, so each test
    scans a table instead of recomputing its lineage.  They are deleted afterwards.
    """
    with Scratch(spark) as scratch:
        result = warehouse.build_layers(_wh(spark, root, as_of), scratch.folder, stop_on_error=False)
    return spark.createDataFrame(result.checks, CHECK_SCHEMA)


def build_warehouse(spark: SparkSession, root: str, as_of: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Build and test the whole warehouse; one row per published table with its rows."""
    return warehouse.build_warehouse(spark, _wh(spark, root, as_of),
                                     _published(spark, out_dir)).row_counts(spark)


def warehouse_release_changes(spark: SparkSession, root: str, cutoff: str = "2026-06-01 00:00:00",
                              as_of: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Publish the warehouse as known at ``cutoff``, replace it with the present one, report what changed.

    Only messages and transactions have a time of arrival; other feeds count whole in both.
    """
    folder = _published(spark, out_dir)
    present = _wh(spark, root, as_of)
    known = {feed: incremental.arrived_before(present.sources[feed], cutoff) for feed in EVENT_FEEDS}
    for sources in ({**{feed: present.sources[feed] for feed in FEEDS}, **known}, present.sources):
        warehouse.build_warehouse(spark, Warehouse(sources, present.as_of), folder)
    return warehouse.release_changes(spark, *releases(spark, folder)[-2:])


def published_campaign_reports(spark: SparkSession, root: str, as_of: str | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Publish the warehouse and answer the five campaign questions for every campaign from it."""
    folder = _published(spark, out_dir)
    warehouse.build_warehouse(spark, _wh(spark, root, as_of), folder)
    return all_campaign_reports(Warehouse.from_published(spark, folder, as_of))


def ingest_raw_feeds(spark: SparkSession, root: str, out_dir: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Land the seven feeds as raw text tables; rows and newest arrival per feed."""
    return warehouse.ingest_raw_feeds(spark, root, _output(spark, "ingest_raw_feeds", out_dir), fmt)


def export_partitioned_facts(spark: SparkSession, root: str, as_of: str | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Write both facts partitioned by day; rows per table and day written."""
    return warehouse.export_partitioned_facts(_wh(spark, root, as_of),
                                              _output(spark, "export_partitioned_facts", out_dir))


def publish_campaign_metrics(spark: SparkSession, root: str, as_of: str | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Publish the per-campaign metrics as a shared table and return it as stored."""
    metrics = reports.campaign_metrics(_wh(spark, root, as_of).mart_campaign_conversion)
    return _publish(spark, metrics, "campaign_metrics", out_dir)


def export_retarget_audience(spark: SparkSession, root: str, campaign_id: str = DEFAULT_CAMPAIGN,
                             as_of: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the follow-up list of one campaign to its own export folder."""
    wh = _wh(spark, root, as_of)
    listing = analytics.retarget_unconverted_audience(wh.mart_campaign_conversion,
                                                      wh.fact_campaign_event, wh.dim_customer,
                                                      campaign_id)
    return _publish(spark, listing, f"retarget/campaign_id={campaign_id}", out_dir)


def check_relationships(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Orphan keys of the three declared relationships, with their row counts."""
    wh = _wh(spark, root, as_of)
    tables = _tables(wh, ("fact_transaction", "fact_campaign_event", "dim_customer",
                          "dim_merchant", "stg_campaigns"))
    return quality.orphan_keys(tables, quality.RELATIONSHIPS)


def check_orphans_untested(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Orphan keys of the relationships no declared test covers."""
    wh = _wh(spark, root, as_of)
    tables = _tables(wh, ("stg_accounts", "stg_cards", "dim_customer", "fact_campaign_event",
                          "fact_transaction"))
    return quality.orphan_keys(tables, quality.UNTESTED_RELATIONSHIPS)


def check_unique_raw_keys(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Keys arriving more than once in each raw feed."""
    return quality.check_unique_raw_keys(_wh(spark, root, as_of).sources)


def check_not_null_keys(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Rows per raw feed whose key is NULL or blank."""
    return quality.check_not_null_keys(_wh(spark, root, as_of).sources)


def check_accepted_values(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Raw status and segment values outside their allowed lists."""
    return quality.check_accepted_values(_wh(spark, root, as_of).sources)


def check_unique_combination(spark: SparkSession, root: str,
                             as_of: str | None = None) -> DataFrame:
    """Repeated mart pairs and repeated raw transaction (id, time) pairs."""
    wh = _wh(spark, root, as_of)
    return quality.check_unique_combination(wh.mart_campaign_conversion,
                                            wh.sources["raw_transactions"])


def check_freshness(spark: SparkSession, root: str, warn_after_hours: float = 24,
                    error_after_hours: float = 72, as_of: str | None = None) -> DataFrame:
    """Age of the newest usable row of each event feed, graded."""
    wh = _wh(spark, root, as_of)
    return quality.check_freshness(wh.sources, wh.as_of, warn_after_hours, error_after_hours)


def data_quality_profile(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Missing, blank, padded and distinct values of every raw text column."""
    return quality.data_quality_profile(_wh(spark, root, as_of).sources)


def dedup_displaced_rows(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Raw rows kept, dropped for a blank key or displaced by dedup, per feed."""
    wh = _wh(spark, root, as_of)
    staged = {"raw_" + name[len("stg_"):]: wh.table(name) for name in STAGING_TABLES}
    return quality.dedup_displaced_rows(wh.sources, staged)


# approximate counts
def approx_reach_by_channel(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Estimated distinct customers sent a message per campaign and channel."""
    return approx.approx_reach_by_channel(_wh(spark, root, as_of).fact_campaign_event)


def approx_amount_quantiles_by_category(spark: SparkSession, root: str,
                                        as_of: str | None = None) -> DataFrame:
    """Approximate amount quantiles of valid transactions per category."""
    wh = _wh(spark, root, as_of)
    return approx.approx_amount_quantiles_by_category(wh.transactions, wh.dim_merchant)


def approx_heavy_hitter_merchants(spark: SparkSession, root: str,
                                  as_of: str | None = None) -> DataFrame:
    """Merchants taking about one percent or more of valid transactions."""
    return approx.approx_heavy_hitter_merchants(_wh(spark, root, as_of).stg_transactions)


def approx_daily_active_cards(spark: SparkSession, root: str,
                              as_of: str | None = None) -> DataFrame:
    """Estimated distinct active cards per day."""
    return approx.approx_daily_active_cards(_wh(spark, root, as_of).stg_transactions)


# graph and models
def linked_customer_groups(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Customer ids linked through shared cards and accounts, grouped."""
    wh = _wh(spark, root, as_of)
    return linked.linked_customer_groups(wh.stg_cards, wh.stg_accounts, wh.stg_transactions)


def conversion_propensity_model(spark: SparkSession, root: str,
                                campaign_id: str = DEFAULT_CAMPAIGN,
                                as_of: str | None = None) -> DataFrame:
    """Propensity to convert for one campaign's audience, trained on earlier campaigns."""
    wh = _wh(spark, root, as_of)
    return propensity.conversion_propensity(wh.mart_campaign_conversion, wh.dim_customer,
                                            wh.transactions, campaign_id)


def customer_spend_segments(spark: SparkSession, root: str, k: int = 5,
                            as_of: str | None = None) -> DataFrame:
    """Spending segments of customers with valid spending."""
    wh = _wh(spark, root, as_of)
    return propensity.customer_spend_segments(wh.dim_customer, wh.transactions, wh.dim_merchant, k)


# other readings of a conversion
def attribution_after_first_message(spark: SparkSession, root: str,
                                    as_of: str | None = None) -> DataFrame:
    """The conversion mart, counting only purchases made after the first message."""
    wh = _wh(spark, root, as_of)
    return attribution.attribution_after_first_message(wh.campaign_audience, wh.transactions)


def reversed_conversions(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Reached customers whose attributable purchases were reversed."""
    wh = _wh(spark, root, as_of)
    return attribution.reversed_conversions(wh.mart_campaign_conversion, wh.stg_campaigns,
                                            wh.transactions)


def card_conversion(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Conversion per card of the reached customers."""
    wh = _wh(spark, root, as_of)
    return attribution.card_conversion(wh.mart_campaign_conversion, wh.stg_cards, wh.stg_campaigns,
                                       wh.transactions)


def last_touch_attribution(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Each attributed purchase credited to the campaign that messaged last before it."""
    wh = _wh(spark, root, as_of)
    return attribution.last_touch_attribution(wh.campaign_audience, wh.fact_campaign_event,
                                              wh.transactions)


def campaign_cost_per_conversion(spark: SparkSession, root: str,
                                 as_of: str | None = None) -> DataFrame:
    """Cost per conversion and return on spend of every campaign."""
    wh = _wh(spark, root, as_of)
    costs = attribution.campaign_costs(
        spark.read.parquet(os.path.join(root, "raw_campaign_costs.parquet")))
    return attribution.campaign_cost_per_conversion(wh.stg_campaigns, costs,
                                                    wh.mart_campaign_conversion)


def conversion_rule_comparison(spark: SparkSession, root: str, installments: Sequence[int] = (3, 6, 12),
                               post_days: Sequence[int] = (0, 7, 21), as_of: str | None = None) -> DataFrame:
    """Conversion of every campaign for each number of instalments and days of attribution."""
    wh = _wh(spark, root, as_of)
    return rules.conversion_rule_comparison(wh.mart_campaign_conversion, wh.transactions, installments, post_days)


def restated_campaign_metrics(spark: SparkSession, root: str, days_after: Sequence[int] = (0, 7, 30),
                              as_of: str | None = None) -> DataFrame:
    """Each campaign's figures as known some days after its end, beside the final ones."""
    wh = _wh(spark, root, as_of)
    events, transactions = [incremental.version_periods(
        incremental.stage_rows(wh.sources[feed], feed, wh.as_of, (timeline.ARRIVED,)), feed) for feed in EVENT_FEEDS]
    return timeline.restated_campaign_metrics(
        wh.stg_campaigns, timeline.known_sends(events, wh.stg_campaigns, wh.stg_customers),
        timeline.known_purchases(transactions, wh.stg_campaigns), days_after)


# planning the next campaign
def campaign_incremental_conversions(spark: SparkSession, root: str, days: int = 21,
                                     as_of: str | None = None) -> DataFrame:
    """Conversions of each campaign beside what similar, unreached customers suggest."""
    wh = _wh(spark, root, as_of)
    return planning.campaign_incremental_conversions(wh.stg_campaigns, wh.dim_customer, wh.mart_campaign_conversion,
                                                     wh.transactions, days)


def installment_payment_schedule(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Instalment payments due and balance owed per month and risk segment."""
    wh = _wh(spark, root, as_of)
    return planning.installment_payment_schedule(wh.stg_transactions, wh.stg_customers)


def publish_next_campaign_audience(spark: SparkSession, root: str, quiet_days: int = 7, control_share: float = 0.1,
                                   as_of: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The next campaign's send list with its control group, written as a table."""
    wh = _wh(spark, root, as_of)
    audience = planning.next_campaign_audience(wh.dim_customer, wh.stg_cards, wh.fact_campaign_event, wh.as_of,
                                               quiet_days, control_share)
    return _publish(spark, audience, "next_campaign_audience", out_dir)


# incremental maintenance
def _cutoff(as_of: str, cutoff: str | None) -> str:
    """Rows that arrive from here on are applied one calendar day at a time: by default, a week."""
    return cutoff or str(datetime.fromisoformat(as_of) - timedelta(days=7))


def upsert_transactions_incremental(spark: SparkSession, root: str,
                                    cutoff: str | None = None, as_of: str | None = None,
                                    out_dir: str | None = None) -> DataFrame:
    """Staged transactions kept current by merging each later day of arrivals."""
    as_of = resolve_as_of(spark, as_of)
    raw = load_sources(spark, root, feeds=("raw_transactions",))["raw_transactions"]
    return incremental.upsert_by_arrival_day(
        spark, raw, "raw_transactions", _output(spark, "upsert_transactions", out_dir),
        as_of, _cutoff(as_of, cutoff))


def upsert_campaign_events_incremental(spark: SparkSession, root: str,
                                       cutoff: str | None = None, as_of: str | None = None,
                                       out_dir: str | None = None) -> DataFrame:
    """Staged campaign events kept current by merging each later day of arrivals."""
    as_of = resolve_as_of(spark, as_of)
    raw = load_sources(spark, root, feeds=("raw_campaign_events",))["raw_campaign_events"]
    return incremental.upsert_by_arrival_day(
        spark, raw, "raw_campaign_events", _output(spark, "upsert_events", out_dir),
        as_of, _cutoff(as_of, cutoff))


def refresh_conversion_mart_incremental(spark: SparkSession, root: str,
                                        cutoff: str | None = None, as_of: str | None = None,
                                        out_dir: str | None = None) -> DataFrame:
    """The conversion mart refreshed day by day, rewriting only pairs that change."""
    as_of = resolve_as_of(spark, as_of)
    state = incremental.refresh_by_arrival_day(
        spark, load_sources(spark, root), _output(spark, "refresh_mart", out_dir), as_of,
        _cutoff(as_of, cutoff))
    return state.mart.read()


# published models: the same results, written as tables replaced in full and read back
def _publish(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None,
             check: Callable[[DataFrame], None] | None = None) -> DataFrame:
    return publish_table(df, os.path.join(_published(spark, out_dir), name), check=check)


def publish_dim_customer(spark: SparkSession, root: str, as_of: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """The customer dimension, written as a table replaced in full."""
    return _publish(spark, _wh(spark, root, as_of).dim_customer, "dim_customer", out_dir)


def publish_dim_customer_history(spark: SparkSession, root: str, as_of: str | None = None,
                                 out_dir: str | None = None) -> DataFrame:
    """Every version of the customers with its validity period, written as a table."""
    wh = _wh(spark, root, as_of)
    history = marts.dim_customer_history(staging.type_customers(wh.sources["raw_customers"], wh.as_of))
    return _publish(spark, history, "dim_customer_history", out_dir)


def publish_dim_merchant(spark: SparkSession, root: str, as_of: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """The merchant dimension, written as a table replaced in full."""
    return _publish(spark, _wh(spark, root, as_of).dim_merchant, "dim_merchant", out_dir)


def publish_fact_transaction(spark: SparkSession, root: str, as_of: str | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """The transaction fact, written as a table replaced in full."""
    return _publish(spark, _wh(spark, root, as_of).fact_transaction, "fact_transaction", out_dir)


def publish_fact_campaign_event(spark: SparkSession, root: str, as_of: str | None = None,
                                out_dir: str | None = None) -> DataFrame:
    """The campaign event fact, written as a table replaced in full."""
    return _publish(spark, _wh(spark, root, as_of).fact_campaign_event, "fact_campaign_event",
                    out_dir)


def publish_mart_campaign_conversion(spark: SparkSession, root: str, as_of: str | None = None,
                                     out_dir: str | None = None) -> DataFrame:
    """The conversion mart written in full, refused if its (campaign, customer) key fails.

    Raises ``QualityGateError`` when a key column is NULL or a pair repeats.
    """
    def check(stored: DataFrame) -> None:
        results = quality.suite_checks({"mart_campaign_conversion": stored}).collect()
        failed = [f"{r.test}({r.column_name})" for r in results if r.status == "ERROR"]
        if failed:
            raise warehouse.QualityGateError("mart key checks failed: " + ", ".join(failed), results)

    return _publish(spark, _wh(spark, root, as_of).mart_campaign_conversion,
                    "mart_campaign_conversion", out_dir, check)


def split_quarantine(spark: SparkSession, root: str, as_of: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Write the clean and quarantine tables, check they reconcile, return the quarantine.

    Raises ``QualityGateError`` if clean plus quarantined rows differ from staging.
    """
    wh = _wh(spark, root, as_of)
    clean, quarantined = warehouse.split_quarantine(wh, _output(spark, "quarantine", out_dir))
    counts = (clean.agg(F.count(F.lit(1)).alias("n")).unionByName(
        quarantined.agg(F.count(F.lit(1)).alias("n"))).agg(F.sum("n").alias("n"))
        .unionByName(wh.stg_transactions.agg((-F.count(F.lit(1))).alias("n")))
        .agg(F.sum("n").alias("difference")).first())
    if counts.difference != 0:
        raise warehouse.QualityGateError("clean and quarantined rows do not add up to staging")
    return quarantined
