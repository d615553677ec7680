"""The lazy model graph: raw feeds to staging, dimensions, facts and the mart.

``Warehouse`` wires the models in dependency order.  Each property builds its
plan once per object and returns the same ``DataFrame`` on every access, so
one job composes one logical plan.  Nothing runs until an action; Catalyst
prunes the columns and joins a query does not use.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reachlens.params import resolve_as_of
from reachlens.plans import marts, staging
from reachlens.sources.raw import Feeds
from reachlens.sources.releases import current_release


class Warehouse:
    """Models over one set of raw feeds and one clock."""

    def __init__(self, sources: Mapping[str, DataFrame], as_of: str):
        self.sources = sources
        self.as_of = as_of

    @classmethod
    def from_path(cls, spark: SparkSession, root: str, as_of: str | None = None,
                  fmt: str = "parquet") -> "Warehouse":
        """Read the feeds named ``raw_*`` under ``root`` (a folder, or a database for tables)."""
        return cls(Feeds(spark, root, fmt), resolve_as_of(spark, as_of))

    @classmethod
    def from_published(cls, spark: SparkSession, folder: str, as_of: str | None = None,
                       fmt: str = "parquet") -> "Warehouse":
        """Read the tables that a build last published under ``folder``; no raw feed is read.

        All of them come from one release, also if another is published meanwhile.
        """
        stored = cls({}, resolve_as_of(spark, as_of))
        folder = current_release(spark, folder)
        for name in (*STAGING_TABLES, *DIMENSION_TABLES, *FACT_TABLES, *MART_TABLES):
            stored.substitute(name, spark.read.format(fmt).load(os.path.join(folder, name)))
        return stored

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.sources["raw_customers"], self.as_of)

    @cached_property
    def stg_accounts(self) -> DataFrame:
        return staging.stg_accounts(self.sources["raw_accounts"])

    @cached_property
    def stg_cards(self) -> DataFrame:
        return staging.stg_cards(self.sources["raw_cards"])

    @cached_property
    def stg_merchants(self) -> DataFrame:
        return staging.stg_merchants(self.sources["raw_merchants"])

    @cached_property
    def stg_campaigns(self) -> DataFrame:
        return staging.stg_campaigns(self.sources["raw_campaigns"])

    @cached_property
    def stg_campaign_events(self) -> DataFrame:
        return staging.stg_campaign_events(self.sources["raw_campaign_events"])

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stg_transactions(self.sources["raw_transactions"], self.as_of)

    # dimensions and facts
    @cached_property
    def dim_customer(self) -> DataFrame:
        return marts.dim_customer(self.stg_customers, self.stg_cards, self.as_of)

    @cached_property
    def dim_merchant(self) -> DataFrame:
        return marts.dim_merchant(self.stg_merchants)

    @cached_property
    def fact_transaction(self) -> DataFrame:
        return marts.fact_transaction(self.stg_transactions, self.dim_customer,
                                      self.dim_merchant, self.stg_cards)

    @cached_property
    def fact_campaign_event(self) -> DataFrame:
        return marts.fact_campaign_event(self.stg_campaign_events, self.stg_campaigns,
                                         self.dim_customer)

    @cached_property
    def transactions(self) -> DataFrame:
        """Staged transactions with their day: the fact's rows without existence joins."""
        return marts.transactions_with_day(self.stg_transactions)

    # conversion
    @cached_property
    def campaign_engagement(self) -> DataFrame:
        return marts.campaign_engagement(self.fact_campaign_event)

    @cached_property
    def campaign_audience(self) -> DataFrame:
        return marts.campaign_audience(self.campaign_engagement, self.stg_campaigns)

    @cached_property
    def purchases_by_pair(self) -> DataFrame:
        return marts.purchases_by_pair(self.stg_campaigns, self.transactions)

    @cached_property
    def attributed_purchases(self) -> DataFrame:
        return marts.attributed_purchases(self.campaign_audience, self.purchases_by_pair)

    @cached_property
    def mart_campaign_conversion(self) -> DataFrame:
        return marts.conversion_mart(self.campaign_audience, self.purchases_by_pair)

    def mart_with_post_window(self, post_days: int) -> DataFrame:
        """The mart with attribution extended ``post_days`` past each campaign's end."""
        purchases = marts.purchases_by_pair(self.stg_campaigns, self.transactions, post_days)
        return marts.conversion_mart(self.campaign_audience, purchases)

    def table(self, name: str) -> DataFrame:
        """A model by name."""
        return getattr(self, name)

    def substitute(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (for example the model as published) wherever ``name`` is read."""
        self.__dict__[name] = df


# The twelve tables a warehouse build publishes, in build order.
STAGING_TABLES = ("stg_customers", "stg_accounts", "stg_cards", "stg_merchants",
                  "stg_campaigns", "stg_campaign_events", "stg_transactions")
DIMENSION_TABLES = ("dim_customer", "dim_merchant")
FACT_TABLES = ("fact_transaction", "fact_campaign_event")
MART_TABLES = ("mart_campaign_conversion",)
