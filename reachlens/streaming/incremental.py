"""Incremental maintenance of staged feeds, the conversion mart and live counters.

Batches of raw rows (a day of arrivals, or a streaming micro-batch) are
merged into keyed tables kept in the cluster's shared checkpoint folder.
Derived tables are maintained per affected customer: a conversion-mart row
depends only on the events and purchases of its customer, so a batch
recomputes the rows of the customers it touches (including the customers of
versions it displaces) and replaces exactly those groups.  Purchases are kept
as sums per pair, to which a batch adds what its own transactions change, so
the other transactions of a customer are not read again.

Each table takes a batch at most once.  Derived tables are updated first and
the staged tables, from which they are computed, last, so a replay after a
failure sees the same staged rows and gives the same result.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.functions.columns import hour_start
from reachlens.operators.frames import drop_blank_keys, keep_top
from reachlens.operators.keyed import CounterTable, GroupTable, WinnerTable
from reachlens.plans import marts, staging
from reachlens.plans.timeline import ARRIVED, NEVER, current_periods
from reachlens.session import Scratch
from reachlens.sources.raw import raw_schema
from reachlens.sources.releases import publish_table

# Staged event feeds: their key, the timestamp deciding the winner, and the staging step.
STAGED_FEEDS = {
    "raw_transactions": ("transaction_id", "transaction_date"),
    "raw_campaign_events": ("event_id", "event_date"),
}


def stage_rows(raw: DataFrame, feed: str, as_of: str, keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows of one batch with blank keys dropped (not yet deduplicated).

    ``keep`` names raw columns to add.
    """
    key, _ = STAGED_FEEDS[feed]
    if feed == "raw_transactions":
        typed = staging.type_transactions(raw, as_of, keep=keep)
    else:
        typed = staging.type_campaign_events(raw, keep)
    return drop_blank_keys(typed, key)


def version_periods(staged: DataFrame, feed: str) -> DataFrame:
    """When each staged row was the current version of its key.

    Rows without a time of arrival count as arriving after all others.
    """
    key, ts = STAGED_FEEDS[feed]
    arrived = F.coalesce(ARRIVED, F.lit(NEVER).cast("timestamp_ntz"))
    return current_periods(staged.withColumn(ARRIVED, arrived), key, [F.desc_nulls_last(ts)])


def staged_schema(spark: SparkSession, feed: str, as_of: str) -> T.StructType:
    """Schema of a staged feed, derived from the staging step itself."""
    empty = spark.createDataFrame([], raw_schema(feed))
    return stage_rows(empty, feed, as_of).schema


class StagedFeed:
    """A staged feed kept current by merging batches under the staging winner rule."""

    def __init__(self, spark: SparkSession, folder: str, feed: str, as_of: str):
        key, ts = STAGED_FEEDS[feed]
        self.feed = feed
        self.as_of = as_of
        self.key = key
        self.order = [F.desc_nulls_last(ts)]
        self.table = WinnerTable(spark, os.path.join(folder, feed.replace("raw_", "stg_")),
                                 staged_schema(spark, feed, as_of), [key], self.order)

    def stage(self, raw: DataFrame) -> DataFrame:
        return stage_rows(raw, self.feed, self.as_of)

    def winners(self, raw: DataFrame) -> DataFrame:
        """One staged row per key of a batch, as the table stores it."""
        return keep_top(self.stage(raw), self.key, self.order)

    def merge(self, raw: DataFrame, batch_id: int) -> bool:
        """Upsert one batch of raw rows; False if the batch was applied before."""
        return self.table.merge(self.stage(raw), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def displaced(self, staged: DataFrame) -> DataFrame:
        """Stored rows that a batch can replace: those with its keys."""
        return self.table.of(staged)

    def changes(self, winners: DataFrame) -> DataFrame:
        """Rows that become current with a batch (``change`` 1) and those that cease to be (-1).

        Stored versions and the batch are put in order once: the first row of a
        key is current from now on, the first stored one was until now.
        """
        stored = self.table.versions_of(winners).withColumn("_stored", F.lit(1))
        rows = stored.unionByName(winners.withColumn("_stored", F.lit(0)))
        ties = [F.asc_nulls_last(c) for c in winners.columns if c != self.key]
        # of equal rows the stored one comes first, so that sending a row again changes nothing
        ranked = Window.partitionBy(self.key).orderBy(*self.order, *ties, F.desc("_stored"))
        stored_so_far = F.sum("_stored").over(ranked.rowsBetween(Window.unboundedPreceding, 0))
        ended = (F.col("_stored") == 1) & (F.col("_stored_so_far") == 1)
        change = (F.col("_rank") == 1).cast("int") - ended.cast("int")
        return (rows.withColumn("_rank", F.row_number().over(ranked)).withColumn("_stored_so_far", stored_so_far)
                .withColumn("change", change).filter(F.col("change") != 0)
                .drop("_stored", "_rank", "_stored_so_far"))

    def customers_of(self, staged: DataFrame) -> DataFrame:
        """Customers of a batch's rows and of all stored versions with their keys."""
        return staged.select("customer_id").unionByName(
            self.table.linked(staged, [self.key], ["customer_id"]))

    def current_for(self, staged: DataFrame, customers: DataFrame, scratch: Scratch) -> DataFrame:
        """What the table will hold, after this batch, of some customers."""
        keys = scratch.write(self.table.linked(customers, ["customer_id"], [self.key]), f"{self.feed}_keys")
        stored = self.table.of(keys)
        return keep_top(stored.unionByName(staged), self.key, self.order).join(
            customers, "customer_id", "left_semi")


def arrival_days(raw: DataFrame, cutoff: str) -> list:
    """Calendar days of arrival at or after ``cutoff``, in order (one per batch)."""
    days = (raw.filter(F.col("ingested_at") >= F.lit(cutoff).cast("timestamp_ntz"))
               .select(F.to_date("ingested_at").alias("day")).distinct().orderBy("day"))
    # One value per calendar day: bounded by the length of the backlog, not its size.
    return [r["day"] for r in days.collect()]


def batch_id_of(day) -> int:
    """A stable batch id for a day of arrivals (yyyymmdd)."""
    return day.year * 10000 + day.month * 100 + day.day


def arrived_on(raw: DataFrame, day) -> DataFrame:
    """Rows of one day of arrivals, as a range of times that lets files skip the other days."""
    start, end = (F.lit(str(d)).cast("timestamp_ntz") for d in (day, day + timedelta(days=1)))
    return raw.filter((F.col("ingested_at") >= start) & (F.col("ingested_at") < end))


def arrived_before(raw: DataFrame, cutoff: str) -> DataFrame:
    """Rows that arrived before ``cutoff``; those without a time of arrival belong to the first batch."""
    return raw.filter(F.col("ingested_at").isNull() | (F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz")))


def upsert_by_arrival_day(spark: SparkSession, raw: DataFrame, feed: str, folder: str,
                          as_of: str, cutoff: str) -> DataFrame:
    """Load rows that arrived before ``cutoff``, then merge each later day of arrivals.

    Returns the maintained table, which equals staging over the whole feed.
    """
    staged = StagedFeed(spark, folder, feed, as_of)
    staged.merge(arrived_before(raw, cutoff), 0)
    for day in arrival_days(raw, cutoff):
        staged.merge(arrived_on(raw, day), batch_id_of(day))
    return staged.read()


MART_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.StringType()), T.StructField("campaign_name", T.StringType()),
    T.StructField("customer_id", T.StringType()), T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()), T.StructField("first_sent_at", T.TimestampNTZType()),
    T.StructField("is_impacted", T.BooleanType()), T.StructField("has_opened", T.BooleanType()),
    T.StructField("has_clicked", T.BooleanType()), T.StructField("has_interacted", T.BooleanType()),
    T.StructField("is_converted", T.BooleanType()),
    T.StructField("num_valid_3cuota_txn", T.LongType()),
    T.StructField("amount_3cuota_clp", T.DecimalType(38, 2)),
])


PURCHASES_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("num_txn", T.LongType()), T.StructField("amount", T.DecimalType(38, 2)),
])


class ConversionState:
    """The conversion mart maintained from event and transaction batches.

    Customers, cards and campaigns are static inputs, published once when
    the state is created.
    """

    def __init__(self, spark: SparkSession, folder: str, sources: dict[str, DataFrame],
                 as_of: str):
        self.spark = spark
        self.as_of = as_of
        customers = staging.stg_customers(sources["raw_customers"], as_of)
        cards = staging.stg_cards(sources["raw_cards"])
        self.customers = publish_table(marts.dim_customer(customers, cards, as_of),
                                       os.path.join(folder, "dim_customer"))
        self.campaigns = publish_table(staging.stg_campaigns(sources["raw_campaigns"]),
                                       os.path.join(folder, "stg_campaigns"))
        self.events = StagedFeed(spark, folder, "raw_campaign_events", as_of)
        self.transactions = StagedFeed(spark, folder, "raw_transactions", as_of)
        self.mart = GroupTable(spark, os.path.join(folder, "mart_campaign_conversion"),
                               MART_SCHEMA, ["campaign_id", "customer_id"], ["customer_id"])
        self.purchases = CounterTable(spark, os.path.join(folder, "purchases_by_pair"), PURCHASES_SCHEMA,
                                      ["campaign_id", "customer_id"])

    def affected_customers(self, scratch: Scratch, staged_events: DataFrame,
                           purchases: DataFrame | None = None) -> DataFrame:
        """Customers whose derived rows a batch can change, written once for its steps."""
        frames = [self.events.customers_of(staged_events)]
        if purchases is not None:
            frames.append(purchases.select("customer_id"))
        customers = reduce(DataFrame.unionByName, frames)
        return scratch.write(customers.filter(F.col("customer_id").isNotNull()).distinct(),
                             "affected_customers")

    def purchase_changes(self, transactions: DataFrame) -> DataFrame:
        """What a batch adds to, or takes from, the attributable purchases of each pair."""
        changes = marts.transactions_with_day(self.transactions.changes(transactions))
        return (marts.purchases_in_campaigns(self.campaigns, changes, "change")
                .groupBy("campaign_id", "customer_id")
                .agg(F.sum("change").cast("long").alias("num_txn"),
                     F.sum(F.col("amount") * F.col("change")).cast(marts.AMOUNT_SUM).alias("amount"))
                .filter((F.col("num_txn") != 0) | (F.col("amount") != 0)))

    def mart_rows(self, events: DataFrame, purchases: DataFrame) -> DataFrame:
        """Mart rows of some customers, from their current events and their purchases per pair."""
        fact_events = marts.fact_campaign_event(events, self.campaigns, self.customers)
        audience = marts.campaign_audience(marts.campaign_engagement(fact_events), self.campaigns)
        return marts.conversion_mart(audience, purchases.filter(F.col("num_txn") != 0))

    def apply(self, raw_events: DataFrame, raw_transactions: DataFrame, batch_id: int) -> None:
        """Apply one batch of raw events and transactions.

        What the steps share is stored first: the batch is parsed once, and
        Spark knows how small it is, so the stored tables are filtered where
        they lie instead of being shuffled to meet it.
        """
        with Scratch(self.spark) as scratch:
            events = scratch.write(self.events.winners(raw_events), "events")
            transactions = scratch.write(self.transactions.winners(raw_transactions), "transactions")
            if not self.mart.applied(batch_id):
                purchases = scratch.write(self.purchase_changes(transactions), "purchase_changes")
                self.purchases.append(purchases, batch_id)
                affected = self.affected_customers(scratch, events, purchases)
                rows = scratch.write(
                    self.mart_rows(self.events.current_for(events, affected, scratch),
                                   self.purchases.of(affected, ["customer_id"])),
                    "mart_rows")
                self.mart.replace(affected, rows, batch_id)
            self.events.table.append(events, batch_id)
            self.transactions.table.append(transactions, batch_id)


def refresh_by_arrival_day(spark: SparkSession, sources: dict[str, DataFrame], folder: str,
                           as_of: str, cutoff: str) -> ConversionState:
    """Build the mart from rows that arrived before ``cutoff``, then apply each later day."""
    state = ConversionState(spark, folder, sources, as_of)
    events, txns = sources["raw_campaign_events"], sources["raw_transactions"]
    state.apply(arrived_before(events, cutoff), arrived_before(txns, cutoff), 0)
    days = sorted(set(arrival_days(events, cutoff)) | set(arrival_days(txns, cutoff)))
    for day in days:
        state.apply(arrived_on(events, day), arrived_on(txns, day), batch_id_of(day))
    return state


HOURLY_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampNTZType()), T.StructField("num_txn", T.LongType()),
    T.StructField("amount", T.DecimalType(38, 2)),
])


class HourlyVolume:
    """Valid card volume per hour of transaction time, kept by adding per-batch deltas.

    A batch's delta is what its winners add minus what the versions they
    displace took away, so a correction that invalidates a transaction
    removes it from its hour.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: str):
        self.transactions = StagedFeed(spark, folder, "raw_transactions", as_of)
        self.hours = CounterTable(spark, os.path.join(folder, "hourly_volume"), HOURLY_SCHEMA,
                                  ["hour_start"])

    @staticmethod
    def _contribution(rows: DataFrame, sign: int) -> DataFrame:
        valid = rows.filter(F.col("is_valid_transaction"))
        return valid.select(hour_start("transaction_date").alias("hour_start"),
                            F.lit(sign).cast("long").alias("num_txn"),
                            (F.col("amount") * F.lit(sign)).cast("decimal(38,2)").alias("amount"))

    def apply(self, raw: DataFrame, batch_id: int) -> None:
        with Scratch(self.transactions.table.spark) as scratch:
            staged = scratch.write(self.transactions.stage(raw), "transactions")
            before = scratch.write(self.transactions.displaced(staged), "displaced")
            after = keep_top(before.unionByName(staged), self.transactions.key, self.transactions.order)
            delta = (self._contribution(after, 1).unionByName(self._contribution(before, -1))
                     .groupBy("hour_start")
                     .agg(F.sum("num_txn").cast("long").alias("num_txn"),
                          F.sum("amount").cast("decimal(38,2)").alias("amount")))
            self.hours.append(delta, batch_id)
            self.transactions.table.merge(staged, batch_id)

    def read(self) -> DataFrame:
        return self.hours.read().filter(F.col("num_txn") != 0)
