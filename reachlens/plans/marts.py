"""Dimensions, facts and the campaign conversion mart.

Facts keep every staged row and only flag what is wrong (unknown customer,
merchant, card or campaign).  The conversion mart attributes valid
three-instalment purchases to the customers each campaign reached:

* engagement - per (campaign, customer): any sent / opened / clicked event
  and the first send time, over events whose customer and campaign exist;
* audience - the engaged pairs that were sent a message, in campaigns with a
  valid date range;
* attribution - per audience pair, the count and sum of qualifying purchases
  dated inside the campaign's bounds (whole days, inclusive).

The attribution join is an equi-join on customer id with the date range as
a residual condition, so its fan-out is bounded by the number of campaigns
that reached a customer; it never becomes a nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.functions.columns import in_window, year_diff, as_of_literal
from reachlens.operators.frames import count_children, flag_exists, keep_top

DIM_CUSTOMER_COLUMNS = [
    "customer_id", "customer_status", "risk_segment", "income_range", "gender", "region",
    "city", "customer_created_at", "birth_date", "age_years", "num_cards", "is_future_created",
]

HISTORY_COLUMNS = ["birth_date", "gender", "region", "city", "customer_status", "risk_segment", "income_range"]

FACT_TRANSACTION_COLUMNS = [
    "transaction_id", "customer_id", "card_id", "merchant_id", "transaction_date",
    "transaction_day", "amount", "currency", "installments", "transaction_status",
    "transaction_type", "is_3_installments", "is_valid_transaction", "is_invalid_amount",
    "is_invalid_date", "customer_exists", "merchant_exists", "card_exists",
]

FACT_EVENT_COLUMNS = [
    "event_id", "campaign_id", "customer_id", "event_date", "event_day", "event_type",
    "channel", "is_valid_event_type", "campaign_exists", "customer_exists", "in_campaign_window",
]

MART_COLUMNS = [
    "campaign_id", "campaign_name", "customer_id", "start_date", "end_date", "first_sent_at",
    "is_impacted", "has_opened", "has_clicked", "has_interacted", "is_converted",
    "num_valid_3cuota_txn", "amount_3cuota_clp",
]

AMOUNT_SUM = "decimal(38,2)"


def campaign_lookup(campaigns: DataFrame) -> DataFrame:
    """Campaign bounds for broadcast lookups.

    The campaign list is a fixed, hand-maintained table (tens of rows) that
    does not grow with the feeds, which is what makes the broadcast safe.
    """
    return F.broadcast(campaigns)


def dim_customer(customers: DataFrame, cards: DataFrame, as_of: str) -> DataFrame:
    """Staged customers with ``age_years`` and ``num_cards`` (cards of any status)."""
    with_cards = count_children(customers, cards, "customer_id", "card_id", "num_cards")
    return with_cards.select(
        "customer_id", "customer_status", "risk_segment", "income_range", "gender", "region",
        "city",
        F.col("created_at").alias("customer_created_at"),
        "birth_date",
        year_diff("birth_date", as_of_literal(as_of).cast("date")).alias("age_years"),
        "num_cards",
        "is_future_created",
    )


def dim_customer_history(versions: DataFrame) -> DataFrame:
    """Every version of a customer with the period in which it held.

    ``versions`` are typed customers before deduplication.  A version holds
    from its ``created_at`` until the next one; of versions created together
    only the one that staging prefers counts, and those without a time count
    only where a customer has no other.  Successive versions with equal
    attributes form one row.  The last row of a customer is the staged one.
    """
    customer = Window.partitionBy("customer_id")
    chosen = keep_top(versions, ["customer_id", "created_at"], [])
    dated = chosen.withColumn("_newest", F.max("created_at").over(customer)).filter(
        F.col("created_at").isNotNull() | F.col("_newest").isNull())
    in_order = customer.orderBy("created_at")
    state = F.struct(*HISTORY_COLUMNS)
    changes = dated.withColumn("_before", F.lag(state).over(in_order)).filter(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state))
    following = F.lead("created_at").over(in_order)
    return changes.select("customer_id", F.col("created_at").alias("valid_from"), following.alias("valid_to"),
                          following.isNull().alias("is_current"), *HISTORY_COLUMNS)


def dim_merchant(merchants: DataFrame) -> DataFrame:
    """The five merchant columns, one row per staged merchant."""
    return merchants.select("merchant_id", "merchant_name", "merchant_category", "region", "city")


def transactions_with_day(transactions: DataFrame) -> DataFrame:
    """Staged transactions plus their calendar day (what attribution reads)."""
    return transactions.withColumn("transaction_day", F.col("transaction_date").cast("date"))


def fact_transaction(transactions: DataFrame, customers: DataFrame, merchants: DataFrame,
                     cards: DataFrame) -> DataFrame:
    """Every staged transaction with its day and three existence flags; none dropped."""
    fact = transactions_with_day(transactions)
    fact = flag_exists(fact, customers, "customer_id", "customer_exists")
    fact = flag_exists(fact, merchants, "merchant_id", "merchant_exists")
    fact = flag_exists(fact, cards, "card_id", "card_exists")
    return fact.select(FACT_TRANSACTION_COLUMNS)


def fact_campaign_event(events: DataFrame, campaigns: DataFrame, customers: DataFrame) -> DataFrame:
    """Every staged event with its day, existence flags and the in-window flag.

    ``in_campaign_window`` is false for an unknown campaign or a NULL start;
    otherwise it is the inclusive day comparison under three-valued logic.
    """
    bounds = campaign_lookup(campaigns.select(
        F.col("campaign_id").alias("_cid"), F.col("start_date").alias("_start"),
        F.col("end_date").alias("_end")))
    fact = events.withColumn("event_day", F.col("event_date").cast("date"))
    fact = fact.join(bounds, fact["campaign_id"] == bounds["_cid"], "left")
    fact = (fact.withColumn("campaign_exists", F.col("_cid").isNotNull())
                .withColumn("in_campaign_window",
                            F.when(F.col("_cid").isNull() | F.col("_start").isNull(), F.lit(False))
                             .otherwise(in_window("event_day", "_start", "_end"))))
    fact = flag_exists(fact, customers, "customer_id", "customer_exists")
    return fact.select(FACT_EVENT_COLUMNS)


def campaign_engagement(fact_events: DataFrame) -> DataFrame:
    """Per (campaign, customer) with known ids: sent / opened / clicked and first send.

    Window position and event-type validity filter nothing.  A flag is NULL
    only when every event of the pair has a NULL type.
    """
    known = fact_events.filter(F.col("customer_exists") & F.col("campaign_exists"))
    kind = F.col("event_type")
    return known.groupBy("campaign_id", "customer_id").agg(
        F.bool_or(kind == "sent").alias("is_impacted"),
        F.bool_or(kind == "opened").alias("has_opened"),
        F.bool_or(kind == "clicked").alias("has_clicked"),
        F.min(F.when(kind == "sent", F.col("event_date"))).alias("first_sent_at"),
    )


def campaign_audience(engagement: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Engaged pairs that were sent a message, in campaigns with a valid date range."""
    valid = campaign_lookup(campaigns.filter(F.col("is_valid_date_range"))
                                     .select("campaign_id", "campaign_name", "start_date", "end_date"))
    return (engagement.filter(F.col("is_impacted"))
                      .join(valid, "campaign_id", "inner")
                      .select("campaign_id", "customer_id", "campaign_name", "start_date",
                              "end_date", "has_opened", "has_clicked", "first_sent_at"))


def qualifying_purchases(transactions: DataFrame, *keep: str) -> DataFrame:
    """Valid three-instalment purchases with a known customer: what can convert.

    ``keep`` names further columns to pass on.
    """
    return (transactions
            .filter(F.col("is_valid_transaction") & F.col("is_3_installments")
                    & F.col("customer_id").isNotNull())
            .select("transaction_id", "customer_id", "transaction_date", "transaction_day",
                    "amount", "merchant_id", "card_id", *keep))


def attributed_transactions(audience: DataFrame, transactions: DataFrame,
                            post_days: int = 0) -> DataFrame:
    """(pair, transaction) for every qualifying purchase inside the pair's window.

    The window is [start_date, end_date + post_days], whole days inclusive.
    The purchase need not follow the message; one transaction counts for
    every overlapping campaign that reached its customer.

    The audience's campaign windows (one row per campaign, bounded by the
    fixed campaign list) are expanded into days and broadcast, so only
    purchases dated inside some window are shuffled to meet the audience
    pairs; for a one-campaign audience that is just that campaign's dates.
    """
    windows = audience.select("campaign_id", "start_date", "end_date").distinct()
    last = F.col("end_date") if post_days == 0 else F.date_add(F.col("end_date"), post_days)
    days = campaign_lookup(windows.select(
        "campaign_id", "start_date", "end_date",
        F.explode(F.sequence(F.col("start_date"), last)).alias("transaction_day")))
    candidates = qualifying_purchases(transactions).join(days, "transaction_day", "inner")
    pairs = audience.select("campaign_id", "customer_id")
    return candidates.join(pairs, ["campaign_id", "customer_id"], "inner")


def campaign_days(campaigns: DataFrame, post_days: int = 0) -> DataFrame:
    """One row per valid campaign and calendar day of its attribution window.

    The window is [start_date, end_date + post_days].  The campaign list is
    a fixed, hand-maintained table, so this expansion is bounded by the
    table's own date ranges, not by the size of the feeds.
    """
    valid = campaigns.filter(F.col("is_valid_date_range"))
    last = F.col("end_date") if post_days == 0 else F.date_add(F.col("end_date"), post_days)
    return valid.select("campaign_id",
                        F.explode(F.sequence(F.col("start_date"), last)).alias("transaction_day"))


def purchases_in_campaigns(campaigns: DataFrame, transactions: DataFrame, *keep: str,
                           post_days: int = 0) -> DataFrame:
    """Qualifying purchases once for every campaign whose window holds their day.

    The campaign days are broadcast, so transactions are not shuffled.
    """
    days = campaign_lookup(campaign_days(campaigns, post_days))
    return qualifying_purchases(transactions, *keep).join(days, "transaction_day", "inner")


def purchases_by_pair(campaigns: DataFrame, transactions: DataFrame,
                      post_days: int = 0) -> DataFrame:
    """Count and exact sum of qualifying purchases per (campaign, customer) in the window.

    Purchases meet the campaign days in a broadcast hash join on the day, so
    transactions are never shuffled; they are then reduced per pair with a
    map-side partial aggregate, which also absorbs a customer holding a large
    share of all purchases.  Pairs outside a campaign's audience are dropped
    when this is joined to the audience.
    """
    return (purchases_in_campaigns(campaigns, transactions, post_days=post_days)
            .groupBy("campaign_id", "customer_id")
            .agg(F.count(F.lit(1)).alias("num_txn"),
                 F.sum("amount").cast(AMOUNT_SUM).alias("amount")))


def attributed_purchases(audience: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per audience pair with at least one qualifying purchase: count and exact sum."""
    return purchases.join(audience.select("campaign_id", "customer_id"),
                          ["campaign_id", "customer_id"], "inner")


def conversion_mart(audience: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per audience pair; conversion and measures from the purchases."""
    joined = audience.join(purchases, ["campaign_id", "customer_id"], "left")
    opened = F.coalesce(F.col("has_opened"), F.lit(False))
    clicked = F.coalesce(F.col("has_clicked"), F.lit(False))
    return joined.select(
        "campaign_id", "campaign_name", "customer_id", "start_date", "end_date", "first_sent_at",
        F.lit(True).alias("is_impacted"),
        opened.alias("has_opened"),
        clicked.alias("has_clicked"),
        (opened | clicked).alias("has_interacted"),
        F.col("num_txn").isNotNull().alias("is_converted"),
        F.coalesce(F.col("num_txn"), F.lit(0)).cast("long").alias("num_valid_3cuota_txn"),
        F.coalesce(F.col("amount"), F.lit(0).cast(AMOUNT_SUM)).cast(AMOUNT_SUM)
         .alias("amount_3cuota_clp"),
    )


def mart_campaign_conversion(campaigns: DataFrame, fact_events: DataFrame,
                             transactions: DataFrame, post_days: int = 0) -> DataFrame:
    """The conversion mart for every valid campaign.

    ``transactions`` needs the staged transaction columns plus
    ``transaction_day``; existence flags are not needed because unknown
    merchants and cards still convert.  ``post_days`` extends attribution
    past each campaign's end without changing the audience.
    """
    audience = campaign_audience(campaign_engagement(fact_events), campaigns)
    return conversion_mart(audience, purchases_by_pair(campaigns, transactions, post_days))


# Reference SQL (DuckDB) stating what each model returns, written
# independently of the Spark code; the tests compare the two.
DIM_CUSTOMER_SQL = """
SELECT c.customer_id, c.customer_status, c.risk_segment, c.income_range, c.gender, c.region,
       c.city, c.created_at AS customer_created_at, c.birth_date,
       CAST(year(CAST({as_of} AS DATE)) - year(c.birth_date) AS BIGINT) AS age_years,
       CAST(coalesce(k.n, 0) AS BIGINT) AS num_cards, c.is_future_created
FROM stg_customers c
LEFT JOIN (SELECT customer_id, count(DISTINCT card_id) AS n FROM stg_cards GROUP BY customer_id) k
  ON k.customer_id = c.customer_id
"""

DIM_MERCHANT_SQL = """
SELECT merchant_id, merchant_name, merchant_category, region, city FROM stg_merchants
"""

FACT_TRANSACTION_SQL = """
SELECT t.transaction_id, t.customer_id, t.card_id, t.merchant_id, t.transaction_date,
       CAST(t.transaction_date AS DATE) AS transaction_day, t.amount, t.currency, t.installments,
       t.transaction_status, t.transaction_type, t.is_3_installments, t.is_valid_transaction,
       t.is_invalid_amount, t.is_invalid_date,
       t.customer_id IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
         IS TRUE AS customer_exists,
       t.merchant_id IN (SELECT merchant_id FROM dim_merchant WHERE merchant_id IS NOT NULL)
         IS TRUE AS merchant_exists,
       t.card_id IN (SELECT card_id FROM stg_cards WHERE card_id IS NOT NULL)
         IS TRUE AS card_exists
FROM stg_transactions t
"""

FACT_CAMPAIGN_EVENT_SQL = """
SELECT e.event_id, e.campaign_id, e.customer_id, e.event_date,
       CAST(e.event_date AS DATE) AS event_day, e.event_type, e.channel, e.is_valid_event_type,
       c.campaign_id IS NOT NULL AS campaign_exists,
       e.customer_id IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
         IS TRUE AS customer_exists,
       CASE WHEN c.campaign_id IS NULL OR c.start_date IS NULL THEN false
            ELSE CAST(e.event_date AS DATE) BETWEEN c.start_date AND c.end_date END
         AS in_campaign_window
FROM stg_campaign_events e
LEFT JOIN stg_campaigns c ON c.campaign_id = e.campaign_id
"""
