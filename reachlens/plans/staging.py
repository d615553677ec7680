"""Staging models: type, normalise and deduplicate each raw feed.

Every model trims its text with the Unicode-space rule, drops rows whose key
is NULL or blank, casts with NULL on failure, applies its value rules and
keeps one row per key.  The dedup winner is decided by the model's sort key
and then by the remaining output columns (binary order, NULL last), so the
result never depends on arrival order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.functions.columns import (
    blank_to_null, clean, fill_default, has_installments, in_domain, invalid_amount,
    invalid_date, is_future, lower_clean, map_domain, safe_date, safe_date_from_timestamp,
    safe_decimal, safe_integer, safe_timestamp, upper_clean, valid_range, valid_transaction,
)
from reachlens.operators.frames import drop_blank_keys, keep_first, keep_latest

# Value domains; anything outside becomes the fallback shown beside it.
GENDERS = ("M", "F")                                         # else 'U'
CUSTOMER_STATUSES = ("active", "inactive", "blocked")        # else 'unknown'
RISK_SEGMENTS = ("low", "medium", "high")                    # else 'unknown'
ACCOUNT_STATUSES = ("active", "inactive", "blocked", "closed")   # else 'unknown'
CARD_STATUSES = ("active", "inactive", "blocked", "expired")     # else 'unknown'
EVENT_TYPES = ("sent", "opened", "clicked")                  # others kept, flagged invalid
TRANSACTION_STATUSES = ("approved", "pending", "rejected", "reversed")  # else 'unknown'
TRANSACTION_TYPES = ("purchase", "refund", "withdrawal")     # else 'unknown'
DEFAULT_CURRENCY = "CLP"
UNKNOWN = "unknown"


def type_customers(raw: DataFrame, as_of: str) -> DataFrame:
    """Typed, normalised customers with a usable id, before deduplication."""
    parsed = raw.select(
        clean("customer_id").alias("customer_id"),
        safe_timestamp("created_at").alias("created_at"),
        safe_date_from_timestamp("birth_date").alias("birth_date"),
        map_domain(upper_clean("gender"), GENDERS, "U").alias("gender"),
        clean("region").alias("region"),
        clean("city").alias("city"),
        map_domain(lower_clean("customer_status"), CUSTOMER_STATUSES, UNKNOWN).alias("customer_status"),
        map_domain(lower_clean("risk_segment"), RISK_SEGMENTS, UNKNOWN).alias("risk_segment"),
        fill_default(clean("income_range"), UNKNOWN).alias("income_range"),
    )
    return drop_blank_keys(parsed.withColumn("is_future_created", is_future("created_at", as_of)), "customer_id")


def stg_customers(raw: DataFrame, as_of: str) -> DataFrame:
    """One row per customer id: the newest ``created_at`` (NULL last)."""
    return keep_latest(type_customers(raw, as_of), "customer_id", "created_at")


def stg_accounts(raw: DataFrame) -> DataFrame:
    """One row per account id: the newest ``created_at`` (NULL last)."""
    typed = raw.select(
        clean("account_id").alias("account_id"),
        blank_to_null(clean("customer_id")).alias("customer_id"),
        lower_clean("account_type").alias("account_type"),
        safe_timestamp("created_at").alias("created_at"),
        map_domain(lower_clean("status"), ACCOUNT_STATUSES, UNKNOWN).alias("status"),
    )
    return keep_latest(drop_blank_keys(typed, "account_id"), "account_id", "created_at")


def stg_cards(raw: DataFrame) -> DataFrame:
    """One row per card id: the newest ``created_at`` (NULL last)."""
    typed = raw.select(
        clean("card_id").alias("card_id"),
        blank_to_null(clean("customer_id")).alias("customer_id"),
        blank_to_null(clean("account_id")).alias("account_id"),
        lower_clean("card_type").alias("card_type"),
        safe_timestamp("created_at").alias("created_at"),
        map_domain(lower_clean("status"), CARD_STATUSES, UNKNOWN).alias("status"),
    )
    return keep_latest(drop_blank_keys(typed, "card_id"), "card_id", "created_at")


def stg_merchants(raw: DataFrame) -> DataFrame:
    """One row per merchant id: the alphabetically first trimmed name.

    The choice is made on the trimmed source name, where an empty name sorts
    first and NULL last; only afterwards do empty names and categories become
    'unknown'.  How recent a row is plays no part.
    """
    name_key = clean("merchant_name")
    typed = raw.select(
        clean("merchant_id").alias("merchant_id"),
        fill_default(name_key, UNKNOWN).alias("merchant_name"),
        fill_default(lower_clean("merchant_category"), UNKNOWN).alias("merchant_category"),
        clean("region").alias("region"),
        clean("city").alias("city"),
        name_key.alias("_name_key"),
    )
    chosen = keep_first(drop_blank_keys(typed, "merchant_id"), "merchant_id", "_name_key")
    return chosen.drop("_name_key")


def stg_campaigns(raw: DataFrame) -> DataFrame:
    """One row per campaign id: the earliest ``start_date`` (NULL last)."""
    parsed = raw.select(
        clean("campaign_id").alias("campaign_id"),
        clean("campaign_name").alias("campaign_name"),
        safe_date("start_date").alias("start_date"),
        safe_date("end_date").alias("end_date"),
        lower_clean("campaign_type").alias("campaign_type"),
        lower_clean("target_product").alias("target_product"),
    )
    typed = parsed.withColumn("is_valid_date_range", valid_range("start_date", "end_date"))
    return keep_first(drop_blank_keys(typed, "campaign_id"), "campaign_id", "start_date")


def type_campaign_events(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed, normalised campaign events, before deduplication; ``keep`` names raw columns to add."""
    parsed = raw.select(
        clean("event_id").alias("event_id"),
        blank_to_null(clean("campaign_id")).alias("campaign_id"),
        blank_to_null(clean("customer_id")).alias("customer_id"),
        safe_timestamp("event_date").alias("event_date"),
        lower_clean("event_type").alias("event_type"),
        lower_clean("channel").alias("channel"),
        *keep,
    )
    return parsed.withColumn("is_valid_event_type", in_domain("event_type", EVENT_TYPES))


def stg_campaign_events(raw: DataFrame) -> DataFrame:
    """One row per event id: the newest ``event_date`` (NULL last).

    Event types outside sent/opened/clicked are kept and flagged; exact copies
    of a row collapse to one.
    """
    typed = drop_blank_keys(type_campaign_events(raw), "event_id")
    return keep_latest(typed, "event_id", "event_date")


def type_transactions(raw: DataFrame, as_of: str, installments: int = 3,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Typed, normalised transactions with their flags, before deduplication.

    ``keep`` names raw columns to add.

    Parsing and flagging are two projections: every text value is parsed
    once, and the flags then read the parsed columns instead of parsing again.
    """
    parsed = raw.select(
        clean("transaction_id").alias("transaction_id"),
        blank_to_null(clean("customer_id")).alias("customer_id"),
        blank_to_null(clean("card_id")).alias("card_id"),
        blank_to_null(clean("merchant_id")).alias("merchant_id"),
        safe_timestamp("transaction_date").alias("transaction_date"),
        safe_decimal("amount").alias("amount"),
        fill_default(upper_clean("currency"), DEFAULT_CURRENCY).alias("currency"),
        safe_integer("installments").alias("installments"),
        map_domain(lower_clean("transaction_status"), TRANSACTION_STATUSES, UNKNOWN)
        .alias("transaction_status"),
        map_domain(lower_clean("transaction_type"), TRANSACTION_TYPES, UNKNOWN)
        .alias("transaction_type"),
        *keep,
    )
    bad_amount = invalid_amount("amount")
    bad_date = invalid_date("transaction_date", as_of)
    return parsed.select(
        "*",
        bad_amount.alias("is_invalid_amount"),
        bad_date.alias("is_invalid_date"),
        has_installments("installments", installments).alias("is_3_installments"),
        valid_transaction("transaction_status", "transaction_type", bad_amount, bad_date)
        .alias("is_valid_transaction"),
    )


def stg_transactions(raw: DataFrame, as_of: str) -> DataFrame:
    """One row per transaction id: the newest ``transaction_date`` (NULL last).

    Validity does not influence the choice, so a future-dated re-send
    displaces an older valid version.
    """
    typed = drop_blank_keys(type_transactions(raw, as_of), "transaction_id")
    return keep_latest(typed, "transaction_id", "transaction_date")


# Reference SQL (DuckDB) stating what each staging model returns, written
# independently of the Spark code; the tests compare the two.  ``{trim:x}``
# style helpers are expanded by reachlens.plans.reference_sql.
STG_CUSTOMERS_SQL = """
SELECT * FROM (
  SELECT {trim:customer_id} AS customer_id,
         {ts:created_at} AS created_at,
         CAST({ts:birth_date} AS DATE) AS birth_date,
         CASE WHEN upper({trim:gender}) IN ('M', 'F') THEN upper({trim:gender}) ELSE 'U' END AS gender,
         {trim:region} AS region,
         {trim:city} AS city,
         CASE WHEN lower({trim:customer_status}) IN ('active', 'inactive', 'blocked')
              THEN lower({trim:customer_status}) ELSE 'unknown' END AS customer_status,
         CASE WHEN lower({trim:risk_segment}) IN ('low', 'medium', 'high')
              THEN lower({trim:risk_segment}) ELSE 'unknown' END AS risk_segment,
         coalesce(nullif({trim:income_range}, ''), 'unknown') AS income_range,
         {ts:created_at} > {as_of} AS is_future_created
  FROM raw_customers
) WHERE coalesce(customer_id, '') <> ''
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST,
  birth_date ASC NULLS LAST, gender ASC NULLS LAST, region ASC NULLS LAST, city ASC NULLS LAST,
  customer_status ASC NULLS LAST, risk_segment ASC NULLS LAST, income_range ASC NULLS LAST,
  is_future_created ASC NULLS LAST) = 1
"""

STG_ACCOUNTS_SQL = """
SELECT * FROM (
  SELECT {trim:account_id} AS account_id,
         nullif({trim:customer_id}, '') AS customer_id,
         lower({trim:account_type}) AS account_type,
         {ts:created_at} AS created_at,
         CASE WHEN lower({trim:status}) IN ('active', 'inactive', 'blocked', 'closed')
              THEN lower({trim:status}) ELSE 'unknown' END AS status
  FROM raw_accounts
) WHERE coalesce(account_id, '') <> ''
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY created_at DESC NULLS LAST,
  customer_id ASC NULLS LAST, account_type ASC NULLS LAST, status ASC NULLS LAST) = 1
"""

STG_CARDS_SQL = """
SELECT * FROM (
  SELECT {trim:card_id} AS card_id,
         nullif({trim:customer_id}, '') AS customer_id,
         nullif({trim:account_id}, '') AS account_id,
         lower({trim:card_type}) AS card_type,
         {ts:created_at} AS created_at,
         CASE WHEN lower({trim:status}) IN ('active', 'inactive', 'blocked', 'expired')
              THEN lower({trim:status}) ELSE 'unknown' END AS status
  FROM raw_cards
) WHERE coalesce(card_id, '') <> ''
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY created_at DESC NULLS LAST,
  customer_id ASC NULLS LAST, account_id ASC NULLS LAST, card_type ASC NULLS LAST,
  status ASC NULLS LAST) = 1
"""

STG_MERCHANTS_SQL = """
SELECT merchant_id, merchant_name, merchant_category, region, city FROM (
  SELECT {trim:merchant_id} AS merchant_id,
         {trim:merchant_name} AS name_key,
         coalesce(nullif({trim:merchant_name}, ''), 'unknown') AS merchant_name,
         coalesce(nullif(lower({trim:merchant_category}), ''), 'unknown') AS merchant_category,
         {trim:region} AS region,
         {trim:city} AS city
  FROM raw_merchants
) WHERE coalesce(merchant_id, '') <> ''
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY name_key ASC NULLS LAST,
  merchant_name ASC NULLS LAST, merchant_category ASC NULLS LAST, region ASC NULLS LAST,
  city ASC NULLS LAST) = 1
"""

STG_CAMPAIGNS_SQL = """
SELECT * FROM (
  SELECT {trim:campaign_id} AS campaign_id,
         {trim:campaign_name} AS campaign_name,
         {date:start_date} AS start_date,
         {date:end_date} AS end_date,
         lower({trim:campaign_type}) AS campaign_type,
         lower({trim:target_product}) AS target_product,
         coalesce({date:end_date} >= {date:start_date}, false) AS is_valid_date_range
  FROM raw_campaigns
) WHERE coalesce(campaign_id, '') <> ''
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY start_date ASC NULLS LAST,
  campaign_name ASC NULLS LAST, end_date ASC NULLS LAST, campaign_type ASC NULLS LAST,
  target_product ASC NULLS LAST, is_valid_date_range ASC NULLS LAST) = 1
"""

STG_CAMPAIGN_EVENTS_SQL = """
SELECT * FROM (
  SELECT {trim:event_id} AS event_id,
         nullif({trim:campaign_id}, '') AS campaign_id,
         nullif({trim:customer_id}, '') AS customer_id,
         {ts:event_date} AS event_date,
         lower({trim:event_type}) AS event_type,
         lower({trim:channel}) AS channel,
         lower({trim:event_type}) IN ('sent', 'opened', 'clicked') AS is_valid_event_type
  FROM raw_campaign_events
) WHERE coalesce(event_id, '') <> ''
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_date DESC NULLS LAST,
  campaign_id ASC NULLS LAST, customer_id ASC NULLS LAST, event_type ASC NULLS LAST,
  channel ASC NULLS LAST, is_valid_event_type ASC NULLS LAST) = 1
"""

STG_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, card_id, merchant_id, transaction_date, amount, currency,
       installments, status AS transaction_status, kind_ AS transaction_type, is_invalid_amount,
       is_invalid_date, is_3_installments, is_valid_transaction
FROM (
  SELECT *,
         status = 'approved' AND kind_ = 'purchase' AND NOT is_invalid_amount
           AND NOT is_invalid_date AS is_valid_transaction
  FROM (
    SELECT {trim:transaction_id} AS transaction_id,
           nullif({trim:customer_id}, '') AS customer_id,
           nullif({trim:card_id}, '') AS card_id,
           nullif({trim:merchant_id}, '') AS merchant_id,
           {ts:transaction_date} AS transaction_date,
           try_cast({trim:amount} AS DECIMAL(18, 2)) AS amount,
           coalesce(nullif(upper({trim:currency}), ''), 'CLP') AS currency,
           try_cast(try_cast({trim:installments} AS DECIMAL(38, 0)) AS INTEGER) AS installments,
           CASE WHEN lower({trim:transaction_status}) IN ('approved', 'pending', 'rejected', 'reversed')
                THEN lower({trim:transaction_status}) ELSE 'unknown' END AS status,
           CASE WHEN lower({trim:transaction_type}) IN ('purchase', 'refund', 'withdrawal')
                THEN lower({trim:transaction_type}) ELSE 'unknown' END AS kind_,
           try_cast({trim:amount} AS DECIMAL(18, 2)) IS NULL
             OR try_cast({trim:amount} AS DECIMAL(18, 2)) <= 0 AS is_invalid_amount,
           {ts:transaction_date} IS NULL OR {ts:transaction_date} > {as_of} AS is_invalid_date,
           try_cast(try_cast({trim:installments} AS DECIMAL(38, 0)) AS INTEGER) = 3
             AS is_3_installments
    FROM raw_transactions
  )
) WHERE coalesce(transaction_id, '') <> ''
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date DESC NULLS LAST,
  customer_id ASC NULLS LAST, card_id ASC NULLS LAST, merchant_id ASC NULLS LAST,
  amount ASC NULLS LAST, currency ASC NULLS LAST, installments ASC NULLS LAST,
  status ASC NULLS LAST, kind_ ASC NULLS LAST, is_invalid_amount ASC NULLS LAST,
  is_invalid_date ASC NULLS LAST, is_3_installments ASC NULLS LAST,
  is_valid_transaction ASC NULLS LAST) = 1
"""
