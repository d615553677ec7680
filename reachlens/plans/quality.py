"""Quality checks over the raw feeds and the built tables.

The suite grades the 31 declared tests of the warehouse: unique and not-NULL
keys of every staging table, dimension and fact, not-NULL mart keys, the
accepted value lists of three status columns, three warning-level
relationships and the mart's composite key.  Each test is reduced to a
one-row count and all rows are unioned, so one job computes the summary and
only that summary reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.functions.columns import as_of_literal, clean, hours_between, safe_timestamp
from reachlens.operators import checks
from reachlens.plans import staging
from reachlens.sources.raw import FEEDS, RAW_COLUMNS

# Key column of every table the suite tests, in build order.
TABLE_KEYS = {
    "stg_customers": "customer_id",
    "stg_accounts": "account_id",
    "stg_cards": "card_id",
    "stg_merchants": "merchant_id",
    "stg_campaigns": "campaign_id",
    "stg_campaign_events": "event_id",
    "stg_transactions": "transaction_id",
    "dim_customer": "customer_id",
    "dim_merchant": "merchant_id",
    "fact_transaction": "transaction_id",
    "fact_campaign_event": "event_id",
}

# Accepted values: each staged column's domain plus the fallback 'unknown'.
ACCEPTED_VALUES = (
    ("stg_customers", "customer_status", (*staging.CUSTOMER_STATUSES, staging.UNKNOWN)),
    ("stg_customers", "risk_segment", (*staging.RISK_SEGMENTS, staging.UNKNOWN)),
    ("stg_transactions", "transaction_status", (*staging.TRANSACTION_STATUSES, staging.UNKNOWN)),
)

# Declared relationships (severity warn): child table, column, parent table, field.
RELATIONSHIPS = (
    ("fact_transaction", "customer_id", "dim_customer", "customer_id"),
    ("fact_transaction", "merchant_id", "dim_merchant", "merchant_id"),
    ("fact_campaign_event", "campaign_id", "stg_campaigns", "campaign_id"),
)

# Orphan kinds present in the feeds that the declared tests do not cover.
UNTESTED_RELATIONSHIPS = (
    ("stg_accounts", "customer_id", "dim_customer", "customer_id"),
    ("stg_cards", "account_id", "stg_accounts", "account_id"),
    ("fact_campaign_event", "customer_id", "dim_customer", "customer_id"),
    ("fact_transaction", "card_id", "stg_cards", "card_id"),
)

MART_KEY = ("campaign_id", "customer_id")

# Raw columns checked against their allowed lists as stored (case and spaces count).
RAW_ACCEPTED_VALUES = (
    ("raw_customers", "customer_status", (*staging.CUSTOMER_STATUSES, staging.UNKNOWN)),
    ("raw_customers", "risk_segment", (*staging.RISK_SEGMENTS, staging.UNKNOWN)),
    ("raw_transactions", "transaction_status", (*staging.TRANSACTION_STATUSES, staging.UNKNOWN)),
)

# Event feeds graded for freshness, with the column holding the event time.
FRESHNESS_SOURCES = (("raw_transactions", "transaction_date"),
                     ("raw_campaign_events", "event_date"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _label(name: str, column: str, key: str) -> str:
    return f"{name}.{column}->{key}"


def suite_checks(tables: dict[str, DataFrame], layers: tuple[str, ...] | None = None) -> DataFrame:
    """Graded results of the declared tests over ``tables`` (model name -> DataFrame).

    Only tests whose tables are all present are run, so the suite can grade
    one layer at a time during a build.  ``layers`` limits the models tested.
    """
    wanted = set(layers) if layers is not None else set(tables)
    rows: list[DataFrame] = []
    for model, key in TABLE_KEYS.items():
        if model not in tables or model not in wanted:
            continue
        counts = checks.key_checks(tables[model].select(key), key)
        rows.append(checks.summary_row(counts, model, "unique", key, "error", "unique_failures"))
        rows.append(checks.summary_row(counts, model, "not_null", key, "error", "null_failures"))
    mart = "mart_campaign_conversion"
    if mart in tables and mart in wanted:
        mart_df = tables[mart].select(*MART_KEY)
        nulls = mart_df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in MART_KEY])
        for column in MART_KEY:
            rows.append(checks.summary_row(nulls, mart, "not_null", column, "error", column))
    for model, column, values in ACCEPTED_VALUES:
        if model in tables and model in wanted:
            bad = checks.key_failures(checks.accepted_values_violations(
                tables[model].select(column), column, values))
            rows.append(checks.summary_row(bad, model, "accepted_values", column, "error"))
    for child, column, parent, field in RELATIONSHIPS:
        if child in tables and parent in tables and child in wanted:
            orphans = checks.relationship_violations(tables[child].select(column), column,
                                                     tables[parent], field)
            rows.append(checks.summary_row(orphans.agg(F.sum("n").alias("failures")), child,
                                           "relationships", column, "warn"))
    if mart in tables and mart in wanted:
        repeated = checks.unique_combination_violations(tables[mart].select(*MART_KEY), MART_KEY)
        rows.append(checks.summary_row(checks.key_failures(repeated), mart, "unique_combination",
                                       ",".join(MART_KEY), "error"))
    return _union(rows)


def orphan_keys(tables: dict[str, DataFrame], relationships) -> DataFrame:
    """Per relationship, each orphan child key with the number of rows carrying it.

    A child's keys are counted in one pass, however many parents it has.
    """
    keys, known = {}, []
    for child, column, parent, field in relationships:
        label = F.lit(_label(child, column, parent)).alias("relationship")
        keys.setdefault(child, []).append(F.struct(label, F.col(column).alias("child_key")))
        known.append(tables[parent].select(label, F.col(field).alias("child_key")))
    counted = [tables[child].select(F.inline(F.array(*columns)))
               .filter(F.col("child_key").isNotNull())
               .groupBy("relationship", "child_key").agg(F.count(F.lit(1)).alias("n"))
               for child, columns in keys.items()]
    return _union(counted).join(_union(known), ["relationship", "child_key"], "left_anti")


def check_unique_raw_keys(sources: dict[str, DataFrame]) -> DataFrame:
    """Trimmed keys arriving more than once in each raw feed (copies included)."""
    frames = []
    for feed in FEEDS:
        key = clean(RAW_COLUMNS[feed][0])
        frames.append(sources[feed].select(key.alias("key_value"))
                      .filter(F.col("key_value").isNotNull() & (F.col("key_value") != ""))
                      .groupBy("key_value").agg(F.count(F.lit(1)).alias("n"))
                      .filter(F.col("n") > 1)
                      .select(F.lit(feed).alias("feed"), "key_value", "n"))
    return _union(frames)


def check_not_null_keys(sources: dict[str, DataFrame]) -> DataFrame:
    """Per raw feed: rows whose key is NULL and rows whose key is blank once trimmed."""
    frames = []
    for feed in FEEDS:
        raw_key = F.col(RAW_COLUMNS[feed][0])
        frames.append(sources[feed].agg(
            F.count(F.when(raw_key.isNull(), 1)).alias("null_keys"),
            F.count(F.when(raw_key.isNotNull() & (clean(raw_key) == ""), 1)).alias("blank_keys"),
        ).select(F.lit(feed).alias("feed"), "null_keys", "blank_keys"))
    return _union(frames)


def check_accepted_values(sources: dict[str, DataFrame]) -> DataFrame:
    """Raw status and segment values outside their lists, compared as stored."""
    frames = []
    for feed, column, values in RAW_ACCEPTED_VALUES:
        bad = checks.accepted_values_violations(sources[feed].select(column), column, values)
        frames.append(bad.select(F.lit(feed).alias("feed"), F.lit(column).alias("column_name"),
                                 F.col(column).alias("value"), "n"))
    return _union(frames)


def check_unique_combination(mart: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Repeated (campaign, customer) mart pairs and repeated raw (id, time) pairs."""
    targets = (("mart", mart, MART_KEY),
               ("raw_transactions", raw_transactions, ("transaction_id", "transaction_date")))
    frames = []
    for target, df, (a, b) in targets:
        frames.append(checks.unique_combination_violations(df.select(a, b), (a, b))
                      .select(F.lit(target).alias("target"), F.col(a).alias("key_1"),
                              F.col(b).alias("key_2"), "n"))
    return _union(frames)


def check_freshness(sources: dict[str, DataFrame], as_of: str, warn_after_hours: float = 24,
                    error_after_hours: float = 72) -> DataFrame:
    """Age of the newest usable (parsed, not future) row of each event feed."""
    clock = as_of_literal(as_of)
    frames = []
    for feed, column in FRESHNESS_SOURCES:
        when = safe_timestamp(column)
        newest = sources[feed].agg(F.max(F.when(when <= clock, when)).alias("newest_at"))
        age = hours_between(F.col("newest_at"), clock)
        frames.append(newest.select(
            F.lit(feed).alias("source"), "newest_at", age.alias("age_hours"))
            .withColumn("status",
                        F.when(F.col("age_hours") <= warn_after_hours, F.lit(checks.PASS))
                         .when(F.col("age_hours") <= error_after_hours, F.lit(checks.WARN))
                         .otherwise(F.lit(checks.ERROR))))
    return _union(frames)


def data_quality_profile(sources: dict[str, DataFrame]) -> DataFrame:
    """Missing, blank, padded and distinct values of every text column of every feed.

    Each feed's text columns are stacked into (column, value) pairs and
    reduced to distinct values with their counts first (a map-side combine
    absorbs heavily repeated values); the per-column profile is then a small
    second aggregation.
    """
    frames = []
    for feed in FEEDS:
        columns = [c for c in RAW_COLUMNS[feed] if c != "ingested_at"]
        df = sources[feed]
        pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
        stacked = df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)")
        per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        value = F.col("value")
        trimmed = clean(value)
        profile = per_value.groupBy("column_name").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(value.isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            F.sum(F.when(value.isNotNull() & (trimmed == ""), F.col("n")).otherwise(0)).alias("blanks"),
            F.sum(F.when(value.isNotNull() & (trimmed != value), F.col("n")).otherwise(0)).alias("padded"),
            F.count(value).alias("distinct_values"))
        frames.append(profile.select(
            F.lit(feed).alias("feed"), "column_name", F.col("rows").cast("long"),
            F.col("nulls").cast("long"), F.col("blanks").cast("long"),
            F.col("padded").cast("long"), F.col("distinct_values").cast("long")))
    return _union(frames)


def raw_key_conflicts(raw: DataFrame, feed: str) -> DataFrame:
    """One row per trimmed key: its row count, whether it is blank, whether its rows differ.

    Rows are compared by a 64-bit hash of all columns, which also covers where
    the NULLs are.  Only numbers are aggregated, so Spark combines them in
    hash maps before the shuffle, however many rows a key has.
    """
    columns = RAW_COLUMNS[feed]
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    return (raw.select(clean(columns[0]).alias("_key"), row.alias("_row"))
               .groupBy("_key")
               .agg(F.count(F.lit(1)).alias("n"), (F.min("_row") != F.max("_row")).alias("conflicting"))
               .withColumn("blank", F.col("_key").isNull() | (F.col("_key") == "")))


def dedup_displaced_rows(sources: dict[str, DataFrame], staged: dict[str, DataFrame]) -> DataFrame:
    """Per feed: raw rows in, blank-key rows, staged rows, displaced rows, conflicting keys."""
    frames = []
    for feed in FEEDS:
        per_key = raw_key_conflicts(sources[feed], feed)
        raw_counts = per_key.agg(
            F.sum("n").cast("long").alias("rows_in"),
            F.coalesce(F.sum(F.when(F.col("blank"), F.col("n"))), F.lit(0)).cast("long")
             .alias("blank_key_rows"),
            F.count(F.when(~F.col("blank") & F.col("conflicting"), 1)).alias("conflicting_keys"),
        ).withColumn("feed", F.lit(feed))
        rows_out = staged[feed].agg(F.count(F.lit(1)).alias("rows_out")).withColumn("feed", F.lit(feed))
        combined = raw_counts.unionByName(rows_out, allowMissingColumns=True).groupBy("feed").agg(
            *[F.max(c).alias(c) for c in ("rows_in", "blank_key_rows", "rows_out",
                                          "conflicting_keys")])
        frames.append(combined.select(
            "feed", "rows_in", "blank_key_rows", "rows_out",
            (F.col("rows_in") - F.col("blank_key_rows") - F.col("rows_out")).alias("displaced_rows"),
            "conflicting_keys"))
    return _union(frames)


# Reference SQL (DuckDB) stating what each check returns, written
# independently of the Spark code; the tests compare the two.
def _suite_sql() -> str:
    parts = []
    for model, key in TABLE_KEYS.items():
        parts.append(f"SELECT '{model}' AS model, 'unique' AS test, '{key}' AS column_name, "
                     f"'error' AS severity, (SELECT count(*) FROM (SELECT {key} FROM {model} "
                     f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)) AS failures")
        parts.append(f"SELECT '{model}', 'not_null', '{key}', 'error', "
                     f"(SELECT count(*) FROM {model} WHERE {key} IS NULL)")
    for column in MART_KEY:
        parts.append(f"SELECT 'mart_campaign_conversion', 'not_null', '{column}', 'error', "
                     f"(SELECT count(*) FROM mart_campaign_conversion WHERE {column} IS NULL)")
    for model, column, values in ACCEPTED_VALUES:
        listed = ", ".join(f"'{v}'" for v in values)
        parts.append(f"SELECT '{model}', 'accepted_values', '{column}', 'error', "
                     f"(SELECT count(DISTINCT {column}) FROM {model} "
                     f"WHERE {column} NOT IN ({listed}))")
    for child, column, parent, field in RELATIONSHIPS:
        parts.append(f"SELECT '{child}', 'relationships', '{column}', 'warn', "
                     f"(SELECT count(*) FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {parent} p WHERE p.{field} = c.{column}))")
    parts.append("SELECT 'mart_campaign_conversion', 'unique_combination', "
                 "'campaign_id,customer_id', 'error', (SELECT count(*) FROM (SELECT 1 FROM "
                 "mart_campaign_conversion GROUP BY campaign_id, customer_id HAVING count(*) > 1))")
    union = "\nUNION ALL ".join(parts)
    return (f"SELECT model, test, column_name, severity, CAST(failures AS BIGINT) AS failures, "
            f"CASE WHEN failures = 0 THEN 'PASS' ELSE upper(severity) END AS status "
            f"FROM (\n{union}\n)")


CHECK_SUITE_SQL = _suite_sql()


def _orphans_sql(relationships) -> str:
    parts = [f"SELECT '{child}.{column}->{parent}' AS relationship, c.{column} AS child_key, "
             f"count(*) AS n FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
             f"(SELECT 1 FROM {parent} p WHERE p.{field} = c.{column}) GROUP BY c.{column}"
             for child, column, parent, field in relationships]
    return "\nUNION ALL ".join(parts)


CHECK_RELATIONSHIPS_SQL = _orphans_sql(RELATIONSHIPS)
CHECK_ORPHANS_UNTESTED_SQL = _orphans_sql(UNTESTED_RELATIONSHIPS)

CHECK_UNIQUE_RAW_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{feed}' AS feed, {{trim:{cols[0]}}} AS key_value, count(*) AS n FROM {feed} "
    f"WHERE coalesce({{trim:{cols[0]}}}, '') <> '' GROUP BY 2 HAVING count(*) > 1"
    for feed, cols in RAW_COLUMNS.items())

CHECK_NOT_NULL_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{feed}' AS feed, count(*) FILTER (WHERE {cols[0]} IS NULL) AS null_keys, "
    f"count(*) FILTER (WHERE {cols[0]} IS NOT NULL AND {{trim:{cols[0]}}} = '') AS blank_keys "
    f"FROM {feed}"
    for feed, cols in RAW_COLUMNS.items())

CHECK_ACCEPTED_VALUES_SQL = "\nUNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{column}' AS column_name, {column} AS value, count(*) AS n "
    f"FROM {feed} WHERE {column} IS NOT NULL AND {column} NOT IN "
    f"({', '.join(repr(v) for v in values)}) GROUP BY {column}"
    for feed, column, values in RAW_ACCEPTED_VALUES)

CHECK_UNIQUE_COMBINATION_SQL = """
SELECT 'mart' AS target, campaign_id AS key_1, customer_id AS key_2, count(*) AS n
FROM mart_campaign_conversion GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'raw_transactions', transaction_id, transaction_date, count(*)
FROM raw_transactions GROUP BY 2, 3 HAVING count(*) > 1
"""

CHECK_FRESHNESS_SQL = "\nUNION ALL ".join(
    f"SELECT source, newest_at, age_hours, CASE WHEN age_hours <= 24 THEN 'PASS' "
    f"WHEN age_hours <= 72 THEN 'WARN' ELSE 'ERROR' END AS status FROM ("
    f"SELECT '{feed}' AS source, newest_at, "
    f"(epoch_us({{as_of}}) - epoch_us(newest_at)) / 3600000000.0 AS age_hours FROM ("
    f"SELECT max({{ts:{column}}}) FILTER (WHERE {{ts:{column}}} <= {{as_of}}) AS newest_at "
    f"FROM {feed}))"
    for feed, column in FRESHNESS_SOURCES)

DATA_QUALITY_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {{trim:{c}}} = '') AS blanks, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {{trim:{c}}} <> {c}) AS padded, "
    f"count(DISTINCT {c}) AS distinct_values FROM {feed}"
    for feed, cols in RAW_COLUMNS.items() for c in cols if c != "ingested_at")


def _dedup_sql() -> str:
    parts = []
    for feed, cols in RAW_COLUMNS.items():
        key = cols[0]
        staged = "stg_" + feed[len("raw_"):]
        row = ", ".join(cols)
        parts.append(
            f"SELECT '{feed}' AS feed, r.rows_in, r.blank_key_rows, s.rows_out, "
            f"r.rows_in - r.blank_key_rows - s.rows_out AS displaced_rows, k.conflicting_keys FROM "
            f"(SELECT count(*) AS rows_in, count(*) FILTER (WHERE coalesce({{trim:{key}}}, '') = '') "
            f"AS blank_key_rows FROM {feed}) r, (SELECT count(*) AS rows_out FROM {staged}) s, "
            f"(SELECT count(*) AS conflicting_keys FROM (SELECT {{trim:{key}}} AS k FROM {feed} "
            f"WHERE coalesce({{trim:{key}}}, '') <> '' GROUP BY 1 "
            f"HAVING count(DISTINCT ROW({row})) > 1)) k")
    return "\nUNION ALL ".join(parts)


DEDUP_DISPLACED_ROWS_SQL = _dedup_sql()
