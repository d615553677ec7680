"""Assemble the reference SQL of a model into one DuckDB statement.

Each model's reference SQL (a ``*_SQL`` constant beside the model's Spark
code) reads the models it depends on by name.  ``compose`` expands the
cleaning helpers and wraps the model with the common table expressions of
all its dependencies, so the statement runs against the raw feeds, registered
as views ``raw_*``.  ``BUILT_MODELS`` have no SQL; a statement that reads one
needs its table as a view of that name.

Helpers inside the constants:

* ``{trim:c}`` - strip the outer Unicode spaces (tabs are kept);
* ``{ts:c}`` - the accepted timestamp text to TIMESTAMP, else NULL;
* ``{date:c}`` - ``YYYY-MM-DD`` (or with '/') text to DATE, else NULL;
* ``{as_of}`` - the run's clock as a TIMESTAMP literal;
* ``{campaign}`` - the default campaign id.
"""

from __future__ import annotations

import re

from reachlens.functions.columns import DATE_SHAPE, TIMESTAMP_SHAPE, UNICODE_SPACES
from reachlens.params import DEFAULT_CAMPAIGN, resolve_as_of

_SPACES = " || ".join(f"chr({ord(ch)})" for ch in UNICODE_SPACES)


def _trim(column: str) -> str:
    return f"trim({column}, {_SPACES})"


def _ts(column: str) -> str:
    text = f"replace({_trim(column)}, '/', '-')"
    shape = TIMESTAMP_SHAPE.replace("'", "''")
    canonical = (f"regexp_extract({text}, '{shape}', 1) || "
                 f"coalesce(' ' || nullif(regexp_extract({text}, '{shape}', 2), ''), '')")
    return (f"(CASE WHEN regexp_matches({text}, '{shape}') "
            f"THEN try_cast({canonical} AS TIMESTAMP) END)")


def _date(column: str) -> str:
    text = f"replace({_trim(column)}, '/', '-')"
    return f"(CASE WHEN regexp_matches({text}, '{DATE_SHAPE}') THEN try_cast({text} AS DATE) END)"


_HELPERS = {"trim": _trim, "ts": _ts, "date": _date}
_PATTERN = re.compile(r"\{(trim|ts|date):(\w+)\}|\{as_of\}|\{campaign\}")


def expand(sql: str, as_of: str | None = None) -> str:
    """Replace the helper placeholders of one SQL constant."""
    def substitute(match: re.Match) -> str:
        if match.group(0) == "{as_of}":
            return f"TIMESTAMP '{resolve_as_of(as_of=as_of)}'"
        if match.group(0) == "{campaign}":
            return DEFAULT_CAMPAIGN
        return _HELPERS[match.group(1)](match.group(2))
    return _PATTERN.sub(substitute, sql)


def compose(target: str, models: dict[str, tuple[str, tuple[str, ...]]],
            as_of: str | None = None) -> str:
    """One statement computing ``target`` from the raw views.

    ``models`` maps a model name to (its SQL, the models it reads).
    """
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order or name not in models:
            return
        for dependency in models[name][1]:
            visit(dependency)
        order.append(name)

    visit(target)
    ctes = [f"{name} AS (\n{expand(models[name][0], as_of).strip()}\n)" for name in order[:-1]]
    body = expand(models[target][0], as_of).strip()
    if not ctes:
        return body
    if body.upper().startswith("WITH RECURSIVE "):
        return "WITH RECURSIVE " + ",\n".join(ctes) + ",\n" + body[len("WITH RECURSIVE "):]
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body


#: Models without reference SQL, checked by hand-worked results instead.
BUILT_MODELS = ("campaign_engagement", "campaign_audience", "attributed_purchases",
                "mart_campaign_conversion")

_STAGING = ("stg_customers", "stg_accounts", "stg_cards", "stg_merchants", "stg_campaigns",
            "stg_campaign_events", "stg_transactions")
_ALL_TABLES = _STAGING + ("dim_customer", "dim_merchant", "fact_transaction",
                          "fact_campaign_event", "mart_campaign_conversion")


def reference_models() -> dict[str, tuple[str, tuple[str, ...]]]:
    """Every model and report with reference SQL: name -> (SQL, models it reads)."""
    from reachlens.plans import analytics, linked, marts, quality, reports, staging, warehouse

    return {
        "stg_customers": (staging.STG_CUSTOMERS_SQL, ()),
        "stg_accounts": (staging.STG_ACCOUNTS_SQL, ()),
        "stg_cards": (staging.STG_CARDS_SQL, ()),
        "stg_merchants": (staging.STG_MERCHANTS_SQL, ()),
        "stg_campaigns": (staging.STG_CAMPAIGNS_SQL, ()),
        "stg_campaign_events": (staging.STG_CAMPAIGN_EVENTS_SQL, ()),
        "stg_transactions": (staging.STG_TRANSACTIONS_SQL, ()),
        "dim_customer": (marts.DIM_CUSTOMER_SQL, ("stg_customers", "stg_cards")),
        "dim_merchant": (marts.DIM_MERCHANT_SQL, ("stg_merchants",)),
        "fact_transaction": (marts.FACT_TRANSACTION_SQL,
                             ("stg_transactions", "dim_customer", "dim_merchant", "stg_cards")),
        "fact_campaign_event": (marts.FACT_CAMPAIGN_EVENT_SQL,
                                ("stg_campaign_events", "stg_campaigns", "dim_customer")),
        "report_conversion_by_attribute": (reports.REPORT_CONVERSION_BY_ATTRIBUTE_SQL,
                                           ("mart_campaign_conversion", "dim_customer")),
        "campaign_metrics": (reports.CAMPAIGN_METRICS_SQL, ("mart_campaign_conversion",)),
        "customer_activity_summary": (analytics.CUSTOMER_ACTIVITY_SUMMARY_SQL,
                                      ("dim_customer", "fact_transaction",
                                       "mart_campaign_conversion")),
        "monthly_spend_by_category": (analytics.MONTHLY_SPEND_BY_CATEGORY_SQL,
                                      ("fact_transaction", "dim_merchant")),
        "installment_mix_by_month": (analytics.INSTALLMENT_MIX_BY_MONTH_SQL, ("stg_transactions",)),
        "campaign_daily_funnel": (analytics.CAMPAIGN_DAILY_FUNNEL_SQL, ("fact_campaign_event",)),
        "campaign_daily_attribution": (analytics.CAMPAIGN_DAILY_ATTRIBUTION_SQL,
                                       ("campaign_audience", "fact_transaction")),
        "campaign_overlap_attribution": (analytics.CAMPAIGN_OVERLAP_ATTRIBUTION_SQL,
                                         ("campaign_audience", "fact_transaction")),
        "campaign_reach_overlap": (analytics.CAMPAIGN_REACH_OVERLAP_SQL, ("campaign_audience",)),
        "category_lift_during_campaign": (analytics.CATEGORY_LIFT_DURING_CAMPAIGN_SQL,
                                          ("campaign_audience", "fact_transaction",
                                           "dim_merchant")),
        "top_customers_by_attributed_amount": (analytics.TOP_CUSTOMERS_BY_ATTRIBUTED_AMOUNT_SQL,
                                               ("mart_campaign_conversion",)),
        "refund_rate_by_merchant": (analytics.REFUND_RATE_BY_MERCHANT_SQL, ("fact_transaction",)),
        "card_portfolio_by_region": (analytics.CARD_PORTFOLIO_BY_REGION_SQL,
                                     ("stg_cards", "dim_customer")),
        "retarget_unconverted_audience": (analytics.RETARGET_UNCONVERTED_AUDIENCE_SQL,
                                          ("fact_campaign_event", "mart_campaign_conversion",
                                           "dim_customer")),
        "organic_conversion_baseline": (analytics.ORGANIC_CONVERSION_BASELINE_SQL,
                                        ("stg_campaigns", "mart_campaign_conversion",
                                         "fact_transaction", "dim_customer")),
        "time_to_first_purchase": (analytics.TIME_TO_FIRST_PURCHASE_SQL,
                                   ("mart_campaign_conversion", "fact_transaction")),
        "quarantine_invalid_transactions": (analytics.QUARANTINE_INVALID_TRANSACTIONS_SQL,
                                            ("stg_transactions",)),
        "campaign_period_activity": (analytics.CAMPAIGN_PERIOD_ACTIVITY_SQL,
                                     ("campaign_audience", "fact_transaction")),
        "linked_customer_groups": (linked.LINKED_CUSTOMER_GROUPS_SQL,
                                   ("stg_cards", "stg_accounts", "stg_transactions")),
        "check_suite": (quality.CHECK_SUITE_SQL, _ALL_TABLES),
        "check_relationships": (quality.CHECK_RELATIONSHIPS_SQL,
                                ("fact_transaction", "fact_campaign_event", "dim_customer",
                                 "dim_merchant", "stg_campaigns")),
        "check_orphans_untested": (quality.CHECK_ORPHANS_UNTESTED_SQL,
                                   ("stg_accounts", "stg_cards", "dim_customer",
                                    "fact_campaign_event", "fact_transaction")),
        "check_unique_raw_keys": (quality.CHECK_UNIQUE_RAW_KEYS_SQL, ()),
        "check_not_null_keys": (quality.CHECK_NOT_NULL_KEYS_SQL, ()),
        "check_accepted_values": (quality.CHECK_ACCEPTED_VALUES_SQL, ()),
        "check_unique_combination": (quality.CHECK_UNIQUE_COMBINATION_SQL,
                                     ("mart_campaign_conversion",)),
        "check_freshness": (quality.CHECK_FRESHNESS_SQL, ()),
        "data_quality_profile": (quality.DATA_QUALITY_PROFILE_SQL, ()),
        "dedup_displaced_rows": (quality.DEDUP_DISPLACED_ROWS_SQL, _STAGING),
        "build_warehouse": (warehouse.BUILD_WAREHOUSE_SQL, _ALL_TABLES),
        "ingest_raw_feeds": (warehouse.INGEST_RAW_FEEDS_SQL, ()),
        "export_partitioned_facts": (warehouse.EXPORT_PARTITIONED_FACTS_SQL,
                                     ("fact_transaction", "fact_campaign_event")),
    }


def reference_sql(name: str, as_of: str | None = None) -> str:
    """The complete DuckDB statement for one model or report."""
    return compose(name, reference_models(), as_of)


def reads_built_model(name: str) -> bool:
    """Whether a model's statement needs one of ``BUILT_MODELS`` as a view."""
    models = reference_models()

    def reads(model: str) -> bool:
        return model in BUILT_MODELS or any(map(reads, models.get(model, ("", ()))[1]))

    return reads(name)
