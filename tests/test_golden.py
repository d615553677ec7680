"""A hand-sized set of feeds whose results were worked out by hand.

The rows are invented for the test.  They cover re-sent versions, blank
keys, future dates, unparsable values, unknown ids, a message sent before
the campaign, a purchase before the message, the last second of a window,
amounts that round to zero and overlapping campaigns.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from reachlens import jobs
from reachlens.plans import analytics, quality
from reachlens.plans.models import Warehouse
from reachlens.plans.quality import suite_checks
from reachlens.sources.raw import RAW_COLUMNS, raw_schema

AS_OF = "2026-07-01 00:00:00"
ARRIVED = dt.datetime(2026, 6, 30, 12, 0)

FEEDS = {
    "raw_customers": """
C1,2025-01-01 00:00:00,2000-12-31,m,RM,Santiago,ACTIVE,low,
C2,2025-01-01 00:00:00,,F,RM,Maipu,active,medium,a
C2,2025-06-01 00:00:00,,F,RM,Maipu,blocked,HIGH,a
C3,2099-01-01 00:00:00,bad,x,RM,Maipu,n/a,n/a,b
C4,bad,1990-01-01,F,RM,Maipu,active,low,b
,2025-01-01 00:00:00,,M,RM,Maipu,active,low,a""",
    "raw_accounts": """
A1,C1,Checking,2025-01-01 00:00:00,CLOSED
A2,C9,savings,2025-01-01 00:00:00,n/a""",
    "raw_cards": """
K1,C1,A1,credit,2025-01-01 00:00:00,active
K2,C1,A9,debit,2025-01-01 00:00:00,expired""",
    "raw_merchants": """
M1,Zeta,travel,RM,Santiago
M1,Alfa,Home,RM,Maipu
M2,Beta,,RM,Santiago""",
    "raw_campaigns": """
MAY,main,2026-05-05,2026-05-25,installments,credit_card
OVL,overlap,2026-05-20,2026-05-31,cashback,credit_card
BAD,inverted,2026-06-10,2026-06-01,installments,credit_card""",
    "raw_campaign_events": """
E1,MAY,C1,2026-05-10 09:00:00,sent,email
E2,MAY,C1,2026-05-11 09:00:00,sent,PUSH
E3,MAY,C1,2026-05-12 09:00:00,opened,email
E4,MAY,C2,2026-04-01 09:00:00,SENT,email
E5,MAY,C2,2026-05-12 09:00:00,bounce,email
E6,MAY,C3,bad,sent,sms
E7,MAY,C3,2026-05-12 09:00:00,clicked,sms
E8,MAY,C4,2026-05-12 09:00:00,opened,email
E9,MAY,C9,2026-05-12 09:00:00,sent,email
E10,NOPE,C1,2026-05-12 09:00:00,sent,email
E11,BAD,C1,2026-06-05 09:00:00,sent,email
E12,OVL,C1,2026-05-20 09:00:00,sent,email""",
    "raw_transactions": """
T1,C1,K1,M1,2026-05-05 00:00:00,100,CLP,3,approved,purchase
T2,C1,K1,M2,2026-05-25 23:59:59,201,,3.0,APPROVED,purchase
T3,C1,K1,M1,2026-05-26 00:00:00,400,CLP,3,approved,purchase
T4,C2,K9,M9,2026-05-10 12:00:00,50,usd,3,approved,purchase
T5,C3,K1,M1,2026-05-10 12:00:00,70,CLP,3,approved,purchase
T5,C3,K1,M1,2099-01-01 00:00:00,70,CLP,3,approved,purchase
T6,C3,K1,M1,2026-05-10 12:00:00,0.004,CLP,3,approved,purchase
T7,C3,K1,M1,2026-05-10 12:00:00,70,CLP,,approved,purchase
T8,C3,K1,M1,2026-05-10 12:00:00,70,CLP,3,reversed,purchase
T9,C4,K1,M1,2026-05-10 12:00:00,90,CLP,3,approved,purchase
T10,C9,K1,M1,2026-05-10 12:00:00,90,CLP,3,approved,purchase""",
}


def _frame(spark, feed, text):
    columns = RAW_COLUMNS[feed]
    rows = []
    for line in text.strip().splitlines():
        values = [v if v != "" else None for v in line.split(",")]
        if "ingested_at" in columns:
            values.append(ARRIVED)
        rows.append(tuple(values))
    return spark.createDataFrame(rows, raw_schema(feed))


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse({feed: _frame(spark, feed, text) for feed, text in FEEDS.items()}, AS_OF)


def test_conversion_mart(wh):
    rows = {(r.campaign_id, r.customer_id): r for r in wh.mart_campaign_conversion.collect()}
    assert set(rows) == {("MAY", "C1"), ("MAY", "C2"), ("MAY", "C3"), ("OVL", "C1")}
    c1 = rows[("MAY", "C1")]
    assert (c1.first_sent_at, c1.has_opened, c1.has_clicked, c1.has_interacted, c1.is_converted,
            c1.num_valid_3cuota_txn, c1.amount_3cuota_clp) == (
        dt.datetime(2026, 5, 10, 9), True, False, True, True, 2, Decimal("301.00"))
    c2 = rows[("MAY", "C2")]
    assert (c2.first_sent_at, c2.has_interacted, c2.is_converted, c2.num_valid_3cuota_txn,
            c2.amount_3cuota_clp) == (dt.datetime(2026, 4, 1, 9), False, True, 1, Decimal("50.00"))
    c3 = rows[("MAY", "C3")]
    assert (c3.first_sent_at, c3.has_clicked, c3.has_interacted, c3.is_converted,
            c3.num_valid_3cuota_txn, c3.amount_3cuota_clp) == (
        None, True, True, False, 0, Decimal("0.00"))
    overlap = rows[("OVL", "C1")]
    assert (overlap.has_interacted, overlap.is_converted, overlap.num_valid_3cuota_txn,
            overlap.amount_3cuota_clp) == (False, True, 2, Decimal("601.00"))


def test_attribution_after_the_end(wh):
    """T3 falls one day after the first campaign; nobody else bought later."""
    rows = {(r.campaign_id, r.customer_id): (r.num_valid_3cuota_txn, r.amount_3cuota_clp)
            for r in wh.mart_with_post_window(1).collect()}
    assert rows == {("MAY", "C1"): (3, Decimal("701.00")), ("MAY", "C2"): (1, Decimal("50.00")),
                    ("MAY", "C3"): (0, Decimal("0.00")), ("OVL", "C1"): (2, Decimal("601.00"))}


def test_customer_dimension(wh):
    got = {r.customer_id: (r.age_years, r.num_cards, r.is_future_created)
           for r in wh.dim_customer.collect()}
    assert got == {"C1": (26, 2, False), "C2": (None, 0, False), "C3": (None, 0, True),
                   "C4": (36, 0, None)}


def test_check_suite_grades(wh):
    names = ("stg_customers", "stg_accounts", "stg_cards", "stg_merchants", "stg_campaigns",
             "stg_campaign_events", "stg_transactions", "dim_customer", "dim_merchant",
             "fact_transaction", "fact_campaign_event", "mart_campaign_conversion")
    results = suite_checks({n: wh.table(n) for n in names}).collect()
    assert len(results) == 31
    assert sum(r.status == "PASS" for r in results) == 28
    warned = {(r.model, r.column_name): r.failures for r in results if r.status == "WARN"}
    assert warned == {("fact_transaction", "customer_id"): 1, ("fact_transaction", "merchant_id"): 1,
                      ("fact_campaign_event", "campaign_id"): 1}


def test_checks_fail_on_raw_input(spark, wh):
    raw = wh.sources["raw_customers"].withColumnRenamed("customer_id", "customer_id")
    results = suite_checks({"stg_customers": raw}).collect()
    by_test = {r.test: r for r in results}
    assert by_test["unique"].failures == 1 and by_test["unique"].status == "ERROR"
    assert by_test["not_null"].failures == 1
    assert by_test["accepted_values"].status == "ERROR"


def test_spending_analyses(wh):
    may = dt.date(2026, 5, 1)
    spend = {tuple(r) for r in analytics.monthly_spend_by_category(
        wh.transactions, wh.dim_merchant).collect()}
    assert spend == {(may, "home", 5, Decimal("750.00"), 4), (may, "unknown", 1, Decimal("201.00"), 1),
                     (may, None, 1, Decimal("50.00"), 1)}
    refunds = {r.merchant_id: (r.purchases, r.refunds, r.refund_rate_pct) for r in
               analytics.refund_rate_by_merchant(wh.transactions, wh.dim_merchant).collect()}
    assert refunds == {"M1": (5, 0, 0.0), "M2": (1, 0, 0.0)}
    invalid = {r.transaction_id: r.reasons for r in
               analytics.quarantine_invalid_transactions(wh.stg_transactions).collect()}
    assert invalid == {"T5": "invalid_date", "T6": "invalid_amount", "T8": "status"}


def test_campaign_analyses(wh):
    claimed = analytics.campaign_overlap_attribution(wh.campaign_audience, wh.transactions).collect()
    assert [tuple(r) for r in claimed] == [("T2", 2, ["MAY", "OVL"], Decimal("201.00"))]
    overlap = analytics.campaign_reach_overlap(wh.campaign_audience).collect()
    assert [tuple(r) for r in overlap] == [("MAY", "OVL", 1, pytest.approx(1 / 3))]
    mart = wh.mart_campaign_conversion
    hours = {(r.campaign_id, r.customer_id): round(r.hours_from_first_send, 2)
             for r in analytics.time_to_first_purchase(mart, wh.transactions).collect()}
    assert hours == {("MAY", "C1"): -129.0, ("MAY", "C2"): 939.0, ("OVL", "C1"): 135.0}
    top = {(r.campaign_id, r.rank_in_campaign): r.customer_id
           for r in analytics.top_customers_by_attributed_amount(mart).collect()}
    assert top == {("MAY", 1): "C1", ("MAY", 2): "C2", ("OVL", 1): "C1"}


def test_orphans_and_displaced_rows(wh):
    tables = {name: wh.table(name) for name in (
        "fact_transaction", "fact_campaign_event", "dim_customer", "dim_merchant", "stg_campaigns")}
    orphans = {(r.child_key, r.n) for r in quality.orphan_keys(tables, quality.RELATIONSHIPS).collect()}
    assert orphans == {("C9", 1), ("M9", 1), ("NOPE", 1)}
    staged = {"raw_" + name[4:]: wh.table(name) for name in quality.TABLE_KEYS if name.startswith("stg_")}
    rows = {r.feed: tuple(r)[1:] for r in quality.dedup_displaced_rows(wh.sources, staged).collect()}
    assert rows["raw_customers"] == (6, 1, 4, 1, 1)
    assert rows["raw_merchants"] == (3, 0, 2, 1, 1)
    assert rows["raw_transactions"] == (11, 0, 10, 1, 1)
    assert rows["raw_cards"] == (2, 0, 2, 0, 0)


def test_jobs_read_and_replace_published_tables(spark, wh, tmp_path):
    folder = str(tmp_path)
    jobs.build_warehouse(spark, Warehouse(wh.sources, AS_OF), out_dir=folder)
    stored = Warehouse.from_published(spark, folder, AS_OF)
    assert tuple(jobs.report_conversion_summary(spark, stored, "MAY").first()) == (3, 2, 2, 66.67)
    top = jobs.report_top_merchants(spark, stored, "MAY").collect()
    assert [r.merchant_id for r in top] == ["M2", "M1"]
    for _ in range(2):
        metrics = jobs.publish_campaign_metrics(spark, stored, out_dir=folder)
    assert sorted(r.campaign_id for r in metrics.collect()) == ["MAY", "OVL"]
    follow_up = jobs.export_retarget_audience(spark, stored, "MAY", out_dir=folder).collect()
    assert [tuple(r) for r in follow_up] == [("C3", "unknown", None, "sms")]
    invalid = jobs.split_quarantine(spark, Warehouse(wh.sources, AS_OF), out_dir=folder)
    assert {r.transaction_id for r in invalid.collect()} == {"T5", "T6", "T8"}
