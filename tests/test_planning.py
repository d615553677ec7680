"""Campaign planning against plain calculations over the sample's rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from reachlens import jobs
from reachlens.plans.models import Warehouse
from reachlens.session import written

AS_OF = dt.datetime(2026, 7, 1)


@pytest.fixture(scope="module")
def wh(spark, data_root):
    wh = Warehouse.from_path(spark, os.path.join(data_root, "odd"))
    for name in ("stg_customers", "stg_transactions", "fact_campaign_event", "mart_campaign_conversion"):
        wh.substitute(name, written(wh.table(name), name))
    return wh


def test_customer_history(spark, wh):
    rows = jobs.publish_dim_customer_history(spark, wh).collect()
    by_customer = defaultdict(list)
    for r in rows:
        by_customer[r.customer_id].append(r)
    staged = {r.customer_id: r for r in wh.stg_customers.collect()}
    assert set(by_customer) == set(staged) and max(map(len, by_customer.values())) > 1
    for customer_id, periods in by_customer.items():
        periods.sort(key=lambda r: (r.valid_to is None, r.valid_to))
        assert [r.is_current for r in periods] == [False] * (len(periods) - 1) + [True]
        assert [r.valid_to for r in periods[:-1]] == [r.valid_from for r in periods[1:]]
        assert all(tuple(a)[4:] != tuple(b)[4:] for a, b in zip(periods, periods[1:]))
        assert tuple(periods[-1])[4:] == tuple(staged[customer_id][c] for c in periods[-1].asDict() if c in (
            "birth_date", "gender", "region", "city", "customer_status", "risk_segment", "income_range"))


def test_next_audience(spark, wh):
    rows = {r.customer_id: r for r in jobs.publish_next_campaign_audience(spark, wh, control_share=0.25).collect()}
    events = [e for e in wh.fact_campaign_event.collect() if e.customer_id]
    barred = {e.customer_id for e in events if e.event_type == "unsubscribed" or e.event_type == "sent"
              and e.event_date and e.event_date > AS_OF - dt.timedelta(days=7)}
    holders = {c.customer_id for c in wh.stg_cards.collect() if (c.card_type, c.status) == ("credit", "active")}
    customers = {c.customer_id: c for c in wh.stg_customers.collect()}
    assert set(rows) == {i for i, c in customers.items() if c.customer_status == "active"} & holders - barred
    last = {}
    for e in events:
        if e.event_type in ("opened", "clicked") and e.event_date:
            key = (-e.event_date.timestamp(), e.channel is None, e.channel)
            last[e.customer_id] = min(key, last.get(e.customer_id, key))
    assert all(r.last_channel == last.get(i, (None,))[-1] for i, r in rows.items())
    size = Counter(r.risk_segment for r in rows.values())
    control = Counter(r.risk_segment for r in rows.values() if r.arm == "control")
    assert control == {s: int(Decimal(n) / 4 + Decimal("0.5")) for s, n in size.items()}


def test_incremental_conversions(spark, wh):
    got = {r.campaign_id: r for r in jobs.campaign_incremental_conversions(spark, wh).collect()}
    customers = {c.customer_id: c.risk_segment for c in wh.stg_customers.collect()}
    valid = [t for t in wh.transactions.collect() if t.is_valid_transaction]
    reached = defaultdict(set)
    for r in wh.mart_campaign_conversion.collect():
        reached[r.campaign_id].add(r.customer_id)
    campaigns = [c for c in wh.stg_campaigns.collect() if c.is_valid_date_range]
    assert set(got) == {c.campaign_id for c in campaigns}
    for c in campaigns:
        before = Counter(t.customer_id for t in valid
                         if c.start_date - dt.timedelta(days=21) <= t.transaction_day < c.start_date)
        buys = {t.customer_id for t in valid if t.is_3_installments and c.start_date <= t.transaction_day <= c.end_date}
        group = {i: (s, sum(before[i] >= n for n in (1, 3, 10))) for i, s in customers.items()}
        others, bought = Counter(), Counter()
        for i in customers.keys() - reached[c.campaign_id]:
            others[group[i]] += 1
            bought[group[i]] += i in buys
        mine = reached[c.campaign_id]
        comparable = [i for i in mine if others[group[i]]]
        expected = sum(bought[group[i]] / others[group[i]] for i in comparable)
        row = got[c.campaign_id]
        assert tuple(row)[1:5] == (len(mine), len(mine & buys), len(comparable), len(buys.intersection(comparable)))
        assert row.expected_converted == pytest.approx(expected)
        assert row.lift == (pytest.approx(len(buys.intersection(comparable)) / expected) if expected else None)


def test_payment_schedule(spark, wh):
    segment = {c.customer_id: c.risk_segment for c in wh.stg_customers.collect()}
    month_after = lambda month, n: dt.date(month.year + (month.month - 1 + n) // 12, (month.month - 1 + n) % 12 + 1, 1)
    bought, due, number = defaultdict(Decimal), defaultdict(Decimal), Counter()
    for t in wh.transactions.collect():
        if t.is_valid_transaction and 2 <= (t.installments or 0) <= 60:
            key, month = segment.get(t.customer_id), t.transaction_day.replace(day=1)
            bought[month, key] += t.amount
            each = Decimal(int(t.amount * 100) // t.installments) / 100
            for n in range(1, t.installments + 1):
                due[month_after(month, n), key] += each if n < t.installments else t.amount - each * (n - 1)
                number[month_after(month, n), key] += 1
    rows = {(r.month, r.risk_segment): r for r in jobs.installment_payment_schedule(spark, wh).collect()}
    assert set(rows) == set(bought) | set(due)
    balance = defaultdict(Decimal)
    for key in sorted(rows, key=lambda k: (k[0], str(k[1]))):
        balance[key[1]] += bought[key] - due[key]
        assert tuple(rows[key])[2:] == (bought[key], number[key], due[key], balance[key[1]])
    assert not any(balance.values())
