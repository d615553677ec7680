"""Earlier states of the conversion mart against marts built from the rows that had arrived."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reachlens import jobs
from reachlens.plans.models import Warehouse
from reachlens.sources.raw import EVENT_FEEDS, raw_schema

AS_OF = "2026-07-01 00:00:00"
START = dt.datetime(2026, 5, 1)


@pytest.fixture(scope="module")
def sources(spark):
    """Made-up feeds in which half of all keys are sent again, with other values and late."""
    rng = random.Random(11)

    def arrival():
        return START + dt.timedelta(days=3 * rng.randint(0, 11))

    events = [(f"E{rng.randint(0, 35)}", rng.choice(["MAY", "JUN", "JUN", "BAD"]), f"C{rng.randint(0, 4)}",
               f"2026-05-{rng.randint(1, 28):02}", rng.choice(["sent", "sent", "opened"]), "sms", arrival())
              for _ in range(60)]
    buys = [(f"T{rng.randint(0, 90)}", f"C{rng.randint(0, 4)}", "K", "M", f"2026-05-{rng.randint(1, 28):02} 10:00:00",
             str(rng.randint(1, 99)), "CLP", rng.choice(["3", "3", "6"]), rng.choice(["approved", "reversed"]), "purchase",
             arrival()) for _ in range(160)]
    rows = {
        "raw_customers": [(f"C{i}", "2025-01-01 00:00:00", None, "F", "r", "c", "active", "low", "a") for i in range(4)],
        "raw_cards": [], "raw_accounts": [], "raw_merchants": [],
        "raw_campaigns": [("MAY", "m", "2026-05-02", "2026-05-20", "x", "y"), ("JUN", "j", "2026-05-08", "2026-05-26", "x", "y"),
                          ("BAD", "b", "2026-05-08", None, "x", "y"), ("NIL", "n", "2026-05-08", "2026-05-09", "x", "y")],
        "raw_campaign_events": events, "raw_transactions": buys,
    }
    return {feed: spark.createDataFrame(data, raw_schema(feed)).cache() for feed, data in rows.items()}


def mart_at(sources, known):
    """The mart built from the rows for which ``known`` holds."""
    arrived = {feed: rows.filter(known) if feed in EVENT_FEEDS else rows for feed, rows in sources.items()}
    return Warehouse(arrived, AS_OF).mart_campaign_conversion.collect()


def figures(mart, campaign_id):
    rows = [r for r in mart if r.campaign_id == campaign_id]
    return len(rows), sum(r.is_converted for r in rows), sum((r.amount_3cuota_clp for r in rows), Decimal(0))


def test_restated_figures_equal_separate_marts(spark, sources):
    got = jobs.restated_campaign_metrics(spark, Warehouse(sources, AS_OF), days_after=(0, 7, 7, 12)).collect()
    ends = {"MAY": dt.datetime(2026, 5, 20), "JUN": dt.datetime(2026, 5, 26), "NIL": dt.datetime(2026, 5, 9)}
    assert sorted((r.campaign_id, r.days_after) for r in got) == sorted((c, d) for c in ends for d in (0, 7, 12))
    final = mart_at(sources, F.lit(True))
    marts = {}
    for row in got:
        moment = ends[row.campaign_id] + dt.timedelta(days=1 + row.days_after)
        if moment not in marts:
            marts[moment] = mart_at(sources, F.col("ingested_at") < F.lit(str(moment)).cast("timestamp_ntz"))
        assert tuple(row)[2:5] == figures(marts[moment], row.campaign_id)
        assert tuple(row)[5:] == figures(final, row.campaign_id)
    assert len({tuple(r)[2:] for r in got}) > 4


@pytest.fixture(scope="module")
def expected_alerts(sources):
    """The first mart that has each pair converted, over all moments at which rows arrived."""
    alerts = {}
    for moment in sorted({r[0] for feed in EVENT_FEEDS for r in sources[feed].select("ingested_at").collect()}):
        for r in mart_at(sources, F.col("ingested_at") <= F.lit(str(moment)).cast("timestamp_ntz")):
            if r.is_converted:
                alerts.setdefault((r.campaign_id, r.customer_id), (moment, r.num_valid_3cuota_txn, r.amount_3cuota_clp))
    return alerts
