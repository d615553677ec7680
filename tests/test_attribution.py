"""Other readings of a conversion on the hand-worked feeds, and landing of CSV files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from reachlens.plans import analytics
from reachlens.sources.raw import read_raw
from test_golden import wh


def _by_pair(df, *columns):
    return {(r[0], r[1]): tuple(r[c] for c in columns) for r in df.collect()}


def test_refunds_of_known_merchants(wh):
    got = analytics.refund_rate_by_merchant(wh.transactions, wh.dim_merchant)
    assert {r.merchant_id for r in got.collect()} == {"M1", "M2"}


def test_csv_landing_keeps_line_breaks_and_compares_headers(spark, tmp_path):
    header = "merchant_id,merchant_name,merchant_category,region,city\n"
    (tmp_path / "a.csv").write_text(header + 'M1,"Two\nlines ""x""",food,RM,Maipu\n')
    rows = read_raw(spark, str(tmp_path), "raw_merchants", "csv").collect()
    assert [tuple(r) for r in rows] == [("M1", 'Two\nlines "x"', "food", "RM", "Maipu")]
    # made up: a second file that lost a column
    (tmp_path / "b.csv").write_text("merchant_id,merchant_name,region,city\nM2,Beta,RM,Maipu\n")
    with pytest.raises(Exception, match="header|lacks declared"):
        read_raw(spark, str(tmp_path), "raw_merchants", "csv").collect()
