"""Releases of published tables: complete ones replace each other, failed ones leave no trace."""

from __future__ import annotations

import os

import pytest

from reachlens import jobs
from reachlens.plans.models import Warehouse
from reachlens.sources.releases import new_release, publish_table, read_table, releases


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.001")


def test_readers_keep_the_last_complete_release(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    first = publish_table(spark.range(3), path)
    with pytest.raises(ZeroDivisionError):
        with new_release(spark, path) as folder:
            spark.range(9).write.parquet(folder)
            1 / 0

    def refuse(stored):
        assert stored.count() == 5
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        publish_table(spark.range(5), path, check=refuse)
    assert read_table(spark, path).count() == 3
    assert sorted(n.partition("-")[0] for n in os.listdir(path)) == ["log", "release"]
    publish_table(spark.range(7), path)
    assert read_table(spark, path).count() == 7 and first.count() == 3 and len(releases(spark, path)) == 2


def test_reports_from_stored_tables_equal_single_reports(spark, sample, tmp_path):
    found = jobs.published_campaign_reports(spark, sample, out_dir=str(tmp_path)).collect()
    stored = Warehouse.from_published(spark, str(tmp_path))
    campaigns = sorted({r.campaign_id for r in found})
    assert campaigns == sorted(r[0] for r in stored.mart_campaign_conversion.select("campaign_id").distinct().collect())
    items = {"report_conversion_by_segment": "risk_segment", "report_top_merchants": "merchant_id",
             "report_channel_funnel": "channel"}
    for campaign_id in ["CPG2605CUO3", campaigns[0], campaigns[-1]]:
        for report in ("report_conversion_summary", "report_converter_ticket", *items):
            expected = {}
            for row in getattr(jobs, report)(spark, stored, campaign_id).collect():
                values = row.asDict()
                item = values.pop(items[report]) if report in items else None
                expected |= {(item, m): None if v is None else float(v) for m, v in values.items()
                             if not isinstance(v, str) and m not in ("merchant_name", "merchant_category")}
            got = {(r.item, r.metric): r.value for r in found if (r.campaign_id, r.report) == (campaign_id, report)}
            assert got == expected
