"""The core models stay on the JVM and never fall back to nested loops."""

from __future__ import annotations

import os

import pytest

from reachlens import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", ["stg_transactions", "fact_transaction", "fact_campaign_event",
                                  "mart_campaign_conversion", "report_top_merchants",
                                  "report_channel_funnel", "campaign_period_activity",
                                  "campaign_reach_overlap", "organic_conversion_baseline",
                                  "data_quality_profile", "dedup_displaced_rows"])
def test_plan_has_no_python_or_nested_loops(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(op in plan for op in FORBIDDEN), plan


def test_report_scans_only_what_it_needs(spark, data_root):
    df = jobs.report_conversion_summary(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "raw_merchants" not in plan and "raw_accounts" not in plan
    assert "ingested_at" not in plan
