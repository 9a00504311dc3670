"""Plan shape: no Python in batch queries, filters reach the scan, one scan for the suite."""

from __future__ import annotations

import threading

from shopfunnel.operators import quality as qa
from shopfunnel.plans import events as ev
from shopfunnel.plans import funnel as fn
from shopfunnel.plans import reports as rp
from shopfunnel.sources.tables import read_events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_batch_queries(spark, sf0001):
    for job in (fn.funnel_metrics, fn.friction_insights, rp.report_session_overview, rp.mart_executive_summary):
        plan = _plan(job(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_period_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(ev.filter_period(spark, sf0001))
    assert "PushedFilters: [IsNotNull(timestamp_ms), GreaterThanOrEqual(timestamp_ms," in plan


def test_funnel_reads_only_needed_columns(spark, sf0001):
    plan = _plan(fn.funnel_metrics(spark, sf0001))
    assert "ReadSchema: struct<event_name:string,session_id:string,device_category:string>" in plan


def test_quality_suite_scans_events_twice_at_most(spark, sf0001):
    plan = _plan(qa.quality_report(read_events(spark, sf0001)))
    # one scan feeds the session aggregate, one the transaction-id aggregate
    assert plan.count("FileScan parquet") <= 2
