"""The tracking plan's audit against its single checks, and events that are not planned."""

from __future__ import annotations

from helpers import events, rows_of

from shopfunnel.plans import quality
from shopfunnel.schema import TAG_PUSH_SCHEMA, TRACKING_PLAN_SCHEMA


def test_names_are_planned_exactly(spark):
    plan = spark.createDataFrame([("view_item", "item_id", "string", True, 1, "1")], TRACKING_PLAN_SCHEMA)
    shop = events(spark, [{"event_name": n} for n in ("view_item", "View_item", "view_item ", "view_item ", "scroll")])
    audit = quality.audit_tracking_plan(shop, spark.createDataFrame([], TAG_PUSH_SCHEMA), plan)
    assert rows_of(audit.where("check = 'unplanned_events'").drop("check")) == [
        ("View_item", "all", 1, "FAIL"), ("scroll", "all", 1, "FAIL"), ("view_item ", "all", 2, "FAIL"),
    ]
    assert audit.where("check = 'qa_required_params'").first().violations == 1
