"""Step times, the effect of a change and silent tags on small frames with known answers."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from helpers import events, rows_of

from shopfunnel.operators import session_steps, silences
from shopfunnel.schema import STAGE_NAMES

PERIOD = ("2024-03-01", "2024-05-30")
DAY = 86_400_000
MARCH = 1_709_251_200_000


def visit(session: str, device: str | None, *times: int | None, start: int = MARCH) -> list[dict]:
    """A session's events, one per stage, ``times`` milliseconds after ``start``; None skips the stage."""
    return [
        {"event_name": name, "session_id": session, "device_category": device, "timestamp_ms": start + ms}
        for name, ms in zip(STAGE_NAMES, times) if ms is not None
    ]


def test_step_times_by_rank(spark):
    waits = [0, 1000, 70_000, 200_000, 200_001, 65_536, 65_535, 900_000, 5_000_000, 9_000_000]
    rows = [e for i, ms in enumerate(waits) for e in visit(f"m{i}", "mobile", 0, ms)]
    rows += visit("back", "mobile", 500, 400) + visit("odd", None, 0, None, 7) + visit("", "tablet", None, 0, 3)
    got = {r[:2]: r[2:] for r in rows_of(session_steps.funnel_step_times(events(spark, rows + rows), *PERIOD))}
    assert len(got) == 12
    assert got.pop(("mobile", "view_item")) == (10, 1, 70.0, 5000.0)
    assert got.pop(("tablet", "add_to_cart")) == (1, 0, 0.003, 0.003)
    assert set(got.values()) == {(0, 0, None, None)}
    assert session_steps.funnel_step_times(events(spark, []), *PERIOD).count() == 0


def test_change_is_judged_against_the_control_group(spark):
    rows, after = [], MARCH + 20 * DAY
    for device, start, viewing in (("mobile", MARCH, 10), ("mobile", after, 80), ("desktop", MARCH, 50), ("desktop", after, 60)):
        for i in range(100):
            rows += visit(f"{device}{start}{i}", device, 0, 5 if i < viewing else None, start=start)
    found = {r.destination_stage: r for r in session_steps.change_impact(events(spark, rows), *PERIOD, "2024-03-21").collect()}
    view = found["view_item"]
    margin = 196 * math.sqrt((0.09 + 0.16 + 0.25 + 0.24) / 100)
    assert list(view)[1:5] == pytest.approx([10, 80, 50, 60])
    assert (view.effect_pp, view.low_pp, view.high_pp) == pytest.approx((60, 60 - margin, 60 + margin)) and view.significant
    assert list(found["purchase"])[1:] == [None] * 8
    assert found["overall"].effect_pp == 0 and found["overall"].significant is False
    assert session_steps.change_impact(events(spark, []), *PERIOD, "2024-03-21").count() == 5


def test_silence_with_the_most_sessions(spark):
    def at(seconds: float, name: str, session: str | None, device: str = "mobile") -> dict:
        return {"event_name": name, "session_id": session, "device_category": device, "timestamp_ms": MARCH + int(seconds * 1000)}

    rows = [
        at(10, "purchase", "a"), at(500, "purchase", "b"), at(900, "purchase", "c"),
        at(5, "scroll", "x"), at(10, "scroll", "y"), at(20, "scroll", "x"), at(300, "scroll", "y"), at(301, "scroll", "y"), at(302, "scroll", None),
        at(600, "scroll", "x"), at(700, "scroll", "z"), at(950, "scroll", "z", "tablet"), at(960, "scroll", "z", "Mobile"),
    ]
    got = {r[:2]: r[2:] for r in rows_of(silences.silent_tags(events(spark, rows + rows), *PERIOD))}
    first, last = (dt.datetime(2024, 3, 1) + dt.timedelta(seconds=s) for s in (10, 500))
    assert len(got) == 15
    assert got["purchase", "mobile"] == (3, first, last, 2)  # a later silence has two sessions as well
    assert got["view_item", "mobile"] == (0, None, None, 6)
    assert got["purchase", "tablet"] == (0, None, None, 1)
    assert got["purchase", "desktop"] == (0, None, None, 0)


def test_silences_are_searched_by_more_tasks_over_more_rows(spark, monkeypatch):
    rows = [e for i in range(8) for e in visit(f"s{i}", "mobile", 0, 20_000, 70_000, start=MARCH + i * 90_000)]
    frame = events(spark, rows)
    want = rows_of(silences.silent_tags(frame, *PERIOD))
    monkeypatch.setattr(silences, "ROWS_A_TASK", 1)
    found = silences.silent_tags(frame, *PERIOD)
    assert "Repartition" in (plan := found._jdf.queryExecution().logical().toString()) and f"], {len(rows)}" in plan
    assert rows_of(found) == want


def test_silences_are_the_same_in_shorter_spans(spark, monkeypatch):
    # sessions that return after minutes and days, one row without a session, and rows that come twice
    rows = [e for i in range(12) for e in visit(f"s{i % 5}", "mobile", 0, 20_000, 50_000 if i % 4 else None, start=MARCH + i * 45_000 + i % 3 * DAY)]
    rows += visit(None, "mobile", None, 5_000, start=MARCH + DAY) + visit("s1", "mobile", None, 30_000) + rows[:4]
    frame = events(spark, rows)
    want = rows_of(silences.silent_tags(frame, *PERIOD))
    found = {r[:2]: r[5] for r in want}
    assert (found["purchase", "mobile"], found["purchase", "desktop"]) == (5, 0)
    for length in (1_000, 60_000, DAY):
        monkeypatch.setattr(silences, "_span_ms", lambda *_, length=length: length)
        assert rows_of(silences.silent_tags(frame, *PERIOD)) == want


def shuffled_rows(plan) -> int:
    """Rows that the exchanges of a plan that has run wrote, each exchange counted once."""
    name, inner = plan.getClass().getSimpleName(), []
    if name == "AdaptiveSparkPlanExec":
        inner = [plan.executedPlan()]
    elif name.endswith("QueryStageExec"):
        inner = [plan.plan()]
    elif not name.startswith("Reused"):
        inner = [plan.children().apply(i) for i in range(plan.children().size())]
    own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "ShuffleExchangeExec" else 0
    return own + sum(map(shuffled_rows, inner))


def test_sessions_are_counted_before_rows_are_shuffled(spark):
    rows = [e for i in range(500) for e in visit(f"s{i}", "mobile", 0, 20_000, 40_000, 95_000, start=MARCH + i * 30_000)]
    found = silences.silent_tags(events(spark, rows), *PERIOD)
    assert len(found.collect()) == 15
    assert len(rows) <= shuffled_rows(found._jdf.queryExecution().executedPlan()) < 3 * len(rows)
