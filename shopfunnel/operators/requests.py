"""Report requests in the hosted analytics service's own names, answered from events.

Requests on whole sessions share one table of session facts; those split by event or date are
aggregated from events.  Answers have one row per report row and metric, so reports of any shape
fit one table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfunnel.functions.numeric import MONEY, int_ratio, money, round_dec
from shopfunnel.operators import reports as rp
from shopfunnel.schema import STAGE_NAMES
from shopfunnel.sources.tables import materialize

#: The service's dimension names, each with its answer column and the column it is found in.
DIMENSIONS = {
    "date": ("event_date", "utc_date"),
    "eventName": ("event_name", "event_name"),
    "sessionDefaultChannelGroup": ("traffic_source", "traffic_source"),
    "deviceCategory": ("device_category", "device_category"),
    "operatingSystem": ("operating_system", "operating_system"),
}
SESSION_METRICS = {name: metric for name, (_, metric) in rp.SESSION_METRICS.items()} | {
    "eventCount": lambda: F.sum("events"),
    "transactions": lambda: F.sum("conversions"),
    "averagePurchaseRevenue": lambda: round_dec(F.try_divide(F.sum(money("revenue")).cast(MONEY), F.sum("conversions").cast("decimal(20,0)")), 2),
    "conversion_rate": lambda: int_ratio(F.sum("conversions"), F.count("*"), 2),
}


@dataclass(frozen=True)
class ReportRequest:
    """A report's name, its dimensions and metrics in the service's names, and the events it is confined to (none: all)."""

    name: str
    dimensions: tuple[str, ...]
    metrics: tuple[str, ...]
    events: tuple[str, ...] = ()


SHOP_REQUESTS = (
    ReportRequest("funnel_events", ("eventName", "sessionDefaultChannelGroup", "deviceCategory"), ("eventCount", "totalUsers"), STAGE_NAMES),
    ReportRequest(
        "session_overview",
        ("sessionDefaultChannelGroup", "deviceCategory"),
        ("sessions", "totalUsers", "bounceRate", "averageSessionDuration", "conversions", "totalRevenue"),
    ),
    ReportRequest("daily_revenue", ("date",), ("totalRevenue", "transactions", "averagePurchaseRevenue")),
    ReportRequest(
        "device_breakdown",
        ("deviceCategory", "operatingSystem"),
        ("sessions", "engagedSessions", "conversions", "totalRevenue", "bounceRate", "conversion_rate"),
    ),
    ReportRequest(
        "device_totals",
        ("deviceCategory",),
        (
            "eventCount", "totalUsers", "sessions", "engagedSessions", "bounceRate", "averageSessionDuration",
            "conversions", "totalRevenue", "transactions", "averagePurchaseRevenue",
        ),
    ),
)


def _of_sessions(request: ReportRequest) -> bool:
    return not request.events and not {"date", "eventName"} & set(request.dimensions)


def check_request(request: ReportRequest) -> None:
    """Raise ``ValueError`` for names that are unknown or cannot go together."""
    unknown = [n for n in request.dimensions if n not in DIMENSIONS] + [n for n in request.metrics if n not in SESSION_METRICS]
    if unknown:
        raise ValueError(f"{request.name}: unknown names {unknown}")
    by_event = {*rp.EVENT_METRICS, *rp.PURCHASE_METRICS} - ({"sessions"} if "eventName" in request.dimensions else set())
    whole = [n for n in request.metrics if n not in by_event]
    if whole and not _of_sessions(request):
        raise ValueError(f"{request.name}: {whole} describe whole sessions, which dates and events split")


def _answer(request: ReportRequest, events: DataFrame, facts: DataFrame | None, start, end) -> DataFrame:
    found = [DIMENSIONS[d][1] for d in request.dimensions]
    if facts is not None:
        report = facts.groupBy(*found).agg(*[SESSION_METRICS[m]().alias(m) for m in request.metrics])
    else:
        confined = F.col("event_name").isin(*request.events) if request.events else None
        report = rp.run_report(events, found, request.metrics, start, end, confined).toDF(*found, *request.metrics)
    given = {DIMENSIONS[d][0]: F.col(DIMENSIONS[d][1]) for d in request.dimensions}
    dimensions = [given.get(c, F.lit(None)).cast("date" if c == "event_date" else "string").alias(c) for c, _ in DIMENSIONS.values()]
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in request.metrics])
    return report.select(F.lit(request.name).alias("report_name"), *dimensions, F.inline(metrics))


def answer_requests(events: DataFrame, requests: Sequence[ReportRequest], start, end) -> DataFrame:
    """Answers to all ``requests`` over a period: report name, dimensions (null where not asked for), metric and value.

    Every request is checked before any is answered.
    """
    for request in requests:
        check_request(request)
    facts = materialize(rp.session_facts(events, start, end), "requested_sessions") if any(map(_of_sessions, requests)) else None
    answers = [_answer(r, events, facts if _of_sessions(r) else None, start, end) for r in requests]
    out = answers[0]
    for answer in answers[1:]:
        out = out.unionByName(answer)
    return out
