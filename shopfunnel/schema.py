"""Declared schemas of the event, payload and report tables, and the funnel definition."""

from __future__ import annotations

from pyspark.sql import types as T

# Funnel stages in order: (ordinal, event name, readable label).
FUNNEL_STAGES: tuple[tuple[int, str, str], ...] = (
    (1, "session_start", "Session start"),
    (2, "view_item", "Product view"),
    (3, "add_to_cart", "Add to cart"),
    (4, "begin_checkout", "Checkout start"),
    (5, "purchase", "Purchase"),
)
STAGE_NAMES: tuple[str, ...] = tuple(name for _, name, _ in FUNNEL_STAGES)

KNOWN_DEVICES: tuple[str, ...] = ("desktop", "mobile", "tablet")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_name", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("device_category", T.StringType()),
        T.StructField("operating_system", T.StringType()),
        T.StructField("traffic_source", T.StringType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("landing_page", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("cart_value", T.DoubleType()),
        T.StructField("cart_items_count", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("tax", T.DoubleType()),
        T.StructField("shipping", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
EVENT_COLUMNS: tuple[str, ...] = tuple(f.name for f in EVENT_SCHEMA.fields)

TAG_PUSH_SCHEMA = T.StructType(
    [
        T.StructField("push_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("device_category", T.StringType()),
        T.StructField("traffic_source", T.StringType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

API_REPORT_ROW_SCHEMA = T.StructType(
    [
        T.StructField("report_name", T.StringType()),
        T.StructField("property_id", T.StringType()),
        T.StructField("extraction_date", T.StringType()),
        T.StructField("date_range_start", T.StringType()),
        T.StructField("date_range_end", T.StringType()),
        T.StructField("dimension_headers", T.ArrayType(T.StringType())),
        T.StructField("dimension_values", T.ArrayType(T.StringType())),
        T.StructField("metric_headers", T.ArrayType(T.StringType())),
        T.StructField("metric_values", T.ArrayType(T.StringType())),
    ]
)

TRACKING_PLAN_SCHEMA = T.StructType(
    [
        T.StructField("event_name", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("value_type", T.StringType()),
        T.StructField("required", T.BooleanType()),
        T.StructField("position", T.LongType()),
        T.StructField("plan_version", T.StringType()),
    ]
)

FRICTION_PLAYBOOK_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("hypothesis", T.StringType()),
        T.StructField("actions", T.ArrayType(T.StringType())),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "shop_events": EVENT_SCHEMA,
    "tag_pushes": TAG_PUSH_SCHEMA,
    "api_report_rows": API_REPORT_ROW_SCHEMA,
    "tracking_plan": TRACKING_PLAN_SCHEMA,
    "friction_playbook": FRICTION_PLAYBOOK_SCHEMA,
}


def _field(name: str, dtype: T.DataType, comment: str) -> T.StructField:
    return T.StructField(name, dtype, True, {"comment": comment})


# Report tables as the hosted analytics service names their fields; every
# table also carries extraction_date.  Column comments go into the catalog.
REPORT_TABLE_SCHEMAS: dict[str, T.StructType] = {
    "funnel_events": T.StructType(
        [
            _field("eventName", T.StringType(), "Event name"),
            _field("sessionDefaultChannelGroup", T.StringType(), "Traffic channel of the session"),
            _field("deviceCategory", T.StringType(), "Device category"),
            _field("eventCount", T.LongType(), "Number of events"),
            _field("totalUsers", T.LongType(), "Distinct users"),
            _field("extraction_date", T.DateType(), "Run date of the extraction"),
            _field("date_range_start", T.DateType(), "First date of the reported period"),
            _field("date_range_end", T.DateType(), "Last date of the reported period"),
        ]
    ),
    "session_overview": T.StructType(
        [
            _field("sessionDefaultChannelGroup", T.StringType(), "Traffic channel of the session"),
            _field("deviceCategory", T.StringType(), "Device category"),
            _field("sessions", T.LongType(), "Number of sessions"),
            _field("totalUsers", T.LongType(), "Distinct users"),
            _field("bounceRate", T.DoubleType(), "Share of sessions not engaged, 0-1"),
            _field("averageSessionDuration", T.DoubleType(), "Mean session duration in seconds"),
            _field("conversions", T.LongType(), "Conversion events"),
            _field("totalRevenue", T.DoubleType(), "Purchase revenue in USD"),
            _field("extraction_date", T.DateType(), "Run date of the extraction"),
        ]
    ),
    "daily_revenue": T.StructType(
        [
            _field("date", T.DateType(), "Day of the purchases"),
            _field("totalRevenue", T.DoubleType(), "Purchase revenue in USD"),
            _field("transactions", T.LongType(), "Number of purchases"),
            _field("averagePurchaseRevenue", T.DoubleType(), "Revenue per purchase in USD"),
            _field("extraction_date", T.DateType(), "Run date of the extraction"),
        ]
    ),
    "device_breakdown": T.StructType(
        [
            _field("deviceCategory", T.StringType(), "Device category"),
            _field("operatingSystem", T.StringType(), "Operating system"),
            _field("sessions", T.LongType(), "Number of sessions"),
            _field("engagedSessions", T.LongType(), "Sessions longer than 10 s or converting"),
            _field("conversions", T.LongType(), "Conversion events"),
            _field("totalRevenue", T.DoubleType(), "Purchase revenue in USD"),
            _field("bounceRate", T.DoubleType(), "Share of sessions not engaged, 0-1"),
            _field("conversion_rate", T.DoubleType(), "Conversions per 100 sessions"),
            _field("extraction_date", T.DateType(), "Run date of the extraction"),
        ]
    ),
}
REPORT_NAMES: tuple[str, ...] = tuple(REPORT_TABLE_SCHEMAS)
