"""Decoding report rows pulled from a hosted analytics service.

Each raw row carries parallel arrays of dimension and metric names and their
values, all as text.  Decoding keeps each report's latest extraction run,
collapses exact repeats, and maps names to typed columns by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfunnel.schema import REPORT_NAMES, REPORT_TABLE_SCHEMAS

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

LINEAGE_COLUMNS = ("extraction_date", "date_range_start", "date_range_end")


def number_or_null(text: Column) -> Column:
    """The text as a double when it is a plain decimal number, else null (empty, '(not set)', 'NaN', '1,234')."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def integer_or_null(text: Column) -> Column:
    """The text as a bigint when it is a plain number with no fractional part, else null."""
    d = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,9)"))
    return F.when(d == F.floor(d), d.try_cast("long"))


def iso_date(text: Column | str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(text, "yyyy-MM-dd")


def cast_metrics(rows: DataFrame) -> DataFrame:
    """One row per report row and metric position with the raw text and its parsed value."""
    exploded = rows.select(
        "report_name",
        iso_date("extraction_date").alias("extraction_date"),
        "dimension_values",
        F.posexplode(F.arrays_zip(F.col("metric_headers").alias("h"), F.col("metric_values").alias("v"))).alias(
            "pos", "m"
        ),
    )
    value = number_or_null(F.col("m.v"))
    return exploded.select(
        "report_name",
        "extraction_date",
        "dimension_values",
        F.col("m.h").alias("metric"),
        F.col("m.v").alias("raw_value"),
        value.alias("value"),
        value.isNotNull().alias("parsed"),
    )


def metric_parse_failures(rows: DataFrame) -> DataFrame:
    """Per report: metric values that are present but not a plain number."""
    m = cast_metrics(rows)
    return m.groupBy("report_name").agg(
        F.count_if(F.col("raw_value").isNotNull() & ~F.col("parsed")).alias("unparsed_values"),
        F.count(F.lit(1)).alias("metric_values"),
    )


def latest_runs(rows: DataFrame) -> DataFrame:
    """Rows of each report's latest extraction date, exact repeats once."""
    latest = rows.groupBy("report_name").agg(F.max("extraction_date").alias("_latest"))
    return (
        rows.join(latest, (rows["report_name"] == latest["report_name"]) & (rows["extraction_date"] == latest["_latest"]), "left_semi")
        .distinct()
    )


def _lookup(headers: str, values: str, name: str) -> Column:
    pos = F.array_position(F.col(headers), F.lit(name))
    return F.when(pos > 0, F.element_at(F.col(values), pos.cast("int")))


def decode_report(rows: DataFrame, report_name: str) -> DataFrame:
    """Typed report table ``report_name`` from raw rows (already reduced to the wanted run).

    Column names are the service's header names; text dimensions are kept as
    they are, ``date`` is parsed from ``yyyyMMdd``, counts become bigint and
    rates and money double, junk becoming null.
    """
    schema = REPORT_TABLE_SCHEMAS[report_name]
    selected = rows.where(F.col("report_name") == report_name)
    cols = []
    for f in schema.fields:
        if f.name in LINEAGE_COLUMNS:
            continue
        dim = _lookup("dimension_headers", "dimension_values", f.name)
        met = _lookup("metric_headers", "metric_values", f.name)
        if f.name == "date":
            c = F.try_to_date(dim, "yyyyMMdd")
        elif isinstance(f.dataType, T.StringType):
            c = dim
        elif isinstance(f.dataType, T.LongType):
            c = integer_or_null(met)
        else:
            c = number_or_null(met)
        cols.append(c.cast(f.dataType).alias(f.name, metadata=f.metadata))
    lineage = [iso_date("extraction_date").alias("extraction_date", metadata=schema["extraction_date"].metadata)]
    if "date_range_start" in schema.fieldNames():
        lineage += [
            iso_date("date_range_start").alias("date_range_start", metadata=schema["date_range_start"].metadata),
            iso_date("date_range_end").alias("date_range_end", metadata=schema["date_range_end"].metadata),
        ]
    return selected.select(*cols, *lineage)


def decode_reports(rows: DataFrame) -> dict[str, DataFrame]:
    """The four typed report tables of the latest run of each report."""
    latest = latest_runs(rows)
    return {name: decode_report(latest, name) for name in REPORT_NAMES}
