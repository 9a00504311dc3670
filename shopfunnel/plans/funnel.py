"""Funnel and friction jobs over the event table and the loaded funnel report.

Each function takes a session and the folder holding the input tables and
returns the result frame; nothing is collected.  The per-session reach is one
two-level hash aggregation over the whole event table; everything after it
works on segments x stages rows.  Friction compares segments in several
branches, and Catalyst would push each branch's segment filter into its own
copy of the funnel (one scan per branch), so the funnel is written once to the
run folder and the friction steps read that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfunnel.operators import friction as fr
from shopfunnel.operators import funnel as fn
from shopfunnel.operators import products as pr
from shopfunnel.operators import session_steps as ss
from shopfunnel.operators.reports import default_period
from shopfunnel.sources.api_reports import decode_reports
from shopfunnel.sources.tables import materialize, read_events, read_table


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fn.funnel_metrics(read_events(spark, data_dir))


def _shared_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device funnel written once, for jobs that read it in several branches."""
    return materialize(_metrics(spark, data_dir), "funnel_metrics", small=True)


def _report_funnel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_reports(read_table(spark, data_dir, "api_report_rows"))["funnel_events"]


def funnel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, sessions at each stage with step and cumulative rates and drop-off."""
    return _metrics(spark, data_dir)


def funnel_stage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions reaching each stage per device, zeros included."""
    return fn.funnel_stage_sessions(read_events(spark, data_dir))


def funnel_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsegmented funnel of event counts with step and cumulative rates."""
    return fn.funnel_event_summary(read_events(spark, data_dir))


def overall_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase-stage cumulative rate per device and the desktop to mobile ratio."""
    return fn.overall_conversion(_metrics(spark, data_dir))


def user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device funnel counted in distinct users."""
    return fn.user_funnel(read_events(spark, data_dir))


def funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session funnel segmented by traffic channel."""
    return fn.funnel_by_channel(read_events(spark, data_dir))


def daily_funnel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session funnel per UTC day."""
    return fn.daily_funnel_trend(read_events(spark, data_dir))


def largest_drop_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, the stage that loses the most sessions."""
    return fn.largest_drop_off(_metrics(spark, data_dir))


def funnel_from_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device funnel from the latest funnel report, users summed over channels."""
    return fn.funnel_from_report(_report_funnel_events(spark, data_dir))


def funnel_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-built against report-built funnel per device and stage."""
    events = fn.funnel_stage_sessions(read_events(spark, data_dir))
    report = fn.funnel_from_report(_report_funnel_events(spark, data_dir))
    return fn.funnel_compare(events, report)


def friction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mobile against desktop step rates per transition, with ratio, gap and priority."""
    return fr.friction_gaps(_shared_metrics(spark, data_dir))


def friction_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recoverable mobile sessions and revenue per transition, ranked."""
    return fr.friction_revenue(_shared_metrics(spark, data_dir))


def friction_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked frictions with the playbook's hypothesis, actions and a dollar label."""
    return fr.friction_recommendations(_shared_metrics(spark, data_dir), read_table(spark, data_dir, "friction_playbook"))


def friction_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one insight record of the device funnel."""
    return fr.friction_insights(_shared_metrics(spark, data_dir), read_table(spark, data_dir, "friction_playbook"))


def segment_friction_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every channel's steps that trail Organic Search, ranked by recoverable revenue."""
    channels = materialize(fn.funnel_by_channel(read_events(spark, data_dir)), "funnel_by_channel", small=True)
    return fr.segment_friction_ranking(channels)


def item_view_to_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, sessions viewing it and sessions adding it to the cart."""
    return pr.item_view_to_cart(read_events(spark, data_dir))


def channel_daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and UTC date of a session's start, sessions and purchasing sessions."""
    return pr.channel_daily_conversion(read_events(spark, data_dir))


def funnel_step_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long sessions take from each stage to the next, by device."""
    return ss.funnel_step_times(read_events(spark, data_dir), *default_period())


def change_impact(spark: SparkSession, data_dir: str, changed_on: str = "2024-04-15") -> DataFrame:
    """Whether a change shipped on mobile on ``changed_on`` moved its funnel, with desktop as the control group."""
    return ss.change_impact(read_events(spark, data_dir), *default_period(), changed_on)
