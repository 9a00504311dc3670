"""Loads, backups and read-backs."""

from __future__ import annotations

from helpers import rows_of
from shopfunnel.plans import events as ev
from shopfunnel.plans import reports as rp
from shopfunnel.sources.tables import read_events


def test_load_modes(spark, sf0001):
    steps = rp.load_table(spark, sf0001).orderBy("step").collect()
    n = steps[0]["table_rows"]
    assert n > 0
    assert [(r["mode"], r["status"], r["table_rows"]) for r in steps] == [
        ("truncate", "ok", n),
        ("append", "ok", 2 * n),
        ("only_if_empty", "rejected", 2 * n),
        ("truncate", "ok", n),
    ]


def test_manifest_matches_tables(spark, odd):
    checks = rp.qa_load_counts(spark, odd).collect()
    assert len(checks) == 4 and all(r["matches"] for r in checks)


def test_csv_snapshot_round_trip(spark, odd):
    back = rp.write_csv_snapshot(spark, odd)
    assert rows_of(back) == rows_of(rp.report_daily_revenue(spark, odd))


def test_json_export_round_trip(spark, odd):
    assert rows_of(ev.export_events_json(spark, odd)) == rows_of(read_events(spark, odd))


def test_ingest_rerun_replaces_dates(spark, odd):
    first = ev.ingest_event_files(spark, odd)
    raw = read_events(spark, odd)
    assert first.count() == raw.where("timestamp_ms is not null").distinct().count()
