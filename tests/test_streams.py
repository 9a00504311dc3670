"""Streams run to the end of their input equal the batch rule over the same table."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from helpers import events, rows_of
from shopfunnel.operators.events import deduplicated_purchases
from shopfunnel.operators.quality import required_parameters
from shopfunnel.plans import streams as js
from shopfunnel.schema import EVENT_COLUMNS, STAGE_NAMES
from shopfunnel.sources.event_files import typed_events
from shopfunnel.sources.tables import read_events, read_table, shared_dir, stream_path
from shopfunnel.streaming import events as st


def _out(spark):
    return f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}"


def test_ingest_equals_batch_and_resumes(spark, odd):
    out = _out(spark)
    landed = js.ingest_stream(spark, stream_path(odd, "shop_events"), out)
    batch = typed_events(read_events(spark, odd).where(F.col("timestamp_ms").isNotNull()))
    cols = [*EVENT_COLUMNS, "event_ts", "utc_date"]
    assert rows_of(landed.select(*cols)) == rows_of(batch.select(*cols))
    again = js.ingest_stream(spark, stream_path(odd, "shop_events"), out)
    assert again.count() == landed.count()


def test_validation_equals_batch(spark, odd):
    plan = read_table(spark, odd, "tracking_plan")
    got = js.validate_stream(spark, stream_path(odd, "shop_events"), plan, _out(spark))
    want = st.validated_stream(read_events(spark, odd), required_parameters(plan))
    assert rows_of(got) == rows_of(want)


def test_dedup_equals_batch(spark, sf001):
    got = js.dedup_stream(spark, stream_path(sf001, "shop_events"), _out(spark))
    batch = deduplicated_purchases(read_events(spark, sf001))
    assert got.count() == batch.count()
    assert got.where("transaction_id is not null").groupBy("transaction_id").count().where("count > 1").count() == 0


def test_funnel_counts_equal_batch(spark, odd):
    got = js.stream_funnel_counts(spark, odd)
    ev = read_events(spark, odd).where(F.col("event_name").isin(list(STAGE_NAMES)))
    want = ev.groupBy("device_category", F.col("event_name").alias("stage")).count()
    assert rows_of(got.select("device_category", "stage", "events")) == rows_of(want)


def _purchase(tid, day, **more):
    received = dt.datetime(2024, 3, 1, 6) + dt.timedelta(days=day)
    return {"event_name": "purchase", "session_id": "s1", "transaction_id": tid, "timestamp_ms": 1_711_000_000_000, "received_at": received, "revenue": 10.0, **more}


def test_purchases_are_written_once_across_runs_and_late_ones_come_out(spark):
    root = _out(spark)

    def run(part, *rows, files=None):
        events(spark, list(rows)).repartition(2).write.parquet(f"{root}/source/part={part}")
        found = js.dedup_stream(spark, f"{root}/source", f"{root}/run", files)
        return sorted((r["transaction_id"] or "-", r["received_at"].day) for r in found.collect())

    first = run(1, _purchase("T1", 20), _purchase("T1", 19), _purchase(None, 20))
    assert first == [("-", 21), ("T1", 20)]
    # a copy of T1, and a new id received long before the newest purchase
    second = run(2, _purchase("T1", 21), _purchase("T2", 2), files=1)
    assert second == [*first, ("T2", 3)]
    assert run(3, _purchase("T1", 28), _purchase("", 28), _purchase("", 28), files=1) == sorted([*second, ("T1", 29), ("-", 29)])
    again = js.dedup_stream(spark, f"{root}/source", f"{root}/run")
    assert again.count() == 5


def test_a_batch_without_receipt_times_meets_all_written_ones(spark):
    written = events(spark, [_purchase("T1", 1)]).select(*st.PURCHASE_COLUMNS)
    batch = events(spark, [_purchase("T1", 0, received_at=None), _purchase("T3", 0, received_at=None), _purchase("T3", 4)]).select(*st.PURCHASE_COLUMNS)
    assert [(r.transaction_id, r.received_at.day) for r in st.unseen_purchases(batch, written).collect()] == [("T3", 5)]


def test_only_purchases_received_near_the_new_ones_are_read(spark):
    out = _out(spark)
    events(spark, [_purchase(f"T{d}", d) for d in range(0, 40, 2)] + [_purchase("T", 0, received_at=None)]).write.parquet(f"{out}/source")
    js.dedup_stream(spark, f"{out}/source", f"{out}/run")
    new = events(spark, [_purchase("T1", 20)]).select(*st.PURCHASE_COLUMNS)
    near = st.purchases_near(new, f"{out}/run/purchases", 1)
    dates = {f.split("received_date=")[1].split("/")[0] for f in near.inputFiles()}
    assert dates == {st.NO_DATE, *(f"2024-03-{d}" for d in range(15, 29, 2))}
    assert near.count() == 8 and st.purchases_near(new, f"{out}/none", 1) is None


def test_landing_returns_every_column(spark, odd):
    landed = js.stream_ingest_events(spark, odd)
    assert landed.columns == [*EVENT_COLUMNS, "event_ts", "utc_date"]
    assert rows_of(landed) == rows_of(typed_events(read_events(spark, odd).where("timestamp_ms IS NOT NULL")))


def test_landing_keeps_files_open_instead_of_sorting(spark, odd, monkeypatch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, during, run = spark.conf.get(setting), [], st.run_to_end
    monkeypatch.setattr(st, "run_to_end", lambda query: (during.append(int(spark.conf.get(setting))), run(query)))
    js.ingest_stream(spark, stream_path(odd, "shop_events"), _out(spark))
    assert during == [st.OPEN_FILES] * 2 and spark.conf.get(setting) == before
