"""Merging the landed table's small files keeps every row readable exactly once, at any moment."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from helpers import events, rows_of
from pyspark.sql import functions as F

from shopfunnel.plans.streams import ingest_stream
from shopfunnel.sources import compaction
from shopfunnel.sources.tables import path_exists, shared_dir
from shopfunnel.streaming.events import OPEN_FILES

DAY = 86_400_000
START = 1_709_251_200_000  # 2024-03-01 UTC


@pytest.fixture
def table(spark):
    """Folders of a new table, and a function that lands the next arrival in it."""
    out = f"{shared_dir(spark)}/tests/it's {uuid.uuid4().hex}"
    arrivals = iter(range(100))

    def land(*days, copies=1):
        rows = [{"event_name": "view_item", "session_id": f"s{d}", "timestamp_ms": START + d * DAY, "price": 1.5} for d in days] * copies
        events(spark, rows).coalesce(1).write.parquet(f"{out}/source/part={next(arrivals)}")
        ingest_stream(spark, f"{out}/source", out)

    return f"{out}/events", f"{out}/merged", land


def _counts(df):
    return [((r.utc_date - dt.date(2024, 3, 1)).days, r.row_count, r.files_before, r.files_after) for r in df.orderBy("utc_date").collect()]


def test_rows_stay_through_merging_and_further_landing(spark, table):
    events_dir, merged_dir, land = table
    land(0, 1, copies=3)
    land(0, 1, 2)
    land(0, 400)
    early = compaction.read_event_table(spark, events_dir, merged_dir)
    rows = rows_of(early)
    assert len(rows) == 11
    assert _counts(compaction.compact_event_table(spark, events_dir, merged_dir)) == [(0, 5, 3, 1), (1, 4, 2, 1), (2, 1, 1, 1), (400, 1, 1, 1)]
    assert rows_of(early) == rows == rows_of(compaction.read_event_table(spark, events_dir, merged_dir))

    land(0, 2)
    assert compaction.read_event_table(spark, events_dir, merged_dir).count() == 13
    assert _counts(compaction.compact_event_table(spark, events_dir, merged_dir)) == [(0, 6, 2, 1), (1, 4, 1, 1), (2, 2, 2, 1), (400, 1, 1, 1)]
    assert compaction.read_event_table(spark, events_dir, merged_dir).count() == 13

    runs = spark.read.parquet(f"{merged_dir}/replaced").select("run").distinct().count()
    assert _counts(compaction.compact_event_table(spark, events_dir, merged_dir)) == [(0, 6, 1, 1), (1, 4, 1, 1), (2, 2, 1, 1), (400, 1, 1, 1)]
    assert spark.read.parquet(f"{merged_dir}/replaced").select("run").distinct().count() == runs == 2


def test_a_stopped_run_has_no_effect(spark, table, monkeypatch):
    events_dir, merged_dir, land = table
    land(0)
    land(0)
    table = compaction.read_event_table(spark, events_dir, merged_dir)
    before = rows_of(table)
    with monkeypatch.context() as stopped:
        # the merged files are written and found wanting, so they are never listed
        stopped.setattr(type(table), "exceptAll", lambda self, other: self)
        with pytest.raises(RuntimeError, match="other rows"):
            compaction.compact_event_table(spark, events_dir, merged_dir)
    assert path_exists(spark, f"{merged_dir}/data") and not path_exists(spark, f"{merged_dir}/replaced")
    assert rows_of(compaction.read_event_table(spark, events_dir, merged_dir)) == before
    assert _counts(compaction.compact_event_table(spark, events_dir, merged_dir)) == [(0, 2, 2, 1)]
    assert rows_of(compaction.read_event_table(spark, events_dir, merged_dir)) == before


def test_large_files_stay_and_merged_ones_are_bounded(spark):
    sizes = [300, 90, 90, 90, 90, 90, 20]
    files = spark.createDataFrame([(dt.date(2024, 3, 1), f"f{i}", b, 1) for i, b in enumerate(sizes)] + [(dt.date(2024, 3, 2), "g", 5, 1)], "utc_date date, file string, bytes long, row_count long")
    found = {r.file: r.part for r in compaction._small_files(files, 100).collect()}
    assert found == {"f1": 0, "f2": 0, "f3": 0, "f4": 1, "f5": 1, "f6": 1}


def test_replaced_files_are_not_read(spark, table):
    events_dir, merged_dir, land = table
    for _ in range(3):
        land(0)
    compaction.compact_event_table(spark, events_dir, merged_dir)
    found = compaction.read_event_table(spark, events_dir, merged_dir)
    plan = found._jdf.queryExecution().executedPlan()
    assert found.count() == 3
    leaves = plan.collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    assert [s.selectedPartitions().totalNumberOfFiles() for s in scans] == [0, 1]


def test_each_merged_file_has_a_task_of_its_own(spark, table, monkeypatch):
    events_dir, merged_dir, land = table
    for _ in range(2):
        land(*range(12))
    tasks = []
    frame = type(spark.range(0))
    dealt = frame.repartitionById

    def watched(self, *how):
        out = dealt(self, *how)
        tasks.extend(rows_of(out.select("utc_date", F.spark_partition_id()).distinct()))
        return out

    monkeypatch.setattr(frame, "repartitionById", watched)
    compaction.compact_event_table(spark, events_dir, merged_dir)
    assert len(tasks) == 12 == len({task for _, task in tasks})


def test_merged_files_are_written_without_sorting_their_rows(spark, table, monkeypatch):
    events_dir, merged_dir, land = table
    for _ in range(2):
        land(0, 1)
    setting, during = "spark.sql.maxConcurrentOutputFileWriters", []
    before, writer = spark.conf.get(setting), type(spark.range(0).write)
    write = writer.parquet

    def watched(self, path, *how, **more):
        if path.startswith(f"{merged_dir}/data/"):
            during.append(int(spark.conf.get(setting)))
        return write(self, path, *how, **more)

    monkeypatch.setattr(writer, "parquet", watched)
    assert _counts(compaction.compact_event_table(spark, events_dir, merged_dir)) == [(0, 2, 2, 1), (1, 2, 2, 1)]
    assert during == [OPEN_FILES] and spark.conf.get(setting) == before
