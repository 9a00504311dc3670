"""Event dumps that are JSON arrays, sound and broken."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import math

import pytest
from helpers import events, rows_of

from shopfunnel.schema import EVENT_COLUMNS
from shopfunnel.sources.event_files import export_json, read_event_arrays, read_event_json

EVENT = {"event_name": "purchase", "session_id": "", "item_name": "  Café \u2028 ]},{ \"x\" ", "revenue": 2.5, "timestamp_ms": 5, "received_at": "2024-03-01T10:00:00.123456Z"}


def test_arrays_become_events(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps([EVENT, EVENT], indent=2))
    (tmp_path / "b.json").write_text(" [] \n")
    (tmp_path / "c.json").write_text('[{"event_name": "view_item", "price": NaN}, {"event_name": "view_item", "price": "NaN"},{}]')
    found = read_event_arrays(spark, str(tmp_path))
    assert found.columns == list(EVENT_COLUMNS)
    rows = found.collect()
    sales = [r for r in rows if r.event_name == "purchase"]
    assert len(sales) == 2 and len(rows) == 5 and sum(all(v is None for v in r) for r in rows) == 1
    assert (sales[0].session_id, sales[0].item_name, sales[0].revenue, sales[0].price) == ("", EVENT["item_name"], 2.5, None)
    assert rows_of(found.where("revenue > 0").select("received_at")) == [(dt.datetime(2024, 3, 1, 10, 0, 0, 123456),)] * 2
    assert [math.isnan(r.price) for r in rows if r.event_name == "view_item"] == [True, True]


@pytest.mark.parametrize("text", [
    "", "  ", "{}", "null", "[{}] x", "[{}] [{}]", "[{}][]", "[{},]", "[,{}]", "[{} {}]", "[{}", "[", "[1]", "[[]]", "[null]", '[{"a": 1]', "]", '[{"revenue": "much"}]', '{"event_name": "a"}\n{"event_name": "b"}',
])
def test_other_files_fail_the_job(spark, tmp_path, text):
    (tmp_path / "good.json").write_text("[{}]")
    (tmp_path / "other.json").write_text(text)
    with pytest.raises(Exception, match="not one JSON array|MALFORMED"):
        read_event_arrays(spark, str(tmp_path)).collect()


def test_missing_path_fails(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_event_arrays(spark, str(tmp_path / "none")).collect()


def test_gzipped_arrays_are_read(spark, tmp_path):
    packed = gzip.compress(json.dumps([EVENT, EVENT]).encode())
    (tmp_path / "a.json.gz").write_bytes(packed)
    assert read_event_arrays(spark, str(tmp_path)).where("revenue = 2.5").count() == 2
    (tmp_path / "b.json.gz").write_bytes(packed[:-12])
    with pytest.raises(Exception, match="not one JSON array"):
        read_event_arrays(spark, str(tmp_path)).collect()


def test_exported_lines_are_gzipped_and_come_back(spark, tmp_path):
    path = str(tmp_path / "out")
    export_json(events(spark, [{"event_name": "purchase", "item_name": "Café \u2028"}]), path)
    text = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "out").glob("part-*.json.gz"))
    assert json.loads(text) == {"event_name": "purchase", "item_name": "Café \u2028"}
    assert rows_of(read_event_json(spark, path).select("event_name", "price")) == [("purchase", None)]
