"""Tag-push flattening, item lines, quarantine and type checks on made-up pushes."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from shopfunnel.schema import TAG_PUSH_SCHEMA

T0 = dt.datetime(2024, 4, 1, 12, 0, 0)

# made-up payloads: numbers as text, junk, truncated bodies, a tag-manager push, a redelivery
PUSHES = [
    (1, '{"event":"begin_checkout","ecommerce":{"currency":"USD","value":59.97,"items":[{"item_id":"A","price":19.99,"quantity":2},{"item_id":"B","price":"19.99","quantity":1}]}}'),
    (1, '{"event":"begin_checkout","ecommerce":{"currency":"USD","value":59.97,"items":[]}}'),
    (2, '{"event":"purchase","ecommerce":{"transaction_id":"T1","value":"72.37","tax":5.4,"shipping":7,"items":[{"item_id":"A","price":"abc","quantity":2.5}]}}'),
    (3, '{"event":"gtm.dom"}'),
    (4, '{"event":"view_item","ecommerce":{"items":[{"item_id":"C","price":12'),
    (5, '[1, 2, 3]'),
    (6, '{"event": 7}'),
    (7, '{"event":"add_to_cart","ecommerce":{"items":[{"item_id":"D","price":5,"quantity":1.5}]}}'),
]


def _pushes(spark):
    rows = []
    for i, (pid, body) in enumerate(PUSHES):
        rows.append((pid, "s1", "u1", "mobile", "Direct", 1_711_972_800_000, T0 + dt.timedelta(seconds=i), body))
    return spark.createDataFrame(rows, TAG_PUSH_SCHEMA)


def _brute_revenue_breaks(folder: str) -> list[tuple]:
    """Revenue identity breaks computed row by row in Python from the raw pushes."""
    from decimal import ROUND_HALF_UP, Decimal

    import pyarrow.parquet as pq

    def parse(body):
        if body is None:
            return None
        try:
            doc, _ = json.JSONDecoder().raw_decode(body.lstrip())
        except ValueError:
            return None
        return doc if isinstance(doc, dict) and isinstance(doc.get("event"), str) else None

    def number(v, whole=False):
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return None
        if whole:
            return v if isinstance(v, int) else None
        return Decimal(repr(float(v))).quantize(Decimal("0.000001"), ROUND_HALF_UP)

    def cents(d):
        return d.quantize(Decimal("0.01"), ROUND_HALF_UP)

    table = pq.read_table(f"{folder}/tag_pushes.parquet").to_pylist()
    first = {}
    for r in table:
        doc = parse(r["payload"])
        if doc is None:
            continue
        key = (r["received_at"] is None, r["received_at"] or dt.datetime.min, r["payload"])
        if r["push_id"] not in first or key < first[r["push_id"]][0]:
            first[r["push_id"]] = (key, r, doc)
    out = []
    zero = Decimal(0)
    for _, r, doc in first.values():
        if doc["event"] != "purchase":
            continue
        e = doc.get("ecommerce") if isinstance(doc.get("ecommerce"), dict) else {}
        items = e.get("items") if isinstance(e.get("items"), list) else []
        lines = zero
        for i in items:
            i = i if isinstance(i, dict) else {}
            p, q = number(i.get("price")), number(i.get("quantity"), whole=True)
            if p is not None and q is not None:
                lines += p * q
        value, tax, ship = (number(e.get(k)) or zero for k in ("value", "tax", "shipping"))
        expected = cents(lines + tax + ship)
        if cents(value) != expected:
            out.append((r["push_id"], float(cents(value)), float(cents(lines)), float(expected)))
    return sorted(out)


def test_sample_funnel_starts_at_view(spark):
    from helpers import events, stage_rows
    from shopfunnel.operators.funnel import funnel_sample_compare

    collector = events(spark, stage_rows([10, 8, 4, 2, 1]))
    tagged = events(spark, stage_rows([0, 5, 1, 0, 0]) + stage_rows([0, 2, 0, 0, 0], device="tablet"))
    got = {(r["device_category"], r["stage_order"]): r for r in funnel_sample_compare(collector, tagged).collect()}
    assert len(got) == 8
    d = [got[("desktop", i)] for i in range(2, 6)]
    assert [(r["collector_sessions"], r["tag_sessions"]) for r in d] == [(8, 5), (4, 1), (2, 0), (1, 0)]
    assert [r["collector_of_view_pct"] for r in d] == [100.0, 50.0, 25.0, 12.5]
    assert [r["gap_pts"] for r in d] == [0.0, -30.0, -25.0, -12.5]
    t = got[("tablet", 3)]
    assert (t["collector_sessions"], t["tag_sessions"], t["collector_of_view_pct"], t["gap_pts"]) == (0, 0, None, None)
