"""Queries against brute-force DuckDB statements over the same tables, clean and odd."""

from __future__ import annotations

import pytest
from shopfunnel.operators import events as ev_ops
from shopfunnel.plans import events as ev


def test_label_stages(spark, sf001):
    from helpers import rows_of, sql_rows

    got = rows_of(ev.label_stages(spark, sf001).select("event_name", "stage_order", "events"))
    assert got == sql_rows(sf001, ev_ops.LABEL_STAGES_SQL)
