"""Joining rows with their key's totals when a few keys hold many of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot when it holds more than one in this many rows, so there are at most this many hot keys.
HOT_KEYS = 10_000
#: Rows up to which no key is hot.
FEW_ROWS = 100


def join_totals(rows: DataFrame, totals: DataFrame, key: str, n_rows: int) -> DataFrame:
    """``rows`` inner-joined with ``totals``, which holds one row a ``key`` and in ``n`` how many rows the key has.

    ``n_rows`` is the number of ``rows``.  The totals of hot keys, at most ``HOT_KEYS``
    whatever the size, go to every task; only the other keys' rows are moved to theirs.
    """
    hot = F.col("n") > max(FEW_ROWS, n_rows / HOT_KEYS)
    sent = F.broadcast(totals.where(hot))
    rest = rows.join(sent.select(key), key, "left_anti").join(totals.where(~hot), key)
    return rows.join(sent, key).unionByName(rest)
