"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT = 2
PARTS = 4


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training: every fourth one by the CRC-32 of its id's text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % PARTS == HELD_OUT, F.lit(False))


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    rows: int,
    longest: int,
    columns: tuple[str, ...] = ("text",),
) -> pd.DataFrame:
    """At most ``rows`` training documents with their 0/1 label, chosen by a hash of the id.

    Held-out documents, labels other than 0 and 1 and texts of over ``longest``
    characters are left out, so the driver holds ``rows * longest`` characters at
    most.  Repeated ids count once per row.
    """
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
        .orderBy(*order)
        .limit(rows)
    )
    texts = documents.select("doc_id", *columns).where(F.coalesce(F.length("text"), F.lit(0)) <= longest)
    return texts.join(F.broadcast(chosen), "doc_id").orderBy(*order, "text").limit(rows).toPandas()
