"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfunnel.sources.tables import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie a node's larger (or smaller) neighbours to the least node in its neighbourhood."""
    around = _both_ways(edges) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = around.join(least, "a")
    if larger:
        moved = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``(node, component)`` for every node of links ``(a, b)``; a component is named by its least node.

    Each round writes its links to the shared folder, so a lost executor costs one
    round at most.  Nodes with very many links are pre-aggregated, and adaptive execution
    splits their part of the join, so they are never gathered in one task.
    Links with a null end and links of a node to itself are ignored.
    """
    current = materialize(edges.select("a", "b").where("a <> b").distinct(), name)
    before = None
    while True:
        current = materialize(_star(_star(current, larger=True), larger=False), name)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row that it reaches by links, itself included."""
    linked = linked | np.eye(len(linked), dtype=bool)
    first = np.arange(len(linked))
    while True:
        nearer = np.where(linked, first, len(first)).min(1, initial=len(first))
        nearer = nearer[nearer]
        if (nearer == first).all():
            return first
        first = nearer
