"""Joins against registry snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Registries up to this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def lookup_join(
    facts: DataFrame, registry: DataFrame, on, how: str = "left", max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Join fact rows to a registry, broadcasting it only after checking its size.

    A registry over ``max_rows`` takes a shuffle join instead, where adaptive
    execution splits a skewed key (a node with a third of all rows) across tasks.
    """
    if registry.limit(max_rows + 1).count() <= max_rows:
        registry = F.broadcast(registry)
    return facts.join(registry, on, how)
