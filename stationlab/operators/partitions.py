"""Dealing rows out to tasks by their number."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000
FEW_TASKS = 8


def dealt(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys``, about ``ROWS_PER_TASK`` of them to a task at most.

    Left alone, Spark merges partitions by their compressed size, which for readings says little
    of the memory that sorting or grouping them takes. ``table`` is counted in place of the rows
    made from it; for a stored table that reads no column. A few tasks' worth is left to Spark."""
    tasks = -(-table.count() // ROWS_PER_TASK)
    return rows.repartition(tasks, *keys) if tasks > FEW_TASKS else rows.repartition(*keys)
