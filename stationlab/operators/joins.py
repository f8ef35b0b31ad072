"""Join helpers that decide broadcasting from a measured size, not a guess."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension with at most this many rows is broadcast to every task. A station row is
# about a hundred bytes, so the bound keeps a broadcast in the tens of megabytes.
DEFAULT_BROADCAST_ROWS = 300_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows. Counting stops after
    ``max_rows + 1`` rows, so the check costs little even on a large table."""
    return df.limit(max_rows + 1).count() <= max_rows


def attach_dimension(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left join a fact table to a dimension keyed by ``key``.

    When the dimension is measured to fit, it is broadcast and the facts are never
    shuffled. Otherwise the join is left to the planner: a sort-merge join on the key,
    which AQE may still convert or split when a key is skewed.
    """
    if fits_broadcast(dim, max_rows):
        return facts.join(F.broadcast(dim), key, "left")
    return facts.join(dim, key, "left")


def filter_by_keys(
    facts: DataFrame,
    keys: DataFrame,
    key: str,
    how: str = "left_anti",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the facts whose key is in ``keys``.

    With the key list measured small it is broadcast, so the facts are filtered where
    they are read and a key holding a large share of the facts never lands in one task;
    otherwise a shuffled join, whose skewed partitions AQE splits.
    """
    ids = keys.select(key).distinct()
    if fits_broadcast(ids, max_rows):
        return facts.join(F.broadcast(ids), key, how)
    return facts.join(ids, key, how)
