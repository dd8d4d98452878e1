"""Joins against small lookup tables such as the zone list.

A lookup is broadcast only after its row count has been checked against a
bound; beyond the bound the join is left to Spark (sort-merge or shuffled hash,
re-planned by adaptive execution).  Where a report only needs lookup attributes
of aggregated keys, the trips are aggregated first and the few aggregated rows
are joined, so the large side never waits on the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a lookup only up to this many rows.
MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``lookup`` holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap however large
    the table turns out to be.
    """
    return lookup.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, fits: bool | None = None) -> DataFrame:
    """``lookup`` marked for broadcast when it holds at most ``max_rows`` rows (or ``fits`` says so)."""
    if fits is None:
        fits = fits_broadcast(lookup, max_rows)
    return F.broadcast(lookup) if fits else lookup


def attach_zone_attributes(
    df: DataFrame,
    zones: DataFrame,
    zone_col: str,
    attributes: dict[str, str],
    zone_key: str = "zone_id",
    fits: bool | None = None,
) -> DataFrame:
    """Left-join zone attributes onto ``df`` by ``zone_col``; unmatched or NULL zones get NULLs.

    ``attributes`` maps a lookup column to its output name.  ``fits`` passes on
    an earlier ``fits_broadcast`` answer for the same lookup, saving its count.
    """
    side = zones.select(
        F.col(zone_key).alias("_zone_key"), *[F.col(src).alias(dst) for src, dst in attributes.items()]
    )
    side = bounded_broadcast(side, fits=fits)
    joined = df.join(side, F.col(zone_col) == F.col("_zone_key"), "left")
    return joined.drop("_zone_key")
