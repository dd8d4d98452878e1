"""Grouped and global aggregates used by the reports.

All aggregates here are algebraic or mergeable sketches, so Spark runs them as a
partial aggregate in every map task followed by a final aggregate after the
shuffle.  A hot key (one zone holding a tenth or a third of all trips) therefore
sends at most one partial row per map task across the network: skew in the key
does not concentrate rows in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hackney.functions import trip_fields as TF

Keys = str | Sequence[str]


def _keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def mean_by(df: DataFrame, keys: Keys, value: str, alias: str) -> DataFrame:
    """Unrounded mean of ``value`` per key; NULL values are skipped."""
    return df.groupBy(*_keys(keys)).agg(F.avg(value).alias(alias))


def mean_ratio(num: str | Column, den: str | Column, scale: float = 1.0, digits: int | None = 2) -> Column:
    """Mean of per-row ratios ``num / den`` (not a ratio of sums), scaled and rounded."""
    m = F.avg(TF.ratio(num, den))
    if digits is None:
        return m * F.lit(scale) if scale != 1.0 else m
    return TF.scale_and_round(m, scale, digits)


def count_by(df: DataFrame, keys: Keys, alias: str = "trip_count") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(alias))


def with_share_of_total(counts: DataFrame, count_col: str = "trip_count", alias: str = "percent", digits: int = 2) -> DataFrame:
    """Add each row's percent of the column total, rounded half away from zero.

    Meant for an already aggregated table whose key domain is small and bounded
    (hours, party sizes, payment types): the total is a window over those few
    rows, so the raw data is scanned once and no scalar round-trips the driver.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(alias, TF.share_percent(F.col(count_col), total, digits))


def _varies(x: str) -> Column:
    """True when the group has two different values; merged variances of a constant are not exactly zero."""
    return F.min(x) < F.max(x)


def guarded_correlation(x: str, y: str) -> Column:
    """Pearson correlation; NULL when fewer than two rows or a column is constant.

    Spark's ``corr`` divides by zero for a constant column (an error under ANSI
    mode, NaN otherwise); this form returns NULL in those cases instead.
    """
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return F.when(_varies(x) & _varies(y) & ~F.isnan(r), r)


def least_squares(x: str, y: str) -> list[Column]:
    """Slope, intercept and r-squared of the least-squares line ``y = a + b x``; NULL when ``x`` is constant."""
    slope = F.try_divide(F.covar_samp(x, y), F.var_samp(x))
    slope_ok = F.when(_varies(x) & ~F.isnan(slope), slope)
    intercept = F.avg(y) - slope_ok * F.avg(x)
    r = guarded_correlation(x, y)
    return [slope_ok.alias("slope"), intercept.alias("intercept"), (r * r).alias("r_squared")]


def approx_quantile(value: str | Column, q: float, accuracy: int) -> Column:
    """An actual value whose rank is within ``n / accuracy`` of ``ceil(q * n)``.

    ``percentile_approx`` is a mergeable Greenwald-Khanna sketch, so it runs as a
    partial aggregate like the others; it never interpolates.
    """
    return F.percentile_approx(value, q, accuracy)


def sorted_small(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Sort a result whose size is bounded by a small key domain (hours, dates, zones, files).

    The finished rows are gathered into one partition and sorted there.  Unlike
    ``orderBy`` this needs no sampling job to pick range bounds, and unlike
    ``coalesce(1)`` it keeps the aggregate before it fully parallel: only the
    few result rows cross into the single partition.  Results whose size grows
    with the data (ids, lines) keep a distributed ``orderBy``.
    """
    return df.repartition(1).sortWithinPartitions(*cols)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in the given order; planned as a top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def trailing_day_totals(daily: DataFrame, date_col: str, count_col: str, days: int = 7, alias: str = "trips_7d") -> DataFrame:
    """Add, for each date, the sum of ``count_col`` over it and the ``days - 1`` days before.

    Each daily row is sent to the ``days`` dates whose window it falls in, the
    copies are summed per target date, and the sums are joined back to the dates
    that exist.  Everything stays partitioned by date: no window over the whole
    table, no single partition.
    """
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_lag"), date_col, count_col
    ).select(F.date_add(F.col(date_col), F.col("_lag")).alias(date_col), F.col(count_col).alias("_part"))
    sums = spread.groupBy(date_col).agg(F.sum("_part").alias(alias))
    return daily.join(sums, date_col, "left").select(*daily.columns, alias)
