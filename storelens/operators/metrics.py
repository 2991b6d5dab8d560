"""Grouped metrics: sales figures, distinct counts, date extents, flag rates, growth, shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.functions import numeric as N


def _cols(by) -> list:
    if by is None:
        return []
    if isinstance(by, (str, Column)):
        return [by]
    return list(by)


def sales_metrics(df: DataFrame, by=None, amount: str = "usd_price", key: str = "id", places: int = 2, exact: bool = False) -> DataFrame:
    """Orders, revenue and average order value per group.

    ``order_count`` counts distinct non-null ``key``; ``total_sales`` is the exact sum of
    ``amount`` over all rows (repeats included); ``aov`` is the mean of non-null amounts,
    rounded half away from zero to ``places``.  With ``exact=True`` the money columns stay
    DECIMAL (for further arithmetic), otherwise they are doubles.
    """
    out = df.groupBy(*_cols(by)).agg(
        F.count_distinct(F.col(key)).alias("order_count"),
        F.sum(amount).alias("total_sales"),
        N.mean_rounded(amount, places).alias("aov"),
    )
    if not exact:
        out = out.withColumn("total_sales", N.as_double("total_sales")).withColumn("aov", N.as_double("aov"))
    return out


def count_entities(df: DataFrame, by=None, **keys: str) -> DataFrame:
    """Distinct non-null count of each key column per group: ``name=column``."""
    return df.groupBy(*_cols(by)).agg(*[F.count_distinct(F.col(c)).alias(name) for name, c in keys.items()])


def date_extent(df: DataFrame, col, by=None, names: Sequence[str] = ("earliest", "latest")) -> DataFrame:
    """Earliest and latest value of ``col`` per group, nulls skipped."""
    c = F.col(col) if isinstance(col, str) else col
    return df.groupBy(*_cols(by)).agg(F.min(c).alias(names[0]), F.max(c).alias(names[1]))


def flag_rate(df: DataFrame, flag: Column, by=None, places: int | None = 3, count_name: str | None = None, rate_name: str = "rate", rows_name: str | None = None) -> DataFrame:
    """Share of rows where ``flag`` is true, per group; a null flag counts as false.

    The rate is rounded exactly to ``places`` (a double), or left unrounded when
    ``places`` is None.  ``count_name`` adds the flagged row count, ``rows_name`` the rows.
    """
    hits = F.count_if(F.coalesce(flag, F.lit(False)))
    rows = F.count(F.lit(1))
    rate = N.as_double(N.rounded_ratio(hits, rows, places)) if places is not None else N.share(hits, rows)
    aggs = []
    if rows_name:
        aggs.append(rows.alias(rows_name))
    if count_name:
        aggs.append(hits.alias(count_name))
    aggs.append(rate.alias(rate_name))
    return df.groupBy(*_cols(by)).agg(*aggs)


def mean_elapsed(df: DataFrame, start, end, by=None, places: int | None = None, name: str = "mean_days") -> DataFrame:
    """Mean signed calendar days from ``start`` to ``end`` per group, nulls skipped."""
    days = D.days_between(start, end)
    mean = N.as_double(N.mean_rounded(days, places, scale=0)) if places is not None else N.mean_exact(days)
    return df.groupBy(*_cols(by)).agg(mean.alias(name))


def growth(trend: DataFrame, period: str, grain: str, metrics: dict[str, tuple[str, int]], places: int = 2, by: Sequence[str] = ()) -> DataFrame:
    """Add the percent change of each metric on the calendar period immediately before.

    ``metrics`` maps an output column to ``(metric column, decimals it carries)``.  The
    previous period is the row before in period order, taken only when its start is exactly
    one calendar period earlier, so a gap in the calendar gives a null change.  The change is
    null when the previous value is absent, null or zero, or the current value is null; the
    null period has none.  With ``by``, each group has its own periods.  ``trend`` holds one row per period (a few rows per year of data),
    so the one window over all of it is small whatever the data size, and the aggregate
    behind ``trend`` is computed once rather than once per side of a self-join.
    """
    w = Window.partitionBy(*by).orderBy(F.col(period).asc_nulls_first())
    follows = F.lag(period).over(w) == D.previous_period(F.col(period), grain)
    out = trend
    for name, (m, scale) in metrics.items():
        prev = F.when(follows, F.lag(m).over(w))
        out = out.withColumn(name, N.as_double(N.percent_change(F.col(m), prev, places, scale)))
    return out


def share_of_total(agg: DataFrame, metric: str, places: int = 2, scale: int = 2, name: str = "share", by: Sequence[str] = ()) -> DataFrame:
    """Each row's ``metric`` as a percent of its sum over all rows, or over the group of ``by``.

    ``agg`` holds one row per group of a report, so the window that sums them is small.  The sum is
    bound to a column before the rounding arithmetic, which refers to the divisor several times.
    """
    num = N.scaled_whole(F.col(metric), scale) * F.lit(100)
    with_whole = agg.withColumn("_sum", F.sum(metric).over(Window.partitionBy(*by))).withColumn("_whole", N.scaled_whole(F.col("_sum"), scale))
    out = with_whole.withColumn(name, N.as_double(N.rounded_ratio(num, F.col("_whole"), places)))
    return out.drop("_sum", "_whole")
