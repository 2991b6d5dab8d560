"""Approximate distinct counts and quantiles per group.

A theta sketch keeps the smallest hashes of a group's values, up to a fixed number.  Sketches are
merged before and after the shuffle, so a count costs one small shuffle whatever the data size, and
a group with fewer values than the sketch holds is counted exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch of 2^k hashes has a standard error of about 1 / sqrt(2^k).
DEFAULT_LOG_SIZE = 14


def approx_distinct(df: DataFrame, by: Sequence[str], counts: dict[str, str], log_size: int = DEFAULT_LOG_SIZE) -> DataFrame:
    """Per group of ``by``: estimated distinct non-null values of each column.

    ``counts`` maps an output name to the column it counts.  Counts below 2^log_size are exact.
    """
    estimates = [
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(F.col(c), log_size)), F.lit(0)).cast("long").alias(name)
        for name, c in counts.items()
    ]
    return df.groupBy(*by).agg(*estimates)


def approx_quantiles(df: DataFrame, by: Sequence[str], col: str, quantiles: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Per group: approximate quantiles of ``col``, each one of the group's own values.

    ``quantiles`` maps an output column to its target fraction.  The rank error is at most
    ``1 / accuracy`` of the group size.
    """
    names = list(quantiles)
    q = F.percentile_approx(F.col(col), [quantiles[n] for n in names], accuracy)
    out = df.where(F.col(col).isNotNull()).groupBy(*by).agg(q.alias("_q"))
    return out.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
