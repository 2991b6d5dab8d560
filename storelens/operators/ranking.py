"""Top-n per group, global leaderboards and drill-through.

Per-group top-n filters a ranking window with ``<= n``; Spark then inserts a partial
``WindowGroupLimit`` before the shuffle, so each task sends at most ``n`` rows per group and a
group holding a third of the data costs no more than any other.  Leaderboards use
``orderBy().limit()``, which plans as a top-k without a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, by: Sequence, order: Sequence[Column], n: int, rank_name: str = "rank", ties: bool = False) -> DataFrame:
    """Best ``n`` rows per group by ``order``, numbered 1..n in ``rank_name``.

    With ``ties=True`` the rank is a dense rank: the best ``n`` distinct values with every
    tied row kept.  ``order`` should end with a unique key so results repeat.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    fn = F.dense_rank() if ties else F.row_number()
    return df.withColumn(rank_name, fn.over(w)).where(F.col(rank_name) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_name: str | None = None) -> DataFrame:
    """Global leaderboard: the first ``n`` rows by ``order``, with an optional 1..n rank.

    The rank window runs over at most ``n`` rows.
    """
    best = df.orderBy(*order).limit(n)
    if rank_name:
        best = best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
    return best


def drill_through(leaders: DataFrame, detail: DataFrame, leader_key: str, detail_key: str) -> DataFrame:
    """Attach every ``detail`` row of each leaderboard entry.

    The leaderboard is bounded by its limit, so it is broadcast and the detail table is
    filtered in its own tasks without a shuffle.
    """
    return detail.join(F.broadcast(leaders), detail[detail_key] == leaders[leader_key], "inner")


def score_by_rank(df: DataFrame, columns: Sequence[str], levels: int = 5, span: int = 100_000) -> DataFrame:
    """Rate each whole-number column from 1 (lowest values) to ``levels`` in ``<column>_score``.

    The score is ``1 + floor(levels * w / n)``, where ``w`` of the ``n`` rows hold a smaller value,
    so equal values score alike.  No rows are ranked: they are counted per value, and the counts
    summed up in ranges of ``span`` values, then inside each range.  What comes back to the rows is
    at most ``levels - 1`` values per column above which the score rises.
    """
    values = df.select(F.posexplode(F.array(*[F.col(c).cast("bigint") for c in columns])).alias("_column", "_value"))
    counts = values.groupBy("_column", "_value").agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.withColumn("_range", F.floor(F.col("_value") / span))
    by_range = Window.partitionBy("_column").orderBy("_range")
    ranges = counts.groupBy("_column", "_range").agg(F.sum("_rows").alias("_in_range")).select(
        "_column",
        "_range",
        (F.sum("_in_range").over(by_range) - F.col("_in_range")).alias("_before"),
        F.sum("_in_range").over(Window.partitionBy("_column")).alias("_n"),
    )
    inside = F.sum("_rows").over(Window.partitionBy("_column", "_range").orderBy("_value"))
    upto = F.col("_before") + F.col("_inside")
    steps = (
        counts.withColumn("_inside", inside)
        .join(ranges, ["_column", "_range"])
        .select(
            "_column",
            "_value",
            F.floor((upto - F.col("_rows")) * levels / F.col("_n")).alias("_level"),
            F.least(F.floor(upto * levels / F.col("_n")), F.lit(levels - 1)).alias("_next"),
        )
        .where(F.col("_next") > F.col("_level"))
    )
    names = {(i, k): f"{i}_{k}" for i in range(len(columns)) for k in range(1, levels)}
    cut = {(i, k): F.min(F.when((F.col("_column") == i) & (F.col("_next") >= k), F.col("_value"))) for i, k in names}
    cuts = steps.agg(F.struct(*[cut[key].alias(name) for key, name in names.items()])).scalar()

    def score(number: int, column: str) -> Column:
        above = [F.coalesce((F.col(column) > cuts[names[number, k]]).cast("int"), F.lit(0)) for k in range(1, levels)]
        return sum(above, F.lit(1))

    return df.select("*", *[score(i, c).alias(f"{c}_score") for i, c in enumerate(columns)])
