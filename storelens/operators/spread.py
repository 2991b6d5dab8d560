"""Tasks of bounded size for steps that sort or hash a whole partition in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal a large table to tasks by ``keys``, about a million of its ``rows`` to each.

    Adaptive execution merges partitions until there is about one per core, so a task's share would grow with
    the table.  A table that is small enough for that is left as it is.  All rows of a key go to one task
    without being summed up first, so ``keys`` are those of which none has a large part of the rows.
    """
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = -(-rows // ROWS_PER_TASK)
    if tasks <= min(partitions, spark.sparkContext.defaultParallelism):
        return df
    return df.repartition(max(tasks, partitions), *keys)
