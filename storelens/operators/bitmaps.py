"""Exact distinct counts over any span of days, from one bitmap per day.

Ids are cut into blocks of 32,768, and a day's bitmap of a block has one bit per id.  Bitmaps of several
days are merged without the rows behind them, so they can be stored once and asked again.  They are small
where ids are dense, as account numbers are; a day never has more bitmaps than active ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_bitmaps(df: DataFrame, entity: str, day: str) -> DataFrame:
    """Which ids of ``entity`` stand on each day: ``day, block, members`` (nulls are left out)."""
    known = df.where(F.col(entity).isNotNull() & F.col(day).isNotNull())
    bits = known.select(F.col(day).alias("day"), F.bitmap_bucket_number(entity).alias("block"), F.bitmap_bit_position(entity).alias("bit"))
    return bits.groupBy("day", "block").agg(F.bitmap_construct_agg("bit").alias("members"))


def distinct_over_days(bitmaps: DataFrame, spans: dict[str, int]) -> DataFrame:
    """Per calendar day from the first to the last: distinct ids in the spans of days that end with it.

    ``spans`` maps an output column to its number of days.  Each block of ids is merged on its own, in a
    window over one small row per day.
    """
    last = bitmaps.agg(F.max("day")).scalar()
    blocks = bitmaps.groupBy("block").agg(F.min("day").alias("first"))
    calendar = blocks.select("block", F.explode(F.sequence("first", last)).alias("day"))
    filled = calendar.join(bitmaps, ["block", "day"], "left").withColumn("_number", F.unix_date("day"))
    block = Window.partitionBy("block").orderBy("_number")
    merged = filled.select("day", *[F.bitmap_count(F.bitmap_or_agg("members").over(block.rangeBetween(1 - n, 0))).alias(name) for name, n in spans.items()])
    return merged.groupBy("day").agg(*[F.sum(name).alias(name) for name in spans])
