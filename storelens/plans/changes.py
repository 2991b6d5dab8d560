"""What changed in revenue, where and when."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.functions import numeric as N
from storelens.operators import enrich as E
from storelens.operators.shifts import level_runs
from storelens.plans import sqltext as Q
from storelens.sources.store import load_store

DIMENSIONS = ("region", "marketing_channel", "loyalty_program", "purchase_platform", "product_id")


def revenue_change_drivers(spark: SparkSession, source, year_before: int = 2021, year_after: int = 2022) -> DataFrame:
    """Change in revenue between two years for every combination of five dimensions.

    Each subset of the dimensions splits the total change in full.  Orders are summed up by all five first,
    so the 32 subsets are built from one row per combination.
    """
    store = load_store(spark, source)
    before, after = (D.ts_in_year("purchase_ts", year) for year in (year_before, year_after))
    o = store.orders.where(before | after)
    zero = F.lit(0).cast("decimal(18,2)")
    sales = [F.sum(F.when(year, F.col("usd_price")).otherwise(zero)).alias(name) for year, name in ((before, "before"), (after, "after"))]
    by_customer = o.groupBy("customer_id", "purchase_platform", "product_id").agg(*sales)
    joined = E.with_accounts(by_customer, store, ["marketing_channel", "loyalty_program"], region=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(c) for c in ("before", "after")]
    finest = joined.groupBy(*DIMENSIONS).agg(*sums)
    every = finest.cube(*DIMENSIONS).agg(F.grouping_id().alias("left_out"), *sums)
    inside = [F.when(F.col("left_out").bitwiseAND(1 << len(DIMENSIONS) - 1 - i) == 0, F.lit(d)) for i, d in enumerate(DIMENSIONS)]
    total = o.agg(F.sum(F.when(after, F.col("usd_price")).otherwise(zero)) - F.sum(F.when(before, F.col("usd_price")).otherwise(zero))).scalar()
    change = N.as_double(F.col("after") - F.col("before"))
    return every.select(
        F.concat_ws(",", *inside).alias("dimensions"),
        *DIMENSIONS,
        N.as_double("before").alias("sales_before"),
        N.as_double("after").alias("sales_after"),
        change.alias("change"),
        N.share(change, total).alias("share_of_change"),
    )


REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH o AS (
  SELECT g.region, a.marketing_channel, a.loyalty_program, o.purchase_platform, o.product_id, {Q.utc_year('o.purchase_ts')} AS y, o.usd_price AS p
  FROM shop_orders o {Q.REGION_JOIN} WHERE {Q.utc_year('o.purchase_ts')} IN (2021, 2022)
), s AS (
  SELECT {', '.join(DIMENSIONS)}, concat_ws(',', {', '.join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in DIMENSIONS)}) AS dimensions,
         coalesce(sum(p) FILTER (WHERE y = 2021), 0) AS b, coalesce(sum(p) FILTER (WHERE y = 2022), 0) AS a
  FROM o GROUP BY CUBE ({', '.join(DIMENSIONS)}) HAVING count(*) > 0
)
SELECT dimensions, {', '.join(DIMENSIONS)}, CAST(b AS DOUBLE) AS sales_before, CAST(a AS DOUBLE) AS sales_after, CAST(a - b AS DOUBLE) AS change,
       CAST(a - b AS DOUBLE) / nullif((SELECT CAST(a - b AS DOUBLE) FROM s WHERE dimensions = ''), 0) AS share_of_change
FROM s
"""


def monthly_region_sales(spark: SparkSession, source, before: dt.date | None = None) -> DataFrame:
    """Exact revenue per region and UTC month of purchase: ``region, month, sales`` (repeated rows included).

    Given a day, only purchases ``before`` it are read.
    """
    store = load_store(spark, source)
    month = D.period_start(D.utc_date("purchase_ts"), "month").alias("month")
    o = store.orders.where(F.col("purchase_ts").isNotNull() if before is None else F.col("purchase_ts") < D.utc_instant(before)).groupBy("customer_id", month).agg(F.sum("usd_price").alias("sales"))
    return E.with_accounts(o, store, region=True).groupBy("region", "month").agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(38,2)").alias("sales"))


def region_sales_shifts(spark: SparkSession, source) -> DataFrame:
    """Runs of months in which a region's revenue kept one level, and each run's change on the one before.

    A region's series covers all months from the shop's first to its last; a month without sales counts as 0.
    """
    sales = monthly_region_sales(spark, source)
    number = F.year("month") * 12 + F.month("month") - 1
    first, last = (f(number) for f in (F.min, F.max))
    ends = sales.agg(F.struct(first.alias("first"), last.alias("last"))).scalar()
    rows = sales.select("region", number.alias("number"), N.scaled_whole("sales", 2).alias("cents"), ends["first"].alias("first"), ends["last"].alias("last"))

    def runs(table: pa.Table) -> pa.Table:
        first = table["first"][0].as_py()
        series = [0] * (table["last"][0].as_py() - first + 1)
        for at, cents in zip(table["number"].to_pylist(), table["cents"].to_pylist()):
            series[at - first] = int(cents)
        found = level_runs(series)
        means = [mean / 100 for _, _, mean in found]
        changes = [None, *[float(b - a) for a, b in zip(means, means[1:])]]
        months = [dt.date((first + start) // 12, (first + start) % 12 + 1, 1) for start, _, _ in found]
        return pa.table({
            "region": pa.array([table["region"][0].as_py()] * len(found), pa.string()),
            "start_month": pa.array(months, pa.date32()),
            "months": pa.array([n for _, n, _ in found], pa.int32()),
            "mean_sales": pa.array([float(m) for m in means], pa.float64()),
            "change": pa.array(changes, pa.float64()),
        })

    return rows.groupBy("region").applyInArrow(runs, "region string, start_month date, months int, mean_sales double, change double")


def sales_forecast(spark: SparkSession, source, cutoff: dt.date = dt.date(2022, 10, 1)) -> DataFrame:
    """Expected revenue of each region in the three months from ``cutoff``, the first day of a month.

    The shop's revenue in the same month a year earlier, times its growth over that year, is divided by the regions'
    shares of the last twelve months: season and growth are learned from all regions together, as a single
    region's months vary too much by chance.  Growth compares the last six months with the same six a year
    earlier, and counts as a half at least and double at most.  Where the shop had no revenue a year earlier, its
    mean month stands in.  Only purchases before the cutoff are read.
    """
    sales = monthly_region_sales(spark, source, cutoff)
    ago = D.calendar_months_between("month", F.lit(cutoff))

    def within(first: int, last: int) -> Column:
        return F.coalesce(F.sum(F.when(ago.between(first, last), F.col("sales"))), F.lit(0)).cast("double")

    regions = sales.groupBy("region").agg(
        within(1, 12).alias("year"), within(1, 6).alias("half"), within(13, 18).alias("half_before"),
        F.max(ago).alias("age"), *[within(12 - ahead, 12 - ahead).alias(f"season_{ahead}") for ahead in range(3)],
    )
    shop = Window.partitionBy()  # one row per region of the lookup
    total = lambda column: F.sum(column).over(shop)
    growth = F.when(total("half_before") > 0, F.greatest(F.lit(0.5), F.least(F.lit(2.0), total("half") / total("half_before")))).otherwise(1.0)
    mean_month = total("year") / F.least(F.lit(12), F.max("age").over(shop))
    share = F.when(total("year") > 0, F.col("year") / total("year")).otherwise(0.0)
    months = [
        F.struct(
            F.add_months(F.lit(cutoff), ahead).alias("month"),
            F.greatest(F.lit(0.0), share * F.when(total(f"season_{ahead}") > 0, total(f"season_{ahead}") * growth).otherwise(mean_month)).alias("forecast"),
        )
        for ahead in range(3)
    ]
    return regions.select("region", F.array(*months).alias("months")).select("region", F.inline("months"))
