"""Customer lifecycle operators: event numbering, first-to-nth gaps, retention, latest rows.

Every operator here is built to survive one entity (a reseller account) holding a large
share of all rows: per-entity results come from aggregations with map-side partial
aggregation, from window top-n filters that Spark limits before the shuffle, or from
counts that are expanded in bounded chunks.  No entity's rows are ever gathered into one
task or one array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.functions import numeric as N
from storelens.session import checkpoint_root

ENUMERATE_CHUNK = 10_000


def number_events(df: DataFrame, entity: str, order: Sequence[Column], name: str = "event_number") -> DataFrame:
    """Sequence number 1, 2, ... of each row within its entity, by ``order``.

    Rows are sorted into ranges of about equal size, so an entity with a large share of all rows lies in many
    of them.  Rows are numbered inside their range, and an entity that goes on from earlier ranges adds its rows
    there.  At most one entity per range does, so the table that is broadcast has no more rows than there are ranges.
    Rows with equal ``order`` are numbered in any order, in one range: end it with a unique key.

    The sorted rows are checkpointed.  Prefer :func:`nth_events` when only the first few events are needed, or
    :func:`enumerate_counts` when only the numbers are output.
    """
    checkpoint_root(df.sparkSession)  # names the folder that checkpoint() writes to
    ranged = df.repartitionByRange(F.col(entity), *order).sortWithinPartitions(F.col(entity), *order)
    place = F.monotonically_increasing_id()  # the partition number, then the row's place there in 33 bits
    ranged = ranged.withColumn("_place", place).withColumn("_range", F.shiftright("_place", 33)).checkpoint()

    earlier = Window.partitionBy(entity).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = ranged.groupBy("_range", entity).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_before", F.sum("_rows").over(earlier))
    begun = runs.where("_before IS NOT NULL").select(F.col("_range").alias("_later_range"), F.col(entity).alias("_entity"), "_before")
    inside = F.row_number().over(Window.partitionBy("_range", entity).orderBy("_place"))
    same = (F.col("_range") == F.col("_later_range")) & F.col(entity).eqNullSafe(F.col("_entity"))
    numbered = ranged.withColumn("_inside", inside).join(F.broadcast(begun), same, "left")
    return numbered.select(*df.columns, (F.coalesce("_before", F.lit(0)) + F.col("_inside")).cast("int").alias(name))


def nth_events(df: DataFrame, entity: str, order: Sequence[Column], n: int, name: str = "event_number") -> DataFrame:
    """The first ``n`` rows of each entity by ``order``, numbered 1..n.

    The ``<= n`` filter on the row number lets Spark keep at most ``n`` rows per entity in
    each task before the shuffle, so a hot entity sends only ``n`` rows per task.
    """
    w = Window.partitionBy(entity).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def enumerate_counts(counts: DataFrame, entity: str, count_col: str, name: str, chunk: int = ENUMERATE_CHUNK) -> DataFrame:
    """Expand per-entity counts into rows ``(entity, k)`` for ``k = 1..count``.

    The numbers are generated in chunks of ``chunk``: first one row per chunk (spread over
    tasks by entity and chunk), then the numbers inside each chunk, so a count of billions
    never becomes one array or one task.
    """
    n = F.col(count_col)
    chunks = counts.where(n > 0).select(
        F.col(entity),
        n.alias("_n"),
        F.explode(F.sequence(F.lit(0), ((n - 1) / F.lit(chunk)).cast("long"))).alias("_chunk"),
    ).repartition(entity, "_chunk")
    lo = F.col("_chunk") * F.lit(chunk) + 1
    hi = F.least(F.col("_chunk") * F.lit(chunk) + F.lit(chunk), F.col("_n"))
    numbers = chunks.select(F.col(entity), F.explode(F.sequence(lo, hi)).alias("_k"))
    return numbers.select(F.col(entity), F.col("_k").cast("int").alias(name))


def event_gap(df: DataFrame, entity: str, ts: str, first: int = 1, last: int = 5, unit: str = "month", tie: str | None = None) -> DataFrame:
    """Per entity: time from its ``first``-th to its ``last``-th event by ``ts`` (nulls first).

    ``unit`` is ``'day'`` (signed calendar days) or ``'month'`` (month boundaries crossed),
    on UTC dates.  Entities with fewer than ``last`` events, or whose ``last``-th event has
    no time, drop out; ties in ``ts`` are broken by ``tie``.  Returns ``entity,
    first_date, last_date, gap``.  Only the first ``last`` events of each entity are kept,
    before and after the shuffle.
    """
    order = [F.col(ts).asc_nulls_first()] + ([F.col(tie).asc()] if tie else [])
    top = nth_events(df.where(F.col(entity).isNotNull()), entity, order, last, "_rn")
    pairs = (
        top.groupBy(entity)
        .agg(
            F.max("_rn").alias("_rows"),
            F.max(F.when(F.col("_rn") == first, F.col(ts))).alias("_first"),
            F.max(F.when(F.col("_rn") == last, F.col(ts))).alias("_last"),
        )
        .where((F.col("_rows") == last) & F.col("_last").isNotNull())
    )
    a, b = D.utc_date("_first"), D.utc_date("_last")
    if unit == "month":
        gap = D.calendar_months_between(a, b)
    elif unit == "day":
        gap = F.datediff(b, a)
    else:
        raise ValueError(f"unit must be 'day' or 'month', not {unit!r}")
    return pairs.select(entity, a.alias("first_date"), b.alias("last_date"), gap.alias("gap"))


def latest_for_frequent(df: DataFrame, entity: str, ts: str, key: str, payload: Sequence[str], min_rows: int) -> DataFrame:
    """Newest row of each non-null entity that has at least ``min_rows`` rows.

    Newest means the latest ``ts`` (nulls last), ties to the smaller ``key``, then the
    larger payload.  Computed as one aggregation with a struct maximum, so it needs no sort
    of an entity's rows.  Returns ``entity, key, ts, *payload``.
    """
    best = F.max(F.struct(F.col(ts).alias("_ts"), (-F.col(key)).alias("_neg_key"), *[F.col(p) for p in payload]))
    agg = (
        df.where(F.col(entity).isNotNull())
        .groupBy(entity)
        .agg(F.count(F.lit(1)).alias("_rows"), best.alias("_best"))
        .where(F.col("_rows") >= min_rows)
    )
    return agg.select(
        F.col(entity),
        (-F.col("_best._neg_key")).alias(key),
        F.col("_best._ts").alias(ts),
        *[F.col(f"_best.{p}").alias(p) for p in payload],
    )


def retention(df: DataFrame, entity: str, in_base: Column, in_target: Column, places: int = 4) -> DataFrame:
    """Percent of the base period's entities also active in the target period.

    A null entity counts once in the base and is never retained.  One aggregation per
    entity (two flags) replaces a join of the two periods.  Returns a DECIMAL
    ``retention_rate``, null when the base is empty.
    """
    per_entity = (
        df.where(in_base | in_target)
        .groupBy(entity)
        .agg(F.max(in_base.cast("int")).alias("_base"), F.max(in_target.cast("int")).alias("_target"))
        .where(F.col("_base") == 1)
    )
    kept = F.count_if((F.col("_target") == 1) & F.col(entity).isNotNull())
    return per_entity.agg(N.rounded_ratio(kept * F.lit(100), F.count(F.lit(1)), places).alias("retention_rate"))


def cohort_retention(df: DataFrame, entity: str, ts: str) -> DataFrame:
    """Monthly acquisition cohorts and the share of each cohort active in each later month.

    Rows are first reduced to distinct (entity, month) pairs, so the per-entity window that
    finds the cohort month sees at most one row per month of history.
    """
    active = (
        df.where(F.col(entity).isNotNull() & F.col(ts).isNotNull())
        .select(F.col(entity), D.period_start(D.utc_date(ts), "month").alias("month"))
        .distinct()
    )
    with_cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy(entity)))
    counts = (
        with_cohort.select(
            "cohort_month",
            D.calendar_months_between(F.col("cohort_month"), F.col("month")).alias("months_since"),
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn(
        "retention_rate", N.share(F.col("active_customers"), F.col("cohort_size"))
    )
