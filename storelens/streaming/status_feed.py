"""Continuous status merge and refund counting from the milestone event feed."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from storelens.functions import dates as D
from storelens.operators import merge as MG
from storelens.session import job_dir
from storelens.sources import schema as S
from storelens.sources.store import load_store, source_folder
from storelens.streaming import runner

FEED_FILES = "status_updates*.parquet"

_REFUND_STATE = StructType(
    [
        StructField("order_id", LongType()),
        StructField(
            "refund",
            StructType(
                [
                    StructField("received_at", TimestampType()),
                    StructField("event_id", LongType()),
                    StructField("event_ts", TimestampType()),
                ]
            ),
        ),
    ]
)


def stream_status_updates(spark: SparkSession, source, out_dir: str | None = None, landing: str | None = None, files: str = FEED_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the milestone feed as a stream to the status snapshot and write the status table.

    ``landing`` (default: the ``source`` folder) holds the feed files matching ``files``.
    State per order is the winning event of each milestone (latest received, ties to the
    larger event id), so late, out-of-order and re-sent events all land correctly.  After
    the available files are processed, ``<out_dir>/order_status`` is rewritten from the
    snapshot and the state changes and returned.
    """
    out_dir = out_dir or job_dir(spark, "stream_status_updates", source)
    events = runner.file_stream(spark, landing or source_folder(source), S.STATUS_UPDATES, files, max_files_per_trigger)
    runner.run_available(MG.milestone_winners(events), out_dir, "status_updates")
    return compact_status(spark, source, out_dir)


def compact_status(spark: SparkSession, source, out_dir: str) -> DataFrame:
    """Rewrite ``<out_dir>/order_status`` from the snapshot and every state change so far."""
    changes = runner.read_changes(spark, out_dir, MG.WINNERS_TYPE).drop(runner.BATCH_ID)
    status = MG.apply_milestones(load_store(spark, source).status, changes)
    path = posixpath.join(out_dir, "order_status")
    status.write.mode("overwrite").parquet(path)
    return spark.read.schema(S.ORDER_STATUS).parquet(path)


def stream_refunds_by_month(spark: SparkSession, source, out_dir: str | None = None, landing: str | None = None, files: str = FEED_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Refunded orders per UTC refund month, maintained from the feed as a stream.

    State per order is its latest received refund event (ties to the larger event id); a
    correction moves the order to its new month.  Returns ``month, refunds``.
    """
    out_dir = out_dir or job_dir(spark, "stream_refunds_by_month", source)
    events = runner.file_stream(spark, landing or source_folder(source), S.STATUS_UPDATES, files, max_files_per_trigger)
    refunds = events.where(F.col("milestone") == "refunded").groupBy("order_id").agg(
        F.max(F.struct("received_at", "event_id", "event_ts")).alias("refund")
    )
    runner.run_available(refunds, out_dir, "refunds_by_month")
    return compact_refunds_by_month(spark, out_dir)


def compact_refunds_by_month(spark: SparkSession, out_dir: str) -> DataFrame:
    """Refunds per month from the latest refund event of every order seen so far."""
    changes = runner.read_changes(spark, out_dir, _REFUND_STATE)
    per_order = changes.groupBy("order_id").agg(F.max("refund").alias("refund"))
    month = D.period_start(D.utc_date(F.col("refund.event_ts")), "month").alias("month")
    return per_order.groupBy(month).agg(F.count_distinct("order_id").alias("refunds")).orderBy("month")


STREAM_REFUNDS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month, count(DISTINCT order_id) AS refunds
FROM (SELECT order_id, arg_max(event_ts, (received_at, event_id)) AS ts FROM status_updates
      WHERE milestone = 'refunded' GROUP BY 1) t
GROUP BY 1 ORDER BY 1
"""
