"""Continuous loading of order export files: quarantine and upsert as files land."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from storelens.operators import merge as MG
from storelens.operators import validate as V
from storelens.session import job_dir
from storelens.sources import schema as S
from storelens.sources.store import load_store, source_folder
from storelens.streaming import runner

EXPORT_FILES = "order_landing*.parquet"


def _winner_schema() -> StructType:
    line = StructType([StructField("line_no", S.EXPORT_LINES["line_no"].dataType)] + list(S.ORDERS.fields[1:]))
    return StructType([S.ORDERS.fields[0], StructField("line", line)])


def stream_order_export(spark: SparkSession, source, out_dir: str | None = None, landing: str | None = None, files: str = EXPORT_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load export files as they land: quarantine invalid lines, upsert valid orders.

    Two streams share the landing folder.  One appends invalid lines with their reason to
    ``<out_dir>/quarantine`` through the exactly-once file sink; the other keeps, per order
    id, the valid line with the highest line_no as state.  The orders table is then
    rewritten to ``<out_dir>/orders`` from the base orders and the winning lines.
    """
    out_dir = out_dir or job_dir(spark, "stream_order_export", source)
    lines = runner.file_stream(spark, landing or source_folder(source), S.EXPORT_LINES, files, max_files_per_trigger)
    checked = V.check_export_lines(lines)

    rejects = (
        V.rejected(checked)
        .writeStream.format("parquet")
        .option("path", posixpath.join(out_dir, "quarantine"))
        .option("checkpointLocation", posixpath.join(out_dir, "checkpoint_quarantine"))
        .trigger(availableNow=True)
        .start()
    )
    rejects.awaitTermination()

    cols = [f.name for f in S.ORDERS.fields]
    winners = V.valid_orders(checked).groupBy("id").agg(
        F.max(F.struct("line_no", *[c for c in cols if c != "id"])).alias("line")
    )
    runner.run_available(winners, out_dir, "order_export")
    return compact_orders(spark, source, out_dir)


def compact_orders(spark: SparkSession, source, out_dir: str) -> DataFrame:
    """Rewrite ``<out_dir>/orders``: base orders upserted with each id's winning line."""
    changes = runner.read_changes(spark, out_dir, _winner_schema())
    cols = [f.name for f in S.ORDERS.fields]
    best = changes.groupBy("id").agg(F.max("line").alias("line"))
    updates = best.select("id", *[F.col(f"line.{c}").alias(c) for c in cols if c != "id"])
    merged = MG.upsert(load_store(spark, source).orders, updates, "id")
    path = posixpath.join(out_dir, "orders")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.schema(S.ORDERS).parquet(path)


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined lines written so far: ``line_no, source_file, reason``."""
    return spark.read.parquet(posixpath.join(out_dir, "quarantine"))
