"""Running a keyed streaming aggregation into a per-batch change folder."""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_ID = "batch_id"


def file_stream(spark: SparkSession, landing: str, schema: StructType, files: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files and folders of part files in ``landing`` whose names match the glob ``files``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(posixpath.join(landing, files))


def write_changes(changes_dir: str):
    """foreachBatch sink: write the batch's changed keys to their own folder, replacing it."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        path = posixpath.join(changes_dir, f"{BATCH_ID}={batch_id}")
        batch.write.mode("overwrite").parquet(path)

    return sink


def run_available(stream: DataFrame, out_dir: str, name: str, output_mode: str = "update") -> None:
    """Process every file available now, then stop; progress is kept in the checkpoint."""
    query = (
        stream.writeStream.queryName(f"storelens_{name}_{abs(hash(out_dir)) % 10**8}")
        .outputMode(output_mode)
        .foreachBatch(write_changes(posixpath.join(out_dir, "changes")))
        .option("checkpointLocation", posixpath.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_changes(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """Every change row written so far, with its ``batch_id``; empty before the first batch."""
    full = StructType(schema.fields + [StructField(BATCH_ID, LongType())])
    try:
        return spark.read.schema(full).parquet(posixpath.join(out_dir, "changes"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def latest_changes(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The newest change row (largest batch id) of each key: the key's current state."""
    best = F.max(F.struct(F.col(BATCH_ID), *[F.col(v) for v in values]))
    return changes.groupBy(*keys).agg(best.alias("_s")).select(*keys, *[F.col(f"_s.{v}").alias(v) for v in values])
