"""Tables kept in one folder per month, of which a job rewrites only the months it changes.

Each run writes its months to a folder of its own and then records which run holds each month of the
table.  Readers follow the last record, so they see a whole table at any time, and a run that was stopped
leaves no trace: the next one takes its number.  One job writes at a time.  Folders of earlier runs stay,
for readers that still use them.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RECORD = "run int, months array<struct<month:date,held_by:int>>"
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # the folder that Spark gives rows without a month


def held_months(spark: SparkSession, path: str) -> tuple[int, dict[dt.date | None, int]]:
    """Number of the table's last complete run, -1 without any, and which run holds each month."""
    try:
        records = spark.read.schema(RECORD).parquet(posixpath.join(path, "runs"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1, {}
    last = records.orderBy(F.desc("run")).first()
    return (last.run, {m.month: m.held_by for m in last.months}) if last else (-1, {})


def read_months(spark: SparkSession, path: str, schema: StructType, column: str, only: set | None = None) -> DataFrame:
    """The table as last recorded, or ``only`` some of its months; other months' files are not opened."""
    _, held = held_months(spark, path)
    rows = posixpath.join(path, "rows")
    folders = [f"{rows}/run={run}/{column}={month or NO_MONTH}" for month, run in held.items() if only is None or month in only]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", rows).parquet(*folders).select(schema.names)


def write_months(rows: DataFrame, path: str, column: str, replaced: set | None = None) -> None:
    """Write ``rows`` in place of the ``replaced`` months, or of the whole table.

    A replaced month without rows is gone from the table.  Months are cut into files of about the
    advisory partition size, however many rows they hold.
    """
    spark = rows.sparkSession
    last, held = held_months(spark, path)
    run = last + 1
    folder = posixpath.join(path, "rows", f"run={run}")
    rows.hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder).select(column).distinct().collect()
    kept = {} if replaced is None else {month: by for month, by in held.items() if month not in replaced}
    months = [*kept.items(), *[(row[0], run) for row in written]]
    spark.createDataFrame([(run, months)], RECORD).coalesce(1).write.mode("append").parquet(posixpath.join(path, "runs"))
