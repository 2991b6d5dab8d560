"""Load the four order tables, check their columns and cast them to the fixed schema.

A :class:`Store` is the entry point of every report.  Tables load lazily on first use, so a
report that needs only orders never touches the other three.  The source is a folder of
files (``<folder>/<table>.<format>``) or a catalog database (``catalog:<db>``).
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.sources import schema as S

CATALOG_PREFIX = "catalog:"


def conform(df: DataFrame, schema: StructType, table: str, text: bool = False) -> DataFrame:
    """Check that ``df`` has every column of ``schema`` and cast them to it, in schema order.

    Extra columns are dropped; a missing column raises ``ValueError`` naming it.  Casts to
    the type a column already has are removed by the optimizer, so pushdown is kept.  From
    ``text`` columns, a value that its type can't hold becomes null.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"table {table} lacks required columns: {', '.join(missing)}")
    cast = "try_cast" if text else "cast"
    return df.select([getattr(F.col(f.name), cast)(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, source, table: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table from a folder of files, a catalog database or the source of a :class:`Store`."""
    if isinstance(source, Store):
        source, fmt = source.source, source.fmt
    if source.startswith(CATALOG_PREFIX):
        db = source[len(CATALOG_PREFIX):]
        return conform(spark.table(f"{db}.{table}" if db else table), schema, table)
    path = posixpath.join(source, f"{table}.{fmt}")
    if fmt == "csv":
        # Columns go by the names in the header.  Doubled quotes inside quoted names are escapes;
        # 'NA' is a region, not a null.
        raw = spark.read.option("header", "true").option("escape", '"').option("nullValue", "").csv(path)
        return conform(raw, schema, table, text=True)
    return conform(spark.read.format(fmt).load(path), schema, table)


def source_folder(source) -> str:
    """The folder of table files behind ``source``, for jobs that follow its files as a stream."""
    folder = source.source if isinstance(source, Store) else str(source)
    if folder.startswith(CATALOG_PREFIX):
        raise ValueError(f"{folder}: a stream reads files; name their folder as landing")
    return folder


@dataclass
class Store:
    """The four order tables of one data set, typed and loaded on first use."""

    spark: SparkSession
    source: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source, name, S.STORE_TABLES[name], self.fmt)
        return self._cache[name]

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def geo(self) -> DataFrame:
        return self.table("geo_lookup")

    @property
    def status(self) -> DataFrame:
        return self.table("order_status")


def load_store(spark: SparkSession, source, fmt: str = "parquet") -> Store:
    """Return a :class:`Store` for ``source``: a folder path, ``catalog:<db>`` or a Store."""
    if isinstance(source, Store):
        return source
    return Store(spark, str(source), fmt)


def read_status_feed(spark: SparkSession, source, fmt: str = "parquet") -> DataFrame:
    """The milestone event feed (``status_updates``), typed."""
    return read_table(spark, source, "status_updates", S.STATUS_UPDATES, fmt)


def read_export_lines(spark: SparkSession, source, fmt: str = "parquet") -> DataFrame:
    """Raw order export lines (``order_landing``) with an explicit all-text schema."""
    return read_table(spark, source, "order_landing", S.EXPORT_LINES, fmt)
