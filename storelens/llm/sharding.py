"""Sharding by a k-d tree over document metadata.

The documents are split again and again at a weighted median of the metadata column that is widest
in that part, until the leaves have the target size.  Medians come from histograms that Spark sums
for all parts at once and narrows around the wanted weight, so no part is ever gathered.  Documents with
equal metadata are told apart by a hash of their key, so a source with a third of all documents is
split like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storelens.llm.text_arrays import read_documents
from storelens.session import checkpoint_root

BINS = 1024
# Each row weighs this much besides its text.
ROW_BYTES = 8
ROWS_PER_RUN = 100_000


@dataclass
class Part:
    """A node of the tree: how many leaves it becomes, and its split once that is known."""

    leaves: int
    column: str | None = None
    cut: int | None = None
    below: "Part | None" = None
    above: "Part | None" = None


def text_size(text: Column) -> Column:
    """Weight of a document: the UTF-8 bytes of its text, none if null, and 8."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def positions(documents: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each metadata column as a whole number of 62 bits: 30 for its value, 32 for a hash of the key.

    Numbers keep their order, other values are ordered by their hashes; null comes first.
    """
    numeric = [c for c in columns if documents.schema[c].dataType.typeName() in ("long", "integer", "short", "byte", "double", "float")]
    bounds = documents.agg(*[f(F.col(c).cast("double")).alias(f"{n}{i}") for i, c in enumerate(numeric) for n, f in (("low", F.min), ("high", F.max))]).first() if numeric else None

    def value(c: str) -> Column:
        if c not in numeric:
            place = F.pmod(F.xxhash64(c), F.lit(1 << 30))
        else:
            low, high = (bounds[f"{n}{numeric.index(c)}"] or 0.0 for n in ("low", "high"))
            place = F.floor((F.col(c).cast("double") - low) / max(high - low, 1e-9) * ((1 << 30) - 1))
        return F.when(F.col(c).isNull(), 0).otherwise(place).cast("long")

    tie = F.pmod(F.xxhash64(F.lit("tie"), key), F.lit(1 << 32))
    return documents.select(*documents.columns, *[(F.shiftleft(value(c), 32) + tie).alias(f"at_{i}") for i, c in enumerate(columns)])


def _leaf(tree: Part, first: int = 0) -> Column:
    """Number of the leaf that a row falls into, as nested conditions."""
    if tree.below is None:
        return F.lit(first)
    return F.when(F.col(tree.column) <= tree.cut, _leaf(tree.below, first)).otherwise(_leaf(tree.above, first + tree.below.leaves))


def build_tree(rows: DataFrame, columns: list[str], leaves: int) -> Part:
    """Split rows (size and position columns) into leaves of equal weight.

    The caller gets at most 1024 sums per open part and round.
    """
    tree = Part(leaves)
    level = [(0, tree)]
    while level := [(first, part) for first, part in level if part.leaves > 1]:
        rows_in = rows.withColumn("part", _leaf(tree))
        extent = [f(c).alias(f"{n}_{c}") for c in columns for n, f in (("low", F.min), ("high", F.max))]
        totals = {r["part"]: r for r in rows_in.groupBy("part").agg(F.sum("size").alias("size"), *extent).collect()}
        search = {}
        for first, part in level:
            found = totals.get(first)
            part.column = max(columns, key=lambda c: found[f"high_{c}"] - found[f"low_{c}"]) if found else columns[0]
            part.cut = found[f"low_{part.column}"] if found else 0
            if found:
                wanted = found["size"] * (part.leaves // 2) / part.leaves
                search[first] = (part, found[f"low_{part.column}"], found[f"high_{part.column}"], 0, wanted)
        while search:
            search = _narrow(rows_in, search)
        following = []
        for first, part in level:
            part.below, part.above = Part(part.leaves // 2), Part(part.leaves - part.leaves // 2)
            following += [(first, part.below), (first + part.below.leaves, part.above)]
        level = following
    return tree


def _narrow(rows: DataFrame, search: dict) -> dict:
    """One round: find for each part the bin that holds the wanted weight; a bin of one place settles the cut."""
    at = low = high = F.lit(None).cast("long")
    for first, (part, a, b, _, _) in search.items():
        here = F.col("part") == first
        at = F.when(here, F.col(part.column)).otherwise(at)
        low, high = F.when(here, F.lit(a)).otherwise(low), F.when(here, F.lit(b)).otherwise(high)
    inside = rows.select("part", "size", at.alias("at"), low.alias("low"), high.alias("high")).where("at between low and high")
    bins = inside.groupBy("part", F.expr(f"(at - low) div ((high - low) div {BINS} + 1)").alias("bin"))
    sums: dict[int, list] = {}
    for r in bins.agg(F.sum("size").alias("size"), F.min("at").alias("first"), F.max("at").alias("last")).collect():
        sums.setdefault(r["part"], []).append(r)
    left = {}
    for first, (part, _, _, before, wanted) in search.items():
        for r in sorted(sums[first], key=lambda r: r["first"]):
            if before + r["size"] >= wanted:
                if r["first"] < r["last"]:
                    left[first] = (part, r["first"], r["last"], before, wanted)
                elif before + r["size"] - wanted <= wanted - before:
                    part.cut = r["last"]
                else:
                    part.cut = r["first"] - 1
                break
            before += r["size"]
    return left


def number_rows(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Add ``slot``: gapless numbers from 0 within each group.

    Rows are numbered in runs of about 100,000, whose lengths then give each run its first number, so
    a large group is not gathered in one task.
    """
    largest = rows.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    runs = rows.withColumn("run", F.pmod(F.xxhash64(F.lit("run"), key), F.lit(1 + largest // ROWS_PER_RUN)))
    sizes = runs.groupBy(group, "run").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(group).orderBy("run")) - F.col("n")
    sizes = sizes.select(group, "run", before.alias("before"))
    within = F.row_number().over(Window.partitionBy(group, "run").orderBy(key))
    numbered = runs.withColumn("within", within).join(sizes, [group, "run"])
    return numbered.withColumn("slot", (F.col("before") + F.col("within") - 1).cast("long")).drop("run", "within", "before")


def assign_shards(documents: DataFrame, key: str, columns: list[str], target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """Add ``shard`` to documents, given either the bytes a shard should have or the number of shards.

    ``columns`` are the metadata that the tree may split on.  Texts are read once to weigh them and
    never shuffled; the shard follows from each row's own metadata.
    """
    checkpoint_root(documents.sparkSession)
    placed = positions(documents, key, columns)
    dimensions = [f"at_{i}" for i in range(len(columns))]
    weights = placed.select(text_size(F.col("text")).alias("size"), *dimensions).checkpoint()
    if shards is None:
        total = weights.agg(F.sum("size")).first()[0] or 0
        shards = max(1, round(total / target_bytes))
    tree = build_tree(weights, dimensions, shards)
    return placed.withColumn("shard", _leaf(tree).cast("int")).drop(*dimensions)


def write_shards(sharded: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write documents with a ``shard`` column as one folder of Parquet files for each shard.

    A shard is written by several tasks, each with about 100,000 of its rows.
    """
    largest = sharded.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    run = F.pmod(F.xxhash64(key), F.lit(1 + largest // ROWS_PER_RUN))
    sharded.repartition("shard", run).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, split by language, source and length."""
    documents = read_documents(spark, folder).select("doc_id", "lang", "source", "n_chars", "text")
    sharded = assign_shards(documents, "doc_id", ["lang", "source", "n_chars"], shards=24)
    rows = sharded.select(
        "doc_id", text_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard"
    )
    return number_rows(rows, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
