"""Texts within a few edits of each other, found through an index of deletions.

If two texts are at most ``k`` edits apart, then in the first or the second half of the shorter one at most
``k // 2`` edits fall.  Two strings with so few edits between them become equal when each loses as many characters.
So the index holds the halves of every text with up to ``k // 2`` characters left out, and texts that share
an entry are compared.  For three edits that is one entry per character, not one per triple of characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_deletions(texts: Column, depth: int) -> Column:
    """An array of texts, together with all that they become when up to ``depth`` characters are left out."""
    for _ in range(depth):
        def shorter(text: Column) -> Column:
            places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array().cast("array<int>"))
            return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))

        texts = F.array_union(texts, F.flatten(F.transform(texts, shorter)))
    return texts


def similar_texts(texts: DataFrame, col: str, max_edits: int) -> DataFrame:
    """Pairs of different texts at most ``max_edits`` edits apart, as (a, b, edits), in both directions.

    An edit inserts, deletes or replaces one code point.  ``col`` holds distinct texts; nulls pair with nothing.
    """
    depth = max_edits // 2
    text, size = F.col("text"), F.char_length("text")
    known = texts.where(F.col(col).isNotNull()).select(F.col(col).alias("text"))

    def entries(side: str, shorter_size: Column, half_size: Column) -> Column:
        half = F.substr(text, F.lit(1), half_size) if side == "head" else F.substr(text, size - half_size + 1, half_size)
        return F.transform(with_deletions(F.array(half), depth), lambda v: F.xxhash64(shorter_size, F.lit(side), v))

    def halves(n: Column) -> dict[str, Column]:
        head = F.floor(n / 2).cast("int")
        return {"head": head, "tail": n - head}

    own = F.array_union(*[entries(side, size, n) for side, n in halves(size).items()])
    index = known.select(F.col("text").alias("a"), F.explode(own).alias("entry"))
    sizes = F.sequence(F.greatest(size - max_edits, F.lit(0)), size)
    longer = known.select("text", F.explode(sizes).alias("n"))
    near = [
        entries(side, F.col("n"), F.greatest(F.least(n + shift, size), F.lit(0)))
        for side, n in halves(F.col("n")).items()
        for shift in range(-depth, depth + 1)
    ]
    asked = longer.select(F.col("text").alias("b"), F.explode(F.array_distinct(F.flatten(F.array(*near)))).alias("entry"))
    pairs = asked.join(index, "entry").where("a != b").select("a", "b").distinct()
    pairs = pairs.withColumn("edits", F.levenshtein("a", "b", max_edits)).where("edits >= 0")
    return pairs.union(pairs.select("b", "a", "edits")).distinct()
