"""Groups of near-duplicate documents: a join on the Jaccard similarity of word shingles.

Texts of equal words are reduced to one.  Banded MinHash values bring similar texts into common
buckets, and of buckets with the same texts one is kept.  Only texts that share a bucket are read again, once,
for their shingle sets: moving all texts between tasks takes more disk than all other steps.
In each bucket all texts are compared with one leader only, so a group of thousands of near copies costs
thousands of comparisons, not millions.  Such a comparison reads the MinHash values in steps and ends as soon
as the probability that the pair reaches the threshold falls below a tolerance; what remains is verified on the
whole shingle sets.  Texts that no leader links to the rest of their bucket are then compared with its members of
other groups by their whole sets, block against block inside a task, so that not even a dense bucket turns into
pairs of rows.  Similar texts are in one group then, and the links of a text are counted by comparing the whole
sets of all texts of its group, again block against block.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import count as numbers
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.text_arrays import gram_hashes, read_documents, slices, span_hashes, utf8, words
from storelens.session import checkpoint_root

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 24, 4  # a pair at 0.8 shares no bucket with a probability of 3 in a million
VALUES = BANDS * BAND_ROWS
STEP = 16
TOLERANCE = 1e-6
BLOCK_TEXTS = 256
# When links are counted, a block has about so many texts, and words.
COUNT_TEXTS, COUNT_WORDS = 4096, 1 << 20
RARE, COLUMNS = 32, 1024  # shingles of up to 32 texts are counted by pairs, others in matrices of 1024 columns
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(1 << 32, 1 << 63, VALUES, dtype=np.uint64) | np.uint64(1)


@lru_cache
def least_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest equal values of ``compared`` with which a pair may still reach the threshold.

    With every similarity equally likely beforehand, the probability of reaching it after m equal
    values is that of at most m successes in ``compared`` + 1 trials at the threshold.
    """
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= tolerance:
            return m
    return compared


def _min_hashes(grams: np.ndarray, first: np.ndarray) -> pa.Array:
    """MinHash values, 4 bytes each, of the texts whose shingles begin at ``first``."""
    values = np.empty((len(first), VALUES), dtype="<u4")
    for i, factor in enumerate(_FACTORS):
        values[:, i] = np.minimum.reduceat((grams * factor) >> np.uint64(32), first)
    return pa.array([v.tobytes() for v in values], pa.binary())


def signatures(documents: DataFrame, key: str) -> DataFrame:
    """key, words_a and words_b (128-bit hash of all words), n_words, and signature (MinHash values, 4 bytes each).

    Texts that are null or have no word are left out.
    """

    def sign(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                data, starts = utf8(part.column("text"))
                found = words(data, starts)
                some = np.flatnonzero(found.counts)
                if not len(some):
                    continue
                grams, n = gram_hashes(found, SHINGLE_WORDS)
                signature = _min_hashes(grams, (np.cumsum(n) - n)[some])
                whole = [span_hashes(h, found.first[:-1][some], found.first[1:][some]).view(np.int64) for h in (found.hashes, ~found.hashes * np.uint64(3))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(key).take(pa.array(some)).cast(pa.int64()), *map(pa.array, whole), pa.array(found.counts[some]), signature],
                    names=["id", "words_a", "words_b", "n_words", "signature"],
                )

    return documents.select(key, "text").mapInArrow(sign, "id long, words_a long, words_b long, n_words long, signature binary")


def _with_both(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """Add ``name`` of both ends to pairs (a, b)."""
    pairs = pairs.join(values.select(F.col("id").alias("a"), F.col(name).alias(f"{name}_a")), "a")
    return pairs.join(values.select(F.col("id").alias("b"), F.col(name).alias(f"{name}_b")), "b")


def _signature_array(column: pa.Array) -> np.ndarray:
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, dtype="<u4").reshape(-1, VALUES)


def prune(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) that may reach the threshold, by comparing their MinHash values in steps."""

    def compare(batches):
        for batch in batches:
            left, right = (_signature_array(batch.column(f"signature_{x}")) for x in "ab")
            still = np.arange(batch.num_rows)
            still = still[_may_reach(left, right, still, still)]
            yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(still)) for c in "ab"], names=["a", "b"])

    columns = _with_both(pairs, sets, "signature").select("a", "b", "signature_a", "signature_b")
    return columns.mapInArrow(compare, "a long, b long")


def _may_reach(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the pairs (left[a], right[b]) stay open after each step of values."""
    still, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for n in range(STEP, VALUES + 1, STEP):
        matches[still] += (left[a[still], n - STEP : n] == right[b[still], n - STEP : n]).sum(axis=1)
        still = still[matches[still] >= least_matches(n)]
    return still


def shingle_sets(texts: DataFrame) -> DataFrame:
    """signature, and shingles (sorted hashes of the distinct ones, 8 bytes each), of rows (id, text) that have words."""

    def shingles(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                grams, n = gram_hashes(words(*utf8(part.column("text"))), SHINGLE_WORDS)
                some = np.flatnonzero(n)
                if not len(some):
                    continue
                first = (np.cumsum(n) - n)[some]
                sets = [np.unique(x).tobytes() for x in np.split(grams, first[1:])]
                ids = part.column("id").take(pa.array(some))
                yield pa.RecordBatch.from_arrays([ids, _min_hashes(grams, first), pa.array(sets, pa.binary())], names=["id", "signature", "shingles"])

    return texts.select("id", "text").mapInArrow(shingles, "id long, signature binary, shingles binary")


def verify(pairs: DataFrame, sets: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs (a, b) whose shingle sets have a Jaccard similarity of the threshold or more."""

    def similar(batches):
        for batch in batches:
            good = []
            for left, right in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = np.concatenate([left, right])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                good.append(shared >= threshold * (len(both) - shared) - 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(good, pa.bool_()))

    return _with_both(pairs, sets, "shingles").select("a", "b", "shingles_a", "shingles_b").mapInArrow(similar, "a long, b long")


def link_blocks(members: DataFrame, sets: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links (a, b) between different groups of a bucket, from rows (bucket, id, group, apart).

    Texts marked ``apart`` are compared with all members of their bucket.  Both sides are dealt to blocks of
    about 256 texts, and each task compares one block with another.  A text on both sides is sent there once.
    A text gets one link to each group that it reaches there, which is all that connecting the groups takes.
    """
    blocks = lambda n: F.ceil(F.col(n) / BLOCK_TEXTS).cast("int")
    block = lambda n: F.pmod(F.hash("id"), blocks(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), blocks(n) - 1)
    pair = lambda a, b: F.struct(a.alias("from_block"), b.alias("to_block"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.col("apart").cast("int")).alias("m")).where("n > 1 and m > 0")
    rows = members.join(sizes, "bucket").withColumns({"own_from": F.when(F.col("apart"), block("m")).otherwise(-1), "own_to": block("n")})
    behind = F.transform(F.filter(every("m"), lambda i: i != F.col("own_from")), lambda i: pair(i, F.col("own_to")))
    ahead = F.transform(F.filter(every("n"), lambda i: F.col("apart")), lambda i: pair(F.col("own_from"), i))
    rows = rows.select("bucket", "id", "group", "own_from", "own_to", F.inline(F.concat(ahead, behind)))
    rows = rows.select("bucket", "from_block", "to_block", "id", "group", F.expr("own_from = from_block").alias("from"), F.expr("own_to = to_block").alias("to"))
    rows = rows.join(sets.select("id", "shingles"), "id")

    def compare(table: pa.Table) -> pa.Table:
        ids, groups = (table.column(c).to_numpy() for c in ("id", "group"))
        left, right = (np.flatnonzero(table.column(c).to_numpy()) for c in ("from", "to"))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        sizes = np.array([len(x) for x in sets])
        links = []
        if len(left) and len(right):
            for i, shared in zip(left, _shared_shingles(sets, left, right)):
                good = right[(shared >= threshold * (sizes[i] + sizes[right] - shared.astype(np.float64)) - 1e-9) & (groups[right] != groups[i])]
                _, one = np.unique(groups[good], return_index=True)
                links += [(min(ids[i], x), max(ids[i], x)) for x in ids[good[one]]]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return rows.groupBy("bucket", "from_block", "to_block").applyInArrow(compare, "a long, b long")


def components(links: DataFrame, rounds: int | None = None) -> DataFrame:
    """Connected groups of links (a, b), as (id, group): group is the smallest id that can be reached.

    In each round every id takes the smallest group among its neighbours and itself, and then that group's own
    group.  After a given number of ``rounds``, ids of one group are connected, but a large group may still be in parts.
    """
    ends = [F.struct(F.col(x).alias("id"), F.col(y).alias("other")) for x in "ab" for y in "ab"]
    both = links.select(F.inline(F.array(*ends))).distinct().checkpoint()
    groups = both.groupBy("id").agg(F.min("other").alias("group")).checkpoint()
    for done in numbers(1):
        near = both.join(groups.select(F.col("id").alias("other"), "group"), "other")
        taken = near.groupBy("id").agg(F.max(F.expr("if(id = other, group, null)")).alias("old"), F.min("group").alias("via"))
        new = taken.join(groups.select(F.col("id").alias("via"), "group"), "via").select("id", "old", "group").checkpoint()
        groups = new.select("id", "group")
        if done == rounds or new.where("old != group").isEmpty():
            return groups


def _shared_shingles(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each set of ``left`` has in common with each other set of ``right``.

    Shingles of few sets are counted pair by pair, the others by multiplying matrices of 0 and 1.
    """
    _, codes, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(codes, kind="stable")
    rows, codes = np.repeat(np.arange(len(sets)), [len(x) for x in sets])[order], codes[order]
    shared = np.zeros((len(left), len(right)), dtype=np.float32)  # whole numbers up to 16 million are exact

    in_left, in_right = np.full(len(sets), -1), np.full(len(sets), -1)
    in_left[left], in_right[right] = np.arange(len(left)), np.arange(len(right))
    rare = (times > 1) & (times <= RARE)
    few_rows, few = rows[rare[codes]], codes[rare[codes]]
    for step in range(1, min(RARE, times.max())):
        same = np.flatnonzero(few[step:] == few[:-step])
        one, two = few_rows[same], few_rows[same + step]
        for a, b in ((in_left[one], in_right[two]), (in_left[two], in_right[one])):
            both = (a >= 0) & (b >= 0)
            np.add.at(shared, (a[both], b[both]), 1)

    often = times > RARE
    rows, codes = rows[often[codes]], (np.cumsum(often) - 1)[codes[often[codes]]]
    for first in range(0, int(often.sum()), COLUMNS):
        part = slice(*np.searchsorted(codes, [first, first + COLUMNS]))
        held = np.zeros((len(sets), min(COLUMNS, int(often.sum()) - first)), dtype=np.float32)
        held[rows[part], codes[part] - first] = 1
        shared += held[left] @ held[right].T
    return shared


def count_links(groups: DataFrame, sets: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Documents with other words that are similar to each text, as (id, linked), from rows (id, group, copies, n_words).

    All texts of a group are compared, each pair once.  A group is dealt to blocks that fit in memory, and
    each task compares two blocks and returns one sum per text, so the pairs never become rows.
    """
    blocks = F.ceil(F.greatest(F.count("*") / COUNT_TEXTS, F.sum("n_words") / COUNT_WORDS))
    sizes = groups.groupBy("group").agg(F.least(blocks, F.count("*")).cast("int").alias("blocks"))
    rows = groups.join(sizes, "group").withColumn("block", F.pmod(F.hash("id"), "blocks"))
    rows = sets.select("id", "shingles").join(rows, "id")
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "copies", "shingles")

    def count(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        sizes = np.array([len(x) for x in sets])
        copies, block = (table.column(c).to_numpy() for c in ("copies", "block"))
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        linked = np.zeros(len(sets), dtype=np.int64)
        if len(left) and len(right):
            for i, shared in zip(left, _shared_shingles(sets, left, right)):
                shared = shared.astype(np.float64)
                similar = right[shared >= threshold * (sizes[i] + sizes[right] - shared) - 1e-9]
                similar = similar[similar != i]
                linked[i] += copies[similar].sum()
                if low != high:
                    linked[similar] += copies[i]
        return pa.table({"id": table.column("id"), "linked": pa.array(linked)})

    found = rows.groupBy("group", "low", "high").applyInArrow(count, "id long, linked long")
    return found.groupBy("id").agg(F.sum("linked").alias("linked"))


def similar_groups(documents: DataFrame, key: str = "doc_id", count: bool = True) -> DataFrame:
    """Near-duplicate groups of documents, by shingles of five words and a similarity of 0.8 or more.

    ``key`` is a unique whole number.  Returns one row per document: key; class_id, the smallest key
    of its group, in which every document is linked to another; n_links, the number of documents
    similar to it, copies of its words included (left out unless ``count``).  A text without words is
    similar to nothing.
    """
    checkpoint_root(documents.sparkSession)
    signed = signatures(documents, key).checkpoint()
    copies = signed.groupBy("words_a", "words_b").agg(F.min("id").alias("text_id"), F.count("*").alias("copies"), F.max("n_words").alias("n_words"))
    copies = copies.checkpoint()
    nodes = signed.join(copies.select(F.col("text_id").alias("id")), "id", "left_semi").select("id", "signature")

    width = 4 * BAND_ROWS
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 1 + width * i, width)) for i in range(BANDS)])
    members = nodes.select("id", F.explode(bands).alias("bucket"))
    turned = F.col("id").bitwiseXOR(F.xxhash64("bucket"))  # another leader in each bucket
    mark = F.xxhash64("id")
    marks = [F.sum(mark.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"), F.sum(F.shiftrightunsigned(mark, 32)).alias("high")]
    buckets = members.groupBy("bucket").agg(F.min(turned).alias("leader"), F.count("*").alias("n"), *marks).where("n > 1")
    buckets = buckets.groupBy("n", "low", "high").agg(F.min(F.struct("bucket", "leader")).alias("one")).select("one.*")
    leaders = buckets.select("bucket", F.col("leader").bitwiseXOR(F.xxhash64("bucket")).alias("leader"))
    members = members.join(leaders, "bucket").checkpoint()
    texts = documents.select(F.col(key).cast("long").alias("id"), "text")
    sets = shingle_sets(texts.join(members.select("id").distinct(), "id", "left_semi")).checkpoint()

    pair = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    led = members.where("id != leader").select(*pair("id", "leader")).distinct()
    linked = verify(prune(led, sets), sets).checkpoint()

    # Groups of one bucket that no leader has linked may still have similar texts.
    group = components(linked, rounds=1)
    known = members
    for end in ("id", "leader"):
        known = known.join(group.select(F.col("id").alias(end), F.col("group").alias(f"{end}_group")), end, "left")
    own, leading = F.coalesce("id_group", "id"), F.coalesce("leader_group", "leader")
    known = known.where("id != leader").select("bucket", "id", own.alias("group"), (own != leading).alias("apart")).checkpoint()
    links = linked.union(link_blocks(known, sets))

    groups = components(links)
    texts = copies.join(groups.withColumnRenamed("id", "text_id"), "text_id", "left").withColumn("class_id", F.coalesce("group", "text_id"))
    columns = {"class_id": F.coalesce("class_id", key)}
    if count:
        linked = count_links(groups.join(copies.select(F.col("text_id").alias("id"), "copies", "n_words"), "id"), sets)
        texts = texts.join(linked.withColumnRenamed("id", "text_id"), "text_id", "left")
        texts = texts.withColumn("n_links", F.coalesce("linked", F.lit(0)) + F.col("copies") - 1)
        columns["n_links"] = F.coalesce("n_links", F.lit(0))
    found = signed.select("id", "words_a", "words_b").join(texts.select("words_a", "words_b", *columns), ["words_a", "words_b"])
    found = found.select(F.col("id").alias(key), *columns)
    rest = documents.select(F.col(key).cast("long").alias(key)).join(found, key, "left")
    return rest.select(key, *[value.alias(name) for name, value in columns.items()])


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of links of every document."""
    return similar_groups(read_documents(spark, folder))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id."""
    repeated = similar_groups(documents, count=False).where("doc_id != class_id")
    return documents.join(repeated, "doc_id", "left_anti")
