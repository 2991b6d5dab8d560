"""Benchmark passages inside training documents, found through a positional inverted index.

The index holds, for every document, where each benchmark word stands.  It is stored once; the
frequencies of the words over all documents come from it.  A benchmark window of 13 words is then
looked up from its rarest word: the places of that word, moved by its offset in the window, are
intersected with those of the next rarest word, and so on, until the phrase is proven or refuted.

A window may also stand there with a few words changed, added or left out.  It is cut into one run of words
more than that, so one run at least is unchanged: runs are looked up like phrases, and the other
words of the window are then looked for near their places.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.text_arrays import read_documents, slices, utf8, words
from storelens.session import checkpoint_root

WINDOW = 13
# The benchmark is searched in blocks of about so many bytes, each of which is sent to every task.
BLOCK_BYTES = 2_000_000


@dataclass
class Windows:
    """Distinct windows of a block of benchmark items.

    vocabulary: sorted hashes of the block's words; terms: a row of vocabulary indices for each
    window, -1 behind the end of a short one; sizes: words of each window; items, item_of: names of
    the items, and (window, item) pairs sorted by window.
    """

    vocabulary: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    items: list[str | None]
    item_of: np.ndarray


def benchmark_windows(items: pd.DataFrame, window: int = WINDOW) -> Windows:
    """Windows of rows (item_id as text, text).  An item shorter than a window is one window; texts without words have none."""
    data, starts = utf8(pa.array(items.text, pa.string()))
    found = words(data, starts)
    vocabulary, codes = np.unique(found.hashes, return_inverse=True)
    n = np.where(found.counts >= window, found.counts - window + 1, np.minimum(found.counts, 1))
    of_item = np.repeat(np.arange(len(n)), n)
    begins = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(found.first[:-1], n)
    at = begins[:, None] + np.arange(window)
    inside = at < found.first[1:][of_item][:, None]
    terms = np.where(inside, codes[np.where(inside, at, 0)] if len(codes) else 0, -1)
    terms, of_window = np.unique(terms, axis=0, return_inverse=True)
    names = [None if pd.isna(x) else x for x in items.item_id]
    pairs = np.unique(np.stack([of_window.ravel(), of_item], 1), axis=0) if len(of_item) else np.zeros((0, 2), int)
    return Windows(vocabulary, terms.astype(np.int32), (terms >= 0).sum(axis=1), names, pairs)


def positional_index(documents: DataFrame, key: str, vocabulary: np.ndarray) -> DataFrame:
    """Where the words of ``vocabulary`` stand in each text.

    One row per document: key, n_words (all words), terms (ascending indices into the vocabulary),
    frequencies (of each of them), positions (word places, grouped in the order of terms).
    """
    kind = documents.schema[key].dataType.simpleString()

    def index(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                data, starts = utf8(part.column("text"))
                found = words(data, starts)
                code = np.searchsorted(vocabulary, found.hashes)
                known = np.flatnonzero(vocabulary[np.minimum(code, len(vocabulary) - 1)] == found.hashes) if len(vocabulary) else np.zeros(0, int)
                text = found.texts[known]
                posting = text * max(len(vocabulary), 1) + code[known]
                order = np.argsort(posting, kind="stable")
                lists, frequency = np.unique(posting[order], return_counts=True)
                position = (known - found.first[text])[order]
                per_text = np.bincount(lists // max(len(vocabulary), 1), minlength=len(found.counts))
                offsets = pa.array(np.append(0, np.cumsum(per_text)).astype(np.int32))
                places = pa.array(np.append(0, np.cumsum(np.bincount(text, minlength=len(found.counts)))).astype(np.int32))
                term = (lists % max(len(vocabulary), 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(key),
                        pa.array(found.counts.astype(np.int64)),
                        pa.ListArray.from_arrays(offsets, pa.array(term)),
                        pa.ListArray.from_arrays(offsets, pa.array(frequency.astype(np.int32))),
                        pa.ListArray.from_arrays(places, pa.array(position.astype(np.int32))),
                    ],
                    names=[key, "n_words", "terms", "frequencies", "positions"],
                )

    schema = f"`{key}` {kind}, n_words long, terms array<int>, frequencies array<int>, positions array<int>"
    return documents.select(key, "text").mapInArrow(index, schema)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(column.offsets.to_numpy())
    return column.flatten().to_numpy(zero_copy_only=False), lengths


def _ranges(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(begins - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def changes_allowed(words: np.ndarray | int) -> np.ndarray | int:
    """How many words of a window may be changed, added or left out in a near match: a quarter."""
    return words // 4


def _runs(windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of words, one of which any near match of a window holds, and where they stand.

    The first array has a row of vocabulary indices for each run, -1 behind the end of a short one; the second
    rows of (run, window, offset), sorted.
    """
    allowed = changes_allowed(windows.sizes)
    whole = np.flatnonzero(allowed)
    if not len(whole):
        return np.zeros((0, 1), int), np.zeros((0, 3), int)
    n = allowed[whole] + 1
    window, part = np.repeat(whole, n), _ranges(np.zeros(len(n), int), n)
    size, parts = windows.sizes[window], np.repeat(n, n)
    begin, end = part * size // parts, (part + 1) * size // parts
    at = begin[:, None] + np.arange((end - begin).max(initial=1))
    inside = at < end[:, None]
    terms = np.where(inside, windows.terms[window[:, None], np.where(inside, at, 0)], -1)
    runs, of_run = np.unique(terms, axis=0, return_inverse=True)
    places = np.stack([of_run.ravel(), window, begin], 1)
    return runs, places[np.lexsort(places.T[::-1])]


def find_phrases(index: DataFrame, key: str, windows: Windows, counts: np.ndarray) -> DataFrame:
    """Documents that hold windows, as (key, spans, items, near_items).

    spans: array of (first_word, end_word), the merged places of whole windows; items: names of the
    items they come from; near_items: items of which a window of four words or more stands there with up to a
    quarter of its words changed, added or left out.  All such windows are found; as the words that are left may
    each be off their place by as many words, one with some of them swapped can be found too.  Documents
    with none of these are left out.
    """
    kind = index.schema[key].dataType.simpleString()
    gap = np.iinfo(np.int64).max

    def rarest_first(terms: np.ndarray) -> np.ndarray:
        frequency = np.where(terms >= 0, counts[terms], gap)
        frequency[frequency == 0] = gap - 1  # a word that no document has leads to no place
        return np.argsort(frequency, axis=1, kind="stable").astype(np.int8)  # gaps last

    offsets = rarest_first(windows.terms)
    runs, run_places = _runs(windows)
    run_offsets, run_from = rarest_first(runs), np.searchsorted(run_places[:, 0], np.arange(len(runs) + 1))
    width = windows.terms.shape[1]
    pairs_from = np.searchsorted(windows.item_of[:, 0], np.arange(len(windows.terms) + 1))

    def items_of(text: np.ndarray, window: np.ndarray) -> dict[int, list[str]]:
        """Sorted item names of each text, from pairs of text and window."""
        text, window = np.unique(np.stack([text, window], 1), axis=0).T if len(text) else (text, window)
        n = pairs_from[window + 1] - pairs_from[window]
        item = windows.item_of[_ranges(pairs_from[window], n), 1]
        found: dict[int, set[str]] = {}
        for a, b in zip(np.repeat(text, n).tolist(), item.tolist()):
            found.setdefault(a, set()).add(windows.items[b])
        return {a: sorted(names - {None}) for a, names in found.items()}

    def search(batches):
        for batch in batches:
            size = batch.column("n_words").to_numpy() + 2 * width  # room between texts, so no window crosses
            base = np.append(0, np.cumsum(size))
            term, lists = _flat(batch.column("terms"))
            times, _ = _flat(batch.column("frequencies"))
            position, held = _flat(batch.column("positions"))
            token = np.repeat(term, times)
            place = np.repeat(base[:-1], held) + position
            tokens = np.full(base[-1] + width, -2, dtype=np.int32)
            tokens[place] = token
            order = np.lexsort((place, token))
            postings, begins = place[order], np.searchsorted(token[order], np.arange(len(counts) + 1))
            keyed = token[order].astype(np.int64) * (base[-1] + 1) + postings

            def whole(terms: np.ndarray, offsets: np.ndarray):
                """Where each row of terms stands as it is, as blocks of (row, start)."""
                rarest = terms[np.arange(len(terms)), offsets[:, 0]]
                n = begins[rarest + 1] - begins[rarest]
                todo = np.flatnonzero(n)
                for some in np.split(todo, np.flatnonzero(np.diff(np.cumsum(n[todo]) // 1_000_000)) + 1) if len(todo) else []:
                    row = np.repeat(some, n[some])
                    start = postings[_ranges(begins[rarest[some]], n[some])] - offsets[row, 0]
                    for rank in range(terms.shape[1]):
                        offset = offsets[row, rank]
                        wanted = terms[row, offset]
                        good = (wanted < 0) | ((start >= 0) & (tokens[start + offset] == wanted))
                        row, start = row[good], start[good]
                    yield row, start

            def nearly_whole(window: np.ndarray, start: np.ndarray):
                """Which of the windows have enough of their words near their places."""
                allowed = changes_allowed(windows.sizes[window])
                missed = np.zeros(len(window), dtype=int)
                for rank in range(width):
                    offset = offsets[window, rank]
                    term = windows.terms[window, offset].astype(np.int64)
                    lowest = term * (base[-1] + 1) + np.maximum(start + offset - allowed, 0)
                    highest = term * (base[-1] + 1) + start + offset + allowed
                    at = np.searchsorted(keyed, lowest)
                    missed += (term >= 0) & ~((at < len(keyed)) & (keyed[np.minimum(at, len(keyed) - 1)] <= highest))
                    good = missed <= allowed
                    window, start, allowed, missed = window[good], start[good], allowed[good], missed[good]
                return window, start

            exact = list(whole(windows.terms, offsets))
            near = [(np.zeros(0, int), np.zeros(0, int))]
            for run, start in whole(runs, run_offsets):
                if not len(run):
                    continue
                n = run_from[run + 1] - run_from[run]
                for some in np.split(np.arange(len(run)), np.flatnonzero(np.diff(np.cumsum(n) // 1_000_000)) + 1):
                    place = _ranges(run_from[run[some]], n[some])
                    found = np.stack([run_places[place, 1], np.repeat(start[some], n[some]) - run_places[place, 2]], 1)
                    near.append(nearly_whole(*np.unique(found, axis=0).T))
            window, start = (np.concatenate(x) for x in zip((np.zeros(0, int), np.zeros(0, int)), *exact))
            covered = np.zeros(len(tokens) + 1, dtype=np.int64)
            np.add.at(covered, start, 1)
            np.add.at(covered, start + windows.sizes[window], -1)
            edges = np.flatnonzero(np.diff(np.append(0, np.cumsum(covered) > 0).astype(np.int8)))
            first, end = edges[0::2], edges[1::2]
            text_of = lambda places: np.searchsorted(base, places, side="right") - 1
            spans: dict[int, list] = {}
            for text, a, b in zip(text_of(first).tolist(), first.tolist(), end.tolist()):
                spans.setdefault(text, []).append({"first_word": int(a - base[text]), "end_word": int(b - base[text])})
            items = items_of(text_of(start), window)
            near_window, near_start = (np.concatenate(x) for x in zip(*near))
            # The first words of a near match may be missing, so it can begin ahead of its text.
            nearly = items_of(text_of(near_start + 2 * changes_allowed(windows.sizes[near_window])), near_window)
            rows = sorted(items.keys() | nearly.keys())
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(key).take(pa.array(rows)),
                        pa.array([spans.get(r, []) for r in rows], pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32())]))),
                        pa.array([items.get(r, []) for r in rows], pa.list_(pa.string())),
                        pa.array([sorted(set(nearly.get(r, [])) - set(items.get(r, []))) for r in rows], pa.list_(pa.string())),
                    ],
                    names=[key, "spans", "items", "near_items"],
                )

    schema = f"`{key}` {kind}, spans array<struct<first_word:int,end_word:int>>, items array<string>, near_items array<string>"
    return index.mapInArrow(search, schema)


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """Overlap of every document with the benchmark items (item_id, text).

    Returns one row per document: key (unique), n_words, n_hit (words inside a benchmark window),
    items and near_items (sorted names).  Null texts have no words.  Items without an id
    mark words but are not listed.  A large benchmark is searched in blocks, each with an index of its own.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    sizes, parts = None, []
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()
        windows = benchmark_windows(items, window)
        index = positional_index(documents, key, windows.vocabulary).checkpoint()
        sizes = index.select(key, "n_words") if sizes is None else sizes
        if len(windows.terms):
            parts.append(find_phrases(index, key, windows, _frequencies(index, len(windows.vocabulary))))
    if not parts:
        none = F.array().cast("array<string>")
        return sizes.select(key, "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("items"), none.alias("near_items"))
    hits = parts[0]
    for part in parts[1:]:
        hits = hits.unionByName(part)
    spans = F.array_sort(F.flatten(F.collect_list("spans")))
    hits = hits.groupBy(key).agg(
        spans.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("near_items")))).alias("near_items"),
    )
    # words covered by spans that may overlap across blocks: each adds what lies behind the furthest end so far
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    add = lambda seen, span: F.struct(
        (seen.n + F.greatest(F.lit(0), span.end_word - F.greatest(seen.reach, span.first_word))).alias("n"),
        F.greatest(seen.reach, span.end_word).alias("reach"),
    )
    hits = hits.withColumn("n_hit", F.aggregate("spans", start, add, lambda seen: seen.n.cast("long")))
    none = F.array().cast("array<string>")
    return sizes.join(hits, key, "left").select(
        key, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"),
    )


def _frequencies(index: DataFrame, size: int) -> np.ndarray:
    """How often each word of the vocabulary stands in all documents."""

    def count(batches):
        totals = np.zeros(size, dtype=np.int64)
        for batch in batches:
            term, _ = _flat(batch.column("terms"))
            totals += np.bincount(term, _flat(batch.column("frequencies"))[0], size).astype(np.int64)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"term": seen.astype(np.int32), "n": totals[seen]})

    counts = np.zeros(size, dtype=np.int64)
    found = index.select("terms", "frequencies").mapInArrow(count, "term int, n long")
    found = found.groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts[found.term] = found.n
    return counts


def _contaminated(overlap: DataFrame):
    return (overlap.n_hit > 0) & (20 * overlap.n_hit >= overlap.n_words)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its benchmark overlap; contaminated when a twentieth of its words or more are hit."""
    overlap = benchmark_overlap(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return overlap.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        _contaminated(overlap).alias("contaminated"), "near_items",
    )


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth of the words stand in benchmark windows."""
    overlap = benchmark_overlap(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return documents.join(overlap.where(_contaminated(overlap)), "doc_id", "left_anti")
