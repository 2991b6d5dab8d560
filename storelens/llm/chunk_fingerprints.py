"""Fingerprints of texts from content-defined chunks.

A gear hash over the last 32 bytes decides where a chunk ends, so an insertion moves only the
boundaries near it and the chunks behind it stay the same.  The cut rule is normalised: strict before the
usual chunk size and loose behind it, which keeps sizes close together.  A fingerprint is the set of
chunk digests with their lengths; how much of one text another contains follows from the digests
they share, weighted by length.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.text_arrays import BYTE_VALUES, read_documents, slices, span_hashes

SMALLEST, USUAL, LARGEST = 24, 64, 192
# Of the hash's upper bits: 7 must be zero before the usual size, 5 behind it.
STRICT, LOOSE = np.uint32(0xFE000000), np.uint32(0xF8000000)
WINDOW = 32
BLOCK_BYTES = 16 << 20
_GEAR = np.random.Generator(np.random.PCG64(5)).integers(0, 1 << 32, 256, dtype=np.uint32)


def fingerprints(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct chunks of each text, as uint64: 48 bits of digest, then 16 bits of length."""
    gap = bytes(WINDOW)
    data = np.frombuffer(gap.join(texts) + gap, dtype=np.uint8)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    begins = np.cumsum(sizes + WINDOW) - sizes - WINDOW
    gear = _GEAR[data]
    for i in range(WINDOW):  # nothing from another text counts
        gear[begins + sizes + i] = 0
    reach = 1
    while reach < WINDOW:
        gear[reach:] = gear[reach:] + (gear[:-reach] << np.uint32(reach))
        reach *= 2
    loose = np.flatnonzero((gear & LOOSE) == 0) + 1
    strict = loose[(gear[loose - 1] & STRICT) == 0]
    del gear
    loose, strict = np.append(loose, len(data) + LARGEST), np.append(strict, len(data) + LARGEST)
    at, ends, text = begins.copy(), begins + sizes, np.arange(len(texts))
    starts, stops, owners = [], [], []
    while True:
        open_texts = at < ends
        at, ends, text = at[open_texts], ends[open_texts], text[open_texts]
        if not len(at):
            break
        early = strict[np.searchsorted(strict, at + SMALLEST)]
        late = loose[np.searchsorted(loose, at + USUAL)]
        stop = np.minimum(np.where(early < at + USUAL, early, np.minimum(late, at + LARGEST)), ends)
        starts.append(at)
        stops.append(stop)
        owners.append(text)
        at = stop
    if not starts:
        return [np.zeros(0, np.uint64) for _ in texts]
    starts, stops, owners = (np.concatenate(x) for x in (starts, stops, owners))
    digests = span_hashes(BYTE_VALUES[data], starts, stops)
    chunks = digests & np.uint64(0xFFFFFFFFFFFF0000) | (stops - starts).astype(np.uint64)
    order = np.argsort(owners, kind="stable")
    parts = np.split(chunks[order], np.cumsum(np.bincount(owners, minlength=len(texts)))[:-1])
    return [np.unique(p) for p in parts]


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """Share of one text's chunks, by length, that the other has too; 1 for two empty texts."""
    lengths = part & np.uint64(0xFFFF)
    if not len(part):
        return float(not len(whole))
    return float(lengths[np.isin(part, whole, assume_unique=True)].sum() / lengths.sum())


def as_text(chunks: np.ndarray) -> str:
    """16 hexadecimal digits a chunk: 12 of digest, 4 of length."""
    return chunks.astype(">u8").tobytes().hex()


def in_turn(documents: DataFrame, key: str) -> DataFrame:
    """Rows (block, last, key, text) in which every document is followed by the next one by descending key.

    Blocks are ranges of keys with about equally many documents, 16 MB of text each on average.  The document
    behind a block's last one is repeated at its end, marked ``last``; the first follows the very last.
    """
    total = documents.agg(F.sum(F.octet_length("text")), F.max(key)).first()
    blocks = 1 + (total[0] or 0) // BLOCK_BYTES
    steps = [i / blocks for i in range(1, blocks)]
    found = documents.agg(F.percentile_approx(key, steps, 20 * blocks)).first()[0] if steps else []
    # A cut is the largest key of a lower block, and so the document behind the block above it.
    cuts = np.unique(np.array(found or [], dtype=np.int64))
    cuts = cuts[cuts < total[1]] if total[1] is not None else cuts
    kind = documents.schema[key].dataType.simpleString()

    def place(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                keys = part.column(key).to_numpy(zero_copy_only=False)
                block = np.searchsorted(cuts, keys, side="left")
                repeated = np.flatnonzero(np.isin(keys, cuts) | (keys == total[1]))
                behind = np.where(keys[repeated] == total[1], 0, block[repeated] + 1)
                rows = pa.array(np.append(np.arange(len(keys)), repeated))
                last = np.append(np.zeros(len(keys), bool), np.ones(len(repeated), bool))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(block, behind).astype(np.int32)), pa.array(last), part.column(key).take(rows), part.column("text").take(rows)],
                    names=["block", "last", key, "text"],
                )

    placed = documents.select(key, "text").mapInArrow(place, f"block int, last boolean, `{key}` {kind}, text string")
    return placed.repartition("block").sortWithinPartitions("block", "last", F.desc(key))


def compare_with_edits(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Fingerprint every text and a copy whose last third is replaced by the next document's beginning.

    ``key`` is a unique whole number; the next document is the one with the next smaller key, and
    the first one after the last.  Null texts are empty.  Columns: key, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next: how much of the text the edited text and
    the next document contain.
    """
    kind = documents.schema[key].dataType.simpleString()
    names = [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches):
        before = None  # the document that waits for the next one
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [(b, l, k, t or "") for b, l, k, t in zip(*(part.column(c).to_pylist() for c in ("block", "last", key, "text")))]
                prints = fingerprints([r[3].encode() for r in rows])
                both = ([before] if before else []) + list(zip(rows, prints))
                pairs = [(a, b) for a, b in zip(both, both[1:]) if not a[0][1]]
                before = both[-1]
                if not pairs:
                    continue
                edited = []
                for (row, _), (following, _) in pairs:
                    text, third = row[3], len(row[3]) // 3
                    edited.append((text[: len(text) - third] + following[3][:third]).encode())
                found = []
                for ((row, own), (_, other)), changed, text in zip(pairs, fingerprints(edited), edited):
                    digest = hashlib.sha256(text).hexdigest()
                    found.append((row[2], len(row[3]), digest, as_text(own), as_text(changed), containment(own, changed), containment(own, other)))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=names)

    schema = f"`{key}` {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_turn(documents, key).mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    return compare_with_edits(read_documents(spark, folder))
