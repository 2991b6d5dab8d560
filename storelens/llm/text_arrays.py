"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

The functions run inside Spark tasks on slices of an Arrow batch, so memory is bounded by the
slice (or by a single text, where one text is larger than a slice).  A word is a maximal run of
ASCII letters and digits and non-ASCII characters; A-Z count as a-z.  Equal words have equal
64-bit hashes in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[48:58] = IN_WORD[65:91] = IN_WORD[97:123] = IN_WORD[128:] = True
BYTE_VALUES = np.random.Generator(np.random.PCG64(20240501)).integers(1, 1 << 63, 256, dtype=np.uint64)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with up to ``max_bytes`` of text; a longer text stands alone."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    first, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if held + size > max_bytes and row > first:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += size
    yield batch.slice(first)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, each followed by a newline, and where each begins.

    The second array has one entry more than there are texts; null counts as empty.
    """
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    texts = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of ``values`` (uint64); equal spans hash alike wherever they stand."""
    size = 1 << max(10, len(values).bit_length())
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, size)[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])


@dataclass
class Words:
    """Words of the texts of one slice, in order.

    starts, ends: byte places; hashes: uint64; counts: words of each text; first: the index of
    each text's first word, with the number of all words at the end.
    """

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    first: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def words(data: np.ndarray, text_starts: np.ndarray) -> Words:
    """Find and hash the words of the texts that :func:`utf8` returns."""
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[1:] = IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[0::2], edges[1::2]
    first = np.searchsorted(starts, text_starts)
    return Words(starts, ends, span_hashes(BYTE_VALUES[LOWER[data]], starts, ends), np.diff(first), first)


def gram_hashes(found: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words, in order, and how many runs each text has.

    A text with fewer than ``k`` words, but with any, has one run of all its words.
    """
    n = np.where(found.counts >= k, found.counts - k + 1, np.minimum(found.counts, 1))
    starts = np.repeat(found.first[:-1] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    ends = np.minimum(starts + k, np.repeat(found.first[1:], n))
    return span_hashes(found.hashes, starts, ends), n


def read_documents(spark, folder: str):
    return spark.read.parquet(f"{folder}/documents.parquet")


class Memo:
    """Remembers what a function returns for short strings; it is called with many new ones at once.

    The function returns no None.  When ``entries`` strings are known, those not asked for again are forgotten
    by and by.
    """

    def __init__(self, compute: Callable[[list[str]], list], entries: int = 300_000, longest: int = 64):
        self.compute, self.entries, self.longest = compute, entries, longest
        self.known: dict = {}
        self.older: dict = {}

    def __call__(self, strings: list[str]) -> list:
        """The result for each string."""
        found = list(map(self.known.get, strings))
        missing = [i for i, result in enumerate(found) if result is None]
        if missing:
            new = {strings[i] for i in missing}
            if len(self.known) + len(new) > self.entries:
                self.older, self.known = self.known, {}
            results = {s: self.older[s] for s in new if s in self.older}
            new = [s for s in new if s not in results]
            results.update(zip(new, self.compute(new)))
            self.known.update((s, result) for s, result in results.items() if len(s) <= self.longest)
            for i in missing:
                found[i] = results[strings[i]]
        return found
