"""Packing of tokenized documents into as few training sequences as possible.

Lengths of large pieces are rounded up within groups of equal count, which leaves few sizes.  For those, the
best mix of configurations (which sizes share a sequence) is found by linear programming with generated
columns.  Actual pieces then take the places of their sizes, and what is left is put where it fits best, the
small pieces last.

Tokenized texts are dealt to bins of about equal size, each packed by one task.  A bin fills about a thousand
sequences, of which at most the last few stay partly empty.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.text_arrays import Memo, read_documents, slices

CAPACITY = 4096
END_OF_TEXT = 1
BIN_BYTES = 16 << 20  # text of one task's pieces
SLICE_BYTES = 4 << 20  # text that is encoded at once
SIZES = 32  # lengths that large pieces are rounded up to
SMALL = 8  # a piece is small if so many of it fit into a sequence
LOOSE = 64  # a configuration is given up when more than this part of a sequence stays empty
# A run of text that begins with a word that the tokenizer takes whole, and what follows the word.
WORD = r"(?s)^(?P<word>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>(?:[!-&(-@\[-`{-~].*)?)$"


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def encoders(path: str) -> tuple[Memo, Memo]:
    """Token ids, 4 bytes each, of small-letter words and of other text; remembered from one task to the next."""
    tokenizer = load_tokenizer(path)
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(len(vocabulary), dtype=bool)
    ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(words: list[str]) -> list[bytes]:
        """Many words at a time, which costs less than one by one; each has one token that ends it."""
        found = []
        for ids in encode([" ".join(words[i : i + 100]) for i in range(0, len(words), 100)]):
            data, ends = ids.tobytes(), (4 * np.flatnonzero(ends_word[ids]) + 4).tolist()
            found += [data[begin:end] for begin, end in zip([0, *ends], ends)]
        return found

    return Memo(encode_words), Memo(lambda texts: [ids.tobytes() for ids in encode(texts)])


def encode_texts(texts: pa.Array, encoded: tuple[Memo, Memo]) -> list[np.ndarray]:
    """Token ids of each text.

    The tokenizer drops white space and never looks across it, takes capitals as small letters, and a word apart
    from the marks behind it.  So each distinct word, and each distinct rest of a run between white space, is
    looked up once, and its ids are copied to all its places.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    runs = split.flatten().dictionary_encode()
    found = pc.extract_regex(runs.dictionary, WORD)
    word = pc.fill_null(pc.utf8_lower(pc.struct_field(found, "word")), "").dictionary_encode()
    rest = pc.if_else(found.is_valid(), pc.struct_field(found, "rest"), runs.dictionary).dictionary_encode()
    known = [ids for part, memo in zip((word, rest), encoded) for ids in _known(part.dictionary.to_pylist(), memo)]

    # A run is two parts, of which either may be empty.
    parts = np.stack([word.indices.to_numpy(), rest.indices.to_numpy() + len(word.dictionary)], axis=1)
    places = parts[runs.indices.to_numpy()].ravel()
    sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
    starts = np.cumsum(sizes) - sizes
    ends = np.cumsum(sizes[places])
    taken = np.repeat(starts[places] - ends + sizes[places], sizes[places]) + np.arange(ends[-1] if len(ends) else 0)
    ids = np.frombuffer(b"".join(known), "<u4")[taken]
    return np.split(ids, np.insert(ends, 0, 0)[2 * np.cumsum(pc.list_value_length(split).to_numpy())][:-1])


def _known(strings: list[str], memo: Memo) -> list[bytes]:
    """What ``memo`` has for each distinct string; an empty one has no tokens."""
    found = iter(memo([s for s in strings if s]))
    return [next(found) if s else b"" for s in strings]


def best_configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations (pieces of each size in a sequence) and how often to use each whole time.

    They hold at most ``counts`` pieces of each size.  The linear program asks for the fewest sequences; its
    columns are generated by filling one sequence with the sizes that are dearest at the moment.
    """
    kinds = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    most = capacity // int(sizes.min())

    def dearest(prices: np.ndarray) -> np.ndarray:
        """The most valuable filling of a sequence, by the number of its pieces."""
        value, last = np.zeros(capacity + 1), []
        for _ in range(most):
            new, chosen = value.copy(), np.full(capacity + 1, -1)
            for kind in np.flatnonzero(prices > 0):
                offer = value[: -sizes[kind]] + prices[kind]
                better = offer > new[sizes[kind] :] + 1e-12
                new[sizes[kind] :][better], chosen[sizes[kind] :][better] = offer[better], kind
            last.append(chosen)
            value = new
        filling, room = np.zeros(kinds), capacity
        for chosen in reversed(last):
            if chosen[room] >= 0:
                filling[chosen[room]] += 1
                room -= sizes[chosen[room]]
        return filling

    amounts = np.linalg.solve(basis, counts.astype(float))
    for _ in range(20 * kinds):
        prices = np.linalg.solve(basis.T, np.ones(kinds))
        column = dearest(prices)
        if prices @ column <= 1 + 1e-9:
            break
        change = np.linalg.solve(basis, column)
        limits = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(np.argmin(limits))] = column
        amounts = np.maximum(np.linalg.solve(basis, counts.astype(float)), 0)
    return [(basis[:, i].astype(int), int(amounts[i] + 1e-6)) for i in range(kinds) if amounts[i] + 1e-6 >= 1]


class ByLength:
    """Numbers filed under whole lengths, taken out by the nearest length."""

    def __init__(self, capacity: int):
        self.filed: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.present = 0  # one bit per length

    def add(self, number: int, length: int) -> None:
        self.filed[length].append(number)
        self.present |= 1 << length

    def _take(self, length: int) -> tuple[int, int]:
        number = self.filed[length].pop()
        if not self.filed[length]:
            self.present ^= 1 << length
        return number, length

    def take_smallest(self, least: int) -> tuple[int, int] | None:
        """One with the smallest length of at least ``least``."""
        found = self.present >> least
        return self._take(least + (found & -found).bit_length() - 1) if found else None

    def take_largest(self, most: int) -> tuple[int, int] | None:
        """One with the largest length of at most ``most``."""
        found = self.present & ((2 << most) - 1)
        return self._take(found.bit_length() - 1) if found else None


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY, sizes: int = SIZES) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, given lengths from 1 to ``capacity``."""
    place, offset = np.full(len(lengths), -1), np.zeros(len(lengths), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    gaps = ByLength(capacity)
    sequences = 0

    large = order[lengths[order] * SMALL > capacity]
    if len(large):
        # Groups that share their greatest length are one size.
        groups = np.array_split(large, min(sizes, len(large)))
        tops, group = np.unique([lengths[g[0]] for g in groups], return_inverse=True)
        counts = np.bincount(group, [len(g) for g in groups]).astype(int)
        unused = ByLength(capacity)
        for piece in large.tolist():
            unused.add(piece, int(lengths[piece]))
        for filling, times in best_configurations(tops, counts, capacity):
            places = np.repeat(tops, filling)[::-1].tolist()
            for _ in range(times):
                gap, taken = capacity, []
                for number, top in enumerate(places, 1):
                    # The last place also takes what the others have left of theirs.
                    found = unused.take_largest(gap if number == len(places) else top)
                    if found:
                        taken.append((*found, capacity - gap))
                        gap -= found[1]
                if gap * LOOSE > capacity:  # rounding has cost too much here; these pieces fit better elsewhere
                    for piece, length, _ in taken:
                        unused.add(piece, length)
                    break
                for piece, _, at in taken:
                    place[piece], offset[piece] = sequences, at
                gaps.add(sequences, gap)
                sequences += 1

    for piece in order[place[order] < 0].tolist():
        found = gaps.take_smallest(int(lengths[piece]))
        if not found:
            found = sequences, capacity
            sequences += 1
        place[piece], offset[piece] = found[0], capacity - found[1]
        gaps.add(found[0], found[1] - int(lengths[piece]))
    return place, offset


def encode_pieces(documents: DataFrame, tokenizer_file: str, key: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Token ids of whole texts with an end token, cut into pieces of ``capacity``: key, piece, start, length, ids.

    Null counts as an empty text, of which the end token is left.  ids are little-endian unsigned 32-bit numbers.
    """

    def encode(batches):
        encoded = encoders(tokenizer_file)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                rows = []
                for name, ids in zip(part.column(key).to_pylist(), encode_texts(part.column("text"), encoded)):
                    ids = np.append(ids, np.uint32(END_OF_TEXT))
                    for number, start in enumerate(range(0, len(ids), capacity)):
                        piece = ids[start : start + capacity]
                        rows.append((name, number, start, len(piece), piece.tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = [key, "piece", "start", "length", "ids"]
    types = [None, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, "text").mapInArrow(encode, f"`{key}` {kind}, piece int, start long, length long, ids binary")


def pack_best_fit(documents: DataFrame, tokenizer_file: str, key: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Pack whole texts into few sequences of at most ``capacity`` tokens; only longer texts are cut.

    Returns one row per piece: key; piece, start, length: its number and place among its document's ids;
    sequence_id, offset: where it stands; ids.  Empty tables give no rows.
    """
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bins = size // BIN_BYTES + 1
    pieces = encode_pieces(documents, tokenizer_file, key, capacity).withColumn("bin", F.pmod(F.xxhash64(key, "piece"), F.lit(bins)))

    def pack(table: pa.Table) -> pa.Table:
        place, offset = pack_lengths(table["length"].to_numpy(), capacity)
        place += table["bin"][0].as_py() << 32
        return table.drop_columns("bin").append_column("sequence_id", pa.array(place)).append_column("offset", pa.array(offset))

    schema = pieces.drop("bin").schema.add("sequence_id", "long").add("offset", "long")
    return pieces.groupBy("bin").applyInArrow(pack, schema)


def densely_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in few sequences of at most 4096 tokens, with a checksum of each piece's ids.

    The tokenizer lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    packed = pack_best_fit(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
