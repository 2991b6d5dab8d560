"""Packing of tokenized documents into training sequences of several context sizes.

Every document becomes whole windows of the longest context and one tail.  Tails go to the tier of
the smallest context that holds them.  Each tier packs its own tails; the gap behind a tail is
filled from shorter tiers, with the largest piece that fits, and at last by cutting one.  Sequences
of a context size are dealt to step groups of equal token count and nearly equal attention cost.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_right, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.text_arrays import read_documents, slices

CONTEXTS = (128, 256, 512, 1024)
END_OF_TEXT = 0
STEP_TOKENS = 65_536
SPECIAL_TOKENS = {"<|endoftext|>": 50256}  # one token wherever a text holds it
# Where byte-level BPE splits a text before it merges: contractions, words with a leading space, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


@lru_cache(maxsize=2)
def load_encoding(path: str):
    """The byte-level BPE whose tokens a rank file lists: one a line, in base 64, with its id."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@lru_cache(maxsize=2)
def load_space_encoding(path: str):
    """The same tokens for text that is all white space, and so needs no look at what follows."""
    import tiktoken

    return tiktoken.Encoding("white space", pat_str=r"\s+", mergeable_ranks=load_encoding(path)._mergeable_ranks, special_tokens={})


def encode_text(path: str, text: str) -> np.ndarray:
    """Token ids of a text, special tokens included.

    The splitting pattern looks ahead from white space, and gives up on very long runs of it.  Those are encoded
    on their own: all of a run but its last character, which belongs to what follows, or all of it at the end of
    the text or before a special token.
    """
    encoding, parts, begin = load_encoding(path), [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end()
        if end < len(text) and not text.startswith(tuple(SPECIAL_TOKENS), end):
            end -= 1
        parts += [encoding.encode_to_numpy(text[begin : run.start()], allowed_special="all"), load_space_encoding(path).encode_to_numpy(text[run.start() : end])]
        begin = end
    parts.append(encoding.encode_to_numpy(text[begin:], allowed_special="all"))
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


class Packer:
    """Packs the pieces (key, start, ids, document tokens) of one task into sequences."""

    def __init__(self, contexts: tuple[int, ...], waiting: int = 2048):
        self.contexts, self.waiting = sorted(contexts), waiting
        self.sizes: list[int] = []  # of the waiting tails, ascending
        self.tails: dict[int, list[tuple]] = {}

    def add(self, key, ids: np.ndarray):
        """Yield the whole windows of a document and keep its tail."""
        longest = self.contexts[-1]
        whole = len(ids) // longest * longest
        for start in range(0, whole, longest):
            yield longest, [(key, start, ids[start : start + longest], len(ids))]
        if whole < len(ids):
            self._wait((key, whole, ids[whole:].copy(), len(ids)))
        if len(self.sizes) >= 2 * self.waiting:
            yield from self.pack(self.waiting)

    def _wait(self, piece: tuple) -> None:
        insort(self.sizes, len(piece[2]))
        self.tails.setdefault(len(piece[2]), []).append(piece)

    def _take(self, index: int) -> tuple:
        return self.tails[self.sizes.pop(index)].pop()

    def pack(self, leave: int = 0):
        """Yield sequences as (context size, pieces) until ``leave`` tails wait.

        Only the last sequence of a task can lack pieces to fill it; it is cut at powers of two.
        """
        while len(self.sizes) > leave:
            pieces = [self._take(-1)]
            context = next(c for c in self.contexts if c >= len(pieces[0][2]))
            gap = context - len(pieces[0][2])
            while gap and self.sizes:
                fits = bisect_right(self.sizes, gap)
                if fits:
                    piece = self._take(fits - 1)
                else:
                    key, start, ids, n = self._take(0)
                    piece = (key, start, ids[:gap], n)
                    self._wait((key, start + gap, ids[gap:], n))
                pieces.append(piece)
                gap -= len(piece[2])
            if not gap:
                yield context, pieces
                continue
            left = context - gap
            while left:
                size = 1 << left.bit_length() - 1
                part, need = [], size
                while need:
                    key, start, ids, n = pieces.pop(0)
                    part.append((key, start, ids[:need], n))
                    if len(ids) > need:
                        pieces.insert(0, (key, start + need, ids[need:], n))
                    need -= min(need, len(ids))
                yield size, part
                left -= size


def step_groups(sequences, step_tokens: int, groups: int = 4):
    """Deal sequences of one context size to groups of ``step_tokens`` tokens, as (number, context, pieces).

    ``groups`` groups are filled at a time, costliest sequences first and in turning order, so that
    their sums of squared piece lengths are alike.
    """
    held: dict[int, list] = {}
    number = 0

    def deal(context: int, waiting: list):
        nonlocal number
        per_group = max(1, step_tokens // context)
        n = max(1, -(-len(waiting) // per_group))
        waiting.sort(key=lambda pieces: -sum(len(p[2]) ** 2 for p in pieces))
        for place, pieces in enumerate(waiting):
            turn, at = divmod(place, n)
            yield number + (at if turn % 2 == 0 else n - 1 - at), context, pieces
        number += n

    for context, pieces in sequences:
        waiting = held.setdefault(context, [])
        waiting.append(pieces)
        if len(waiting) == groups * max(1, step_tokens // context):
            yield from deal(context, held.pop(context))
    for context, waiting in held.items():
        yield from deal(context, waiting)


def pack_documents(
    documents: DataFrame, tokenizer_file: str, key: str = "doc_id", contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = STEP_TOKENS
) -> DataFrame:
    """Tokenize whole texts and pack them; one row per piece of a document.

    Columns: key; start, length: the piece's place among its document's ids; doc_tokens: all of
    them, an end token (id 0) included, so an empty or null text has one; sequence_id, offset: where the piece
    stands; context: the length of that sequence, a power of two or the longest context; step_group;
    ids: the tokens, as little-endian unsigned 32-bit numbers.

    Each task packs its own documents, so no text is shuffled.  Sequence and group numbers begin
    with the number of the task's partition.
    """
    kind = documents.schema[key].dataType

    def pack(batches):
        packer = Packer(contexts)
        base = TaskContext.get().partitionId() << 36

        def sequences():
            for batch in batches:
                for part in slices(batch, "text"):
                    for name, text in zip(part.column(key).to_pylist(), part.column("text").to_pylist()):
                        ids = encode_text(tokenizer_file, text or "")
                        yield from packer.add(name, np.append(ids, np.uint32(END_OF_TEXT)))
            yield from packer.pack()

        rows, held = [], 0
        for number, (group, context, pieces) in enumerate(step_groups(sequences(), step_tokens)):
            offset = 0
            for name, start, ids, n in pieces:
                rows.append((name, start, len(ids), n, base + number, offset, context, base + group, ids.astype("<u4").tobytes()))
                offset += len(ids)
            held += offset
            if held > 500_000:
                yield batch_of(rows)
                rows, held = [], 0
        if rows:
            yield batch_of(rows)

    names = [key, "start", "length", "doc_tokens", "sequence_id", "offset", "context", "step_group", "ids"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    schema = f"`{key}` {kind.simpleString()}, start long, length long, doc_tokens long, sequence_id long, offset long, context long, step_group long, ids binary"
    return documents.select(key, "text").mapInArrow(pack, schema)


def tokenizer_path() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_documents(spark, folder), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step_group"
    )


def pack_corpus(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The token pieces of all documents, ready to be read by sequence."""
    return pack_documents(documents, tokenizer_path())
