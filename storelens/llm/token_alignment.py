"""Which tokens of two tokenizers stand for the same stretch of text.

Both tokenizers say which characters a token covers.  Where tokens begin and end between characters, these
spans are the cuts; tokens that share a character (parts of a multibyte character, single bytes) are told apart
by the bytes that they decode to.  The text is cut into groups where tokens of both end, and every token of
one tokenizer is linked with every token of the other in its group.

No token of either tokenizer reaches across a space into the next word, so each distinct word is aligned once.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.text_arrays import Memo, read_documents, slices
from storelens.session import work_path

BLOCK_BYTES = 8 << 20  # text of the documents whose links are looked up together
SPACE = "▁"  # how the second tokenizer writes a space
# A space with the word behind it.  White space other than a single space, or at the end, stays inside the word's unit.
UNIT = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*(?: \Z)?")
UNLIKE = "unlike"
LINE = 100  # words that are aligned at once
BYTE_TOKEN = re.compile("<0x([0-9A-F]{2})>")


@lru_cache
def byte_of_character() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def token_ends(text: str, spans: list[tuple[int, int]], sizes: np.ndarray) -> np.ndarray:
    """Byte offsets in ``text`` at which its tokens end, from their character spans and decoded sizes.

    A token that has its characters for itself ends where they do.
    """
    begins, ends = np.array(spans).T
    alone = (begins < ends) & (np.append(begins[1:], len(text)) >= ends) & (np.insert(ends[:-1], 0, 0) <= begins)
    if text.isascii():
        at_character = ends
    else:
        data = np.frombuffer(text.encode(), np.uint8)
        at_character = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[ends]
    return np.where(alone, at_character, np.cumsum(sizes))


class Aligner:
    """Aligns words, each with the space before it, by the files of both tokenizers."""

    def __init__(self, a_file: str, b_file: str):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.a, self.b = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
        self.a.encode_special_tokens = True  # their names are plain text
        codes = byte_of_character()
        self.a_bytes = {i: bytes(map(codes.get, token, b"?" * len(token))) for token, i in self.a.get_vocab(with_added_tokens=False).items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(x[1], 16)]) if (x := BYTE_TOKEN.fullmatch(p)) else p.replace(SPACE, " ").encode() for p in pieces]

    def align(self, words: list[str]) -> list[tuple | str]:
        """For each word: numbers of tokens, of groups and of links, then its groups as text and its links.

        UNLIKE stands for a word that a tokenizer doesn't give back as it was.  Words are put in lines, as if they
        followed each other in a text; those whose ends could grow together with the next word stand alone.
        """
        apart = [w[-1].isspace() or SPACE in w or len(w) > 64 for w in words]
        together = [i for i, alone in enumerate(apart) if not alone]
        lines = [together[i : i + LINE] for i in range(0, len(together), LINE)] + [[i] for i, alone in enumerate(apart) if alone]
        found: list[tuple | str] = [UNLIKE] * len(words)
        while lines:
            texts = ["".join([words[i] for i in line]) for line in lines]
            firsts = self.a.encode_batch(texts, add_special_tokens=False)
            seconds = self.b.encode([text[1:] for text in texts], return_type="offset_mapping", num_threads=1)
            again = []
            for line, text, first, second in zip(lines, texts, firsts, seconds):
                results = self._line(text, np.cumsum([len(words[i].encode()) for i in line]), first, second)
                for i, result in zip(line, results or ()):
                    found[i] = result
                if not results and len(line) > 1:  # find the word that is changed
                    again += [[i] for i in line]
            lines = again
        return found

    def _line(self, text: str, word_ends: np.ndarray, first, second: dict) -> list[tuple] | None:
        tokens = [self.a_bytes[i] for i in first.ids], [self.b_bytes[i] for i in second["ids"]]
        if not all(b"".join(side) == text.encode() for side in tokens):
            return None
        spans = first.offsets, [(begin + 1 if number else 0, end + 1) for number, (begin, end) in enumerate(second["offsets"])]
        ids = np.array(first.ids), np.array(second["ids"])
        ends = [token_ends(text, s, np.array([len(t) for t in side])) for s, side in zip(spans, tokens)]
        cuts = np.intersect1d(*ends)
        behind = [np.searchsorted(e, cuts, "right") for e in ends]  # tokens up to each cut
        a_n, b_n = (np.diff(x, prepend=0) for x in behind)

        # Each token of the first side meets all of the second in its group.
        partners = np.repeat(b_n, a_n)
        before = np.cumsum(partners) - partners
        other = np.repeat(np.repeat(behind[1] - b_n, a_n) - before, partners) + np.arange(partners.sum())
        links = (np.repeat(ids[0], partners) << 32 | ids[1][other]).tobytes()

        written = [list(map(str, side.tolist())) for side in ids]
        a_to, b_to = (x.tolist() for x in behind)
        groups = [f"{','.join(written[0][a:c])}|{','.join(written[1][b:d])}" for a, b, c, d in zip([0, *a_to], [0, *b_to], a_to, b_to)]
        last = np.searchsorted(cuts, word_ends)  # the group that ends with each word
        totals = np.stack([behind[0], behind[1], np.arange(1, len(cuts) + 1), np.cumsum(a_n * b_n)], axis=1)[last].tolist()
        results, begin = [], (0, 0, 0, 0)
        for end in totals:
            figures = [e - b for b, e in zip(begin, end)]
            results.append((*figures, ";".join(groups[begin[2] : end[2]]), links[8 * begin[3] : 8 * end[3]]))
            begin = end
        return results


@lru_cache(maxsize=2)
def word_aligner(a_file: str, b_file: str) -> Memo:
    """Alignments of words, remembered from one task to the next."""
    return Memo(Aligner(a_file, b_file).align)


def _distinct(links: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct links and how often each stands there."""
    return np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)


def align_documents(documents: DataFrame, a_file: str, b_file: str, key: str = "doc_id") -> DataFrame:
    """Groups and links of every document, and what joins them to corpus-wide counts.

    There are two kinds of rows.  A document's has key, n_a, n_b, n_groups, n_links and groups_sha256, and its distinct
    links as numbers (``places``) in the list of its block, with how often each occurs (``times``).  A block's row has
    that list: ``links``, and in how many of its documents each occurs (``held``).
    """
    columns = [
        ("block", pa.int64()), (key, None), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
        ("groups_sha256", pa.string()), ("places", pa.binary()), ("times", pa.binary()), ("links", pa.list_(pa.int64())), ("held", pa.list_(pa.int32())),
    ]
    kind = documents.schema[key].dataType

    def align(batches):
        aligner, block = word_aligner(a_file, b_file), TaskContext.get().partitionId() << 32
        rows, held = [], 0

        def flush():
            """The documents since the last call, with their links numbered, and then the list of links."""
            links, places, counts = np.unique(np.concatenate([r[-2] for r in rows]), return_inverse=True, return_counts=True)
            cuts = np.cumsum([len(r[-2]) for r in rows])[:-1]
            done = [
                (block, *row[:-2], own.astype("<u4").tobytes(), row[-1].astype("<u4").tobytes(), None, None)
                for row, own in zip(rows, np.split(places, cuts))
            ]
            done.append((block, *[None] * 8, links, counts))
            arrays = [pa.array(values, t) for values, (_, t) in zip(zip(*done), columns)]
            return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in columns])

        for batch in batches:
            for part in slices(batch, "text"):
                texts = [" " + text if text else "" for text in part.column("text").to_pylist()]
                units = [UNIT.findall(text) for text in texts]
                known, ends = aligner(list(chain.from_iterable(units))), np.cumsum([len(own) for own in units]).tolist()
                for name, text, begin, end in zip(part.column(key).to_pylist(), texts, [0, *ends], ends):
                    words = known[begin:end]
                    if UNLIKE in words:
                        words = []
                    n_a, n_b, n_groups, n_links, groups, links = zip(*words) if words else [()] * 6
                    checksum = hashlib.sha256(";".join(groups).encode()).hexdigest() if words else ""
                    rows.append((name, sum(n_a), sum(n_b), sum(n_groups), sum(n_links), checksum, *_distinct(links)))
                    held += len(text)
                    if held > BLOCK_BYTES:
                        yield flush()
                        rows, held, block = [], 0, block + 1
        if rows:
            yield flush()

    schema = (
        f"block long, `{key}` {kind.simpleString()}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "places binary, times binary, links array<long>, held array<int>"
    )
    return documents.select(key, "text").mapInArrow(align, schema)


def align_tokens(documents: DataFrame, a_file: str, b_file: str, key: str = "doc_id") -> DataFrame:
    """Align two tokenizers over whole texts; one row per document.

    ``a_file`` is a byte-level vocabulary of the tokenizers library, which gets each text behind a space;
    ``b_file`` a sentencepiece model that adds the space itself.  Null and empty texts, and those that a tokenizer
    doesn't give back byte for byte, have no tokens.

    Columns: key; n_a, n_b: tokens; n_groups; n_links: pairs of tokens in one group; n_best: links whose pair of ids
    stands in the most documents of all pairs with the same first id; count_sum: the links' numbers of documents;
    groups_sha256: checksum of the groups, written ``a1,a2|b1;a3|b2,b3`` (empty without tokens).

    Links are counted per block of documents first, and the corpus-wide counts come back once per block.
    """
    spark = documents.sparkSession
    path = work_path(spark, "token_alignment", uuid.uuid4().hex)
    align_documents(documents, a_file, b_file, key).write.parquet(path)
    stored = spark.read.parquet(path)

    lists = stored.where(F.col("links").isNotNull()).select("block", F.posexplode(F.arrays_zip("links", "held")).alias("place", "link"))
    lists = lists.select("block", "place", F.col("link.links").alias("link"), F.col("link.held").cast("long").alias("held"))
    first_id = F.shiftright("link", 32).alias("a")
    counts = lists.groupBy("link").agg(F.sum("held").alias("count"))
    most = counts.groupBy(first_id).agg(F.max("count").alias("most"))  # at most one row per token of the vocabulary
    ranked = counts.withColumn("a", first_id).join(F.broadcast(most), "a").select("link", "count", (F.col("count") == F.col("most")).alias("best"))
    looked_up = lists.select("block", "place", "link").join(ranked, "link")
    looked_up = looked_up.select(F.col("block").alias("of_block"), "place", "count", "best")

    def sum_up(rows: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(found["place"].to_numpy())
        count, best = (found[c].to_numpy()[order].astype(np.int64) for c in ("count", "best"))
        sums = []
        for places, times in zip(rows["places"].to_pylist(), rows["times"].to_pylist()):
            places, times = np.frombuffer(places, "<u4"), np.frombuffer(times, "<u4").astype(np.int64)
            sums.append((int(times @ best[places]), int(times @ count[places])))
        out = rows.select([key, "n_a", "n_b", "n_groups", "n_links"])
        for name, values in zip(("n_best", "count_sum"), zip(*sums) if sums else ((), ())):
            out = out.append_column(name, pa.array(values, pa.int64()))
        return out.append_column("groups_sha256", rows["groups_sha256"])

    texts = stored.where(F.col("places").isNotNull()).drop("links", "held")
    kind = documents.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return texts.groupBy("block").cogroup(looked_up.groupBy("of_block")).applyInArrow(sum_up, schema)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Links between the tokens of two public vocabularies in all documents.

    Both lie in the folder that the environment variable TOKENIZER_DIR names.
    """
    names = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    return align_tokens(read_documents(spark, folder), *[os.path.join(os.environ["TOKENIZER_DIR"], name) for name in names])
