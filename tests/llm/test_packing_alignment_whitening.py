"""Best-fit packing, token alignment and whitening, against plain versions on small tables made up for the tests."""

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storelens.llm import best_fit, token_alignment, whitening
from tests.llm.test_documents import TEXTS, by_id, prose

DOCS = "doc_id long, text string, piece string, sequence_id string"
ODD = [
    *TEXTS, "it's Tom'S we'LL.'s", "a<|endoftext|>b <|startoftext|>. <s>x</s>", "ΑΣ ΟΔΟΣ. İI", "é ́a é. ….. a….", "a\x1cb\x85c  d　 　e",
    "naïve 😀😀 \U0001f468‍\U0001f469 ﷽", "a  b   c \n d\r\n\te ", "  two", "\n", " ", "▁x y", "a ▁", " " * 3000 + "x" + "\n" * 50, "𝒳𝒴 x\u0000y", "1234567.89 %%## ;\r",
    "quick brown fox " * 700,
]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(7 * i, text, "clash", "clash") for i, text in enumerate(ODD)], DOCS).repartition(3)


def test_dense_packing_holds_every_token_once(documents):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    packed = best_fit.pack_best_fit(documents, tokenizer("word_bpe_49k.json"), capacity=1000).toPandas()
    for i, text in enumerate(ODD):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = packed[packed.doc_id == 7 * i].sort_values("piece")
        assert b"".join(own.ids) == ids.tobytes() and own.piece.tolist() == list(range(-(-len(ids) // 1000)))
        assert own.start.tolist() == [1000 * p for p in own.piece] and own.length.sum() == len(ids)
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 1000
    assert best_fit.pack_best_fit(documents.limit(0), tokenizer("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("low, high", [(1, 4097), (900, 3000), (512, 1400), (1, 9), (2048, 2049), (4096, 4097)])
def test_dense_packing_needs_few_sequences(low, high):
    lengths = np.random.default_rng(low).integers(low, high, 3000)
    place, offset = best_fit.pack_lengths(lengths)
    assert np.bincount(place, lengths).max() <= 4096 and set(place) == set(range(place.max() + 1))
    order = np.lexsort([offset, place])
    ends = (offset + lengths)[order]
    assert all(o == (0 if a != b else e) for a, b, o, e in zip(place[order], [-1, *place[order]], offset[order], [0, *ends]))
    gaps = []  # what is left by taking the longest first, each to the fullest sequence that holds it
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [g for g in gaps if g >= length]
        gap = min(fitting, default=4096)
        if fitting:
            gaps.remove(gap)
        gaps.append(gap - length)
    assert place.max() + 1 <= 1.002 * len(gaps) + 1


def decoded(text):
    """Tokens of both tokenizers as (id, bytes), from the whole text."""
    a = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    codes = token_alignment.byte_of_character()
    first = [(i, bytes(codes[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    second = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]]
    return first, second


def test_alignment_equals_a_plain_one_over_whole_texts(documents, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 20_000)  # several blocks
    expected, linked, per_text = {}, defaultdict(set), {}
    for i, text in enumerate(ODD):
        a, b = decoded(text) if text else ([], [])
        if not text or any(b"".join(t for _, t in side) != b" " + text.encode() for side in (a, b)):
            a, b = [], []
        ends = [np.cumsum([len(t) for _, t in side]).astype(int).tolist() for side in (a, b)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in cuts]
        for side, (tokens, e) in enumerate(zip((a, b), ends)):
            for (token, _), end in zip(tokens, e):
                groups[bisect_left(cuts, end)][side].append(token)
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        for pair in links:
            linked[pair].add(i)
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        expected[i] = (len(a), len(b), len(groups), sum(links.values())), hashlib.sha256(written.encode()).hexdigest() if a else ""
        per_text[i] = links
    best = defaultdict(int)
    for (x, _), texts in linked.items():
        best[x] = max(best[x], len(texts))
    got = by_id(token_alignment.align_tokens(documents, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")))
    for i, links in per_text.items():
        row = got[7 * i]
        assert ((row.n_a, row.n_b, row.n_groups, row.n_links), row.groups_sha256) == expected[i], ODD[i]
        assert row.n_best == sum(n for pair, n in links.items() if len(linked[pair]) == best[pair[0]])
        assert row.count_sum == sum(n * len(linked[pair]) for pair, n in links.items())
    assert sum(figures[0] == 0 for figures, _ in expected.values()) >= 4
    assert token_alignment.align_tokens(documents.limit(0), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).count() == 0


def test_whitening_equals_a_library_decomposition(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(300, 9)) * np.arange(1, 10)).round(3).tolist()
    rows = [(i, v, 1) for i, v in enumerate(vectors + vectors[:1] * 150)]  # a third of the rows are copies
    odd = [(1000, None, 1), (1001, [1.0] * 8 + [None], 1), (1002, [float("nan")] * 9, 1), (1003, [float("-inf")] * 9, 1), (1004, [1.0], 1), (1005, [], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, component int").repartition(4)
    got = whitening.whiten(df, "vec_id", "embedding").toPandas()
    x = np.floor(256 * np.array([v for _, v, _ in rows])).astype(int)
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert sorted(set(got.vec_id)) == list(range(450)) and set(got.n) == {len(fit)} and got.identity_error.max() < 1e-9
    for component, rows_of_one in got.sort_values("vec_id").groupby("component"):
        expected = (x - fit.mean(axis=0)) @ directions[:, -component] / np.sqrt(values[-component])
        sign = np.sign(expected @ rows_of_one.whitened)
        assert np.allclose(rows_of_one.whitened, sign * expected, atol=1e-9)
        assert np.allclose(rows_of_one.explained, values[-component] / values.sum())
        assert rows_of_one.deviation.tolist() == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert sorted(set(got.component)) == [1, 2, 3, 4]


def test_whitening_without_directions(spark):
    schema = "id string, v array<float>"
    one_line = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [2.0, 4.0]), ("b", [3.0, 6.0])], schema)
    assert [(r.component, r.explained) for r in whitening.whiten(one_line, "id", "v").collect()] == [(1, pytest.approx(1))] * 3
    for rows in ([], [("a", None)], [("a", [1.0, 2.0]), ("b", [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema), "id", "v").count() == 0
    large = spark.createDataFrame([("a", [3e38, 1.0]), ("b", [-3e38, 0.0]), ("c", [0.0, 5.0])], schema)
    assert whitening.whiten(large, "id", "v").count() > 0


@pytest.mark.parametrize("kind", ["random", "flat", "equal values", "few directions"])
@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_principal_components(size, kind):
    draw = np.random.default_rng(size)
    x = {"random": draw.normal(size=(90, size)), "flat": np.ones((9, size)), "equal values": np.vstack([np.eye(size), -np.eye(size)]), "few directions": np.outer(np.arange(7), np.ones(size))}[kind]
    covariance = np.cov(x.T, bias=True).reshape(size, size)
    values, vectors = whitening.principal_components(covariance, 4)
    expected = np.linalg.eigvalsh(covariance)[::-1][:4]
    assert np.allclose(values, expected[: len(values)]) and np.allclose(expected[len(values) :], 0)
    assert np.allclose(covariance @ vectors, vectors * values) and np.allclose(vectors.T @ vectors, np.eye(len(values)))


def test_deviations_are_exact_or_null():
    x = np.array([[2**40, 1], [0, 0], [5, 2**20]])
    assert whitening.deviations(x, 3, x.sum(axis=0)) == [None, None, None] and whitening.deviations(x[1:] // 5, 2, np.array([1, 0])) == [1, 1 + 4 * (2**20 // 5) ** 2]


def test_each_word_is_looked_up_once_whatever_its_capitals_and_marks():
    asked = []

    def tokens(strings):
        asked.extend(strings)
        return [bytes(4)] * len(strings)

    ids = best_fit.encode_texts(pa.array(["Word, word. WORD!", None, "word"]), (tokens, tokens))
    assert sorted(asked) == ["!", ",", ".", "word"]
    assert [len(x) for x in ids] == [6, 0, 1]
