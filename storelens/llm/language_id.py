"""Language of documents and of the passages inside them.

Every word gets a score per language from the frequencies of its letter trigrams.  The script of
the word narrows the candidates: only languages that write in it compete.  A Viterbi pass with a
penalty for switching then labels runs of words, so a quotation in another language becomes a
span of its own and single odd words do not.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.text_arrays import IN_WORD, LOWER, Words, read_documents, slices, utf8, words

UNDETERMINED = "und"
BUCKETS = 1 << 16

# First UTF-8 bytes of the letters of each script, as inclusive ranges.
SCRIPT_RANGES = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xCA)],
    "greek": [(0xCD, 0xCF)],
    "cyrillic": [(0xD0, 0xD4)],
    "armenian": [(0xD5, 0xD5)],
    "hebrew": [(0xD6, 0xD7)],
    "arabic": [(0xD8, 0xDD)],
    "south asian": [(0xE0, 0xE0)],
    "kana": [(0xE3, 0xE3)],
    "han": [(0xE4, 0xE9)],
    "hangul": [(0xEA, 0xED)],
}
_SCRIPT = np.zeros(256, dtype=np.int64)  # 0: no script, open to every language
for _number, _ranges in enumerate(SCRIPT_RANGES.values(), 1):
    for _low, _high in _ranges:
        _SCRIPT[_low : _high + 1] = _number


@dataclass
class LanguageModel:
    """languages: names; scores: log probability of each trigram bucket per language;
    scripts: for each script which languages are written in it."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Bucket of the letter trigram around each byte; what lies outside of words counts as 0."""
    codes = np.where(IN_WORD[data], LOWER[data], 0).astype(np.uint32)
    around = codes << np.uint32(8)
    around[1:] |= codes[:-1] << np.uint32(16)
    around[:-1] |= codes[1:]
    return (around * np.uint32(2654435761)) >> np.uint32(16)


def fit(labelled: DataFrame, per_language: int = 2000) -> LanguageModel:
    """Learn from rows of (text, lang); rows without a language or a text are left out.

    At most about ``per_language`` texts of each language are used, chosen by a hash of the text.
    The counts are summed in the tasks; the caller gets one row per language and trigram bucket.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPT_RANGES) + 1, 0), bool))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches):
        totals = np.zeros((len(languages), BUCKETS), dtype=np.int64)
        scripts = np.zeros((len(languages), len(SCRIPT_RANGES) + 1), dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                data, starts = utf8(part.column("text"))
                codes = np.array([languages.index(x) for x in part.column("lang").to_pylist()])
                of_byte = np.repeat(codes, np.diff(starts))
                letters = IN_WORD[data]
                flat = of_byte[letters] * BUCKETS + _trigrams(data)[letters]
                totals += np.bincount(flat, minlength=totals.size).reshape(totals.shape)
                first = words(data, starts)
                flat = np.repeat(codes, first.counts) * scripts.shape[1] + _SCRIPT[data[first.starts]]
                scripts += np.bincount(flat, minlength=scripts.size).reshape(scripts.shape)
        for table, counts in (("trigram", totals), ("script", scripts)):
            rows, columns = np.nonzero(counts)
            yield pa.RecordBatch.from_pydict(
                {"kind": [table] * len(rows), "lang": rows, "bucket": columns, "n": counts[rows, columns]}
            )

    found = chosen.mapInArrow(count, "kind string, lang long, bucket long, n long")
    found = found.groupBy("kind", "lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((BUCKETS, len(languages)), 0.05)
    part = found[found.kind == "trigram"]
    counts[part.bucket, part.lang] += part.n
    scripts = np.zeros((len(SCRIPT_RANGES) + 1, len(languages)))
    part = found[found.kind == "script"]
    scripts[part.bucket, part.lang] = part.n
    written = scripts >= 0.01 * scripts[1:].sum(axis=0)
    written[0] = True
    written[~written.any(axis=1)] = True  # a script that no language was seen in decides nothing
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), written)


def word_scores(model: LanguageModel, data: np.ndarray, found: Words) -> np.ndarray:
    """Score of each word in each language, 0 for its best one; languages of other scripts are far behind.

    One word speaks against a language by 10 at most, so a long code or number can't outvote a text.
    """
    scores = model.scores[_trigrams(data)]
    sums = np.add.reduceat(scores, np.stack([found.starts, found.ends], 1).ravel(), axis=0)[::2]
    sums = np.maximum(sums - sums.max(axis=1, keepdims=True), -10)
    return np.where(model.scripts[_SCRIPT[data[found.starts]]], sums, sums - 50)


def label_words(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word when every switch inside a text costs ``penalty``.

    All texts advance together, longest first, one word a step.
    """
    first = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    begins, lengths = first[order], counts[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    best_before = np.zeros(len(scores), dtype=np.uint8 if scores.shape[1] < 256 else np.int32)
    switched = np.zeros(scores.shape, dtype=bool)
    state = np.zeros((len(counts), scores.shape[1]), dtype=np.float32)
    last = np.zeros(len(counts), dtype=np.int64)
    for step in range(steps):
        n = active[step]
        at, now = begins[:n] + step, state[:n]
        if step:
            best = now.argmax(axis=1)
            top = now[np.arange(n), best][:, None]
            now = now - top
            switched[at] = now < -penalty
            best_before[at] = best
            now = np.maximum(now, -penalty)
        state[:n] = now + scores[at]
    last = state.argmax(axis=1)
    labels = np.zeros(len(scores), dtype=np.int64)
    for step in range(steps - 1, -1, -1):
        n = active[step]
        at, now = begins[:n] + step, last[:n]
        labels[at] = now
        last[:n] = np.where(switched[at, now], best_before[at], now)
    return labels


def label_spans(documents: DataFrame, model: LanguageModel, switch_penalty: float = 12.0, with_text: bool = False) -> DataFrame:
    """Label the languages inside each text.

    Returns all columns of ``documents``, ``text`` only if asked for, and these, which replace older
    ones of their names:
    spans: array of (lang, first_word, n_words), in order, covering all words;
    lang_pred: the language with most bytes of words, or ``und`` for a text that is null or has
    no letter, or if no language was learned; score: its share of those bytes, else 0.
    """
    kept = [c for c in documents.columns if c not in ("has_letter", "spans", "lang_pred", "score") and (with_text or c != "text")]
    fields = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in kept)
    schema = f"{fields}, spans array<struct<lang:string,first_word:int,n_words:int>>, lang_pred string, score double"
    spans_type = pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())])
    names = pa.array(model.languages + [UNDETERMINED], pa.string())
    n_languages = len(model.languages)

    def label(batches):
        for whole in batches:
            for batch in slices(whole, "text", 8 << 20):
                yield label_batch(batch)

    def label_batch(batch):
        parts = []
        for part in slices(batch, "text"):
            data, starts = utf8(part.column("text"))
            found = words(data, starts)
            scores = word_scores(model, data, found) if n_languages and len(found.starts) else None
            parts.append((scores, found.counts, found.ends - found.starts))
        counts = np.concatenate([p[1] for p in parts])
        sizes = np.concatenate([p[2] for p in parts])
        scored = [p[0] for p in parts if p[0] is not None]
        texts = np.repeat(np.arange(len(counts)), counts)
        labels = label_words(np.concatenate(scored), counts, switch_penalty) if scored else np.zeros(len(texts), int)
        share = np.bincount(texts * (n_languages + 1) + labels, sizes, len(counts) * (n_languages + 1))
        share = share.reshape(len(counts), -1)
        decided = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool) & bool(n_languages)
        top = np.where(decided, share.argmax(axis=1), n_languages)
        score = np.where(decided, share.max(axis=1) / np.maximum(share.sum(axis=1), 1), 0.0)
        new = np.ones(len(texts), dtype=bool)
        new[1:] = (np.diff(texts) > 0) | (np.diff(labels) != 0)
        begin = np.flatnonzero(new)
        first = np.cumsum(counts) - counts
        spans = pa.StructArray.from_arrays(
            [
                names.take(pa.array(labels[begin])),
                pa.array((begin - first[texts[begin]]).astype(np.int32)),
                pa.array(np.diff(np.append(begin, len(texts))).astype(np.int32)),
            ],
            fields=list(spans_type),
        )
        offsets = np.concatenate([[0], np.cumsum(np.bincount(texts[begin], minlength=len(counts)))])
        columns = [batch.column(c) for c in kept]
        columns += [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), spans), names.take(pa.array(top)), pa.array(score)]
        return pa.RecordBatch.from_arrays(columns, names=[*kept, "spans", "lang_pred", "score"])

    with_letter = documents.withColumn("has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return with_letter.mapInArrow(label, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that a fifth of them had no part in.

    held_out marks that fifth: documents whose crc32(doc_id as text) is divisible by 5.
    """
    documents = read_documents(spark, folder).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "lang", "text"
    )
    model = fit(documents.where("not held_out"))
    return label_spans(documents.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "spans")


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without a letter go."""
    model = fit(documents)
    others = F.struct(*[c for c in documents.columns if c != "text"]).alias("others")
    labelled = label_spans(documents.select(others, "text"), model, with_text=True)
    return labelled.where(F.col("lang_pred") != UNDETERMINED).select("others.*", "text").select(documents.columns)
