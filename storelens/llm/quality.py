"""Quality of documents by attention over their passages.

Labels stand for whole documents, but often only some passages show why.  Every passage is encoded
by how it is written (which kinds of characters follow each other, how often its words repeat), a
gated attention network learns from the document labels how much each passage counts, and the
weighted passage representation gives the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.text_arrays import read_documents, slices, utf8, words

PASSAGE_WORDS = 100
KEEP_SCORE = 0.7
MAX_TEXTS = 6000
LONGEST_TEXT = 16 << 20  # bytes of a text that the model may learn from

# Kind of each byte: 0 other control, then the groups below, then non-ASCII.
_GROUPS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".", b",;:", b"!?", b"'\"`", b"()[]{}<>", b"|", b"-_", b"*#&%$@~^", b"+=/\\"]
_KIND = np.zeros(256, dtype=np.int64)
for _number, _members in enumerate(_GROUPS, 1):
    _KIND[list(_members)] = _number
_KIND[128:] = 1  # letters of other alphabets count as lower case
_KINDS = len(_GROUPS) + 1
FEATURES = _KINDS * _KINDS + 5


def encode_passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of 100 words, and how many passages each text has.

    A text always has at least one passage, so an empty one can be scored too.
    """
    data, text_starts = utf8(column)
    found = words(data, text_starts)
    n = np.maximum(1, -(-found.counts // PASSAGE_WORDS))
    first = np.cumsum(n) - n
    within = np.arange(n.sum()) - np.repeat(first, n)
    begins = np.repeat(text_starts[:-1], n)
    later = within > 0
    begins[later] = found.starts[(np.repeat(found.first[:-1], n) + within * PASSAGE_WORDS)[later]]
    passages = len(begins)
    of_byte = np.repeat(np.arange(passages), np.diff(np.append(begins, len(data))))
    kinds = _KIND[data]
    pairs = np.bincount(of_byte[:-1] * _KINDS**2 + kinds[:-1] * _KINDS + kinds[1:], minlength=passages * _KINDS**2)
    pairs = pairs.reshape(passages, -1)
    features = np.zeros((passages, FEATURES), dtype=np.float32)
    features[:, : _KINDS**2] = np.sqrt(pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1))
    if len(found.starts):
        of_word = of_byte[found.starts]
        count = np.maximum(np.bincount(of_word, minlength=passages), 1)
        order = np.lexsort((found.hashes, of_word))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(of_word[order]) != 0) | (np.diff(found.hashes[order]) != 0)
        again = np.zeros(len(of_word), dtype=bool)
        again[1:] = (np.diff(found.hashes) == 0) & (np.diff(of_word) == 0)
        sizes = found.ends - found.starts
        features[:, -5] = np.bincount(of_word[order[new]], minlength=passages) / count
        features[:, -4] = np.bincount(of_word, again, passages) / count
        features[:, -3] = np.bincount(of_word, sizes, passages) / count / 10
        features[:, -2] = np.sqrt(np.bincount(of_word, sizes**2, passages) / count) / 10
        features[:, -1] = np.log1p(np.bincount(of_word, minlength=passages)) / 5
    return features, n


@dataclass
class QualityModel:
    """Weights of the network; means and scales of the features."""

    means: np.ndarray
    scales: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, features: np.ndarray, first: np.ndarray, n: np.ndarray) -> tuple:
        w = self.weights
        x = (features - self.means) / self.scales
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        gate = 1 / (1 + np.exp(-np.clip(hidden @ w["gate"], -30, 30)))
        signal = np.tanh(hidden @ w["signal"])
        energy = (gate * signal) @ w["attend"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first), n))
        attention = energy / np.repeat(np.add.reduceat(energy, first), n)
        pooled = np.add.reduceat(attention[:, None] * hidden, first, axis=0)
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["judge"] + w["judge_bias"], -30, 30)))
        return x, hidden, gate, signal, attention, pooled, score

    def scores(self, features: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score of each text, and attention weight of each of its passages."""
        result = self._forward(features, np.cumsum(n) - n, n)
        return result[-1], result[4]


def _train(features: np.ndarray, n: np.ndarray, labels: np.ndarray, hidden: int, steps: int) -> QualityModel:
    """Fit by Adam on the mean log loss, both labels weighing alike half way."""
    random = np.random.default_rng(7)
    draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape)
    weights = {
        "encode": draw(FEATURES, hidden), "encode_bias": np.zeros(hidden), "gate": draw(hidden, hidden),
        "signal": draw(hidden, hidden), "attend": draw(hidden), "judge": draw(hidden), "judge_bias": np.zeros(1),
    }
    model = QualityModel(features.mean(axis=0), features.std(axis=0) + 0.02, weights)
    begins = np.cumsum(n) - n
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    step = 0
    while step < steps:
        shuffled = random.permutation(len(n))
        for at in range(0, len(n), 128):
            texts = shuffled[at : at + 128]
            m = n[texts]
            first = np.cumsum(m) - m
            rows = np.repeat(begins[texts] - first, m) + np.arange(m.sum())
            x, h, gate, signal, attention, pooled, score = model._forward(features[rows], first, m)
            error = (score - labels[texts]) / len(texts)
            to_pooled = error[:, None] * weights["judge"]
            spread = np.repeat(to_pooled, m, axis=0)
            to_attention = (spread * h).sum(axis=1)
            to_energy = attention * (to_attention - np.repeat(np.add.reduceat(attention * to_attention, first), m))
            to_signal = to_energy[:, None] * weights["attend"] * gate * (1 - signal**2)
            to_gate = to_energy[:, None] * weights["attend"] * signal * gate * (1 - gate)
            to_hidden = attention[:, None] * spread + to_signal @ weights["signal"].T + to_gate @ weights["gate"].T
            to_hidden *= 1 - h**2
            slopes = {
                "encode": x.T @ to_hidden, "encode_bias": to_hidden.sum(axis=0), "gate": h.T @ to_gate,
                "signal": h.T @ to_signal, "attend": (gate * signal).T @ to_energy,
                "judge": pooled.T @ error, "judge_bias": error.sum(keepdims=True),
            }
            step += 1
            rate = 0.003 * max(0, 1 - step / steps) + 0.0002
            for key, slope in slopes.items():
                slope = slope + 1e-5 * weights[key]
                first_moment, second_moment = moments[key]
                first_moment += 0.1 * (slope - first_moment)
                second_moment += 0.001 * (slope**2 - second_moment)
                weights[key] -= rate * first_moment / (1 - 0.9**step) / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
    return model


def _pick(labelled: DataFrame, by: str, n: int) -> DataFrame:
    """About ``n`` rows at most, half of each label where there are enough, chosen by a hash of ``by``."""
    sizes = dict(labelled.groupBy("label").count().collect())
    share = F.when(F.col("label") == 1, n / 2 / sizes.get(1, 1)).otherwise(n / 2 / sizes.get(0, 1))
    value = F.coalesce(F.col(by).cast("string"), F.lit(""))
    return labelled.where(F.pmod(F.xxhash64(value, F.lit(1)), F.lit(1_000_000)) < share * 1_000_000)


def labelled_texts(documents: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> DataFrame:
    """Text and label of about ``max_texts`` documents at most, from labels as (doc_id, label 0 or 1).

    The labels are picked before the join, so they are few enough to be broadcast and no text is
    shuffled.  A document with both labels counts as good.
    """
    labels = labels.where("label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    return documents.select("doc_id", "text").join(F.broadcast(_pick(labels, "doc_id", max_texts)), "doc_id")


def fit(labelled: DataFrame, max_texts: int = MAX_TEXTS, hidden: int = 16, steps: int = 800) -> QualityModel | None:
    """Learn from rows of (text, label 0 or 1); rows without a label are left out.

    About ``max_texts`` texts are used at most, half of each label where there are enough, chosen
    by a hash of the text; every passage of theirs takes part.  Texts over 16 MB are not picked.  Passages are
    encoded in the tasks; only their features reach the caller, which trains the small network.  Without two
    different labels there is nothing to learn and the result is None.
    """
    usable = F.col("label").isin(0, 1) & (F.octet_length(F.coalesce("text", F.lit(""))) <= LONGEST_TEXT)
    picked = _pick(labelled.where(usable).select("text", "label"), "text", max_texts)

    def encode(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                features, n = encode_passages(part.column("text"))
                first = np.cumsum(n) - n
                packed = [features[a : a + m].astype(np.float16).tobytes() for a, m in zip(first, n)]
                yield pa.RecordBatch.from_pydict({"label": part.column("label").cast(pa.int32()), "features": pa.array(packed, pa.binary())})

    sample = picked.mapInArrow(encode, "label int, features binary").toPandas()
    if sample.label.nunique() < 2:
        return None
    sample = sample.sort_values(["label", "features"])  # the same rows give the same model, however they were dealt
    features = [np.frombuffer(x, np.float16).reshape(-1, FEATURES) for x in sample.features]
    n = np.array([len(x) for x in features])
    return _train(np.concatenate(features).astype(np.float32), n, sample.label.to_numpy(), hidden, steps)


def score_texts(documents: DataFrame, model: QualityModel | None, with_text: bool = False) -> DataFrame:
    """Score every text from 0 to 1; null counts as empty.

    Returns all columns of ``documents``, ``text`` only if asked for, and these, which replace older
    ones of their names: quality_score; passage_weights: the attention paid to each passage of 100 words.  Without
    a model every score is 0.5.
    """
    kept = [c for c in documents.columns if c not in ("quality_score", "passage_weights") and (with_text or c != "text")]
    fields = "".join(f"`{c}` {documents.schema[c].dataType.simpleString()}, " for c in kept)

    def score(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                features, n = encode_passages(part.column("text"))
                if model:
                    found, weights = model.scores(features, n)
                else:
                    found, weights = np.full(len(n), 0.5), np.repeat(1 / n, n)
                offsets = pa.array(np.append(0, np.cumsum(n)).astype(np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(weights.astype(np.float32)))
                columns = [part.column(c) for c in kept] + [pa.array(found.astype(np.float64)), lists]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "quality_score", "passage_weights"])

    return documents.mapInArrow(score, f"{fields}quality_score double, passage_weights array<float>")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that a quarter of them had no part in.

    held_out marks that quarter: crc32(doc_id as text) leaves 2 when divided by 4.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_documents(spark, folder).select("doc_id", held_out.alias("held_out"), "text")
    model = fit(labelled_texts(documents, _labels(spark, folder).where(~held_out)))
    scored = score_texts(documents, model).withColumnRenamed("quality_score", "score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"), "passage_weights")


def keep_good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score reaches 0.7; the model learns from some that have a label."""
    model = fit(labelled_texts(documents, _labels(spark, folder)))
    others = F.struct(*[c for c in documents.columns if c != "text"]).alias("others")
    scored = score_texts(documents.select(others, "text"), model, with_text=True)
    kept = scored.where(F.col("quality_score") >= (KEEP_SCORE if model else 0))
    return kept.select("others.*", "text").select(documents.columns)
