"""Operators on documents, against plain Python on small tables made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import (
    chunk_fingerprints,
    decontamination,
    language_id,
    licenses,
    packing,
    quality,
    sharding,
    similar_documents,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(seed, words, syllables=("ka", "lo", "mi", "ter", "san", "vu", "é", "ß", "pro")):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words))


LONG = prose(1, 9000)
PASSAGE = prose(2, 60)
TEXTS = [
    None, "", " \n\t ", "!!! ...", "a", "The MIT License, mit license. MIT\nLicense", LONG, LONG,
    PASSAGE, PASSAGE + " end", prose(3, 200) + " " + " ".join(PASSAGE.split()[5:40]), PASSAGE.upper(), "x" * 100_000,
    "licensed under the Apache license (version) 2.0", "под лицензией 中文 text", prose(4, 300), prose(4, 299) + " z", "mit " * 500,
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(3 * i, text, [None, "en", "fr"][i % 3], "s", len(text or "")) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    found = {r[key]: r for r in df.collect()}
    assert len(found) == df.count()
    return found


def test_licence_phrases(documents, empty):
    got = by_id(licenses.scan_licences(documents))
    phrases = {label: phrase.split() for label, phrase in licenses.PHRASES.items()}
    for i, text in enumerate(TEXTS):
        words, row = split(text), got[3 * i]
        found = sorted((at, k) for k, p in phrases.items() for at in range(len(words)) if words[at : at + len(p)] == p)
        assert (row.n_words, row.n_base) == (len(words), len(found))
        assert row.base_labels == ",".join(sorted({k for _, k in found}))
        assert (row.first_word, row.last_word) == ((found[0][0], found[-1][0]) if found else (None, None))
    assert licenses.scan_licences(empty).count() == 0


def test_licence_notice_with_changed_words(spark):
    words = licenses.TEMPLATES["MIT-text"].split()
    changed = " ".join(["Some", "words", *words[:9], "really", *words[9:30], *words[31:]])
    docs = spark.createDataFrame([(1, changed), (2, " ".join(reversed(words)))], "doc_id long, text string")
    got = by_id(licenses.scan_licences(docs))
    assert got[1].labels == "MIT-text" and 0.75 <= got[1].score < 1 and got[2].labels == ""


def test_notice_is_found_whatever_stands_around_it(spark):
    words = licenses.TEMPLATES["MIT-text"].split()
    changed = " ".join([*words[:9], "really", *words[9:30], *words[31:]])
    around = "the software " * 200
    docs = spark.createDataFrame(enumerate([changed + " " + around, around + changed, around, around + changed + " " + around]), "doc_id long, text string")
    assert [r.labels for r in licenses.scan_licences(docs).orderBy("doc_id").collect()] == ["MIT-text", "MIT-text", "", "MIT-text"]
    notices = licenses.licence_notices(licenses.diagonal_votes(docs, "doc_id", licenses.template_rows(spark, licenses.TEMPLATES)), "doc_id")
    assert (400, 401 + len(split(changed))) in {(r.first_word, r.end_word) for r in notices.where("doc_id = 3").collect()}


def test_notices_equal_a_scan_of_all_diagonals(spark):
    draw = random.Random(4)
    templates = {"a": [draw.choice("pqrstuvw") for _ in range(20)], "b": [draw.choice("pqr") for _ in range(7)], "long": prose(11, 900).split()}
    texts = [[draw.choice("pqrstuvw") for _ in range(draw.randint(0, 80))] for _ in range(60)]
    for i, text in enumerate(texts):
        notice = [w for w in templates["a" if i % 2 else "b"] if draw.random() > 0.08]
        text[len(text) // 2 : len(text) // 2] = notice if i % 3 else []
    texts += [["x", *templates["long"][:400], "new", "words", *templates["long"][420:]], templates["long"][:600]]
    expected = {}
    for i, text in enumerate(texts):
        for name, words in templates.items():
            votes = {(at - place, place) for at in range(len(text) - 1) for place in range(len(words) - 1) if text[at : at + 2] == words[place : place + 2]}
            starts = {d for d, _ in votes}
            most = max((len({p for d, p in votes if s <= d <= s + (len(words) - 1) // 2}) for s in starts), default=0) / (len(words) - 1)
            if most >= 0.75:
                expected[i, name] = most
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = spark.createDataFrame([(name, " ".join(words)) for name, words in templates.items()], "name string, text string")
    got = licenses.licence_notices(licenses.diagonal_votes(docs, "doc_id", rows), "doc_id").groupBy("doc_id", "name").agg(F.max("coverage")).collect()
    assert {(r[0], r[1]): r[2] for r in got} == expected and (60, "long") in expected and 20 < len(expected) < 120
    labels = by_id(licenses.scan_licences(docs, templates=rows))
    assert {i: r.labels for i, r in labels.items() if r.labels} == {i: ",".join(sorted(n for j, n in expected if j == i)) for i, _ in expected}


def test_near_duplicates_equal_all_pairs(documents, empty):
    got = by_id(similar_documents.similar_groups(documents))
    sets = {3 * i: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} for i, t in enumerate(TEXTS) if (w := split(t))}
    group = {k: k for k in got}
    for _ in TEXTS:
        for a in sets:
            for b in sets:
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {k: r.class_id for k, r in got.items()} == group
    assert got[0].n_links == 0 and got[18].n_links == 1
    assert similar_documents.similar_groups(empty).count() == 0


def test_dense_bucket_keeps_links_that_leaders_miss(spark):
    base = prose(5, 100).split()
    texts = [" ".join(w if j not in (i % 97, (7 * i) % 97) else f"n{i}" for j, w in enumerate(base)) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(t.split()[j : j + 5]) for j in range(96)} for t in texts]
    group = list(range(len(texts)))
    for _ in range(10):
        for a in range(len(texts)):
            for b in range(a):
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(similar_documents.similar_groups(docs))
    assert [got[i].class_id for i in range(len(texts))] == group


def test_similar_groups_read_each_text_twice_only(spark, monkeypatch):
    monkeypatch.setattr(similar_documents, "BLOCK_TEXTS", 16)  # several blocks
    base = prose(8, 100).split()
    texts = [" ".join(w if j not in (i % 97, (7 * i) % 97) else f"n{i}" for j, w in enumerate(base)) for i in range(90)]
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("text", counted("text"))
    got = similar_documents.similar_groups(docs).collect()
    assert reads.value == 2 * len(texts)
    sets = [{tuple(t.split()[j : j + 5]) for j in range(96)} for t in texts]
    expected = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    assert {r.doc_id: r.n_links for r in got} == dict(enumerate(expected)) and max(expected) > 5


def test_every_similar_document_of_a_dense_group_is_counted(spark, monkeypatch):
    monkeypatch.setattr(similar_documents, "COUNT_TEXTS", 50)  # several blocks
    monkeypatch.setattr(similar_documents, "COLUMNS", 64)
    base = prose(6, 120).split()
    texts = [" ".join(w if j not in (i % 117, (5 * i) % 113) else f"n{i % 140}" for j, w in enumerate(base)) for i in range(150)]
    texts += texts[:7] + [prose(7, 50)]
    sets = [{tuple(t.split()[j : j + 5]) for j in range(len(t.split()) - 4)} for t in texts]
    expected = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    got = by_id(similar_documents.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i].n_links for i in range(len(texts))] == expected and max(expected) > 100


def test_benchmark_overlap(spark, documents, empty):
    items = [(1, PASSAGE), (2, "mit license"), (3, None), (4, "?"), (1, "a"), (None, prose(4, 20))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = by_id(decontamination.benchmark_overlap(documents, benchmark))
    for i, text in enumerate(TEXTS):
        words, hit, names = split(text), set(), set()
        for name, item in items:
            w = split(item)
            for size, start in [(min(13, len(w)), s) for s in range(max(len(w) - 12, min(1, len(w))))]:
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == w[start : start + size]:
                        hit.update(range(at, at + size))
                        names |= {str(name)} - {"None"}
        row = got[3 * i]
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))
    assert decontamination.benchmark_overlap(documents, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    assert decontamination.benchmark_overlap(empty, benchmark).count() == 0


def test_benchmark_near_match(spark):
    words = prose(8, 13, ("ab", "cd", "ef", "gh")).split()
    changed = spark.createDataFrame([(1, " ".join([*words[:6], "other", *words[7:]])), (2, "unrelated words")], "doc_id long, text string")
    got = by_id(decontamination.benchmark_overlap(changed, spark.createDataFrame([(9, " ".join(words))], "item_id long, text string")))
    assert got[1].n_hit == 0 and (got[1].near_items, got[2].near_items) == (["9"], [])


def test_every_window_with_a_few_changes_is_found(spark):
    draw = random.Random(9)
    items = [[draw.choice("abcdefghijklmnop") + draw.choice("xyz") for _ in range(n)] for n in (13, 13, 20, 9, 4, 3)]
    texts, planted = [], []
    for i in range(240):
        name = i % len(items)
        part = items[name][:13]
        for _ in range(len(part) // 4):
            at = draw.randrange(len(part))
            part = part[:at] + draw.choice([[], ["new"], ["new", part[at]]]) + part[at + 1 :]
        texts.append([*prose(i, i % 4).split(), *part, *prose(i, i % 3).split()])
        planted.append(name)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = by_id(decontamination.benchmark_overlap(docs, benchmark))

    def near(text, window):
        slack = len(window) // 4
        held = lambda start: sum(w in text[max(0, start + at - slack) : max(0, start + at + slack + 1)] for at, w in enumerate(window))
        return any(held(start) >= len(window) - slack for start in range(-len(window), len(text)))

    for i, text in enumerate(texts):
        found = {*got[i].near_items, *got[i]["items"]}
        assert str(planted[i]) in found
        assert all(any(near(text, w[at : at + 13]) for at in range(max(1, len(w) - 12))) for w in (items[int(n)] for n in found))


def test_packing_holds_every_token_once(documents, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = packing.tokenizer_path()
    tokenizer = tokenizers.Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    pieces = packing.pack_documents(documents, path).toPandas()
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces.doc_id == 3 * i].sort_values("start")
        assert b"".join(own.ids) == ids.tobytes() and set(own.doc_tokens) == {len(ids)}
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() == sequence.context.iloc[0] and bin(sequence.length.sum()).count("1") == 1
    assert packing.pack_documents(empty, path).count() == 0


def test_encoding_equals_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = packing.tokenizer_path()
    tokenizer = tokenizers.Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    encoding = packing.load_encoding(path)
    for text in ["it's 'round, we'LL they'll ''s", " " * 100_000 + "x", "\n \t\r\n a\u00a0 b\u3000", "a<|endoftext|>b", "!?" * 50_000, "٣½²Ⅷ x1y", *filter(None, TEXTS)]:
        assert encoding.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("space", [" ", "\t", "\n", "\u3000", " \n"])
def test_very_long_white_space_is_encoded(space):
    tokenizers = pytest.importorskip("tokenizers")
    path = packing.tokenizer_path()
    tokenizer = tokenizers.Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    run = space * (60_000 // len(space))
    for text in [run, f"a{run}b", f"{run}<|endoftext|>{run}!", f"x {run}\u00a0 1"]:
        assert packing.encode_text(path, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(packing.encode_text(path, "a" + space * 2_000_000 + "b")) > 2


def test_late_passages_change_the_quality_fit(spark):
    plain = [(prose(i, 40), i % 2) for i in range(40)]
    late = lambda end: spark.createDataFrame([*plain, (prose(99, 30_000) + end, 1)], "text string, label int")
    models = [quality.fit(late(end), steps=20) for end in ("", " #### $$$$ #### $$$$" * 30)]
    assert not np.array_equal(models[0].weights["judge"], models[1].weights["judge"])


def test_packed_texts_keep_special_tokens_whole(spark):
    docs = spark.createDataFrame([(1, "a<|endoftext|>b")], "doc_id long, text string")
    pieces = packing.pack_documents(docs, packing.tokenizer_path()).orderBy("start").collect()
    assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == [64, 50256, 65, 0]


def test_fingerprints_of_edited_texts(documents, empty, monkeypatch):
    monkeypatch.setattr(chunk_fingerprints, "BLOCK_BYTES", 30_000)  # several blocks
    got = by_id(chunk_fingerprints.compare_with_edits(documents))
    for i, text in enumerate(TEXTS):
        text, following = text or "", TEXTS[i - 1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert got[3 * i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[3 * i].near_edited <= 1 and got[3 * i].n_chars == len(text)
    assert got[18].fingerprint == got[21].fingerprint and 0.6 < got[18].near_edited < 0.7
    assert chunk_fingerprints.compare_with_edits(empty).count() == 0


def test_shards_are_even_even_with_one_source(spark, tmp_path):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "hot").alias("source"),
        F.when(F.col("id") % 7 > 0, F.repeat(F.lit("é"), (F.col("id") % 50).cast("int"))).alias("text"),
    )
    sharded = sharding.assign_shards(docs, "doc_id", ["source"], shards=5)
    numbered = sharding.number_rows(sharded.withColumn("size", sharding.text_size(F.col("text"))), "shard", "doc_id").toPandas()
    sizes = numbered.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in numbered.groupby("shard"))
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 3000
    assert sharding.assign_shards(docs.limit(0), "doc_id", ["source"], shards=5).count() == 0


def labelled(spark):
    rows = [(i, prose(i, 40, ("the", "ing", "wor", "sh")), "en", "s", 0) for i in range(60)]
    rows += [(100 + i, prose(i, 40, ("eau", "que", "lle", "ré")), "fr", "s", 0) for i in range(60)]
    return spark.createDataFrame(rows, SCHEMA)


def test_languages_and_spans(spark, documents, empty):
    model = language_id.fit(labelled(spark))
    mixed = prose(900, 30, ("the", "ing", "wor")) + " " + prose(901, 50, ("eau", "que", "lle"))
    docs = spark.createDataFrame([(1, mixed, "old"), (2, None, "old"), (3, "12 !", "old")], "doc_id long, text string, score string")
    got = by_id(language_id.label_spans(docs, model))
    assert [(s.lang, s.first_word, s.n_words) for s in got[1].spans] == [("en", 0, 30), ("fr", 30, 50)]
    assert (got[1].lang_pred, got[2].lang_pred, got[3].lang_pred) == ("fr", "und", "und")
    assert language_id.label_spans(documents, language_id.fit(empty)).where("lang_pred != 'und'").count() == 0
    assert language_id.label_spans(empty, model).count() == 0
    kept = language_id.keep_known_languages(spark, docs.withColumn("lang", F.lit("en")), "")
    assert kept.columns == [*docs.columns, "lang"] and [tuple(r) for r in kept.collect()] == [(1, mixed, "old", "en")]


def test_quality_learns_from_labels(spark, documents, empty):
    texts = [(prose(i, 150), 1) for i in range(80)] + [(prose(i, 150).upper().replace(" ", "!! "), 0) for i in range(80)]
    model = quality.fit(spark.createDataFrame(texts, "text string, label int"))
    fresh = [(1, prose(500, 300)), (2, prose(501, 300).upper().replace(" ", "!! ")), (3, None), (4, "")]
    got = by_id(quality.score_texts(spark.createDataFrame(fresh, "doc_id long, text string"), model))
    assert got[1].quality_score > 0.7 > 0.3 > got[2].quality_score and got[3].quality_score == got[4].quality_score
    assert abs(sum(got[1].passage_weights) - 1) < 1e-3 and len(got[1].passage_weights) == 3
    assert quality.fit(empty.select("text", F.lit(1).alias("label"))) is None
    assert by_id(quality.score_texts(documents, model)).keys() == by_id(documents).keys()
