"""The corpus pipeline and its stages on small folders made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storelens.llm import chunk_fingerprints, decontamination, licenses, sharding, similar_documents
from tests.llm.test_documents import SCHEMA, prose

ENGLISH = ("the", "ing", "wor", "sh", "and")
QUESTION = prose(70, 30, ENGLISH)
# Names that the operators use for columns of their own.
CLASHING = (
    "label", "score", "quality_score", "passage_weights", "spans", "lang_pred", "has_letter", "others", "words", "n_words", "n_hit",
    "item_id", "items", "hash", "bucket", "class_id", "n_links", "size", "shard", "slot", "position", "fingerprint", "start", "length", "ids", "id", "key", "n", "value",
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """60 good texts, 60 bad ones, and the odd rows 200 to 206."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, prose(i, 150, ENGLISH), "en", "s", 0) for i in range(60)]
    rows += [(100 + i, prose(i, 150, ENGLISH).upper().replace(" ", "!! "), "en", "s", 0) for i in range(60)]
    copied = prose(300, 150, ENGLISH)
    rows += [(200, None, None, None, None), (201, "", "en", None, 0), (202, "12 ?!", "en", "s", 5), (203, copied, None, "s", None)]
    rows += [(204, copied, "en", "s", 0), (205, copied + " end", "en", "s", 0), (206, prose(301, 100, ENGLISH) + " " + QUESTION, "en", "s", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1) for i in range(60)] + [(100 + i, 0) for i in range(60)] + [(None, 1), (3, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", QUESTION), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_pipeline_keeps_clean_documents_once(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} - {203, 204, 205} == set(range(60))
    assert packed.where("doc_id in (203, 204, 205)").select("doc_id").distinct().count() == 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_takes_clashing_columns_and_empty_tables(spark, folder, name, stage):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    crowded = documents.select("*", *[F.lit("own").alias(c) for c in CLASHING])
    plain, found = stage(spark, documents, folder), stage(spark, crowded, folder)
    assert sorted(map(str, plain.select("doc_id").collect())) == sorted(map(str, found.select("doc_id").collect()))
    if name != "packing":
        assert found.columns == crowded.columns and found.where("score != 'own' or label != 'own'").count() == 0
    assert stage(spark, documents.limit(0), folder).count() == 0


OPERATORS = {
    "licences": (licenses.scan_licences, "n_base"),
    "groups": (similar_documents.similar_groups, "class_id"),
    "fingerprints": (chunk_fingerprints.compare_with_edits, "fingerprint"),
    "shards": (lambda docs: sharding.assign_shards(docs, "doc_id", ["source"], shards=3), "shard"),
    "overlap": (lambda docs: decontamination.benchmark_overlap(docs, docs.selectExpr("doc_id as item_id", "text").where("doc_id > 200")), "n_hit"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_takes_clashing_columns(spark, folder, name):
    operator, result = OPERATORS[name]
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    crowded = documents.select("*", *[F.lit("own").alias(c) for c in CLASHING])
    rows = [sorted(map(tuple, operator(d).select("doc_id", result).collect())) for d in (documents, crowded)]
    assert rows[0] == rows[1] and len(rows[0]) == documents.count()
