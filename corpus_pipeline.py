"""From raw documents to packed training sequences.

Documents in unknown languages and of low quality go, one document of each near-duplicate group
stays, documents with benchmark passages go, and the rest is tokenized and packed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from storelens.llm import decontamination, language_id, packing, quality, similar_documents
from storelens.session import work_path

STAGES = [
    ("language", language_id.keep_known_languages),
    ("quality", quality.keep_good_documents),
    ("near duplicates", similar_documents.drop_near_duplicates),
    ("benchmark passages", decontamination.drop_contaminated),
    ("packing", packing.pack_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Each stage's result is written to the shared checkpoint folder and read again, so a lost
    executor costs no more than the stage at hand.
    """
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, documents, sf_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
