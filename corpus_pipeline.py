"""Prepare a training corpus from ``documents``: one text operator after the other.

Each stage takes what the one before it kept.  The last one returns packed token sequences, the
others return documents with all their columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import hinted
from eventide.llm.decontamination import find_leaks
from eventide.llm.languages import UNDETERMINED, identify_languages, train_languages
from eventide.llm.near_duplicates import find_near_duplicates
from eventide.llm.packing import pack_documents
from eventide.llm.personal_data import redact_documents
from eventide.llm.queries import documents, tokenizer_path
from eventide.session import checkpoint_root


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in no language: those that are empty, NULL or without letters."""
    model = train_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Other columns are numbered meanwhile, as the operator's own columns would replace some of them.
    names = [name if name == "text" else f"column {i}" for i, name in enumerate(docs.columns)]
    found = identify_languages(docs.toDF(*names), model).where(F.col("lang_pred") != UNDETERMINED)
    return found.select(*names).toDF(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row whole, its text, and a key of id and text: ids can be missing, or stand for several texts."""
    key = F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("same"))
    return docs.select(F.struct(*docs.columns).alias("row"), "text", key.alias("key"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicates, keep the document with the least id; of repeated rows, keep one."""
    rows = _keyed(docs)
    classes = find_near_duplicates(rows, "key")
    others = classes.where("key != class_id").select("key")
    kept = rows.join(hinted(others), "key", "left_anti")
    repeated = hinted(classes.groupBy("key").count().where("count > 1").select("key"))
    single = kept.join(repeated, "key", "left_anti")
    first = kept.join(repeated, "key", "left_semi").dropDuplicates(["key"])
    return single.unionByName(first).select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = _keyed(docs)
    leaks = find_leaks(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), key="key").select("key").distinct()
    return rows.join(hinted(leaks), "key", "left_anti").select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut documents into token sequences that need no padding."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language identification", known_language),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; results in between go to the shared checkpoint folder."""
    docs, place = documents(spark, folder), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if number < len(STAGES) - 1:
            docs.write.parquet(f"{place}/{number}")
            docs = spark.read.parquet(f"{place}/{number}")
    return docs
