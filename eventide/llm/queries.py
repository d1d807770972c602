"""The text operators with their production settings, over a folder of tables.

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet``
(doc_id, quality), ``pages.parquet`` (page_id, url, html) and ``benchmark.parquet`` (item_id,
text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import fold
from eventide.llm.decontamination import find_leaks
from eventide.llm.fingerprints import fingerprint_edits
from eventide.llm.language_model import score_texts, train_language_model
from eventide.llm.languages import identify_languages, train_languages
from eventide.llm.near_duplicates import find_near_duplicates
from eventide.llm.packing import pack_documents
from eventide.llm.pages import extract_pages
from eventide.llm.personal_data import KINDS, count_kind, find_personal_data, spans_text
from eventide.llm.quality import score_quality, train_quality
from eventide.llm.repeated_lines import drop_repeated_lines
from eventide.llm.repeats import remove_repeats


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model that has not seen a quarter of them."""
    docs = documents(spark, folder).select("doc_id", "text", "lang", (fold("doc_id", 4) == 2).alias("held_out"))
    model = train_languages(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model that has not seen a fifth of them."""
    docs = documents(spark, folder).select("doc_id", "text", (fold("doc_id", 5) == 0).alias("held_out"))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    positives = labels.where((F.col("quality") == 1) & (fold("doc_id", 5) != 0)).select("doc_id")
    model = train_quality(docs.where("not held_out"), positives)
    return score_quality(docs, model).drop("text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents, with a checksum of each piece's token ids."""
    pieces = pack_documents(documents(spark, folder), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it."""
    return fingerprint_edits(documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet")).drop("html")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Give every document the class of its near-duplicates."""
    return find_near_duplicates(documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find every benchmark item that a document holds."""
    return find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document; count the fixed kinds and list all spans."""
    found = find_personal_data(documents(spark, folder))
    counts = [count_kind("base", kind).alias(f"n_{kind}") for kind in KINDS]
    digest = F.sha2(spans_text("base"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, spans_text("spans").alias("spans"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model that has not seen a tenth of them."""
    docs = documents(spark, folder).select("doc_id", "text", (fold("doc_id", 10) == 0).alias("held_out"))
    return score_texts(docs, train_language_model(docs.where("not held_out")))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that earlier documents have, and sum up what is left of each document."""
    found = drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte strings that occur earlier, and sum up what is left of each document."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
