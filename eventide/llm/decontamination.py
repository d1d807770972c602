"""Benchmark items that occur in documents, found with DataFrame functions alone.

A document can hold an item only if all its shingles together have enough of the item's weight.  Over
those that do, windows as long as the item are laid wherever a five-word shingle is shared, and each
is compared exactly, by the weight of the item's shingles that the window holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import hinted

SHINGLE = 5
SIMILARITY = 0.8


def _words(text: Column) -> Column:
    """Lower-case words; punctuation and white space only separate them."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str) -> Column:
    """Hashes of the five-word shingles in order; fewer words make one shingle."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0)))
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE))))
    return F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<bigint>"))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", item: str = "item_id"
) -> DataFrame:
    """Return a row for each document and benchmark item that it holds.

    Columns: ``doc_id``, ``item_id``, ``similarity`` (share of the item's shingle weight that the
    window holds; a shingle weighs as much as it has letters), ``start`` and ``n_words`` of the
    best window, the first one if several are equal.  Items or documents that are NULL, without
    words or without a key have no match; an item of fewer than five words matches documents that
    consist of it.  Repeated rows give one result.
    """
    items = benchmark.where(F.col(item).isNotNull()).select(F.col(item).alias("item"), _words(F.col("text")).alias("words"))
    items = hinted(items.where(F.size("words") > 0).distinct().withColumn("hashes", _shingles("words")))
    letters = F.transform(
        F.sequence(F.lit(0), F.size("hashes") - 1),
        lambda i: F.length(F.concat_ws("", F.slice("words", i + 1, SHINGLE))),
    )
    weights = (
        items.select("item", F.explode(F.arrays_zip(F.col("hashes").alias("hash"), letters.alias("weight"))).alias("x"))
        .select("item", "x.hash", "x.weight")
        .distinct()
    )
    places = hinted(
        items.select(F.size("words").alias("n_words"), F.posexplode("hashes").alias("at", "hash")).distinct()
    )
    parsed = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), _words(F.col("text")).alias("words"))
    total = weights.groupBy("item").agg(F.sum("weight").alias("total"))
    weights = hinted(weights.join(total, "item"))
    share = (F.sum("weight") / F.first("total")).alias("similarity")
    possible = (
        parsed.select("doc", F.explode(F.array_distinct(_shingles("words"))).alias("hash"))
        .join(weights, "hash")
        .groupBy("doc", "item")
        .agg(share)
        .where(F.col("similarity") >= similarity)
        .join(items.select("item", F.size("words").alias("n_words")), "item")
        .select("doc", "item", "n_words")
        .distinct()
    )
    possible = hinted(possible)
    parsed = parsed.join(hinted(possible.select("doc").distinct()), "doc", "left_semi")
    shared = parsed.select("doc", F.posexplode(_shingles("words")).alias("place", "hash")).join(places, "hash")
    windows = (
        shared.select("doc", F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start"), "n_words")
        .join(possible.select("doc", "n_words").distinct(), ["doc", "n_words"])
        .groupBy("doc")
        .agg(F.collect_set(F.struct("start", "n_words")).alias("windows"))
    )
    cut = (
        parsed.join(hinted(windows), "doc")
        .select("doc", "words", F.explode("windows").alias("w"))
        .select("doc", "w.*", F.slice("words", F.col("w.start") + 1, F.col("w.n_words")).alias("words"))
        .distinct()
    )
    near = cut.withColumn("hashes", _shingles("words")).join(possible, ["doc", "n_words"])
    held = (
        near.select("doc", "item", "start", "n_words", F.explode(F.array_distinct("hashes")).alias("hash"))
        .join(weights, ["item", "hash"])
        .groupBy("doc", "item", "start", "n_words")
        .agg(share)
        .where(F.col("similarity") >= similarity)
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n_words")).alias("best")
    return (
        held.groupBy("doc", "item")
        .agg(best)
        .select(
            F.col("doc").alias(key),
            F.col("item").alias(item),
            "best.similarity",
            (-F.col("best.before")).alias("start"),
            "best.n_words",
        )
    )
