"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into dictionary phrases, each one a known phrase and one more character, as the
LZ78 compressor does.  Texts that compress well together share phrases.  The hashed phrase set is
cut into bins, and the smallest hash of each bin makes the fingerprint, so the share of equal bins
estimates the likeness of two phrase sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.batches import code_points, hinted, lengths_of, pieces, texts_of

BINS = 256
#: Documents with neighbouring ids are compared in groups of so many ids.
NEIGHBOURS = 256


def parse_phrases(text: str, phrases: dict[str, None], begun: str = "") -> str:
    """Add the phrases of ``text`` to ``phrases``; return the phrase that its end left unfinished."""
    for char in text:
        begun += char
        if begun not in phrases:
            phrases[begun] = None
            begun = ""
    return begun


def signatures(phrase_sets: list[dict[str, None]]) -> np.ndarray:
    """A row of ``BINS`` bytes for each phrase set; bins without a phrase take the next one's."""
    found = np.full(len(phrase_sets) * BINS, np.iinfo(np.uint64).max, np.uint64)
    phrases = [p for s in phrase_sets for p in s]
    if phrases:
        sizes = lengths_of(phrases)
        starts = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(starts, sizes)
        powers = np.cumprod(np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
        points = code_points(phrases).astype(np.uint64) + np.uint64(1)
        hashes = np.add.reduceat(points * powers[place], starts)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
        hashes ^= hashes >> np.uint64(31)
        owner = np.repeat(np.arange(len(phrase_sets)), lengths_of(phrase_sets))
        bins = (hashes % np.uint64(BINS)).astype(np.int64)
        np.minimum.at(found, owner * BINS + bins, hashes // np.uint64(BINS))
    found = found.reshape(-1, BINS)
    twice = np.hstack([found, found])
    empty = twice == np.iinfo(np.uint64).max
    at = np.where(empty, 2 * BINS - 1, np.arange(2 * BINS))
    at = np.minimum.accumulate(at[:, ::-1], axis=1)[:, ::-1][:, :BINS]
    borrowed = np.take_along_axis(twice, at, axis=1) + (at - np.arange(BINS)).astype(np.uint64)
    return ((borrowed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(56)).astype(np.uint8)


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated overlap of two phrase sets (0 to 1), less the bytes that agree by chance."""
    same = (one == other).mean(axis=-1)
    return np.clip((same - 1 / 256) / (1 - 1 / 256), 0, 1)


def fingerprint_edits(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Fingerprint each document and an edited copy that ends like the next document.

    The copy's second half (rounded down) is the beginning of the document with the next higher
    key; the last document is followed by the first.  Returns the key, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    NULL counts as the empty text, whose fingerprint is empty; it is like empty texts only.  Rows
    without a key come first; of repeated keys, each row counts.
    """
    order = F.coalesce(F.col(key), F.lit(-(2**63)))
    home = F.floor(F.col("at") / NEIGHBOURS)
    rows = docs.select(F.col(key).alias("key"), "text", order.alias("at")).withColumn("home", home)
    # The first document of each group also follows the last one of the group before it.
    firsts = rows.groupBy("home").agg(F.min("at").alias("at"))
    before = F.lag("home").over(Window.orderBy("home"))
    last = F.max("home").over(Window.partitionBy())
    visits = hinted(firsts.select("at", F.coalesce(before, last).alias("home")))
    guests = rows.drop("home").join(visits, "at").select("key", "text", "at", "home", F.lit(True).alias("guest"))
    together = (
        rows.withColumn("guest", F.lit(False))
        .unionByName(guests)
        .repartition("home")
        .sortWithinPartitions("home", "guest", "at")
    )
    kind = docs.schema[key].dataType.simpleString()
    return together.mapInArrow(
        _compare,
        f"`{key}` {kind}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one after it, in rows sorted by group and key."""
    waiting: list[tuple] = []
    for piece in pieces(batches):
        keys, homes, guests = (piece.column(c).to_pylist() for c in ("key", "home", "guest"))
        rows = waiting + list(zip(keys, homes, guests, texts_of(piece)))
        own, edited, results = [], [], []
        for i, (key, home, guest, text) in enumerate(rows):
            half = len(text) // 2
            phrases: dict[str, None] = {}
            begun = parse_phrases(text[: len(text) - half], phrases)
            if i + 1 < len(rows) and not guest and rows[i + 1][1] == home:
                copy = phrases.copy()
                end = rows[i + 1][3][:half]
                parse_phrases(end, copy, begun)
                edited.append(copy)
                sha = hashlib.sha256((text[: len(text) - half] + end).encode()).hexdigest()
                results.append((i, key, len(text), sha))
            parse_phrases(text[len(text) - half :], phrases, begun)
            own.append(phrases)
        waiting = rows[-1:]
        if not results:
            continue
        at = np.array([r[0] for r in results])
        filled, copies = signatures(own), signatures(edited)
        some = np.array([bool(p) for p in own])
        both = some[at] == some[at + 1]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([r[1] for r in results], piece.column("key").type),
                pa.array([r[2] for r in results], pa.int64()),
                pa.array([r[3] for r in results]),
                pa.array([filled[i].tobytes().hex() if some[i] else "" for i in at]),
                pa.array([c.tobytes().hex() if some[i] else "" for i, c in zip(at, copies)]),
                pa.array(likeness(filled[at], copies)),
                pa.array(np.where(both, likeness(filled[at], filled[at + 1]), 0.0)),
            ],
            names=["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )
