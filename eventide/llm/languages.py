"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counting runs in Spark over every labelled text; the model is one matrix of log-probabilities
(a row for each n-gram bucket, a column for each language), whose size depends on the number of
languages only.  It is broadcast, and texts are scored in numpy batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.batches import CHARACTER_PIECE_BYTES, code_points, lengths_of, pieces, texts_of, with_columns

UNDETERMINED = "und"
BUCKETS = 1 << 15
SMOOTHING = 0.5

_LETTERS: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """For every code point, whether it is a letter; made once in each Python process."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


@dataclass
class LanguageModel:
    """Languages in order of name, their log-priors, and log-probabilities by language and bucket."""

    languages: list[str]
    priors: np.ndarray
    log_probs: np.ndarray


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed 2- and 3-grams, the text that each belongs to, and the letters of each text.

    Case and the kind of separator don't count; grams without a letter are left out.
    """
    padded = [f" {t.lower()} " for t in texts]
    points = code_points(padded)
    letter = _letter_table()[points]
    sizes = lengths_of(padded)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    x = np.where(letter, points, 32).astype(np.uint32)
    mix = np.uint32(0x9E3779B1)
    second, third = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)
    two = (x[:-1] * mix) ^ (x[1:] * second)
    two_ok = (letter[:-1] | letter[1:]) & (owner[:-1] == owner[1:])
    three = two[:-1] * mix + x[2:] * third
    three_ok = two_ok[:-1] & (owner[:-2] == owner[2:])
    ids = np.concatenate([two[two_ok], three[three_ok]])
    ids = ((ids ^ (ids >> np.uint32(15))) * second) >> np.uint32(17)
    owners = np.concatenate([owner[:-1][two_ok], owner[:-2][three_ok]])
    return ids.astype(np.int32), owners, np.bincount(owner[letter], minlength=len(texts))


def train_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count n-grams over all rows that have a language.

    Rows without text count for the language's prior only.  Without any labelled row, the model
    has no languages and predicts ``und``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for piece in pieces(batches, limit=CHARACTER_PIECE_BYTES):
            texts, langs = texts_of(piece), np.array(piece.column("lang").to_pylist(), object)
            ids, owners, _ = _grams(texts)
            for name in set(langs):
                rows = langs == name
                counts = totals.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                counts[:BUCKETS] += np.bincount(ids[rows[owners]], minlength=BUCKETS)
                counts[BUCKETS] += rows.sum()
        for name, counts in totals.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(found)), pa.array(found.astype(np.int32)), pa.array(counts[found])],
                names=["lang", "bucket", "n"],
            )

    rows = (
        docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
        .where("lang is not null")
        .mapInArrow(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    names = np.array(rows.column("lang").to_pylist(), object)
    languages = sorted(set(names))
    counts = np.zeros((len(languages), BUCKETS + 1))
    if languages:
        place = np.searchsorted(np.array(languages, object), names)
        counts[place, rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    grams, rows_of = counts[:, :BUCKETS] + SMOOTHING, counts[:, BUCKETS]
    return LanguageModel(
        languages,
        np.log(rows_of / max(rows_of.sum(), 1)),
        np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32),
    )


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Append ``lang_pred`` and ``score`` (the posterior probability of that language).

    A text that is NULL or has no letter is ``und`` with score 0; ties go to the language that
    comes first by name.  Input columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(piece: pa.RecordBatch) -> list:
        model, texts = shared.value, texts_of(piece, text)
        if not model.languages:
            return [pa.array([UNDETERMINED] * len(texts)), np.zeros(len(texts))]
        ids, owners, letters = _grams(texts)
        totals = np.stack(
            [np.bincount(owners, logs[ids], minlength=len(texts)) for logs in model.log_probs]
        )
        totals = totals + model.priors[:, None]
        best = totals.argmax(axis=0)
        score = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        known = letters > 0
        names = np.where(known, np.array(model.languages, object)[best], UNDETERMINED)
        return [pa.array(names, pa.string()), np.where(known, score, 0.0)]

    new = {"lang_pred": T.StringType(), "score": T.DoubleType()}
    return with_columns(docs, new, predict, text, CHARACTER_PIECE_BYTES)
