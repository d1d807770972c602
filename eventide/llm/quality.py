"""Quality scores learned from positive and unlabelled texts.

A logistic model on character shapes and repeated words is fitted with the non-negative unbiased risk of
positive-unlabelled learning: trusted positives, texts whose quality nobody has marked, and a
class prior estimated from the two.  No text is ever used as a known negative.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.batches import code_points, lengths_of, pieces, texts_of, with_columns

#: Most trusted positives, and most unlabelled texts, that a fit takes.
SAMPLE = 10_000

#: Characters that share a shape; other ASCII characters share the last shape but one.
SHAPES = ["\t \x0b\x0c", "\n\r", "0123456789", ".", ",;:", "!?", "#$%&*", "|", "\"'`", "()[]{}<>", "-_/\\"]
LOWER, UPPER, OTHER_ASCII, BEYOND = (len(SHAPES) + i for i in range(4))
KINDS = 16
FEATURES = KINDS**2 + 2

_TABLES: list[np.ndarray] = []


def _shape_table() -> np.ndarray:
    """The shape of every code point; made once in each Python process."""
    if not _TABLES:
        table = np.full(0x110000, BEYOND, np.uint8)
        table[:128] = OTHER_ASCII
        for c in range(0x3000):
            if chr(c).isalpha():
                table[c] = UPPER if chr(c).isupper() else LOWER
        for shape, chars in enumerate(SHAPES):
            table[[ord(c) for c in chars]] = shape
        _TABLES.append(table)
    return _TABLES[0]


def shape_features(texts: list[str]) -> np.ndarray:
    """One row for each text: square roots of the shares of its pairs of adjacent shapes, and of
    words that repeat the word before them or any earlier word.
    """
    padded = [f"\n{t}\n" for t in texts]
    shapes = _shape_table()[code_points(padded)].astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), lengths_of(padded))
    pairs = owner[:-1] * KINDS**2 + shapes[:-1] * KINDS + shapes[1:]
    pairs = pairs[owner[:-1] == owner[1:]]
    counts = np.bincount(pairs, minlength=len(texts) * KINDS**2).reshape(len(texts), -1)
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.sqrt(np.hstack([shares, [_repeats(t.split()) for t in texts]])).astype(np.float32)


def _repeats(words: list[str]) -> tuple[float, float]:
    n = max(len(words), 1)
    return sum(map(eq, words, words[1:])) / n, 1 - max(len(set(words)), 1) / n


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(features @ self.weights + self.bias)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _descend(gradient, size: int, steps: int) -> tuple[np.ndarray, float]:
    """Adam on a weight vector with a bias; ``gradient`` maps the two to their gradients."""
    at, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        g = gradient(at[:-1], at[-1])
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        at -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return at[:-1], float(at[-1])


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among the unlabelled, from scores that tell the two apart.

    Above any threshold, the unlabelled hold at least the prior times the positives' share.  The
    threshold with the tightest ratio, allowing for sampling error, bounds the prior.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.95, 96))
    above = 1 - np.searchsorted(np.sort(positive), cuts) / len(positive)
    beyond = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    slack = np.sqrt(np.log(20) / 2) * (len(positive) ** -0.5 + len(unlabelled) ** -0.5)
    best = np.argmin((beyond + slack) / above)
    return float(np.clip(beyond[best] / above[best], 0.01, 0.99))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, steps: int = 400) -> QualityModel:
    """Minimise the non-negative unbiased risk.  Without positives, every text scores 0.5."""
    size = positive.shape[1]
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(size), 0.0, 0.5)

    def averaged(x: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return np.append(slope @ x, slope.sum()) / len(x)

    def told_apart(w: np.ndarray, b: float) -> np.ndarray:
        p, u = _sigmoid(positive @ w + b), _sigmoid(unlabelled @ w + b)
        return averaged(positive, p - 1) + averaged(unlabelled, u) + 1e-4 * np.append(w, 0)

    w, b = _descend(told_apart, size, steps)
    prior = estimate_prior(positive @ w + b, unlabelled @ w + b)

    def risk(w: np.ndarray, b: float) -> np.ndarray:
        zp, zu = positive @ w + b, unlabelled @ w + b
        p, u = _sigmoid(zp), _sigmoid(zu)
        as_negative = averaged(unlabelled, u) - prior * averaged(positive, p)
        loss = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        decay = 1e-4 * np.append(w, 0)
        # A negative class can't have a risk below zero: where the estimate does, step back.
        return (prior * averaged(positive, p - 1) + as_negative if loss >= 0 else -as_negative) + decay

    return QualityModel(*_descend(risk, size, steps), prior)


def train_quality(docs: DataFrame, positives: DataFrame, sample: int = SAMPLE, key: str = "doc_id") -> QualityModel:
    """Fit on at most ``sample`` trusted positives and as many unlabelled texts.

    ``positives`` holds the keys of trusted texts.  Both samples are the rows whose hashed key is
    smallest, so they are the same in every run; the broadcast list of keys has at most twice
    ``sample`` rows.
    """

    def first(keys: DataFrame, trusted: bool) -> DataFrame:
        keys = keys.select(key).where(F.col(key).isNotNull()).distinct()
        return keys.orderBy(F.xxhash64(key), key).limit(sample).withColumn("trusted", F.lit(trusted))

    chosen = first(positives.join(docs.select(key), key, "left_semi"), True).unionByName(first(docs, False))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            rows = shape_features(texts_of(piece))
            yield pa.RecordBatch.from_arrays(
                [piece.column("trusted"), pa.array([r.tobytes() for r in rows])], names=["trusted", "features"]
            )

    rows = (
        docs.select(key, "text")
        .join(F.broadcast(chosen), key)
        .select("trusted", "text")
        .mapInArrow(features, "trusted boolean, features binary")
        .toArrow()
    )
    x = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32).reshape(-1, FEATURES)
    trusted = np.array(rows.column("trusted").to_pylist(), bool)
    return fit_positive_unlabelled(x[trusted], x[~trusted])


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Append ``score`` (0 to 1, higher is better) and ``predicted`` (1 from the threshold on).

    NULL counts as the empty text.  Input columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(piece: pa.RecordBatch) -> list:
        scores = shared.value.score(shape_features(texts_of(piece))).astype(float)
        return [scores, (scores >= threshold).astype(np.int32)]

    return with_columns(docs, {"score": T.DoubleType(), "predicted": T.IntegerType()}, score)
