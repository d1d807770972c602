"""Log-probabilities of texts under a hashed maximum-entropy model with classes of words.

The probability of a token is that of its class, given the words before it, times the token's share
of its class.  Class probabilities come from a softmax over hashed n-gram and skip features, trained
by gradient steps that run in every partition and are averaged.  Shares come from exact counts over
the whole corpus.  The vocabulary grows with the corpus and is joined, never collected; only words
above a fixed frequency, whose number that bounds, are broadcast.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import pieces, saved

CLASSES = 32
ENDINGS = 1024
#: Rows of weights: one for each ending of the last word and of the one before it (a skip feature),
#: one for each pair of classes, and the bias.
FEATURES = 2 * ENDINGS + CLASSES**2 + 1
#: Words of at least one in so many tokens are broadcast, so there are at most as many of them.
FREQUENT = 1_000_000
#: Added to each count.
SMOOTHING = 0.1
#: Each round trains on its own part of the documents, so that all are seen once.
ROUNDS = 3
STEP = 8192
#: Bytes of text that are tokenized together.
PIECE = 4_000_000

#: The token after the last word of each text; no word is empty.
END = ""


@dataclass
class Tokens:
    """The tokens of some texts: distinct words, and for each token its word, text and class."""

    words: list[str]
    word: np.ndarray
    owner: np.ndarray
    classes: np.ndarray
    features: np.ndarray


def split_words(texts: pa.Array) -> pa.ListArray:
    return pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))


def word_class(word: str) -> int:
    """Words with the same last two characters share a class; the end token has its own."""
    return zlib.crc32(word[-2:].encode()) % (CLASSES - 1) + 1 if word else 0


class Endings(dict):
    """Class times ``ENDINGS`` plus ending (a hash) of words, by their last three characters."""

    def __missing__(self, last: str) -> int:
        ending = zlib.crc32(last.encode()) % (ENDINGS - 2) + 2 if last else 0
        self[last] = word_class(last) * ENDINGS + ending
        return self[last]


def tokenize(texts: pa.Array) -> Tokens:
    split = split_words(texts)
    flat = split.flatten()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    owner = pc.list_parent_indices(split).to_numpy(zero_copy_only=False)[real]
    coded = flat.filter(pa.array(real)).dictionary_encode()
    words = [END, *coded.dictionary.to_pylist()]
    counts = np.bincount(owner, minlength=len(texts)) + 1
    ends = np.cumsum(counts) - 1
    word = np.zeros(counts.sum(), np.int64)
    is_word = np.ones(len(word), bool)
    is_word[ends] = False
    word[is_word] = coded.indices.to_numpy(zero_copy_only=False) + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    rank = np.arange(len(word)) - np.repeat(ends + 1 - counts, counts)
    known = Endings()
    codes = np.fromiter((known[w[-3:]] for w in words), np.int32, len(words))[word]
    classes, endings = np.divmod(codes, ENDINGS)
    last, skipped = (np.where(rank >= back, np.roll(endings, back), 1) for back in (1, 2))
    one, two = (np.where(rank >= back, np.roll(classes, back), 0) for back in (1, 2))
    features = np.stack([last, ENDINGS + skipped, 2 * ENDINGS + one * CLASSES + two])
    return Tokens(words, word, owner, classes, features)


def class_log_probs(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Natural log-probabilities of all classes (rows) for each token (columns)."""
    scores = weights[features[0]]
    for row in features[1:]:
        scores += weights[row]
    scores = np.ascontiguousarray((scores + weights[-1]).T)
    scores -= scores.max(axis=0)
    return scores - np.log(np.exp(scores).sum(axis=0))


def descend(weights: np.ndarray, seen: np.ndarray, tokens: Tokens, rate: float = 0.7) -> None:
    """Gradient steps over some tokens, in place; ``seen`` counts how often each feature occurred."""
    for start in range(0, len(tokens.word), STEP):
        features, classes = tokens.features[:, start : start + STEP], tokens.classes[start : start + STEP]
        slope = np.exp(class_log_probs(weights, features))
        slope[classes, np.arange(len(classes))] -= 1
        for row in features:
            order = np.argsort(row.astype(np.int16), kind="stable")
            row = row[order]
            first = np.flatnonzero(np.diff(row, prepend=-1))
            n = np.diff(first, append=len(row))
            step = (rate / (n + 10)).astype(np.float32)
            weights[row[first]] -= (np.add.reduceat(slope.take(order, axis=1), first, axis=1) * step).T
            seen[row[first]] += n


@dataclass
class LanguageModel:
    """Counts by word (a table), totals, weights of the class softmax, and the frequent words' counts."""

    counts: DataFrame
    tokens: int
    vocabulary: int
    weights: np.ndarray
    class_totals: np.ndarray
    frequent: dict[str, int]

    @property
    def unseen(self) -> float:
        """The probability of a word that training has not seen."""
        return SMOOTHING / (self.tokens + SMOOTHING * (self.vocabulary + 1))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, limit=16_000_000):
        flat = split_words(piece.column("text")).flatten()
        found = pc.value_counts(flat.filter(pc.not_equal(flat, "")))
        words, counts = found.field("values").to_pylist() + [END], found.field("counts").to_pylist() + [piece.num_rows]
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array(map(word_class, words), pa.int32()), pa.array(counts, pa.int64())],
            names=["word", "class", "n"],
        )


def train_language_model(docs: DataFrame, key: str = "doc_id", rounds: int = ROUNDS) -> LanguageModel:
    """Count all words of ``text`` and train the class softmax on all documents."""
    counts = docs.select("text").mapInArrow(_count, "word string, class int, n long")
    counts = saved(counts.groupBy("word", "class").agg(F.sum("n").alias("n")))
    sizes = counts.groupBy("class").agg(F.sum("n"), F.count("*")).collect()
    totals, tokens, vocabulary = np.full(CLASSES, 1e-9), sum(r[1] for r in sizes), sum(r[2] for r in sizes)
    for number, n, distinct in sizes:
        totals[number] = n + SMOOTHING * distinct
    frequent = counts.where(F.col("n") >= max(tokens / FREQUENT, 1)).select("word", "n").toArrow()
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    weights[-1] = np.log(totals / totals.sum())
    for part in range(rounds):
        chosen = docs.where(F.pmod(F.xxhash64(key, F.lit("round")), F.lit(rounds)) == part)
        weights = _train_round(chosen, weights)
    known = dict(zip(frequent.column("word").to_pylist(), frequent.column("n").to_pylist()))
    return LanguageModel(counts, tokens, vocabulary, weights, totals, known)


def _train_round(docs: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Every partition goes on from the same weights; a feature's rows are averaged by how often it occurred."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = shared.value.copy(), np.zeros(FEATURES, np.int64)
        for piece in pieces(batches, limit=PIECE):
            descend(own, seen, tokenize(piece.column("text")))
        found = np.flatnonzero(seen)
        rows = pa.FixedSizeListArray.from_arrays(pa.array(own[found].ravel()), CLASSES)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.astype(np.int32)), pa.array(seen[found]), rows.cast(pa.list_(pa.float32()))],
            names=["feature", "n", "weights"],
        )

    sums = [F.sum(F.col("weights")[i] * F.col("n")) / F.sum("n") for i in range(CLASSES)]
    trained = (
        docs.select("text")
        .mapInArrow(train, "feature int, n long, weights array<float>")
        .groupBy("feature")
        .agg(F.array(*sums).alias("weights"))
        .toArrow()
    )
    weights = weights.copy()
    if trained.num_rows:
        new = np.array(trained.column("weights").to_pylist(), np.float32)
        weights[trained.column("feature").to_numpy()] = new
    return weights


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` by ``n_tokens, n_known, train_tokens, base_score, score``.

    ``base_score`` is the log10 probability by word counts alone.  Both give a word that training has
    not seen the same small probability.  NULL counts as the empty text, which is one end token.  Input
    columns named like the new ones are replaced.
    """
    new = ["text", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [f for f in docs.schema.fields if f.name.lower() not in new]
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.frequent, model.weights, np.log10(model.class_totals)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, weights, class_totals = shared.value
        number = TaskContext.get().partitionId() << 33
        for piece in pieces(batches, limit=PIECE):
            tokens, rows = tokenize(piece.column("text")), piece.num_rows
            terms = np.empty(len(tokens.word))
            for start in range(0, len(terms), STEP):
                part = slice(start, start + STEP)
                logs = class_log_probs(weights, tokens.features[:, part])
                terms[part] = logs[tokens.classes[part], np.arange(logs.shape[1])]
            terms = terms / np.log(10) - class_totals[tokens.classes]
            counts = np.fromiter((frequent.get(w, 0) for w in tokens.words), np.int64, len(tokens.words))[tokens.word]
            common = counts > 0
            base = np.log10(counts + SMOOTHING)

            def by_text(x: np.ndarray) -> np.ndarray:
                return np.bincount(tokens.owner[common], x[common], minlength=rows)

            # Other words are looked up in the table of counts, each once for every text.
            pairs = tokens.owner[~common] * len(tokens.words) + tokens.word[~common]
            pairs, at, n = np.unique(pairs, return_inverse=True, return_counts=True)
            owner, word = np.divmod(pairs, len(tokens.words))
            ids = number + np.arange(rows)
            number += rows
            info = piece.select([f.name for f in kept]).to_struct_array()
            words = pa.array([f" {i}" for i in ids.tolist()] + [tokens.words[w] for w in word.tolist()], pa.string())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([ids, ids[owner]])),
                    pa.concat_arrays([info, pa.nulls(len(pairs), info.type)]),
                    words,
                    pa.array(np.concatenate([by_text(np.ones(len(base))), n]).astype(np.int64)),
                    pa.array(np.concatenate([by_text(terms), np.bincount(at, terms[~common], minlength=len(pairs))])),
                    pa.array(np.concatenate([by_text(base), np.zeros(len(pairs))])),
                ],
                names=["row", "info", "word", "n", "term", "base"],
            )

    info = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in kept)
    schema = f"row long, info struct<{info}>, word string, n long, term double, base double"
    parts = docs.select(*(F.col(f"`{f.name}`") for f in kept), "text").mapInArrow(score, schema)
    counts = model.counts.select("word", F.col("n").alias("count"))
    total, unseen = F.col("info").isNotNull(), float(np.log10(model.unseen))
    known = total | F.col("count").isNotNull()
    base = F.when(total, F.col("base")).otherwise(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING))
    seen = float(np.log10(max(1 - model.unseen, 1e-300)))
    model_score = F.when(known, base + F.col("term") + F.col("n") * seen).otherwise(F.col("n") * unseen)
    divisor = float(np.log10(model.tokens + SMOOTHING * (model.vocabulary + 1)))
    return (
        parts.join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.first("info", ignorenulls=True).alias("info"),
            F.sum("n").alias("n_tokens"),
            F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("n_known"),
            F.lit(model.tokens).cast("long").alias("train_tokens"),
            (F.sum(base) - F.sum("n") * divisor).alias("base_score"),
            F.sum(model_score).alias("score"),
        )
        .select("info.*", *new[1:])
    )
