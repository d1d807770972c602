"""Packing without padding: each document is cut into pieces whose lengths are powers of two.

A document of n tokens gives full sequences of the longest length and then one piece for each
binary digit of the rest.  Every piece is a sequence of its own, so none holds two documents and
none needs padding; batches are made of pieces of one length (``bucket``).
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.batches import pieces, texts_of

LONGEST = 2048
END_ID = 1


class TextCodes:
    """Token ids (little-endian, 4 bytes each) of texts, exactly as the tokenizer gives them.

    If the tokenizer drops spaces between words, only distinct words are tokenized, in lower case if it
    takes no notice of case, and without the punctuation after them if it splits there.  Otherwise texts are
    tokenized whole.  Once ``most`` words are known, those that have not occurred since the last time this
    happened are forgotten.
    """

    def __init__(self, path: str, most: int = 300_000):
        self.tokenizer, self.most, self.known, self.older = Tokenizer.from_file(path), most, {}, {}
        self.by_word = self._ids("One two.\nTHREE") == self._ids("One") + self._ids("two.") + self._ids("THREE")
        self.by_word &= self._ids("a b") != self._ids("ab")
        self.any_case = self._ids("THREE \u00c9A") == self._ids("three \u00e9a")
        # Tokens that stand for themselves, like marks of the end of a text, may hold spaces and have a case.
        self.marks = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        tokens = self.tokenizer.get_vocab() if suffix else {}
        self.lasts = np.zeros(max(tokens.values(), default=0) + 1, bool)
        self.lasts[[number for token, number in tokens.items() if token.endswith(suffix)]] = True
        self.closing = "".join(filter(self._splits_before, ".,;:!?"))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _splits_before(self, sign: str) -> bool:
        splitter = self.tokenizer.pre_tokenizer
        return splitter is not None and [part for part, _ in splitter.pre_tokenize_str(f"one{sign * 2}")] == ["one", sign * 2]

    def _tokenize(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), 10_000):
            for found in self.tokenizer.encode_batch_fast(texts[start : start + 10_000], add_special_tokens=False):
                yield np.array(found.ids, "<u4").tobytes()

    def _tokenize_plain(self, words: list[str]) -> Iterator[bytes]:
        """Words of letters only, many at a time if the tokenizer marks the last token of each."""
        if not self.lasts.any():
            yield from self._tokenize(words)
            return
        groups = [words[start : start + 200] for start in range(0, len(words), 200)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            cuts = [0, *(4 * np.flatnonzero(self.lasts[ids]) + 4).tolist()]
            if len(cuts) != len(group) + 1:
                # The tokenizer splits some of these words, or leaves them out.
                yield from self._tokenize(group)
                continue
            ids = ids.tobytes()
            yield from (ids[start:end] for start, end in zip(cuts, cuts[1:]))

    def _learn(self, words: list[str]) -> None:
        stems = {word: stem for word in words if (stem := word.rstrip(self.closing)) != word and stem.isalpha()}
        ends = {word[len(stem) :] for word, stem in stems.items()}
        new = {word for word in words if word not in stems}.union(stems.values(), ends).difference(self.known)
        plain = [word for word in new if word.isalpha()]
        self.known.update(zip(plain, self._tokenize_plain(plain)))
        other = list(new.difference(plain))
        self.known.update(zip(other, self._tokenize(other)))
        self.known.update((word, self.known[stem] + self.known[word[len(stem) :]]) for word, stem in stems.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word or any(mark in text for mark in self.marks for text in texts):
            return list(self._tokenize(texts))
        if self.any_case:
            # At the end of a word, this sigma has another lower case here than in tokenizers.
            texts = [text.replace("\u03a3", "\u03c3").lower() for text in texts]
        split = pc.split_pattern(pa.array([text.replace("\n", " ") for text in texts], pa.large_string()), " ")
        places = split.flatten().dictionary_encode()
        words = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.most:
            self.known, self.older = {}, self.known
        new = [word for word in words if word not in self.known]
        self.known.update((word, self.older[word]) for word in new if word in self.older)
        self._learn([word for word in new if word not in self.known])
        found = pa.array([self.known[word] for word in words], pa.large_binary()).take(places.indices)
        ends = np.frombuffer(found.buffers()[1], np.int64)[split.offsets.to_numpy()].tolist()
        ids = (found.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
        return [ids[start:end] for start, end in zip(ends, ends[1:])]


class SharedCodes:
    """The codes for a tokenizer file, made where they are first used.

    To be broadcast: a Python process then keeps them, and the words that they know, from task to task
    of one job, and Spark drops them when the process goes on to other work.
    """

    def __init__(self, path: str):
        self.path = path

    @cached_property
    def codes(self) -> TextCodes:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return TextCodes(self.path)


def binary_pieces(n: int, longest: int = LONGEST) -> np.ndarray:
    """Lengths that add up to ``n``: as many of the longest as fit, then falling powers of two."""
    rest = n % longest
    powers = [1 << b for b in reversed(range(longest.bit_length() - 1)) if rest >> b & 1]
    return np.array([longest] * (n // longest) + powers, np.int64)


def pack_documents(docs: DataFrame, tokenizer: str, longest: int = LONGEST, key: str = "doc_id") -> DataFrame:
    """Return a row for each piece: ``doc_id, start, length, doc_tokens, ids, sequence_id, bucket, offset``.

    ``tokenizer`` is a tokenizer file that every executor can read; ``longest`` is a power of two.
    Each document ends with one end token, so an empty or NULL text gives one piece of length 1.
    ``ids`` are little-endian unsigned 32-bit numbers.  Repeated rows are packed once each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(SharedCodes(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, end = shared.value.codes, np.array([END_ID], "<u4").tobytes()
        for piece in pieces(batches):
            keys = piece.column(0).to_pylist()
            rows = []
            for doc, ids in zip(keys, codes.encode(texts_of(piece))):
                ids += end
                total, start = len(ids) // 4, 0
                for length in binary_pieces(total, longest).tolist():
                    rows.append((doc, start, length, total, ids[4 * start : 4 * (start + length)]))
                    start += length
            columns = list(zip(*rows))
            kinds = [piece.schema.field(0).type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=[key, "start", "length", "doc_tokens", "ids"]
            )

    kind = docs.schema[key].dataType.simpleString()
    return (
        docs.select(key, F.col("text").alias("text"))
        .mapInArrow(run, f"`{key}` {kind}, start long, length long, doc_tokens long, ids binary")
        .select(
            "*",
            F.monotonically_increasing_id().alias("sequence_id"),
            F.col("length").alias("bucket"),
            F.lit(0).cast("long").alias("offset"),
        )
    )
