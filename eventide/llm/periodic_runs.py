"""Stretches of words that repeat with a period, found as diagonals of matching words.

Word i matches word i - q on the diagonal of lag q, and a row of m matches there is a stretch of
m + q words with period q.  Going through the words, each earlier occurrence makes the diagonal of
its lag longer, and a diagonal that ends long enough is a run.

In very repetitive texts a word has countless earlier occurrences, so diagonals advance by blocks of
words instead.  A lag needs at least as many matches as it is long; so longer lags go by longer
blocks, and each block looks no further back than a few times its length.  Both ends of a diagonal are
then found by halving steps over sums of hashes.  This takes about n log n steps for n words of any kind.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventide.llm.batches import lengths_of, with_columns

#: A run has at least so many words, and at least two periods.
SHORTEST = 12
#: Any run holds so many matches in a row: 12 - q for short lags q, q for long ones.
MATCHES = 6
#: Matches looked at together, which bounds the memory.
AT_ONCE = 2_000_000

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))

_PRIMES = np.array([[2147483647], [2147483629]], np.uint64)
_BASES = (1103515245, 1299709)


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    found = np.ones(1, np.uint64)
    while len(found) < n:
        step = np.uint64(pow(base, len(found), prime))
        found = np.concatenate([found, found * step % np.uint64(prime)])
    return found[:n]


class Blocks:
    """Hashes of any blocks of a row of word numbers, each from two sums."""

    def __init__(self, words: np.ndarray):
        primes = [int(p) for p in _PRIMES[:, 0]]
        spread = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)
        up = np.stack([_powers(b, p, len(words)) for b, p in zip(_BASES, primes)])
        sums = np.cumsum(spread % _PRIMES * up % _PRIMES, axis=1, dtype=np.uint64)
        self.sums = np.concatenate([np.zeros((2, 1), np.uint64), sums], axis=1)
        self.down = np.stack([_powers(pow(b, -1, p), p, len(words) + 1) for b, p in zip(_BASES, primes)])

    def at(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        found = (self.sums[:, ends] - self.sums[:, starts]) % _PRIMES * self.down[:, starts] % _PRIMES
        return found[0] << np.uint64(31) | found[1]

    def common(self, a: np.ndarray, b: np.ndarray, most: int, step: int) -> np.ndarray:
        """How many words match from ``a`` and ``b`` on (``step`` 1) or before them (``step`` -1); b < a."""
        found, n = np.zeros(len(a), np.int64), self.sums.shape[1] - 1
        for power in reversed(range(int(most).bit_length())):
            size = 1 << power
            low_a, low_b = (a + found, b + found) if step > 0 else (a - found - size, b - found - size)
            fits = np.flatnonzero((low_b >= 0) & (low_a + size <= n))
            x, y = low_a[fits], low_b[fits]
            found[fits[self.at(x, x + size) == self.at(y, y + size)]] += size
        return found


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows of ``start, length, period`` for a row of word numbers, by start and period.

    ``longest`` is the length of the longest text in ``words``; a number between two texts that occurs
    nowhere else keeps them apart.
    """
    blocks, found = Blocks(words), [np.zeros((0, 3), np.int64)]
    block, low, high = MATCHES // 2, 1, 8
    while 2 * low <= longest and block <= len(words):
        hashes = blocks.at(slice(0, len(words) - block + 1), slice(block, None))
        order = np.argsort(hashes, kind="stable")
        groups = np.cumsum(np.diff(hashes[order], prepend=hashes[order[:1]]) != 0)
        group = np.empty_like(groups)
        group[order] = groups
        # Positions of equal blocks lie side by side, so those in reach are a range of this list.
        places = groups * len(words) + order
        at = np.arange(0, len(hashes), block)
        first = np.searchsorted(places, group[at] * len(words) + np.maximum(at - high + 1, 0))
        last = np.searchsorted(places, group[at] * len(words) + np.maximum(at - low + 1, 0))
        ends = np.cumsum(last - first)
        start = 0
        while start < len(at):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + AT_ONCE, side="right")))
            sizes = (last - first)[start:stop]
            late = np.repeat(at[start:stop], sizes)
            early = order[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - first[start:stop], sizes)]
            # Only the first block of a diagonal is followed to both ends.
            before = early >= block
            before[before] = hashes[late[before] - block] == hashes[early[before] - block]
            late, early = late[~before], early[~before]
            head, tail = blocks.common(late, early, block, -1), blocks.common(late, early, longest, 1)
            lag = late - early
            enough = head + tail >= np.maximum(lag, SHORTEST - lag)
            found.append(np.stack([early - head, head + tail + lag, lag], axis=1)[enough])
            found[:] = [_smallest_periods(np.concatenate(found))]
            start = stop
        block, low, high = high // 2, high, 2 * high
    return found[0] if len(found) == 1 else _smallest_periods(np.concatenate(found))


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Of runs over the same words, whose periods are multiples, keep the one with the smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repetitive(words: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` texts have the same ``MATCHES`` words twice; no other can hold a run."""
    found = np.zeros(n, bool)
    if len(words) > MATCHES:
        size = len(words) - MATCHES + 1
        hashes = np.zeros(size, np.uint64)
        for k in range(MATCHES):
            hashes = (hashes ^ words[k : k + size].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        hashes = (hashes ^ owner[:size].astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
        order = np.argsort(hashes)
        found[owner[order[1:][np.diff(hashes[order]) == 0]]] = True
    return found


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs``, the periodic runs of each text, and ``collapsed``, the text without their repetitions.

    Words are what ASCII white space parts.  A run is a stretch of at least 12 words and two periods
    that no word beside it continues; it is given as ``start`` (a word's number from 0), ``length`` and
    ``period`` in words, in order of start and period.  Of each run its first period stays.  What is
    left is joined by single spaces.  A NULL, empty or blank text has no words and no runs.  Texts are
    read whole, however long; every row is treated by itself, so repeated rows give the same result.
    """

    def compute(piece: pa.RecordBatch) -> list:
        texts = [(text or b"").split() for text in piece.column("text").cast(pa.binary()).to_pylist()]
        sizes = lengths_of(texts)
        numbers = defaultdict(count().__next__)
        words = np.fromiter((numbers[word] for text in texts for word in text), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(texts)), sizes)
        chosen = np.flatnonzero(_repetitive(words, owner, len(texts)))
        runs, owners = np.zeros((0, 3), np.int64), np.zeros(0, np.int64)
        starts = np.cumsum(sizes) - sizes
        if len(chosen):
            gaps = np.cumsum(sizes[chosen] + 1)
            row = np.concatenate([np.append(words[starts[i] : starts[i] + sizes[i]], len(numbers) + i) for i in chosen])
            runs = find_runs(row, int(sizes[chosen].max()))
            place = np.searchsorted(gaps, runs[:, 0], side="right")
            owners = chosen[place]
            runs[:, 0] -= (gaps - sizes[chosen] - 1)[place]
        cuts = np.zeros(len(words) + 1, np.int64)
        np.add.at(cuts, starts[owners] + runs[:, 0] + runs[:, 2], 1)
        np.add.at(cuts, starts[owners] + runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(cuts[:-1]) == 0
        for i in np.unique(owners).tolist():
            texts[i] = [texts[i][k] for k in np.flatnonzero(kept[starts[i] : starts[i] + sizes[i]]).tolist()]
        bounds = np.append(0, np.cumsum(np.bincount(owners, minlength=len(texts)))).astype(np.int32)
        fields = pa.StructArray.from_arrays(list(map(pa.array, runs.T.copy())), ["start", "length", "period"])
        return [pa.ListArray.from_arrays(bounds, fields), pa.array(map(b" ".join, texts), pa.binary()).cast(pa.string())]

    return with_columns(docs, {"runs": RUNS, "collapsed": T.StringType()}, compute)
