"""Removal of long byte strings that occur earlier in the corpus.

A suffix array over the whole corpus would put equal strings side by side.  Here the suffixes are
first dealt out so that equal ones meet: every string of ``LENGTH`` bytes is represented by the
smallest hashed k-mer in it, its anchor, and neighbouring strings mostly share their anchor.  Runs of
strings with one anchor are compared by prefix hashes.  Runs that occur again as a whole are settled
by that; where runs differ but share an anchor, their suffixes are merge-sorted by the hash of their
first ``LENGTH`` bytes, and neighbours that look equal are verified byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import pieces, saved, texts_of

LENGTH = 100
ANCHOR = 24

_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64(2**24 - 1)
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, 2**21)
        _POWERS[:] = [np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 2**64))]
    return _POWERS[0], _POWERS[1]


class PrefixHashes:
    """Polynomial hashes of any substring of some bytes, from the hashes of all prefixes."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers(len(data) + 1)
        terms = (data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)]
        self.prefixes = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self.prefixes[ends] - self.prefixes[starts]) * self.inverse[starts])

    def all_of(self, length: int) -> np.ndarray:
        """The hash of each substring of one length."""
        n = len(self.prefixes) - length
        return _mix((self.prefixes[length:] - self.prefixes[:n]) * self.inverse[:n])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def anchor_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of ``LENGTH``-byte strings with one anchor, in texts that end at ``ends``.

    Returns the anchor, the hash of all bytes of the run, its first string's place, and how many
    strings it has.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = PrefixHashes(data)
    grams = hashes.all_of(ANCHOR)
    least = (grams & ~_PLACE) | (np.arange(len(grams), dtype=np.uint64) & _PLACE)
    width, span = LENGTH - ANCHOR + 1, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    place = np.arange(len(least))
    at = place + ((least - place.astype(np.uint64)) & _PLACE).astype(np.int64)
    inside = np.ones(len(least), bool)
    for k in range(1, LENGTH):
        cut = ends[:-1] - k
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    fresh = np.diff(at, prepend=-1) != 0
    fresh[1:] |= ~inside[:-1]
    starts = np.flatnonzero(fresh & inside)
    stops = np.flatnonzero(np.append((fresh | ~inside)[1:], True) & inside) + 1
    return grams[at[starts]], hashes.between(starts, stops + LENGTH - 1), starts, stops - starts


def repeated_suffixes(slices: list[bytes]) -> np.ndarray:
    """For each string of ``LENGTH`` bytes in the slices, in order, whether it occurred before."""
    data = np.frombuffer(b"".join(slices), np.uint8)
    sizes = np.fromiter(map(len, slices), np.int64, len(slices))
    counts = sizes - LENGTH + 1
    starts = np.arange(counts.sum()) + np.repeat(np.arange(len(slices)) * (LENGTH - 1), counts)
    hashes = PrefixHashes(data).between(starts, starts + LENGTH)
    order = np.argsort(hashes, kind="stable")
    alike = np.flatnonzero(np.diff(hashes[order]) == 0)
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    repeated = np.zeros(len(starts), bool)
    for part in np.array_split(alike, len(alike) // 50_000 + 1):
        one, other = order[part], order[part + 1]
        repeated[other] = (strings[starts[one]] == strings[starts[other]]).all(axis=1)
    return repeated


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs sorted by anchor, hash and place, pass on those that repeat and those that may in part.

    A run that is settled, or like the one before it, is repeated as a whole (``anchor`` is NULL).  The first run of each
    hash is passed on with its anchor if others share the anchor.
    """
    last: tuple | None = None
    lone: pa.RecordBatch | None = None  # the only run so far of the anchor that the last batch ended with
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(c).to_numpy() for c in ("anchor", "full", "n")]
        changed = np.array([np.append(last is None or k[0] != x, k[1:] != k[:-1]) for k, x in zip(keys, last or keys)])
        new_anchor, new_run = changed[0], changed.any(axis=0)
        group = np.cumsum(new_anchor)
        runs = np.bincount(group, new_run)
        if lone is not None and runs[0]:
            yield lone
        whole = ~new_run | batch.column("settled").to_numpy(zero_copy_only=False)
        shared = ~new_anchor | (runs[group] > 1)
        passed = batch.set_column(0, "anchor", pa.array(keys[0], mask=whole))
        yield passed.filter(pa.array(whole | shared))
        if group[-1]:
            lone = batch.slice(int(np.flatnonzero(new_anchor)[-1]), 1) if runs[-1] == 1 else None
        elif runs[0]:
            lone = None
        last = tuple(k[-1] for k in keys)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle runs that share an anchor; runs are sorted by anchor and place."""

    def settle(rows: pa.Table) -> pa.RecordBatch:
        slices = rows.column("bytes").to_pylist()
        repeated = repeated_suffixes(slices)
        counts = np.fromiter(map(len, slices), np.int64, len(slices)) - LENGTH + 1
        owner = np.repeat(np.arange(len(slices)), counts)
        edge = np.diff(owner, prepend=-1) != 0
        before, after = np.append(False, repeated[:-1]) & ~edge, np.append(repeated[1:] & ~edge[1:], False)
        first, last = np.flatnonzero(repeated & ~before), np.flatnonzero(repeated & ~after)
        base = rows.column("start").to_numpy() - (np.cumsum(counts) - counts)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(rows.column("doc").to_numpy()[owner[first]]),
                pa.array(base[owner[first]] + first),
                pa.array(last - first + 1),
            ],
            names=["doc", "start", "n"],
        )

    waiting: list[pa.Table] = []
    size = 0
    for batch in pieces(batches, "bytes", 2_000_000):
        waiting.append(pa.Table.from_batches([batch]))
        size += batch.nbytes
        if size < 2_000_000:
            continue
        rows = pa.concat_tables(waiting).combine_chunks()
        anchors = rows.column("anchor").to_numpy()
        whole = int(np.searchsorted(anchors, anchors[-1]))
        if whole:
            yield settle(rows.slice(0, whole))
        waiting, size = [rows.slice(whole)], rows.slice(whole).nbytes
    if waiting:
        yield settle(pa.concat_tables(waiting))


def remove_repeats(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Remove every byte covered by a ``LENGTH``-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller key, or further left in the same one.  Texts are UTF-8
    bytes; NULL counts as empty, and a NULL key as smaller than any other.  Returns the key,
    ``n_bytes``, ``kept`` (the remaining bytes) and ``removed`` (sorted ``start, end`` of the maximal
    removed runs).  Keys are unique whole numbers; of rows that share a key, each loses what any of
    them repeats.
    """
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))).alias("doc")
    rows = docs.select(order, "text")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = [t.encode() for t in texts_of(piece)]
            ends = np.cumsum([len(t) for t in texts])
            anchor, full, starts, counts = anchor_runs(np.frombuffer(b"".join(texts), np.uint8), ends)
            owner = np.searchsorted(ends, starts, side="right")
            starts, doc = starts - np.append(0, ends)[owner], piece.column("doc").to_numpy()[owner]
            # Of equal runs, only the earliest has to be compared with those of other tasks, so a very
            # common passage doesn't gather in one of them.  The others are dealt out by their place.
            order = np.lexsort([starts, doc, full])
            settled = np.zeros(len(order), bool)
            settled[order[1:]] = (full[order[1:]] == full[order[:-1]]) & (counts[order[1:]] == counts[order[:-1]])
            places = _mix(_mix(doc.view(np.uint64)) + starts.astype(np.uint64))
            anchor = np.where(settled, places, anchor)
            columns = [anchor.view(np.int64), full.view(np.int64), doc, starts, counts, settled]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in columns], names=["anchor", "full", "doc", "start", "n", "settled"]
            )

    schema = "anchor long, full long, doc long, start long, n long, settled boolean"
    compared = (
        rows.mapInArrow(runs, schema)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "full", "n", "doc", "start")
        .mapInArrow(_compare_runs, schema)
    )
    marks = saved(compared.groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("marks")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = []
            docs = piece.column("doc").to_pylist()
            for doc, text, places in zip(docs, texts_of(piece), piece.column("marks").to_pylist()):
                data = text.encode()
                for mark in places:
                    if mark["anchor"] is not None:
                        start = mark["start"]
                        found.append((mark["anchor"], doc, start, data[start : start + mark["n"] + LENGTH - 1]))
            columns = list(zip(*found)) or [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["anchor", "doc", "start", "bytes"]
            )

    partly = (
        rows.join(marks.where(F.exists("marks", lambda m: m["anchor"].isNotNull())), "doc")
        .mapInArrow(cut, "anchor long, doc long, start long, bytes binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc", "start")
        .mapInArrow(_suffixes, "doc long, start long, n long")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "n")).alias("parts"))
    )
    whole = F.transform(
        F.filter("marks", lambda m: m["anchor"].isNull()), lambda m: F.struct(m["start"].alias("start"), m["n"].alias("n"))
    )
    whole = marks.select("doc", whole.alias("whole"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            results = []
            marked = zip(*(piece.column(c).to_pylist() for c in ("doc", "whole", "parts")), texts_of(piece))
            for doc, whole, parts, text in marked:
                data, kept, removed, at = text.encode(), [], [], 0
                for start, end in sorted((m["start"], m["start"] + m["n"] + LENGTH - 1) for m in (whole or []) + (parts or [])):
                    if removed and start <= removed[-1][1]:
                        removed[-1][1] = max(removed[-1][1], end)
                    else:
                        removed.append([start, end])
                for start, end in removed:
                    kept.append(data[at:start])
                    at = end
                kept.append(data[at:])
                spans = [{"start": s, "end": e} for s, e in removed]
                results.append((None if doc == -(2**63) else doc, len(data), b"".join(kept), spans))
            columns = list(zip(*results)) or [[]] * 4
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(span)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc", "n_bytes", "kept", "removed"]
            )

    return (
        rows.join(whole, "doc", "left")
        .join(partly, "doc", "left")
        .mapInArrow(remove, f"`{key}` long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")
    )
