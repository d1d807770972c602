"""Near-duplicate documents by Order MinHash and banded alignment.

Documents are sequences of five-word shingles, labelled by occurrence.  Each of several sketches
takes the shingles with the smallest hashes and keeps them in text order, so two documents agree on
it if they share both words and order.  Documents that share a sketch are aligned, and linked if
the shingles that match in order make up enough of all shingles of the two.

First, each group that shares a sketch is aligned with one member.  Where that leaves several classes,
as among variants of one template, the members are compared by their edits: the shingles in which each
differs from the text that most of the group have in common.  Two documents that are similar enough, but
not both close to that text, must share many of these, so most pairs need no alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import CHARACTER_PIECE_BYTES, code_points, lengths_of, pieces, saved, texts_of
from eventide.llm.graphs import components

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 20
ORDERED = 3

_MOST = np.uint64(2**64 - 1)
_PLACE = np.uint64(2**24 - 1)
_WORDS: list[np.ndarray] = []


def _word_table() -> np.ndarray:
    """For every code point, whether it belongs to words; made once in each Python process."""
    if not _WORDS:
        _WORDS.append(np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000))
    return _WORDS[0]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word shingles of all texts in order, and how many each text has.

    Case, punctuation and white space don't count.  A text of one to four words is one shingle.
    """
    padded = [f"{t.lower()} " for t in texts]
    points = code_points(padded)
    inside = _word_table()[points]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    sizes = ends - starts
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    powers = np.cumprod(np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
    words = _mix(np.add.reduceat((points[inside].astype(np.uint64) + np.uint64(1)) * powers[place], np.cumsum(sizes) - sizes))
    owner = np.searchsorted(np.cumsum(lengths_of(padded)), starts, side="right")
    found = words.copy()
    for k in range(1, SHINGLE):
        same = owner[k:] == owner[:-k]
        found[: len(found) - k] = np.where(same, found[:-k] * np.uint64(0x100000001B3) + words[k:], found[:-k])
    counts = np.bincount(owner, minlength=len(texts))
    rank = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    kept = rank < np.maximum(np.repeat(counts, counts) - SHINGLE + 1, 1)
    return _mix(found[kept]), np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)


def labelled_shingles(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hashes of shingle and occurrence, so that no text has one twice."""
    owner = np.repeat(np.arange(len(counts)), counts)
    # Label repeated shingles by occurrence: equal ones lie side by side in a stable sort.
    keys = _mix(found + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys, kind="stable")
    fresh = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    run = np.arange(len(order)) - np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    label = np.empty(len(order), np.uint64)
    label[order] = run
    return _mix(found + label)


def order_sketches(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A row of ``SKETCHES`` hashes for each text that has shingles."""
    counts = counts[counts > 0]
    starts = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(counts)), counts)
    labelled = labelled_shingles(found, counts)
    place = (np.arange(len(found)) - starts[owner]).astype(np.uint64) & _PLACE
    sketches = np.empty((len(counts), SKETCHES), np.uint64)
    for i in range(SKETCHES):
        hashes = (_mix(labelled ^ np.uint64(0x9E3779B97F4A7C15 * (i + 1) % 2**64)) & ~_PLACE) | place
        least = []
        for _ in range(ORDERED):
            least.append(np.minimum.reduceat(hashes, starts))
            hashes = np.where(hashes == least[-1][owner], _MOST, hashes)
        least = np.stack(least, axis=1)
        least = np.take_along_axis(least, np.argsort(least & _PLACE, axis=1, kind="stable"), axis=1) & ~_PLACE
        total = np.full(len(counts), i, np.uint64)
        for column in least.T:
            total = _mix(total * np.uint64(0x100000001B3) + column)
        sketches[:, i] = total
    return sketches


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that match in order, as a share of all shingles of the two; 0 if under ``least``.

    The alignment is confined to the band of shifts that a pair with this similarity can have.
    """
    total = len(a) + len(b)
    needed = int(np.ceil(least / (1 + least) * total - 1e-9))
    if min(len(a), len(b)) < needed or np.isin(b, a).sum() < needed:
        return 0.0
    band = total - 2 * needed
    short = min(len(a), len(b))
    same = a[:short] == b[:short]
    head = short if same.all() else int(same.argmin())
    a, b = a[head:], b[head:]
    short = min(len(a), len(b))
    same = a[::-1][:short] == b[::-1][:short]
    tail = short if same.all() else int(same.argmin())
    a, b = a[: len(a) - tail].tolist(), b[: len(b) - tail].tolist()
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    # Each zero bit of the row is one more match of the longest common subsequence so far.
    full = (1 << len(a)) - 1
    row, width = full, (1 << (2 * band + 1)) - 1
    for j, x in enumerate(b):
        near = width << (j - band) if j >= band else width >> (band - j)
        if hit := row & places.get(x, 0) & near:
            row = ((row + hit) | (row - hit)) & full
    matched = head + tail + len(a) - row.bit_count()
    similarity = matched / (total - matched)
    return similarity if matched >= needed else 0.0


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The labelled shingles of each document."""
    for piece in pieces(batches, "words"):
        found, counts = _labelled(piece)
        marks = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), pa.array(found))
        yield pa.RecordBatch.from_arrays([piece.column("hub"), piece.column("size"), marks], names=["hub", "size", "marks"])


def _labelled(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = piece.column("words").to_pylist()
    counts = lengths_of(words) // 4
    found = labelled_shingles(np.frombuffer(b"".join(words), np.uint32).astype(np.uint64), counts)
    return found.view(np.int64), counts


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The labelled shingles that only the document or only the common text of its group has."""
    for piece in pieces(batches, "words"):
        found, counts = _labelled(piece)
        texts = zip(np.split(found, np.cumsum(counts)[:-1]), piece.column("common"))
        edits = [np.setxor1d(own, common.values.to_numpy(), assume_unique=True) for own, common in texts]
        # Two documents are similar enough only if they differ in at most this share of their shingles.
        excess = lengths_of(edits) - counts * (1 - SIMILARITY) / (1 + SIMILARITY)
        columns = [piece.column("hub"), piece.column("id"), pa.array(counts), pa.array(excess), pa.array(edits, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["hub", "id", "n", "excess", "edits"])


def _edits_of_groups(groups: DataFrame, words: DataFrame, kind: str) -> DataFrame:
    """How each document ``id`` of a group ``hub`` differs from what most of the group have in common."""
    sizes = groups.groupBy("hub").agg(F.count("*").alias("size"))
    texts = groups.join(sizes, "hub").join(words, "id").select("hub", "size", "id", "words")
    marks = texts.mapInArrow(_marks, f"hub {kind}, size long, marks array<bigint>")
    marks = marks.select("hub", "size", F.explode("marks").alias("mark"))
    common = marks.groupBy("hub", "size", "mark").agg(F.count("*").alias("uses")).where("2 * uses > size")
    common = common.groupBy("hub").agg(F.collect_list("mark").alias("common"))
    texts = texts.join(common, "hub", "left").withColumn("common", F.coalesce("common", F.array().cast("array<bigint>")))
    return texts.mapInArrow(_edits, f"hub {kind}, id {kind}, n long, excess double, edits array<bigint>")


def _pairs_by_edits(edits: DataFrame) -> DataFrame:
    """Pairs ``id, hub`` of one group, but different classes (``root``), that can be similar enough.

    Two documents differ in the edits that they don't share.  So they must share at least half of the sum of
    their ``excess``, and one of the rarest edits of each.  Documents of the ``main`` class of a group are
    only compared with others.
    """
    least = edits.groupBy("hub").agg(F.min("excess").alias("least"), F.min(F.expr("if(main, null, excess)")).alias("outer"))
    edits = saved(edits.join(least.where("outer is not null"), "hub"))
    each = edits.select("hub", "id", "root", F.explode("edits").alias("mark"))
    # Edits that only one class has can't join two.
    joining = each.groupBy("hub", "mark").agg(F.count("*").alias("uses"), F.min("root").alias("low"), F.max("root").alias("high"))
    joining = joining.where("low < high").select("hub", "mark", "uses")
    ranked = each.join(joining, ["hub", "mark"]).groupBy("hub", "id")
    ranked = ranked.agg(F.sort_array(F.collect_list(F.struct("uses", "mark"))).alias("ranked"))
    edits = edits.drop("edits")
    ranked = edits.join(ranked, ["hub", "id"]).withColumn("size", F.size("ranked"))
    shared = F.ceil((F.col("excess") + F.expr("if(main, outer, least)")) / 2 - 1e-6)
    taken = F.greatest(F.col("size") - F.greatest(shared, F.lit(1)) + 1, F.lit(0)).cast("int")
    ranked = ranked.select("*", F.posexplode(F.slice("ranked", F.lit(1), taken)).alias("place", "x"))
    ranked = saved(ranked.select("hub", "id", "root", "n", "excess", "main", "x.mark", (F.col("size") - F.col("place")).alias("rest")))

    def other(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c).alias(c if c in ("hub", "mark") else f"b_{c}") for c in df.columns])

    apart = "root != b_root and (b_main or id < b_id) and least(n, b_n) >= greatest(n, b_n) * {0} - 1e-6".format(SIMILARITY)
    pairs = ranked.where("not main").join(other(ranked), ["hub", "mark"]).where(apart)
    pairs = pairs.where("2 * least(rest, b_rest) >= excess + b_excess - 1e-6").select("id", "b_id")
    # With so few edits two can be similar without sharing any; they are left if their order differs.
    moved = edits.where("not main and excess + least <= 1e-6").join(other(edits.where("excess + outer <= 1e-6")), "hub")
    moved = moved.where(apart).where("excess + b_excess <= 1e-6").select("id", "b_id")
    return pairs.union(moved).distinct().toDF("id", "hub")


def find_near_duplicates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return ``key`` and ``class_id``, the least key of the document's near-duplicates, for every row.

    Near-duplicates are linked through any number of others.  Texts with equal words are copies of
    each other; texts without words (NULL counts as empty) are copies if they are equal.  A row
    without a key is in no class (NULL).
    """
    rows = docs.select(F.col(key).alias("id"), "text")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=CHARACTER_PIECE_BYTES):
            texts = texts_of(piece)
            found, counts = shingles(texts)
            bounds = np.cumsum(counts)
            prints = [
                xxhash.xxh3_128_digest(found[end - n : end].tobytes() if n else f"text {text}".encode())
                for text, n, end in zip(texts, counts, bounds)
            ]
            some = iter(order_sketches(found, counts).view(np.int64).tolist() if len(found) else [])
            sketches = [next(some) if n else [] for n in counts]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(prints), pa.array(sketches, pa.list_(pa.int64()))],
                names=["id", "print", "sketches"],
            )

    kind = docs.schema[key].dataType.simpleString()
    known = saved(rows.where("id is not null").mapInArrow(sketch, f"id {kind}, print binary, sketches array<bigint>"))
    firsts = saved(known.groupBy("print").agg(F.min("id").alias("first")))
    entries = known.join(firsts.select(F.col("first").alias("id")), "id").select("id", F.explode("sketches").alias("sketch"))
    entries = saved(entries.distinct())
    # In each group that shares a sketch, all are compared with the first, then those of different classes.
    hubs = entries.groupBy("sketch").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    hubs = saved(hubs)
    pairs = saved(entries.join(hubs, "sketch").where("id != hub").select("id", "hub").distinct())

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=CHARACTER_PIECE_BYTES):
            found, counts = shingles(texts_of(piece))
            cuts = np.split(found.astype(np.uint32), np.cumsum(counts)[:-1])
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array([c.tobytes() for c in cuts])], names=["id", "words"])

    wanted = pairs.select("id").union(pairs.select("hub")).distinct()
    words = saved(rows.join(wanted, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(reduce, f"id {kind}, words binary"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "words"):
            texts = zip(piece.column("words").to_pylist(), piece.column("others").to_pylist())
            near = [aligned_similarity(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)) > 0 for a, b in texts]
            yield piece.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    others = words.select(F.col("id").alias("hub"), F.col("words").alias("others"))

    def linked(pairs: DataFrame) -> DataFrame:
        texts = pairs.join(words, "id").join(others, "hub")
        texts = texts.select(F.col("id").alias("a"), F.col("hub").alias("b"), "words", "others")
        return texts.mapInArrow(align, f"a {kind}, b {kind}")

    def with_roots(df: DataFrame) -> DataFrame:
        return df.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))

    roots = components(linked(pairs))
    members = with_roots(entries.join(hubs.where("n > 2"), "sketch").where("id != hub").drop("n"))
    mixed = members.groupBy("sketch").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    groups = saved(members.join(mixed, "sketch", "left_semi").select("hub", "id").distinct())
    if not groups.isEmpty():
        edits = saved(_edits_of_groups(groups, words, kind))
        # The member with the fewest edits is the likeliest to be similar to the others.
        centres = saved(edits.groupBy("hub").agg(F.min_by("id", F.struct("excess", "id")).alias("centre")))
        central = with_roots(edits.select("hub", "id")).join(with_roots(centres.toDF("hub", "id")).toDF("centre", "hub", "main"), "hub")
        central = central.where("root != main").select("id", F.col("centre").alias("hub")).distinct()
        roots = components(roots.toDF("a", "b").unionByName(linked(saved(central))))
        main = with_roots(centres.toDF("hub", "id")).select("hub", F.col("root").alias("main"))
        edits = with_roots(edits).join(main, "hub").withColumn("main", F.expr("root = main"))
        roots = components(roots.toDF("a", "b").unionByName(linked(saved(_pairs_by_edits(edits)))))
    roots = roots.withColumnRenamed("node", "first")
    classes = firsts.join(roots, "first", "left").select("print", F.coalesce("root", "first").alias("class_id"))
    found = known.select("id", "print").join(classes, "print").select(F.col("id").alias(key), "class_id")
    lost = rows.where("id is null").select(F.col("id").alias(key), F.lit(None).cast(kind).alias("class_id"))
    return found.unionByName(lost)
