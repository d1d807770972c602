"""Near-duplicates, repeated strings, benchmark leaks and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.llm import near_duplicates
from eventide.llm.batches import saved
from eventide.llm.decontamination import find_leaks
from eventide.llm.fingerprints import fingerprint_edits
from eventide.llm.graphs import components
from eventide.llm.near_duplicates import aligned_similarity, find_near_duplicates
from eventide.llm.repeats import LENGTH, remove_repeats, repeated_suffixes
from tests.llm.rows import ODD, documents, prose


def test_near_duplicates_match_all_pairs(spark):
    rng, texts = random.Random(3), []
    for i in range(12):
        words = prose(150, i).split()
        texts.append(" ".join(words))
        for edits in (0, 1, 2, 8):
            copy = words[:]
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(", ".join(copy).upper())
    texts += ODD
    found = {r.doc_id: r.class_id for r in find_near_duplicates(documents(spark, texts)).collect()}

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else {text or ""}

    sets, root = list(map(shingles, texts)), list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert found == dict(enumerate(root))


def test_variants_of_one_template_are_compared_with_each_other(spark):
    template = prose(354, 1)
    # Any two share the template, 0.78 of their shingles.  The last ones share ten words more in pairs: 0.82.
    texts = [f"{template} {prose(50, 100 + i)}" for i in range(100)]
    texts += [f"{template} {prose(10, 300 + i // 2)} {prose(40, 400 + i)}" for i in range(12)]
    found = {r.doc_id: r.class_id for r in find_near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: i if i < 100 else i - i % 2 for i in range(112)}


def test_copies_with_many_edits_are_not_aligned_with_every_other(spark, monkeypatch):
    rng, words, texts = random.Random(5), prose(300, 1).split(), []
    for i in range(200):
        copy = words[:]
        # Half of the copies have one edit; the others have six elsewhere, just too many to be similar to any.
        for place in rng.sample(range(6, 29), 6) if i % 2 else [rng.randrange(1, 6)]:
            copy[10 * place + rng.randrange(5)] = f"edited{i}x{place}"
        texts.append(" ".join(copy))
    aligned = []

    def counted(df):
        df = saved(df)
        aligned.append(df.count() if df.columns == ["id", "hub"] else 0)
        return df

    monkeypatch.setattr(near_duplicates, "saved", counted)
    found = {r.doc_id: r.class_id for r in find_near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: i if i % 2 else 0 for i in range(200)}
    assert 0 < sum(aligned) < 10 * len(texts)


def test_aligned_similarity_needs_order():
    a = np.arange(100, dtype=np.uint32)
    assert aligned_similarity(a, a) == 1
    assert aligned_similarity(a, np.delete(a, [10, 50])) == 0.98
    assert aligned_similarity(a, np.roll(a, 50)) == 0
    assert aligned_similarity(a, a[:50]) == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def _without_repeats(texts):
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - LENGTH + 1):
            part = data[i : i + LENGTH]
            if part in seen:
                gone[i : i + LENGTH] = [True] * LENGTH
            seen.add(part)
        results.append(bytes(b for b, g in zip(data, gone) if not g))
    return results


def test_repeats_match_brute_force(spark):
    shared = prose(60, 1)
    texts = [f"{prose(20, i)} {shared[i : 400 - 7 * i]} {prose(9, 50 + i)}" for i in range(12)]
    texts += [shared * 3, shared, None, "", "ab" * 300, "x" * 130, "é" * 90, texts[0]]
    rows = sorted(remove_repeats(documents(spark, texts)).collect())
    assert [bytes(r.kept) for r in rows] == _without_repeats(texts)
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.removed) for r in rows)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.binary(min_size=LENGTH, max_size=3 * LENGTH).map(lambda b: bytes(x % 2 for x in b)), min_size=1))
def test_repeated_suffixes_match_a_set(slices):
    seen, expected = set(), []
    for s in slices:
        for i in range(len(s) - LENGTH + 1):
            expected.append(s[i : i + LENGTH] in seen)
            seen.add(s[i : i + LENGTH])
    assert repeated_suffixes(slices).tolist() == expected


def test_leaks_are_found_whatever_their_form(spark):
    items = [prose(n, 900 + n) for n in (15, 30, 45)] + [None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    words = items[1].split()
    edited = " ".join([*words[:27], "changed", *words[28:]])
    texts = [
        f"{prose(50, 1)} {items[0]} {prose(50, 2)}",
        "!! ".join(items[1].upper().split()),
        f"{prose(20, 3)}\n{edited}",
        " ".join(items[2].split()[:20]),
        prose(200, 4),
        f"{items[0]} {items[2]} {items[2]}",
    ]
    found = {(r.doc_id, r.item_id): r for r in find_leaks(documents(spark, texts + ODD), benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 1), (5, 0), (5, 2)}
    assert found[0, 0].start == 50 and found[5, 2].start == 15
    assert found[0, 0].similarity == 1 > found[2, 1].similarity >= 0.8


def test_items_quoted_in_part_are_found(spark):
    items, texts = [prose(45, 500 + i) for i in range(80)], []
    for i, item in enumerate(items):
        words = item.split()
        weights = np.cumsum([len("".join(words[k : k + 5])) for k in range(41)])
        # The shortest beginning with 0.8 of the item's weight, and other text.
        end = int(np.argmax(weights >= 0.8 * weights[-1])) + 5
        texts.append(" ".join([*words[:end], prose(40, 700 + i)]))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_leaks(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(80)]


def test_fingerprints_of_edited_and_next_documents(spark):
    texts = [prose(120, i) for i in range(8)] + ODD
    rows = sorted(fingerprint_edits(documents(spark, texts)).collect())
    texts = [t or "" for t in texts]
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.n_chars == len(text) and 0 <= row.near_next <= 1
    assert all(r.near_edited > r.near_next for r in rows[:8])
    assert rows[12].fingerprint == rows[13].fingerprint and rows[12].near_next == 1
    assert rows[8].fingerprint == rows[9].fingerprint == ""
