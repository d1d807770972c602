"""Periodic runs against every lag and every word, one by one."""

from __future__ import annotations

import random

import numpy as np

from eventide.llm.periodic_runs import collapse_runs, find_runs
from tests.llm.rows import ODD, documents, prose


def by_hand(words):
    found = {}
    for q in range(len(words) // 2, 0, -1):
        i = q
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - i + q >= max(12, 2 * q):
                found[i - q, end - i + q] = q
            i = end + 1
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda r: (r[0], r[2]))


def rows(seed):
    """Word numbers with repetitions inside repetitions."""
    rng = random.Random(seed)
    words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(0, 40))]
    for _ in range(rng.randint(0, 4)):
        if words:
            a = rng.randrange(len(words))
            part = words[a : a + rng.randint(1, 40)]
            words[a:a] = part * rng.randint(1, 6)
    return words[:700]


def thue_morse(n):
    return [bin(i).count("1") % 2 for i in range(n)]


def fibonacci(n):
    a, b = [0], [0, 1]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def test_runs_match_every_lag():
    for words in [*map(rows, range(400)), thue_morse(600), fibonacci(400), [1] * 100, [1, 2] * 6, [1] * 11, []]:
        found = find_runs(np.array(words, np.int64), len(words))
        assert list(map(tuple, found.tolist())) == by_hand(words), words


def test_texts_match_brute_force(spark):
    texts = ODD + [" ".join(f"w{x}" for x in rows(seed)) for seed in range(150)]
    texts += [prose(300, 1), "a b " * 12, "\n".join([prose(7, 2)] * 3), "very long " * 200_000]
    docs = documents(spark, texts, score=["1"] * len(texts)).withColumnRenamed("score", "runs")
    for row in collapse_runs(docs).collect():
        words = (texts[row.doc_id] or "").encode().split()
        want = by_hand(words) if len(words) < 10_000 else [(0, len(words), 2 if b"very" in words else 1)]
        assert [tuple(r) for r in row.runs] == want
        dropped = {i for start, length, q in want for i in range(start + q, start + length)}
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def test_no_documents(spark):
    assert collapse_runs(documents(spark, [])).collect() == []
