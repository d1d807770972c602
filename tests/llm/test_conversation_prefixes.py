"""The tree of common beginnings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from eventide.llm.conversation_prefixes import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def by_hand(turns, silent=()):
    talks = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conv: [t[2:] for t in sorted(talk)] for conv, talk in talks.items()}
    members = defaultdict(list)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    return {
        (
            who[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(who),
            len(children[node]),
            sum(not children[n] for n in below(node)),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below(node) if n),
            hashlib.sha256(",".join(str(c) for c in who if len(talks[c]) == len(node)).encode()).hexdigest(),
        )
        for node, who in members.items()
    }


def test_tree_matches_brute_force(spark):
    # Made-up turns for the test: few different ones, so that many conversations begin alike.
    rng = random.Random(4)
    turns = []
    for conv in rng.sample(range(0, 20_000), 150):
        for turn in range(rng.randint(1, 6)):
            role, text = rng.choice([("user", "hé"), ("user", "hello"), ("bot", "hello"), (None, None), ("", "")])
            turns.append((conv, rng.choice([turn, turn, turn, None]), role, text, "extra"))
    turns += turns[:5] + [(None, 0, "user", "lost", None)]
    turns += [(20_000 + i, t, "user", "same", None) for i in range(5000) for t in range(2)]
    rng.shuffle(turns)
    ids = spark.createDataFrame([(30_000,), (30_001,), (20_000,), (None,)], "conv_id long")
    found = prefix_tree(spark.createDataFrame(turns, SCHEMA), ids).collect()
    want = by_hand(turns, (30_000, 30_001))
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_conversations_without_turns_are_the_root(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(none).collect() == []
    found = prefix_tree(none, spark.createDataFrame([(7,), (5,)], "conv_id long")).collect()
    assert set(map(tuple, found)) == by_hand([], (5, 7))
