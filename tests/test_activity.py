"""Active users against a count of every window by hand."""

from __future__ import annotations

import random
from collections import defaultdict

from eventide.plans.activity import active_by_minute
from tests.conftest import T0


def test_active_users_match_a_count_by_hand(spark):
    rnd = random.Random(3)
    spots = [T0, T0 + 1, T0 + 59_999, T0 + 60_000, T0 + 3_600_000, T0 + 3_599_999]
    rows = [(rnd.randint(1, 5), rnd.choice(spots) + rnd.randint(0, 90) * 60_000, rnd.choice(["chat", "event"])) for _ in range(60)]
    rows += rows[:9] + [(6, -1, "chat")]
    left_out = [(0, T0, "chat"), (None, T0, "event"), (1, 0, "chat"), (1, None, "event")]
    seen = defaultdict(set)
    for user, at, kind in rows:
        for end in range(at // 60_000 + 1, at // 60_000 + 61):
            seen[end].add((user, kind))
    want = {
        end * 60: (len({u for u, _ in who}), *(len({u for u, k in who if k == kind}) for kind in ("chat", "event")))
        for end, who in seen.items()
    }
    got = active_by_minute(spark.createDataFrame(rows + left_out, "user_id int, at_ms long, kind string")).selectExpr(
        "unix_seconds(window_end) AS until", "unix_seconds(window_end) - unix_seconds(window_start) AS s", "*"
    )
    found = got.collect()
    assert {r.s for r in found} == {3600}
    assert {r.until: (r.active_users, r.chat_users, r.event_users) for r in found} == want
    assert len(found) == len(want)
