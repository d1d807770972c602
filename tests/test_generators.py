from __future__ import annotations

from pyspark.sql import functions as F

from eventide.operators.decode import decode_chat, decode_login_lines
from eventide.plans.chat import generated_chat_counts
from eventide.plans.login import generated_login_counts, generated_login_totals

START = 1772438400000


def test_generated_job_laws(spark):
    n = 137
    chat = generated_chat_counts(spark, n, num_partitions=5)
    for report in ("user", "type"):
        counts = sorted(r.msg_count for r in chat.filter(F.col("report") == report).collect())
        assert sum(counts) == n and counts.count(10) == n // 10 and counts[0] == n % 10
    totals = sorted(r.total for r in generated_login_totals(spark, n).collect())
    assert sum(totals) == n and totals[0] == n % 10
    counts = generated_login_counts(spark, 250).collect()
    assert sum(r.cnt for r in counts) == 250
    last = {r.name: r.cnt for r in counts if r.window_start == max(c.window_start for c in counts)}
    assert last == {"hw": 25, "hr": 25}
