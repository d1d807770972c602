"""Texts with very many matches."""

from __future__ import annotations

from eventide.llm.personal_data import GROUP, PATTERNS, _located
from tests.llm.rows import documents


def test_every_match_of_a_long_text_is_placed(spark):
    # Made-up addresses for the test.
    for n in (GROUP - 1, GROUP, GROUP + 1, 20_000):
        text = " é ".join(f"{i % 256}.2.3.4" for i in range(n))
        spans = _located(documents(spark, [text]), "text", PATTERNS["ip"], "ip").first()["ip"]
        assert len(spans) == n
        assert all(text[s.start : s.end] == s.value == f"{i % 256}.2.3.4" for i, s in enumerate(spans))
