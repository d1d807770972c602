"""Repeated lines against brute force and against the SQL statement of what is left."""

from __future__ import annotations

import hashlib
import random

import pytest

from eventide.llm import repeated_lines
from eventide.llm.repeated_lines import REPEATED_LINES_SQL, drop_repeated_lines
from tests.compare import normal_rows
from tests.llm.rows import ODD, documents, prose

LINES = [
    "a common licence line", "A Common LICENCE line  ", "\ta common licence line\r", "short", "ten chars.", " nine chr ",
    "", "É accents keep their case", "é accents keep their case", " a common licence line", "x" * 5000,
]


def by_hand(rows):
    """What stays of each ``(doc_id, text)``."""

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    first = {}
    for doc, text in rows:
        for line in (text or "").split("\n") if doc is not None else []:
            first[key(line)] = min(first.get(key(line), doc), doc)
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(key(x)) < 10 or first[key(x)] == doc]
        yield doc, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("batches", [1, 9])
def test_lines_match_brute_force(spark, batches):
    rng = random.Random(5)
    texts = ["\n".join(rng.choices(LINES, k=rng.randint(0, 6)) + [prose(3, rng.randint(0, 30))]) for _ in range(60)]
    rows = list(zip(rng.sample(range(-50, 1000), 60), texts)) + [(2000 + i, text) for i, text in enumerate(ODD)]
    # Repeated rows, an id with two texts, and rows without an id.
    rows += [rows[0], rows[0], (rows[1][0], LINES[0] + "\n" + texts[5]), (None, texts[0]), (None, None)]
    docs = spark.createDataFrame([(*row, "mine") for row in rows], "doc_id long, text string, kept string")
    docs = docs.withColumn("id", docs.doc_id).withColumn("hash", docs.text)
    found = drop_repeated_lines(docs, batches)
    assert found.columns == ["doc_id", "text", "id", "hash", "kept", "n_lines", "n_dropped"]
    got = [tuple(r) for r in found.select("doc_id", "kept", "n_lines", "n_dropped").collect()]
    assert sorted(got, key=repr) == sorted(by_hand(rows), key=repr)


def test_statement_of_what_is_left(spark):
    import duckdb
    import pandas as pd

    texts = ODD + ["\n".join(LINES[i % 7 : i % 7 + 4]) for i in range(20)]
    con = duckdb.connect()
    con.register("documents", pd.DataFrame({"doc_id": range(len(texts)), "text": texts}))
    found = drop_repeated_lines(documents(spark, texts)).collect()
    got = [(r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256(r.kept.encode()).hexdigest()) for r in found]
    columns = ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert normal_rows(pd.DataFrame(got, columns=columns)) == normal_rows(con.execute(REPEATED_LINES_SQL).fetchdf())


def test_no_documents(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_runs_are_merged_level_by_level(spark):
    runs, sizes = repeated_lines.LineRuns(spark, buckets=2), []
    for start in range(9):
        hashes = spark.range(start, start + 3).selectExpr("CAST(CAST(id AS STRING) AS BINARY) AS hash")
        sizes.append(runs.add(hashes).count())
        runs.compact()
    assert sizes == [3] + [1] * 8
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    assert spark.table(runs.levels[2][0]).count() == 11
    runs.close()
