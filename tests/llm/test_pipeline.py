"""The stages of the corpus pipeline on rows made for the test: what goes, what stays, odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD, prose

#: Further columns carry names that the operators use for their own results.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "id string, row string, key string, same string, class_id string, score string, spans string, doc string"
)
GUESTS = ["own"] * 8


def _rows(texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return [(i, t, "aa", "web", None if t is None else len(t), *GUESTS) for i, t in zip(ids, texts, strict=True)]


@pytest.fixture()
def folder(spark, work):
    items = [(0, prose(25, 900)), (1, None), (None, prose(25, 901))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{work}/benchmark.parquet")
    return work


def _stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def _texts(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_texts_without_a_language_go(spark, folder):
    docs = spark.createDataFrame(_rows([prose(30, 1), *ODD]), SCHEMA)
    kept = _stage("language identification")(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _texts(kept) == sorted(((i, t) for i, t in enumerate([prose(30, 1), *ODD]) if i not in (1, 2, 3, 4)), key=repr)


def test_unlabelled_documents_stay_if_they_have_letters(spark, folder):
    texts = [prose(30, 1), *ODD]
    docs = spark.createDataFrame(_rows(texts), SCHEMA).withColumn("lang", F.lit(None).cast("string"))
    kept = _stage("language identification")(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _texts(kept) == sorted(((i, t) for i, t in enumerate(texts) if i not in (1, 2, 3, 4)), key=repr)


def test_one_of_each_group_stays(spark, folder):
    a, b, c = (prose(80, i) for i in range(3))
    texts = [a, b, f"{a} more", b.upper(), c, c, c, None, None, ""]
    # Id 2 stands for two texts, id 5 is repeated with its text, and one row has no id.
    rows = _rows([*texts[:3], prose(80, 9), *texts[3:]], [0, 1, 2, 2, 3, 5, 5, 6, 7, 8, 9])
    rows += _rows([prose(80, 10)], [None])
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = _stage("near-duplicates")(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _texts(kept) == sorted([(0, a), (1, b), (2, prose(80, 9)), (5, c), (7, None), (None, prose(80, 10))], key=repr)


def test_documents_with_benchmark_items_go(spark, folder):
    leak = f"{prose(30, 1)} {prose(25, 900)}"
    # Id 1 stands for a leak and for a clean text; a leak without an id goes too.
    rows = _rows([prose(60, 2), leak, prose(60, 3), leak, *ODD], [0, 1, 1, None, *range(10, 10 + len(ODD))])
    kept = _stage("benchmark decontamination")(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert _texts(kept) == sorted([(r[0], r[1]) for r in rows if r[1] != leak], key=repr)


def test_personal_data_is_replaced_and_the_rest_stays(spark, folder):
    # An invented address.
    rows = _rows(["write to some.one@mail.example today", *ODD], [None, *range(len(ODD))])
    kept = _stage("personal data")(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert _texts(kept) == sorted([(None, "write to <email> today"), *enumerate(ODD)], key=repr)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) and r.spans == "own" for r in kept.collect())


def test_all_stages_in_order(spark, folder):
    text, mail = prose(300, 1), "write to some.one@mail.example today"
    docs = spark.createDataFrame(_rows([text, text, None, f"x {prose(25, 900)}", mail]), SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.collect()} == {0, 4}


def test_empty_tables_give_empty_results(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
