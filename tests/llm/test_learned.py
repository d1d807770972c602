"""Language, quality and likelihood models: accuracy on held-out texts, and odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from eventide.llm.language_model import score_texts, train_language_model
from eventide.llm.languages import identify_languages, train_languages
from eventide.llm.quality import fit_positive_unlabelled, score_quality, shape_features, train_quality
from tests.llm.rows import ODD, documents, prose


def test_languages_on_unseen_texts_and_odd_rows(spark):
    texts = [prose(60, i, lang) for i in range(20) for lang in ("aa", "bb")]
    model = train_languages(documents(spark, texts, lang=["aa", "bb"] * 20))
    new = [prose(15, 100 + i, lang) for i in range(10) for lang in ("aa", "bb")]
    docs = documents(spark, new + ODD, score=["own"] * (20 + len(ODD)))
    found = sorted(identify_languages(docs, model).collect())
    assert [r.lang_pred for r in found[:20]] == ["aa", "bb"] * 10
    assert all(0 <= r.score <= 1 for r in found)
    assert [r.lang_pred == "und" for r in found[20:]] == [True] * 4 + [False] * 6


def test_no_labelled_rows_predict_no_language(spark):
    model = train_languages(documents(spark, ["text"], lang=[None]))
    assert [r.lang_pred for r in identify_languages(documents(spark, ["text"]), model).collect()] == ["und"]
    assert identify_languages(documents(spark, []), model).count() == 0


def test_quality_from_positives_and_unlabelled(spark):
    good = [prose(40, i) + "." for i in range(120)]
    bad = [" ".join(f"{w.upper()}!!" for w in prose(40, i).split()) for i in range(40)]
    docs = documents(spark, good[:90] + bad[:30])
    positives = docs.where("doc_id < 45").select("doc_id")
    model = train_quality(docs, positives)
    assert 0.5 < model.prior < 0.95
    scores = [r.score for r in sorted(score_quality(documents(spark, good[90:] + bad[30:] + ODD), model).collect())]
    assert min(scores[:30]) > 0.5 > 0.3 > max(scores[30:40])
    assert all(0 <= s <= 1 for s in scores)


def test_quality_without_positives_is_undecided():
    features = shape_features(["a", "b"])
    assert fit_positive_unlabelled(features[:0], features).score(features).tolist() == [0.5, 0.5]


def test_likelihoods_match_counts_and_gain_from_context(spark):
    texts = [prose(60, i, lang) for i in range(60) for lang in ("aa", "bb")]
    held = [prose(30, 500 + i, lang) for i in range(10) for lang in ("aa", "bb")] + ODD
    rows = score_texts(documents(spark, held), train_language_model(documents(spark, texts))).collect()
    tokens = {i: re.findall(r"[^ \t-\r]+", (t or "").lower()) + [""] for i, t in enumerate(held)}
    counts = Counter(w for t in texts for w in [*t.split(), ""])
    total = sum(counts.values())
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0
    assert len(rows) == len(held)
    prose_rows = [r for r in rows if r.doc_id < 20]
    assert sum(r.score for r in prose_rows) > sum(r.base_score for r in prose_rows)


def test_class_probabilities_add_up_to_one():
    from eventide.llm.language_model import CLASSES, FEATURES, class_log_probs, tokenize
    import pyarrow as pa

    weights = np.random.default_rng(1).normal(size=(FEATURES, CLASSES)).astype(np.float32)
    logs = class_log_probs(weights, tokenize(pa.array(["one two three", None])).features)
    assert np.allclose(np.exp(logs).sum(axis=0), 1, atol=1e-5)
