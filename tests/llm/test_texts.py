"""Page text, personal data and packing: exact results on rows made for the test."""

from __future__ import annotations

import gc
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.packing import TextCodes, binary_pieces, pack_documents
from eventide.llm.pages import align, extract_pages, page_blocks, skeleton
from eventide.llm.personal_data import Bootstrap, find_personal_data, redact_documents, spans_text
from tests.llm.rows import ODD, documents, prose


def test_page_text_without_template(spark):
    def page(i):
        return (
            f"<!doctype html><html><head><title>t{i}</title><script>if (a<b) '</p>'</script></head><body>"
            f"<nav><ul><li>menu {i}<li>x</ul></nav><div class='cookie-notice'>ok {i}</div>"
            f"<div class=main><h1>Title &amp; {i}</h1><p>First <b>bold</b>\n text&nbsp;{i}<p>Same line<div>Made with Tool</div>"
            f"<form><p>mail</form><ul><li>one {i}<li>two</ul></div><div id='comments-2'><p>nice {i}</div><footer>f</footer>"
        )

    pages = [(i, f"http://site.example/{i}", page(i), "own") for i in range(30)]
    pages += [(90, None, None, None), (91, "no url", "plain &lt;text&gt;", None), (92, "http://other.example", "<p>a<br>b", None)]
    rows = {r.page_id: r for r in extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()}
    assert rows[3].text == "Title & 3\nFirst bold text 3\nSame line\none 3\ntwo"
    assert (rows[90].text, rows[91].text, rows[92].text) == ("", "plain <text>", "a b")
    assert all(r.n_chars == len(r.text) for r in rows.values())


def test_only_the_article_counts_where_there_is_one():
    source = "<body><div>other</div><article><header><h2>Head</h2></header><p>Body</p></article>"
    inside = [text for _, beside, within, text in page_blocks(source) if within and not beside]
    assert inside == ["Head", "Body"]


def test_trees_are_matched_in_order():
    one = skeleton(page_blocks("<body><div><p>a</p></div><section><p>b</p></section>"))
    other = skeleton(page_blocks("<body><h1>new</h1><div><p>a</p></div><table><tr><td>c</td></tr></table>"))
    assert align(one, other) == {"body": "body", "body>div": "body>div", "body>div>p": "body>div>p"}


#: Invented addresses and numbers.
PERSONAL = [
    "mail a.b@c.example.com_x@y.zz, call +1 (017) 555-7713 now",
    "ip 10.0.0.1 and 10.0.0.999 and 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 or 4111  1111 1111 1111",
    "é\U0001f600 4111111111111111 a@b.c",
]


def _base(text):
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        if kind == "ip":
            return all(int(p) <= 255 for p in match.split("."))
        if kind == "card":
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    found = [
        (m.start(), rank, m.end(), kind)
        for rank, (kind, pattern) in enumerate(kinds.items())
        for m in re.finditer(pattern, text)
        if valid(kind, m[0])
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_fixed_kinds_match_plain_expressions(spark):
    texts = PERSONAL + ODD + ["1" * 5000, "a." * 3000 + "@", "+1 " * 2000]
    rows = find_personal_data(documents(spark, texts)).select("doc_id", spans_text("base").alias("base")).collect()
    assert {r.doc_id: r.base for r in rows} == {i: _base(t or "") for i, t in enumerate(texts)}


def test_contexts_of_seeds_find_unknown_identifiers(spark):
    texts = [f"{prose(5, i)} please contact: user{i}@mail.example {prose(3, i)}" for i in range(12)]
    texts += [f"{prose(5, 50 + i)} please contact: AB-{1000 + i}-77 {prose(3, i)}" for i in range(4)]
    texts += [f"{prose(5, 80 + i)} order number {5000 + i} {prose(3, i)}" for i in range(12)]
    found = find_personal_data(documents(spark, texts), Bootstrap(support=5))
    others = found.where(F.exists("spans", lambda s: s["rank"] == 4)).select("doc_id").collect()
    assert sorted(r.doc_id for r in others) == [12, 13, 14, 15]


def test_redaction_keeps_the_rest(spark):
    docs = documents(spark, PERSONAL + ODD, guest=["own"] * (len(PERSONAL) + len(ODD)))
    rows = sorted(redact_documents(docs).collect(), key=lambda r: r.doc_id)
    assert rows[3].text == "é\U0001f600 <card> <email>"
    assert [r.text for r in rows[4:]] == ODD and all(r.guest == "own" for r in rows)


def test_pieces_join_to_the_documents_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD + [prose(3000, 1), "It's 'RE-done'; don't\tstop <|endoftext|>x á ẞİ ΟΔΟΣ."]
    rows = pack_documents(documents(spark, texts), path, longest=256).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(path)
    for doc, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == doc]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.length for r in own] == binary_pieces(len(ids), 256).tolist()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length.bit_count() == 1 and r.offset == 0 for r in rows)


def test_no_process_keeps_words_after_packing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [prose(30, seed) for seed in range(40)]
    assert pack_documents(documents(spark, texts), path).count() > 40

    def kept(batches):
        gc.collect()
        found = sum(type(x).__name__ == "TextCodes" for x in gc.get_objects())
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([found] * batch.num_rows)], names=["n"])

    assert spark.range(0, 40, 1, 40).mapInArrow(kept, "n long").where("n > 0").count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_the_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, codes = Tokenizer.from_file(path), TextCodes(path, most=50)
    assert (codes.by_word) == name.startswith("word")
    texts = ["", " It's 12.5% OFF\u00a0now!!\n\n", "\u03a3\u03a3 e\u0301 \u0130x \x1c_a\x85b", "\u4f60\u597d, don't...", "\U0001f600 ok"]
    texts += [prose(30, seed) for seed in range(40)] + texts + [*plain.get_added_tokens_decoder().values()][0].content.split("\n")
    for start in range(0, len(texts), 7):
        part = texts[start : start + 7]
        want = [encoded.ids for encoded in plain.encode_batch(part, add_special_tokens=False)]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in codes.encode(part)] == want


def test_known_words_are_not_tokenized_again_for_the_punctuation_after_them(monkeypatch):
    codes = TextCodes(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    first = b"".join(codes.encode(["tree", "blue"]))
    sent, tokenize = [], codes._tokenize
    monkeypatch.setattr(codes, "_tokenize", lambda texts: sent.extend(texts) or tokenize(texts))
    ends = b"".join(codes.encode([",", "!"]))
    assert codes.encode(["tree, blue!"]) == [first[:4] + ends[:4] + first[4:] + ends[4:]]
    assert sorted(sent) == ["!", ","]
