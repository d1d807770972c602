"""Page templates, odd pages and odd markup.  All pages here are made up for the tests."""

from __future__ import annotations

import time

from eventide.llm.pages import extract_pages, page_blocks

PAGES = "page_id long, url string, html string"


def _texts(spark, pages, schema=PAGES):
    return {r.page_id: r.text for r in extract_pages(spark.createDataFrame(pages, schema)).collect()}


def test_odd_pages_do_not_hide_the_template(spark):
    def page(i, year=2024):
        return f"<body><div class=top>Daily Site</div><div class=text><p>News {i}<p>Read on</div><div class=end>Since {year}</div>"

    pages = [(i, f"https://site.example/{i}", page(i)) for i in range(40)]
    pages += [(50, "https://site.example/50", page(50, 1999)), (51, "https://site.example/51", "<body><section>Other layout</section>")]
    # Copies of one page agree everywhere, so nothing shows what is template.
    pages += [(100 + i, "https://copies.example/", page(7)) for i in range(20)]
    texts = _texts(spark, pages)
    # A line that recurs among others of its kind belongs to the article.
    assert all(texts[i] == f"News {i}\nRead on" for i in range(40))
    assert texts[50] == "News 50\nRead on\nSince 1999" and texts[51] == "Other layout"
    assert {texts[100 + i] for i in range(20)} == {"Daily Site\nNews 7\nRead on\nSince 2024"}


def test_columns_with_clashing_names_stay(spark):
    rows = extract_pages(spark.createDataFrame([(1, "http://a.example", "<p>x", "h", 5, None)], PAGES + ", _host string, _Reference int, _fixed string"))
    assert rows.columns == ["page_id", "url", "html", "_host", "_Reference", "_fixed", "text", "n_chars"]
    assert rows.first()[3:] == ("h", 5, None, "x", 1)


def test_no_pages(spark):
    assert _texts(spark, []) == {}


def test_long_odd_markup_is_read_in_linear_time(spark):
    n = 300_000
    started = time.monotonic()
    for odd in ("<a ", "<a", "<!", "<a b='", '<a b="', "<!--", "<p", "</", "< "):
        page_blocks(odd * n)
    assert time.monotonic() - started < 60
    assert [b[3] for b in page_blocks("<p title='a > b'>one<br>2 < 3</p><a <b>two</b>")] == ["one 2 < 3", "<a two"]
    deep = [(i, "http://deep.example", "<div>" * (2000 + i) + f"text {i}") for i in range(3)]
    assert _texts(spark, deep) == {i: f"text {i}" for i in range(3)}
