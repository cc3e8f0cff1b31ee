"""Main text of made-up pages whose layout misleads."""

from __future__ import annotations

import pytest

from adtrail.llm.extraction import extract_main_text, read_blocks


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><article><p>story</article></div>",
    "<main class='has-sidebar'><p>story</main>",
    "<article class='post no-comments'><p>story</article>",
    "<div class='widget'><main><p>story</main></div>",
    "<article class='related'><p>story<div class='comments'><article>me too</article></div></article>",
    "<div class='cookie-banner'>ok?</div><div class='box ad'>buy</div><main>story</main>",
])
def test_names_of_layout_keep_the_article(page):
    assert [text for _, _, text in read_blocks(page)] == ["story"]


def page_texts(spark, pages):
    rows = [(k, f"http://{host}/{k}", page) for k, (host, page) in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_teasers_in_articles_do_not_replace_the_text(spark):
    page = ("<div class='top'>Our site</div><div class='text'>story {0} told at length</div>"
            "<main><div class='more'><p>read this too</div></main>")
    alone = "<div>a story told at length</div><article>read more</article>"
    found = page_texts(spark, [*(("a.b", page.format(k)) for k in range(8)), ("c.d", alone)])
    assert found == [*(f"story {k} told at length" for k in range(8)),
                     "a story told at length\nread more"]


def test_copied_pages_keep_their_text(spark):
    page = "<div class='top'>Our site</div><div class='text'>story {}</div>"
    found = page_texts(spark, [*(("a.b", page.format(k % 4)) for k in range(100)),
                               *(("c.d", page.format("twice")) for _ in range(2))])
    assert found == [*(f"story {k % 4}" for k in range(100)), *["Our site\nstory twice"] * 2]


@pytest.mark.parametrize("page,texts", [
    ("<p title=Don't>We don't know.</p><p>It's late.", ["We don't know.", "It's late."]),
    ('<p data-x="a>one</p><p>two</p>', ["one", "two"]),
    ("<p title='a > b' hidden>one</p>", ["one"]),
    ("<p title = \"id=footer class='menu'\">one</p>", ["one"]),
    ("<p data-id=footer>one<img alt=it's><br/>two</p>", ["one two"]),
    ("<p>one</p><p class='x", ["one"]),
])
def test_attributes_are_read_as_browsers_do(page, texts):
    assert [" ".join(text for _, _, text in read_blocks(page))] == [" ".join(texts)]


def test_template_under_ids_of_single_pages_goes(spark):
    """No tag or class tells the template here; only its repetition on other pages does."""
    page = ("<div id='page-{0}' class='entry postid-{0}00'><div class='a1'>Our site</div>"
            "<div class='a2'><p>story {0} told</p><p>and its end {0}</p></div>"
            "<div class='a3'>All rights reserved</div></div>")
    found = page_texts(spark, [("a.b", page.format(k)) for k in range(20)])
    assert found == [f"story {k} told\nand its end {k}" for k in range(20)]


def test_unfinished_tags_take_linear_time():
    assert read_blocks("<p>one</p>" + "<a" * 300_000) == [("", False, "one")]
    assert read_blocks("<p " + "x" * 300_000 + ">one</p>") == [("", False, "one")]
