"""Block rules of HTML extraction on pages made up for the test."""

import time

import pytest

from shopfloor.llm import html_text

PROSE = "The river is one of the oldest in the country, and it was for a long time the only way to the coast. " * 3
MENU = "<ul><li><a href=/a>One of the pages</a></li><li><a href=/b>And the other of the two</a></li></ul>"


@pytest.mark.parametrize("element", [
    f'<section id="social-impact">{PROSE}</section>',
    f'<section id="related-work"><h2>Related work</h2><p>{PROSE}</p></section>',
    '<p class="ad-hoc">An ad-hoc group met.</p>',
    '<h2 id="search">Search</h2>',
])
def test_article_text_survives_names_like_those_of_furniture(element):
    page = f"<article><p>{PROSE}</p>{element}<p>{PROSE}</p></article>"
    assert html_text.main_text(page) == html_text.main_text(page.replace("id=", "x=").replace("class=", "x="))
    assert html_text.main_text(page).count("\n") >= 2


@pytest.mark.parametrize("element", [
    f"<div>{MENU}</div>", f"<nav>{PROSE}</nav>", f'<div class="comment-list"><p>{PROSE}</p></div>', f'<div class="user-comments">{PROSE}</div>',
    f'<div class="ad">{PROSE}</div>', f'<section id="related-posts">{MENU}</section>', "<div class='cookie-banner'>We use the cookies.</div>",
])
def test_furniture_goes_inside_and_outside_of_articles(element):
    assert html_text.main_text(f"{element}<article><h1>A</h1><p>{PROSE}</p>{element}</article>{element}") == f"A\n{PROSE.strip()}"
    assert html_text.main_text(f"{element}<div><p>{PROSE}</p></div>{element}") == PROSE.strip()


def test_density_decides_doubtful_blocks(monkeypatch):
    page = f'<article><section id="social-impact"><p>{PROSE}</p></section></article>'
    assert html_text.main_text(page) == PROSE.strip()
    monkeypatch.setattr(html_text, "STOP_WORDS", frozenset())
    assert html_text.settle_articles(blocks := html_text.blocks_of(page), labels := [html_text.first_label(*b) for b in blocks]) is None
    assert labels == [False]


@pytest.mark.parametrize("tag", ["<b>x", "<a href=x>y", "<a ", "<div>x", "<p><i>x", "</b>", "<!--"])
def test_work_grows_with_the_page_only(tag):
    def seconds(size):
        start = time.process_time()
        html_text.main_text(tag * (size // len(tag)))
        return time.process_time() - start

    seconds(50_000)
    assert seconds(800_000) < 40 * max(seconds(100_000), 0.01)


def test_every_row_has_its_text(spark):
    page = f"<article><p>{PROSE}</p></article>"
    rows = [(1, "u", page), (1, "u", page), (2, None, None), (None, "v", ""), (3, "w", f"<article>{'<p>é &amp; x' * 50_000}")]
    pages = spark.createDataFrame([(*row, "t", 1) for row in rows], "page_id long, url string, html string, text string, n_chars int")
    found = html_text.extract_pages(pages).collect()
    texts = sorted((r.page_id or 0, r.url or "", len(r.text), r.n_chars) for r in found)
    size = len(PROSE.strip())
    assert texts == [(0, "v", 0, 0), (1, "u", size, size), (1, "u", size, size), (2, "", 0, 0), (3, "w", 299_999, 299_999)]
    assert html_text.extract_pages(pages.limit(0)).count() == 0
