"""Page extraction on pages made up for the test."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm import extraction

PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><ul><li>Home<li>News</ul></nav>
<div class="ad">Buy {0}</div><article><h1>Title {0}</h1><p>First &amp; {0}<br>line<p><b>Unclosed  {0}<p>Subscribe to our letter</p>
<div class="comments"><p>Nice</p></div><form>Name</form></article><aside>Side</aside><footer>&copy; {0}</footer></body></html>"""


def test_template_and_furniture_go(spark):
    names = ["one", "two", "three", "four", "five", "six", "seven"]
    rows = [(i, f"http://a.example/{i}", PAGE.format(n), "h", "t") for i, n in enumerate(names)] + [(None, None, None, None, None), (9, "bad url", "", None, None), (10, "http://b.example", "<p>Plain &am", None, None)]
    rows += [(11, "http://b.example/x", "<article><p>word</p>" + "<p>x</p>" * 3_000, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, reference string")
    got = {r.page_id: r for r in extraction.extract_pages(pages).collect()}
    assert {i: got[i].text for i in range(7)} == {i: f"Title {n}\nFirst & {n} line\nUnclosed {n}" for i, n in enumerate(names)}
    assert (got[None].text, got[9].text, got[10].text, got[11].n_chars) == ("", "", "Plain &am", 4 + 2 * 3_000)
    assert extraction.extract_pages(pages.where("false")).count() == 0


def test_an_article_repeated_by_many_pages_stays(spark):
    rows = [(i, f"http://a.example/{i}", f"<nav>{i}</nav><article><p>Same text</p><p>Same end</p></article>") for i in range(30)]
    got = extraction.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {"Same text\nSame end"}


def test_text_outside_articles_stays():
    page = "<main><h1>Title</h1><p>Main text</p></main><article><p>Teaser</p></article>"
    assert extraction.main_text(page) == "Title\nMain text\nTeaser"


def test_names_that_only_mention_furniture_keep_the_article():
    page = '<body class="no-sidebar social"><div id="content" class="has-sidebar"><div class="widget"><article class="post category-social share"><p>Main text</p></article></div></div><div class="social"><p>Follow</p></div></body>'
    assert extraction.main_text(page) == "Main text"


def test_a_template_larger_than_the_article_goes(spark):
    menu = "".join(f"<div><a>Link {i}</a></div>" for i in range(20))
    rows = [(i, f"http://a.example/{i}", f"{menu}<p>One {i}</p><p>Two {i}</p><p>Three {i}</p>") for i in range(12)]
    got = extraction.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"One {i}\nTwo {i}\nThree {i}" for i in range(12)}


def plain_match(a, b):
    """Simple tree matching by trying every pairing of the first children."""
    def forest(x, y):
        if not x or not y:
            return 0
        return max(forest(x[1:], y), forest(x, y[1:]), forest(x[1:], y[1:]) + plain_match(x[0], y[0]))

    return 1 + forest(a.children, b.children) if a.tag == b.tag else 0


trees = st.recursive(st.sampled_from(["<i></i>", "<b></b>"]), lambda t: st.tuples(st.sampled_from("ib"), st.lists(t, max_size=3)).map(lambda p: f"<{p[0]}>{''.join(p[1])}</{p[0]}>"), max_leaves=7)


@settings(max_examples=200, deadline=None)
@given(trees, trees)
def test_matching_equals_the_definition(a, b):
    a, b = extraction.Tree(a).root, extraction.Tree(b).root
    pairs = list(extraction.aligned(a, b, {}))
    assert extraction.matched(a, b, {}) == plain_match(a, b) == len(pairs)
    assert all(x.tag == y.tag for x, y in pairs)


def test_deep_and_long_pages_are_aligned():
    deep = [extraction.Tree("<div>" * n + "<p>x</p>" + "<b>y</b>" * (n % 2)).root for n in (10_000, 10_001)]
    assert sum(1 for _ in extraction.aligned(*deep, {})) > 10_000
    long = [extraction.Tree("<p>x</p>" * n).root for n in (50_000, 49_000)]
    assert sum(1 for _ in extraction.aligned(*long, {})) == 49_001


def test_forms_and_headers():
    page = "<body><form><header>Site</header><article><header>Title</header><p>Long text here.</p></article><form><p>Find</p></form></form>"
    assert extraction.main_text(page) == "Title\nLong text here."
