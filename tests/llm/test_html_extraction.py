"""Tests for main-text extraction on synthetic HTML pages."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pantrylens.llm.cluster import BROADCAST_LIMIT
from pantrylens.llm.html_extraction import extract_main_text
from pantrylens.llm.html_page import Page
from tests.llm.corpus import collect_multiset, random_text, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = """< > </ <p> </p> <div <b> </b> <li> <a <!-- --> <script> = ' " & &#x <h1> <article>
    <form> x""".split()


def extract_without_template(html):
    return Page(html).main_text((), ())


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;lt;\n <b>b</b>c&#233;&nbsp; <p>1 < 2<br>d", "a &lt; bcé\n1 < 2\nd"),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><style>p{}</style>kept',
            "kept",
        ),
        ("<p><b>open<br><p>next</p>tail<img alt='a>b'>", "open\nnext\ntail"),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside>b<form>f</form><footer>f",
            "a\nb",
        ),
        (
            "<div class='cookieNotice'>c</div><p hidden>h</p><div role=banner>b</div><p>a",
            "a",
        ),
        ("<div>d</div><article><header><h1>t</h1></header><p>a</p></article>", "t\na"),
        (
            "<article><p>a</article><div id=comments><article><p>a long comment</article></div>",
            "a",
        ),
        (
            "<form><div class='has-sidebar'><h1>t</h1><h2 id=ads>ads</h2></div></form>",
            "t\nads",
        ),
        ("<div><a>one</a> <a>two</a></div><p>the story", "the story"),
        ("<div><h1>t</h1><p>the story</div><div>aside</div>", "t\nthe story"),
        ("<table><td><a>Home</a> | <a>About</a><td>the story</table>", "the story"),
        (
            "<h1>t</h1><article>the story</article><div>a reader writes</div>",
            "t\nthe story",
        ),
        ("<div class=ad>buy</div><article></article>", ""),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_without_template(html) == text


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "</i>", "<a b='", "<!--", "<li><ul>", "<"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert extract_without_template("start" + unit * 50_000).startswith("start")


@settings(deadline=None)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " "]), max_size=30))
def test_malformed_html_yields_normalized_lines(fragments):
    page = Page("".join(fragments))
    assert page.fingerprint() >= 0
    lines = page.main_text(page.subtrees(), ()).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def make_site_page(lines):
    """Build a page with no semantic markup, so its boilerplate is detectable only by frequency."""
    content = "".join(f"<p>{line}</p>" for line in lines)
    return f"<div><p>Site motto</p></div><div>{content}<p>Like this?</p></div><div>All rights</div>"


@pytest.mark.parametrize("broadcast_limit", [2**20, 0])
def test_removes_boilerplate_per_host(frame, configure, broadcast_limit):
    configure({BROADCAST_LIMIT: broadcast_limit})
    articles = [
        [random_text(n, 20), *["A stock phrase."] * (n % 3 == 0)] for n in range(12)
    ]
    articles += [articles[1]] * 30 + [[random_text(20, 100_000)]]
    cases = [
        (n, f"http://A.test/{n}", make_site_page(lines), "\n".join(lines))
        for n, lines in enumerate(articles)
    ]
    full_text = "Site motto\nonly\nLike this?\nAll rights"
    cases += [
        cases[0],
        (50, "http://b.test/", make_site_page(["only"]), full_text),
        (None, None, make_site_page(["only"]), full_text),
        (51, "http://a.test/", None, ""),
        (52, "http://a.test/", "", ""),
    ]
    pages_df = with_clashing_columns(frame([case[:3] for case in cases], PAGE_SCHEMA))
    assert collect_multiset(extract_main_text(pages_df)) == Counter(
        (*case[:2], case[3]) for case in cases
    )
