"""Tests for main text extraction. All pages built here are synthetic."""

import re
from html import unescape

import pytest

from nestmill.llm import queries
from nestmill.llm.html_pages import OPEN, TEXT, Page
from nestmill.llm.main_text import deduce_templates, extract_main_text
from tests.llm.corpora import prose, read_sample_table
from tests.support import to_multiset

SCHEMA = "page_id bigint, url string, html string"

STANDALONE_PAGES = {
    None: "",
    "": "",
    "just text &amp; more": "just text & more",
    "<nav>Home</nav><article></article><footer>A long closing note</footer>": "",
    "<p>one<p>t<b>w</b>o<br>three&nbsp;\n four<ul><li>5<li>6</ul>": "one two three four 5 6",
    "<script>a='</p>'</script><p title='a>b'>1 < 2 &lt;b&gt;<!-- <p>no --></p><style>": "1 < 2 <b>",
    "<head><title>No</title><body><p>Text <span hidden>no</span><button>No</button>": "Text",
    "<form><h1>Title</h1><p>Text</p><form><p>Sign in</p></form></form>": "Title Text",
    "<div class='has-sidebar'><p>Text</p><div class='ad-slot'>Buy a great deal</div></div>": "Text",
    "<article><header><h1>Title</h1>By someone</header><section><p>One</p></section><section><p>"
    "Two</section><div id=comments><p>A much longer remark</p></div></article>": "Title One Two",
    "<table><tr><td><a href=a>A long menu entry</a><td><p>Text<p>More</table>": "Text More",
    "<div class='post comments-open'><a name=top><h1>Title</h1><ul><li>Text": "Title Text",
    "<div>" * 5_000 + "<p>deep": "deep",
    "<p>" + "long " * 200_000: ("long " * 200_000).strip(),
}


def make_site_page(page_id, advert_first=True):
    """Return the HTML and expected article text of a page with non-semantic CSS class names."""
    title = prose(page_id, 4)
    paragraphs = [prose(100 * page_id + i, 40) for i in range(page_id % 5 * 2)] or [
        "Short."
    ]
    comments = "".join(
        f"<div class=q><div class=r>{prose(i + page_id, 2)}</div>"
        f"<div class=s><p>{prose(i - page_id, 25)}</p></div></div>"
        for i in range(1 + page_id % 3)
    )
    advert = f"<div class=k><h4>Our partners</h4><p>{prose(-page_id, 12)}</p></div>"
    body = (
        "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        + "<p>Thanks for reading!</p>"
    )
    content = advert + body if advert_first else body + advert
    html = (
        "<html><body><div class=a><a href=/>Home</a></div>"
        f"<div class=b><p>{prose(0, 300)}</p></div>"
        f"<div class=c><h1>{title}</h1><div class=d>{content}{comments}</div></div>"
        f"<div class=e><p>{prose(page_id + 50, 20)}</p></div></body></html>"
    )
    return html, " ".join([title, *paragraphs])


def test_pages_with_same_layout_have_same_structural_tokens():
    first, second = (
        [token for token, kind, _, _ in Page(html).tokens() if kind != TEXT]
        for html in (
            "<div id=post-1><p>a<p><b>b</div><div></div>",
            "<DIV id=post-22>c</DIV><div>",
        )
    )
    assert first == second
    assert len(set(first)) == 6


def test_standalone_and_edge_case_pages_use_markup_heuristics(spark):
    urls = [
        None,
        "",
        *(f"https://host{i}.example/" for i in range(len(STANDALONE_PAGES))),
    ]
    pages = [(7, url, html) for url, html in zip(urls, STANDALONE_PAGES)] + [
        (None, None, "<p>x")
    ] * 2
    df = spark.createDataFrame(pages, SCHEMA).selectExpr("*", "1 AS host", "2 AS text")
    expected = [
        (page_id, url, STANDALONE_PAGES.get(html, "x")) for page_id, url, html in pages
    ]
    assert to_multiset(extract_main_text(df)) == to_multiset(expected)


@pytest.fixture(scope="module")
def sites(spark):
    """Return pages and templates for three sites: fixed layout, varying ad position, duplicates."""
    duplicate_page = (
        "<nav>Home</nav><article><h1>Title</h1><p>Same text</p></article>",
        "Title Same text",
    )
    pages = [
        (page_id, f"https://{host}.example/{page_id}", *page)
        for page_id in range(1, 13)
        for host, page in [
            ("regular", make_site_page(page_id)),
            ("restless", make_site_page(page_id, advert_first=page_id % 2)),
            ("copies", duplicate_page),
        ]
    ]
    df = spark.createDataFrame(pages, f"{SCHEMA}, article string")
    return df, deduce_templates(df)


def test_templates_identify_articles_without_semantic_markup(sites, shuffled_joins):
    pages, templates = sites
    assert to_multiset(extract_main_text(pages, templates)) == to_multiset(
        pages.drop("html")
    )


def test_equivalence_classes_nest_and_unordered_class_is_split(sites):
    boxes = sites[1].where(f"kind = {OPEN}").collect()
    regular_classes = {
        (b.class_id, b.parent_id, b.n_boxes)
        for b in boxes
        if b.host == "regular.example"
    }
    comment_class, (root_id, root_parent_id, _) = sorted(
        regular_classes, key=lambda x: x[2]
    )
    assert comment_class[1:] == (root_id, 3)
    assert root_parent_id is None
    assert {box.n_boxes for box in boxes if box.host == "restless.example"} == {1, 3}


def make_report_page(page_id):
    """Return the HTML and expected article text of a page with a table, sections, ad and comments."""
    rows = "".join(
        f"<tr><td>{prose(10 * page_id + i, 3)}<td><div class=v>{page_id}.{i}</div><td>yes"
        for i in range(2 + page_id % 3)
    )
    comments = "".join(
        f"<tr><td>{prose(i - page_id, 2)}<td>{prose(i + page_id, 9)}" for i in (1, 2)
    )
    article = (
        f"<h1>{prose(page_id, 4)}</h1><p>{prose(page_id + 20, 90)}</p>"
        f"<section class=t><table><tr><th>Name<th>Size<th>Comments{rows}</table></section>"
        f"<div class=u><h2>Trading partners</h2><p>{prose(page_id + 40, 20)}</p></div>"
        f"<section><h2>Conclusion</h2><p>{prose(page_id + 60, 20)}</p></section>"
    )
    html = (
        f"<article>{article}<p>Thanks for reading!</p>"
        f"<section class=k><h2>Advertisement</h2><p>{prose(page_id + 80, 12)}</p></section>"
        f"<h3>Comments</h3><table>{comments}</table></article>"
    )
    return html, " ".join(re.sub("<[^>]*>", " ", article).split())


def test_preserves_tables_and_sections_on_multi_page_host(spark):
    rows = [
        (n, f"https://reports.example/{n}", *make_report_page(n)) for n in range(1, 13)
    ]
    pages = spark.createDataFrame(rows, f"{SCHEMA}, article string")
    assert to_multiset(extract_main_text(pages)) == to_multiset(pages.drop("html"))


def test_empty_input_returns_no_articles(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_sample_table(sample_dir, "pages"):
        markup = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", markup)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(queries.page_articles(spark, sample_dir)) == to_multiset(
        expected
    )
