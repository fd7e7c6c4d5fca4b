"""Tests for main text extraction and wrapper induction. All inline HTML pages are synthetic."""

import html
import re
from functools import reduce
from itertools import repeat

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedsift.llm import main_text, queries, wrappers
from feedsift.llm.main_text import extract_main_text, infer_wrappers
from feedsift.llm.page_structure import TEXT, PageReader
from feedsift.llm.wrappers import Node
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SINGLE_PAGES = [
    (None, ""),
    ("", ""),
    ("<nav><a href=/>Home</a></nav><footer>Bye</footer>", ""),
    ("just  text, 1 < 2 &amp;lt; 3&nbsp;&#151;", "just text, 1 < 2 &lt; 3 —"),
    (
        "<P title='a>b'>One<BR>t<i>w</i>o<!-- <p>no --><p>Three<script>a='</p>'</script><p class=",
        "One two\n\nThree",
    ),
    (
        "<header><h1>Site</h1></header><div id=cookieBanner>We use cookies</div><main><article><header><h1>Title</h1>"
        "</header><p>First <span hidden>no <span>no</span> no</span>part<div class='ad slot'>Buy</div>"
        "<ul><li>a<li>b</ul><form><label>Mail</label>Join<button>Go</button></form><table><tr><td>c<td>d</table>"
        "<footer>Tags</footer></article><section class=comments><article>"
        "<p>A comment that is far longer than the article</article></section></main><aside>More</aside>",
        "Title\n\nFirst part\n\na\n\nb\n\nc\n\nd",
    ),
    (
        "<form><div class='sidebar-layout'><h1>Title</h1><p>Body text</p><div class=sidebar>No</div></div></form>",
        "Title\n\nBody text",
    ),
    (
        "<h1>Site</h1><main><h1>Title</h1><article><p>Body text</article></main>",
        "Title\n\nBody text",
    ),
    (
        "<article><h1>Title</h1><p>Body text</article><article><h3>Next</h3><p>Teaser</article>",
        "Title\n\nBody text",
    ),
    ("<div>" * 3_000 + "deep<nav>no</nav><p>down", "deep\n\ndown"),
    (
        "<div>" * 3_000
        + "<header>Site</header><div class=ad>Buy</div><article><h1>Title</h1><p>Body text</article>"
        "<div class=comments><p>Nice</div>",
        "Title\n\nBody text",
    ),
    ("<article>" + "<div><div>step</div>" * 2_000, "\n\n".join(["step"] * 2_000)),
    (
        "<article><header><h1>Title</h1><p>The lead</p><div>3 min</div><p><a href=/>Home</a></header>"
        "<section id=related-work><h2>Related work</h2><p>One</section><section id=discussion><p>Two</section>"
        "<div class=social-impact><p>Three</div><div class=related-posts><p>No</div><div class=share-this>No</div>"
        "<section id=user-comments><p>No</section><div id=discussion><article><p>No</article></div></article>",
        "Title\n\nThe lead\n\nRelated work\n\nOne\n\nTwo\n\nThree",
    ),
    (
        "<article>" + "<p>long</p><h2>part</h2>" * 3_000,
        "\n\n".join(["long", "part"] * 3_000),
    ),
]
FRAGMENTS = "<div> </div> <p> </p> <ul> <li> </ul> <h2> </h2> <dt> <dd> <nav> </nav> <article> <svg> </svg>".split()
FRAGMENTS += "<a> < a b c".split()
HTML_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(3)


def induce_wrapper(*documents):
    page_wrappers = [
        wrappers.build_wrapper(
            PageReader().read(text).root, repeat(Node(TEXT, pages=1))
        )
        for text in documents
    ]
    return reduce(wrappers.generalise, page_wrappers)


def make_non_semantic_page(page_id):
    """Return the HTML and expected text of a page with non-semantic markup and, in most cases, more boilerplate than content."""
    paragraphs = [
        " ".join(random_words(100 * page_id + n, 2 if page_id == 0 else 25))
        for n in range(1 + page_id % 4)
    ]
    teaser = (
        f"<div class=c>{' '.join(random_words(-page_id, 6))}</div>"
        if page_id % 3 == 0
        else ""
    )
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    markup = (
        f"<div><a href=/>Start</a> <a href=/{page_id}>Page {page_id}</a></div>{teaser}"
        f"<div class=a><h1>Title {page_id}</h1>{body}<div class=b>Read us every day.</div></div>"
        f"<div><p>{'Terms apply to all. ' * 25}</div>"
    )
    return markup, "\n\n".join([f"Title {page_id}", *paragraphs])


@pytest.mark.parametrize(
    "documents, expression",
    [
        (["<h1>a</h1>", "<h1>b</h1>"], "<h1>#text</>"),
        (
            ["<h1>a</h1><pre>b</pre>", "<h1>a</h1><h2>x</h2><pre>c</pre>"],
            "<h1>#text</>(<h2>#text</>)?<pre>#text</>",
        ),
        (
            ["<h2>a</h2><pre>b", "<h2>a</h2><h2>b</h2><h2>c</h2><pre>d"],
            "(<h2>#text</>)+<pre>#text</>",
        ),
        (
            ["<dt>a<dd>b<dt>c<dd>d", "<dt>a<dd>b", "<dt>a<dd>b" * 5],
            "(<dt>#text</><dd>#text</>)+",
        ),
        (
            ["<li><h3>a</h3><li><h3>b</h3><pre>c", "<h1>x</h1>"],
            "(<li><h3>#text</>(<pre>#text</>)?</>)*(<h1>#text</>)?",
        ),
    ],
)
def test_mismatches_become_optional_or_repeated_groups(documents, expression):
    assert induce_wrapper(*documents).expression() == f"<page>{expression}</>"


@given(st.lists(HTML_STRATEGY, min_size=1, max_size=5))
@settings(deadline=None, max_examples=300)
def test_alignment_assigns_each_block_to_exactly_one_slot(documents):
    site_wrapper = main_text._SiteWrapper(
        wrappers.from_text(wrappers.to_text(induce_wrapper(*documents[1:], "")))
    )
    for page in map(PageReader().read, documents):
        positions, slots = site_wrapper.match(page)
        assert sorted(block for slot in slots for block in slot.blocks) == list(
            range(len(page.blocks))
        )
        assert all(
            slot in slots for slot in main_text._select_article_slots(positions, slots)
        )


def test_wrapper_size_is_bounded_without_losing_text(monkeypatch):
    monkeypatch.setattr(wrappers, "SPARE_NODES", 4)
    monkeypatch.setattr(wrappers, "ROOM_IN_PAGES", 4)
    documents = [
        f"<article><div class={'x' * n}>text {n}</div></article>" for n in range(1, 40)
    ]
    (wrapper_batch,) = main_text._infer_batch_wrappers(
        iter([pa.record_batch({"host": ["h"] * 39, "html": documents})])
    )
    assert (
        len(list(wrappers.from_text(wrapper_batch["wrapper"][0].as_py()).walk())) <= 20
    )
    extracted = main_text._extract_batch(
        pa.array(documents), pa.repeat(wrapper_batch["wrapper"][0], 39)
    )
    assert extracted["text"] == [f"text {n}" for n in range(1, 40)]


def test_wrapper_removes_boilerplate_without_semantic_markup(spark):
    cases = [make_non_semantic_page(page_id) for page_id in range(24)]
    rows = [
        (page_id, f"https://User@Plain.example.org:80/{page_id}", markup)
        for page_id, (markup, _) in enumerate(cases)
    ]
    duplicates = [
        (100 + n, "http://copies.example.org", "<div><p>The same everywhere</div>")
        for n in range(5)
    ]
    df = pages(spark, rows + duplicates)
    expected = [(page_id, text) for page_id, (_, text) in enumerate(cases)]
    expected += [(row[0], "The same everywhere") for row in duplicates]
    assert_same_rows(extract_main_text(df).select("page_id", "text"), expected)
    wrapper_row = infer_wrappers(df).filter("host = 'plain.example.org'").first()
    assert wrapper_row.n_pages == 24
    assert (
        "(<div.c>#text</>)?" in wrapper_row.expression
        and "<div.b>#fixed</>" in wrapper_row.expression
    )


def test_multiple_templates_with_large_menus_require_wrapper(spark):
    menu = "".join(
        f"<div><a href=/{link}>Section {link}</a></div>" for link in range(600)
    )

    def make_page(page_id):
        section = ["news", "blog", "help"][page_id % 3]
        text = " ".join(random_words(page_id, 12))
        footer = f"<p>{f'All about our {section}. ' * 20}</p><h3>Thanks for reading {section}</h3>"
        article = f"<div class={section}-text><h1>Title {page_id}</h1><p>{text}</p><div>Printed from {section}</div></div>"
        return (
            f"<div class={section}>{menu}{article}<div class={section}-end>{footer}</div></div>",
            f"Title {page_id}\n\n{text}",
        )

    cases = list(map(make_page, range(24)))
    df = pages(
        spark,
        [
            (page_id, "//many.example.org", markup)
            for page_id, (markup, _) in enumerate(cases)
        ],
    )
    expected = [(page_id, text) for page_id, (_, text) in enumerate(cases)]
    assert_same_rows(extract_main_text(df).select("page_id", "text"), expected)
    no_wrapper_df = extract_main_text(df, infer_wrappers(df.limit(0))).select(
        "page_id", "text"
    )
    assert not set(no_wrapper_df.collect()) & set(expected)


def test_duplicate_pages_do_not_change_extracted_text(spark):
    def make_page(article_id, ad_text=""):
        extra_blocks = (
            {}
            if article_id
            else {
                "<blockquote>A quotation</blockquote>": "A quotation",
                "<li>An item": "An item",
            }
        )
        text = " ".join(random_words(article_id, 30))
        markup = f"<div class=ad>{ad_text}</div><article><h1>Title {article_id}</h1><p>{text}</p>{''.join(extra_blocks)}</article>"
        return markup, "\n\n".join(
            [f"Title {article_id}", text, *extra_blocks.values()]
        )

    unique_pages = list(map(make_page, range(1, 21)))
    cases_by_host = {
        "copies": unique_pages + [make_page(0)] * 90,
        "variants": unique_pages + [make_page(0, f"Buy {n}") for n in range(3)],
    }
    rows = [
        (f"//{host}.example.org", *case)
        for host, cases in cases_by_host.items()
        for case in cases
    ]
    df = pages(
        spark, [(page_id, url, markup) for page_id, (url, markup, _) in enumerate(rows)]
    )
    assert_same_rows(
        extract_main_text(df).select("page_id", "text"),
        enumerate(row[2] for row in rows),
    )


def test_edge_case_pages_with_and_without_host(spark):
    cases = [
        (n, url, *case)
        for n, case in enumerate(SINGLE_PAGES)
        for url in (None, "no url", f"//h{n}.example.org")
    ]
    cases += [(None, *cases[-4][1:])] * 2
    extracted_df = extract_main_text(
        with_conflicting_columns(pages(spark, [case[:3] for case in cases]))
    )
    assert set(CONFLICTING_COLUMNS) < set(extracted_df.columns)
    expected = [(n, url, text, len(text)) for n, url, _, text in cases]
    assert_same_rows(extracted_df.select("page_id", "url", "text", "n_chars"), expected)
    assert extract_main_text(pages(spark, [])).count() == 0


def test_report_extracts_article_from_every_sample_page(spark, sample):
    def extract_article(markup):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        ]
        return "\n\n".join(filter(None, texts))

    expected = [
        (row["page_id"], row["url"], text := extract_article(row["html"]), len(text))
        for row in sample.rows("pages")
    ]
    assert_same_rows(queries.page_texts(spark, sample.path), expected)
