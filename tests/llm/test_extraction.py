"""The sites and pages in this file are synthetic test data."""

from __future__ import annotations

import html
import re
from itertools import permutations
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from linkgauge.llm import extraction
from linkgauge.llm.article import extract_article_blocks, score_containers
from linkgauge.llm.extraction import extract_articles, infer_wrappers
from linkgauge.llm.markup import parse
from linkgauge.llm.queries import page_articles, read_table
from linkgauge.llm.wrappers import merge_wrapper, dumps, expression, loads
from tests.llm.corpus import collect_sorted, generate_text, table

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

LAYOUTS = {
    "marked": """
        <header><h1>The Daily Syllable</h1><nav><a href=/>Home</a></nav></header>
        <div class="cookie-notice">{noise}</div><main class="has-sidebar"><article>
        <header><h1>{title}</h1></header>{body}<div class=ad>{noise}</div>
        <footer>{noise}</footer></article><aside>{noise}</aside>
        <section id=comments>{comments}</section></main><form><label>Name</label></form>""",
    "unmarked": """
        <div class=a><a href=/>Home</a> <a href=/n>{noise}</a></div><div class=b>
        <div class=c><h1>{title}</h1>{body}<div class=d>Tell your friends about us.</div></div>
        <div class=e>{comments}</div></div><div class=f>{noise}</div>""",
    "nameless": """
        <div><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></div><div>{noise}</div>
        <h1>{title}</h1><div>{body}</div>
        <div>All of this is ours, and none of it is yours.</div>""",
    "numbered": """
        <div class=c1><a href=/>Home</a></div>{notice}<div class=c3><h1>{title}</h1>{body}
        <p>Sign up, and never miss another word of ours.</p><div class=c4>{comments}</div></div>
        <div class=c5><p>{noise}</p></div>""",
    "in_parts": """
        <header><p>{noise}</p><h1>{title}</h1></header><div id=w>{parts}</div>
        <div class=x>{comments}</div>""",
    "with_a_lead": """
        <div class=t><h1>The Daily Syllable</h1></div><div class=u><p>{noise}</p>
        <div class=v><h1>{title}</h1></div><div class=w>{lead}</div><div class=x>{body}</div>
        <div class=y>{comments}</div></div>""",
    "in_a_form": """
        <form><table><tr><td><a href=/>Home</a><td><h1>{title}</h1>{body}
        <td>{noise}</table></form>""",
}


def page(layout: str, seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and expected article text."""
    title = generate_text(seed, 5)
    paragraphs = [generate_text(10 * seed + n, 60) for n in range(1 + seed % 4)]
    lead = generate_text(900 + seed, 20) if "{lead}" in LAYOUTS[layout] else ""
    comments = [
        f"<div class=g><h4>{generate_text(n, 1)}</h4><p>{generate_text(seed - n, 25)}</div>"
        for n in range(seed % 7)
    ]
    markup = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        parts="<div class=adbanner>x</div>".join(
            f"<div class=p>{p}</div>" for p in paragraphs
        ),
        notice=f"<div class=c2>{generate_text(seed, 9)}</div>" * (seed % 2),
        lead=lead,
        noise=generate_text(500 + seed, 12),
        comments="".join(comments),
    )
    return markup, " ".join(filter(None, [title, lead, *paragraphs]))


def build_wrapper(*pages: str):
    wrapper, *other_trees = map(parse, pages)
    for tree in other_trees:
        merge_wrapper(wrapper, tree)
    return loads(dumps(wrapper))


def extract_article_text(markup: str | None, *other_pages: str) -> str:
    wrapper = build_wrapper(markup, *other_pages)
    return " ".join(
        extract_article_blocks(parse(markup), wrapper, score_containers(wrapper))
    )


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (
            ["<h1>a</h1><p>same</p>", "<h1>b</h1><p>same</p>"],
            "<h1>#text</h1><p>#fixed</p>",
        ),
        (["<h1>a</h1><p>c</p>", "<p>d</p>"], "(<h1>#fixed</h1>)?<p>#text</p>"),
        (
            ["<ul><li>a</ul>", "<ul><li>b<li>c</ul>", "<ul></ul>"],
            "<ul>(<li>#text</li>)*</ul>",
        ),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f<dd>g"],
            "(<dt>#text</dt>(<dd>#text</dd>)+)+",
        ),
    ],
)
def test_wrapper_infers_variable_optional_and_repeated_nodes(pages, expected):
    assert expression(build_wrapper(*pages)) == f"<body>{expected}</body>"
    assert expression(build_wrapper(*reversed(pages))) == f"<body>{expected}</body>"


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (None, ""),
        ("<nav>only a menu</nav>", ""),
        ("bare text, 1 < 2", "bare text, 1 < 2"),
        ("<p>un<b>bro</b>ken<br>line\n\t two<p>next", "unbroken line two next"),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x41; &copy;</p>", "<b> &amp; éA ©"),
        (
            '<script>a="</p>"</script><P title="a>b">text<!-- <p>no --></P><style>p{}',
            "text",
        ),
        (
            "<p>shown <span class=ad>not <span>this</span></span>too<p hidden>nor this",
            "shown too",
        ),
        (
            "<article><h1>a</h1><p>b</p><article><p>a reply</p></article></article>",
            "a b",
        ),
        (
            "<h2 id=related-work>a</h2><pre>b <span class=comment># c</span></pre>",
            "a b # c",
        ),
        ("a&#" + "9" * 5000 + ";b", "a\ufffdb"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>word</p>" * 20_000, " ".join(["word"] * 20_000)),
    ],
    ids=range(12),
)
def test_extracts_article_from_single_page(markup, expected):
    assert extract_article_text(markup) == expected


def test_preserves_article_when_all_host_pages_are_duplicates():
    markup, article = page("marked", 3)
    assert extract_article_text(*[markup] * 5) == article


FRAGMENTS = [
    *"<p> </p> <div> </div> <li> <h1> <h2> <article> <nav> </a> <td> < x y".split(),
    "<a href=x>",
]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5)
)
def test_alignment_and_extraction_handle_malformed_html(pages):
    assert set(extract_article_text(*pages)) <= set("<xy ")


@pytest.mark.parametrize("broadcast_bytes", [extraction.MAX_BROADCAST_BYTES, 0])
def test_extracts_articles_from_all_layouts(spark, broadcast_bytes):
    cases = [
        (f"http://{name}.test/{n}", *page(name, n))
        for name in LAYOUTS
        for n in range(1, 16)
    ]
    cases += [
        (None, *page("marked", 1)),
        ("no url", "<p>x", "x"),
        ("http://marked.test", None, ""),
    ]
    rows = [
        {"page_id": n, "url": url, "html": markup}
        for n, (url, markup, _) in enumerate(cases)
    ]
    with mock.patch.object(extraction, "MAX_BROADCAST_BYTES", broadcast_bytes):
        actual = collect_sorted(
            extract_articles(table(spark, rows, PAGE_SCHEMA)), "page_id"
        )
    assert [row["text"] for row in actual] == [article for *_, article in cases]


@pytest.mark.parametrize("broadcast_bytes", [extraction.MAX_BROADCAST_BYTES, 0])
def test_extracts_articles_after_long_navigation_menu(spark, broadcast_bytes):
    menu = (
        "<ul>"
        + "".join(f"<li><a href=/{n}>Topic {n}</a>" for n in range(1000))
        + "</ul>"
    )
    cases = [
        (f"http://{name}.test/{n}", *page(name, n))
        for name in LAYOUTS
        for n in range(1, 16)
    ]
    rows = [
        {"page_id": n, "url": url, "html": menu + markup}
        for n, (url, markup, _) in enumerate(cases)
    ]
    with mock.patch.object(extraction, "MAX_BROADCAST_BYTES", broadcast_bytes):
        actual = collect_sorted(
            extract_articles(table(spark, rows, PAGE_SCHEMA).repartition(3)), "page_id"
        )
    assert [row["text"] for row in actual] == [article for *_, article in cases]


@pytest.mark.parametrize("broadcast_bytes", [extraction.MAX_BROADCAST_BYTES, 0])
def test_extracts_rare_layout_among_many_common_layouts(spark, broadcast_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    common_pages = [
        f"<section class=k{n // 14}>{'<p>x' * 30}</section>" for n in range(50 * 14)
    ]
    rare_pages, articles = zip(*(page("in_parts", n) for n in range(1, 5)), strict=True)
    rows = [
        {"page_id": n, "url": f"http://a.test/{n}", "html": markup}
        for n, markup in enumerate([*rare_pages, *common_pages])
    ]
    with mock.patch.object(extraction, "MAX_BROADCAST_BYTES", broadcast_bytes):
        actual = collect_sorted(
            extract_articles(table(session, rows, PAGE_SCHEMA)), "page_id"
        )
    assert len(actual) == len(rows)
    assert tuple(row["text"] for row in actual[: len(rare_pages)]) == articles


def test_infers_wrapper_from_all_host_pages(spark):
    rows = [
        {"url": f"https://A.test/{n}", "html": page("marked", n)[0]} for n in range(40)
    ]
    (row,) = infer_wrappers(table(spark, rows, PAGE_SCHEMA).repartition(5)).collect()
    assert (row.host, row.n_pages) == ("a.test", 40)
    assert "(<p>#text</p>)+<div.ad>#text</div>" in row.expression


def test_extracts_article_element_text_from_sample_pages(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = []
    for row in collect_sorted(read_table(spark, data_dir, "pages"), "page_id"):
        inner_html = re.search(r"(?s)<article>(.*?)(</article>|\Z)", row["html"])[1]
        expected.append(
            " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        )
    actual = collect_sorted(page_articles(spark, data_dir), "page_id")
    assert [(row["text"], row["n_chars"]) for row in actual] == [
        (t, len(t)) for t in expected
    ]


def test_wrapper_inference_is_independent_of_input_order(spark):
    """Use one page per partition, with conflicting element orders across pages."""
    elements = ["<h1>a</h1>", "<p>b</p>", "<ul><li>c</ul>", "<h2>d</h2>"]
    pages = [
        ("https://site.example/", "".join(order)) for order in permutations(elements)
    ]

    def collect_wrappers(rows: list[tuple[str, str]]) -> list:
        page_col = lit(list(map(list, rows)))[col("id").cast("int")]
        ids_df = spark.range(len(rows), numPartitions=len(rows))
        return infer_wrappers(
            ids_df.select(page_col[0].alias("url"), page_col[1].alias("html"))
        ).collect()

    with mock.patch.object(extraction, "_SALTS", 2):
        assert collect_wrappers(pages) == collect_wrappers(pages[::-1])
