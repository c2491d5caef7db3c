"""Tests for main-text extraction on HTML layouts the decision tree was not trained on. All pages are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_df, generate_text, write_source
from waveplan.llm import html_text, jobs

TITLE, FIRST, SHORT, LAST = BLOCKS = [
    generate_text(n, num_words) for n, num_words in enumerate([5, 70, 2, 45])
]
BODY = f"<p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
STORY = f"<h1>{TITLE}</h1>{BODY}"
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"
NOISE = generate_text("noise", 18)
RANT = generate_text("rant", 140)
LAYOUTS = {
    "semantic": f"""<header>{MENU}{NOISE}</header><article>{STORY}</article><aside><p>{RANT}</p></aside>
        <form><label>{NOISE}</label><button>Go</button></form><footer><p>{NOISE}</footer>""",
    "named": f"""<body class="has-sidebar"><div id="cookieBanner">{NOISE}</div><div class="post">{STORY}</div>
        <div class="reader_comments"><article><p>{RANT}</p></article><article><p>{RANT}</p></article></div>""",
    "nameless": f"""<div class="x1">{MENU}</div><div class="x2">{NOISE}</div><div class="x3">{STORY}</div>
        <div class="x4"><div><b>ana</b><p>{NOISE}</p></div><div><b>bo</b><p>{RANT}</p></div></div><div>{NOISE}</div>""",
    "interrupted": f"""<main><h1>{TITLE}</h1><p>{FIRST}</p><div class="advert"><p>{NOISE}</p></div><p>{SHORT}</p>
        <script>write("<p>no</p>")</script><p hidden>{NOISE}</p><!-- {NOISE} --><p>{LAST}</p>{MENU}</main>""",
    "in a form": f"<form><nav>{MENU}</nav><div>{STORY}</div><div class=footer>{NOISE}</div></form>",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<tr><td>{NOISE}</table>",
    "titled": f"<header><h1>Site</h1></header><article><header><h1>{TITLE}</h1></header><div>{BODY}</div></article>",
    "unclosed": f"<title>t</title><H1>{TITLE}</H1></span><P><b>{FIRST}<br><p><i>{SHORT}</div><p>{LAST}",
    "breaks": f"{MENU}<div><h1>{TITLE}</h1>{FIRST}<br><br>{SHORT}<br/> <br/>{LAST}</div><div>{NOISE}</div>",
    "teasers": f"<article><h2><a href=/x>{NOISE}</a></h2><p>{NOISE}</p></article><article>{STORY}</article>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return html_text.train_tree(html_text.example_blocks(spark))


def test_extracts_article_from_every_layout(spark, tree):
    pages = make_df(spark, [(1, name, html) for name, html in LAYOUTS.items()], "pages")
    text_by_layout = dict(
        html_text.extract_text(pages, tree).select("url", "text").collect()
    )
    assert {
        name: text.split("\n\n") for name, text in text_by_layout.items()
    } == dict.fromkeys(LAYOUTS, BLOCKS)


def test_handles_edge_case_pages(spark, tmp_path):
    paragraphs = [generate_text(n, 12) for n in range(5_000)]
    cases = [
        *(
            (html, "")
            for html in (
                None,
                "",
                " \n",
                f"<nav>{MENU}</nav>",
                "<![if x]><![nonsense]>",
                "<script>open",
            )
        ),
        (
            "<article><p> a&amp;b &lt;p&gt;\n\t&#x1F4C8;&eacute; c<b>d</b><br>e&nbsp;</p></article>",
            "a&b <p> 📈é cd e",
        ),
        ("<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
        *(
            (f"{wrapper}{BODY}", "\n\n".join(BLOCKS[1:]))
            for wrapper in ("<form>", '<div class="page with-sidebar">')
        ),
        *(
            (f"<article><p>{LAST}</p>{truncated}", LAST)
            for truncated in ('<a href="/x', "<a " * 5_000, "<!--" * 50_000)
        ),
        (f"<article><p>{LAST}&#{'9' * 5_000};", f"{LAST}\ufffd"),
        ("<div>" * 20_000 + f"<article>{STORY}", "\n\n".join(BLOCKS)),
    ]
    rows = [(n, None, *case) for n, case in enumerate(cases)] + [
        (None, "u", *cases[6])
    ] * 2
    result = jobs.page_texts(
        spark, write_source(tmp_path, pages=[row[:3] for row in rows])
    )
    assert result.dtypes == [
        ("page_id", "bigint"),
        ("url", "string"),
        ("text", "string"),
        ("n_chars", "bigint"),
    ]
    assert_same_rows(
        collect_rows(result), [(n, url, text, len(text)) for n, url, _, text in rows]
    )


def test_tree_learns_from_custom_labels(spark):
    """The training labels mark the block that follows a link as main text."""
    pages = make_df(
        spark,
        [(n, None, f"<p>a<p><a href=/>b</a><p>{n}<p>d<p>e") for n in range(10)],
        "pages",
    )
    blocks = html_text.extract_page_blocks(pages).withColumn(
        "is_main", F.col("position") == 2
    )
    custom_tree = html_text.train_tree(blocks)
    assert custom_tree.feature == "previous_link_density"
    assert [
        row.text for row in html_text.extract_text(pages, custom_tree).collect()
    ] == [str(n) for n in range(10)]
