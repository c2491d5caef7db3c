"""Synthetic training data for the block classifier: common page layouts filled with placeholder words.

Each uppercase placeholder in a layout expands to text of a typical length, and its type determines the label.
The classifier uses only counts and structural features, never the words themselves.
"""

from __future__ import annotations

import random
import re

MAIN_WORD, OTHER_WORD = "story", "other"
# Placeholder -> (is main text, minimum word count, maximum word count).
PLACEHOLDERS = {
    "TITLE": (True, 1, 20),
    "STORY": (True, 1, 150),
    "PROSE": (True, 20, 150),
    "TERM": (True, 1, 4),
    "LABEL": (False, 1, 3),
    "BLURB": (False, 2, 40),
    "REMARK": (False, 8, 250),
}
HTML_FRAGMENTS = {
    "links": "<ul>" + '<li><a href="/">LABEL</a></li>' * 3 + "</ul>",
    "bar": '<a href="/">LABEL</a> | <a href="/">LABEL</a> | <a href="/">LABEL</a>',
    "comment": '<div><div><a href="/">LABEL</a> LABEL</div><p>REMARK</p></div>',
}
PASSAGES = (
    "<p>STORY</p>",
    "<p>STORY</p><p>STORY</p>",
    "<p>TERM</p>",
    '<p>PROSE <a href="/">TERM</a> STORY</p>',
    '<p>TERM TERM <a href="/">TERM</a> TERM</p>',
    "<h2>TITLE</h2><p>STORY</p>",
    "<ul><li>TERM</li><li>TITLE</li></ul>",
    "<blockquote>STORY</blockquote>",
    "<div>TERM TERM TERM STORY</div>",
    "<table><tr><td>TERM</td><td>TERM</td></tr></table>",
)
INLINE_BOILERPLATE = (
    "",
    "",
    "",
    '<div class="ad">BLURB</div>',
    "<aside><h3>LABEL</h3><p>BLURB</p></aside>",
    "<div>{bar}</div>",
    '<p>LABEL <a href="/">BLURB LABEL LABEL LABEL LABEL LABEL LABEL LABEL LABEL LABEL</a></p>',
    "<div>LABEL</div>{links}",
    "<div>LABEL</div>",
)
LAYOUTS = (
    """<header><h1>LABEL</h1><p>BLURB</p></header><nav>{links}</nav>
    <main><article><h1>TITLE</h1>{story}</article>
    <section id="comments"><h2>LABEL</h2>{comment}{comment}</section></main>
    <aside><p>REMARK</p><p>REMARK</p>{links}</aside><footer><p>BLURB</p></footer>""",
    """<div class="cookie-notice"><p>BLURB</p></div>{links}
    <article><header><h1>TITLE</h1></header>{story}<footer>BLURB</footer><div class="comments">{comment}</div></article>
    <form><p>BLURB</p></form><div>BLURB</div>""",
    """<div>{bar}</div><div>BLURB</div>
    <article><h1>TITLE</h1><section>{story}</section><section>{story}</section></article>
    <div><h3>LABEL</h3>{comment}<p>REMARK</p><p>REMARK</p></div><p>BLURB</p>""",
    """<nav>{links}</nav><div class="banner">BLURB</div>
    <article><h1>TITLE</h1><p>STORY</p><p>TERM</p></article><footer>{links}BLURB</footer>""",
    """<div id="header"><h1><a href="/">LABEL</a></h1></div><div class="menu">{bar}</div>
    <div class="with-sidebar"><div><h1>TITLE</h1><div>{story}<p>PROSE</p><p>TERM</p></div></div>
    <div class="sidebar">{links}<p>REMARK</p><p>REMARK</p></div></div><div id="footer">BLURB</div>""",
    """<div>{links}</div><div>BLURB</div><div><h1>TITLE</h1><p>PROSE</p>{story}</div>
    <div><h3>LABEL</h3>{comment}{comment}</div><div><h3>LABEL</h3>{links}<p>BLURB</p></div><div>BLURB {bar}</div>""",
    """<table><tr><td>{links}</td><td><h2>TITLE</h2><p>PROSE</p>{story}<p>PROSE</p></td><td>LABEL</td></tr></table>
    <center>BLURB {bar}</center>""",
    """<header><h1>LABEL</h1>{bar}</header><div><h2>TITLE</h2><div>PROSE</div><div>PROSE</div><div>PROSE</div>
    <div>PROSE</div></div><footer>{links}BLURB</footer>""",
    """<div role="navigation">{bar}</div><h1>TITLE</h1><main>{story}<div>PROSE</div></main><div><p>BLURB</p></div>""",
    """<nav>{links}</nav><article><h1>TITLE</h1>{story}</article>""",
    """<main>{story}<div>{bar}</div><p>STORY</p>{links}<p>STORY</p></main>""",
    """<h1>TITLE</h1>{story}""",
    """<div><h1>TITLE</h1>{story}<p>PROSE</p></div><ol id="comments"><li>REMARK<li>REMARK<li>REMARK</ol>""",
    """<nav>{bar}</nav><article><h1><a href="/">TITLE</a></h1>{story}<p>TERM</p></article>{links}<p>BLURB</p>""",
    """<p>{bar}</p><p>LABEL</p>{links}<h1>TITLE</h1><p>PROSE</p><p>STORY</p><p>PROSE</p>
    {links}<p>LABEL LABEL</p><p>{bar}</p>""",
    """<div>{bar}</div><div><h1>TITLE</h1><p>PROSE</p><p>PROSE</p></div>
    <div><p>PROSE</p><p>PROSE</p><p>PROSE</p></div><div>{comment}{comment}</div><div>BLURB</div>""",
)


def generate_example_pages(pages_per_layout: int = 24, seed: int = 0) -> list[str]:
    """Generate HTML pages that use `MAIN_WORD` for main text and `OTHER_WORD` for boilerplate."""
    rng = random.Random(seed)

    def generate_article(_: re.Match) -> str:
        passages = [
            *rng.choices(PASSAGES, k=rng.randint(0, 4)),
            rng.choice(INLINE_BOILERPLATE),
        ]
        return "<p>STORY</p>" + "".join(rng.sample(passages, len(passages)))

    def expand_placeholder(placeholder: re.Match) -> str:
        is_main, min_words, max_words = PLACEHOLDERS[placeholder[0]]
        return " ".join(
            [MAIN_WORD if is_main else OTHER_WORD]
            * round(min_words * (max_words / min_words) ** rng.random())
        )

    pages = (
        re.sub("{story}", generate_article, layout).format(**HTML_FRAGMENTS)
        for layout in LAYOUTS * pages_per_layout
    )
    return [re.sub("|".join(PLACEHOLDERS), expand_placeholder, page) for page in pages]
