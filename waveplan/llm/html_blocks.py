"""Parse an HTML page into a flat list of text blocks with features for classification."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

BLOCK_FEATURES = (
    "words",
    "link_density",
    "is_prose",
    "is_headline",
    "in_furniture",
    "in_body",
    "body_is_declared",
)

# HTML tags grouped by their role in a page.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th caption figcaption".split()
)
CONTAINER_TAGS = frozenset(
    "html body main article section div center header footer nav aside form dialog td".split()
)
BLOCK_TAGS = (
    PROSE_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "ul ol dl table tr figure hr address details summary fieldset menu".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
UNSEEN = frozenset(
    "title script style noscript template svg iframe object audio video select textarea button".split()
)
BOILERPLATE_TAGS = frozenset("nav header footer aside form dialog menu".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Tokens in class names, ids and roles that indicate boilerplate.
BOILERPLATE_NAME_PATTERN = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|dialog|paywall"
    r"|nav|navbar|navigation|menu\w*|breadcrumbs?|pager|pagination|toolbar|topbar|search|header|masthead"
    r"|foot|footer|contentinfo|copyright|legal|side|sidebar|aside|rail|complementary|widgets?|related|recommended"
    r"|teasers?|share|sharing|social|newsletter|subscribe|signup|login|comments?|commentlist|repl(y|ies)|discussion"
)
# Modifier classes, such as "with-sidebar", describe the surrounding layout or topic rather than the element itself.
MODIFIER_PATTERN = re.compile(
    r"(?:\b|_)(?:has|with|without|no|category|tag)[-_]\S+", re.IGNORECASE
)
TITLE_BONUS, DECLARED_BONUS = 9, 20
# Some frameworks wrap the whole page in a form. A form with more non-link words than this is a candidate page wrapper.
FORM_WORD_THRESHOLD = 100
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def read_blocks(html: bytes) -> list[tuple]:
    """Return the page's visible blocks in document order, each as a tuple of its text and `BLOCK_FEATURES`."""
    parser = _BlockParser()
    parser.feed(_sanitize_html(html.decode(errors="replace")))
    parser.end_block()
    _mark_boilerplate(parser.elements)
    body_is_declared = _mark_body(parser).declared
    headline = _find_headline([elem for _, _, elem in parser.blocks])
    return [
        (
            text,
            text.count(" ") + 1,
            link_density,
            elem.is_prose,
            elem is headline,
            elem.in_furniture,
            elem.in_body,
            body_is_declared,
        )
        for text, link_density, elem in parser.blocks
    ]


def _sanitize_html(html: str) -> str:
    """Neutralize input that makes `HTMLParser` raise: unknown marked sections and oversized character references.

    The appended comment closes any tag or comment left open by a truncated page, which would otherwise parse as text.
    """
    return (
        re.sub(r"&#\d{100,}", "&#65533", html).replace("<![", "<! [") + """<!--"' -->"""
    )


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None = None
    block: _Element | None = None
    container: _Element | None = None
    is_prose: bool = False
    unseen: bool = False
    in_link: bool = False
    declared: bool = False
    in_furniture: bool = False
    in_body: bool = False
    has_title: bool = False
    has_main: bool = False
    words: float = 0.0
    score: float = 0.0
    title_bonus: float = 1.0


class _BlockParser(HTMLParser):
    """Track open elements and split text at block-level tags, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.at = _Element("")
        self.at.block = self.at.container = self.at
        self.elements = [self.at]
        self.open_tags = Counter()
        self.blocks: list[tuple[str, float, _Element]] = []
        self.pieces = []
        self.linked = 0
        self.after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not (self.at.unseen and self.at.block.tag != "p"):
            self.end_block()
        while tag in BLOCK_TAGS and (
            self.at.block.tag == "p"
            or self.at.block.tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            if self.at.unseen and not self.at.block.unseen:
                break
            self.handle_endtag(self.at.block.tag)
        if tag == "br" and not self.at.unseen:
            self.break_line()
        if tag in VOID_TAGS:
            return
        attr_map = {name: value or "" for name, value in attrs}
        name_parts = NAME_PART_PATTERN.findall(
            MODIFIER_PATTERN.sub(
                "", " ".join(attr_map.get(name, "") for name in ("class", "id", "role"))
            )
        )
        element = _Element(
            tag,
            self.at,
            has_title=tag == "h1",
            has_main="main" in (tag, attr_map.get("role")),
        )
        element.is_prose = tag in PROSE_TAGS
        element.block = element if tag in BLOCK_TAGS else self.at.block
        element.container = element if tag in CONTAINER_TAGS else self.at.container
        hidden = "hidden" in attr_map or HIDDEN_STYLE_PATTERN.search(
            attr_map.get("style", "")
        )
        element.unseen = (
            self.at.unseen
            or tag in UNSEEN
            or (bool(hidden) and tag not in ("html", "body"))
        )
        element.in_link = self.at.in_link or (tag == "a" and "href" in attr_map)
        element.declared = (
            element.has_main
            or tag == "article"
            or attr_map.get("itemprop") == "articleBody"
        )
        element.in_furniture = tag in BOILERPLATE_TAGS or any(
            BOILERPLATE_NAME_PATTERN.fullmatch(part.lower()) for part in name_parts
        )
        self.at = element
        self.elements.append(element)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self.open_tags[tag]:
            element = self.at
            if element.tag in BLOCK_TAGS and not element.unseen:
                self.end_block()
            self.at = element.parent
            self.open_tags[element.tag] -= 1
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.at.unseen:
            self.pieces.append(data)
            self.after_break &= data.isspace()
            self.linked += len("".join(data.split())) if self.at.in_link else 0

    def break_line(self) -> None:
        """Treat a single <br> as whitespace, and two in a row as a paragraph break that marks the element as prose."""
        if self.after_break and "".join(self.pieces).strip():
            self.at.block.is_prose = True
        if self.after_break:
            self.end_block()
        self.pieces.append(" ")
        self.after_break = True

    def end_block(self) -> None:
        words = "".join(self.pieces).split()
        if words:
            link_density = self.linked / sum(map(len, words))
            self.blocks.append((" ".join(words), link_density, self.at.block))
            self.at.block.words += len(words) * (1 - link_density)
        self.pieces, self.linked = [], 0


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Propagate boilerplate flags to descendants, except from elements that wrap the article."""
    for element in reversed(elements[1:]):
        element.parent.words += element.words
        element.parent.has_title |= element.has_title
        element.parent.has_main |= element.has_main
    total_words = elements[0].words
    for element in elements[1:]:
        looks_like_page = element.has_title or (
            element.tag == "form" and element.words > FORM_WORD_THRESHOLD
        )
        contains_article = looks_like_page and (
            element.declared or element.words > total_words / 2
        )
        is_wrapper = (
            element.tag in ("html", "body")
            or element.has_main
            or (contains_article and element.tag != "header")
        )
        element.in_furniture = element.parent.in_furniture or (
            element.in_furniture and not is_wrapper
        )


def _mark_body(parser: _BlockParser) -> _Element:
    """Mark and return the article body: the container with the highest concentration of non-link words.

    Word counts are discounted for each level of container nesting. A container's score is boosted if the markup
    declares it as the article, and by its proximity to a title.
    """
    for text, link_density, elem in parser.blocks:
        if not elem.in_furniture and elem.tag != "h1":
            elem.container.score += (
                (text.count(" ") + 1)
                * (1 - link_density)
                * (1 if elem.is_prose else 0.25)
            )
    for element in reversed(parser.elements[1:]):
        container = element.parent.container
        container.score += element.score * (1 if container.declared else 0.6)
        if element.tag == "h1":
            container.title_bonus = TITLE_BONUS
        elif container.declared or not element.in_furniture:
            container.title_bonus = max(
                container.title_bonus, element.title_bonus / (3 if element.score else 1)
            )

    def boosted_score(element: _Element) -> float:
        return (
            element.score
            * element.title_bonus
            * (DECLARED_BONUS if element.declared else 1)
        )

    body = max(reversed(parser.elements), key=boosted_score)
    body.in_body = True
    for element in parser.elements[1:]:
        element.in_body |= element.parent.in_body
    return body


def _find_headline(blocks: list[_Element]) -> _Element | None:
    """Return the last <h1> before the first body paragraph that follows an <h1>, or None if there is no <h1>."""
    headline = None
    for element in blocks:
        if element.tag == "h1":
            headline = element
        elif (
            headline
            and element.tag == "p"
            and element.in_body
            and not element.in_furniture
        ):
            break
    return headline
