"""HTML parsing: extract the text lines of a web page and the layout containers that hold them.

Most pages are served without meaningful line breaks, so lines are derived from the markup, one per
text block. Elements that the markup identifies as boilerplate are removed along with the tags.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from typing import NamedTuple

CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section table td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure hgroup hr "
    "html legend li menu ol p pre summary tbody tfoot th thead tr ul".split(),
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements with an optional end tag, which are implicitly closed by the next element with the same tag.
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
# Tags, ARIA roles and class or id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense banner comment commentlist comments consent copyright disclaimer disqus foot gdpr login "
    "masthead menu modal nav notice pager pagination popup promo related replies reply respond share sharing "
    "signup social subscribe toolbar topbar widget".split()
)
# These stems identify boilerplate even as a substring of a longer word, such as "leftsidebar".
BOILERPLATE_STEM = re.compile(
    "advert|breadcrumb|cookie|footer|navbar|navigation|newsletter|sidebar|sponsor"
)

# Every alternative can also terminate at the end of the input, so malformed markup is scanned only once.
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
CONTENT_KEYWORD = re.compile(r"\b(?:article|content|entry|post|story)\b")
HIDDEN_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden", re.IGNORECASE)
# Class names such as "has-sidebar" or "tag-social" describe an element's content, not its role in the page.
DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
# Python rejects very long digit strings when converting to int; such numbers are never valid code points.
DECIMAL_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class LayoutContainer:
    """A container spanning the lines from `first` to `stop` (exclusive). `kind` is its tag plus its attributes.

    Containers whose kinds match along the whole ancestor path share a `family`, e.g. the sections of an article.
    """

    number: int = 0
    parent: int = 0
    depth: int = 0
    tag: str = "body"
    kind: str = ""
    family: int = 0
    is_post: bool = False
    first: int = 0
    stop: int = 0
    has_text: bool = False


class Line(NamedTuple):
    """The `text` of a `block` element, with its container, enclosing article and link density (`linked`).

    `floor` is the minimum container depth reached since the previous line.
    """

    text: str
    block: str
    box: LayoutContainer
    article: LayoutContainer | None
    linked: float
    floor: int
    is_headline: bool


class Page(NamedTuple):
    """The lines and layout containers of a page, both in document order."""

    lines: list[Line]
    boxes: list[LayoutContainer]


class Element(NamedTuple):
    """An open element and its inherited state. `furniture` is the reason it is boilerplate, if any."""

    tag: str
    block: str
    box: LayoutContainer
    furniture: str = ""
    article: LayoutContainer | None = None
    in_link: bool = False
    in_headline: bool = False


def parse_page(markup: str, min_prose_length: int) -> Page:
    """Parse a page into lines and containers, removing tags and explicitly marked boilerplate.

    Lines of at least `min_prose_length` characters count as prose. A form or a class such as "sidebar-right" may
    wrap the article itself, so if no headline or no prose remains, the page is parsed again keeping the headline's
    ancestors. That result is used if those containers hold most of the prose.
    """
    parser = _LayoutParser(markup, min_prose_length)
    if parser.around_headline and not (
        parser.prose and any(line.is_headline for line in parser.lines)
    ):
        lenient_parser = _LayoutParser(markup, min_prose_length, parser.around_headline)
        if lenient_parser.prose > 2 * parser.prose:
            parser = lenient_parser
    return Page(parser.lines, parser.boxes)


class _LayoutParser:
    def __init__(
        self,
        markup: str,
        min_prose_length: int,
        exempt_container_ids: Container[int] = (),
    ) -> None:
        self.prose_length = min_prose_length
        self.spared = exempt_container_ids
        self.around_headline: set[int] = set()
        self.lines: list[Line] = []
        self.boxes = [LayoutContainer()]
        self.families: dict[tuple[int, str, int], int] = {}
        self.stack = [Element("", "", self.boxes[0])]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.linked = self.floor = self.prose = self.after_prose = cursor = 0
        for match in MARKUP.finditer(markup):
            if match.start() > cursor:
                self.add_text(markup[cursor : match.start()])
            cursor = match.end()
            if match["end"]:
                self.close(match["tag"].lower())
            elif match["tag"]:
                self.open(match["tag"].lower(), match["attributes"])
        self.add_text(markup[cursor:])
        self.end_line()
        for element in self.stack:
            element.box.stop = len(self.lines)

    def add_text(self, text: str) -> None:
        if not self.stack[-1].furniture:
            if "&" in text:
                text = html.unescape(DECIMAL_CHAR_REFERENCE.sub(r"&#\1", text))
            self.pieces.append(text)
            if self.stack[-1].in_link:
                self.linked += sum(map(str.isalnum, text))

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            if tag != "br":
                self.close("p")
        if tag in IMPLICITLY_CLOSED_TAGS and self.stack[-1].tag == tag:
            self.close(tag)
        if tag in VOID_TAGS or (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        _, block, container, _, article, in_link, in_headline = self.stack[-1]
        # A table inside running text is a data table, not a layout container.
        is_layout = tag in CONTAINER_TAGS and not (
            tag in ("table", "td") and container.has_text and container.tag != "body"
        )
        reason = self._furniture(tag, attributes)
        if tag == "h1" and reason in ("form", "class") and not self.around_headline:
            self.around_headline = {element.box.number for element in self.stack}
        if tag in CONTAINER_TAGS:
            self.boxes.append(self._new_box(container, tag, attributes))
            container = self.boxes[-1] if is_layout else container
        if tag in ("article", "main"):
            article = container
        in_link |= tag == "a" and "href" in attributes.lower()
        in_headline |= tag == "h1"
        self.stack.append(
            Element(
                tag,
                tag if tag in BLOCK_TAGS else block,
                container,
                reason,
                article,
                in_link,
                in_headline,
            )
        )
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        if n_open := self.open_tags.get(tag):
            while self.open_tags[tag] == n_open:
                element = self.stack.pop()
                element.box.stop = len(self.lines)
                self.open_tags[element.tag] -= 1
            self.floor = min(self.floor, self.stack[-1].box.depth)

    def end_line(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            _, block, container, _, article, _, in_headline = self.stack[-1]
            link_density = self.linked and self.linked / sum(map(str.isalnum, text))
            self.lines.append(
                Line(
                    text,
                    block,
                    container,
                    article,
                    link_density,
                    self.floor,
                    in_headline,
                )
            )
            container.has_text, self.floor = True, container.depth
            if len(text) >= self.prose_length:
                self.prose, self.after_prose = self.prose + len(text), len(self.lines)
        self.pieces, self.linked = [], 0

    def _new_box(
        self, parent: LayoutContainer, tag: str, attributes: str
    ) -> LayoutContainer:
        container_id = len(self.boxes)
        kind = tag + attributes
        # A div or td without attributes can only be identified by its position within its parent.
        position = container_id - parent.number if kind in ("div", "td") else 0
        family = self.families.setdefault((parent.family, kind, position), container_id)
        is_post = bool(CONTENT_KEYWORD.search(attributes))
        start = len(self.lines)
        return LayoutContainer(
            container_id,
            parent.number,
            parent.depth + 1,
            tag,
            kind,
            family,
            is_post,
            start,
            start,
        )

    def _furniture(self, tag: str, attributes: str) -> str:
        parent = self.stack[-1]
        # Some sites wrap the whole page in a form, or leave a menu unclosed.
        if tag == "main" or (tag == "article" and parent.furniture == "form"):
            return ""
        if (
            parent.furniture
            or tag in ("html", "body")
            or (tag in CONTAINER_TAGS and len(self.boxes) in self.spared)
        ):
            return parent.furniture
        # Inside a code block, classes such as "comment" are for syntax highlighting.
        if parent.block == "pre" and tag in ("code", "span"):
            return ""
        # Per the HTML spec, an article nested in another article's text is a comment or related content.
        if (
            parent.article
            and tag == parent.article.tag == "article"
            and self.after_prose > parent.article.first
        ):
            return "comment"
        return _classify_boilerplate(
            tag, attributes, bool(parent.article) or parent.box.is_post
        )


def _classify_boilerplate(tag: str, attributes: str, in_article: bool) -> str:
    """Return why an element is boilerplate (its tag, `hidden`, `role`, `header` or `class`), or "" if it may be content."""
    if tag in BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return tag
    if not attributes:
        return ""
    values = {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)
    }
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or HIDDEN_STYLE.search(values.get("style", ""))
    ):
        return "hidden"
    if values.get("role") in BOILERPLATE_ROLES:
        return "role"
    # Ignore heading ids, which are slugs of the heading text, such as "market-share".
    names = DESCRIPTIVE_CLASS.sub(
        "",
        f"{values.get('class', '')} {'' if tag in HEADING_TAGS else values.get('id', '')}",
    )
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)}
    if (
        "header" in words
        and not in_article
        and not CONTENT_KEYWORD.search(" ".join(words))
    ):
        return "header"
    return (
        "class"
        if words & BOILERPLATE_WORDS or BOILERPLATE_STEM.search(names.lower())
        else ""
    )
