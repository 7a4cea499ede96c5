"""Parse HTML, including malformed markup, into a tree of block elements and text nodes."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import StrEnum

import xxhash

# Pseudo-tags for nodes that are not elements.
TEXT = "#text"
GROUP = "#group"

# Elements that only style or annotate a span of text.
INLINE_TAGS = frozenset("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby
    s samp small span strike strong sub sup time tt u var
    """.split())

# Void elements, and the top-level elements whose tags a page may omit.
IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)

# The open elements that each start tag implicitly closes, innermost first.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dd", "dt"),
    "dd": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "option": ("option",),
}

# Elements that are never part of an article.
BOILERPLATE_TAGS = frozenset("""
    aside audio button canvas dialog footer form label menu nav object select svg template video
    """.split())

# Words in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_WORDS = re.compile(
    r"""ads? | advert.* | promo.* | sponsor.*
    | alert | .*banner | consent | cookie.* | dialog | gdpr | modal | notice | popup
    | login | newsletter.* | search | signup | subscribe
    | breadcrumbs? | .*menu | .*nav | navbar | navigation | pager | pagination | toolbar | topbar
    | comment(?!ary).* | discussion | replies | reply | responses
    | aside | complementary | rail | side | .*sidebar | widget
    | popular | recommended | related | share | sharing | social | teaser | trending
    | contentinfo | copyright | foot | .*footer | masthead
    | hidden""",
    re.VERBOSE,
)

# Tags and attribute words that indicate an article or its container.
ARTICLE_WORDS = frozenset({"article", "content", "entry", "main", "post", "story"})

# Elements nested deeper than this are flattened into their ancestor at this depth.
MAX_DEPTH = 100

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >?
           | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
# No code point needs this many digits, and Python raises an error on very long integer strings.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes describe an element's state or topic rather than its role.
_MODIFIER = re.compile(r"(?<![\w-])(?:has|with|no|is|tag|category)[-_][\w-]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Role(StrEnum):
    """An element's role, inferred from its tag and attributes. ``FURNITURE`` is boilerplate."""

    NONE = ""
    FURNITURE = "furniture"
    HEADER = "header"
    ARTICLE = "article"


@dataclass(eq=False)
class Term:
    """An element, text or group node in a parsed page or a wrapper (a multi-page template).

    Nodes with the same ``key`` can be aligned. Counts are summed over all occurrences. For a
    text node, ``fixed`` holds the hashes of the texts that appear there on all of its pages.
    ``text`` is set only on the text nodes of a parsed page.
    """

    tag: str
    key: str
    body: list[Term] = field(default_factory=list)
    role: str = Role.NONE
    optional: bool = False
    repeated: bool = False
    occurrences: int = 1
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    fixed: list[int] = field(default_factory=list)
    text: str = ""


def parse(page: str | None) -> Term:
    """Parse a page into a tree, stripping scripts, styles, comments and inline markup."""
    builder = _TreeBuilder()
    page = page or ""
    position = 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            builder.text(page[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(page[position:])
    return builder.finish()


def _classify_element(tag: str, attributes: str) -> tuple[str, Role]:
    """Return an element's alignment key and role.

    Page and record numbers are ignored, as are heading ids, which repeat the heading text.
    """
    classes, names = [], []
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        value = _MODIFIER.sub("", value.strip("\"'"))
        if name == "class":
            classes += re.sub(r"\d{3,}", "", value).split()
        elif name == "role" or name == "id" and not re.fullmatch("h[1-6]", tag):
            names += re.sub(r"\d+", "", value).split()
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            names.append("hidden")
    key = "#".join([".".join([tag, *sorted(classes)]), *names])
    words = [word.lower() for word in _NAME_WORD.findall(key)]
    if tag in BOILERPLATE_TAGS or any(map(BOILERPLATE_WORDS.fullmatch, words[1:])):
        return key, Role.FURNITURE
    if not ARTICLE_WORDS.isdisjoint(words):
        return key, Role.ARTICLE
    return key, Role.HEADER if "header" in words else Role.NONE


class _TreeBuilder:
    def __init__(self):
        self.root = Term("body", "body")
        self.open: list[tuple[str, Term]] = [("body", self.root)]
        self.open_tags: Counter[str] = Counter()
        self.identities: dict[tuple[str, str], tuple[str, Role]] = {}
        self.pieces: list[str] = []
        self.link_chars = 0
        self.in_link = False

    def text(self, raw_text: str) -> None:
        self.pieces.append(
            html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", raw_text))
        )
        if self.in_link:
            self.link_chars += len(self.pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self.pieces.append(" ")
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag in INLINE_TAGS:
            # Inside <pre>, a class such as "comment" is syntax highlighting, not boilerplate.
            should_classify = attributes and not self.open_tags["pre"]
            if (
                self.open_tags[tag]
                or should_classify
                and _classify_element(tag, attributes)[1] == Role.FURNITURE
            ):
                self._push(tag, attributes)
        elif tag not in IGNORED_TAGS and not attributes.endswith("/"):
            if tag not in BOILERPLATE_TAGS:
                for tag_to_close in IMPLIED_END_TAGS.get(tag, ("p",)):
                    if self.open[-1][0] == tag_to_close:
                        self._pop()
            self._push(tag, attributes)

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif self.open_tags[tag]:
            while self._pop() != tag:
                pass
            self.in_link = False
        elif tag not in INLINE_TAGS:
            self.pieces.append(" ")

    def finish(self) -> Term:
        self._flush()
        while len(self.open) > 1:
            self._pop()
        return self.root

    def _push(self, tag: str, attributes: str) -> None:
        self._flush()
        node = parent = self.open[-1][1]
        if len(self.open) <= MAX_DEPTH:
            if (tag, attributes) not in self.identities:
                self.identities[tag, attributes] = _classify_element(tag, attributes)
            key, role = self.identities[tag, attributes]
            node = Term(tag, key, role=role)
            parent.body.append(node)
        self.open.append((tag, node))
        self.open_tags[tag] += 1

    def _pop(self) -> str:
        self._flush()
        tag, node = self.open.pop()
        self.open_tags[tag] -= 1
        # Distinguish containers that have no class by the tag of their first child.
        if (
            tag in ("div", "section", "td")
            and node.body
            and not re.search("[.:]", node.key)
        ):
            node.key += f":{node.body[0].tag}"
        return tag

    def _flush(self) -> None:
        if not self.pieces:
            return
        # Split as bytes so that only ASCII whitespace is collapsed, as in HTML.
        text_bytes = b" ".join("".join(self.pieces).encode().split())
        if text_bytes:
            node = Term(
                TEXT,
                TEXT,
                text=text_bytes.decode(),
                fixed=[xxhash.xxh3_64_intdigest(text_bytes)],
            )
            node.chars, node.link_chars = len(node.text), min(
                self.link_chars, len(node.text)
            )
            self.open[-1][1].body.append(node)
        self.pieces, self.link_chars = [], 0
