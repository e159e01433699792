"""Parse an HTML page into block elements and text blocks, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Elements that start a new block of text, and elements that have no end tag.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps each start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
# Tags and class, id or role keywords that mark boilerplate around the main content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav search select".split()
)
BOILERPLATE_WORDS = frozenset(
    """alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies
    copyright dialog footer masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup share sharing sidebar social subscribe topbar""".split()
)
# Keywords for third-party content, which varies between pages just as the main content does.
EXTRANEOUS_CONTENT_WORDS = frozenset(
    """ad ads advert advertisement adverts comment comments promo related replies reply sponsor
    sponsored""".split()
)
# Keywords that only describe layout or presentation, such as "box" in share-box.
LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons container content form inline
    inner item items left link links list main page panel post posts reader right section signup
    site slot stories text thread top unit user widget wrap wrapper""".split()
)
# Keywords that distinguish an article header from the site header.
ARTICLE_WORDS = frozenset("article content entry post story".split())

# Boilerplate levels, from weakest to strongest signal: no match, a partial name match, a tag or
# full name match, and a full name match for third-party content.
PLAIN, HINTED, DECLARED, FOREIGN = range(4)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    r"([^<]+)"
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    rf"|<(script|style|title|textarea|noscript|iframe|template|svg)(?=[\s>]){_ATTRIBUTES}(?<!/)>"
    r".*?(?:</\2\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|(<)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_STATE_CLASS = re.compile(r"\b(?:has|no|with|without|tag|category)-\S*")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. `words` come from its class, id and role; `tags` lists its nested tags."""

    tag: str
    words: frozenset[str]
    parent: "Element | None"
    suspicion: int = PLAIN
    tags: list[str] = field(default_factory=list)
    n_chars: int = 0
    n_link_chars: int = 0


def _words(name: str) -> frozenset[str]:
    return frozenset(map(str.lower, _WORD.findall(name)))


def _get_boilerplate_level(name: str) -> int:
    words = _words(name)
    matched_words = words & (BOILERPLATE_WORDS | EXTRANEOUS_CONTENT_WORDS)
    if matched_words and words - matched_words <= LAYOUT_WORDS:
        return DECLARED if matched_words <= BOILERPLATE_WORDS else FOREIGN
    return HINTED if matched_words or "widget" in words else PLAIN


def _classify_attributes(
    attributes: str, in_article: bool
) -> tuple[frozenset[str], int, bool]:
    """Return an element's attribute keywords, its boilerplate level, and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = _STATE_CLASS.sub(
        "", " ".join(values.get(name, "") for name in ("class", "role", "itemprop"))
    )
    element_id = values.get("id", "")
    id_level = _get_boilerplate_level(element_id) if element_id else PLAIN
    # Inside an article, an id is usually a heading slug, which may mention cookies or navigation.
    if in_article and id_level == DECLARED:
        id_level = HINTED
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        _words(f"{names} {element_id}"),
        max([id_level, *map(_get_boilerplate_level, names.split())]),
        is_hidden,
    )


class Page:
    """A parsed page. `elements` lists parents before children; `blocks` holds (element, text)."""

    def __init__(self, html: str):
        root = Element("body", frozenset(), None)
        self.elements = [root]
        self.blocks: list[tuple[Element, str]] = []
        # Stack of open tags: (tag name, own or enclosing block element, is_visible).
        self._open = [("", root, True)]
        self._n_open = Counter()
        self._texts = []
        for text, _, slash, tag, attributes, bracket in _TOKEN.findall(
            html.lstrip("\ufeff")
        ):
            if text or bracket:
                self._add_text(text or bracket)
            elif slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._end_block()

    def _add_text(self, text: str) -> None:
        _, element, is_visible = self._open[-1]
        if is_visible:
            self._texts.append(unescape(text))
            if self._n_open["a"]:
                element.n_link_chars += len(text)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            element = self._open[-1][1]
            element.n_chars += len(text)
            self.blocks.append((element, text))
        self._texts.clear()

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        # Closing an inline element never closes a block that was opened inside it.
        while self._n_open[tag] and (
            tag in BLOCK_TAGS or self._open[-1][0] not in BLOCK_TAGS
        ):
            closed_tag = self._open.pop()[0]
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end("p")
            while self._open[-1][1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open[-1][1].tag)
        elif tag in ("br", "hr"):
            self._end_block()
        _, element, is_visible = self._open[-1]
        element.tags.append(tag)
        if tag in VOID_TAGS or (tag not in BLOCK_TAGS and attributes.endswith("/")):
            return

        in_article = bool(self._n_open["article"] or self._n_open["main"])
        words = frozenset()
        boilerplate_level = PLAIN
        is_hidden = False
        if attributes:
            words, boilerplate_level, is_hidden = _classify_attributes(
                attributes, in_article
            )
        # Class names inside code blocks are for syntax highlighting.
        if self._n_open["pre"] or self._n_open["code"]:
            boilerplate_level = PLAIN
        is_header = tag == "header" or "header" in words
        if tag in BOILERPLATE_TAGS or (
            is_header and not (in_article or words & ARTICLE_WORDS)
        ):
            boilerplate_level = max(boilerplate_level, DECLARED)
        if tag in BLOCK_TAGS:
            element = Element(tag, words, element, boilerplate_level)
            self.elements.append(element)
        else:
            is_hidden |= boilerplate_level >= DECLARED
        self._open.append((tag, element, is_visible and not is_hidden))
        self._n_open[tag] += 1
