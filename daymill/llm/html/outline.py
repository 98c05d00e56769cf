"""Lenient single-pass HTML parser that extracts a page's block elements and their text."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Containers that group sections of a page, followed by the other elements that end a text block.
CONTAINER_TAGS = _parse_name_set(
    "article center div form main section table tbody td tr"
)
_BLOCK_TAGS = CONTAINER_TAGS | _parse_name_set("""
    address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 header
    hgroup hr legend li menu nav ol p pre summary tfoot th thead ul
""")
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
# Elements whose content is neither markup nor page text.
_RAW_TEXT_TAGS = _parse_name_set("iframe noscript script style template textarea title")
# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = _parse_name_set(
    "aside audio button canvas dialog footer form header label menu nav object select svg video"
)
_BOILERPLATE_WORDS = _parse_name_set("""
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies copyright disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget
""")
# Names such as "has-sidebar" and "post-header" describe the article or part of it, so they are not boilerplate.
_ARTICLE_CLASS_PREFIXES = (
    "has-",
    "with-",
    "no-",
    "tag-",
    "category-",
    "article-header",
    "entry-header",
    "post-header",
)
# Open elements that each start tag implicitly closes while they are at the top of the stack.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?:[\s/][^>]*+)?>|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_DECIMAL_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_DIGITS_PATTERN = re.compile("[0-9]+")

# Role of the page root. The html, head and body tags are optional, so they do not affect it.
ROOT_ROLE = 0


class Element(NamedTuple):
    """A block element. ``role`` is a path hash of the tags and labels of the element and its ancestors."""

    role: int
    parent: int | None
    tag: str
    is_furniture: bool


class TextBlock(NamedTuple):
    """A block of text with its parent element's role, its own role and its non-link character count (``prose``)."""

    parent: int
    role: int
    text: str
    prose: int


class Outline(NamedTuple):
    elements: list[Element]
    blocks: list[TextBlock]


def parse_outline(html: str) -> Outline:
    """Parse block elements and text in document order, decoding character references and collapsing whitespace."""
    parser, position = _OutlineParser(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        if markup[2]:
            tag = markup[2].lower()
            if markup[1]:
                parser.end(tag)
            elif tag in _RAW_TEXT_TAGS and not markup[3].endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            else:
                parser.start(tag, markup[3])
    parser.text(html[position:])
    parser.end_block()
    return Outline(parser.elements, parser.blocks)


class _OutlineParser:
    def __init__(self):
        self.elements = [Element(ROOT_ROLE, None, "body", False)]
        self.blocks = []
        self._open = self.elements.copy()
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        # Tag and nesting depth of the inline boilerplate element currently being skipped.
        self._muted_tag, self._muted = None, 0

    def text(self, raw: str) -> None:
        if not self._muted:
            self._parts.append(
                unescape(_DECIMAL_CHARREF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._link_chars += len(self._parts[-1]) * self._in_link

    def start(self, tag: str, attributes: str) -> None:
        if tag not in _BLOCK_TAGS:
            return self._start_inline(tag, attributes)
        self.end_block()
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._close()
        if tag not in _VOID_TAGS:
            primary_label, is_boilerplate = _classify_element(
                tag, attributes, in_article=self._open_tags["article"] > 0
            )
            parent = self._open[-1].role
            self._open.append(
                Element(
                    _hash_role(f"<{tag} {primary_label} {is_boilerplate}", parent),
                    parent,
                    tag,
                    is_boilerplate,
                )
            )
            self._open_tags[tag] += 1
            self.elements.append(self._open[-1])

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self._open_tags[tag] and self._close() != tag:
                continue
        elif tag == self._muted_tag and self._muted:
            self._muted -= 1
        self._in_link &= tag != "a"

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            parent = self._open[-1].role
            self.blocks.append(
                TextBlock(
                    parent,
                    _hash_role(" " + text, parent),
                    text,
                    max(0, len(text) - self._link_chars),
                )
            )
        self._parts, self._link_chars, self._muted = [], 0, 0

    def _start_inline(self, tag: str, attributes: str) -> None:
        self._in_link |= tag == "a"
        if tag == "br":
            self._parts.append(" ")
        elif (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or attributes.endswith("/")
        ):
            return
        elif self._muted:
            self._muted += tag == self._muted_tag
        elif (
            not self._open_tags["pre"]
            and _classify_element(tag, attributes, in_article=True)[1]
        ):
            self._muted_tag, self._muted = tag, 1

    def _close(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag


def _hash_role(token: str, parent: int) -> int:
    return xxh3_64_intdigest(token.encode(), parent) >> 1


def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """Return the label that distinguishes an element from its siblings on any page, and whether it is boilerplate."""
    attributes = attributes.lower()
    primary_label = ""
    boilerplate_markers = {tag} & _BOILERPLATE_TAGS
    is_hidden = False
    if (
        "class" in attributes
        or "id" in attributes
        or "role" in attributes
        or "style" in attributes
    ):
        values = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        labels = _DIGITS_PATTERN.sub(
            "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
        ).split()
        primary_label = labels[0] if labels else ""
        candidate_labels = (
            label for label in labels if not label.startswith(_ARTICLE_CLASS_PREFIXES)
        )
        if tag != "main":
            boilerplate_markers |= _BOILERPLATE_WORDS.intersection(
                "-".join(candidate_labels).replace("_", "-").split("-")
            )
        is_hidden = (
            "hidden" in values
            or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")) is not None
        )
    return primary_label, is_hidden or bool(
        boilerplate_markers - {"header"} if in_article else boilerplate_markers
    )
