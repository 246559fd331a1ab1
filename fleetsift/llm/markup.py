"""Parse possibly malformed HTML into block elements and the text blocks between their tags."""

import html
import re
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

# HTML element names, grouped by how they affect text flow.
CONTAINERS = frozenset("html body main article section div center td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = (CONTAINERS | HEADINGS).union(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol p pre summary table tbody "
    "tfoot th thead tr ul".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_CLOSED_BY_SIBLING["tr"] = {"td", "th", "tr"}

# Tags, and words in a class, id or role, that indicate boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pagination paywall popup promo related replies reply share "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
# Prefixes of class names that describe an element's context or topic, such as `has-sidebar`.
_DESCRIPTIVE_PREFIXES = ("has-", "with-", "no-", "category-", "tag-")

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe(?![^>]*/>)|template)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)
    | <(/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Eight digits already exceed the maximum code point, and Python rejects integer strings with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `token` hashes its path from the root, distinguishing identical tags at different paths.

    `role` is the tag, unless the element is a generic container with a `role` attribute.
    """

    tag: str
    token: int
    parent: "Element | None"
    furniture: bool = False
    role: str = ""
    anonymous_children: int = 0


@dataclass(eq=False, slots=True)
class Block:
    """Decoded text with whitespace collapsed. `token` is a hash of the text and its element's path."""

    text: str
    token: int
    element: Element
    link_chars: int


@dataclass(slots=True)
class Page:
    """A parsed page. `sequence` lists, in document order, each block once and each element twice (open and close)."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    sequence: list[Element | Block] = field(default_factory=list)


def parse(source: str) -> Page:
    """Parse HTML, skipping scripts, styles, comments and stray end tags. Unclosed elements end with their parent."""
    builder = _PageBuilder()
    parts = _MARKUP.split(source)
    for text, closing_slash, tag, attributes in zip(
        parts[0::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            builder.add_text(text)
        if closing_slash:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes)
    builder.add_text(parts[-1])
    return builder.finish()


class _PageBuilder:
    def __init__(self):
        self._page = Page()
        self._open = []
        self._open_tags = {}
        self._pending = []
        self._link_chars = 0
        self._in_link = False
        self._push(Element("", 0, None))

    def add_text(self, text: str) -> None:
        if "&#" in text:
            text = _LONG_REFERENCE.sub(r"&#\1", text)
        self._pending.append(text := html.unescape(text))
        if self._in_link:
            self._link_chars += len(text.strip())

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _VOID:
            self._pending.append(" " if tag in ("br", "hr") else "")
            return
        self._in_link = self._in_link or tag == "a"
        # Classes on <html> and <body> describe page layout, and those on a <span> in <pre> are syntax highlighting.
        use_attrs = (
            attributes
            and tag not in ("html", "body")
            and not (tag == "span" and self._open_tags.get("pre"))
        )
        name, is_boilerplate, role = (
            _read_attributes(tag, attributes) if use_attrs else ("", False, "")
        )
        is_boilerplate = is_boilerplate or tag in _BOILERPLATE_TAGS
        if tag not in _BLOCKS and (
            attributes.endswith("/") or not (is_boilerplate or self._open_tags.get(tag))
        ):
            return
        self._end_block()
        tags_to_close = _CLOSED_BY_SIBLING.get(tag, ())
        while self._open[-1].tag in tags_to_close or (
            self._open[-1].tag == "p" and tag in _BLOCKS
        ):
            self._pop()
        parent = self._open[-1]
        if tag in CONTAINERS and not name:
            parent.anonymous_children += 1
            name = str(parent.anonymous_children)
        role = role if role and tag in ("div", "section", "td") else tag
        self._push(
            Element(
                tag, _hash_path(parent, f"<{tag} {name}"), parent, is_boilerplate, role
            )
        )

    def end_tag(self, tag: str) -> None:
        self._in_link = self._in_link and tag != "a" and tag not in _BLOCKS
        if self._open_tags.get(tag):
            self._end_block()
            while self._pop().tag != tag:
                continue
        elif tag in _BLOCKS:
            self._pending.append(" ")

    def finish(self) -> Page:
        self._end_block()
        while self._open:
            self._pop()
        return self._page

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            block = Block(
                text,
                _hash_path(self._open[-1], f">{text}"),
                self._open[-1],
                self._link_chars,
            )
            self._page.blocks.append(block)
            self._page.sequence.append(block)
        self._pending, self._link_chars = [], 0

    def _push(self, element: Element) -> None:
        self._open.append(element)
        self._open_tags[element.tag] = self._open_tags.get(element.tag, 0) + 1
        self._page.elements.append(element)
        self._page.sequence.append(element)

    def _pop(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._page.sequence.append(element)
        return element


def _hash_path(parent: Element, segment: str) -> int:
    return xxh3_64_intdigest(segment.encode(), seed=parent.token) >> 1


def _read_attributes(tag: str, source: str) -> tuple[str, bool, str]:
    """Return an element's first class or id (without digits, which vary between pages), boilerplate flag and role."""
    attributes = {
        name.lower(): "".join(values) for name, *values in _ATTRIBUTE.findall(source)
    }
    names = f"{attributes.get('class', '')} {attributes.get('id', '')} {attributes.get('role', '')}".split()
    words = [
        _WORD.findall(name)
        for name in names
        if not name.startswith(_DESCRIPTIVE_PREFIXES)
    ]
    is_hidden = "hidden" in attributes or bool(
        _INVISIBLE.search(attributes.get("style", ""))
    )
    matched_words = _BOILERPLATE_WORDS.intersection(
        word.lower() for name_words in words for word in name_words
    )
    has_boilerplate_name = bool(
        matched_words - {"header"} if tag in HEADINGS else matched_words
    )
    return (
        "-".join(words[0]) if words else "",
        is_hidden or has_boilerplate_name,
        attributes.get("role", "").lower(),
    )
