"""Parse a web page into a flat list of elements over its text, with a hash for each subtree."""

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Block-level elements, which delimit blocks of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
# Maps a start tag to (open tags it implicitly closes, scope tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}

# Tags, ARIA roles, and class or id words that indicate boilerplate around the article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer
    header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies search share sharing sidebar social sponsor sponsored subscribe
    widget""".split()
)
# Words that identify a header as part of the article, as in "post-header".
_ARTICLE_WORDS = frozenset("article content entry post story".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_BREAK_MARKER = "\0"

# Matches a comment, tag or other declaration. As in a browser, unterminated markup extends to the
# end of the input, so nothing is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
        | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# End tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the page's ``runs[start:stop]`` and ``elements[number:after]``."""

    tag: str
    parent: "Element | None"
    number: int
    start: int
    # Hash of the tag path from the root; also covers the content once the element is closed.
    key: int = 0
    # Blocks occupy their own lines, so deleting one cannot break a sentence.
    is_block: bool = False
    stop: int = 0
    after: int = 0
    # Length of the remaining text directly in this element, excluding descendants.
    own_size: int = 0
    in_article: bool = False
    is_frame: bool = False
    is_unseen: bool = False
    in_link: bool = False
    content: list = field(default_factory=list)

    def holds(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return self.number <= other.number < self.after


class PageTree:
    """Lenient HTML parser for any text. Infers missing end tags and ignores unmatched ones."""

    def __init__(self, html: str):
        self.root = self._current = Element("", None, 0, 0)
        self.elements = [self.root]
        self.runs = []
        self._open = defaultdict(int)
        html = html.replace(_BREAK_MARKER, "")
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end_tag(tag)
            elif tag in _NON_TEXT_TAGS and attributes.endswith("/"):
                continue
            elif tag in _RAW_TEXT_END_PATTERNS:
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                position = end_match.end() if end_match else len(html)
            elif tag:
                self._start_tag(tag, attributes)
        self._add_text(html[position:])
        while self._current:
            self._end_current()

    def delete(self, predicate: Callable[[Element], bool]) -> None:
        """Remove the text of every subtree whose root matches ``predicate``."""
        deleted_until = 1
        for element in self.elements[1:]:
            if element.number >= deleted_until and predicate(element):
                span = slice(element.start, element.stop)
                self.runs[span] = [
                    run if run == _BREAK_MARKER else "" for run in self.runs[span]
                ]
                deleted_until = element.after
            if element.number < deleted_until:
                element.own_size = 0

    def text(self, element: Element) -> str:
        """Return an element's remaining text, one block per line, with whitespace collapsed."""
        blocks = "".join(self.runs[element.start : element.stop]).split(_BREAK_MARKER)
        return "\n".join(
            filter(None, (" ".join(block.split()) for block in blocks if block))
        )

    def sizes(self, links_only: bool = False) -> dict[Element, int]:
        """Return the length of the remaining text in each subtree."""
        sizes = {
            e: e.own_size if e.in_link or not links_only else 0 for e in self.elements
        }
        for element in self.elements[:0:-1]:
            sizes[element.parent] += sizes[element]
        return sizes

    def _start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and self._open["p"]:
            self._end_tag("p")
        if tag in _IMPLIED_END_TAGS:
            self._end_sibling(*_IMPLIED_END_TAGS[tag])
        parent = self._current
        if (is_block or tag == "br") and not parent.is_unseen:
            self.runs.append(_BREAK_MARKER)
        if tag not in _VOID_TAGS:
            path_hash = xxh3_64_intdigest(tag.encode(), parent.key)
            self._current = Element(
                tag, parent, len(self.elements), len(self.runs), path_hash, is_block
            )
            _classify_element(self._current, attributes)
            self.elements.append(self._current)
            self._open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        # An inline element's end tag cannot close a block that was opened inside it.
        while self._open[tag] and (
            tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS or not self._current.is_block
        ):
            if self._end_current() == tag:
                return

    def _add_text(self, text: str) -> None:
        element = self._current
        if not element.is_unseen:
            self.runs.append(unescape(text))
            if stripped := text.strip():
                element.content.append(stripped)
                element.own_size += len(stripped)

    def _end_sibling(self, tags_to_close: set[str], scope_tags: set[str]) -> None:
        if any(map(self._open.get, tags_to_close)):
            element = self._current
            while element.tag not in tags_to_close and element.tag not in scope_tags:
                element = element.parent
            if element.tag in tags_to_close:
                self._end_tag(element.tag)

    def _end_current(self) -> str:
        element = self._current
        if element.is_block and not element.is_unseen:
            self.runs.append(_BREAK_MARKER)
        element.stop, element.after = len(self.runs), len(self.elements)
        if element.content and element.parent:
            element.key = (
                xxh3_64_intdigest(
                    _BREAK_MARKER.join(element.content).encode(), element.key
                )
                >> 1
            )
            element.parent.content.append(str(element.key))
        self._current = element.parent
        self._open[element.tag] -= 1
        return element.tag


def _classify_element(element: Element, attributes: str) -> None:
    """Set the article, link, hidden and boilerplate flags from tag, attributes and ancestors."""
    tag, parent = element.tag, element.parent
    element.in_article = parent.in_article or tag in ("article", "main")
    element.in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
    element.is_unseen = parent.is_unseen or tag in _NON_TEXT_TAGS
    words = set()
    if attributes:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        names = " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
        element.in_article |= attrs.get("role") in ("article", "main")
        hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
            attrs.get("style", "")
        )
        element.is_unseen |= bool(hidden and tag != "body")
    boilerplate_markers = {tag} & _BOILERPLATE_TAGS | words & _BOILERPLATE_WORDS
    if parent.in_article or words & _ARTICLE_WORDS:
        # An article's header contains its title, so it is not boilerplate.
        boilerplate_markers.discard("header")
    element.is_frame = bool(boilerplate_markers)
