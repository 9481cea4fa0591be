"""Parse an HTML page into an element tree for boilerplate detection, content scoring and text extraction."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import groupby

import xxhash

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMBER = re.compile("[0-9]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile("&#[0-9]{99,};?")

# HTML tags grouped by category.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | frozenset(
        """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup hr
    legend li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
    )
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": _HEADING_TAGS,
}
# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright disqus foot footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice notices pager pagination popup promo recommended related replies reply respond share
    sharing side sidebar signup skip social sponsor sponsored subscribe toolbar topbar widget widgets""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Class/id prefixes that describe a state or topic, as in "has-sidebar" or "tag-cookies".
_QUALIFIERS = frozenset("category has is no tag with without".split())

# Fraction of a container's score propagated to its parent, and score multipliers for article-like elements.
_SECTION_SHARE, _CONTAINER_SHARE = 0.75, 0.5
_ARTICLE_FACTOR, _TITLE_FACTOR = 3.0, 2.0
# Maximum length of text next to a title that still counts as a byline.
_BYLINE_CHARS = 150
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. After parsing, its counts include its descendants."""

    tag: str
    parent: "Element | None" = None
    block: "Element | None" = None
    classes: str = ""
    path: int = 0
    in_link: bool = False
    in_article: bool = False
    in_code: bool = False
    furniture: bool = False
    suspect: bool = False
    holds_main: bool = False
    titled: bool = False
    links: int = 0
    link_chars: int = 0
    plain_chars: int = 0
    title_chars: int = 0
    prose: float = 0.0
    score: float = 0.0

    @property
    def step(self) -> str:
        """The tag-class path segment, ignoring numbers, class order and qualifiers, which vary within a template."""
        names = {
            name
            for name in _NUMBER.sub("#", self.classes.lower()).split()
            if not _is_qualifier(name)
        }
        return ".".join([self.tag, *sorted(names)])


class Page:
    """A parsed HTML page. Parsing is lenient like a browser's: it accepts any input and runs in linear time."""

    def __init__(self, source: str) -> None:
        self._current = root = Element("body")
        root.block = root
        self._elements = [root]
        self._open: dict[str, list[Element]] = defaultdict(list)
        # (parent element, text) pairs. A text of None marks a block boundary.
        self._runs: list[tuple[Element, str | None]] = []
        self._read(source)
        self._find_furniture()
        self._score()
        self.containers = [
            e for e in self._elements if e.tag in _CONTAINER_TAGS and not e.furniture
        ]

    def text_of(self, container: Element) -> str:
        """Return a container's text, merging same-tag, same-class siblings if it is a section or has classes."""
        sibling_key = (container.parent, container.tag, container.classes)
        included = {container}
        merge_siblings = container.classes or container.tag == "section"
        for element in self._elements:
            if element.parent in included or (
                merge_siblings
                and (element.parent, element.tag, element.classes) == sibling_key
            ):
                included.add(element)
        runs = [
            text
            for parent, text in self._runs
            if text is None or (parent in included and not parent.furniture)
        ]
        blocks = (
            " ".join("".join(texts).split())
            for is_text, texts in groupby(runs, bool)
            if is_text
        )
        return "\n\n".join(filter(None, blocks))

    def _read(self, source: str) -> None:
        position = 0
        for markup in _MARKUP.finditer(source):
            if markup.start() > position:
                self._add_text(source[position : markup.start()])
            position = markup.end()
            if markup["tag"] and (tag := markup["tag"].lower()) not in _IMPLIED_TAGS:
                if markup["closing"]:
                    self._end(tag)
                else:
                    self._start(tag, markup["attributes"])
        self._add_text(source[position:])

    def _add_text(self, raw: str) -> None:
        if text := (
            html.unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
        ):
            parent, n_chars = self._current, len(text.strip())
            self._runs.append((parent, text))
            if parent.in_link:
                parent.link_chars += n_chars
            else:
                parent.plain_chars += n_chars
                parent.prose += n_chars

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while (
                self._current.block.tag == "p"
                or self._current.block.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            ):
                self._close(self._current.block)
            self._runs.append((self._current, None))
        elif tag == "a":
            self._end(tag)
        elif tag == "br":
            self._runs.append((self._current, " "))
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        self._current = _create_child(self._current, tag, attributes)
        self._elements.append(self._current)
        self._open[tag].append(self._current)

    def _end(self, tag: str) -> None:
        stack = self._open.get(tag)
        if stack and (
            tag in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
            or stack[-1].block is self._current.block
        ):
            self._close(stack[-1])
        if tag in _BLOCK_TAGS:
            self._runs.append((self._current, None))

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._current = self._open[self._current.tag].pop().parent

    def _find_furniture(self) -> None:
        """Flag boilerplate elements. A boilerplate-like name is ignored if the element wraps the main content."""
        root, *descendants = self._elements
        for element in reversed(descendants):
            if element.tag == "h1":
                element.title_chars = element.plain_chars
            if not element.furniture:
                parent = element.parent
                parent.links += element.links
                parent.link_chars += element.link_chars
                parent.plain_chars += element.plain_chars
                parent.title_chars += element.title_chars
                parent.holds_main |= element.holds_main
        for element in descendants:
            body_chars = element.plain_chars - element.title_chars
            wraps_main = element.holds_main or (
                element.title_chars > 0 and 2 * body_chars > root.plain_chars
            )
            element.furniture |= (
                element.parent.furniture
                or (element.suspect and not wraps_main)
                or _is_menu(element)
            )

    def _score(self) -> None:
        """Score elements by non-link text length and propagate the scores to their ancestors with decay."""
        for element in self._elements:
            element.score = element.prose
        for element in reversed(self._elements[1:]):
            if element.furniture:
                continue
            parent = element.parent
            is_container = element.tag in _CONTAINER_TAGS
            weight = (
                _SECTION_SHARE
                if element.tag == "section"
                else _CONTAINER_SHARE if is_container else 1.0
            )
            parent.prose += element.prose
            parent.score += weight * element.score
            parent.titled |= (
                element.title_chars > 0
                and element.prose <= element.title_chars + _BYLINE_CHARS
            )
            if element.tag == "article":
                element.score = _ARTICLE_FACTOR * element.prose
            elif element.titled:
                element.score *= _TITLE_FACTOR


def _create_child(parent: Element, tag: str, attributes: str) -> Element:
    element = Element(tag, parent, parent.block, path=parent.path)
    element.in_link, element.in_code = parent.in_link, parent.in_code or tag in (
        "pre",
        "code",
    )
    element.furniture, element.holds_main = tag in _BOILERPLATE_TAGS, tag == "main"
    words: set[str] = set()
    if attributes:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(attributes))
        }
        element.classes, role = attrs.get("class", ""), attrs.get("role", "").lower()
        element.holds_main |= role == "main"
        element.furniture |= (
            role in _BOILERPLATE_ROLES
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
        )
        element.furniture |= "style" in attrs and bool(
            _INVISIBLE.search(attrs["style"])
        )
        if tag == "a" and "href" in attrs:
            element.in_link, element.links = True, 1
        # Skip heading ids, which repeat the heading text, and classes inside code, which are for syntax highlighting.
        if not element.in_code:
            names = f"{element.classes} {'' if tag in _HEADING_TAGS else attrs.get('id', '')}".split()
            words = {
                word.lower()
                for name in names
                if not _is_qualifier(name)
                for word in _NAME_WORD.findall(name)
            }
    element.in_article = (
        parent.in_article
        or tag in ("article", "main")
        or not words.isdisjoint(_ARTICLE_WORDS)
    )
    is_site_header = (
        (tag == "header" or "header" in words)
        and not element.in_article
        and tag not in _HEADING_TAGS
    )
    element.suspect = (
        is_site_header or tag == "form" or not words.isdisjoint(_BOILERPLATE_WORDS)
    )
    if tag in _BLOCK_TAGS:
        element.block = element
    if tag in _CONTAINER_TAGS:
        element.path = xxhash.xxh64_intdigest(element.step, parent.path) >> 1
    return element


def _is_qualifier(name: str) -> bool:
    prefix, separator, _ = name.replace("_", "-").partition("-")
    return bool(separator) and prefix in _QUALIFIERS


def _is_menu(element: Element) -> bool:
    """Detect an unlabelled menu by link density: a list or container of links with at most a caption and separators."""
    return (
        element.links >= _MENU_LINKS
        and element.tag in ("div", "ol", "td", "ul")
        and not element.title_chars
        and element.plain_chars < _BYLINE_CHARS
        and element.link_chars
        > _MENU_LINK_SHARE * (element.link_chars + element.plain_chars)
    )
