"""Parse an HTML page into block elements and text blocks, each associated with its DOM path."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import chain, takewhile

import xxhash

# Elements that hold other blocks and may be the article's container.
CONTAINERS = frozenset(
    "article body center div form html main section table tbody td tr".split()
)

# Roles that explicitly mark a page's main content.
MAIN_ROLES = ("article", "main")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new text block. All others are treated as inline.
_BLOCK_TAGS = CONTAINERS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
    "h1 h2 h3 h4 h5 h6 header hgroup legend li menu nav ol p pre summary tfoot th thead ul".split()
)

# End tag patterns for elements that are skipped because they never contain prose.
_SKIPPED_TAG_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for name in (
        "audio button canvas iframe noscript object script select style svg template textarea title video"
    ).split()
}

# Elements that a start tag implicitly closes when they are innermost. Any block tag closes a paragraph or heading.
_PARAGRAPHS = HEADINGS | {"p"}
_IMPLIED_END_TAGS = {
    "dd": _PARAGRAPHS | {"dd", "dt"},
    "dt": _PARAGRAPHS | {"dd", "dt"},
    "li": _PARAGRAPHS | {"li"},
    "td": _PARAGRAPHS | {"td", "th"},
    "th": _PARAGRAPHS | {"td", "th"},
    "tr": _PARAGRAPHS | {"td", "th", "tr"},
}

# Tags, and words in a class, id or role, that mark content as boilerplate.
_ASIDE_ELEMENTS = frozenset("aside dialog footer menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
_ASIDE_WORDS = _ADVERT_WORDS | frozenset(
    "alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies dialog footer menu modal nav navbar navigation newsletter notice pagination popup related replies "
    "share sidebar social subscribe widget".split()
)
# Label suffixes that indicate boilerplate regardless of prefix: `disqus-comments`, but not `market-share`.
_STRONG_ASIDE_WORDS = _ADVERT_WORDS | frozenset(
    "breadcrumbs comments footer nav navbar pagination popup sidebar".split()
)
_HEADER_WORDS = frozenset(["header", "masthead"])

# Label words after one of these describe a feature or topic of the element rather than its type: `has-comments`.
_QUALIFIERS = frozenset("category has no tag topic with without".split())

# Elements whose id is often generated from heading text, and the words that identify an id as a layout label instead.
_ANCHORS = HEADINGS | {"section"}
_LAYOUT_WORDS = (
    _ASIDE_WORDS
    | _HEADER_WORDS
    | frozenset(
        "area article articles bar block body bottom box button buttons container content form icons inner item left "
        "links list main page panel post posts primary reader right section site slot text top unit user wrap wrapper".split()
    )
)

# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_LABEL_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ATTRIBUTE_HINT_PATTERN = re.compile("class|hidden|style", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """A block element. `path` hashes the tag names and digit-free labels of the element and its ancestors.

    `role` is the element's `role` attribute, defaulting to its tag name.
    `is_header` is true within a page or section header, unless the element is in an explicitly marked article.
    """

    name: str
    parent: "Element | None"
    path: int
    role: str = ""
    is_labelled_aside: bool = False
    is_hinted_aside: bool = False
    is_aside: bool = False
    is_header: bool = False
    in_article: bool = False


@dataclass(slots=True, eq=False)
class TextBlock:
    """The text between two block tags. `linked` is the number of characters inside links."""

    parent: Element
    text: str
    linked: int

    @property
    def token(self) -> int:
        return _hash(self.text, self.parent.path)

    @property
    def is_aside(self) -> bool:
        """Whether the markup identifies this block as boilerplate. This includes all header text except an `h1`."""
        return self.parent.is_aside or (
            self.parent.is_header and self.parent.name != "h1"
        )


def parse_page(page: str) -> list[Element | TextBlock]:
    """Return a page's elements and text blocks in document order, starting with a root element. Accepts any string."""
    parser = _PageParser()
    position = 0
    unclosed_tags = set()
    while tag := _MARKUP_PATTERN.search(page, position):
        parser.add_text(page[position : tag.start()])
        position = tag.end()
        is_end, name, attributes = tag.groups("")
        name = name.lower()
        if (
            name in _SKIPPED_TAG_END_PATTERNS
            and not is_end
            and not attributes.endswith("/")
            and name not in unclosed_tags
        ):
            if end_tag := _SKIPPED_TAG_END_PATTERNS[name].search(page, position):
                position = end_tag.end()
            elif name in ("script", "style", "title"):
                position = len(page)
            else:
                unclosed_tags.add(name)
        elif is_end:
            parser.end(name)
        else:
            parser.start(name, attributes)
    parser.add_text(page[position:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self._open = [Element("html", None, 0)]
        self._open_names: Counter[str] = Counter()
        self._items: list[Element | TextBlock] = [self._open[0]]
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        # Tag name of the inline element being skipped, repeated once per nesting level of that tag.
        self._muted: list[str] = []

    def add_text(self, text: str) -> None:
        if text and not self._muted:
            self._pieces.append(_unescape(text))
            self._linked += len(self._pieces[-1].strip()) if self._in_link else 0

    def start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].name in _IMPLIED_END_TAGS.get(name, _PARAGRAPHS):
                self._close()
            element = _build_element(name, attributes, self._open[-1])
            self._open.append(element)
            self._open_names[name] += 1
            self._items.append(element)
        elif self._muted:
            if name == self._muted[0]:
                self._muted.append(name)
        elif _should_skip_inline(name, attributes):
            self._muted.append(name)
        elif name == "a":
            self._in_link = "href" in attributes.lower()
        elif name == "br":
            self._pieces.append(" ")
        elif name == "hr":
            self._end_block()

    def end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
            while self._open_names[name] and self._close() != name:
                pass
        elif name in self._muted[:1]:
            self._muted.pop()
        elif name == "a":
            self._in_link = False

    def finish(self) -> list[Element | TextBlock]:
        self._end_block()
        _mark_asides(self._items)
        return self._items

    def _close(self) -> str:
        name = self._open.pop().name
        self._open_names[name] -= 1
        self._in_link = False
        return name

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._items.append(
                TextBlock(self._open[-1], text, min(self._linked, len(text)))
            )
        self._pieces, self._linked, self._muted = [], 0, []


def _build_element(name: str, attributes: str, parent: Element) -> Element:
    attr_values = (
        _parse_attributes(attributes)
        if attributes and name not in ("html", "body")
        else {}
    )
    labels = _extract_labels(name, attr_values) if attr_values else []
    role = attr_values.get("role", name).lower()
    aside_labels = list(filter(_is_aside_label, labels))
    in_article = parent.in_article or name in MAIN_ROLES or role in MAIN_ROLES
    is_header = (
        parent.is_header
        or name == "header"
        or any(_HEADER_WORDS.intersection(label) for label in labels)
    )
    return Element(
        name,
        parent,
        _hash(" ".join(chain([name], *labels)), parent.path),
        role,
        is_labelled_aside=_is_hidden(attr_values)
        or name in ("fieldset", "form")
        or any(len(label) == 1 for label in aside_labels),
        is_hinted_aside=bool(aside_labels),
        is_header=is_header and not in_article,
        in_article=in_article,
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }


def _extract_labels(name: str, attr_values: dict[str, str]) -> list[list[str]]:
    """Return the class, role and id labels that describe an element's type, each as a list of lowercase words."""

    def parse_labels(attribute: str) -> list[list[str]]:
        labels = (
            map(str.lower, _LABEL_WORD_PATTERN.findall(label))
            for label in attr_values.get(attribute, "").split()
        )
        return [
            words
            for label in labels
            if (words := list(takewhile(lambda word: word not in _QUALIFIERS, label)))
        ]

    id_labels = [
        label
        for label in parse_labels("id")
        if name not in _ANCHORS or _LAYOUT_WORDS.issuperset(label)
    ]
    return parse_labels("class") + parse_labels("role") + id_labels


def _is_aside_label(label: list[str]) -> bool:
    return label[-1] in _STRONG_ASIDE_WORDS or (
        _LAYOUT_WORDS.issuperset(label) and not _ASIDE_WORDS.isdisjoint(label)
    )


def _is_hidden(attr_values: dict[str, str]) -> bool:
    return "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).lower().replace(" ", "")


def _should_skip_inline(name: str, attributes: str) -> bool:
    """Return whether an inline element is hidden, an ad or a form label. Other aside markers are common in prose."""
    if name == "label":
        return True
    if (
        name in _VOID_TAGS
        or attributes.endswith("/")
        or not _ATTRIBUTE_HINT_PATTERN.search(attributes)
    ):
        return False
    attr_values = _parse_attributes(attributes)
    return _is_hidden(attr_values) or not _ADVERT_WORDS.isdisjoint(
        chain(*_extract_labels(name, attr_values))
    )


def _mark_asides(items: list[Element | TextBlock]) -> None:
    """Set `is_aside` on every element.

    A form, or an element with a label such as `sidebar-left`, is treated as a layout wrapper rather than an aside
    if it contains the main element or an article's title. Multi-word labels are only hints: they never exclude
    the page's only article with a heading, and are ignored entirely if the article would be left with only headings.
    If no text would remain at all, the ancestors of any `h1` are also treated as layout wrappers.
    """
    elements = [item for item in items[1:] if isinstance(item, Element)]
    blocks = [item for item in items if isinstance(item, TextBlock)]
    article_path = (
        _find_single_article_path(elements)
        if any(element.is_hinted_aside for element in elements)
        else set()
    )

    def set_aside_flags(use_hints: bool, use_any_title: bool = False) -> None:
        layout_wrappers = set()
        for element in reversed(elements):
            is_title = element.name == "h1" and (element.in_article or use_any_title)
            if is_title or element.role == "main" or element in layout_wrappers:
                layout_wrappers |= {element, element.parent}
        for element in elements:
            is_hinted = (
                use_hints and element.is_hinted_aside and element not in article_path
            )
            is_labelled = element.is_labelled_aside or is_hinted
            is_marked = element.name in _ASIDE_ELEMENTS or (
                is_labelled and element not in layout_wrappers
            )
            element.is_aside = is_marked or element.parent.is_aside

    set_aside_flags(use_hints=True)
    content_blocks = [block for block in blocks if not block.is_aside]
    article_blocks = [block for block in content_blocks if block.parent.in_article]
    if all(block.parent.name in HEADINGS for block in article_blocks or content_blocks):
        set_aside_flags(use_hints=False)
        if all(block.is_aside for block in blocks):
            set_aside_flags(use_hints=False, use_any_title=True)


def _find_single_article_path(elements: list[Element]) -> set[Element]:
    """Return the only `article` containing a heading, plus its ancestors. Empty if there is not exactly one."""
    heading_ancestors = set()
    for element in reversed(elements):
        if element.name in HEADINGS or element in heading_ancestors:
            heading_ancestors.add(element.parent)
    article_path = [
        element for element in heading_ancestors if element.name == "article"
    ]
    if len(article_path) != 1:
        return set()
    while article_path[-1].parent:
        article_path.append(article_path[-1].parent)
    return set(article_path)


def _unescape(text: str) -> str:
    # Python rejects integers with thousands of digits, so map oversized references to the replacement character.
    return html.unescape(re.sub(r"&#[0-9]{100,};?", "�", text)) if "&" in text else text


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1
