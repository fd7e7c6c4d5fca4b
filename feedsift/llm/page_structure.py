"""Parse HTML into a tree of block elements and the text blocks between their tags."""

import re
from dataclasses import dataclass
from typing import NamedTuple

from feedsift.functions.markup import unescape

TEXT = "#text"

# Page parts, inferred from an element's markup. FURNITURE is boilerplate such as navigation and footers.
PLAIN, MAIN, ARTICLE, HEADER, FURNITURE, LIKELY_FURNITURE, COMMENTS, UNSEEN = range(8)
HEURISTIC_PARTS = frozenset({LIKELY_FURNITURE, COMMENTS})
NON_CONTENT_PARTS = HEURISTIC_PARTS | {HEADER, FURNITURE}

# HTML tags, grouped by their effect on text layout.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption address summary".split()
)
BLOCK_TAGS = PROSE_TAGS | set(
    "div section article main header footer nav aside form fieldset menu dialog details center hgroup hr "
    "table thead tbody tfoot tr td th".split()
)
LIST_TAGS = frozenset("p li tr".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "template svg canvas object video audio button select label datalist".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Tags and ARIA roles that declare a page part, followed by class and id keywords that hint at one.
SEMANTIC_TAG_PARTS = {
    "main": MAIN,
    "article": ARTICLE,
    "header": HEADER,
    "form": LIKELY_FURNITURE,
    **dict.fromkeys("nav aside footer menu dialog".split(), FURNITURE),
    **dict.fromkeys(
        "navigation banner complementary contentinfo search alert alertdialog".split(),
        FURNITURE,
    ),
}
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo".split()
)
COMMENT_WORDS = frozenset("comment comments reply replies respond discussion".split())
HEADER_WORDS = frozenset("header masthead".split())
BOILERPLATE_WORDS = ADVERT_WORDS | set(
    "nav navbar navigation menu topbar toolbar breadcrumb breadcrumbs pagination pager footer copyright sidebar aside "
    "widget related recommended share sharing social banner notice cookie cookies consent gdpr popup modal newsletter "
    "subscribe signup login".split()
)
# Keywords that almost never name an article section, followed by generic container words.
STRONG_HINT_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsored promo comment comments nav navbar topbar breadcrumb breadcrumbs "
    "footer sidebar masthead popup newsletter signup".split()
)
CONTAINER_WORDS = frozenset(
    "area articles bar block box buttons container content entry icons item items js links list page panel post posts "
    "section site stories thread tools wrap wrapper".split()
)

_KEYWORD_PARTS = (
    (COMMENT_WORDS, COMMENTS),
    (BOILERPLATE_WORDS, LIKELY_FURNITURE),
    (HEADER_WORDS, HEADER),
)
_TAG_CACHE_SIZE = 10_000
_ELEMENT_CACHE_SIZE = 100_000

_MARKUP = re.compile(
    r"""<(?: !-- .*? (?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe) (?=[\s>]) (?![^<>]*/>) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) (?:>|\Z)
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|hidden|style", re.IGNORECASE)
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" and "tag-cookies" describe the content, not the element.
_DESCRIBES_CONTENT = re.compile(r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]")


@dataclass(frozen=True, eq=False, repr=False, slots=True)
class Element:
    """A block element or text node. A reader interns elements by structure, regardless of their text.

    ``is_doubtful`` is set when ``part`` comes from a class or id that could also be a section topic, e.g. "related-work".
    """

    tag: str
    label: str
    part: int = PLAIN
    is_doubtful: bool = False
    children: tuple = ()


class Page(NamedTuple):
    """A parsed page: element tree, text blocks, link character count per block, and block indices per text slot."""

    root: Element
    blocks: list[str]
    link_chars: list[int]
    slots: list[list[int]]


_TEXT_ELEMENT = Element(TEXT, TEXT)


class _OpenElement:
    """An element on the parser stack that has not been closed yet."""

    __slots__ = ("tag", "label", "part", "is_doubtful", "children", "first_slot")

    def __init__(
        self,
        first_slot: int,
        tag: str,
        label: str,
        part: int,
        is_doubtful: bool = False,
    ):
        self.tag = tag
        self.label = label
        self.part = part
        self.is_doubtful = is_doubtful
        self.children, self.first_slot = [], first_slot


class PageReader:
    """A reusable HTML parser that processes one page at a time, in linear time.

    Inline markup is flattened, and content that a browser would not render as text is skipped.
    Adjacent paragraphs, list items or table rows with the same structure share their text slots.
    Nesting depth is unlimited.
    """

    def __init__(self):
        self._descriptions: dict[tuple[str, str], tuple[str, int, bool]] = {}
        self._elements: dict[tuple, Element] = {}

    def read(self, html: str) -> Page:
        """Parse a page into its element tree and text blocks, tolerating malformed HTML."""
        if len(self._elements) >= _ELEMENT_CACHE_SIZE:
            self._elements.clear()
        self._stack, self._open_tags, self._slots = (
            [_OpenElement(0, "", "page", PLAIN)],
            {},
            [],
        )
        self._pieces, self._linked, self._blocks, self._link_chars = [], 0, [], []
        stack = self._stack
        pieces = self._pieces
        in_link = False

        tokens = _MARKUP.split(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
        pieces.append(unescape(tokens[0]))
        for slash, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if tag:
                tag = tag.lower()
                if tag == "a":
                    in_link = not slash and "href" in attributes.lower()
                if tag == "br":
                    pieces.append(" ")
                elif slash:
                    self._end_tag(tag)
                else:
                    self._start_tag(tag, attributes)
            if text and stack[-1].part != UNSEEN:
                pieces.append(unescape(text))
                self._linked += len(text) if in_link else 0

        self._end_block()
        while len(stack) > 1:
            self._close()
        return Page(
            self._element(stack[0]), self._blocks, self._link_chars, self._slots
        )

    def _start_tag(self, tag: str, attributes: str) -> None:
        stack, is_block = self._stack, tag in BLOCK_TAGS
        if is_block:
            if stack[-1].part != UNSEEN:
                self._end_block()
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while stack[-1].tag == "p" or stack[-1].tag in tags_to_close:
                self._close()
        if (
            tag in VOID_TAGS
            or tag in ("html", "body")
            or (not is_block and attributes.endswith("/"))
        ):
            return

        if stack[-1].part == UNSEEN or tag in SKIPPED_TAGS:
            node = _OpenElement(len(self._slots), tag, tag, UNSEEN)
        elif is_block or (attributes and _RELEVANT_ATTRIBUTE.search(attributes)):
            node = _OpenElement(len(self._slots), tag, *self._describe(tag, attributes))
            if not is_block and node.part != UNSEEN:
                return
        else:
            return
        stack.append(node)
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def _end_tag(self, tag: str) -> None:
        while self._open_tags.get(tag):
            top = self._stack[-1]
            if top.part != UNSEEN:
                self._end_block()
            self._close()
            if top.tag == tag:
                return
        if tag == "p" and self._stack[-1].part != UNSEEN:
            self._end_block()

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        if text:
            parent = self._stack[-1]
            if not parent.children or parent.children[-1] is not _TEXT_ELEMENT:
                parent.children.append(_TEXT_ELEMENT)
                self._slots.append([])
            self._slots[-1].append(len(self._blocks))
            self._blocks.append(text)
            self._link_chars.append(min(self._linked, len(text)))
        self._pieces.clear()
        self._linked = 0

    def _close(self) -> None:
        node = self._stack.pop()
        self._open_tags[node.tag] -= 1
        if not node.children:
            return
        siblings = self._stack[-1].children
        element = self._element(node)
        first_slot = node.first_slot
        if node.tag in LIST_TAGS and siblings and siblings[-1] is element:
            node_slots = self._slots[first_slot:]
            del self._slots[first_slot:]
            for sibling_slot, block_indices in zip(
                self._slots[-len(node_slots) :], node_slots
            ):
                sibling_slot += block_indices
        else:
            siblings.append(element)

    def _element(self, node: _OpenElement) -> Element:
        fields = node.tag, node.label, node.part, node.is_doubtful, tuple(node.children)
        return self._elements.get(fields) or self._elements.setdefault(
            fields, Element(*fields)
        )

    def _describe(self, tag: str, attributes: str) -> tuple[str, int, bool]:
        if (tag, attributes) not in self._descriptions:
            if len(self._descriptions) >= _TAG_CACHE_SIZE:
                self._descriptions.clear()
            values = {
                name.lower(): "".join(value_groups)
                for name, *value_groups in _ATTRIBUTE.findall(attributes)
            }
            names = [*values.get("class", "").split(), *values.get("id", "").split()]
            label = (
                ".".join([tag, *_NAME_WORD.findall(names[0][:40])]) if names else tag
            )
            self._descriptions[tag, attributes] = label, *_classify_element(
                tag, values, names
            )
        return self._descriptions[tag, attributes]


def _classify_element(
    tag: str, attributes: dict[str, str], names: list[str]
) -> tuple[int, bool]:
    """Return an element's page part and whether that classification is ambiguous."""
    if "hidden" in attributes or _NOT_DISPLAYED.search(attributes.get("style", "")):
        return UNSEEN, False
    # Ignore a heading's id, which is usually generated from its text.
    hint_names = attributes.get("class", "").split() if tag in HEADINGS else names
    word_sets = [
        set(map(str.lower, _NAME_WORD.findall(name)))
        for name in hint_names
        if not _DESCRIBES_CONTENT.search(name)
    ]
    words = set().union(*word_sets)
    if tag not in BLOCK_TAGS:
        return UNSEEN if words & ADVERT_WORDS else PLAIN, False
    semantic_part = SEMANTIC_TAG_PARTS.get(
        attributes.get("role", "").lower()
    ) or SEMANTIC_TAG_PARTS.get(tag, PLAIN)
    if semantic_part not in (MAIN, FURNITURE):
        for keywords, part in _KEYWORD_PARTS:
            if words & keywords:
                return part, semantic_part == PLAIN and not any(
                    map(_is_boilerplate_name, word_sets)
                )
    return semantic_part, False


def _is_boilerplate_name(words: set[str]) -> bool:
    """Return whether the words of a class or id clearly indicate boilerplate rather than a section topic."""
    hint_words = words & (COMMENT_WORDS | BOILERPLATE_WORDS | HEADER_WORDS)
    other_words = words - hint_words - CONTAINER_WORDS
    return (
        len(other_words) <= 1
        if words & STRONG_HINT_WORDS
        else bool(hint_words) and not other_words and words != {"discussion"}
    )
