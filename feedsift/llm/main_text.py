"""Main text extraction from web pages using per-host wrapper induction.

Every distinct page contributes to its host's wrapper. Each task builds partial wrappers from its pages,
and these are shuffled and merged in a two-stage aggregation that scales to hosts of any size. Each page
is then aligned with its wrapper, which identifies template text and the usual location of the article
on that host. Markup hints such as ``<nav>`` or ``class="ad"`` are also used, and are the only signal
for a host with a single page.
"""

import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import accumulate, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from feedsift.llm import page_structure as markup
from feedsift.llm import wrappers
from feedsift.llm.page_structure import TEXT, Element, Page, PageReader
from feedsift.llm.rows import make_batch_udf, get_unused_column_name, with_struct_fields
from feedsift.llm.wrappers import Node
from feedsift.plans.bloom import BloomFilter
from feedsift.plans.checkpoints import materialize_with_count, materialize_with_metrics
from feedsift.plans.joins import broadcast_if_small

# Number of salt buckets per host in the first merge stage.
MERGE_FAN_IN = 32
# Minimum share of page text for an unmarked region, or a declared one without a title, to count as the article.
ARTICLE_SHARE = 2 / 3
MIN_DECLARED_SHARE = 0.2
# If less of a host's text varies and no title does, its pages are near-duplicates and their shared text is not a template.
MIN_VARYING_SHARE = 0.2

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"


class _Place:
    """An element at a specific position in the page tree, spanning text slots ``start`` to ``stop`` (exclusive).

    ``parts`` and ``tags`` cover the element and its ancestors. ``articles`` holds the indices of the
    outermost and innermost declared articles among them.
    """

    __slots__ = ("element", "parts", "tags", "articles", "children", "start", "stop")

    def __init__(
        self, element: Element, parent: "_Place | None", number: int, start: int
    ):
        self.element = element
        self.children = []
        self.start = start
        self.stop = start + (element.tag == TEXT)
        parts, tags, self.articles = (
            (parent.parts, parent.tags, parent.articles)
            if parent
            else (set(), set(), ())
        )
        self.parts = parts if element.part in parts else parts | {element.part}
        self.tags = tags if element.tag in tags else tags | {element.tag}
        if element.part == markup.ARTICLE:
            self.articles = (*self.articles[:1], number)


class _TextSlot(NamedTuple):
    """A text slot of one page. ``weight`` is its expected character count, excluding link and template text."""

    place: _Place
    blocks: list[int]
    chars: int
    weight: float
    is_links: bool
    is_template: bool


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per host with any text: ``host, n_pages``, the ``wrapper`` and its readable ``expression``."""
    distinct_pages = _deduplicate_pages(
        pages.select(extract_host("url").alias("host"), "html").dropna()
    )
    partial_wrappers = distinct_pages.mapInArrow(
        _infer_batch_wrappers, "host string, wrapper string"
    )
    schema = "host string, n_pages long, wrapper string, expression string"
    salted = partial_wrappers.withColumn(
        "salt", pmod(xxhash64("wrapper"), lit(MERGE_FAN_IN))
    )
    return (
        salted.groupBy("host", "salt")
        .applyInArrow(_merge_wrappers, schema)
        .groupBy("host")
        .applyInArrow(_merge_wrappers, schema)
    )


def extract_main_text(pages: DataFrame, learned: DataFrame | None = None) -> DataFrame:
    """Add ``text``, the article extracted from ``html``, and its length ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are separated by a blank line. ``learned`` is the output of :func:`infer_wrappers`, and is inferred
    from ``pages`` by default.

    Null or empty HTML, or a page without an article, yields an empty string. If ``url`` is null or has
    no known host, only the page's own markup is used. There is no limit on page length or nesting depth.
    Duplicate rows are preserved in the output but count once in wrapper induction. Other columns pass
    through unless they share a name with an output column. Empty input returns no rows.
    """
    learned = infer_wrappers(pages) if learned is None else learned
    temp_name = get_unused_column_name(pages, "site")
    site = col(temp_name)
    row_bytes = octet_length(site["host"]) + octet_length(site["wrapper"]) + 64
    sites, (size,) = materialize_with_metrics(
        learned.select(struct("host", "wrapper").alias(temp_name)), F.sum(row_bytes)
    )
    joined = pages.join(
        broadcast_if_small(sites, size or 0),
        extract_host("url") == site["host"],
        "left",
    )
    extract_udf = make_batch_udf(_extract_batch, "text string, n_chars long")
    return with_struct_fields(joined, extract_udf("html", site["wrapper"])).drop(
        temp_name
    )


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages within each host. A Bloom filter lets almost all unique pages skip the shuffle."""
    hashed = pages.withColumn("digest", xxhash64("host", "html"))
    duplicates = materialize_with_count(
        hashed.groupBy("digest").count().filter("count > 1").select("digest")
    )
    marked = BloomFilter.of(*duplicates).mark(hashed, "digest", "may_repeat")
    return (
        marked.filter("not may_repeat")
        .union(marked.filter("may_repeat").distinct())
        .select(pages.columns)
    )


def _infer_batch_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Infer one wrapper per host in each batch. Pages with the same structure are aggregated before alignment."""
    reader = PageReader()
    for batch in batches:
        by_structure: dict[tuple[str, Element], list[Node]] = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page = reader.read(html.as_py())
            nodes = [
                Node(TEXT, (), False, 1, chars - link_chars, digest, 1)
                for chars, link_chars, digest in _measure_slots(page)
            ]
            if existing := by_structure.get((host, page.root)):
                existing[:] = map(wrappers.across_pages, existing, nodes)
            elif nodes:
                by_structure[host, page.root] = nodes

        by_host: dict[str, Node] = {}
        for (host, root), slots in by_structure.items():
            wrapper = wrappers.build_wrapper(root, iter(slots))
            by_host[host] = (
                _generalise(by_host[host], wrapper)
                if host in by_host
                else wrappers.prune(wrapper)
            )
        if by_host:
            yield pa.record_batch(
                {
                    "host": list(by_host),
                    "wrapper": list(map(wrappers.to_text, by_host.values())),
                }
            )


def _generalise(left: Node, right: Node) -> Node:
    return wrappers.prune(wrappers.generalise(left, right))


def _merge_wrappers(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    serialized = chain.from_iterable(
        sorted(batch["wrapper"].to_pylist()) for batch in batches
    )
    merged = reduce(_generalise, map(wrappers.from_text, serialized))
    row = {
        "host": key[0].as_py(),
        "n_pages": merged.pages,
        "wrapper": wrappers.to_text(merged),
    }
    yield pa.RecordBatch.from_pylist([row | {"expression": merged.expression()}])


def _measure_slots(page: Page) -> Iterator[tuple[int, int, int]]:
    """Yield the character count, link character count and text digest of each slot."""
    for blocks in page.slots:
        text = "".join([page.blocks[block] for block in blocks])
        yield len(text), sum([page.link_chars[block] for block in blocks]), zlib.crc32(
            text.encode()
        )


def _extract_batch(pages: pa.Array, learned: pa.Array) -> dict:
    reader, sites, texts = PageReader(), {}, []
    for html, wrapper in zip(pages.to_pylist(), learned.to_pylist()):
        if wrapper not in sites:
            sites[wrapper] = _SiteWrapper(
                wrappers.from_text(wrapper) if wrapper else Node("page")
            )
        page = reader.read(html or "")
        blocks = sorted(
            block
            for slot in _select_article_slots(*sites[wrapper].match(page))
            for block in slot.blocks
        )
        texts.append("\n\n".join([page.blocks[block] for block in blocks]))
    return {"text": texts, "n_chars": list(map(len, texts))}


class _SiteWrapper:
    """A host's wrapper, with a cache of its alignments to page structures."""

    def __init__(self, wrapper: Node):
        self._wrapper, self._alignments = wrapper, {}
        slots = [node for node in wrapper.walk() if node.label == TEXT]
        constant_slots = [node for node in slots if node.is_constant(wrapper.pages)]
        has_variation = sum(node.chars for node in constant_slots) <= (
            1 - MIN_VARYING_SHARE
        ) * sum(node.chars for node in slots)
        titles = [
            text
            for node in wrapper.walk()
            if node.label.partition(".")[0] == "h1"
            for text in node.children
        ]
        has_variation |= any(
            text.label == TEXT and 2 * text.lead < text.pages for text in titles
        )
        self._template = {node.digest for node in constant_slots if has_variation}

    def match(self, page: Page) -> tuple[list[_Place], list[_TextSlot]]:
        """Return the page's elements in document order, and its text slots annotated from the wrapper."""
        slot_stats = list(_measure_slots(page))
        anchors = tuple(
            digest if digest in self._template else -1 for _, _, digest in slot_stats
        )
        if (page.root, anchors) not in self._alignments:
            self._alignments[page.root, anchors] = self._align(page.root, anchors)
        places, aligned_slots = self._alignments[page.root, anchors]

        slots = []
        for aligned_slot, blocks, (chars, link_chars, _), anchor in zip(
            aligned_slots, page.slots, slot_stats, anchors
        ):
            place, node, is_constant = aligned_slot
            is_template = is_constant and anchor == node.digest
            expected = (
                node.chars / node.pages
                if node.pages and not is_constant
                else chars - link_chars
            )
            slots.append(
                _TextSlot(
                    place,
                    blocks,
                    chars,
                    0 if is_template else expected,
                    2 * link_chars > chars,
                    is_template,
                )
            )
        return places, slots

    def _align(
        self, root: Element, anchors: tuple[int, ...]
    ) -> tuple[list[_Place], list[tuple[_Place, Node, bool]]]:
        page_slots = (
            Node(TEXT, digest=digest, slots=(slot,))
            for slot, digest in enumerate(anchors)
        )
        aligned = wrappers.generalise(
            self._wrapper, wrappers.build_wrapper(root, page_slots)
        )
        by_slot = {slot: node for node in aligned.walk() for slot in node.slots}
        places = _places(root)
        texts = enumerate(place for place in places if place.element.tag == TEXT)
        return places, [
            (place, by_slot[slot], by_slot[slot].is_constant(self._wrapper.pages))
            for slot, place in texts
        ]


def _places(root: Element) -> list[_Place]:
    """Flatten a page tree into its elements and text slots, in document order."""
    places, stack, slot_count = [], [(root, None)], 0
    while stack:
        element, parent = stack.pop()
        places.append(place := _Place(element, parent, len(places), slot_count))
        slot_count = place.stop
        if parent:
            parent.children.append(place)
        stack += [(child, place) for child in reversed(element.children)]
    for place in reversed(places):
        place.stop = place.children[-1].stop if place.children else place.stop
    return places


def _make_subtree_sum(slot_values: Iterable[float]) -> Callable[[_Place], float]:
    """Return a function that sums per-slot values over any element's subtree in constant time."""
    prefix_sums = list(accumulate(slot_values, initial=0))
    return lambda place: prefix_sums[place.stop] - prefix_sums[place.start]


def _select_article_slots(
    places: list[_Place], all_slots: list[_TextSlot]
) -> list[_TextSlot]:
    """Select the slots of the article declared in the markup, falling back to the highest-weight region."""
    slots = _drop_boilerplate(places, all_slots)
    total_weight = sum(slot.weight for slot in slots)
    for part in (markup.ARTICLE, markup.MAIN):
        candidates = [slot for slot in slots if part in slot.place.parts]
        has_title = any("h1" in slot.place.tags for slot in candidates)
        if has_title or (
            candidates
            and sum(slot.weight for slot in candidates)
            >= MIN_DECLARED_SHARE * total_weight
        ):
            if part == markup.MAIN:
                candidates = [slot for slot in candidates if not _is_menu(slot)]
            elif has_title:
                candidates = _drop_teasers(candidates)
            else:
                candidates = _with_title(
                    candidates,
                    [slot for slot in slots if markup.MAIN in slot.place.parts],
                )
            if all(slot.is_template or "h1" in slot.place.tags for slot in candidates):
                return candidates
            return [
                slot
                for slot in candidates
                if not slot.is_template or slot.place.tags & markup.HEADINGS
            ]
    return _find_main_region(
        places[0],
        [slot for slot in slots if not slot.is_template and not _is_menu(slot)],
    )


def _drop_teasers(slots: list[_TextSlot]) -> list[_TextSlot]:
    """Given slots in declared articles, keep those whose outermost article contains an ``<h1>``."""
    titled_articles = {
        slot.place.articles[0] for slot in slots if "h1" in slot.place.tags
    }
    return [slot for slot in slots if slot.place.articles[0] in titled_articles]


def _with_title(
    region: list[_TextSlot], candidates: list[_TextSlot]
) -> list[_TextSlot]:
    """Prepend the nearest preceding title if the region has none."""
    if not region or any("h1" in slot.place.tags for slot in region):
        return region
    titles = [
        slot
        for slot in candidates
        if "h1" in slot.place.tags and slot.blocks < region[0].blocks
    ]
    return titles[-1:] + region


def _is_menu(slot: _TextSlot) -> bool:
    return (
        slot.is_links
        and "p" not in slot.place.tags
        and not slot.place.tags & markup.HEADINGS
    )


def _is_prose(slot: _TextSlot) -> bool:
    """Return whether a slot is a page-specific paragraph outside any nested article, such as a comment."""
    return "p" in slot.place.tags and not (
        slot.is_links or slot.is_template or len(slot.place.articles) > 1
    )


def _drop_boilerplate(places: list[_Place], slots: list[_TextSlot]) -> list[_TextSlot]:
    """Drop elements marked up as boilerplate, unless they contain the article or one of its sections.

    Within an article, an element with an ambiguous name is dropped only if it has no prose, or if
    the wrapper identifies its prose as template text shared with other pages.
    """
    sum_weights = _make_subtree_sum(slot.weight for slot in slots)
    count_main = _make_subtree_sum(markup.MAIN in slot.place.parts for slot in slots)
    count_prose = _make_subtree_sum(map(_is_prose, slots))
    count_article = _make_subtree_sum(
        "h1" in slot.place.tags
        or (
            markup.ARTICLE in slot.place.parts
            and markup.COMMENTS not in slot.place.parts
        )
        for slot in slots
    )

    boilerplate_deltas = [0] * (len(slots) + 1)
    header_deltas = [0] * (len(slots) + 1)
    for place in places:
        element = place.element
        if element.part not in markup.NON_CONTENT_PARTS or (
            count_main(place) and markup.MAIN not in place.parts
        ):
            continue
        has_article = (
            element.part in markup.HEURISTIC_PARTS
            and count_article(place)
            and 2 * sum_weights(place) > sum_weights(places[0])
        )
        may_be_section = place.articles or (
            markup.MAIN in place.parts and element.tag == "section"
        )
        if not has_article and not (
            element.is_doubtful and may_be_section and count_prose(place)
        ):
            is_article_header = element.part == markup.HEADER and place.parts & {
                markup.MAIN,
                markup.ARTICLE,
            }
            deltas = header_deltas if is_article_header else boilerplate_deltas
            deltas[place.start] += 1
            deltas[place.stop] -= 1
    return [
        slot
        for slot, is_boilerplate, in_header in zip(
            slots, accumulate(boilerplate_deltas), accumulate(header_deltas)
        )
        if not is_boilerplate
        and (not in_header or slot.place.tags & markup.HEADINGS or _is_prose(slot))
    ]


def _find_main_region(root: _Place, slots: list[_TextSlot]) -> list[_TextSlot]:
    """Find the main region by descending while one group of children has most of the weight and no prose siblings."""
    by_index = {slot.place.start: slot for slot in slots}
    count_slots = _make_subtree_sum(index in by_index for index in range(root.stop))
    sum_weights = _make_subtree_sum(
        by_index[index].weight if index in by_index else 0 for index in range(root.stop)
    )
    region = [root]
    while children := [
        child for place in region for child in place.children if count_slots(child)
    ]:
        if any(
            child.element.tag == TEXT or child.element.tag in markup.PROSE_TAGS
            for child in children
        ):
            break
        group_keys = [
            child if child.element.label in ("div", "td") else child.element.label
            for child in children
        ]
        weights = Counter()
        for key, child in zip(group_keys, children):
            weights[key] += sum_weights(child)
        best_key = max(weights, key=weights.get)
        if weights[best_key] < ARTICLE_SHARE * weights.total():
            break
        region = [child for key, child in zip(group_keys, children) if key == best_key]
    region_slots = [
        by_index[index]
        for place in region
        for index in range(place.start, place.stop)
        if index in by_index
    ]
    return _with_title(region_slots, slots)
