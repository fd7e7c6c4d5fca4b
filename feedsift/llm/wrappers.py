"""Infer a site's template as a union-free regular expression.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). Each page starts as its own wrapper. Two
wrappers are generalised by aligning their tags level by level. On a mismatch, a sequence that
repeats its neighbour becomes a repeated group and anything else becomes optional. Text that differs
between pages is a data slot; constant text belongs to the template.

Pages may nest to any depth, so recursive tree functions yield their recursive calls to
``_run_trampoline`` to avoid Python's recursion limit.
"""

import json
from collections.abc import Callable, Generator, Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

from feedsift.llm.page_structure import LIST_TAGS, TEXT, Element

REPEAT = "+"
LONGEST_UNIT = 4

# (minimum, sufficient) page counts. Template text needs the minimum, and either the sufficient count or TEMPLATE_SHARE.
TEMPLATE_PAGES = (3, 20)
TEMPLATE_SHARE = 0.2
# A wrapper's node budget is SPARE_NODES plus ROOM_IN_PAGES times the host's average node count per page.
SPARE_NODES = 1_000
ROOM_IN_PAGES = 16


class Node(NamedTuple):
    """An element, repeated group or text slot, with the number of ``pages`` that contain it.

    A slot also tracks its non-link character count (``chars``), the ``digest`` of its most common text,
    that text's ``lead`` in a majority vote, and the indices of the ``slots`` of the page being matched.
    Other nodes use the digest of their first slot.
    """

    label: str
    children: tuple = ()
    optional: bool = False
    pages: int = 0
    chars: int = 0
    digest: int = 0
    lead: int = 0
    slots: tuple = ()

    def is_constant(self, host_pages: int) -> bool:
        """Return whether the text is identical on 80% of this slot's pages and meets the host's template threshold."""
        min_pages, sufficient_pages = TEMPLATE_PAGES
        return self.lead >= max(
            min_pages,
            0.6 * self.pages,
            min(sufficient_pages, TEMPLATE_SHARE * host_pages),
        )

    def holding(self, children: Sequence["Node"]) -> "Node":
        """Return a copy of this node with the given children and the first child's digest, if any."""
        return self._replace(
            children=tuple(children),
            digest=children[0].digest if children else self.digest,
        )

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children[::-1]

    def expression(self) -> str:
        """Render the wrapper as a human-readable regular expression."""
        parts, stack = [], [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.label == REPEAT:
                stack += [")*" if node.optional else ")+", *node.children[::-1], "("]
            elif node.optional:
                stack += [")?", node._replace(optional=False), "("]
            elif node.label == TEXT:
                parts.append("#fixed" if node.is_constant(self.pages) else TEXT)
            else:
                stack += ["</>", *node.children[::-1], f"<{node.label}>"]
        return "".join(parts)


def build_wrapper(root: Element, slots: Iterator[Node]) -> Node:
    """Build the wrapper for pages that share a structure, given its text slot nodes in document order."""

    def build_node(element: Element) -> Generator:
        children = []
        for child in element.children:
            children.append(
                next(slots) if child.tag == TEXT else (yield build_node(child))
            )
        node = Node(element.label, pages=children[0].pages if children else 0).holding(
            children
        )
        return (
            Node(REPEAT, pages=node.pages).holding([node])
            if element.tag in LIST_TAGS
            else node
        )

    return _run_trampoline(build_node(root))


def across_pages(left: Node, right: Node) -> Node:
    """Merge the statistics collected for the same node on different pages."""
    leader, other = (
        (left, right)
        if (left.lead, left.digest) >= (right.lead, right.digest)
        else (right, left)
    )
    lead = (
        leader.lead + other.lead
        if left.digest == right.digest
        else leader.lead - other.lead
    )
    return Node(
        left.label,
        (),
        False,
        left.pages + right.pages,
        left.chars + right.chars,
        leader.digest,
        lead,
    )


def _merge_repetitions(left: Node, right: Node) -> Node:
    """Merge the statistics from two repetitions of a repeated group."""
    lead = min(left.lead, right.lead) if left.digest == right.digest else 0
    return Node(
        left.label,
        (),
        False,
        max(left.pages, right.pages),
        left.chars + right.chars,
        left.digest,
        lead,
    )


def generalise(left: Node, right: Node) -> Node:
    """Merge two wrappers with the same label into one that accepts everything either accepts."""
    return _run_trampoline(_generalise(left, right, across_pages))


def prune(wrapper: Node) -> Node:
    """Drop the branches with the lowest page support if the wrapper exceeds its node budget.

    The budget scales with page size, so a branch found on more than one in ``ROOM_IN_PAGES`` pages is
    always kept. Pruning loses no text, because a page's own branches are merged in when it is matched.
    """
    support = sorted((node.pages for node in wrapper.walk()), reverse=True)
    max_nodes = SPARE_NODES + ROOM_IN_PAGES * sum(support) // max(wrapper.pages, 1)

    def prune_subtree(node: Node) -> Generator:
        retained_children = []
        for child in node.children:
            if child.pages > support[max_nodes]:
                retained_children.append((yield prune_subtree(child)))
        return node.holding(retained_children)

    return (
        _run_trampoline(prune_subtree(wrapper)) if len(support) > max_nodes else wrapper
    )


def to_text(wrapper: Node) -> str:
    """Serialise a wrapper as a flat JSON list of nodes, each with its child count."""
    return json.dumps(
        [[node.label, len(node.children), *node[2:-1]] for node in wrapper.walk()],
        separators=(",", ":"),
    )


def from_text(text: str) -> Node:
    """Deserialise a wrapper written by :func:`to_text`."""
    stack = []
    for label, child_count, *fields in reversed(json.loads(text)):
        stack.append(
            Node(label, tuple(stack.pop() for _ in range(child_count)), *fields)
        )
    return stack[0]


def _run_trampoline(generator: Generator):
    """Run a recursive generator on an explicit stack, sending each yielded generator's result to its caller."""
    stack, result = [generator], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def _generalise(
    left: Node, right: Node, merge_stats: Callable[[Node, Node], Node]
) -> Generator:
    children = []
    for left_child, right_child in (
        yield _align_siblings(left.children, right.children)
    ):
        if left_child and right_child:
            children.append((yield _generalise(left_child, right_child, merge_stats)))
        else:
            children.append((left_child or right_child)._replace(optional=True))
    optional = left.optional or right.optional
    return (
        merge_stats(left, right)
        .holding(children)
        ._replace(optional=optional, slots=left.slots + right.slots)
    )


def _align_siblings(left: Sequence[Node], right: Sequence[Node]) -> Generator:
    """Align two lists of siblings after collapsing every repetition that explains a mismatch."""
    if list(map(_node_kind, left)) == list(map(_node_kind, right)):
        return list(zip(left, right))
    units = list(
        dict.fromkeys(
            _node_kind(node)[1:]
            for node in (*left, *right)
            if node.label == REPEAT and node.children
        )
    )
    while True:
        for unit in units:
            left, right = (yield _collapse_repeats(left, unit)), (
                yield _collapse_repeats(right, unit)
            )
        pairs = _align(left, right, (_fingerprint, _node_kind, _label_signature))
        tandem_repeats = (_find_tandem_repeat(pairs, side) for side in (0, 1))
        units = [unit for unit in tandem_repeats if unit][:1]
        if not units:
            return pairs


def _label_signature(node: Node) -> tuple:
    return (
        (node.label, *map(_label_signature, node.children))
        if node.label == REPEAT
        else (node.label,)
    )


def _node_kind(node: Node) -> tuple:
    """Return the signature shared by repetitions of a node. A bare ``div`` is identified by its child labels."""
    if node.label == REPEAT:
        return (REPEAT, *map(_node_kind, node.children))
    return (
        (node.label, *sorted({child.label for child in node.children}))
        if node.label == "div"
        else (node.label,)
    )


def _fingerprint(node: Node) -> tuple:
    """Return a node's kind and first text digest, so that template text is the strongest alignment anchor."""
    return _node_kind(node), node.digest


def _align(
    left: Sequence[Node], right: Sequence[Node], keys: Sequence[Callable]
) -> list[tuple]:
    """Align nodes on the first of ``keys``, then align the remaining gaps on the less strict keys."""
    if not (keys and left and right):
        return [(node, None) for node in left] + [(None, node) for node in right]
    pairs = []
    for opcode, *bounds in SequenceMatcher(
        None, list(map(keys[0], left)), list(map(keys[0], right))
    ).get_opcodes():
        left_slice = left[slice(*bounds[:2])]
        right_slice = right[slice(*bounds[2:])]
        pairs += (
            zip(left_slice, right_slice)
            if opcode == "equal"
            else _align(left_slice, right_slice, keys[1:])
        )
    return pairs


def _find_tandem_repeat(pairs: list[tuple], side: int) -> tuple | None:
    """Return the node kinds of the shortest unmatched sequence on ``side`` that repeats an adjacent sequence."""
    side_pairs = [pair for pair in pairs if pair[side]]
    kinds = tuple(_node_kind(p[side]) for p in side_pairs)
    is_unmatched = [p[1 - side] is None for p in side_pairs]
    for size in range(1, LONGEST_UNIT + 1):
        for start in range(len(side_pairs) - 2 * size + 1):
            middle, end = start + size, start + 2 * size
            if (
                kinds[start:middle] == kinds[middle:end]
                and sum(is_unmatched[start:end]) >= size
            ):
                return (
                    kinds[start][1:]
                    if size == 1 and kinds[start][0] == REPEAT
                    else kinds[start:middle]
                )
    return None


def _collapse_repeats(nodes: Sequence[Node], unit: tuple) -> Generator:
    """Collapse consecutive occurrences of the node kinds in ``unit`` into a single repeated group."""
    kinds = tuple(map(_node_kind, nodes))
    collapsed, pos = [], 0
    while pos < len(nodes):
        repetitions = []
        while True:
            if kinds[pos : pos + len(unit)] == unit:
                segment = nodes[pos : pos + len(unit)]
                is_optional = all(node.optional for node in segment)
                body = (
                    (segment[0]._replace(optional=False),)
                    if len(unit) == 1
                    else tuple(segment)
                )
                repetitions.append(
                    Node(
                        REPEAT, (), is_optional, max(node.pages for node in segment)
                    ).holding(body)
                )
                pos += len(unit)
            elif kinds[pos : pos + 1] == ((REPEAT, *unit),):
                repetitions.append(nodes[pos])
                pos += 1
            else:
                break
        if repetitions:
            collapsed.append(repetitions[0])
            for repetition in repetitions[1:]:
                collapsed[-1] = yield _generalise(
                    collapsed[-1], repetition, _merge_repetitions
                )
        else:
            collapsed.append(nodes[pos])
            pos += 1
    return collapsed
