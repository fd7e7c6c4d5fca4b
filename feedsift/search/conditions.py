"""Search conditions, composed with ``&``, ``|`` and ``-`` in the style of Spark columns::

((term("ai") | phrase("artificial intelligence")) & prefix("mod").within("title")) - term("chip")
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import TypeVar

from feedsift.errors import InvalidRequestError
from feedsift.functions.tokens import tokenize_string
from feedsift.sources.tables import SEARCH_FIELDS

DEFAULT_NEAR_DISTANCE = 10
PREFIX_WILDCARD = "*"

Result = TypeVar("Result")


class Condition:
    """A predicate on a search document's title, author, feed name and body.

    Non-leaf conditions store their children in ``parts``. Nesting is unbounded, so all traversals are iterative.
    """

    def __and__(self, other: Condition) -> Condition:
        return all_of(self, other)

    def __or__(self, other: Condition) -> Condition:
        return any_of(self, other)

    def __sub__(self, other: Condition) -> Condition:
        return Without((self, other))

    def within(self, *fields: str) -> Condition:
        """Restrict matching to the given fields. Nested restrictions intersect."""
        return self.limited_to(_validate_fields(fields))

    def outside(self, *fields: str) -> Condition:
        """Exclude the given fields from matching."""
        return self.limited_to(set(SEARCH_FIELDS) - _validate_fields(fields))

    def limited_to(self, fields: set[str]) -> Condition:
        """Return a copy of this condition with every leaf restricted to ``fields``."""
        return self.fold(
            lambda leaf: replace(
                leaf, fields=tuple(field for field in leaf.fields if field in fields)
            ),
            lambda node, parts: type(node)(tuple(parts)),
        )

    def leaves(self, *, negated: bool = True) -> Iterator[Leaf]:
        """Yield the leaf predicates, skipping negated ones if ``negated`` is False."""
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, Leaf):
                yield node
            else:
                stack += (
                    node.parts[:1]
                    if isinstance(node, Without) and not negated
                    else node.parts[::-1]
                )

    def fold(
        self,
        leaf_fn: Callable[[Leaf], Result],
        merge_fn: Callable[[Condition, list[Result]], Result],
    ) -> Result:
        """Fold the tree bottom-up; ``merge_fn`` receives a node and the results of its children."""
        results, stack = [], [(self, False)]
        while stack:
            node, children_visited = stack.pop()
            if isinstance(node, Leaf):
                results.append(leaf_fn(node))
            elif children_visited:
                results[-len(node.parts) :] = [
                    merge_fn(node, results[-len(node.parts) :])
                ]
            else:
                stack += [
                    (node, True),
                    *[(part, False) for part in reversed(node.parts)],
                ]
        return results[0]


@dataclass(frozen=True)
class Leaf(Condition):
    """Matches when all phrases occur in one of ``fields``, at most ``distance`` tokens apart.

    A phrase is a string of space-separated tokens; a trailing ``*`` makes a token a prefix match.
    With ``initial``, the phrase must be at the start of the field. An empty phrase never matches.
    """

    phrases: tuple[str, ...]
    distance: int = 0
    initial: bool = False
    fields: tuple[str, ...] = SEARCH_FIELDS

    @property
    def can_match(self) -> bool:
        """Whether this predicate is satisfiable."""
        return bool(self.fields and self.phrases and all(self.phrases))

    @property
    def words(self) -> list[str]:
        """The tokens and prefixes of all the phrases."""
        return " ".join(self.phrases).split()


@dataclass(frozen=True)
class CompoundCondition(Condition):
    """Conditions combined with a single Boolean operator."""

    parts: tuple[Condition, ...]

    @classmethod
    def of(cls, conditions: Iterable[Condition]) -> Condition:
        """Combine conditions, flattening nested uses of the same operator."""
        parts = [
            part
            for cond in conditions
            for part in (cond.parts if isinstance(cond, cls) else [cond])
        ]
        if not parts:
            raise InvalidRequestError("At least one condition is needed")
        return parts[0] if len(parts) == 1 else cls(tuple(parts))


class AllOf(CompoundCondition):
    """Logical AND: every child must match, not necessarily in the same field."""


class AnyOf(CompoundCondition):
    """Logical OR: at least one child must match."""


@dataclass(frozen=True)
class Without(Condition):
    """Logical AND NOT: the first child must match and the second must not."""

    parts: tuple[Condition, Condition]

    def __sub__(self, other: Condition) -> Condition:
        included, excluded = self.parts
        return Without((included, excluded | other))


def _validate_fields(fields: Iterable[str]) -> set[str]:
    unknown = set(fields) - set(SEARCH_FIELDS)
    if unknown:
        raise InvalidRequestError(
            f"Unknown search fields {sorted(unknown)}; choose from {SEARCH_FIELDS}"
        )
    return set(fields)


def as_phrase(text: str, *, open_ended: bool = False) -> str:
    """Normalize ``text`` to space-separated tokens, marking the last as a prefix if ``open_ended``."""
    normalized = " ".join(tokenize_string(text))
    return normalized + PREFIX_WILDCARD if normalized and open_ended else normalized


def phrase(text: str) -> Condition:
    """Match the tokens of ``text`` consecutively within one field."""
    return Leaf((as_phrase(text),))


def term(word: str) -> Condition:
    """Match ``word`` as a whole token, ignoring case and Latin accents."""
    return phrase(word)


def prefix(text: str) -> Condition:
    """Match like :func:`phrase`, treating the last token as a prefix."""
    return Leaf((as_phrase(text, open_ended=True),))


def starts(text: str) -> Condition:
    """Match the tokens of ``text`` at the start of a field."""
    return Leaf((as_phrase(text),), initial=True)


def near(*texts: str, distance: int = DEFAULT_NEAR_DISTANCE) -> Condition:
    """Match all phrases in one field, in any order, with at most ``distance`` tokens from first to last."""
    if distance < 0:
        raise InvalidRequestError("The distance cannot be negative")
    return Leaf(tuple(map(as_phrase, texts)), distance)


def all_of(*conditions: Condition) -> Condition:
    """Require every condition to match; equivalent to combining them with ``&``."""
    return AllOf.of(conditions)


def any_of(*conditions: Condition) -> Condition:
    """Require at least one condition to match; equivalent to combining them with ``|``."""
    return AnyOf.of(conditions)
