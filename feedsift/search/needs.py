"""Determine which index terms a search requires and which are selective enough for pruning."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

from feedsift.plans.lookups import MAX_PUSHDOWN_KEYS
from feedsift.search import clauses, formulas
from feedsift.search.conditions import Condition

# Limits on the number and total size of distinct searches collected to the driver to prune a lookup.
MAX_COLLECTED_SEARCHES = 1_000
MAX_COLLECTED_BYTES = 16 << 20


class SearchRequirement(NamedTuple):
    """The words in each leaf of a search, the ``steps`` of its formula and its result limit (``wanted``)."""

    leaf_words: Sequence[Sequence[str]]
    steps: Sequence[int]
    wanted: int = 1

    @classmethod
    def of_condition(cls, condition: Condition, limit: int = 1) -> Self:
        """Build the requirement for a single search condition."""
        leaves, (steps,) = formulas.compile_conditions([condition])
        return cls([leaf.words for leaf in leaves], steps, limit)

    def leads(self, posting_counts: Mapping[str, int]) -> set[str]:
        """Select lead terms with a low total posting count, such that every match contains at least one."""
        stack = []
        for step in self.steps:
            if step >= 0:
                words = self.leaf_words[step] if step < len(self.leaf_words) else ()
                stack.append(
                    min(
                        ((posting_counts.get(word, 0), [word]) for word in words),
                        default=(0, []),
                    )
                )
                continue
            right, left = stack.pop(), stack.pop()
            if step == formulas.OR:
                stack.append((left[0] + right[0], left[1] + right[1]))
            elif step == formulas.AND:
                stack.append(min(left, right))
            else:
                stack.append(left if step == formulas.EARLIER_ONLY else right)
        return set(stack[0][1])


def get_required_words(requirements: Iterable[SearchRequirement]) -> set[str]:
    """Return all words and prefixes referenced by ``requirements``."""
    return {
        word
        for requirement in requirements
        for words in requirement.leaf_words
        for word in words
    }


def collect_requirements(searches: DataFrame) -> list[SearchRequirement] | None:
    """Return one requirement per clause or formula in ``searches``, or None if the table is too large to collect."""
    columns = [
        name for name in ("clauses", "formula", "wanted") if name in searches.columns
    ]
    serialized = searches.select(to_json(struct(*columns)).alias("search")).distinct()
    count, size_bytes = serialized.agg(
        F.count("*"), F.sum(octet_length("search"))
    ).first()
    if count > MAX_COLLECTED_SEARCHES or (size_bytes or 0) > MAX_COLLECTED_BYTES:
        return None
    requirements = [
        requirement
        for (search,) in serialized.collect()
        for requirement in _extract_requirements(json.loads(search))
    ]
    return (
        requirements
        if len(get_required_words(requirements)) <= MAX_PUSHDOWN_KEYS
        else None
    )


def _extract_requirements(search: dict) -> list[SearchRequirement]:
    def extract_words(predicates: Iterable[str]) -> list[str]:
        return [
            word for predicate in predicates for word in clauses.words_in(predicate)
        ]

    limit = search.get("wanted", 1)
    if formula := search.get("formula"):
        return [
            SearchRequirement(
                list(map(clauses.words_in, formula["tests"])), formula["steps"], limit
            )
        ]
    steps = [0, 1, formulas.EARLIER_ONLY]
    return [
        SearchRequirement(
            [extract_words(clause["all_of"]), extract_words(clause["none_of"])],
            steps,
            limit,
        )
        for clause in search.get("clauses", [])
    ]
