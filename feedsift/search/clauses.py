"""Represent searches in disjunctive normal form (DNF) for batch evaluation.

A search is an array of ``struct<all_of, none_of>`` clauses. It matches if any clause has all of its
``all_of`` predicates true and none of its ``none_of`` predicates. Each predicate (``test``) is a string:

* a phrase, as space-separated tokens;
* any other leaf condition, as a JSON object;
* ``feed:<name>``, ``status:<name>`` or ``is:<name>``, an article metadata tag;
* ``group:<digest>``, a reference to the ``formula`` of a search too complex to expand to DNF.
"""

import hashlib
import json
import math
from itertools import chain, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from feedsift.errors import SearchSyntaxError
from feedsift.functions.arrays import expand_struct
from feedsift.functions.tokens import tokens
from feedsift.operators.filters import STATUS_FLAGS
from feedsift.search import formulas
from feedsift.search.conditions import AllOf, AnyOf, Condition, Leaf
from feedsift.search.syntax import parse_keywords

# A condition that would expand to more clauses than this is evaluated as a formula instead.
MAX_EXPANDED_CLAUSES = 32

STATUS_TAG = "status:"
FEED_TAG = "feed:"

_PREDICATES_TYPE = pa.list_(pa.string())
_CLAUSES_TYPE = pa.list_(
    pa.struct([("all_of", _PREDICATES_TYPE), ("none_of", _PREDICATES_TYPE)])
)
_FORMULA_TYPE = pa.struct(
    [
        ("name", pa.string()),
        ("tests", _PREDICATES_TYPE),
        ("steps", pa.list_(pa.int32())),
    ]
)
_PARSE_RESULT_TYPE = pa.struct(
    [("clauses", _CLAUSES_TYPE), ("formula", _FORMULA_TYPE), ("error", pa.string())]
)


def _build_clause(all_of: Column, none_of: Column) -> Column:
    return struct(all_of.alias("all_of"), none_of.alias("none_of"))


def normalize_clauses(clauses: Column) -> Column:
    """Tokenize, deduplicate and sort clauses of raw phrases so that equivalent searches compare equal.

    Unsatisfiable clauses are dropped.
    """

    def normalize_phrases(phrases: Column) -> Column:
        tokenized = transform(
            coalesce(phrases, array()), lambda text: array_join(tokens(text), " ")
        )
        return sort_array(array_distinct(tokenized))

    def build_if_satisfiable(phrase_lists: Column) -> Column:
        all_of = get(phrase_lists, 0)
        none_of = get(phrase_lists, 1)
        return when(
            array_min(all_of) != "", _build_clause(all_of, array_remove(none_of, ""))
        )

    normalized = transform(
        clauses,
        lambda c: transform(array(c["all_of"], c["none_of"]), normalize_phrases),
    )
    return sort_array(
        array_distinct(array_compact(transform(normalized, build_if_satisfiable)))
    )


def status_tag(status: Column) -> Column:
    """Return the tag predicate for a status filter, or null if the value applies no filter."""
    return when(status.isin(*STATUS_FLAGS), concat(lit(STATUS_TAG), status))


def feed_tag(feed: Column) -> Column:
    """Return the tag predicate for a feed name, or null if the name is null or empty."""
    return when(feed != "", concat(lit(FEED_TAG), feed))


def add_required_tags(clauses: Column, *tags: Column) -> Column:
    """Append the non-null ``tags`` to each clause's ``all_of``."""
    required = array_compact(array(*tags).cast("array<string>"))
    return transform(
        clauses, lambda c: _build_clause(concat(c["all_of"], required), c["none_of"])
    )


def only(tag: str) -> Column:
    """Build a search that requires a single tag."""
    return array(_build_clause(lit([tag]), array().cast("array<string>")))


def is_text_predicate(test: Column) -> Column:
    """Return whether ``test`` is a text predicate rather than a tag or group."""
    return test.startswith("{") | ~test.contains(":")


def words_in(test: str) -> list[str]:
    """Return a predicate's words and prefixes, or an empty list for a tag or group."""
    if test.startswith("{"):
        return Leaf(**json.loads(test)).words
    return [] if ":" in test else test.split()


def parse_leaf_predicates(predicates: DataFrame) -> DataFrame:
    """Parse each text predicate in ``test`` into leaf attributes and ``words``. Null ``fields`` means all fields."""
    parsed_leaf = when(
        col("test").startswith("{"), from_json("test", formulas.LEAF_TYPE)
    )
    return (
        predicates.select("test", expand_struct(parsed_leaf))
        .withColumn("phrases", coalesce("phrases", array("test")))
        .fillna({"distance": 0, "initial": False})
        .withColumn("words", split(array_join("phrases", " "), " "))
    )


def parse_keywords_column(keywords: Column, *, basic: bool = False) -> Column:
    """Parse raw keywords into ``struct<clauses, formula, error>``. Null input returns null."""

    def parse(text: str) -> dict:
        try:
            return _serialize_condition(parse_keywords(text, basic=basic))
        except SearchSyntaxError as error:
            return {"error": str(error)}

    @arrow_udf(from_arrow_type(_PARSE_RESULT_TYPE))
    def parse_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        return pa.array(
            map(parse, encoded.dictionary.to_pylist()), _PARSE_RESULT_TYPE
        ).take(encoded.indices)

    return parse_batch(keywords)


class _Clause(NamedTuple):
    all_of: tuple[str, ...] = ()
    none_of: tuple[str, ...] = ()

    def escapes(self) -> list["_Clause"]:
        """Return the negation of this clause in DNF, using De Morgan's laws."""
        return [_Clause(none_of=(test,)) for test in self.all_of] + [
            _Clause((test,)) for test in self.none_of
        ]


def _serialize_condition(condition: Condition) -> dict:
    """Serialize a condition as DNF clauses, falling back to a single clause that references a formula."""
    dnf = condition.fold(
        lambda leaf: [_Clause((_serialize_leaf(leaf),))] if leaf.can_match else [],
        _expand_to_dnf,
    )
    if dnf is not None:
        return {"clauses": dnf}
    leaves, (steps,) = formulas.compile_conditions([condition])
    predicates = list(map(_serialize_leaf, leaves))
    name = (
        f"group:{hashlib.sha256(json.dumps([predicates, steps]).encode()).hexdigest()}"
    )
    return {"clauses": [_Clause((name,))], "formula": (name, predicates, steps)}


def _expand_to_dnf(
    node: Condition, parts: list[list[_Clause] | None]
) -> list[_Clause] | None:
    """Combine the DNF clauses of a node's children, or return None if the expansion is too large."""
    if None in parts:
        return None
    if isinstance(node, AnyOf):
        return [clause for part in parts for clause in part]
    factors = (
        parts
        if isinstance(node, AllOf)
        else [parts[0], *[excluded.escapes() for excluded in parts[1]]]
    )
    if math.prod(map(len, factors)) > MAX_EXPANDED_CLAUSES:
        return None
    return [
        _Clause(*[tuple(chain(*predicates)) for predicates in zip(*combo)])
        for combo in product(*factors)
    ]


def _serialize_leaf(leaf: Leaf) -> str:
    is_plain_phrase = leaf == Leaf(leaf.phrases[:1])
    return leaf.phrases[0] if is_plain_phrase else json.dumps(vars(leaf))
