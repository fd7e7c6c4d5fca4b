"""The text search interface and a full-scan implementation that needs no index."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat_ws,
    exists,
    explode,
    forall,
    inline,
    lit,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from feedsift.functions.arrays import bind_once, constant
from feedsift.functions.tokens import may_hold, tokens
from feedsift.plans.lookups import ScanFilter
from feedsift.search import formulas, grams
from feedsift.search.conditions import PREFIX_WILDCARD, Condition, Leaf
from feedsift.search.positions import positions_from_tokens, matches_proximity
from feedsift.sources.tables import SEARCH_FIELDS

_PROBES_TYPE = f"array<struct<leaf: {formulas.LEAF_TYPE}, texts: array<int>, needles: array<string>, suffices: boolean>>"
# Prefiltering on more words than this costs as much as tokenizing. Does not affect results.
MAX_PREFILTER_WORDS = 3

# Redistributes text rows with a ``search_id`` before predicate evaluation. May add columns.
DataFrameTransform = Callable[[DataFrame], DataFrame]


class SearchableText(ABC):
    """Interface for evaluating conditions against documents. All implementations return the same results."""

    docs: DataFrame

    def matching(self, condition: Condition) -> DataFrame:
        """Return the ids of the documents that match ``condition``."""
        return self.labelled({"match": condition}).drop("label")

    def matching_docs(self, condition: Condition) -> DataFrame:
        """Return the full documents that match ``condition``."""
        return self.docs.join(self.matching(condition), "search_id", "left_semi")

    def read_docs(self, scan_filter: ScanFilter) -> DataFrame:
        """Return the documents selected by ``scan_filter``."""
        return self.docs.filter(scan_filter.condition)

    def for_searches(self, searches: DataFrame) -> "SearchableText":
        """Return a view of this text that may omit data irrelevant to ``searches``."""
        return self

    @abstractmethod
    def labelled(self, conditions: Mapping[str, Condition]) -> DataFrame:
        """Evaluate all conditions in one pass, returning the document id and ``label`` of each match."""

    @abstractmethod
    def passes(
        self, leaves: DataFrame, redistribute: DataFrameTransform | None = None
    ) -> DataFrame:
        """Return ``search_id, test`` for each match between a document and a predicate in ``leaves``.

        The result may contain duplicates and includes any columns added by ``redistribute``.
        """


def field_tokens(
    docs: DataFrame, *keys: str, fields: Sequence[str] = SEARCH_FIELDS
) -> DataFrame:
    """Return one row per document and field, with the ``keys``, ``field`` and a ``tokens`` array."""

    def tokenize_field(name: Column, text: Column) -> Column:
        return struct(name.alias("field"), tokens(text).alias("tokens"))

    return docs.select(
        *keys, inline(zip_with(lit(list(fields)), array(*fields), tokenize_field))
    )


def all_tokens(fields: Sequence[str] = SEARCH_FIELDS) -> Column:
    """Tokenize several text columns into a single array."""
    return tokens(concat_ws(" ", *fields))


def matching_labels(conditions: Mapping[str, Condition]) -> Column:
    """Return the labels of the conditions that a document matches.

    Each field is tokenized at most once. The prefilter skips fields that contain no leaf's longest word.
    """
    leaves, programs = formulas.compile_conditions(conditions.values())
    used_fields = sorted({field for leaf in leaves for field in leaf.fields})
    probes = [_build_probe(leaf, used_fields) for leaf in leaves]
    match_fn = (
        _contains_substrings
        if all(probe["suffices"] for probe in probes)
        else _field_matches
    )
    prefilter_words = sorted({_longest_word(leaf) for leaf in leaves})

    def normalize_text(text: Column) -> Column:
        prefiltered = (
            when(may_hold(text, prefilter_words), text)
            if len(prefilter_words) <= MAX_PREFILTER_WORDS
            else text
        )
        return concat_ws(" ", lit(""), tokens(prefiltered), lit(""))

    def evaluate_probes(texts: Column) -> Column:
        def matches_any_field(probe: Column) -> Column:
            return exists(
                probe["texts"], lambda field_index: match_fn(texts[field_index], probe)
            )

        return transform(constant(probes, _PROBES_TYPE), matches_any_field)

    return formulas.labels_from_flags(
        dict(zip(conditions, programs)),
        bind_once(transform(array(*used_fields), normalize_text), evaluate_probes),
    )


def _longest_word(leaf: Leaf) -> str:
    return max(
        " ".join(leaf.phrases).replace(PREFIX_WILDCARD, " ").split(),
        key=len,
        default="",
    )


def _build_probe(leaf: Leaf, used_fields: Sequence[str]) -> dict:
    """Build the substring check for ``leaf``. ``suffices`` is true if no positional check is needed, as for most leaves."""
    return {
        "leaf": vars(leaf),
        "texts": [used_fields.index(field) for field in leaf.fields],
        "needles": [
            f" {phrase} ".partition(PREFIX_WILDCARD)[0] for phrase in leaf.phrases
        ],
        "suffices": len(leaf.phrases) == 1
        and PREFIX_WILDCARD not in leaf.phrases[0][:-1],
    }


def _contains_substrings(spaced: Column, probe: Column) -> Column:
    """Check for all of the probe's substrings. Each token in ``spaced`` must have a space on both sides."""

    def is_found(needle: Column) -> Column:
        return when(probe["leaf"]["initial"], spaced.startswith(needle)).otherwise(
            spaced.contains(needle)
        )

    return forall(probe["needles"], is_found)


def _field_matches(spaced: Column, probe: Column) -> Column:
    leaf = probe["leaf"]

    def matches_leaf(words: Column) -> Column:
        return matches_proximity(
            leaf["phrases"],
            leaf["distance"],
            leaf["initial"],
            positions_from_tokens(words),
        )

    return _contains_substrings(spaced, probe) & (
        probe["suffices"] | bind_once(split(trim(spaced), " "), matches_leaf)
    )


class ScannedText(SearchableText):
    """Tokenizes and matches documents during the scan, so that only ids are shuffled."""

    def __init__(self, docs: DataFrame, keys: Sequence[str] = ("search_id",)):
        self.docs = docs
        self._keys = list(keys)

    def matching_docs(self, condition: Condition) -> DataFrame:
        return self.docs.withColumn(
            "label", explode(matching_labels({"match": condition}))
        ).drop("label")

    def labelled(self, conditions: Mapping[str, Condition]) -> DataFrame:
        return self.docs.select(
            *self._keys, explode(matching_labels(conditions)).alias("label")
        )

    def passes(
        self, leaves: DataFrame, redistribute: DataFrameTransform | None = None
    ) -> DataFrame:
        docs = self.docs.select("search_id", *SEARCH_FIELDS)
        docs = redistribute(docs) if redistribute else docs
        return grams.passes(
            leaves, field_tokens(docs, *docs.drop(*SEARCH_FIELDS).columns)
        )
