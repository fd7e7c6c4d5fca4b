"""Column expressions that evaluate search conditions against word positions within a field.

Phrases are passed as an array of strings with space-separated words, so the same expressions
work for both a single search and a table of searches.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    array_repeat,
    endswith,
    flatten,
    get,
    isnull,
    lit,
    rtrim,
    size,
    sort_array,
    split,
    startswith,
    struct,
    transform,
    when,
)

from feedsift.functions.arrays import bind_once, indices_where
from feedsift.search.conditions import PREFIX_WILDCARD

WordPositions = Callable[[Column], Column]

_UNSEEN_POSITION = -(2**40)


def matches_word(token: Column, word: Column) -> Column:
    """Check whether ``token`` matches ``word`` exactly, or by prefix if ``word`` ends with the wildcard."""
    wildcard = lit(PREFIX_WILDCARD)
    return (token == word) | (
        endswith(word, wildcard) & startswith(token, rtrim(word, wildcard))
    )


def positions_from_tokens(tokens: Column) -> WordPositions:
    """Return a function that looks up a word's positions in an array of tokens."""
    return lambda word: indices_where(tokens, lambda token: matches_word(token, word))


def positions_from_postings(postings: Column) -> WordPositions:
    """Return a function that looks up a word's positions in one field's array of ``struct<term, positions>``."""
    return lambda word: flatten(
        F.filter(postings, lambda posting: matches_word(posting["term"], word))[
            "positions"
        ]
    )


def find_occurrences(phrases: Column, get_positions: WordPositions) -> Column:
    """Return phrase occurrences, sorted by position, as ``array<struct<start, stop, phrase>>``."""

    def get_candidate_starts(word: Column, offset: Column) -> Column:
        return transform(get_positions(word), lambda position: position - offset)

    def find_phrase_spans(phrase: Column, phrase_index: Column) -> Column:
        def build_spans(starts_by_word: Column) -> Column:
            starts = aggregate(starts_by_word, get(starts_by_word, 0), array_intersect)
            return transform(
                starts,
                lambda start: struct(start, start + size(starts_by_word), phrase_index),
            )

        return bind_once(
            transform(split(phrase, " "), get_candidate_starts), build_spans
        )

    spans = sort_array(flatten(transform(phrases, find_phrase_spans)))
    return spans.cast("array<struct<start: int, stop: int, phrase: int>>")


def matches_proximity(
    phrases: Column, distance: Column, anchored: Column, get_positions: WordPositions
) -> Column:
    """Check whether every phrase occurs with at most ``distance`` tokens between the first and the last.

    A single pass over the occurrences tracks each phrase's latest end position. The accumulator becomes
    null once all of them are within range, so the cost is linear however often words repeat.
    If ``anchored`` is true, only occurrences starting at the first token count.
    """

    def update_ends(ends: Column, hit: Column) -> Column:
        updated = transform(
            ends,
            lambda end, phrase_index: when(
                phrase_index == hit["phrase"], hit["stop"]
            ).otherwise(end),
        )
        return when(hit["start"] - array_min(updated) > distance, updated)

    hits = F.filter(
        find_occurrences(phrases, get_positions),
        lambda hit: ~anchored | (hit["start"] == 0),
    )
    return isnull(
        aggregate(hits, array_repeat(lit(_UNSEEN_POSITION), size(phrases)), update_ends)
    )
