"""Highlighted excerpts of the text that a search matched."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat_ws,
    exists,
    flatten,
    greatest,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from feedsift.functions.arrays import bind_once, constant
from feedsift.functions.tokens import fold, extract_separators, extract_raw_tokens
from feedsift.search.conditions import Condition, Leaf
from feedsift.search.positions import find_occurrences, positions_from_tokens

# Default excerpt length, highlight delimiters and truncation marker.
EXCERPT_TOKENS = 32
HIT_OPEN = "["
HIT_CLOSE = "]"
ELLIPSIS = "..."


def snippet(
    condition: Condition, field: str = "body", length: int = EXCERPT_TOKENS
) -> Column:
    """Build an excerpt of a document's ``field`` as ``struct<hit_count, excerpt_tokens, matched_text>``.

    A hit is an occurrence of a non-negated query phrase that satisfies any start-of-field or proximity
    constraint. The excerpt is the window of ``length`` tokens with the most distinct phrases, with
    ties broken by hit count and then by earliest position. It preserves the original text and
    starts at the first token if the field has no hits.
    """
    text = col(field)
    leaves = dict.fromkeys(
        leaf
        for leaf in condition.leaves(negated=False)
        if leaf.can_match and field in leaf.fields
    )
    phrases = list(dict.fromkeys(phrase for leaf in leaves for phrase in leaf.phrases))

    def find_hits(normalized_tokens: Column) -> Column:
        occurrences = find_occurrences(
            constant(phrases, "array<string>"), positions_from_tokens(normalized_tokens)
        )
        if any(leaf.initial or len(leaf.phrases) > 1 for leaf in leaves):
            return bind_once(
                occurrences,
                lambda spans: _filter_matching_spans(spans, leaves, phrases),
            )
        return occurrences

    def build_excerpt(raw_tokens: Column, hits: Column) -> Column:
        token_count = least(size(raw_tokens), lit(length))
        start = greatest(
            least(
                _find_excerpt_start(hits, length, len(phrases)),
                size(raw_tokens) - token_count,
            ),
            lit(0),
        )
        rendered = bind_once(
            start,
            lambda offset: _render_excerpt(
                text, raw_tokens, hits, offset, offset + token_count
            ),
        )
        return struct(
            size(hits).alias("hit_count"),
            token_count.alias("excerpt_tokens"),
            when(text.isNotNull(), rendered).alias("matched_text"),
        )

    def build_from_tokens(raw_tokens: Column) -> Column:
        return bind_once(
            bind_once(transform(raw_tokens, fold), find_hits),
            lambda hits: build_excerpt(raw_tokens, hits),
        )

    return bind_once(extract_raw_tokens(text), build_from_tokens)


def _filter_matching_spans(
    spans: Column, leaves: Iterable[Leaf], phrases: Sequence[str]
) -> Column:
    """Return the spans that contribute to a match of at least one of the ``leaves``."""
    phrase_ids = {phrase: phrase_id for phrase_id, phrase in enumerate(phrases)}
    rules = [
        vars(leaf)
        | {"phrases": sorted({phrase_ids[phrase] for phrase in leaf.phrases})}
        for leaf in leaves
    ]

    def match_rule(rule: Column) -> Column:
        def precedes_within_distance(span: Column, last_span: Column) -> Column:
            return (span["start"] <= last_span["start"]) & (
                last_span["start"] - span["stop"] <= rule["distance"]
            )

        def filter_by_proximity(candidates: Column) -> Column:
            def completes_match(last_span: Column) -> Column:
                preceding = F.filter(
                    candidates, lambda span: precedes_within_distance(span, last_span)
                )
                return size(array_distinct(preceding["phrase"])) == size(
                    rule["phrases"]
                )

            def select_matched_spans(end_spans: Column) -> Column:
                return F.filter(
                    candidates,
                    lambda span: exists(
                        end_spans,
                        lambda last_span: precedes_within_distance(span, last_span),
                    ),
                )

            return when(size(rule["phrases"]) == 1, candidates).otherwise(
                bind_once(F.filter(candidates, completes_match), select_matched_spans)
            )

        def is_candidate(span: Column) -> Column:
            return array_contains(rule["phrases"], span["phrase"]) & (
                ~rule["initial"] | (span["start"] == 0)
            )

        return bind_once(F.filter(spans, is_candidate), filter_by_proximity)

    rule_type = "struct<phrases: array<int>, distance: int, initial: boolean>"
    spans_by_rule = transform(constant(rules, f"array<{rule_type}>"), match_rule)
    return sort_array(array_distinct(flatten(spans_by_rule)))


def _find_excerpt_start(hits: Column, length: int, phrase_count: int) -> Column:
    """Return the start of the highest-scoring window, centered on its hits, or 0 if there are no hits."""

    def evaluate_window(first_hit: Column, index: Column) -> Column:
        def score(window_hits: Column) -> Column:
            padding = coalesce(
                first_hit["start"] + length - array_max(window_hits["stop"]), lit(0)
            )
            return struct(
                size(array_distinct(window_hits["phrase"])).alias("phrases"),
                size(window_hits).alias("hits"),
                (-first_hit["start"]).alias("earliness"),
                (first_hit["start"] - shiftright(padding, 1)).alias("start"),
            )

        candidates = F.slice(hits, index + 1, length * phrase_count)
        return bind_once(
            F.filter(
                candidates, lambda hit: hit["stop"] <= first_hit["start"] + length
            ),
            score,
        )

    return coalesce(array_max(transform(hits, evaluate_window))["start"], lit(0))


def _render_excerpt(
    text: Column, raw_tokens: Column, hits: Column, start: Column, stop: Column
) -> Column:
    """Render the tokens in ``[start, stop)``, merging overlapping hits into a single highlight."""

    def render_tokens(visible_hits: Column) -> Column:
        def is_hit(position: Column) -> Column:
            return exists(
                visible_hits,
                lambda hit: (hit["start"] <= position) & (position < hit["stop"]),
            )

        def continues_highlight(position: Column) -> Column:
            within_hit = exists(
                visible_hits,
                lambda hit: (hit["start"] < position) & (position < hit["stop"]),
            )
            return (start < position) & (position < stop) & within_hit

        def render_token(separator: Column, index: Column) -> Column:
            position = start + index
            return concat_ws(
                "",
                when(index > 0, separator),
                when(is_hit(position) & ~continues_highlight(position), HIT_OPEN),
                raw_tokens[position],
                when(is_hit(position) & ~continues_highlight(position + 1), HIT_CLOSE),
            )

        return transform(
            F.slice(extract_separators(text), start + 1, stop - start), render_token
        )

    visible_hits = F.filter(
        hits, lambda hit: (hit["stop"] > start) & (hit["start"] < stop)
    )
    prefix = when(start > 0, ELLIPSIS)
    suffix = when(stop < size(raw_tokens), ELLIPSIS)
    return concat_ws("", prefix, bind_once(visible_hits, render_tokens), suffix)
