"""Match the text predicates of a batch of searches in a single pass over the text.

Predicates are joined to the text on an n-gram: a few consecutive tokens, or one prefix. This avoids joining
a common word like "the" to every phrase that contains it. A word, prefix or short phrase is its own
n-gram. Any other predicate is joined on its longest n-gram, then verified against the surrounding tokens.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    split,
    substring,
    when,
    xxhash64,
)

from feedsift.functions.arrays import evaluate_once, longest_string
from feedsift.plans.bloom import BloomFilter
from feedsift.plans.checkpoints import materialize, materialize_with_metrics
from feedsift.search.conditions import PREFIX_WILDCARD
from feedsift.search.positions import positions_from_tokens, matches_proximity

GRAM_WORDS = 5
BROADCAST_BYTES = 128 * 1024 * 1024

_LONGEST_FIELD = 2**30 - 1

# At each word start, capture the word if it is a prefix, otherwise the n-gram of whole words within its phrase.
_GRAM_AT_EACH_WORD = (
    rf"(?<![^ |])(?=([^ |*]++\*|[^ |*]++(?: [^ |*]++(?!\*)){{0,{GRAM_WORDS - 1}}}))"
)


def passes(leaves: DataFrame, fields: DataFrame) -> DataFrame:
    """Return ``search_id, test`` pairs where the ``tokens`` of a row in ``fields`` match one of the ``leaves``.

    Additional document-level columns are passed through.
    """
    doc_cols = fields.drop("field", "tokens").columns
    leaves, (count, size_in_bytes, ngram_sizes, prefix_lengths, needs_verification) = (
        materialize_with_metrics(
            _with_anchor_ngrams(leaves),
            F.count("*"),
            expr("coalesce(sum(5 * octet_length(test) + 200), 0)"),
            expr("array_union(collect_set(size(gram)), array(1))"),
            expr("collect_set(length(stem))"),
            expr("bool_or(not is_gram)"),
        )
    )
    # Spark's size estimates do not account for explode, so choose the join strategy explicitly.
    can_broadcast = size_in_bytes <= BROADCAST_BYTES
    # Avoid shuffling the full token array with every n-gram: materialize the tokens and rejoin them afterwards.
    needs_token_rejoin = needs_verification and not can_broadcast
    fields = materialize(fields) if needs_token_rejoin else fields
    ngrams = _with_ngram_hashes(fields, ngram_sizes, prefix_lengths)
    if not can_broadcast:
        # Each token yields about a dozen n-grams and very few match, so prefilter them before the shuffle.
        ngrams = BloomFilter.of(
            leaves.selectExpr("xxhash64(gram) as gram_hash"), count
        ).screen(ngrams, "gram_hash")
    candidates = _join_on_ngrams(
        ngrams, leaves.hint("broadcast" if can_broadcast else "merge"), max(ngram_sizes)
    )
    if needs_token_rejoin:
        candidates = candidates.drop("tokens").join(fields, [*doc_cols, "field"])
    return (
        _verify_candidates(candidates, doc_cols) if needs_verification else candidates
    ).select(*doc_cols, "test")


def token_prefixes(token_col: str, lengths: Sequence[int]) -> list[Column]:
    """Return the token's prefix of each length with the wildcard appended, or null if the token is too short."""
    wildcard = lit(PREFIX_WILDCARD)
    return [
        when(length(token_col) >= n, concat(substring(token_col, 1, n), wildcard))
        for n in lengths
    ]


def _with_anchor_ngrams(leaves: DataFrame) -> DataFrame:
    """Add each leaf's anchor n-gram (``gram``) and the columns needed to verify candidate matches.

    ``stem`` is set for prefix anchors. A match lies within ``reach`` tokens of the anchor and
    includes the ``companion`` word, if any.
    """
    ngrams = regexp_extract_all(array_join("phrases", "|"), lit(_GRAM_AT_EACH_WORD), 1)
    return leaves.withColumn("gram", split(longest_string(ngrams), " ")).selectExpr(
        "*",
        "test = array_join(gram, ' ') as is_gram",
        "nullif(rtrim('*', gram[0]), gram[0]) as stem",
        f"int(least(bigint(distance) + size(words) - 1, {_LONGEST_FIELD})) as reach",
        "get(filter(array_except(words, gram), word -> not endswith(word, '*')), 0) as companion",
    )


def _with_ngram_hashes(
    fields: DataFrame, ngram_sizes: Sequence[int], prefix_lengths: Sequence[int]
) -> DataFrame:
    """Explode each field into one row per n-gram, with its start ``position`` and ``gram_hash``."""
    token_cols = [f"token_{offset}" for offset in range(max(ngram_sizes))]
    lookahead_cols = list(enumerate(token_cols))[1:]
    positions = fields.selectExpr(
        "*", "posexplode(tokens) as (position, token_0)"
    ).selectExpr(
        "*",
        *[
            f"get(tokens, position + {offset}) as {token_col}"
            for offset, token_col in lookahead_cols
        ],
    )
    hashes = [xxhash64(*token_cols[:size]) for size in ngram_sizes]
    hashes += map(xxhash64, token_prefixes("token_0", prefix_lengths))
    return positions.withColumn("gram_hash", explode(array(*hashes)))


def _join_on_ngrams(
    ngrams: DataFrame, leaves: DataFrame, max_ngram_size: int
) -> DataFrame:
    """Join each token position to the leaves whose anchor n-gram starts there.

    The join key is a hash, which is much cheaper to compute than the n-gram string. Tokens are
    compared only when the hashes match, to rule out collisions.
    """
    join_conditions = [
        "gram_hash = xxhash64(gram)",
        "if(stem is null, token_0 = gram[0], startswith(token_0, stem))",
        *[
            f"(size(gram) <= {offset} or token_{offset} = get(gram, {offset}))"
            for offset in range(1, max_ngram_size)
        ],
    ]
    return ngrams.join(leaves, expr(" and ".join(join_conditions)))


def _verify_candidates(candidates: DataFrame, doc_cols: Sequence[str]) -> DataFrame:
    """Filter candidates to those that satisfy their full predicate.

    Cheap checks in codegen handle field restrictions, start-of-field matches and two-word proximity. For
    other predicates, only a short token slice is passed to the full check outside codegen.
    """
    token_window = "slice(tokens, greatest(position - reach, 0) + 1, least(position, reach) + 1 + reach)"
    prefilter = f"""(fields is null or array_contains(fields, field))
        and (not initial or position <= size(words) - size(gram))
        and (companion is null or array_contains({token_window}, companion))"""
    verified = "size(words) = size(gram) or (size(words) = 2 and size(phrases) = 2 and companion is not null)"
    args = col("rest")
    match = matches_proximity(
        args["phrases"],
        args["distance"],
        args["initial"],
        positions_from_tokens(args["nearby"]),
    )
    return (
        candidates.filter(f"if(is_gram, true, {prefilter})")
        .selectExpr(
            "*",
            f"if({verified}, null, struct({token_window} as nearby, phrases, distance, initial)) as rest",
        )
        .select(*doc_cols, "test", evaluate_once(args.isNull() | match, "passes"))
        .filter("passes")
    )
