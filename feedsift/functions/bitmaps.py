"""Bitmap encoding for sets of row numbers, so that one joined row represents a whole block of articles.

A set is stored as a table of ``(block, bits)`` rows. ``bits`` is a fixed-length ``array<bigint>``
with one bit per row number in the block. Spark's built-in bitmap functions cannot negate a bitmap
or list its members, and use 4 KB even for a term that occurs only once.

Arguments are column names. Aggregates operate on one 64-bit word at a time, so that Spark can use
code-generated hash aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    flatten,
    getbit,
    sequence,
    transform,
    when,
)

WORDS = 16
BLOCK_SIZE = WORDS * 64


def _map_bitmap_words(template: str) -> Column:
    return expr(
        f"array({', '.join(template.format(word=index) for index in range(WORDS))})"
    )


def block_index(number: str) -> Column:
    """Return the index of the block containing a non-negative row number."""
    return expr(f"{number} div {BLOCK_SIZE}")


def bitmap_agg(number: str) -> Column:
    """Aggregate a group's row numbers into a bitmap. They must all belong to the same block."""
    bit_mask = f"shiftleft(1L, int({number} & 63))"
    return _map_bitmap_words(
        f"bit_or(if((shiftright({number}, 6) & {WORDS - 1}) = {{word}}, {bit_mask}, 0L))"
    )


def union(bits: str, *, skip: str = "false") -> Column:
    """Aggregate a group's bitmaps with bitwise OR, ignoring rows where ``skip`` is true."""
    return _map_bitmap_words(f"bit_or(if({skip}, 0L, {bits}[{{word}}]))")


def intersection(bits: str, *, skip: str = "false", invert: str = "false") -> Column:
    """Aggregate a group's bitmaps with bitwise AND.

    Rows where ``skip`` is true are ignored, and rows where ``invert`` is true are subtracted from the result.
    """
    return _map_bitmap_words(
        f"bit_and(if({skip}, -1L, {bits}[{{word}}] ^ if({invert}, -1L, 0L)))"
    )


def size(bits: str) -> Column:
    """Count the set bits in a bitmap."""
    return expr(" + ".join(f"bit_count({bits}[{index}])" for index in range(WORDS)))


def members(block: str, bits: str) -> Column:
    """Decode a block's bitmap into an ascending array of row numbers."""

    def decode_word(word: Column, index: Column) -> Column:
        start = col(block) * BLOCK_SIZE + index * 64
        row_numbers = F.filter(
            sequence(start, start + 63), lambda _, bit: getbit(word, bit) == 1
        )
        return when(word != 0, row_numbers).otherwise(array())

    return flatten(transform(bits, decode_word))
