"""Compile arbitrarily nested conditions into fixed-depth column expressions.

Each distinct leaf is evaluated once. The results are combined by a postfix program, stored as data
and evaluated on a stack by a single ``aggregate``. Each step is a leaf index or one of the opcodes
below. The deeper operand is always evaluated first, which keeps the stack depth below 64.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    expr,
    get,
    getbit,
    lit,
    shiftleft,
    shiftright,
    when,
)

from feedsift.functions import bitmaps
from feedsift.functions.arrays import bind_once, constant
from feedsift.search.conditions import AllOf, AnyOf, Condition, Leaf

LEAF_TYPE = "struct<phrases: array<string>, distance: int, initial: boolean, fields: array<string>>"

# An opcode is its truth table with a minus sign: bit ``2 * left + right`` is the result for those operands.
AND = -0b1000
OR = -0b1110
EARLIER_ONLY = -0b0100
LATER_ONLY = -0b0010


class _Program(NamedTuple):
    waiting: int
    steps: list[int]


def compile_conditions(
    conditions: Iterable[Condition],
) -> tuple[list[Leaf], list[list[int]]]:
    """Return the distinct satisfiable leaves and each condition's steps. Other leaves get an out-of-range index."""
    conditions = list(conditions)
    leaves = dict.fromkeys(
        leaf
        for condition in conditions
        for leaf in condition.leaves()
        if leaf.can_match
    )
    leaf_indices = {leaf: index for index, leaf in enumerate(leaves)}

    def compile_leaf(leaf: Leaf) -> _Program:
        return _Program(1, [leaf_indices.get(leaf, len(leaf_indices))])

    def compile_node(node: Condition, parts: list[_Program]) -> _Program:
        opcode = (
            AND
            if isinstance(node, AllOf)
            else OR if isinstance(node, AnyOf) else EARLIER_ONLY
        )
        return reduce(lambda left, right: _combine_programs(left, right, opcode), parts)

    return list(leaves), [
        condition.fold(compile_leaf, compile_node).steps for condition in conditions
    ]


def _combine_programs(left: _Program, right: _Program, opcode: int) -> _Program:
    if right.waiting > left.waiting:
        left, right, opcode = (
            right,
            left,
            LATER_ONLY if opcode == EARLIER_ONLY else opcode,
        )
    left.steps.extend([*right.steps, opcode])
    return _Program(max(left.waiting, right.waiting + 1), left.steps)


def labels_from_flags(programs: Mapping[str, list[int]], flags: Column) -> Column:
    """Return the labels of the programs that evaluate to true for a row, given its array of leaf results."""
    rows = [{"label": label, "steps": steps} for label, steps in programs.items()]
    programs_col = constant(rows, "array<struct<label: string, steps: array<int>>>")

    def get_matching_labels(leaf_results: Column) -> Column:
        # The stack is packed into the bits of one long, with the top in the least significant bit.
        def run_step(stack: Column, step: Column) -> Column:
            pushed = shiftleft(stack, 1) + get(leaf_results, step).eqNullSafe(
                True
            ).cast("int")
            result = getbit(-step, stack.bitwiseAND(3).cast("int"))
            return when(step >= 0, pushed).otherwise(
                shiftleft(shiftright(stack, 2), 1) + result
            )

        return F.filter(
            programs_col,
            lambda p: aggregate(p["steps"], lit(0).cast("long"), run_step) == 1,
        )["label"]

    return bind_once(flags, get_matching_labels)


def bitmap_from_leaves(steps: str, leaf_bitmaps: str) -> Column:
    """Return the bitmap of a block's rows that match a program, given a map from leaf index to block bitmap."""
    combined = f"""zip_with(waiting[1], waiting[0], (earlier, later) -> case step
        when {AND} then earlier & later when {OR} then earlier | later
        when {EARLIER_ONLY} then earlier & ~later else later & ~earlier end)"""
    leaf_bitmap = f"coalesce(try_element_at({leaf_bitmaps}, step), array_repeat(0L, {bitmaps.WORDS}))"
    return expr(
        f"""aggregate({steps}, cast(array() as array<array<bigint>>), (waiting, step) ->
        if(step >= 0, array({leaf_bitmap}) || waiting, array({combined}) || slice(waiting, 3, 64)))[0]"""
    )
