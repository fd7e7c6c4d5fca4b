"""Array expressions with no built-in Spark equivalent."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    explode,
    from_json,
    get,
    inline,
    length,
    lit,
    transform,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``func``.

    Spark otherwise re-evaluates an expression at every reference, and once per element when it is
    referenced inside an array lambda.
    """
    return get(transform(array(value), func), 0)


def evaluate_once(value: Column, name: str) -> Column:
    """Select an expensive ``value`` as a column that Spark cannot inline into downstream filters or projections."""
    return explode(array(value)).alias(name)


def expand_struct(struct: Column) -> Column:
    """Expand a struct's fields into columns. As with :func:`evaluate_once`, it is evaluated once per row."""
    return inline(array(struct))


def constant(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of type ``data_type``, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def indices_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indices of the elements that satisfy ``predicate``, in ascending order."""
    return array_compact(
        transform(values, lambda value, index: when(predicate(value), index))
    )


def longest_string(strings: Column | str) -> Column:
    """Return the longest string in an array, breaking ties by taking the last in code point order."""
    return array_max(
        transform(strings, lambda text: F.struct(length(text), text.alias("text")))
    )["text"]


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true for the row."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )
