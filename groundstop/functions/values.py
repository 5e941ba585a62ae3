"""Column helpers for numbers, strings and null handling."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnull,
    lit,
    rint,
    when,
)

# Number formats used in the delivered files. Surrounding spaces are allowed.
INTEGER_PATTERN = r" *+[+-]?+\d++ *+"
DECIMAL_PATTERN = r" *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def parse_decimal(text: Column) -> Column:
    """Parse a string as a double; null if it is malformed or not finite."""
    return when(matches(text, DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def to_int_half_even(value: Column | str) -> Column:
    """Round to the nearest integer, ties to even; null for NaN or 32-bit overflow."""
    return rint(value).try_cast("int")


def is_non_empty(col_name: str) -> Column:
    """Return whether a string column is neither null nor empty."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def any_null(col_names: Iterable[str]) -> Column:
    """Return whether any of the named columns is null."""
    return any_of(isnull(col_name) for col_name in col_names)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum one or more columns; null if any of them is null."""
    return reduce(operator.add, columns)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def bucketize(
    value: Column, upper_bounds: Mapping[str, float], overflow_label: str
) -> Column:
    """Return the first bucket whose upper bound exceeds the value; ``unknown`` for null."""
    bucket = when(value.isNull(), "unknown")
    for label, bound in upper_bounds.items():
        bucket = bucket.when(value < bound, label)
    return bucket.otherwise(overflow_label)


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    return array_compact(
        array(*[when(cond, label) for label, cond in conditions.items()])
    )
