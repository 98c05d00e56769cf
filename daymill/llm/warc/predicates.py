"""Convert Spark's pushed-down filters to predicates on a single header value."""

import operator
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import datasource as spark_filters

_COMPARISON_OPERATORS = {
    spark_filters.EqualTo: operator.eq,
    spark_filters.GreaterThan: operator.gt,
    spark_filters.GreaterThanOrEqual: operator.ge,
    spark_filters.LessThan: operator.lt,
    spark_filters.LessThanOrEqual: operator.le,
    spark_filters.StringStartsWith: str.startswith,
    spark_filters.StringEndsWith: str.endswith,
    spark_filters.StringContains: operator.contains,
    spark_filters.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
}


class Predicate(NamedTuple):
    """A single-column predicate that follows SQL three-valued logic (True, False or None)."""

    column: str
    test: Callable[[Any], bool | None]


def filter_to_predicate(pushed_filter: spark_filters.Filter) -> Predicate | None:
    """Convert a filter to a predicate, or return None if it is unsupported and Spark must evaluate it."""
    match pushed_filter:
        case spark_filters.Not(child) if inner := filter_to_predicate(child):
            return Predicate(
                inner.column,
                lambda value: (
                    None if (result := inner.test(value)) is None else not result
                ),
            )
        case spark_filters.IsNull((column,)):
            return Predicate(column, lambda value: value is None)
        case spark_filters.IsNotNull((column,)):
            return Predicate(column, lambda value: value is not None)
        case spark_filters.EqualNullSafe((column,), expected):
            return Predicate(column, lambda value: value == expected)
    if (compare := _COMPARISON_OPERATORS.get(type(pushed_filter))) and len(
        pushed_filter.attribute
    ) == 1:
        return Predicate(
            pushed_filter.attribute[0],
            lambda value: (
                None if value is None else compare(value, pushed_filter.value)
            ),
        )
    return None
