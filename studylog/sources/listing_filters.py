"""Evaluate Spark data source filters on listing metadata to prune files before opening them."""

import operator
from datetime import UTC, datetime, timedelta

from pyspark.sql import datasource

from studylog.session import pickle_module_by_value

pickle_module_by_value(__name__)

_EPOCH = datetime.fromtimestamp(0, UTC)

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def get_filter_column(condition: datasource.Filter) -> str:
    """Return the name of the column that a filter references."""
    if isinstance(condition, datasource.Not):
        return get_filter_column(condition.child)
    return condition.attribute[0]


def may_match(condition: datasource.Filter, value: str | int | None) -> bool:
    """Return False only if the value cannot pass the filter. Timestamps are epoch microseconds."""
    return True in _evaluate_filter(condition, value)


def named_values(condition: datasource.Filter) -> set | None:
    """Return the non-null literals of an ``EqualTo`` or ``In`` filter, or None for any other."""
    match condition:
        case datasource.EqualTo(_, value):
            return {value} - {None}
        case datasource.In(_, values):
            return set(values) - {None}
    return None


def _evaluate_filter(
    condition: datasource.Filter, value: str | int | None
) -> set[bool]:
    """Return the possible boolean results: neither for SQL NULL, both for an unsupported filter."""
    match condition:
        case datasource.Not(child):
            return {not result for result in _evaluate_filter(child, value)}
        case datasource.IsNull():
            return {value is None}
        case datasource.IsNotNull():
            return {value is not None}
        case datasource.In(_, constants):
            return (
                set() if value is None else {value in map(_to_listing_value, constants)}
            )
    if not (compare := _COMPARISONS.get(type(condition))):
        return {True, False}
    constant = _to_listing_value(condition.value)
    return set() if None in (value, constant) else {compare(value, constant)}


def _to_listing_value(constant: object) -> object:
    if isinstance(constant, datetime):
        return (constant - _EPOCH) // timedelta(microseconds=1)
    return constant
