"""Lookup joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from daymill.functions.literals import is_in_values
from daymill.operators.hot_keys import SALT_COLUMN, HotKeys
from daymill.operators.membership import might_contain
from daymill.session import get_broadcast_threshold, materialize

MAX_IN_LIST_KEYS = 5000


class JoinCandidates(NamedTuple):
    """A non-null predicate selecting the rows that may match a lookup, and the hot keys among those rows."""

    condition: Column
    hot_keys: HotKeys


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured (not estimated) size of ``df`` is within the session's broadcast threshold."""
    row_bytes = lit(16 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if not isinstance(
            field.dataType, NumericType | BooleanType | DateType | TimestampType
        ):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= get_broadcast_threshold(df.sparkSession)


def build_pushdown_filter(lookup_df: DataFrame, *keys: str) -> Column:
    """Build a predicate that can be pushed down to a scan and keeps every row with a match in ``lookup_df``.

    Uses an IN list per key (strings or integers) if there are few distinct key combinations, and
    each key's min/max range otherwise.
    """
    key_rows = lookup_df.select(*keys).dropna().distinct().take(MAX_IN_LIST_KEYS + 1)
    if len(key_rows) > MAX_IN_LIST_KEYS:
        ranges = lookup_df.agg(*(array(F.min(key), F.max(key)) for key in keys)).first()
        return reduce(
            and_, (col(key).between(*bounds) for key, bounds in zip(keys, ranges))
        )
    return reduce(
        and_, (is_in_values(key, {row[key] for row in key_rows}) for key in keys)
    )


def build_join_prefilter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> Column:
    """Build a predicate that keeps every row of ``df`` with a match in ``lookup_df``, with few false positives.

    The predicate is always true if the join keys are not hash-compatible.
    """
    if not _keys_hash_compatible(df, lookup_df, keys):
        return lit(True)
    return might_contain(xxhash64(*keys), lookup_df.select(xxhash64(*keys)))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``df``. Pass ``hot_keys`` to skip hot-key detection."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot keep unmatched lookup rows: {how}")
    if hot_keys is None:
        hot_keys = HotKeys(df, keys)
    if not hot_keys:
        return df.join(lookup_df.hint("merge"), list(keys), how)
    return (
        hot_keys.scatter(df)
        .join(hot_keys.replicate(lookup_df).hint("merge"), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    fits: bool,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Broadcast ``lookup_df`` if ``fits`` (the result of ``fits_broadcast``) is true; otherwise use a salted join."""
    return (
        df.join(broadcast(lookup_df), list(keys), how)
        if fits
        else salted_join(df, lookup_df, keys, how, hot_keys)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Materialize ``lookup_df`` and join it, choosing the join strategy from its measured size.

    Adaptive query execution only learns a side's size after it has started shuffling both sides.
    Measuring first avoids shuffling ``df`` when the lookup is small.
    """
    lookup_df = materialize(lookup_df)
    return broadcast_or_salted_join(
        df, lookup_df, keys, how, fits=fits_broadcast(lookup_df), hot_keys=hot_keys
    )


def sparse_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    regroup_by: str | None = None,
    candidates: JoinCandidates | None = None,
) -> DataFrame:
    """Run a left or anti join against a materialized ``lookup_df`` that matches few rows of ``df``.

    If the lookup is too large to broadcast, only the rows that may match are shuffled. If ``regroup_by``
    is set, those rows are then rebalanced by that column and materialized.
    Pass ``candidates`` to skip the scans that identify them.
    """
    if how not in ("left", "left_anti"):
        raise ValueError(f"a sparse join keeps the rows without a partner: {how}")
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    if not _keys_hash_compatible(df, lookup_df, keys):
        return df.join(lookup_df.hint("merge"), list(keys), how)
    may_match, hot_keys = candidates or (
        build_join_prefilter(df, lookup_df, keys),
        None,
    )
    joined_df = salted_join(df.filter(may_match), lookup_df, keys, how, hot_keys)
    # Materialize because rebalancing precedes a write, which counts the rows first and would recompute the join.
    rebalanced_df = (
        materialize(joined_df.hint("rebalance", regroup_by))
        if regroup_by
        else joined_df
    )
    return rebalanced_df.unionByName(df.filter(~may_match), allowMissingColumns=True)


def _keys_hash_compatible(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> bool:
    return all(
        map(
            _is_hash_compatible, df.select(*keys).schema, lookup_df.select(*keys).schema
        )
    )


def _is_hash_compatible(own: StructField, other: StructField) -> bool:
    """Return whether equal values always have equal hashes. Mismatched types and collated strings may not."""
    hash_safe_types = IntegralType | DecimalType | DateType | TimestampType | BinaryType
    return own.dataType == other.dataType and (
        isinstance(own.dataType, hash_safe_types) or own.dataType == StringType()
    )
