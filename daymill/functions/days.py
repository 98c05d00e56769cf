"""UTC date and time helpers, independent of the session and system time zones."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    replace,
    sequence,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

from daymill.functions.literals import create_literal_df

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
EPOCH = date(1970, 1, 1)


def to_time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the ``bucket_seconds``-wide bucket containing a timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. Unlike ``to_date``, this ignores the session time zone."""
    return date_from_unix_date(to_time_bucket(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(to_time_bucket(timestamp, HOUR_SECONDS), lit(24)).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(to_time_bucket(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def day_end(day: Column | str) -> Column:
    """Return the timestamp of the UTC midnight that ends ``day``."""
    return timestamp_seconds((unix_date(day).cast("long") + 1) * DAY_SECONDS)


def is_weekend(day: Column | str) -> Column:
    return weekday(day) >= 5


def day_key(day: Column) -> Column:
    """Format a date column as ``YYYYMMDD``."""
    return replace(day.cast("string"), lit("-"))


def day_stamp(day: date) -> str:
    """Format a date as ``YYYYMMDD`` for directory and table names."""
    return day.isoformat().replace("-", "")


def parse_day_key(key: Column) -> Column:
    """Parse a ``YYYYMMDD`` key as a date, returning null for malformed keys and invalid dates."""
    iso_date = concat_ws("-", key.substr(1, 4), key.substr(5, 2), key.substr(7, 2))
    return when(key.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def date_in_days(column: str, days: Collection[date | None]) -> Column:
    """Check whether a date column is in ``days``, using a predicate that allows partition pruning.

    Include ``None`` in ``days`` to match null dates. The result is never null.
    """
    sorted_days = sorted({day for day in days if day is not None})
    if not sorted_days:
        in_days = lit(False)
    elif _is_contiguous(sorted_days):
        in_days = col(column).between(sorted_days[0], sorted_days[-1])
    else:
        in_days = col(column).isin(sorted_days)
    return (
        col(column).isNull() | in_days
        if None in days
        else col(column).isNotNull() & in_days
    )


def is_on_or_after(column: str, day: date) -> Column:
    """Check whether a date column is on or after ``day``, which may be as early as ``date.min``."""
    return col(column) >= date_from_unix_date(lit((day - EPOCH).days))


def timestamp_in_days(column: str, days: Collection[date]) -> Column:
    """Check whether a timestamp column falls on one of ``days``, using a range that allows predicate pushdown."""
    sorted_days = sorted(set(days))
    if not sorted_days:
        return lit(False)
    start = timestamp_seconds(lit((sorted_days[0] - EPOCH).days * DAY_SECONDS))
    end = timestamp_seconds(lit(((sorted_days[-1] - EPOCH).days + 1) * DAY_SECONDS))
    in_range = (col(column) >= start) & (col(column) < end)
    return (
        in_range
        if _is_contiguous(sorted_days)
        else in_range & utc_day(column).isin(sorted_days)
    )


def _is_contiguous(sorted_days: list[date]) -> bool:
    return (sorted_days[-1] - sorted_days[0]).days + 1 == len(sorted_days)


def days_between(first: date, last: date) -> list[date]:
    """Return every date from ``first`` to ``last``, inclusive."""
    return [first + timedelta(offset) for offset in range((last - first).days + 1)]


def collect_distinct_days(df: DataFrame, day: Column | str) -> set[date | None]:
    """Collect the distinct values of a date column. The result is bounded by the date range, not the table size."""
    return {row[0] for row in df.select(day).distinct().collect()}


def collect_date_range(df: DataFrame, timestamp_col: str) -> list[date]:
    """Return every UTC date from the earliest to the latest timestamp, including dates with no rows."""
    first, last = df.agg(
        utc_day(F.min(timestamp_col)), utc_day(F.max(timestamp_col))
    ).first()
    return days_between(first, last) if first else []


def build_date_spine(df: DataFrame, day: str) -> DataFrame:
    """Build a date spine with one row per day from the minimum to the maximum of a date column."""
    bounds_df = df.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    offsets_df = bounds_df.select(
        "first", explode(sequence(lit(0), datediff("last", "first"))).alias("offset")
    )
    return offsets_df.select(date_add("first", col("offset")).alias(day))


def create_days_df(
    spark: SparkSession, days: Collection[date], column: str
) -> DataFrame:
    """Create a single-column DataFrame from a collection of dates."""
    return create_literal_df(spark, [(day,) for day in days], f"{column} date")
