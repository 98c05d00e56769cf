"""Skew handling: detect hot keys that are too frequent for one task and process their rows separately."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from daymill.functions.literals import create_literal_df
from daymill.operators.columns import get_orderable_columns
from daymill.session import limit

MAX_HOT_KEYS = 10_000
MAX_SALTS = 4096
SALT_COLUMN = "_salt"

Transform = Callable[[DataFrame], DataFrame]


class HotKeys:
    """The keys of a table with more than ``spark.daymill.hotKeyRows`` rows; false if there are none.

    Finding them takes one pass over the key columns. Only the hashes of the ``MAX_HOT_KEYS``
    commonest are kept, which bounds what is broadcast. Any other key holds less than that fraction
    of the rows and takes the usual path, with the same result.

    If the table has been counted already, give the counts as ``rows`` and their column as ``counted_in``.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], counted_in: str | None = None
    ):
        rows_per_task = limit(rows.sparkSession, "hotKeyRows")
        self._hash = xxhash64(*keys).alias("_key_hash")
        row_count = F.sum(counted_in) if counted_in else F.count("*")
        counts_df = (
            rows.groupBy(self._hash)
            .agg(row_count.alias("count"))
            .filter(col("count") > rows_per_task)
        )
        top_keys = counts_df.orderBy(desc("count"), "_key_hash").take(MAX_HOT_KEYS)
        salt_counts = [
            (key_hash, min(math.ceil(count / rows_per_task), MAX_SALTS))
            for key_hash, count in top_keys
        ]
        self._found = bool(salt_counts)
        self._table = broadcast(
            create_literal_df(
                rows.sparkSession, salt_counts, "_key_hash long, _salts int"
            )
        )

    def __bool__(self) -> bool:
        return self._found

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into non-hot-key rows and hot-key rows, in that order."""
        return self._join(rows, "left_anti"), self._join(rows, "left_semi")

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values.

        The salt combines a row hash, which spreads the rows of one input partition, with the
        partition ID, which separates identical rows. A retried task assigns the same salts.
        """
        hashed_df = rows.withColumn(
            SALT_COLUMN,
            F.hash(*get_orderable_columns(rows), lit(0)).cast("long")
            + spark_partition_id(),
        )
        return (
            self._with_salts(hashed_df)
            .withColumn(SALT_COLUMN, pmod(SALT_COLUMN, "_salts").cast("int"))
            .drop("_salts")
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt value of its key."""
        salt_values = explode(sequence(lit(0), col("_salts") - 1))
        return (
            self._with_salts(lookup_df)
            .withColumn(SALT_COLUMN, salt_values)
            .drop("_salts")
        )

    def _with_salts(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "left").fillna({"_salts": 1})

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        return (
            rows.select("*", self._hash)
            .join(self._table, "_key_hash", how)
            .drop("_key_hash")
        )


def transform_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    default_transform: Transform,
    hot_key_transform: Transform,
) -> DataFrame:
    """Apply ``hot_key_transform`` to hot keys and ``default_transform`` to all other keys.

    Both must compute the same result per key, but ``default_transform`` may process a whole key in one
    task. Only hot-key rows incur the extra shuffles that keep ``hot_key_transform`` parallel.
    """
    hot_keys = HotKeys(rows, keys)
    if not hot_keys:
        return default_transform(rows)
    non_hot_df, hot_df = hot_keys.split(rows)
    return default_transform(non_hot_df).unionByName(hot_key_transform(hot_df))
