"""Deduplication and upserts for exact duplicates and multiple versions of the same key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

from daymill.operators.hot_keys import transform_with_skew_handling
from daymill.operators.joins import JoinCandidates, lookup_join, sparse_join
from daymill.operators.partitioning import cores
from daymill.session import limit, materialize


def get_latest_versions(
    df: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols``. Null versions sort as oldest."""
    latest_row = max_by(struct(*df.columns), struct(*version_cols))
    return df.groupBy(key).agg(latest_row.alias("_row")).select("_row.*")


def upsert_rows(
    target_df: DataFrame,
    updates_df: DataFrame,
    key: str,
    regroup_by: str | None = None,
    candidates: JoinCandidates | None = None,
) -> DataFrame:
    """Upsert the materialized ``updates_df`` into ``target_df``, replacing all rows with a matching key.

    Most unmatched target rows are not shuffled. If they are clustered by a column, pass it as ``regroup_by``
    to cluster the remaining rows the same way. Pass ``candidates`` if the rows that may be replaced are already known.
    """
    unchanged_df = sparse_join(
        target_df, updates_df.select(key), [key], "left_anti", regroup_by, candidates
    )
    upserts_df = updates_df.hint("rebalance", regroup_by) if regroup_by else updates_df
    return unchanged_df.select(*target_df.columns).unionByName(
        upserts_df.select(*target_df.columns)
    )


def deduplicate_with_counts(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows, adding ``copies`` (occurrences of the row) and ``id_versions`` (distinct rows per non-null key).

    Full rows are shuffled once: by key, or by all columns for hot keys.
    """

    def count_copies(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*df.columns).agg(count("*").alias("copies"))

    def deduplicate_default(subset_df: DataFrame) -> DataFrame:
        return count_copies(subset_df.repartition(key)).withColumn(
            "id_versions", count("*").over(Window.partitionBy(key))
        )

    def deduplicate_hot_keys(subset_df: DataFrame) -> DataFrame:
        versions_df = materialize(count_copies(subset_df))
        return lookup_join(
            versions_df,
            versions_df.groupBy(key).agg(count("*").alias("id_versions")),
            [key],
        )

    return transform_with_skew_handling(
        df, [key], deduplicate_default, deduplicate_hot_keys
    )


def number_duplicates(
    df: DataFrame, output_col: str, subtract_df: DataFrame | None = None
) -> DataFrame:
    """Number identical rows from 1, after removing one copy for each matching row in ``subtract_df``.

    Duplicates are counted and then regenerated with ``explode``, which avoids a skewed window. A row with
    very many copies is regenerated in chunks that are distributed across the cluster.
    """
    chunk_size = limit(df.sparkSession, "hotKeyRows")
    weighted_df = df.withColumn("_copies", lit(1))
    if subtract_df is not None:
        weighted_df = weighted_df.union(subtract_df.select(*df.columns, lit(-1)))
    counts_df = (
        weighted_df.groupBy(*df.columns)
        .agg(F.sum("_copies").alias("_copies"))
        .filter("_copies > 0")
    )
    chunks_df = counts_df.withColumn(
        "_from", explode(sequence(lit(1), "_copies", lit(chunk_size)))
    )
    extra_chunks_df = chunks_df.filter("_from > 1").repartition(cores(df.sparkSession))
    copy_numbers = sequence("_from", least("_copies", col("_from") + chunk_size - 1))
    return (
        chunks_df.filter("_from = 1")
        .union(extra_chunks_df)
        .select(*df.columns, explode(copy_numbers).alias(output_col))
    )
