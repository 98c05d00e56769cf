"""Replay a stored table through a streaming job to rebuild its state or to test it."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    percentile_approx,
)
from pyspark.sql.streaming import StreamingQuery

from daymill.session import make_scratch_path
from daymill.sources.folders import list_dir, move_into
from daymill.sources.landed import create_file_stream_reader
from daymill.streaming.batches import StreamConfig


def replay(
    df: DataFrame,
    job: Callable[[DataFrame, StreamConfig], StreamingQuery],
    deliveries: int = 3,
) -> None:
    """Feed ``df`` to ``job`` as a file stream, in stored order, split into up to ``deliveries`` chunks.

    The job stops after each chunk and restarts from its checkpoint for the next.
    """
    spark = df.sparkSession
    scratch_dir = make_scratch_path(spark, "replay")
    staging_dir = f"{scratch_dir}/pending"
    source_dir = f"{scratch_dir}/inbox"
    row_id = monotonically_increasing_id()
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    upper_bounds = df.select(row_id.alias("at")).agg(
        percentile_approx("at", quantiles)
    ).first()[0] or [0]
    chunk_index = sum(
        ((col("delivery") > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
    chunked_df = df.withColumn("delivery", row_id).withColumn("delivery", chunk_index)
    chunked_df.write.partitionBy("delivery").parquet(staging_dir)
    if not (
        partitions := [
            name
            for name in list_dir(spark, staging_dir)
            if name.startswith("delivery=")
        ]
    ):
        df.write.parquet(f"{staging_dir}/delivery=0")
    for partition in sorted(partitions, key=len) or ["delivery=0"]:
        move_into(spark, [f"{staging_dir}/{partition}"], source_dir)
        stream_df = (
            create_file_stream_reader(spark)
            .schema(df.schema)
            .parquet(source_dir, recursiveFileLookup=True)
        )
        job(stream_df, StreamConfig(f"{scratch_dir}/progress")).awaitTermination()
