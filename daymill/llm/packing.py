"""Pack document pieces (token chunks) into training sequences of near-equal length."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from daymill.llm.differencing import fill_window_gaps, pack_into_windows
from daymill.llm.ragged import Ragged, to_binary_array, lengths_to_offsets, encode_utf8
from daymill.llm.token_ids import ID_TYPE
from daymill.session import materialize_as_table

# A sequence id is the partition id followed by a per-partition counter of this many bits.
_SEQUENCE_ID_BITS = 32


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = 4096,
    pool_pieces: int = 2000,
    min_gap: int | None = None,
) -> DataFrame:
    """Bin-pack pieces whose ``length`` is at most ``capacity``, adding ``sequence_id`` and ``offset``.

    The input is materialized, and each task packs its partition in pools of ``pool_pieces`` using
    Karmarkar-Karp differencing. This avoids shuffling tokens, keeps the work per pool independent of corpus
    size, and makes task retries deterministic. Pieces within a sequence are contiguous from offset 0;
    sequence ids are unique but not consecutive.

    Packing whole pieces can require a lot of padding, for example when many are just over half a sequence
    long. If ``min_gap`` is set, pieces are split to fill gaps of at least that many tokens, as long as this
    reduces the sequence count. Padding is then below ``min_gap`` per sequence plus one sequence per pool.
    Each part becomes a row with its own ``start``, ``length`` and ``ids`` (columns from ``tokenize_and_chunk``).

    Every token is packed exactly once, including those in duplicate rows, and a null length counts as 0.
    Empty input gives empty output. Existing ``sequence_id`` and ``offset`` columns are overwritten, and
    other columns are passed through.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << _SEQUENCE_ID_BITS
        for pool in _iter_pools(batches, pool_pieces):
            lengths = pool["length"].fill_null(0).to_numpy().astype(np.int64)
            window_ids = pack_into_windows(lengths, capacity)
            if min_gap is not None:
                row_indices, part_offsets, lengths, window_ids = fill_window_gaps(
                    lengths, window_ids, capacity, min_gap
                )
                pool = _parts(pool, row_indices, part_offsets, lengths)
            packed = pool.append_column("sequence_id", pa.array(base_id + window_ids))
            yield from packed.append_column(
                "offset", pa.array(_compute_window_offsets(window_ids, lengths))
            ).to_batches()
            base_id += window_ids.max() + 1

    materialized_df = materialize_as_table(
        pieces_df.drop("sequence_id", "offset"), "pieces"
    )
    new_fields = [StructField(name, LongType()) for name in ("sequence_id", "offset")]
    # Coalesce so that files too small to fill a pool share a task.
    coalesced_df = materialized_df.coalesce(
        max(1, math.ceil(materialized_df.count() / pool_pieces))
    )
    return coalesced_df.mapInArrow(
        pack_partition, StructType([*materialized_df.schema, *new_fields])
    )


def _iter_pools(
    batches: Iterator[pa.RecordBatch], pool_size: int
) -> Iterator[pa.Table]:
    buffered_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered_batches, batch])
        while len(table) >= pool_size:
            yield table[:pool_size]
            table = table[pool_size:]
        buffered_batches = table.to_batches() if len(table) else []
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _parts(
    pool: pa.Table,
    row_indices: np.ndarray,
    part_offsets: np.ndarray,
    lengths: np.ndarray,
) -> pa.Table:
    """Split pieces into one row per part. Order is preserved, so ``ids`` reuses the same bytes with new offsets."""
    ids = Ragged(
        encode_utf8(pool["ids"].combine_chunks()).values,
        lengths_to_offsets(lengths) * ID_TYPE.itemsize,
    )
    overrides = {
        "start": pool["start"].to_numpy()[row_indices] + part_offsets,
        "length": lengths,
        "ids": to_binary_array(ids),
    }
    columns = {
        name: overrides[name] if name in overrides else pool[name].take(row_indices)
        for name in pool.column_names
    }
    return pa.table(columns).cast(pool.schema)


def _compute_window_offsets(window_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(window_ids, kind="stable")
    prefix_sums = lengths_to_offsets(lengths[order])
    offsets = np.empty_like(lengths)
    offsets[order] = (
        prefix_sums[:-1]
        - prefix_sums[np.searchsorted(window_ids[order], window_ids[order])]
    )
    return offsets


def assemble_sequences(
    packed_df: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into sequences, returning ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``ids``.

    Each sequence is padded to ``capacity`` with ``pad_id``, unless its length is a power of two.
    """
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )
