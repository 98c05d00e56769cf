"""Rider segmentation and identity resolution for user documents."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    concat,
    count,
    count_distinct,
    explode,
    grouping_id,
    lit,
    trunc,
)

from daymill.functions.days import utc_day
from daymill.functions.literals import create_literal_df
from daymill.functions.text import normalise_label, normal_phrase
from daymill.operators.columns import compute_once
from daymill.operators.graph import connected_components
from daymill.operators.joins import lookup_join
from daymill.plans.star_schema import mean_duration

SEGMENT_COLUMNS = ["trip_month", "rider_type", "gender"]


def build_segment_rollup(trips: DataFrame) -> DataFrame:
    """Roll up trips, bikes and mean duration by month, rider type and gender, with subtotals at each ``depth``.

    Trips are pre-aggregated by segment and bike, so the rollup expands the aggregates instead of the raw rows.
    """
    per_bike = trips.groupBy(
        trunc(utc_day("start_date"), "month").alias("trip_month"),
        normalise_label("subscriber_type").alias("rider_type"),
        normalise_label("member_gender").alias("gender"),
        "bike_number",
    ).agg(
        count("*").alias("trips"),
        F.sum("duration_sec").alias("seconds"),
        count("duration_sec").alias("timed"),
    )
    # Add a zero-count placeholder row so Spark emits the grand total even for empty input.
    placeholder = create_literal_df(trips.sparkSession, [(0,)], "trips long")
    rollup = per_bike.unionByName(placeholder, allowMissingColumns=True).rollup(
        *SEGMENT_COLUMNS
    )
    totals = rollup.agg(
        (len(SEGMENT_COLUMNS) - bit_count(grouping_id())).alias("depth"),
        F.sum("trips").alias("total_trips"),
        count_distinct("bike_number").alias("bikes"),
        mean_duration(F.sum("seconds"), F.sum("timed")).alias("avg_duration_sec"),
    )
    filtered_totals = totals.filter("total_trips > 0 OR depth = 0")
    return filtered_totals.select(
        "depth", *SEGMENT_COLUMNS, "total_trips", "bikes", "avg_duration_sec"
    )


def resolve_identities(
    documents: DataFrame, fields: Sequence[str] = ("name", "street", "zip")
) -> DataFrame:
    """Transitively group documents that match on at least two of the normalised ``fields``.

    Each pair of field values forms a blocking key. Documents are linked only to the lowest id in their block,
    which connects the block with one edge per document instead of one per pair.
    """
    normalised = compute_once(
        documents.select("doc_id", *fields),
        **{field: normal_phrase(field) for field in fields},
    )
    # Newline is a safe delimiter because normalised values never contain one. A null value yields no blocking key.
    block_keys = [
        concat(lit(f"{i}\n"), a, lit("\n"), b)
        for i, (a, b) in enumerate(combinations(fields, 2))
    ]
    members = normalised.select(
        "doc_id", explode(array(*block_keys)).alias("block")
    ).dropna()
    blocks = (
        members.groupBy("block")
        .agg(F.min("doc_id").alias("anchor"), count("*").alias("size"))
        .filter("size > 1")
    )
    edges = (
        lookup_join(members, blocks.drop("size"), ["block"])
        .select("doc_id", "anchor")
        .toDF("a", "b")
    )
    return connected_components(documents.select("doc_id").toDF("node"), edges).toDF(
        "doc_id", "group_id", "group_size"
    )
