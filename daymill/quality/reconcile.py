"""Reconciliation checks between datasets that should match.

The datasets are unioned and aggregated once instead of joined. This makes key comparison null-safe
and avoids join fan-out on keys that are frequent on both sides.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    unix_seconds,
    when,
)

from daymill.functions.days import day_end, is_on_or_after
from daymill.operators.joins import lookup_join
from daymill.operators.tally import sum_by_key
from daymill.plans.late_trips import get_latest_deliveries
from daymill.plans.markers import parse_marker_notifications
from daymill.plans.star_schema import FACT_KEY, filter_dated_trips
from daymill.plans.warehouse import Warehouse


def find_stale_station_days(trips: DataFrame, late_trips: DataFrame) -> DataFrame:
    """Return station days whose loaded trip count or duration differs from the source after late deliveries."""
    latest_deliveries = get_latest_deliveries(late_trips)
    corrected_ids = late_trips.select(
        "trip_id", lit(True).alias("corrected")
    ).distinct()
    is_current = col("corrected").isNull()
    loaded = lookup_join(
        filter_dated_trips(trips), corrected_ids, ["trip_id"], "left"
    ).select(
        *FACT_KEY,
        lit(1).alias("loaded_trips"),
        when(is_current, 1).alias("source_trips"),
        col("duration_sec").alias("loaded_duration_sec"),
        when(is_current, col("duration_sec")).alias("source_duration_sec"),
    )
    late_arrivals = filter_dated_trips(latest_deliveries).select(
        *FACT_KEY,
        lit(1).alias("source_trips"),
        col("duration_sec").alias("source_duration_sec"),
    )
    return sum_by_key(FACT_KEY, loaded, late_arrivals).filter(
        "loaded_trips != source_trips OR loaded_duration_sec != source_duration_sec"
    )


def reconcile_layers(warehouse: Warehouse, source: DataFrame) -> DataFrame:
    """Return daily trip counts for the source and each layer, with the first mismatched layer, if any, as ``behind``.

    Expired days are never flagged: their rows are deleted by design, and their mart totals are final.
    """
    layers = {
        "source": filter_dated_trips(source).withColumn("trips", lit(1)),
        "raw": warehouse.raw_trips.read().withColumn("trips", lit(1)),
        "fact": warehouse.fact.read().withColumnRenamed("total_trips", "trips"),
        "mart": warehouse.mart.read().withColumnRenamed("sum_total_trips", "trips"),
    }
    layer_counts = [
        df.select("trip_date", col("trips").alias(f"{layer}_trips"))
        for layer, df in layers.items()
    ]
    mismatches = [
        when(col(f"{prev}_trips") != col(f"{layer}_trips"), layer)
        for prev, layer in pairwise(layers)
    ]
    first_stale_layer = when(
        is_on_or_after("trip_date", warehouse.horizon()), coalesce(*mismatches)
    )
    return sum_by_key(["trip_date"], *layer_counts).withColumn(
        "behind", first_stale_layer
    )


def audit_dimension_join(
    stations: DataFrame, regions: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return each station id's row counts in stations, the dimension and trips, with its join status."""
    region_counts = regions.groupBy("region_id").agg(count("*").alias("dim_rows"))
    station_rows = stations.join(region_counts, "region_id", "left").select(
        "station_id", lit(1).alias("station_rows"), "dim_rows"
    )
    trip_rows = trips.select(
        col("start_station_id").alias("station_id"), lit(1).alias("trip_rows")
    )
    status = (
        when(col("station_rows") == 0, "unknown_station")
        .when(col("dim_rows") == 0, "dropped")
        .when(col("dim_rows") == 1, "ok")
        .otherwise("multiplied")
    )
    return (
        sum_by_key(["station_id"], station_rows, trip_rows)
        .dropna(subset="station_id")
        .withColumn("status", status)
    )


def detect_index_drift(
    table: DataFrame, documents: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the combinations of ``fields`` whose row counts differ between a table and the indexed documents."""
    table_rows = table.select(*fields, lit(1).alias("table_rows"))
    index_docs = documents.select(*fields, lit(1).alias("index_docs"))
    status = (
        when(col("index_docs") == 0, "not_indexed")
        .when(col("table_rows") == 0, "only_indexed")
        .otherwise("count_differs")
    )
    return (
        sum_by_key(fields, table_rows, index_docs)
        .filter("table_rows != index_docs")
        .withColumn("status", status)
    )


def find_signal_gaps(trips: DataFrame, signal_objects: DataFrame) -> DataFrame:
    """Return the notification count and delay for each day with trips or a marker, flagging days missing either."""
    trip_counts = (
        filter_dated_trips(trips)
        .groupBy("trip_date")
        .agg(count("*").alias("trip_rows"))
    )
    notifications = (
        parse_marker_notifications(signal_objects)
        .groupBy(col("day").alias("trip_date"))
        .agg(
            count_distinct("created_at").alias("announcements"),
            F.min("created_at").alias("first_ready_at"),
        )
    )
    days = trip_counts.join(notifications, "trip_date", "full").fillna(
        0, ["trip_rows", "announcements"]
    )
    status = (
        when(col("announcements") == 0, "unannounced")
        .when(col("trip_rows") == 0, "no_data")
        .otherwise("ok")
    )
    delay = unix_seconds("first_ready_at") - unix_seconds(day_end("trip_date"))
    return days.withColumns({"delay_sec": delay, "status": status})
