"""Route metrics and graph analytics for the station network."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
)

from daymill.operators.graph import connected_components, page_rank
from daymill.operators.hot_keys import transform_with_skew_handling
from daymill.operators.joins import lookup_join
from daymill.operators.medians import compute_counts_and_medians
from daymill.operators.ordering import number_rows, split_index, with_lag
from daymill.session import limit, materialize

ROUTE_KEYS = ["start_station_id", "end_station_id"]


def aggregate_routes(trips: DataFrame) -> DataFrame:
    """Compute trip count, share of origin trips, reverse trip count and median duration per directed route."""
    route_stats = compute_counts_and_medians(
        trips.dropna(subset=ROUTE_KEYS), ROUTE_KEYS, "duration_sec"
    )
    routes = materialize(
        route_stats.toDF(*ROUTE_KEYS, "total_trips", "median_duration_sec")
    )
    origin_totals = routes.groupBy("start_station_id").agg(
        F.sum("total_trips").alias("origin_trips")
    )
    reverse_routes = routes.select(*reversed(ROUTE_KEYS), "total_trips").toDF(
        *ROUTE_KEYS, "reverse_trips"
    )
    return (
        lookup_join(routes, origin_totals, ["start_station_id"])
        .join(reverse_routes, ROUTE_KEYS, "left")
        .select(
            *ROUTE_KEYS,
            "total_trips",
            (col("total_trips") / col("origin_trips")).alias("origin_share"),
            coalesce("reverse_trips", lit(0)).alias("reverse_trips"),
            "median_duration_sec",
        )
    )


def find_relocations(trips: DataFrame) -> DataFrame:
    """Count relocations per station pair, where a bike's start station differs from its previous end station."""
    sort_keys = ["start_date", "trip_id", *ROUTE_KEYS]
    order_by = [col(name).asc_nulls_last() for name in sort_keys]

    def lag_by_bike(df: DataFrame) -> DataFrame:
        previous_end_station = lag("end_station_id").over(
            Window.partitionBy("bike_number").orderBy(*order_by)
        )
        return (
            df.repartition("bike_number")
            .distinct()
            .withColumn("from_station_id", previous_end_station)
        )

    def lag_in_chunks(df: DataFrame) -> DataFrame:
        numbered = number_rows(df.distinct(), ["bike_number", *order_by])
        chunk_id, _ = split_index(
            col(numbered.index), limit(df.sparkSession, "hotKeyRows")
        )
        lagged_trips = with_lag(
            numbered.rows,
            "bike_number",
            order_by,
            chunk_id,
            "end_station_id",
            "from_station_id",
        )
        return lagged_trips.drop(numbered.index)

    valid_trips = trips.dropna(subset=["bike_number", "start_date"]).select(
        "bike_number", *sort_keys
    )
    lagged_trips = transform_with_skew_handling(
        valid_trips, ["bike_number"], lag_by_bike, lag_in_chunks
    )
    return (
        lagged_trips.filter(col("from_station_id") != col("start_station_id"))
        .groupBy("from_station_id", col("start_station_id").alias("to_station_id"))
        .agg(
            count("*").alias("moves"),
            count_distinct("bike_number").alias("bikes"),
            F.max("start_date").alias("last_seen_at"),
        )
    )


def find_station_components(trips: DataFrame) -> DataFrame:
    """Return each station with its connected component's id (the lowest station id) and size."""
    nodes, edges = _build_station_graph(trips)
    components = connected_components(nodes, edges.select(*ROUTE_KEYS).toDF("a", "b"))
    return components.toDF("station_id", "component_id", "component_size")


def compute_station_pagerank(
    trips: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each station's PageRank, weighted by trip count, to estimate where bikes accumulate."""
    nodes, edges = _build_station_graph(trips)
    return page_rank(
        nodes, edges.toDF("node", "target", "weight"), iterations, damping
    ).toDF("station_id", "score")


def _build_station_graph(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return nodes (distinct stations) and edges (trip counts per route with non-null endpoints) in one scan."""
    edges = materialize(trips.groupBy(*ROUTE_KEYS).count())
    return (
        edges.select(explode(array(*ROUTE_KEYS)).alias("node")).dropna().distinct(),
        edges.dropna(),
    )
