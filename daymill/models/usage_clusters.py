"""K-means clustering of stations by hourly departure profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    sqrt,
    when,
    zip_with,
)

from daymill.functions.days import utc_hour
from daymill.session import materialize

HOURS = range(24)


def build_hourly_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Return ``total_trips`` and ``profile`` (share per UTC hour) for stations with at least ``min_trips`` rides."""
    rides = trips.select(
        col("start_station_id").alias("station_id"),
        utc_hour("start_date").alias("hour"),
    ).dropna()
    profile = array(*[count_if(col("hour") == hour) / count("*") for hour in HOURS])
    profiles = rides.groupBy("station_id").agg(
        count("*").alias("total_trips"), profile.alias("profile")
    )
    return profiles.filter(col("total_trips") >= min_trips)


def cluster_stations(
    profiles: DataFrame, num_clusters: int = 3, seed: int = 0
) -> DataFrame:
    """Assign each station a ``cluster_id`` and compute its ``distance`` to the cluster centroid.

    Returns fewer than ``num_clusters`` clusters only if there are fewer distinct profiles. Any cluster
    that k-means leaves empty is assigned the profile farthest from its current centroid.
    """
    profiles = materialize(profiles)
    assignments = profiles.withColumn("cluster_id", lit(0))
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters > 1:
        training_data = profiles.withColumn("features", array_to_vector("profile"))
        model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id").fit(
            training_data
        )
        assignments = model.transform(training_data).drop("features")
        cluster_sizes = dict(enumerate(model.summary.clusterSizes))
        for cluster_id in range(num_clusters):
            if not cluster_sizes.get(cluster_id):
                assignments = _reassign_farthest_profile(assignments, cluster_id)
    return _with_centroid_distance(assignments).select(
        "station_id", "total_trips", "cluster_id", "distance"
    )


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    mean_profile = array(*[avg(col("profile")[hour]) for hour in HOURS])
    centroids = assignments.groupBy("cluster_id").agg(mean_profile.alias("mean"))
    squared_diffs = zip_with("profile", "mean", lambda x, mean: (x - mean) * (x - mean))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: one row per cluster, regardless of the number of stations.
    return assignments.join(broadcast(centroids), "cluster_id").withColumn(
        "distance", distance
    )


def _reassign_farthest_profile(assignments: DataFrame, cluster_id: int) -> DataFrame:
    farthest = (
        _with_centroid_distance(assignments)
        .filter(col("distance") > 1e-12)
        .orderBy(desc("distance"), "station_id")
        .first()
    )
    if farthest is None:
        return assignments
    new_cluster_id = when(
        col("profile") == lit(farthest.profile), cluster_id
    ).otherwise(col("cluster_id"))
    return assignments.withColumn("cluster_id", new_cluster_id)
