"""Cross-station analysis by geographic proximity and climate similarity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.aqi import is_poor
from airshed.functions.clock import hour_start, utc_date
from airshed.operators.components import connected_components
from airshed.operators.joins import join_lookup
from airshed.operators.proximity import find_nearby
from airshed.operators.series import history_points, plausible_points
from airshed.schema import FEATURES
from airshed.sources.workspace import materialize

NEARBY_KM = 25.0
DEFAULT_NUM_CLUSTERS = 5

_DIGITS_PER_SIZE = 4
_KMEANS_SEED = 42
_KMEANS_MAX_ITERATIONS = 100

# Relative tolerance below which differences between station means are treated as floating-point error.
_CONSTANT_TOLERANCE = 1e-12


def compare_with_neighbours(
    history: DataFrame, stations: DataFrame, radius_km: float = NEARBY_KM
) -> DataFrame:
    """Compare each listed station's hourly PM2.5 with the mean of its neighbours.

    A high `ratio` suggests a local source or a faulty feed, while a ratio near 1 suggests regional smog. Sums are
    pre-aggregated and joined between linked station groups, which avoids an all-pairs join in dense areas.
    """
    hourly_means = (
        plausible_points(history)
        .groupBy("station_id", hour_start(F.col("time_epoch")).alias("hour_start"))
        .agg(F.avg("pm2_5").alias("mean_pm2_5"))
    )
    members, links = find_nearby(stations, radius_km)
    member_means = materialize(hourly_means.join(members, "station_id"))

    # Each station is included in its own neighbourhood sum and must be subtracted. Values are summed per magnitude
    # bucket so an extreme value from a faulty feed cannot cause catastrophic cancellation.
    magnitude_bucket = F.floor(
        F.log10(F.greatest("mean_pm2_5", F.lit(1.0))) / _DIGITS_PER_SIZE
    )
    group_sums = member_means.groupBy(
        F.col("group").alias("other_group"),
        "hour_start",
        magnitude_bucket.alias("size"),
    ).agg(F.count("*").alias("stations"), F.sum("mean_pm2_5").alias("dust"))
    neighbourhood_sums = materialize(
        links.join(group_sums, "other_group")
        .groupBy("group", "hour_start", "size")
        .agg(F.sum("stations").alias("stations"), F.sum("dust").alias("dust"))
    )
    in_bucket = F.col("size") == magnitude_bucket
    bucket_sum, other_sum = (
        F.sum(F.when(mask, F.col("dust")).otherwise(0.0))
        for mask in (in_bucket, ~in_bucket)
    )
    neighbour_count = F.sum("stations") - 1
    return (
        join_lookup(
            member_means, neighbourhood_sums, ["group", "hour_start"], ["station_id"]
        )
        .groupBy("station_id", "hour_start", "mean_pm2_5")
        .agg(
            neighbour_count.alias("neighbours"),
            F.try_divide(
                bucket_sum - F.col("mean_pm2_5") + other_sum, neighbour_count
            ).alias("neighbour_pm2_5"),
        )
        .withColumn("ratio", F.try_divide("mean_pm2_5", "neighbour_pm2_5"))
    )


def find_pollution_zones(
    history: DataFrame, stations: DataFrame, radius_km: float = NEARBY_KM
) -> DataFrame:
    """Find zones per UTC date as connected components of nearby listed stations with Poor or Very Poor air.

    Each zone is identified by its lowest `station_id`, so one regional event raises a single warning.
    """
    polluted = materialize(
        history_points(history)
        .filter(is_poor(F.col("aqi")))
        .select(utc_date(F.col("time_epoch")).alias("obs_date"), "station_id")
        .distinct()
        .join(stations, "station_id", "semi")
    )
    members, links = find_nearby(stations, radius_km)
    polluted_members = materialize(polluted.join(members, "station_id"))
    representatives = materialize(
        polluted_members.groupBy("obs_date", "group").agg(
            F.min("station_id").alias("node")
        )
    )

    # All polluted stations in two linked groups are connected, so it is enough to add an edge between the groups'
    # representatives (lowest station ID) and from each representative to the rest of its group.
    targets = representatives.toDF("obs_date", "other_group", "other")
    group_edges = materialize(
        representatives.join(links, "group").join(targets, ["obs_date", "other_group"])
    )
    linked_representatives = group_edges.select("obs_date", "group", "node").distinct()
    member_edges = join_lookup(
        polluted_members, linked_representatives, ["obs_date", "group"], ["station_id"]
    )
    member_edges = member_edges.withColumnRenamed("station_id", "other")
    edge_cols = ["obs_date", "node", "other"]
    components = connected_components(
        group_edges.select(*edge_cols).union(member_edges.select(*edge_cols)),
        ["obs_date"],
    )

    zone_key = ["obs_date", "component"]
    assigned = materialize(
        polluted.join(
            components.withColumnRenamed("node", "station_id"),
            ["obs_date", "station_id"],
            "left",
        ).withColumn("component", F.coalesce("component", "station_id"))
    )
    zones = assigned.groupBy(*zone_key).agg(
        F.min("station_id").alias("zone_id"), F.count("*").alias("zone_size")
    )
    return join_lookup(assigned, zones, zone_key, ["station_id"]).select(
        "obs_date", "station_id", "zone_id", "zone_size"
    )


def cluster_stations(
    history: DataFrame, num_clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Cluster stations by climate and pollution with k-means, so similar stations can be compared.

    A station's `profile` holds its feature means, standardised across stations. Each cluster is identified by
    its lowest `station_id`, and `distance` is the Euclidean distance to the cluster centroid.
    """
    profiles = _build_station_profiles(history)
    k = profiles.select("profile").distinct().limit(num_clusters).count()
    assigned = profiles.withColumn("cluster", F.lit(0))
    if k > 1:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(
            k=k,
            seed=_KMEANS_SEED,
            maxIter=_KMEANS_MAX_ITERATIONS,
            predictionCol="cluster",
        )
        model = kmeans.fit(vectors)
        assigned = model.transform(vectors).drop("features")
        # k-means may leave clusters empty. For each, seed a new cluster with the profile farthest from its centroid.
        for offset in range(k - sum(size > 0 for size in model.summary.clusterSizes)):
            outlier = (
                _describe_clusters(assigned)
                .agg(F.max_by("profile", "distance"))
                .first()[0]
            )
            updated_cluster = F.when(
                F.col("profile") == F.lit(outlier), k + offset
            ).otherwise(F.col("cluster"))
            assigned = assigned.withColumn("cluster", updated_cluster)
    return _describe_clusters(assigned)


def _build_station_profiles(history: DataFrame) -> DataFrame:
    means = materialize(
        plausible_points(history)
        .groupBy("station_id")
        .agg(
            F.count("*").alias("points"),
            *(F.avg(name).alias(name) for name in FEATURES)
        )
        .sortWithinPartitions("station_id")
    )
    feature_stats = means.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    standardised = (
        (
            (F.col(name) - mean) / stddev
            if stddev and stddev > _CONSTANT_TOLERANCE * abs(mean)
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    return means.select("station_id", "points", F.array(*standardised).alias("profile"))


def _describe_clusters(assigned: DataFrame) -> DataFrame:
    centroid = F.array(
        *(F.avg(F.col("profile")[index]) for index in range(len(FEATURES)))
    )
    clusters = assigned.groupBy("cluster").agg(
        F.min("station_id").alias("cluster_id"), centroid.alias("centre")
    )
    squared_diffs = (
        F.pow(F.col("profile")[index] - F.col("centre")[index], 2)
        for index in range(len(FEATURES))
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "station_id",
        "points",
        "profile",
        "cluster_id",
        F.sqrt(sum(squared_diffs)).alias("distance"),
    )
