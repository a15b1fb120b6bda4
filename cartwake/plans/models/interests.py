"""K-means clustering of users by the categories they click."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwake.functions.actions import is_click
from cartwake.operators.joins import lookup_join
from cartwake.operators.ranking import RANK, number_rows
from cartwake.sinks.destinations import open_folder
from cartwake.sources.tables import ACTIONS, read_table
from cartwake.workspace import materialize, materialize_with_metrics

PROFILE_TABLE = "interest_group_profiles"


def user_profiles(actions: DataFrame, min_clicks: int = 5) -> DataFrame:
    """Compute each category's click ``share`` for users with at least ``min_clicks`` clicks."""
    return (
        actions.where(is_click() & F.col("user_id").isNotNull())
        .groupBy("user_id", F.col("click_category_id").alias("category_id"))
        .agg(F.count_distinct("action_id").alias("clicks"))
        .withColumn("click_count", F.sum("clicks").over(Window.partitionBy("user_id")))
        .where(F.col("click_count") >= min_clicks)
        .withColumn("share", F.col("clicks") / F.col("click_count"))
        .drop("clicks")
    )


def _to_sparse_features(profiles: DataFrame) -> DataFrame:
    """Convert each user's shares to a sparse ``features`` vector, one dimension per category."""
    categories = materialize(profiles.select("category_id").distinct())
    category_index, metrics = materialize_with_metrics(
        number_rows(categories, [], ["category_id"]), size=F.count("*")
    )
    entry = F.struct((F.col(RANK) - 1).alias("axis"), "share")
    entries = F.sort_array(F.collect_list(entry))
    # Match MLlib's sparse vector layout. Parsing it from JSON as a vector avoids a Python UDF.
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(metrics["size"]).alias("size"),
        entries["axis"].alias("indices"),
        entries["share"].alias("values"),
    )
    vector_schema = StructType().add("features", VectorUDT())
    parsed = F.from_json(
        F.to_json(F.struct(vector_struct.alias("features"))), vector_schema
    )
    by_user = lookup_join(profiles, category_index, ["category_id"]).groupBy("user_id")
    return by_user.agg(parsed["features"].alias("features"))


def assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Assign each user a ``cluster_id`` using k-means."""
    vectors = materialize(_to_sparse_features(profiles).sortWithinPartitions("user_id"))
    # MLlib's k-means fails unless there are at least two distinct vectors.
    vector_hash = F.xxhash64("features")
    if not vectors.agg(F.min(vector_hash) < F.max(vector_hash)).first()[0]:
        return vectors.select("user_id", F.lit(0).alias("cluster_id"))
    model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id").fit(vectors)
    return model.transform(vectors).select("user_id", "cluster_id")


def cluster_centroids(members: DataFrame) -> DataFrame:
    """Compute each category's ``mean_share`` per cluster, from profiles with a ``cluster_id``."""
    # A user's shares sum to 1, so a cluster's shares sum to its number of users.
    cluster_size = F.round(F.sum("total").over(Window.partitionBy("cluster_id")))
    return (
        members.groupBy("cluster_id", "category_id")
        .agg(F.sum("share").alias("total"))
        .select(
            "cluster_id",
            "category_id",
            (F.col("total") / cluster_size).alias("mean_share"),
        )
    )


def distances_to_centroid(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each user's squared distance to their centroid, joining only clicked categories."""
    share, mean = F.col("share"), F.col("mean_share")
    cluster_window = Window.partitionBy("cluster_id")
    with_squared_norm = centroids.withColumn(
        "from_origin", F.sum(mean**2).over(cluster_window)
    )
    squared_distance = F.max("from_origin") + F.sum((share - mean) ** 2 - mean**2)
    return (
        members.join(with_squared_norm, ["cluster_id", "category_id"])
        .groupBy("user_id", "click_count", "cluster_id")
        .agg(F.greatest(squared_distance, F.lit(0.0)).alias("squared_distance"))
    )


def user_interest_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    groups: int = 8,
    seed: int = 0,
    destination: str | None = None,
) -> DataFrame:
    """Cluster users by interest and save each cluster's centroid."""
    profiles = materialize(user_profiles(read_table(spark, data_dir, ACTIONS)))
    members = profiles.join(assign_clusters(profiles, groups, seed), "user_id")
    centroids = open_folder(spark, destination).replace(
        PROFILE_TABLE, cluster_centroids(members)
    )
    return distances_to_centroid(members, centroids)
