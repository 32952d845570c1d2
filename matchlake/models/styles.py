"""Playing styles: clusters of club seasons with similar statistics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, least, lit, stddev_pop

from matchlake.operators.statistics import club_stat_means
from matchlake.scaling.scratch import materialize

STYLE_FEATURES = ("shots", "possession", "pass_accuracy", "fouls")

# Minimum sample size per feature; with fewer values, a single match can dominate the mean.
MIN_VALUES = 5

_POINTS_PER_PARTITION = 100_000


def playing_styles(bronze: DataFrame, n_clusters: int = 4, seed: int = 1) -> DataFrame:
    """Return each club season's mean statistics and ``style``, using k-means on scaled features."""
    has_min_samples = least(*(f"{name}_count" for name in STYLE_FEATURES)) >= MIN_VALUES
    means = club_stat_means(bronze, STYLE_FEATURES).filter(has_min_samples)
    metrics = Observation()
    profiles = materialize(
        means.select("season", "club", *STYLE_FEATURES).observe(
            metrics,
            count("*").alias("rows"),
            *(stddev_pop(name).alias(name) for name in STYLE_FEATURES),
        )
    )
    if not metrics.get["rows"]:
        return profiles.withColumn("style", lit(0))

    # K-means initialization depends on partitioning and row order, so pin both for reproducibility.
    sorted_profiles = profiles.repartition(
        metrics.get["rows"] // _POINTS_PER_PARTITION + 1, "season", "club"
    ).sortWithinPartitions("season", "club")
    scaled_cols = (
        F.round(col(name) / (metrics.get[name] or 1.0), 6) for name in STYLE_FEATURES
    )
    features = array_to_vector(array(*scaled_cols))
    kmeans = KMeans(k=n_clusters, seed=seed, tol=0.01, predictionCol="style")
    model = kmeans.fit(sorted_profiles.select(features.alias("features")))
    return model.transform(profiles.withColumn("features", features)).drop("features")
