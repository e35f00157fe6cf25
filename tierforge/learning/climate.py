"""Cluster cities into climate types by observed weather rather than listed location."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from tierforge.functions.conditions import all_of
from tierforge.learning.regression import standardize_features, with_feature_vector
from tierforge.operators.cleaning import filter_valid_rows
from tierforge.operators.summaries import summarize
from tierforge.session import materialize, run_concurrently
from tierforge.weather.models import PHYSICAL_RANGES

_HOURS_PER_WEEK = 168
_KMEANS_RUNS = 3


def cluster_climates(
    hourly: DataFrame, num_clusters: int = 4, min_readings: int = _HOURS_PER_WEEK
) -> DataFrame:
    """Return climate features and a ``cluster`` per city with at least ``min_readings`` valid rows.

    Fits k-means on the standardized features with several seeds and keeps the model with the lowest
    training cost. Clusters are numbered from coolest to warmest.
    """
    is_valid = all_of(
        bounds.includes(col(name)) for name, bounds in PHYSICAL_RANGES.items()
    )
    features = {
        "temperature_avg_c": avg("temperature_c"),
        "humidity_avg_pct": avg("relative_humidity_pct"),
        "wind_avg_kmh": avg("wind_speed_kmh"),
        "rainy_share": avg((col("precipitation_mm") > 0).cast("int")),
    }
    profiles = summarize(
        filter_valid_rows(hourly, ["city"]).where(is_valid),
        ["city"],
        {**features, "rows": count("*")},
    )
    cities = materialize(
        profiles.where(col("rows") >= min_readings).drop("rows"), "climates"
    )

    scaled_features = standardize_features(cities, list(features))
    if not scaled_features:
        return cities.withColumn("cluster", lit(0))
    training_data = with_feature_vector(cities, scaled_features)
    fit_tasks = (
        partial(KMeans(k=num_clusters, seed=seed, tol=0.01).fit, training_data)
        for seed in range(_KMEANS_RUNS)
    )
    model = min(
        run_concurrently(hourly.sparkSession, *fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_id = lit([sorted(centroids).index(centroid) for centroid in centroids])[
        col("prediction")
    ]
    return model.transform(training_data).select(
        *cities.columns, cluster_id.alias("cluster")
    )
