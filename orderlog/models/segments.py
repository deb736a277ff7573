"""Cluster locations into segments by their daypart and service type mix."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlog.functions.business import DAYPARTS, SERVICE_TYPES, is_location_code
from orderlog.session import run_concurrently
from orderlog.storage.scratch import ScratchSpace

# k-means can converge to a poor local optimum, so keep the best of several restarts.
KMEANS_RESTARTS = 6


def segment_locations(
    orders: DataFrame, scratch: ScratchSpace, num_segments: int = 3
) -> DataFrame:
    """Return each valid location's order shares by daypart and service type, and its k-means segment."""
    indicators = {
        name: F.hour("order_ts").between(*hours) for name, hours in DAYPARTS.items()
    }
    indicators |= {name: F.col("service_type") == name for name in SERVICE_TYPES}
    shares = {
        f"{name}_share": F.avg(indicator.cast("int"))
        for name, indicator in indicators.items()
    }
    # There are at most 1,000 location codes; a single sorted partition makes the fits reproducible.
    profiles = scratch.stage(
        orders.groupBy("location_code")
        .agg(*(share.alias(name) for name, share in shares.items()))
        .filter(is_location_code(F.col("location_code")))
        .repartition(1)
        .sortWithinPartitions("location_code"),
        different=F.size(F.collect_set(F.struct(*shares))),
    )
    if profiles.observed["different"] <= num_segments:
        return profiles.rows.withColumn(
            "segment", F.dense_rank().over(Window.orderBy(*shares)) - 1
        )

    features = VectorAssembler(inputCols=list(shares), outputCol="features").transform(
        profiles.rows
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, predictionCol="segment")
        for seed in range(KMEANS_RESTARTS)
    ]
    models = run_concurrently(
        orders.sparkSession,
        [partial(estimator.fit, features) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")
