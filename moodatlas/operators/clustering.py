"""Cluster locations by sentiment using k-means."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from moodatlas.workspace import materialize

Point = Sequence[float]


def location_profiles(results: DataFrame, views: Sequence[str]) -> DataFrame:
    """Pivot mean sentiment per location into a column per view, dropping incomplete locations."""
    sentiment = F.col("sentiment")
    means = (
        F.avg(F.when(F.col("view") == view, sentiment)).alias(view) for view in views
    )
    return results.groupBy("location").agg(*means).dropna(subset=list(views))


def with_cluster(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    tolerance: float = 0.001,
    max_passes: int = 300,
    seed: int = 0,
) -> DataFrame:
    """Add a ``cluster`` label from 0 to ``k - 1``, numbered by the sort order of the centres.

    The result is converged: no row is more than ``tolerance`` farther from its own cluster's mean
    than from another's. No cluster is empty unless there are fewer than ``k`` distinct points.
    """
    points = materialize(df.withColumn("_point", F.array(*features)), "points")
    centres = sorted(
        point for (point,) in points.select("_point").distinct().take(k + 1)
    )
    if len(centres) > k:
        # If no centre moves more than this, the gap between two distances shifts within tolerance.
        max_move = 0.49 * tolerance
        kmeans = KMeans(k=k, tol=max_move / 2, maxIter=max_passes, seed=seed)
        model = kmeans.fit(
            points.select(array_to_vector(F.col("_point")).alias("features"))
        )
        fitted_centres = [centre.tolist() for centre in model.clusterCenters()]
        centres = refine_centres(points, fitted_centres, k, max_move, max_passes)
    return points.withColumn(
        "cluster", _nearest_centre(centres) if centres else F.lit(0)
    ).drop("_point")


def refine_centres(
    points: DataFrame,
    centres: Sequence[Point],
    k: int,
    max_move: float,
    max_passes: int,
) -> list[Point]:
    """Continue k-means on ``_point`` until no cluster is missing and the centres converge.

    MLlib may return an empty cluster or fewer than ``k`` centres. This is rare, so the first pass
    usually just confirms convergence. Each pass collects one summary row per cluster.
    """
    for _ in range(max_passes):
        centres = sorted(centres)
        clusters = _summarize(points, centres)
        has_converged = len(clusters) == len(centres) and all(
            math.dist(cluster.mean, centres[cluster.cluster]) <= max_move
            for cluster in clusters
        )
        splittable = [
            cluster for cluster in clusters if cluster.least != cluster.greatest
        ]
        if len(clusters) < k and splittable:
            widest = max(
                splittable,
                key=lambda cluster: math.dist(cluster.least, cluster.greatest),
            )
            centres = [cluster.mean for cluster in clusters if cluster is not widest]
            centres += [widest.least, widest.greatest]
        elif has_converged:
            return centres
        else:
            centres = [cluster.mean for cluster in clusters]
    raise RuntimeError(f"the clusters did not settle in {max_passes} passes")


def _summarize(points: DataFrame, centres: Sequence[Point]) -> list[Row]:
    point = F.col("_point")
    mean = F.array(*(F.avg(point[axis]) for axis in range(len(centres[0]))))
    return (
        points.groupBy(_nearest_centre(centres).alias("cluster"))
        .agg(
            mean.alias("mean"),
            F.min(point).alias("least"),
            F.max(point).alias("greatest"),
        )
        .collect()
    )


def _squared_distance(centre: Point) -> Column:
    return sum(
        (F.col("_point")[axis] - value) ** 2 for axis, value in enumerate(centre)
    )


def _nearest_centre(centres: Sequence[Point]) -> Column:
    distances = F.array(*map(_squared_distance, centres))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
