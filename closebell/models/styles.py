"""K-means clustering of tickers by price, liquidity and daily range."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.operators.bars import nan_to_null
from closebell.operators.materialize import materialize

STYLE_FEATURES = {
    "log_price": "ln(close)",
    "log_dollar_volume": "ln(close * volume)",
    "log_range": "ln(high / low)",
}

_IS_VALID_BAR = """close > 0 AND volume > 0 AND low > 0 AND high >= low
               AND close * volume + high / low < double('infinity')"""
# A standard deviation below this is floating-point noise in a constant feature.
_MIN_SPREAD = 1e-12
# Clustering has converged once updating the centres reassigns at most this fraction of tickers.
_STRAY_SHARE = 0.01

Centres = list[list[float]]


def style_clusters(bars: DataFrame, clusters: int = 6, min_bars: int = 20) -> DataFrame:
    """Average each ticker's features over its valid bars and assign it a k-means cluster.

    Features are standardised first. Clusters are numbered from 0 by ascending price.
    """
    features = materialize(
        nan_to_null(bars)
        .filter(_IS_VALID_BAR)
        .groupBy("ticker")
        .agg(
            F.expr("count(*) AS sound_bars"),
            *(
                F.expr(f"avg({formula}) AS {name}")
                for name, formula in STYLE_FEATURES.items()
            ),
        )
        .filter(f"sound_bars >= {min_bars}")
        .drop("sound_bars"),
        **{f"mean_{name}": F.avg(name) for name in STYLE_FEATURES},
        **{f"spread_{name}": F.stddev_pop(name) for name in STYLE_FEATURES},
    )
    z_scores = {
        f"z_{name}": (F.col(name) - features.metrics[f"mean_{name}"]) / stddev
        for name in STYLE_FEATURES
        if (stddev := features.metrics[f"spread_{name}"] or 0) > _MIN_SPREAD
    }
    if not z_scores:
        return features.frame.selectExpr("*", "0 AS cluster_id")

    points = features.frame.withColumn("point", F.array(*z_scores.values()))
    kmeans = KMeans(k=clusters, seed=0, tol=0.005)
    initial_centres = kmeans.fit(
        points.select(array_to_vector("point").alias("features"))
    ).clusterCenters()
    centres = refine_clusters(
        points, [centre.tolist() for centre in initial_centres], clusters
    )
    return points.select(
        "ticker", *STYLE_FEATURES, nearest_centre(centres).cluster.alias("cluster_id")
    )


def refine_clusters(points: DataFrame, centres: Centres, clusters: int) -> Centres:
    """Refine the centres until they converge with no empty clusters, and return them sorted.

    While there are too few clusters, the farthest point of the largest cluster with distinct points
    becomes a new centre. Every step lowers the sum of squared distances, so the loop terminates.
    """
    axes = range(len(centres[0]))
    while True:
        centres = sorted(centres)
        assigned = points.select("point", nearest_centre(centres).alias("own"))
        cluster_stats = (
            assigned.groupBy("own.cluster")
            .agg(
                F.array(*(F.avg(F.col("point")[axis]) for axis in axes)).alias("mean"),
                F.expr("count(*) AS size"),
                F.expr(
                    "min(point) != max(point) AND max(own.distance) > 0 AS can_split"
                ),
                F.expr("max_by(point, struct(own.distance, point)) AS farthest"),
            )
            .collect()
        )
        means = [cluster.mean for cluster in sorted(cluster_stats)]
        splittable = [
            (cluster.size, cluster.farthest)
            for cluster in cluster_stats
            if cluster.can_split
        ]
        if len(means) < clusters and splittable:
            means.append(max(splittable)[1])
        elif len(means) == len(centres):
            num_reassigned = assigned.filter(
                nearest_centre(means).cluster != F.col("own.cluster")
            ).count()
            if num_reassigned <= _STRAY_SHARE * sum(
                cluster.size for cluster in cluster_stats
            ):
                return centres
        centres = means


def nearest_centre(centres: Centres) -> Column:
    """Return a struct of the ``cluster`` nearest to ``point`` and its squared ``distance``."""
    distances = (
        " + ".join(
            f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centre)
        )
        for centre in centres
    )
    candidates = (
        f"struct({sql} AS distance, {n} AS cluster)" for n, sql in enumerate(distances)
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")
