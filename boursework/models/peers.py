"""Cluster companies into peer groups by their financial profile."""

import itertools

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursework.operators.common.ranking import with_ranks
from boursework.operators.common.reuse import materialized

PROFILE_METRICS = ("revenue", "net_profit", "total_equity", "cash")

_POINTS_PER_TASK = 200_000
_MAX_ITERATIONS = 2**31 - 1


def cluster_peers(
    annual_reports: DataFrame, year: int, n_clusters: int = 5
) -> DataFrame:
    """Assign a zero-based ``cluster`` to each company with a complete profile in ``year``.

    A profile is four metrics divided by total assets. Each is rank-transformed across companies,
    so that neither outliers nor feature scales dominate the k-means distances.
    """
    reports = annual_reports.filter(
        (F.col("year") == year) & (F.col("total_assets") > 0)
    )
    profiles = reports.select(
        "ticker",
        *(
            (F.col(name) / F.col("total_assets")).alias(name)
            for name in PROFILE_METRICS
        ),
    ).dropna()
    rank_cols = {f"{name}_rank": F.col(name) for name in PROFILE_METRICS}
    ranked = materialized(
        with_ranks(profiles, [], rank_cols).select("ticker", *rank_cols)
    )
    row_count, distinct_count = ranked.agg(
        F.count("*"), F.countDistinct(*rank_cols)
    ).first()
    if distinct_count < 2:
        return ranked.select("ticker", F.lit(0).alias("cluster"))

    # Centroid initialization samples by position, so make partitioning and row order deterministic.
    repartitioned = ranked.repartition(row_count // _POINTS_PER_TASK + 2, "ticker")
    assembler = VectorAssembler(inputCols=list(rank_cols), outputCol="features")
    points = assembler.transform(repartitioned.sortWithinPartitions("ticker"))
    k = min(n_clusters, distinct_count)
    k_means = KMeans(k=k, maxIter=_MAX_ITERATIONS, tol=1e-3 * row_count, solver="row")
    # K-means can leave a cluster empty. With at least k distinct points, some seed fills them all.
    for seed in itertools.count():
        model = k_means.setSeed(seed).fit(points)
        if all(model.summary.clusterSizes):
            break
    return model.transform(points).select(
        "ticker", F.col("prediction").alias("cluster")
    )
