"""K-means clustering of candles into trend and momentum regimes.

Initialising one centroid per quadrant keeps each regime's meaning stable across runs. MLlib's
k-means picks its own initial centroids, so each iteration is implemented here as one aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.models.scaling import standardize_columns
from wickline.operators.labels import target_counts
from wickline.scratch import checkpoint

REGIME_FEATURES = ("feature_dist_ema_200", "feature_rsi")
INITIAL_CENTROIDS = ((-1.0, -1.0), (-1.0, 1.0), (1.0, -1.0), (1.0, 1.0))


def cluster_market_regimes(
    labelled_df: DataFrame,
    initial_centroids: Sequence[tuple[float, float]] = INITIAL_CENTROIDS,
    iterations: int = 10,
) -> DataFrame:
    """Return each regime's centroid in standardised units and its label distribution in the final iteration."""
    features_df = checkpoint(labelled_df.select(*REGIME_FEATURES, "target"))
    points_df = features_df.select(
        *standardize_columns(features_df, REGIME_FEATURES), "target"
    ).toDF("x", "y", "target")
    centroids = dict(enumerate(initial_centroids, start=1))
    for _ in range(iterations - 1):
        updated_df = _aggregate_by_nearest_centroid(points_df, centroids).select(
            "regime", "centre_distance", "centre_rsi"
        )
        centroids |= {regime: (x, y) for regime, x, y in updated_df.collect()}

    # An empty cluster keeps its previous centroid.
    centroid_array = F.array(
        *(
            F.struct(F.lit(regime), F.lit(x), F.lit(y))
            for regime, (x, y) in centroids.items()
        )
    )
    previous_df = (
        features_df.sparkSession.range(1)
        .select(F.inline(centroid_array))
        .toDF("regime", "x", "y")
    )
    centroid_exprs = {
        "centre_distance": F.coalesce("centre_distance", "x"),
        "centre_rsi": F.coalesce("centre_rsi", "y"),
    }
    return (
        previous_df.join(
            _aggregate_by_nearest_centroid(points_df, centroids), "regime", "left"
        )
        .withColumns(centroid_exprs)
        .drop("x", "y")
        .fillna(0)
    )


def _aggregate_by_nearest_centroid(
    points_df: DataFrame, centroids: dict[int, tuple[float, float]]
) -> DataFrame:
    """Return the mean and label counts of the points nearest each centroid. Ties go to the lowest regime ID."""
    squared_distances = (
        f"(x - {x!r}D) * (x - {x!r}D) + (y - {y!r}D) * (y - {y!r}D)"
        for x, y in centroids.values()
    )
    return (
        points_df.withColumn(
            "distances", F.expr(f"array({', '.join(squared_distances)})")
        )
        .groupBy(
            F.expr(
                "CAST(array_position(distances, array_min(distances)) AS INT) AS regime"
            )
        )
        .agg(
            F.avg("x").alias("centre_distance"),
            F.avg("y").alias("centre_rsi"),
            *target_counts(),
        )
    )
