"""Behavioural customer segmentation for retention campaigns."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from seasonkeep.functions.expressions import named_expressions
from seasonkeep.functions.sampling import SEED
from seasonkeep.models.boosting import fitting_partitions
from seasonkeep.schemas import CUSTOMER_KEY
from seasonkeep.session import run_in_parallel
from seasonkeep.sources.scratch import materialize

SEGMENT_FEATURES = (
    "total_trips",
    "total_trips_out_of_state",
    "total_rentals",
    "total_lessons",
)
_COORDINATES = [f"log1p({name})" for name in SEGMENT_FEATURES]


def customer_segments(
    features: DataFrame, num_segments: int = 5, num_restarts: int = 8, seed: int = SEED
) -> DataFrame:
    """Return each customer's one-based k-means ``segment`` and ``distance`` to its centroid.

    Customers are clustered on ln(1 + x) of four count features. Most share their feature vector
    with many others, so k-means is fitted on the distinct vectors, weighted by frequency. The
    lowest-cost restart is kept, since a single run can easily waste a cluster on one pooled account.
    """
    customers = materialize(features.select(CUSTOMER_KEY, *SEGMENT_FEATURES).distinct())
    points = customers.groupBy(*SEGMENT_FEATURES).agg(
        *named_expressions(weight="count(*)")
    )
    point_count = points.count()
    if not point_count:
        return customers.selectExpr(CUSTOMER_KEY, "1 AS segment", "0D AS distance")
    points = points.repartition(fitting_partitions(point_count), *SEGMENT_FEATURES)
    points = materialize(
        _with_feature_vector(points.sortWithinPartitions(*SEGMENT_FEATURES))
    )

    def fit_kmeans(restart_idx: int) -> KMeansModel:
        # The default block solver fails when there are fewer points than clusters.
        kmeans = KMeans(k=num_segments, weightCol="weight", solver="row", maxIter=100)
        return kmeans.setSeed(seed + restart_idx).fit(points)

    models = run_in_parallel(features.sparkSession, fit_kmeans, range(num_restarts))
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    centroid_sql = ", ".join(f"sum(weight * {x}) / sum(weight)" for x in _COORDINATES)
    centroids = (
        best_model.transform(points)
        .groupBy("prediction")
        .agg(*named_expressions(mean=f"array({centroid_sql})"))
    )
    sq_dist_sql = " + ".join(
        f"pow({x} - mean[{index}], 2)" for index, x in enumerate(_COORDINATES)
    )
    return (
        best_model.transform(_with_feature_vector(customers))
        .join(
            broadcast(centroids), "prediction"
        )  # Safe to broadcast: one row per segment.
        .selectExpr(
            CUSTOMER_KEY,
            "prediction + 1 AS segment",
            f"sqrt({sq_dist_sql}) AS distance",
        )
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(_COORDINATES)})"))
    )
