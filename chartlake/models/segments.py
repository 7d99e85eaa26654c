"""Patient segmentation by healthcare utilization using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, expr, log1p, sqrt

from chartlake.reports.star import COUNT_COLUMNS
from chartlake.session import map_parallel, materialize

# k-means converges to a local optimum, so fit with several seeds in parallel and keep the best model.
SEEDS = (1, 2, 3, 4)


def segment_patients(summary: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each patient's counts, `segment`, and `distance` from the segment centroid.

    The features are the log1p-transformed counts. Many patients share the same feature vector, so
    the model is fitted on distinct points weighted by patient count.
    """
    features = array(*(log1p(name) for name in COUNT_COLUMNS))
    patients = materialize(summary.select("patient_id", *COUNT_COLUMNS)).withColumn(
        "point", features
    )
    points = materialize(
        patients.groupBy("point")
        .count()
        .withColumn("features", array_to_vector("point"))
    )
    if points.count() < 2:
        return patients.selectExpr(
            "patient_id", *COUNT_COLUMNS, "0 AS segment", "0D AS distance"
        )

    def fit(seed: int) -> KMeansModel:
        # The default initialization ignores weights, which wastes whole clusters on isolated outliers.
        kmeans = KMeans(
            k=num_segments,
            initMode="random",
            seed=seed,
            weightCol="count",
            maxIter=100,
            tol=1e-9,
        )
        return kmeans.setPredictionCol("segment").fit(points)

    model = min(
        map_parallel(summary.sparkSession, fit, SEEDS),
        key=lambda candidate: candidate.summary.trainingCost,
    )
    feature_indices = range(len(COUNT_COLUMNS))
    centroid = array(
        *(expr(f"sum(point[{i}] * count) / sum(count)") for i in feature_indices)
    )
    centroids = model.transform(points).groupBy("segment").agg(centroid.alias("mean"))
    distance = sqrt(
        expr(" + ".join(f"pow(point[{i}] - mean[{i}], 2)" for i in feature_indices))
    )
    assignments = model.transform(
        patients.withColumn("features", array_to_vector("point"))
    )
    # The centroids are safe to broadcast: there is only one row per segment.
    with_centroids = assignments.join(broadcast(centroids), "segment")
    return with_centroids.select(
        "patient_id", *COUNT_COLUMNS, "segment", distance.alias("distance")
    )
