"""Patient segmentation by hospital utilization, for care management."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, log1p

from wardlake.errors import EmptySourceError
from wardlake.indicators.patients import utilization_aggregates
from wardlake.models.store import ModelStore
from wardlake.storage.scratch import Scratch

MODEL_NAME = "patient_segments"
_MAX_FIT_ATTEMPTS = 20


def segment_patients(
    stays: DataFrame, store: ModelStore, scratch: Scratch, num_segments: int = 5
) -> DataFrame:
    """Cluster patients with k-means on their log-transformed counts of stays, flagged stays and bed days.

    Millions of patients share the same three counts, so the model is fitted to the distinct combinations,
    weighted by patient count. Segments are numbered from lowest to highest utilization, and each
    segment's size and centroid are saved.
    """
    aggregates = utilization_aggregates()
    log_features = {f"log_{name}": log1p(name) for name in aggregates}
    patients = scratch.save(
        stays.groupBy("patient_id").agg(
            *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
        )
    )
    weighted_points = scratch.save(
        patients.groupBy(*aggregates)
        .agg(count("*").alias("patients"))
        .withColumns(log_features)
    )

    model = _fit_kmeans(weighted_points, list(log_features), num_segments)
    utilization_scores = [
        centroid.sum() for centroid in model.stages[-1].clusterCenters()
    ]
    cluster_order = sorted(
        range(len(utilization_scores)), key=utilization_scores.__getitem__
    )
    segment = (
        (array_position(lit(cluster_order), col("prediction")) - 1)
        .cast("int")
        .alias("segment")
    )

    weighted_means = (
        (F.sum(col(name) * col("patients")) / F.sum("patients")).alias(f"mean_{name}")
        for name in log_features
    )
    segment_size = F.sum("patients").alias("patients")
    store.save_table(
        MODEL_NAME,
        model.transform(weighted_points)
        .groupBy(segment)
        .agg(segment_size, *weighted_means),
    )
    return model.transform(patients.withColumns(log_features)).select(
        *patients.columns, segment
    )


def _fit_kmeans(
    weighted_points: DataFrame, feature_cols: list[str], num_segments: int
) -> PipelineModel:
    """Fit k-means, retrying with different initial centroids if a cluster ends up empty.

    The row solver is used because the block solver fails when there are fewer points than clusters.
    """
    expected_clusters = min(num_segments, weighted_points.count())
    if not expected_clusters:
        raise EmptySourceError("there are no patients to segment")
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    estimator = KMeans(k=num_segments, weightCol="patients", maxIter=100, solver="row")
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = estimator.setParams(seed=attempt, initSteps=2 + attempt).fit(
            assembler.transform(weighted_points)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == expected_clusters:
            return PipelineModel([assembler, model])
    raise RuntimeError(
        f"k-means did not fill {expected_clusters} segments in {_MAX_FIT_ATTEMPTS} attempts"
    )
