"""Cluster plazas by cost, capacity and traffic, using k-means on standardised log features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.operators.newest import FETCH_ORDER, get_latest_per_key
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import materialize

SIZE_FEATURES = ("capital_cost", "design_capacity", "traffic")
SEEDS = range(10)


def segment_plazas(merged: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return one row per plaza whose ``SIZE_FEATURES`` are all known, with their latest values and its ``segment``."""
    valid_rows = merged.select("plaza_num", *FETCH_ORDER, *SIZE_FEATURES).filter(
        F.least(*SIZE_FEATURES) > 0
    )
    plazas = materialize(
        get_latest_per_key(valid_rows, ["plaza_num"], then_by=SIZE_FEATURES).drop(
            *FETCH_ORDER
        )
    )
    num_clusters = plazas.select(*SIZE_FEATURES).distinct().limit(num_segments).count()
    if num_clusters < 2:
        return plazas.withColumn("segment", F.lit(0))

    log_stats = plazas.agg(
        *(
            F.struct(F.avg(F.log(name)), F.stddev_pop(F.log(name)))
            for name in SIZE_FEATURES
        )
    ).first()
    z_scores = [
        (F.log(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(SIZE_FEATURES, log_stats, strict=True)
    ]
    features = plazas.withColumn("features", array_to_vector(F.array(*z_scores)))
    k_means = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=100,
        tol=0.01,
        predictionCol="segment",
    )
    # Poor initialization can leave a cluster empty, so retry with another seed.
    for seed in SEEDS:
        model = k_means.setSeed(seed).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model.transform(features).drop("features")


def plaza_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster plazas into five segments by capital cost, design capacity and traffic."""
    return segment_plazas(Dataset(spark, data_dir).merged.read())
