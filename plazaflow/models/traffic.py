"""Impute a plaza's daily traffic from its size and type when the site does not report it.

Traffic scales with capacity, target and cost, so the model is linear in their logarithms. Stored values include
outliers because ingestion truncates ``16,250`` to 16. The fit therefore uses iteratively reweighted least squares
to downweight plazas with large residuals.
"""

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.functions.numbers import parse_integer
from plazaflow.functions.plazas import normalize_operation_type, type_name
from plazaflow.functions.text import extract_first_match
from plazaflow.models.holdout import HoldoutScore, get_latest_facts, report_score
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import materialize

# Valid range per feature. Counts below it were truncated at a comma; values above it are placeholders.
PLAUSIBLE_RANGES = {
    "design_capacity_pcu": (1_000, 10_000_000),
    "target_traffic_pcu_day": (1_000, 10_000_000),
    "capital_cost_cr": (0.01, 1_000_000),
}
LOG_TRAFFIC_LIMIT = 21.0
NUM_TYPE_FEATURES = 64
# For each iteration, the residual (on the natural log scale) at which a plaza's weight is halved.
RESIDUAL_SCALES = (1.0, 0.5, 0.3)


def parse_log_feature(name: str) -> Column:
    """Return the log of the number in text such as ``Rs. 1,540.97``, or null if it is outside ``PLAUSIBLE_RANGES``."""
    value = extract_first_match(
        F.replace(name, F.lit(",")), r"-?[0-9]+(?:\.[0-9]+)?"
    ).cast("double")
    return F.when(value.between(*PLAUSIBLE_RANGES[name]), F.log(value))


def _with_features(plazas: DataFrame) -> DataFrame:
    """Add features with a separate intercept and slopes per missing-value pattern, so inputs need no imputation."""
    non_null_mask = sum(
        F.col(name).isNotNull().cast("int") * 2**bit
        for bit, name in enumerate(PLAUSIBLE_RANGES)
    )
    terms = {}
    for mask in range(1, 2 ** len(PLAUSIBLE_RANGES)):
        inputs = {
            name: F.col(name)
            for bit, name in enumerate(PLAUSIBLE_RANGES)
            if mask >> bit & 1
        }
        for name, value in {"intercept": F.lit(1.0), **inputs}.items():
            terms[f"{name}_{mask}"] = F.when(F.col("known") == mask, value).otherwise(
                0.0
            )
    encoded = FeatureHasher(
        inputCols=["type_name"], outputCol="type", numFeatures=NUM_TYPE_FEATURES
    ).transform(plazas)
    return VectorAssembler(inputCols=[*terms, "type"], outputCol="features").transform(
        encoded.withColumn("known", non_null_mask).withColumns(terms)
    )


def predict_traffic(revenue: DataFrame) -> DataFrame:
    """Return one row per plaza with its ``traffic`` (null if invalid) and ``predicted_traffic``."""
    traffic = parse_integer(F.col("traffic_pcu_day"))
    plazas = materialize(
        get_latest_facts(
            revenue, "traffic_pcu_day", "operation_type", *PLAUSIBLE_RANGES
        ).select(
            "plaza_num",
            F.when(traffic > 0, traffic).alias("traffic"),
            "held_out",
            type_name(normalize_operation_type(F.col("operation_type"))).alias(
                "type_name"
            ),
            *(parse_log_feature(name).alias(name) for name in PLAUSIBLE_RANGES),
        )
    )
    is_training = F.col("traffic").isNotNull() & ~F.col("held_out")
    mean_log_traffic = (
        plazas.filter(is_training).agg(F.avg(F.log("traffic"))).first()[0]
    )
    if mean_log_traffic is None:
        return plazas.select(
            "plaza_num",
            "traffic",
            "held_out",
            F.lit(None).cast("double").alias("predicted_traffic"),
        )

    features = _with_features(plazas).withColumn("label", F.log("traffic"))
    scored = features.withColumn("prediction", F.lit(mean_log_traffic))
    for scale in RESIDUAL_SCALES:
        weight = 1 / (1 + F.pow((F.col("label") - F.col("prediction")) / scale, 4))
        training = scored.filter(is_training).select(
            "features", "label", weight.alias("weight")
        )
        model = LinearRegression(
            weightCol="weight", regParam=1e-4, solver="normal"
        ).fit(training)
        scored = model.transform(features)
    predicted = F.exp(F.least("prediction", F.lit(LOG_TRAFFIC_LIMIT))).alias(
        "predicted_traffic"
    )
    return scored.select("plaza_num", "traffic", "held_out", predicted)


def evaluate_traffic_predictions(predictions: DataFrame) -> HoldoutScore:
    """Return the holdout median absolute error of the model and of a baseline that predicts the training median."""
    labeled = predictions.filter(F.col("traffic").isNotNull())
    median = (
        labeled.filter(~F.col("held_out"))
        .agg(F.percentile_approx("traffic", 0.5))
        .first()[0]
    )
    errors = (
        F.abs(F.col("traffic") - predicted)
        for predicted in (F.col("predicted_traffic"), F.lit(median).cast("double"))
    )
    scores = labeled.filter("held_out").agg(
        F.count("*"), *(F.percentile_approx(error, 0.5) for error in errors)
    )
    return HoldoutScore("median absolute error", *scores.first())


def traffic_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every plaza's daily traffic from its other facts, and report the error on held-out plazas."""
    predictions = predict_traffic(Dataset(spark, data_dir).revenue.read())
    return report_score(
        predictions, "predicted_traffic", evaluate_traffic_predictions(predictions)
    )
