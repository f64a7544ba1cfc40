"""Infer a plaza's operation type from its facts, for headings that contain a number instead of a type.

Each fact is tokenized, including missing values, and a naive Bayes classifier is trained on the tokens in one pass.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.functions.plazas import normalize_operation_type
from plazaflow.functions.text import extract_all_groups, extract_first_group
from plazaflow.models.holdout import HoldoutScore, get_latest_facts, report_score
from plazaflow.models.traffic import parse_log_feature
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import materialize

FEATURE_COLUMNS = (
    "concessionaire",
    "capital_cost_cr",
    "design_capacity_pcu",
    "concessions_period",
    "fee_rule",
)
NUM_HASH_FEATURES = 2**14


def _tokens() -> Column:
    period = F.col("concessions_period")
    years = extract_all_groups(period, r"(?<![0-9])([0-9]{4})(?![0-9])").cast(
        "array<int>"
    )
    term_years = F.coalesce(
        F.get(years, 1) - F.get(years, 0),
        extract_first_group(period, r"(?i)([0-9]{1,3}) *years").cast("int"),
    )
    log_cost = parse_log_feature("capital_cost_cr")
    log_capacity = parse_log_feature("design_capacity_pcu")
    categories = {
        "term": F.floor(3 * F.log1p(term_years)),
        "cost": F.floor(2 * log_cost),
        "capacity": F.floor(2 * log_capacity),
        "cost_per_capacity": F.floor(3 * (log_cost - log_capacity)),
        "rule": F.col("fee_rule"),
    }
    operator_tokens = F.coalesce(
        extract_all_groups(F.lower("concessionaire"), r"(\p{L}+)"),
        F.array(F.lit("operator=")),
    )
    return F.array_union(
        operator_tokens,
        F.array(
            *(
                F.concat_ws("", F.lit(f"{name}="), value.cast("string"))
                for name, value in categories.items()
            )
        ),
    )


def predict_types(revenue: DataFrame) -> DataFrame:
    """Return one row per plaza with its ``known_type`` (null if it contains a digit) and ``predicted_type``."""
    reported_type = F.regexp_replace(
        normalize_operation_type(F.col("operation_type")), r"\s+", ""
    )
    facts = get_latest_facts(revenue, "operation_type", *FEATURE_COLUMNS)
    output_columns = ["plaza_num", "known_type", "held_out"]
    tokenized = facts.withColumns(
        {
            "known_type": F.when(~reported_type.rlike("[0-9]"), reported_type),
            "tokens": _tokens(),
        }
    )
    plazas = materialize(tokenized.select(*output_columns, "tokens"))
    training = plazas.filter(F.col("known_type").isNotNull() & ~F.col("held_out"))
    if training.isEmpty():
        return plazas.select(
            *output_columns, F.lit(None).cast("string").alias("predicted_type")
        )

    stages = [
        StringIndexer(
            inputCol="known_type", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=NUM_HASH_FEATURES
        ),
        NaiveBayes(smoothing=0.05),
    ]
    indexer, hasher, classifier = Pipeline(stages=stages).fit(training).stages
    predicted = F.get(F.lit(indexer.labels), F.col("prediction").cast("int")).alias(
        "predicted_type"
    )
    return classifier.transform(hasher.transform(plazas)).select(
        *output_columns, predicted
    )


def evaluate_type_predictions(predictions: DataFrame) -> HoldoutScore:
    """Return the holdout accuracy of the model and of a baseline that predicts the most frequent training type."""
    labeled = predictions.filter(F.col("known_type").isNotNull())
    majority_class = (
        labeled.filter(~F.col("held_out"))
        .agg(F.mode("known_type", deterministic=True))
        .first()[0]
    )
    matches = (
        (F.col("known_type") == predicted).cast("int")
        for predicted in (F.col("predicted_type"), F.lit(majority_class))
    )
    return HoldoutScore(
        "accuracy",
        *labeled.filter("held_out").agg(F.count("*"), *map(F.avg, matches)).first(),
    )


def operation_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every plaza's operation type from its facts, and report the accuracy on held-out plazas."""
    predictions = predict_types(Dataset(spark, data_dir).revenue.read())
    return report_score(
        predictions, "predicted_type", evaluate_type_predictions(predictions)
    )
