"""Split plazas into training and holdout sets, and report model performance on the holdout set."""

import sys
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazaflow.operators.newest import FETCH_ORDER, get_latest_per_key

HOLDOUT_MODULUS = 5


def get_latest_facts(revenue: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each plaza's latest row, with a deterministic ``held_out`` flag based on ``plaza_num``."""
    latest = get_latest_per_key(
        revenue.select("plaza_num", *FETCH_ORDER, *columns), ["plaza_num"]
    ).drop(*FETCH_ORDER)
    return latest.withColumn("held_out", F.col("plaza_num") % HOLDOUT_MODULUS == 0)


@dataclass(frozen=True)
class HoldoutScore:
    """A model's ``metric`` on the labelled holdout plazas, alongside that of a constant baseline."""

    metric: str
    plazas: int
    model: float | None
    baseline: float | None

    def __str__(self) -> str:
        return f"{self.metric} on {self.plazas} held-out plazas: model {self.model}, baseline {self.baseline}"


def report_score(
    predictions: DataFrame, prediction_col: str, score: HoldoutScore
) -> DataFrame:
    """Print the score to stderr and store it as ``held_out_score`` in the prediction column's metadata."""
    print(f"{prediction_col}: {score}", file=sys.stderr)
    return predictions.withMetadata(prediction_col, {"held_out_score": asdict(score)})
