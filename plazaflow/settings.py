"""SparkSession setup for the CLI, and the tuning settings that operators read from any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Pages compress so well that a file of a few megabytes takes seconds to parse and is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Jobs run the same plans for every crawl; a larger codegen cache avoids recompiling them each time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing call sites costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("plazaflow").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings. Keys already at the requested value are neither set nor restored."""
    original_values = {
        key: current
        for key in values
        if (current := spark.conf.get(key, None)) != str(values[key])
    }
    for key in original_values:
        spark.conf.set(key, str(values[key]))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass(frozen=True)
class TuningSetting:
    """An integer setting that controls how work is partitioned without affecting results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


ROWS_PER_BLOCK = TuningSetting("spark.plazaflow.rowsPerBlock", 50_000)
EDGES_PER_BLOCK = TuningSetting("spark.plazaflow.edgesPerBlock", 250_000)
