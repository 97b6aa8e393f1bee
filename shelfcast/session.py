"""Build a SparkSession tuned for these jobs. Job results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Boosting runs hundreds of short stages, and each allocates a full block to broadcast its task binary.
    "spark.broadcast.blockSize": "1m",
    # Prevent streaming jobs from accumulating checkpoint files from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the master URL passed to `spark-submit`."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**SPARK_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
