"""Spark session defaults tuned for the jobs. Job results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if it introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single session does not need an isolated class loader, which makes codegen much slower.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the application's session, with `settings` overriding the defaults."""
    merged_settings = DEFAULT_SETTINGS | dict(settings or {})
    return (
        SparkSession.builder.appName("ludorank")
        .config(map=merged_settings)
        .getOrCreate()
    )
