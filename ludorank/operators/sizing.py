"""Size checks for choosing between a plan optimized for small inputs and a general one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SMALL_SCAN_BYTES = 64 << 20


def cores(spark: SparkSession) -> int:
    """Return the number of tasks the application can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the core count if that is larger."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores(spark))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_small_scan(df: DataFrame, *row_key: str) -> DataFrame:
    """Repartition a scan of a few small files before expensive per-row processing.

    A larger scan already has enough input splits and is returned unchanged.
    """
    n_cores = cores(df.sparkSession)
    is_small = not df.isStreaming and estimate_size_bytes(df) < SMALL_SCAN_BYTES
    if is_small and 0 < len(df.inputFiles()) <= n_cores // 2:
        return df.repartition(n_cores, *row_key)
    return df
