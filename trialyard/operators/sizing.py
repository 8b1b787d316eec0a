"""Size estimates and parallelism helpers for the few planning decisions Spark cannot make automatically."""

from pyspark.sql import DataFrame, SparkSession

# Minimum file split size that Spark reads per task.
_MIN_SPLIT_BYTES = 4 << 20


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """True if Spark would broadcast ``df`` by itself, going by ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def broadcasts_allowed(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled for the session."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold() >= 0


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if it is too small to give every core a task. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimated_bytes(df) < num_cores * _MIN_SPLIT_BYTES // 2
        else df
    )
