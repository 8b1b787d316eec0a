"""Read the registry's Parquet tables, stored in one directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from trialyard.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a Parquet file or directory. The explicit schema avoids triggering a Spark job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_trials_and_pharma(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the trials table and the pharma company table."""
    return read_table(spark, data_dir, "trials"), read_table(spark, data_dir, "pharma")
