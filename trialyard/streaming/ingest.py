"""Clean export lines as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from trialyard.jobs.loading import split_export, validate_export
from trialyard.jobs.quarantine import OUTCOME, QuarantineSplit
from trialyard.schema import TABLE_SCHEMAS
from trialyard.storage.table import create_empty_df
from trialyard.streaming.job import StreamJob


class ExportIngestJob(StreamJob):
    """Ingest each line exactly once, appending cleaned lines to the study table and quarantining overlong ones.

    The job is stateless and does not shuffle. Spark's file sink metadata log hides files from uncommitted batches.
    """

    source = "trial_lines"

    def __init__(self, spark: SparkSession, folder: str, header: str | None):
        super().__init__(spark, folder)
        self.header = header
        self.path = f"{folder}/lines"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        validated_df = validate_export(stream_df, self.header)
        return (
            validated_df.writeStream.format("parquet")
            .partitionBy(OUTCOME)
            .option("path", self.path)
        )

    def result(self) -> DataFrame:
        return self._stored().accepted

    def quarantined(self) -> DataFrame:
        return self._stored().quarantined

    def _stored(self) -> QuarantineSplit:
        schema = validate_export(
            create_empty_df(self.spark, TABLE_SCHEMAS[self.source]), self.header
        ).schema
        return split_export(self.spark.read.schema(schema).parquet(self.path))
