"""Streaming jobs that track per-study state across revisions. Each batch writes only its changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialyard.analyses.outcomes import closure_month
from trialyard.analyses.revisions import REVISION_ORDER, with_previous_status
from trialyard.operators.counts import fill_missing_months
from trialyard.operators.joins import semi_join
from trialyard.schema import COMPLETED, REPORT_YEAR, TABLE_SCHEMAS, TRIAL_COLUMNS
from trialyard.storage.scratch import materialize
from trialyard.storage.table import Table
from trialyard.streaming.job import RevisionJob

# Above this many studies per batch, key lookups read so many pages that a full table scan is just as efficient.
MAX_LOOKUPS = 20_000


class CurrentStudies(RevisionJob):
    """Maintains the current record for each study.

    The state store holds each study's latest revision, and each batch upserts those that changed. Removals are
    retained as tombstones so that an older, late-arriving revision cannot restore a removed study.
    """

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp is the batch timestamp. Negate it to keep the earliest duplicate.
        timestamped_df = stream_df.withColumn(
            "age", F.expr("-unix_micros(current_timestamp())")
        )
        latest = F.max(
            F.struct(
                *REVISION_ORDER, "age", F.struct(*stream_df.columns).alias("record")
            )
        ).alias("latest")
        latest_df = timestamped_df.groupBy("id").agg(
            latest, F.expr("min(age) AS this_batch")
        )
        return latest_df.filter("latest.age = this_batch").select("latest.record.*")

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self.table("studies").upsert(batch_df, ["id"], live="NOT removed", batch=batch)

    def result(self) -> DataFrame:
        return (
            self.table("studies")
            .read(TABLE_SCHEMAS[self.source])
            .select(*TRIAL_COLUMNS, "update_id", "revised_at")
        )


class ClosedByMonth(RevisionJob):
    """Maintains monthly counts of completed and terminated studies for one year, based on current records.

    The state store holds each study's latest closure month and outcome. The ``placements`` table records the month
    and outcome it is currently counted under, if any. When a newer revision changes these, the old count is
    decremented and the new one is incremented.
    """

    _PLACEMENTS = "bucket int, id string, month int, completed int"
    _COUNTS = "month int, n_completed bigint, n_terminated bigint"

    def __init__(self, spark: SparkSession, folder: str, year: int = REPORT_YEAR):
        super().__init__(spark, folder)
        self.year = year

    def transform(self, stream_df: DataFrame) -> DataFrame:
        month = F.when(~F.col("removed"), closure_month(self.year)).alias("month")
        df = stream_df.select(
            "id",
            *REVISION_ORDER,
            month,
            F.expr(f"int(status <=> '{COMPLETED}') AS completed"),
        )
        latest = F.max(F.struct(*REVISION_ORDER, "month", "completed")).alias("latest")
        latest_df = df.groupBy("id").agg(
            latest, F.expr("bool_or(month IS NOT NULL) AS ever_closed")
        )
        return latest_df.filter("ever_closed").selectExpr(
            "hash(id) AS bucket", "id", "latest.month", "latest.completed"
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        counts = self.table("counts")
        closures = self.table("placements")
        previous_df = _lookup_rows_by_id(batch_df, closures, self._PLACEMENTS)
        signed_df = batch_df.withColumn("sign", F.lit(1)).union(
            previous_df.withColumn("sign", F.lit(-1))
        )
        deltas_df = signed_df.filter("month IS NOT NULL").selectExpr(
            "month", "sign * completed", "sign * (1 - completed)"
        )
        grouped = counts.read(self._COUNTS).union(deltas_df).groupBy("month")
        counts.replace(
            grouped.agg(
                *(F.sum(name).alias(name) for name in ("n_completed", "n_terminated"))
            ),
            batch=batch,
        )
        # Upsert last, so a batch replayed before its counts are committed still reads the previous closures.
        closures.upsert(batch_df, ["bucket", "id"], batch=batch)

    def result(self) -> DataFrame:
        return fill_missing_months(self.table("counts").read(self._COUNTS))


class StatusChanges(RevisionJob):
    """Tracks the revisions that changed a study's status.

    Each revision is stored with its previous status. A batch recomputes the previous statuses only for its own
    studies, then upserts the rows that are new or were changed by an out-of-order revision.

    A study's history may be too large for one state store entry, so it is kept in the ``links`` table. The table is
    sorted by ``bucket``, a hash of the study ID, so a batch can skip pages that contain none of its studies.
    """

    _LINKS = "bucket int, update_id bigint, id string, revised_at timestamp_ntz, status string, from_status string"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        revisions_df = stream_df.filter("NOT removed AND status != ''")
        return revisions_df.selectExpr(
            "hash(id) AS bucket", "update_id", "id", "revised_at", "status"
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        history_df = self.history_of(batch_df).selectExpr(
            *batch_df.columns, "struct(from_status) AS stored"
        )
        grouped = history_df.unionByName(batch_df, allowMissingColumns=True).groupBy(
            *batch_df.columns
        )
        revisions_df = materialize(
            grouped.agg(F.expr("max(stored) AS stored")), "revisions"
        )
        changed_df = (
            with_previous_status(revisions_df)
            .filter("NOT stored <=> struct(from_status)")
            .drop("stored")
        )
        self.table("links").upsert(
            changed_df,
            ["bucket", "update_id"],
            live="from_status != status",
            batch=batch,
        )

    def history_of(self, studies_df: DataFrame) -> DataFrame:
        """Return all stored revisions for the given study IDs, including those with no status change."""
        return _lookup_rows_by_id(studies_df, self.table("links"), self._LINKS)

    def result(self) -> DataFrame:
        changes_df = self.table("links").read(self._LINKS)
        return changes_df.selectExpr(
            "update_id", "id", "revised_at", "from_status", "status AS to_status"
        )


def _lookup_rows_by_id(studies_df: DataFrame, table: Table, schema: str) -> DataFrame:
    """Return the rows whose ``id`` is in ``studies_df`` from a table sorted by ``bucket``, the hash of ``id``."""
    buckets = (
        studies_df.select(F.hash("id")).distinct().limit(MAX_LOOKUPS + 1).collect()
    )
    bucket_filter = (
        f"bucket IN ({', '.join(str(bucket) for (bucket,) in buckets) or 'NULL'})"
    )
    predicate = bucket_filter if len(buckets) <= MAX_LOOKUPS else "true"
    return table.look_up(
        lambda stored_df: semi_join(
            stored_df.filter(predicate), studies_df, "id", "id"
        ),
        schema,
    )
