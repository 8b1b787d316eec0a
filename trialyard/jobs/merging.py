"""Incrementally update a stored study table from new exports and the revision feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialyard.analyses.revisions import REVISION_ORDER, latest_revisions
from trialyard.jobs.loading import split_export, validate_export
from trialyard.operators.counts import first_per_group
from trialyard.operators.sizing import ensure_parallelism
from trialyard.schema import TRIAL_COLUMNS
from trialyard.storage.scratch import materialize
from trialyard.storage.table import Table

# Lineage columns and their default values for rows from the initial load.
_LINEAGE_DEFAULTS = {
    "from_export": "false",
    "update_id": "CAST(NULL AS bigint)",
    "revised_at": "CAST(NULL AS timestamp_ntz)",
    "removed": "false",
}


class StudyStore:
    """A study table stored under ``folder``. Every update is atomic and idempotent.

    An update writes only the rows that it inserts or replaces.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, f"{folder}/studies")
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def load(self, trials: DataFrame) -> None:
        """Overwrite the table with ``trials``. Any revision is treated as newer than these rows."""
        self.table.replace(
            _to_store_schema(ensure_parallelism(trials).select(*TRIAL_COLUMNS))
        )

    def studies(self) -> DataFrame:
        """Return the current study rows, including ``from_export``, ``update_id`` and ``revised_at``."""
        return self.table.read().drop("removed")

    def merge_export(self, lines: DataFrame, header: str | None) -> None:
        """Upsert studies from a raw export, keeping the line with the highest ``line_id`` for each study.

        Lines without an id are ignored. The quarantine is overwritten with this export's lines that have too many
        fields. Exports carry no edit timestamps, so any revision applied afterwards is treated as newer.
        """
        accepted, quarantined = split_export(
            materialize(validate_export(lines, header), "export")
        )
        self.quarantine.replace(quarantined)
        deduped = first_per_group(
            accepted.filter("id != ''"), ["id"], [F.desc("line_id")]
        )
        self._upsert(deduped.withColumn("from_export", F.lit(True)))

    def apply_revisions(self, updates: DataFrame) -> None:
        """Upsert the latest revision of each revised study, replacing all of its existing rows.

        Removals are kept as tombstones, and a revision is applied only if it is newer than the stored one, so
        the feed can be applied in batches, out of order and more than once.
        """
        version = F.struct(*REVISION_ORDER)
        applied = (
            self.table.look_up()
            .filter("update_id IS NOT NULL")
            .select("id", version.alias("applied"))
        )
        candidates = latest_revisions(updates).join(applied, "id", "left")
        self._upsert(
            candidates.filter(F.isnull("applied") | (version > F.col("applied")))
        )

    def _upsert(self, df: DataFrame) -> None:
        self.table.upsert(_to_store_schema(df), ["id"], live="NOT removed")


def _to_store_schema(df: DataFrame) -> DataFrame:
    lineage_exprs = (
        name if name in df.columns else f"{default} AS {name}"
        for name, default in _LINEAGE_DEFAULTS.items()
    )
    return df.selectExpr(*TRIAL_COLUMNS, *lineage_exprs)
