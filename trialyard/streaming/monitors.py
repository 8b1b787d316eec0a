"""Streaming jobs that maintain counts and rankings over the revision stream.

Running counts are kept in the state store, which emits only those updated in each batch. Counts never decrease, so
the new top k can be computed from the previous top k and the updated counts without rescanning history.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialyard.analyses.conditions import by_condition
from trialyard.operators.counts import (
    count_desc_order,
    first_per_group,
    group_count,
    sort_by_count,
    top_k,
)
from trialyard.operators.joins import anti_join, semi_join
from trialyard.session import default_settings
from trialyard.storage.scratch import materialize
from trialyard.streaming.job import (
    RevisionJob,
    deduplicate_by_key,
    deduplicate_with_counts,
)

# A revision is late if it was first released more than this many hours after the edit.
LATE_AFTER_HOURS = 168

# Extra shortlist slots for pharma parent companies. If the shortlist has more than this, filter all sponsors instead.
SPARE_PLACES = 1000

TRACK_STATE_ROWS_CONF_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)


class RankingJob(RevisionJob):
    """Base class for jobs that rank deduplicated counts, where state store inserts dominate the runtime."""

    def start(
        self, path: str, files_per_batch: int, interval: str | None = None
    ) -> StreamingQuery:
        # Disable the state row count in the progress metrics, since it costs an extra key lookup on every write.
        with default_settings(self.spark, {TRACK_STATE_ROWS_CONF_KEY: "false"}):
            return super().start(path, files_per_batch, interval)


class NonPharmaSponsors(RankingJob):
    """Maintains the top ``k`` non-pharma sponsors by number of distinct studies that list them in any revision.

    Counts are stored for all sponsors, and the ranking is fully recomputed when the company list or ``k`` changes.
    """

    _RANKING = "sponsor string, n bigint, screened_by string"

    def __init__(
        self, spark: SparkSession, folder: str, pharma: DataFrame, k: int = 10
    ):
        super().__init__(spark, folder)
        self.pharma = pharma
        self.k = k

    @cached_property
    def _screen(self) -> str:
        """Fingerprint of ``k`` and the pharma company list, used to detect a stale ranking."""
        # Duplicate parent companies do not cancel out in a sum, so no shuffle is needed to deduplicate them.
        checksum = F.sum(F.xxhash64("parent_company").cast("decimal(19, 0)"))
        return f"{self.k}:{self.pharma.agg(checksum).first()[0]}"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        studies_df = stream_df.filter("NOT removed AND sponsor IS NOT NULL").select(
            "sponsor", "id"
        )
        return group_count(deduplicate_by_key(studies_df, ["sponsor", "id"]), "sponsor")

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        counts = self.table("counts")
        ranking = self.table("ranking")
        counts.upsert(batch_df, ["sponsor"], batch=batch)
        top_df = (
            ranking.read(self._RANKING)
            .filter(F.col("screened_by") == self._screen)
            .drop("screened_by")
        )
        candidates_df, pharma_df = self._shortlisted(
            counts.read() if top_df.isEmpty() else top_df.union(batch_df)
        )
        valid_df = anti_join(
            _get_max_counts(candidates_df),
            pharma_df,
            "sponsor",
            "parent_company",
            hot=(),
        )
        ranking.replace(
            top_k(valid_df, "sponsor", self.k).withColumn(
                "screened_by", F.lit(self._screen)
            ),
            batch=batch,
        )

    def result(self) -> DataFrame:
        return sort_by_count(
            self.table("ranking").read(self._RANKING).drop("screened_by"), "sponsor"
        )

    def _shortlisted(self, candidates_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the top candidates and the pharma parent companies among them.

        Fall back to all candidates and the full company list if too few non-pharma sponsors might remain.
        """
        # Each of the top k sponsors can appear twice, with its previous count and its updated count.
        shortlist_df = materialize(
            top_k(candidates_df, "sponsor", 2 * self.k + SPARE_PLACES), "shortlist"
        )
        matched_df = semi_join(
            self.pharma.select("parent_company"),
            shortlist_df,
            "parent_company",
            "sponsor",
        )
        pharma_df = materialize(matched_df.distinct(), "parents")
        return (
            (shortlist_df, pharma_df)
            if pharma_df.count() <= SPARE_PLACES
            else (candidates_df, self.pharma)
        )


class WeeklyConditions(RankingJob):
    """Maintains the top ``k`` conditions by revision count for each week (Monday to Sunday).

    ``k`` must not change between runs that use the same folder.
    """

    _RANKING = "week_start date, place int, condition string, n bigint"

    def __init__(self, spark: SparkSession, folder: str, k: int = 5):
        super().__init__(spark, folder)
        self.k = k

    def transform(self, stream_df: DataFrame) -> DataFrame:
        revisions_df = stream_df.filter("NOT removed AND conditions != ''").selectExpr(
            "update_id",
            "date_sub(date(revised_at), weekday(date(revised_at))) AS week_start",
            "conditions",
        )
        return group_count(
            by_condition(deduplicate_by_key(revisions_df, ["update_id"])),
            "week_start",
            "condition",
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        ranking = self.table("ranking")
        previous_df = self.result()
        order = count_desc_order("condition")
        # Only a week's top k updated counts can enter its ranking, so drop the rest before any shuffle.
        top_df = first_per_group(batch_df, ["week_start"], order, self.k)
        if ranking.exists():
            candidates_df = _get_max_counts(
                previous_df.unionByName(top_df).drop("place")
            )
            top_df = first_per_group(candidates_df, ["week_start"], order, self.k)
        ranking.replace(top_df.select(*previous_df.columns), batch=batch)

    def result(self) -> DataFrame:
        return self.table("ranking").read(self._RANKING)


class DailyActivity(RevisionJob):
    """Maintains daily counts of revisions, duplicate deliveries, removals, late releases and revised studies."""

    _MEASURES = {
        "n_revisions": "count_if(kind = 'revision')",
        "n_repeats": "sum(if(kind = 'deliveries', copies, 0)) - count_if(kind = 'revision')",
        "n_removed": "count_if(removed)",
        "n_late": "count_if(late)",
        "n_studies": "count_if(kind = 'study')",
    }
    _DAYS = "revised_day date, " + ", ".join(f"{name} bigint" for name in _MEASURES)
    _LATE = "update_id bigint, id string, revised_at timestamp_ntz, released_at timestamp_ntz"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Expand each record into three rows and deduplicate them: per revision, study and day, and batch and day."""
        is_late = f"released_at > revised_at + INTERVAL {LATE_AFTER_HOURS} HOURS"
        stacked_df = stream_df.selectExpr(
            "date(revised_at) AS revised_day",
            f"""stack(3,
                'revision', update_id, id, revised_at, released_at, removed, {is_late}, NULL,
                'study', NULL, id, NULL, NULL, NULL, NULL, NULL,
                'deliveries', NULL, NULL, NULL, NULL, NULL, NULL, current_timestamp()
            ) AS (kind, update_id, id, revised_at, released_at, removed, late, delivered_at)""",
        )
        return deduplicate_with_counts(stacked_df)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        late_df = batch_df.filter("late").select(
            "update_id", "id", "revised_at", "released_at"
        )
        self.table("late_revisions").append(late_df, batch=batch)
        deltas_df = batch_df.groupBy("revised_day").agg(
            *(F.expr(measure) for measure in self._MEASURES.values())
        )
        grouped = self.result().union(deltas_df).groupBy("revised_day")
        self.table("days").replace(
            grouped.agg(*(F.sum(name).alias(name) for name in self._MEASURES)),
            batch=batch,
        )

    def result(self) -> DataFrame:
        return self.table("days").read(self._DAYS)

    def late_revisions(self) -> DataFrame:
        """Return the log of late releases, with one row per revision."""
        return self.table("late_revisions").read(self._LATE)


def _get_max_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(*(name for name in counts_df.columns if name != "n")).agg(
        F.expr("max(n) AS n")
    )
