"""Analyses of the study revision feed. Results do not depend on the order in which revisions arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialyard.analyses.outcomes import closure_month
from trialyard.functions.dates import month_index, parse_date
from trialyard.functions.text import with_pushdown_barrier
from trialyard.operators.counts import first_per_group, group_count
from trialyard.operators.ordered import OrderedGroups
from trialyard.schema import COMPLETED, REPORT_YEAR, TERMINATED

# Revisions of a study can share a timestamp; update_id breaks the tie (higher is later).
REVISION_ORDER = ("revised_at", "update_id")

# Columns whose changes affect the headline counts.
WATCHED_COLUMNS = ("status", "sponsor", "start_date", "completion_date")

_BY_STUDY = OrderedGroups(["id"], REVISION_ORDER)


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Deduplicate to the latest revision per study, even if that revision is a removal."""
    return first_per_group(
        revisions, ["id"], [F.desc(name) for name in REVISION_ORDER]
    ).drop("place")


def with_previous_status(revisions: DataFrame) -> DataFrame:
    """Add ``from_status``, the status of the study's previous revision. Expects distinct revisions with a status."""
    lagged = _BY_STUDY.with_previous(
        _BY_STUDY.slice(revisions), "status", "from_status"
    )
    return lagged.select(*revisions.columns, "from_status")


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a study kept its status or stayed removed.

    A period is valid from its first revision to the next period's first. The current period has a null ``valid_to``.
    """
    revisions = updates.selectExpr(
        "id", *REVISION_ORDER, "if(removed, NULL, status) AS status", "removed"
    ).distinct()
    rows = _BY_STUDY.slice(revisions).withColumn("state", F.struct("status", "removed"))
    rows = _BY_STUDY.with_previous(rows, "state", "previous_state")
    rows = _BY_STUDY.with_next(rows, "revised_at", "next_revised_at")
    rows = _BY_STUDY.with_running_sums(
        rows, run_no=F.expr("if(state <=> previous_state, 0, 1)")
    )
    periods = rows.groupBy("id", "run_no", "status", "removed").agg(
        F.expr("min(revised_at) AS valid_from"),
        F.expr(
            "if(count(next_revised_at) = count(*), max(next_revised_at), NULL) AS valid_to"
        ),
        F.expr("count(*) AS n_revisions"),
    )
    return periods.withColumn("run_no", F.expr("int(run_no)"))


def find_reverted_edits(
    updates: DataFrame, columns: Sequence[str] = WATCHED_COLUMNS
) -> DataFrame:
    """Find column changes that were reverted by the study's next revision, ignoring removals.

    These are likely data entry errors, and affect any report generated between ``revised_at`` and ``reverted_at``.
    """
    revisions = (
        updates.filter("NOT removed").select("id", *REVISION_ORDER, *columns).distinct()
    )
    rows = _BY_STUDY.slice(revisions).withColumn(
        "record", F.struct("revised_at", *columns)
    )
    rows = _BY_STUDY.with_next(
        _BY_STUDY.with_previous(rows, "record", "before"), "record", "after"
    )
    stack_args = ", ".join(
        f"'{name}', {name}, before.{name}, after.{name}" for name in columns
    )
    edits = rows.filter("before IS NOT NULL AND after IS NOT NULL").selectExpr(
        "update_id",
        "id",
        "revised_at",
        "after.revised_at AS reverted_at",
        f"stack({len(columns)}, {stack_args}) AS (column_name, entered_value, kept_value, next_value)",
    )
    return edits.filter(
        "kept_value <=> next_value AND NOT kept_value <=> entered_value"
    ).drop("next_value")


def completion_slippage(updates: DataFrame) -> DataFrame:
    """Count each sponsor's studies with a delayed or advanced completion month, and compute the mean delay.

    Compares a study's first and last revisions that have a completion date. The sponsor is taken from the last.
    """
    dated = updates.filter("NOT removed AND id != ''").withColumn(
        "due", with_pushdown_barrier(parse_date("completion_date"))
    )
    revision = F.struct(*REVISION_ORDER, month_index("due").alias("month"), "sponsor")
    studies = (
        dated.filter("due IS NOT NULL")
        .groupBy("id")
        .agg(F.min(revision).alias("first"), F.max(revision).alias("last"))
    )
    slippage = studies.selectExpr("last.sponsor", "last.month - first.month AS months")
    return slippage.groupBy("sponsor").agg(
        F.expr("count(*) AS n_studies"),
        F.expr("count_if(months > 0) AS n_delayed"),
        F.expr("count_if(months < 0) AS n_advanced"),
        F.expr("avg(if(months > 0, months, NULL)) AS mean_delay_months"),
    )


def closures_as_reported(
    trials: DataFrame, updates: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute a year's monthly counts of completed and terminated studies as of each month end in the feed.

    The snapshot for an ``as_of`` date is ``trials`` with all revisions released by then applied. Snapshots are never
    rebuilt: each study contributes count deltas, which are summed cumulatively over time.
    """
    closure_columns = [closure_month(year).alias("month"), "status"]
    revisions = updates.withColumn(
        "status", F.expr("if(removed, NULL, status)")
    ).select(
        "id",
        F.expr("last_day(date(released_at)) AS as_of"),
        F.struct(*REVISION_ORDER, *closure_columns).alias("record"),
    )
    # Aggregating to at most one row per study and month avoids hot keys downstream.
    monthly = revisions.groupBy("id", "as_of").agg(F.max("record").alias("record"))
    study_window = Window.partitionBy("id").orderBy("as_of")
    states = monthly.withColumn("after", F.max("record").over(study_window))
    states = states.withColumn("before", F.lag("after").over(study_window))
    revision_deltas = states.selectExpr(
        "as_of",
        "stack(2, before.month, before.status, -1L, after.month, after.status, 1L) AS (month, status, n)",
    )
    # Baseline rows count from the beginning (null as_of) until their study's first revision.
    baseline = group_count(
        trials.select("id", *closure_columns).filter("month IS NOT NULL"),
        "id",
        "month",
        "status",
    )
    with_expiry = baseline.join(
        revisions.groupBy("id").agg(F.min("as_of").alias("until")), "id", "left"
    )
    baseline_deltas = with_expiry.selectExpr(
        "stack(2, date(NULL), month, status, n, until, month, status, nvl2(until, -n, 0L))"
    )
    month_starts = (
        "sequence(trunc(min(as_of), 'month'), max(as_of), INTERVAL 1 MONTH) AS starts"
    )
    calendar = revisions.selectExpr(month_starts).selectExpr("explode(starts) AS start")
    zero_deltas = calendar.selectExpr(
        "last_day(start)", "explode(sequence(1, 12))", "''", "0L"
    )
    deltas = revision_deltas.union(baseline_deltas).union(zero_deltas)

    outcomes = {"completed": COMPLETED, "terminated": TERMINATED}
    sums = (
        F.expr(f"sum(if(status = '{status}', n, 0)) AS {name}_change")
        for name, status in outcomes.items()
    )
    changes = deltas.filter("month IS NOT NULL").groupBy("as_of", "month").agg(*sums)
    cumulative_window = Window.partitionBy("month").orderBy("as_of")
    totals = (
        F.sum(f"{name}_change").over(cumulative_window).alias(f"n_{name}")
        for name in outcomes
    )
    return changes.select("as_of", "month", *totals, *changes.columns[2:]).filter(
        "as_of IS NOT NULL"
    )
