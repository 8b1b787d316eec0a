"""Write accepted and quarantined rows to separate partitions in a single pass.

One write produces both ``outcome=accepted`` and ``outcome=quarantined``, so the input is scanned once, both
partitions are published together, and reading one never scans the other.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOME = "outcome"


class QuarantineSplit(NamedTuple):
    """A job's accepted and quarantined rows."""

    accepted: DataFrame
    quarantined: DataFrame


def with_outcome(df: DataFrame, failure_condition: str) -> DataFrame:
    """Add the ``outcome`` partition column, given a SQL condition that is true for invalid rows."""
    return df.withColumn(
        OUTCOME, F.expr(f"if({failure_condition}, 'quarantined', 'accepted')")
    )


def split_by_outcome(df: DataFrame) -> QuarantineSplit:
    """Split a table partitioned by outcome into accepted and quarantined rows."""
    return QuarantineSplit(
        *(
            df.filter(f"{OUTCOME} = '{outcome}'").drop(OUTCOME)
            for outcome in QuarantineSplit._fields
        )
    )
