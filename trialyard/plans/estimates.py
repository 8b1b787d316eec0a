"""Plans for sketches and models. Results are approximate, so the tests check error bounds and holdout accuracy."""

from pyspark.sql import DataFrame, SparkSession

from trialyard.analyses import estimates
from trialyard.models import forecast, sponsors, studies
from trialyard.models.tokens import HOLDOUT_YEAR
from trialyard.operators.bloom import BloomFilter
from trialyard.sources.tables import read_table, read_trials_and_pharma
from trialyard.storage.scratch import scratch_folder
from trialyard.storage.table import Table


def approx_study_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate study and sponsor counts per start year and overall from stored sketches."""
    summaries = Table(spark, scratch_folder(spark, "period-summaries"))
    summaries.replace(estimates.period_summaries(read_table(spark, data_dir, "trials")))
    return estimates.approx_study_counts(summaries.read())


def approx_frequent_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conditions that account for at least 0.5% of all mentions, with estimated counts."""
    return estimates.approx_frequent_conditions(read_table(spark, data_dir, "trials"))


def approx_enrollment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate enrollment quartiles and upper percentiles per study type."""
    return estimates.approx_enrollment_quantiles(read_table(spark, data_dir, "trials"))


def approx_pharma_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check sponsors against a stored Bloom filter of parent companies."""
    trials, pharma = read_trials_and_pharma(spark, data_dir)
    parent_filter = BloomFilter(Table(spark, scratch_folder(spark, "parent-filter")))
    parent_filter.build(pharma, "parent_company")
    return estimates.approx_pharma_screen(trials, parent_filter)


def termination_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each study's probability of termination."""
    return studies.termination_risk(read_table(spark, data_dir, "trials"))


def duration_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each study's duration."""
    return studies.duration_estimate(read_table(spark, data_dir, "trials"))


def fill_study_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each study's most likely type, including where the type is missing."""
    return studies.fill_study_type(read_table(spark, data_dir, "trials"))


def unlisted_pharma_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sponsor's similarity to the known parent companies."""
    return sponsors.unlisted_pharma_scores(*read_trials_and_pharma(spark, data_dir))


def sponsor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sponsors into eight segments by portfolio similarity."""
    return sponsors.sponsor_segments(read_table(spark, data_dir, "trials"))


def completions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each condition's monthly completions in 2022 from earlier years, alongside the actual counts."""
    return forecast.completions_forecast(
        read_table(spark, data_dir, "trials"), HOLDOUT_YEAR
    )
