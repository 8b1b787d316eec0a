"""Test that the models beat simple baselines on the test set, avoid data leakage, and can score any row."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import row_multiset, create_df, run_sql, stages_run
from trialyard.models import forecast, sponsors, studies, tokens
from trialyard.plans import estimates as plans
from trialyard.plans.sql_parts import PARENTS, parse_date_sql, explode_items_sql
from trialyard.schema import STUDY_TYPES
from trialyard.sources.tables import read_table, read_trials_and_pharma

DATED_TRIALS_SQL = f"(SELECT *, {parse_date_sql('start_date')} AS started, {parse_date_sql('completion_date')} AS ended FROM trials)"

MONTHLY_COMPLETIONS_SQL = f"""
WITH done AS (SELECT {explode_items_sql("conditions")} AS condition, ended FROM {DATED_TRIALS_SQL} WHERE status = 'COMPLETED')
SELECT condition, month, count(*) FILTER (year(ended) = 2022 AND month(ended) = month) AS n_actual,
       count(*) FILTER (year(ended) = 2021 AND month(ended) = month) AS n_year_before
FROM (SELECT *, unnest(range(1, 13)) AS month FROM done) GROUP BY ALL HAVING min(year(ended)) < 2022
"""


def area_under_curve(labels, scores):
    n_positives = labels.sum()
    return (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(labels) - n_positives)
    )


def test_termination_risk_meets_auc_threshold_on_test_set(spark, medium_dir):
    # Once a session has used an Observation, it can no longer be serialized into tasks along with a model.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    test_pdf = (
        plans.termination_risk(spark, medium_dir).where("used_for = 'test'").toPandas()
    )
    assert area_under_curve(test_pdf.status == "TERMINATED", test_pdf.risk) >= 0.7


def test_duration_estimate_beats_median_baseline(spark, medium_dir):
    estimates_pdf = plans.duration_estimate(spark, medium_dir).toPandas()
    test_pdf = estimates_pdf[estimates_pdf.used_for == "test"]
    train_median = estimates_pdf[estimates_pdf.used_for == "train"].actual_days.median()
    model_error, baseline_error = (
        np.log(prediction / test_pdf.actual_days).abs().mean()
        for prediction in (test_pdf.estimated_days, train_median)
    )
    assert model_error <= 0.85 * baseline_error


def test_predicted_types_beat_majority_class_baseline(spark, medium_dir):
    test_pdf = (
        plans.fill_study_type(spark, medium_dir).where("used_for = 'test'").toPandas()
    )
    assert (test_pdf.predicted_type != test_pdf.study_type).mean() <= (
        test_pdf.study_type != STUDY_TYPES[0]
    ).mean() / 4


def test_pharma_scores_meet_auc_threshold_without_label_leakage(spark, medium_dir):
    trials, pharma = read_trials_and_pharma(spark, medium_dir)
    scores_pdf = (
        plans.unlisted_pharma_scores(spark, medium_dir).toPandas().set_index("sponsor")
    )
    assert area_under_curve(scores_pdf.is_pharma, scores_pdf.score) >= 0.85
    top_parent = scores_pdf[scores_pdf.is_pharma].n.idxmax()
    rescored_df = sponsors.unlisted_pharma_scores(
        trials, pharma.where(F.col("parent_company") != top_parent)
    )
    row = rescored_df.where(F.col("sponsor") == top_parent).first()
    assert not row.is_pharma and row.score == pytest.approx(
        scores_pdf.score[top_parent], rel=1e-6
    )


def test_sponsor_segments_converge_to_compact_clusters(spark, medium_dir):
    segments_pdf = plans.sponsor_segments(spark, medium_dir).toPandas()
    profiles = segments_pdf[list(sponsors.PROFILE_SHARES)]
    centroids = profiles.groupby(segments_pdf.segment).mean()
    assigned_sq_dist = (
        (profiles.values - centroids.loc[segments_pdf.segment].values) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((profiles.values[:, None] - centroids.values) ** 2).sum(axis=2).min(axis=1)
    )
    assert list(centroids.index) == list(range(8))
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.99
    assert (
        assigned_sq_dist.sum() <= 0.4 * ((profiles - profiles.mean()) ** 2).values.sum()
    )


def test_sponsor_features_and_labels_match_sql_on_edge_cases(spark, awkward_dir):
    shares_sql = ", ".join(
        f"avg(if({predicate}, 1, 0))" for predicate in sponsors.PROFILE_SHARES.values()
    )
    per_sponsor_sql = (
        "SELECT sponsor, {} FROM trials WHERE sponsor <> '' GROUP BY sponsor"
    )
    segments = plans.sponsor_segments(spark, awkward_dir).collect()
    assert row_multiset(row[:-1] for row in segments) == row_multiset(
        run_sql(awkward_dir, per_sponsor_sql.format(shares_sql))[1]
    )
    assert len({row[1:] for row in segments}) == len({row[1:-1] for row in segments})

    scores = plans.unlisted_pharma_scores(spark, awkward_dir).collect()
    labels = run_sql(
        awkward_dir, per_sponsor_sql.format(f"count(*), sponsor IN {PARENTS}")
    )[1]
    assert row_multiset(row[:-1] for row in scores) == row_multiset(labels) and all(
        0 <= row.score <= 1 for row in scores
    )


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    columns, sql_rows = run_sql(medium_dir, MONTHLY_COMPLETIONS_SQL)
    forecast_pdf = plans.completions_forecast(spark, medium_dir).toPandas()
    joined_pdf = forecast_pdf.merge(pd.DataFrame(sql_rows, columns=columns))
    assert len(joined_pdf) == len(forecast_pdf) == len(sql_rows)
    model_error, baseline_error = (
        ((prediction - joined_pdf.n_actual) ** 2).sum()
        for prediction in (joined_pdf.forecast, joined_pdf.n_year_before)
    )
    assert model_error <= 0.6 * baseline_error


def test_forecast_ignores_target_year_data(spark, awkward_dir):
    trials = read_table(spark, awkward_dir, "trials")
    full_data_forecast, history_only_forecast = (
        forecast.completions_forecast(df, 2022).drop("n_actual").collect()
        for df in (trials, trials.where("trim(completion_date) < '2022'"))
    )
    assert row_multiset(full_data_forecast) == row_multiset(
        history_only_forecast
    ) and all(0 <= row.forecast < np.inf for row in full_data_forecast)


@pytest.mark.parametrize(
    "plan, described, is_valid",
    [
        (
            plans.termination_risk,
            """id, status, CASE WHEN status IN ('COMPLETED', 'TERMINATED') AND ended IS NOT NULL
                                THEN if(year(ended) < 2022, 'train', 'test') ELSE 'score' END""",
            lambda risk: 0 <= risk <= 1,
        ),
        (
            plans.duration_estimate,
            """id,
               if(status = 'COMPLETED' AND ended > started, if(year(ended) < 2022, 'train', 'test'), 'score') AS use,
               if(use = 'score', NULL, ended - started)""",
            lambda days: 0 < days < np.inf,
        ),
        (
            plans.fill_study_type,
            f"id, study_type, if(study_type IN {STUDY_TYPES}, if(year(started) >= 2022, 'test', 'train'), 'score')",
            lambda predicted: predicted in STUDY_TYPES,
        ),
    ],
    ids=["risk", "duration", "type"],
)
def test_every_edge_case_row_is_scored(spark, awkward_dir, plan, described, is_valid):
    rows = plan(spark, awkward_dir).collect()
    assert row_multiset(row[:-1] for row in rows) == row_multiset(
        run_sql(awkward_dir, f"SELECT {described} FROM {DATED_TRIALS_SQL}")[1]
    )
    assert all(is_valid(row[-1]) for row in rows)


def test_held_out_rows_are_excluded_from_training(spark):
    def make_study(sponsor, status, year):
        return {
            "id": sponsor,
            "sponsor": sponsor,
            "status": status,
            "completion_date": year,
        }

    train_rows = [
        make_study("risky", "TERMINATED", "2021"),
        make_study("safe", "COMPLETED", "2021"),
    ] * 60
    test_rows = [
        make_study("risky", "COMPLETED", "2022"),
        make_study("safe", "TERMINATED", "2022"),
    ] * 600
    risks = {
        row.id: row.risk
        for row in studies.termination_risk(
            create_df(spark, "trials", train_rows + test_rows)
        ).collect()
    }
    assert risks["risky"] > 0.9 and risks["safe"] < 0.1


def test_label_mapping_is_correct_when_a_class_is_missing_from_training(spark):
    rows = [
        {"id": study_type, "study_title": study_type.lower(), "study_type": study_type}
        for study_type in STUDY_TYPES[1:]
    ] * 30
    assert all(
        row.predicted_type == row.id
        for row in studies.fill_study_type(create_df(spark, "trials", rows)).collect()
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_models_handle_insufficient_training_data(spark, size):
    outcomes = [("COMPLETED", "2020"), ("TERMINATED", "2020"), ("COMPLETED", "2021")]
    rows = [
        {
            "id": "x",
            "sponsor": study_type,
            "study_type": study_type,
            "status": status,
            "start_date": "2019",
            "completion_date": end,
        }
        for study_type, (status, end) in zip(STUDY_TYPES[:size], outcomes)
    ]
    trials = create_df(spark, "trials", rows)
    results = [
        studies.termination_risk(trials),
        studies.duration_estimate(trials),
        studies.fill_study_type(trials),
        sponsors.sponsor_segments(trials),
        sponsors.unlisted_pharma_scores(
            trials, create_df(spark, "pharma", [("unit", STUDY_TYPES[0])])
        ),
    ]
    for result_df in results:
        assert [row[-1] is not None for row in result_df.collect()] == [True] * size
    assert forecast.completions_forecast(trials, 2022).isEmpty()


def test_rare_tokens_affect_scores_in_large_vocabulary(spark):
    common = [
        (f"sponsor {n}", ["COMPLETED", "TERMINATED"][n % 2]) for n in range(6000)
    ] * 2
    rare = [
        pair
        for n in range(20)
        for pair in ((f"safe {n}", "COMPLETED"), (f"risky {n}", "TERMINATED"))
    ]
    rows = [
        {"id": name, "sponsor": name, "status": status, "completion_date": "2020"}
        for name, status in common + rare
    ]
    risks_pdf = studies.termination_risk(create_df(spark, "trials", rows)).toPandas()
    safe_median, risky_median = (
        risks_pdf[risks_pdf.id.str.startswith(prefix)].risk.median()
        for prefix in ("safe", "risky")
    )
    assert safe_median + 0.002 < risks_pdf.risk.mean() < risky_median - 0.002


def make_large_vocabulary_examples(spark, n_tokens):
    """Build two examples for each of ``n_tokens`` tokens, where the token alone determines the label."""
    return spark.range(0, 2 * n_tokens, 1, 2).selectExpr(
        "id % 2 AS label", f"array('all', 'w' || id % {n_tokens}) AS tokens"
    )


@pytest.mark.parametrize(
    "learner", [tokens.logistic_regression, tokens.ridge_regression, tokens.naive_bayes]
)
def test_fits_full_vocabulary_with_bounded_weights_on_driver(
    spark, monkeypatch, learner
):
    monkeypatch.setattr(tokens, "COMMON_TOKENS", 1, raising=False)
    train_df = make_large_vocabulary_examples(spark, 2000)
    sizes = []
    model = tokens.fit_tokens(
        train_df, lambda size: sizes.append(size) or learner(size)
    )
    assert sizes[0].features == 1024

    score_col = (
        F.col("prediction")
        if learner is tokens.ridge_regression
        else tokens.positive_probability()
    )
    scores_pdf = model.score(
        train_df.union(spark.sql("SELECT 2, array('all', 'unseen')")), score_col
    ).toPandas()
    train_pdf = scores_pdf[scores_pdf.label < 2]
    assert (
        len(train_pdf) == 4000
        and ((train_pdf.score - 0.5) * (2 * train_pdf.label - 1) > 0.01).all()
    )
    assert list(scores_pdf[scores_pdf.label == 2].score) == pytest.approx([0.5])


def test_collinear_rare_tokens_share_weight(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(tokens, "COMMON_TOKENS", 1)
    train_df = spark.range(0, 200, 1, 2).selectExpr(
        "id % 2 AS label", "array('all', 'a' || label, 'b' || label) AS tokens"
    )
    scored_rows = (
        tokens.fit_tokens(train_df, tokens.ridge_regression)
        .score(train_df, F.col("prediction"))
        .collect()
    )
    # Two tokens co-occur in 100 examples, so an L2 penalty of 2 gives a shrinkage factor of 200 / 202.
    assert all(
        row.score == pytest.approx(0.5 + (row.label - 0.5) * 200 / 202, abs=1e-4)
        for row in scored_rows
    )


@pytest.mark.parametrize(
    "learner", [tokens.logistic_regression, tokens.ridge_regression]
)
def test_coefficients_are_dense_for_constant_time_lookup(spark, learner):
    assert isinstance(
        tokens.fit_tokens(
            make_large_vocabulary_examples(spark, 20), learner
        ).fitted.common.coefficients,
        DenseVector,
    )


def test_driver_result_size_stays_bounded_as_vocabulary_grows(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(tokens, "COMMON_TOKENS", 1, raising=False)
    result_sizes = []
    for n_tokens in (2000, 40_000):
        with stages_run(spark) as stages:
            tokens.fit_tokens(
                make_large_vocabulary_examples(spark, n_tokens),
                tokens.logistic_regression,
            )
        result_sizes.append(sum(stage.resultSize() for stage in stages))
    assert 0 < result_sizes[1] < 2 * result_sizes[0]
