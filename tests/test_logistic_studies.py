"""Tests that the shared-scan logistic regression fits match an in-memory reference solver."""

import numpy as np
import pytest
from gridcast.plans import entries_sql
from gridcast.plans.features import FEATURES
from gridcast.plans.logistic_studies import (
    cross_validated_logistic,
    explain_predictions,
    logistic_coefficients,
    regularization_sweep,
    season_backtest,
)
from tests.awkward_tables import write_tables
from tests.support import (
    ReferenceLogisticRegression,
    brute_force_auc,
    run_jobs_concurrently,
    run_sql_to_pandas,
)

FEATURE_COLUMNS = list(FEATURES)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(folder):
    return run_sql_to_pandas(folder, entries_sql.MODEL_ROWS)


@pytest.fixture(scope="module")
def outcomes(spark, folder):
    jobs = [
        logistic_coefficients,
        regularization_sweep,
        cross_validated_logistic,
        season_backtest,
    ]
    return run_jobs_concurrently(spark, [*jobs, explain_predictions], folder)


def fit_reference_model(train_pdf, c=1.0):
    return ReferenceLogisticRegression(train_pdf[FEATURE_COLUMNS], train_pdf.winner, c)


def compute_loss_and_auc(model, test_pdf):
    features = test_pdf[FEATURE_COLUMNS]
    labels = test_pdf.winner
    return [
        model.losses(features, labels).mean(),
        brute_force_auc(labels, model.log_odds(features)),
    ]


def test_coefficients_match_reference(outcomes, rows):
    actual = outcomes[logistic_coefficients].result().to_pandas()
    reference = fit_reference_model(rows)
    assert actual.term.tolist() == [*FEATURES, "intercept"]
    np.testing.assert_allclose(
        actual.coefficient, [*reference.slopes, reference.intercept], rtol=1e-6
    )
    np.testing.assert_allclose(actual.objective, reference.objective, rtol=1e-10)
    assert actual.iterations.max() <= 12


def test_regularization_sweep_matches_reference(outcomes, rows):
    is_latest_season = rows.race_year == rows.race_year.max()
    actual = sorted(outcomes[regularization_sweep].result().rows)
    assert [row.c_value for row in actual] == [0.0001, 0.01, 0.1, 1, 10]
    for c, *metrics in actual:
        reference = fit_reference_model(rows[~is_latest_season], c)
        assert metrics == pytest.approx(
            [
                reference.objective,
                *compute_loss_and_auc(reference, rows[is_latest_season]),
            ],
            rel=1e-7,
        )


def test_cross_validation_matches_reference(outcomes, rows):
    scored_pdf = (
        outcomes[cross_validated_logistic]
        .result()
        .to_pandas()
        .merge(rows, validate="one_to_one")
    )
    assert (
        len(scored_pdf) == len(rows)
        and (scored_pdf.actual_winner == scored_pdf.winner).all()
    )
    assert (scored_pdf.predicted_winner == (scored_pdf.predicted_proba > 0.5)).all()
    assert sorted(scored_pdf.fold.unique()) == [1, 2, 3, 4, 5]
    for fold, test_pdf in scored_pdf.groupby("fold"):
        reference = fit_reference_model(scored_pdf[scored_pdf.fold != fold])
        np.testing.assert_allclose(
            test_pdf.predicted_proba,
            reference.probability(test_pdf[FEATURE_COLUMNS]),
            atol=1e-7,
        )


def test_season_backtest_matches_reference(outcomes, rows):
    actual = sorted(outcomes[season_backtest].result().rows)
    assert [row.race_year for row in actual] == sorted(rows.race_year.unique())[1:]
    for year, *metrics in actual:
        train_pdf = rows[rows.race_year < year]
        test_pdf = rows[rows.race_year == year]
        expected = [
            len(train_pdf),
            len(test_pdf),
            *compute_loss_and_auc(fit_reference_model(train_pdf), test_pdf),
        ]
        assert metrics == pytest.approx(expected, rel=1e-7)


def test_prediction_explanations_match_reference(outcomes, rows):
    actual = rows.merge(outcomes[explain_predictions].result().to_pandas(), how="outer")
    reference = fit_reference_model(rows)
    medians = np.sort(rows[FEATURE_COLUMNS], axis=0)[(len(rows) - 1) // 2]
    contributions = np.stack(actual.contributions)
    np.testing.assert_allclose(
        contributions, (actual[FEATURE_COLUMNS] - medians) * reference.slopes, rtol=1e-6
    )
    np.testing.assert_allclose(
        actual.base_log_odds, reference.log_odds([medians])[0], atol=1e-7
    )
    np.testing.assert_allclose(
        actual.predicted_proba,
        reference.probability(actual[FEATURE_COLUMNS]),
        atol=1e-7,
    )
    assert actual.top_feature.tolist() == [
        FEATURES[index] for index in np.abs(contributions).argmax(axis=1)
    ]


def test_empty_input_returns_empty_backtest_and_raises_on_fit(spark, tmp_path):
    empty_dir = write_tables(tmp_path)
    assert season_backtest(spark, empty_dir).collect() == []
    for job in (logistic_coefficients, regularization_sweep, cross_validated_logistic):
        with pytest.raises(ValueError, match="Class 0"):
            job(spark, empty_dir)
