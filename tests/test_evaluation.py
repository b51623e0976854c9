"""Tests for evaluation metrics and estimates against hand-computed values and brute-force references."""

import itertools
from datetime import datetime

import numpy as np
import pytest

from gridcast.models.recalibration import fit_recalibration
from gridcast.plans import evaluation, evaluation_sql
from gridcast.plans.scores import LABEL_COL, SCORE_COL, read_valid_scores
from gridcast.sources.literals import create_literal_df
from tests.awkward_tables import write_tables
from tests.support import ReferenceLogisticRegression, run_sql_to_pandas, to_pandas

SAMPLE_LABELS_AND_SCORES = [
    (1, 0.9),
    (0, 0.8),
    (1, 0.8),
    (0, 0.6),
    (1, 0.5),
    (0, 0.4),
    (0, 0.3),
    (0, 0.1),
]


@pytest.fixture
def worked_case(spark):
    return (
        create_literal_df(spark, SAMPLE_LABELS_AND_SCORES, "label int, score double"),
        [],
        "label",
        "score",
    )


@pytest.fixture(scope="module")
def hard_dir(tmp_path_factory):
    """Write edge-case runs: well-spread, skewed, tied, separable, inverted, constant, tiny, single-class and invalid."""
    rng = np.random.default_rng(5)
    labels = (rng.random(12_000) < 0.1).astype(int)
    base_scores = 1 / (1 + np.exp(-rng.normal(labels, 1)))
    runs = {
        "spread": (labels, base_scores),
        "crowded": (labels, base_scores**60),
        "narrow": (labels, 0.5 + base_scores * 1e-9),
        "tied": (labels, np.where(base_scores < 0.6, 0, base_scores.round(1))),
        "separated": (labels[:2_000], 0.49 + 0.02 * labels[:2_000]),
        "certain": (labels[:300], labels[:300] * 1.0),
        "reversed": (labels[:500], 1 - base_scores[:500]),
        "constant": (labels[:300], np.full(300, 0.9)),
        "pair": (np.array([0, 1]), np.array([1.0, 0.0])),
        "one class": (np.zeros(1_500, dtype=int), base_scores[:1_500]),
        "unusable": (np.array([-1, 0, 1]), np.array([0.5, np.nan, 1.5])),
    }
    rows = [
        (run_id, run_id, 1, 1, 1, label, score, datetime(2025, 1, 1))
        for run_id, (run_labels, scores) in runs.items()
        for label, score in zip(run_labels.tolist(), scores.tolist(), strict=True)
    ]
    return write_tables(tmp_path_factory.mktemp("hard"), scored_entries=rows)


@pytest.fixture(scope="module")
def hard_runs(hard_dir):
    valid_pdf = run_sql_to_pandas(hard_dir, evaluation_sql.VALID_SCORES)
    return {
        run_id: (pdf[LABEL_COL].to_numpy(), pdf[SCORE_COL].to_numpy())
        for run_id, pdf in valid_pdf.groupby("run_id")
    }


@pytest.fixture(scope="module")
def corrections(hard_runs):
    """Return the labels, clipped log-odds and reference recalibration model for each run with both classes."""
    reference_fits = {}
    for run_id, (labels, scores) in hard_runs.items():
        clipped = np.clip(scores, 1e-6, 1 - 1e-6)
        log_odds = np.log(clipped / (1 - clipped))[:, None]
        if labels.any():
            reference_fits[run_id] = (
                labels,
                log_odds,
                ReferenceLogisticRegression(log_odds, labels, balanced=False),
            )
    return reference_fits


def test_comparison_breaks_ties_by_later_model_and_ranks_before_rounding(spark):
    rows = [
        ("a", "f1", 0.5),
        ("b", "f1", 0.5),
        ("c", "f1", 0.1),
        ("a", "accuracy", 0.9),
    ]
    rows += [("a", "recall", 0.50004), ("b", "recall", 0.50001), ("c", "recall", 0.5)]
    metrics_df = create_literal_df(
        spark, rows, "model_name string, metric_key string, metric_value double"
    )
    assert evaluation.build_comparison_table(metrics_df, ["a", "b", "c"]).collect() == [
        ("accuracy", 0.9, None, None, None),
        ("precision", None, None, None, None),
        ("recall", 0.5, 0.5, 0.5, "a"),
        ("f1", 0.5, 0.5, 0.1, "b"),
        ("roc_auc", None, None, None, None),
    ]


def test_auc_standard_error_requires_ten_rows_per_class_and_can_be_zero(
    spark, hard_dir
):
    std_errors = (
        to_pandas(evaluation.auc_standard_error(spark, hard_dir))
        .set_index("run_id")
        .std_error
    )
    assert not {"pair", "one class", "unusable"} & set(std_errors.index)
    assert std_errors[["separated", "certain", "constant"]].tolist() == [0, 0, 0]
    assert (
        std_errors["spread"] == pytest.approx(std_errors["crowded"])
        and 0.005 < std_errors["spread"] < 0.01
    )


def test_approx_auc_is_close_to_exact_across_score_distributions(spark, hard_dir):
    approx_pdf = (
        to_pandas(evaluation.approx_roc_auc(spark, hard_dir))
        .set_index("run_id")
        .sort_index()
    )
    exact_pdf = (
        run_sql_to_pandas(hard_dir, evaluation_sql.ROC_AUC)
        .set_index("run_id")
        .sort_index()
    )
    assert approx_pdf.drop(columns="roc_auc").equals(exact_pdf.drop(columns="roc_auc"))
    np.testing.assert_allclose(approx_pdf.roc_auc, exact_pdf.roc_auc, atol=0.003)


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(
    spark, hard_dir, hard_runs
):
    rows = evaluation.approx_score_quantiles(spark, hard_dir).collect()
    assert len(rows) == 7 * sum(len(set(labels)) for labels, _ in hard_runs.values())
    for model_name, label, percentile, row_count, score in rows:
        labels, scores = hard_runs[model_name]
        sorted_scores = np.sort(scores[labels == label])
        ranks = np.flatnonzero(sorted_scores == score) + 1
        assert row_count == len(sorted_scores)
        assert (
            np.abs(ranks - row_count * percentile / 100).min() <= row_count / 1_000 + 1
        )


@pytest.mark.parametrize(
    "rows_per_task", [100_000, 1_000], ids=["in buckets", "large runs spread out"]
)
def test_recalibration_matches_reference_fit_per_run(
    spark, hard_dir, corrections, rows_per_task
):
    fits = fit_recalibration(
        read_valid_scores(spark, hard_dir),
        "run_id",
        LABEL_COL,
        SCORE_COL,
        rows_per_task,
    ).collect()
    assert sorted(fit.run_id for fit in fits) == sorted(corrections)
    for run_id, *actual in fits:
        labels, log_odds, reference = corrections[run_id]
        loss_before = np.logaddexp(0, (1 - 2 * labels) * log_odds[:, 0]).mean()
        loss_after = reference.losses(log_odds, labels).mean()
        assert actual == pytest.approx(
            [
                len(labels),
                *reference.slopes,
                reference.intercept,
                loss_before,
                loss_after,
            ],
            abs=1e-6,
        )


def test_recalibrated_probabilities_match_reference(
    spark, hard_dir, hard_runs, corrections
):
    predictions_by_run = to_pandas(
        evaluation.recalibrated_predictions(spark, hard_dir)
    ).groupby("run_id")
    assert predictions_by_run.size().to_dict() == {
        run_id: len(labels) for run_id, (labels, _) in hard_runs.items()
    }
    assert predictions_by_run.get_group("one class").calibrated_proba.isna().all()
    for run_id, (_, log_odds, reference) in corrections.items():
        actual = np.sort(predictions_by_run.get_group(run_id).calibrated_proba)
        np.testing.assert_allclose(
            actual, np.sort(reference.probability(log_odds)), atol=1e-7
        )
