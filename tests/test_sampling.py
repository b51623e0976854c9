"""Tests that stratified splits and folds have exact sizes, are randomly assigned and do not depend on partitioning."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridcast.operators import sampling
from tests.support import to_pandas


def labelled(spark, num_rows, num_positives):
    return spark.range(num_rows).select(
        "id", (F.col("id") < num_positives).cast("int").alias("label")
    )


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ({0: 5_339, 1: 293}, {0: 1_335, 1: 73}),
        ({0: 536_395, 1: 28_860}, {0: 134_099, 1: 7_215}),
        ({0: 2, 1: 2}, {0: 0, 1: 1}),
        ({0: 6, 1: 2}, {0: 1, 1: 1}),
        ({0: 4 * 10**17, 1: 4}, {0: 10**17, 1: 1}),
    ],
)
def test_compute_test_sizes_per_class(sizes, expected):
    assert sampling.compute_test_sizes(sizes, 0.25) == expected


@pytest.mark.parametrize(("rows", "winners"), [(300_001, 15_003), (4, 2)])
def test_split_assigns_lowest_hashes_per_class_to_test_set(spark, rows, winners):
    split_df = sampling.stratified_split(labelled(spark, rows, winners), "label", "id")
    sorted_pdf = to_pandas(
        split_df.withColumn("draw", F.xxhash64(F.lit(42), "id"))
    ).sort_values("draw")
    for label, test_size in sampling.compute_test_sizes(
        {0: rows - winners, 1: winners}, 0.25
    ).items():
        split_names = sorted_pdf[sorted_pdf.label == label].split_name.tolist()
        assert split_names == ["test"] * test_size + ["train"] * (
            len(split_names) - test_size
        )


def test_split_depends_on_seed_but_not_on_partitioning_or_id_range(spark):
    def get_test_ids(df, seed=42):
        split_df = sampling.stratified_split(df, "label", "id", seed=seed)
        return set(to_pandas(split_df.where("split_name = 'test'")).id)

    df = labelled(spark, 20_000, 1_000)
    test_ids = get_test_ids(df)
    assert (
        get_test_ids(df.repartition(3).sortWithinPartitions(F.desc("id"))) == test_ids
    )
    assert len(get_test_ids(df, seed=43) & test_ids) == pytest.approx(
        len(test_ids) / 4, rel=0.1
    )
    assert all(
        420 < count < 580
        for count in Counter(row_id // 2_000 for row_id in test_ids).values()
    )


def test_fold_sizes_differ_by_at_most_one_row_per_class(spark):
    folds_pdf = to_pandas(
        sampling.stratified_folds(labelled(spark, 1_010, 7), "label", "id")
    )
    assert sorted(folds_pdf[folds_pdf.label == 0].fold.value_counts()) == [
        200,
        200,
        201,
        201,
        201,
    ]
    assert sorted(folds_pdf[folds_pdf.label == 1].fold.value_counts()) == [
        1,
        1,
        1,
        2,
        2,
    ]
    assert set(folds_pdf.fold) == {1, 2, 3, 4, 5}


@pytest.mark.parametrize(
    ("divide", "winners"),
    [
        (sampling.stratified_split, 0),
        (sampling.stratified_split, 1),
        (sampling.stratified_folds, 4),
    ],
)
def test_rejects_class_with_too_few_rows(spark, divide, winners):
    with pytest.raises(ValueError, match="Class 1"):
        divide(labelled(spark, 50, winners), "label", "id")


def test_balanced_weights(spark):
    weighted_pdf = to_pandas(
        sampling.with_balanced_weights(labelled(spark, 8, 3), "label")
    ).sort_values("id")
    assert weighted_pdf.weight.tolist() == [4 / 3] * 3 + [0.8] * 5
