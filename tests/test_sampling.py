import math

import pytest
from pyspark.sql.functions import col, floor, when

from clickloom.operators import sampling
from clickloom.queries import logs
from clickloom.schema import LABEL
from tests.support import collect_sorted, sql_to_pandas


def labelled(spark, num_positives, num_negatives):
    """Generate positive and negative rows, followed by two rows with invalid labels (2 and null)."""
    row_id = col("id")
    num_labelled = num_positives + num_negatives
    label = (
        when(row_id < num_positives, 1)
        .when(row_id < num_labelled, 0)
        .when(row_id == num_labelled, 2)
    )
    return spark.range(num_labelled + 2).withColumn(LABEL, label)


@pytest.mark.parametrize(
    ("positives", "negatives"), [(0, 10), (3, 1), (5, 0), (70, 20_000)]
)
def test_downsampling_returns_exact_class_counts(spark, positives, negatives):
    sample_df = sampling.downsample_negatives(
        labelled(spark, positives, negatives), "id"
    )
    assert (
        collect_sorted(sample_df, LABEL)
        == [(0,)] * min(positives, negatives) + [(1,)] * positives
    )


@pytest.mark.parametrize(
    "downsample", [sampling.downsample_negatives, sampling.downsample_by_rate]
)
def test_sample_depends_on_seed_not_partitioning(spark, downsample):
    df = labelled(spark, 50, 2000)
    sampled_rows = collect_sorted(downsample(df, "id"))
    assert collect_sorted(downsample(df.repartition(5), "id")) == sampled_rows
    assert collect_sorted(downsample(df, "id", seed=1)) != sampled_rows


@pytest.mark.parametrize(
    "downsample", [sampling.downsample_negatives, sampling.downsample_by_rate]
)
def test_negatives_are_sampled_uniformly(spark, downsample):
    negatives_df = sampling.filter_by_label(
        downsample(labelled(spark, 4000, 100_000), "id"), 0
    )
    decile_counts = (
        negatives_df.groupBy(floor((col("id") - 4000) / 10_000)).count().collect()
    )
    assert len(decile_counts) == 10
    assert all(abs(count - 400) <= 5 * math.sqrt(400) for _, count in decile_counts)


def test_downsample_by_rate_is_empty_without_positives(spark):
    assert sampling.downsample_by_rate(labelled(spark, 0, 10), "id").collect() == []


def test_validation_size_is_capped_per_class(spark):
    df = labelled(spark, 11, 500)
    validation_df = df.where(sampling.stratified_tail_condition(df, "id", max_rows=6))
    assert collect_sorted(validation_df) == [
        (9, 1),
        (10, 1),
        (508, 0),
        (509, 0),
        (510, 0),
    ]


def test_tail_holdout_ignores_labels(spark):
    train_df, validation_df = sampling.split_tail_holdout(
        labelled(spark, 10, 20), "id", size=3
    )
    assert collect_sorted(validation_df) == [(29, 0), (30, 2), (31, None)]
    assert train_df.count() == 29


def test_balanced_training_set_assigns_one_role_per_labelled_click(spark, odd_tables):
    roles_pdf = logs.balanced_training_set(spark, odd_tables).toPandas()
    clicks_pdf = sql_to_pandas(
        odd_tables, "FROM train_clicks WHERE is_attributed IN (0, 1)"
    )
    assert sorted(zip(roles_pdf.row_id, roles_pdf[LABEL])) == sorted(
        zip(clicks_pdf.row_id, clicks_pdf[LABEL])
    )

    sample_pdf = roles_pdf[roles_pdf.role != "dropped"].sort_values("row_id")
    class_size = int(clicks_pdf[LABEL].sum())
    holdout_size = math.ceil(class_size / 10)
    for label in (0, 1):
        assert (
            list(sample_pdf[sample_pdf[LABEL] == label].role)
            == ["train"] * (class_size - holdout_size) + ["valid"] * holdout_size
        )
    assert set(logs.negative_downsample(spark, odd_tables).toPandas().row_id) == set(
        sample_pdf.row_id
    )


def test_weights_are_inverse_of_sampling_rate(spark, odd_tables):
    sample_pdf = logs.negative_downsample_by_rate(spark, odd_tables).toPandas()
    class_counts = sql_to_pandas(odd_tables, "FROM train_clicks")[LABEL].value_counts()
    assert list(sample_pdf[sample_pdf[LABEL] == 1].weight) == [1.0] * class_counts[1]
    assert sample_pdf[sample_pdf[LABEL] != 1].weight.unique() == pytest.approx(
        [class_counts[0] / class_counts[1]]
    )
