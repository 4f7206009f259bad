import re

from clickloom.operators.skew import ROWS_PER_TASK_KEY
from clickloom.queries import evaluation
from clickloom.session import default_settings, get_shuffle_partitions
from tests.support import assert_matches_sql, get_physical_plan


def test_range_partition_count_scales_with_input_without_changing_auc(
    spark, odd_tables, as_if_large
):
    row_count = spark.read.parquet(f"{odd_tables}/train_clicks.parquet").count()
    with default_settings(spark, {ROWS_PER_TASK_KEY: str(row_count // 14)}):
        auc_df = evaluation.roc_auc_by_segment(spark, odd_tables)
    (num_partitions,) = re.findall(
        r"rangepartitioning\(.*?, (\d+)\)", get_physical_plan(auc_df)
    )
    assert int(num_partitions) > 2 * get_shuffle_partitions(spark)
    assert_matches_sql(auc_df, evaluation.ROC_AUC_BY_SEGMENT_SQL, odd_tables)
