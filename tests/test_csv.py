from collections import Counter

import pytest

from clickloom.plans.staging import StagingArea
from clickloom.sources.tables import load_table
from tests.odd_tables import CSV_FILES


def test_staging_downcasts_columns_and_reconciles_line_counts(
    spark, odd_tables, tmp_path
):
    staging = StagingArea(spark, str(tmp_path))
    assert not staging.is_complete()
    for _ in range(2):
        staging.load(load_table(spark, odd_tables, "click_file_lines"))

    assert dict(staging.table("train").dtypes)["os"] == "tinyint"
    reason_counts = Counter(row.reason for row in staging.table("quarantine").collect())
    assert reason_counts == {
        "empty_line": 3,
        "bad_header": 3,
        "field_count": 3,
        "bad_id": 17,
        "bad_time": 8,
        "bad_label": 4,
    }
    assert staging.clicks().count() + reason_counts.total() + len(CSV_FILES) == sum(
        map(len, CSV_FILES.values())
    )
