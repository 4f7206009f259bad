from pyspark.sql.functions import col

from clickloom.models import baselines
from clickloom.models.baselines import AdditiveSettings, boost_categories
from tests.support import pairwise_auc, collect_sorted


def test_boosting_rounds_are_evaluated_without_materializing_margins(
    spark, monkeypatch
):
    label = (col("id") % 7 < col("id") % 4).cast("int")
    clicks_df = spark.range(280).withColumns(
        {"app": col("id") % 4, "is_attributed": label}
    )
    materialized_columns = []

    def make_spy(materialize):
        def spy(df):
            materialized_columns.extend(df.columns)
            return materialize(df)

        return spy

    for target, name in (
        (type(clicks_df), "checkpoint"),
        (baselines, "materialize_compactly"),
    ):
        monkeypatch.setattr(target, name, make_spy(getattr(target, name)))
    history = boost_categories(
        clicks_df, "id", AdditiveSettings(("app",), max_rounds=3)
    )
    expected_auc = pairwise_auc(
        *zip(*collect_sorted(clicks_df.filter("id >= 252"), "is_attributed", "app"))
    )
    assert [entry.valid_auc for entry in history] == [expected_auc] * 3
    assert not [name for name in materialized_columns if name.startswith("margin")]
