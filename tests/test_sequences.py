"""Tests for finding keys with identical sequences."""

from clickloom.operators import corpus
from clickloom.operators.skew import HotKeys, key_hash
from clickloom.session import create_small_dataframe
from tests.support import collect_sorted


def test_hot_and_non_hot_keys_are_compared_without_checkpointing_clicks(
    spark, monkeypatch
):
    apps = [None if n % 7 == 0 else n % 5 for n in range(200)]
    rows = [
        ("train" if position < 120 else "test", (position % 120) ** 5 * 3 + ip, ip, app)
        for ip, sequence in enumerate([apps, apps, apps[::-1]])
        for position, app in enumerate(sequence)
    ]
    clicks_df = create_small_dataframe(
        spark, rows, "split string, id bigint, ip bigint, app bigint"
    )

    def mark_nonzero_ips_as_hot(df, keys, replicate, **_):
        replicated_df = replicate(df.filter("ip > 0"))
        hashes = collect_sorted(
            replicated_df.select(key_hash(replicated_df, keys)).distinct()
        )
        return [HotKeys(tuple(keys), tuple(value for (value,) in hashes))]

    checkpoint_row_counts = []
    original_checkpoint = type(clicks_df).checkpoint

    def checkpoint_and_count(df):
        df = original_checkpoint(df)
        checkpoint_row_counts.append(df.count())
        return df

    monkeypatch.setattr(corpus, "find_hot_keys", mark_nonzero_ips_as_hot)
    monkeypatch.setattr(type(clicks_df), "checkpoint", checkpoint_and_count)
    tokens_df = corpus.assign_sequence_tokens(clicks_df, [("ip", "app")]).drop(
        *corpus.PAIR_COLUMNS
    )
    assert collect_sorted(tokens_df) == [(0, 200, 0, 2), (1, 200, 0, 2), (2, 200, 1, 1)]
    assert max(checkpoint_row_counts) == 3
