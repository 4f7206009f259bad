import numpy as np
import pytest

from clickloom.llm.permutation import FeistelPermutation
from clickloom.llm.token_shards import (
    ShardLayout,
    read_token_shards,
    write_token_shards,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    expected_texts_by_id,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted

ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, random_text(doc_id, doc_id % 90)) for doc_id in range(400, 10, -1)),
]
SMALL_SHARD_OPTIONS = {"sequence_length": 64, "shard_sequences": 500, "waves": 3}


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, key=7)
    values = np.arange(size)
    slots = permutation.forward(values)
    assert np.array_equal(np.sort(slots), values)
    assert np.array_equal(permutation.backward(slots), values)


def test_permutations_are_pseudorandom_and_differ_by_key():
    values = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(values), key).forward(values) for key in (1, 2)
    )
    correlations = np.corrcoef([values, first, second, np.roll(first, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.03
    large_permutation = FeistelPermutation(10**15, 1)
    assert np.array_equal(
        large_permutation.backward(large_permutation.forward(values)), values
    )


@pytest.fixture(scope="module")
def export(spark, tokenizer, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("shards")
    df = with_conflicting_columns(documents(spark, ROWS))
    write_token_shards(df, str(output_dir), tokenizer, **SMALL_SHARD_OPTIONS)
    return output_dir


def test_seeking_to_each_slot_reconstructs_documents(
    spark, export, tokenizer, plain_bpe
):
    layout = ShardLayout.load(spark, str(export))
    sequences = []
    for slot in layout.order.forward(np.arange(layout.n_sequences)):
        shard_dir, offset = layout.locate(slot)
        (file,) = (export / shard_dir).glob("part-*")
        assert file.stat().st_size % layout.stride == 0
        sequences.append(
            np.fromfile(file, layout.dtype, layout.sequence_length, offset=offset)
        )
    stream = np.concatenate(sequences).tolist()

    eot_id = tokenizer.end_of_text
    expected = {
        i: [*plain_bpe.encode_ordinary(text), eot_id]
        for i, text in expected_texts_by_id(ROWS).items()
    }
    assert stream[: layout.n_tokens] == [
        token for ids in expected.values() for token in ids
    ]
    assert set(stream[layout.n_tokens :]) == {eot_id}
    index = collect_sorted(spark.read.parquet(f"{export}/documents"))
    assert {
        doc_id: stream[start : start + size] for doc_id, start, size in index
    } == expected


def test_shard_contents_are_independent_of_partitioning_and_wave_count(
    spark, export, tokenizer, tmp_path, as_if_large
):
    df = documents(spark, ROWS).repartition(5)
    write_token_shards(
        df, str(tmp_path), tokenizer, **{**SMALL_SHARD_OPTIONS, "waves": 1}
    )
    records = collect_sorted(read_token_shards(spark, str(export)))
    assert collect_sorted(read_token_shards(spark, str(tmp_path))) == records
    assert [record[0] for record in records] == list(range(len(records)))
    assert (
        collect_sorted(read_token_shards(spark, str(export), from_slot=1234))
        == records[1234:]
    )


def test_empty_input_writes_no_shards_and_existing_output_is_not_overwritten(
    spark, tokenizer, tmp_path
):
    assert (
        write_token_shards(documents(spark, []), str(tmp_path), tokenizer).n_shards == 0
    )
    assert read_token_shards(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, ["more"]), str(tmp_path), tokenizer)
