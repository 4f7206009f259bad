"""Tests for the tokenizer. All texts are synthetic."""

import random

import pyarrow as pa
import tiktoken


def encode_to_lists(encode, texts):
    ids, offsets = encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def test_repeated_word_is_encoded_once(tokenizer, plain_bpe, monkeypatch):
    texts = ["the cat sat on the mat " * 200, " the mat sat" * 200]
    expected = [plain_bpe.encode_ordinary(text) for text in texts]
    encoder_inputs = []
    original_encode = tiktoken.Encoding.encode_to_numpy

    def encode_spy(bpe, text, **kwargs):
        encoder_inputs.append(text)
        return original_encode(bpe, text, **kwargs)

    monkeypatch.setattr(tiktoken.Encoding, "encode_to_numpy", encode_spy)
    assert encode_to_lists(tokenizer.encoder(), texts) == expected
    assert "".join(encoder_inputs).count("sat") == 1


def test_mixed_whitespace_encoding_matches_reference_bpe(tokenizer, plain_bpe):
    rng = random.Random(4)
    encode = tokenizer.encoder()
    symbols = [*"      ab1'st.\n\t\r\x1c\x00\x85\xa0   　é中あ—", "<|endoftext|>"]
    for _ in range(500):
        sizes = [rng.randrange(9) for _ in range(rng.randrange(1, 5))]
        texts = ["".join(rng.choices(symbols, k=size)) for size in sizes]
        assert encode_to_lists(encode, texts) == [
            plain_bpe.encode_ordinary(text) for text in texts
        ]
