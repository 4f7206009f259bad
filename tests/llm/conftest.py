"""Shared fixtures for the tokenizer and a reference BPE encoder to compare against."""

import pytest
import tiktoken

from clickloom.llm.tokenizer import Tokenizer

REFERENCE_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="session")
def plain_bpe(tokenizer):
    ranks = {piece: rank for rank, piece in enumerate(tokenizer.pieces)}
    settings = {
        "pat_str": REFERENCE_PRETOKENIZER_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("plain", **settings)
