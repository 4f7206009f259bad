"""Word tokenization and shingle hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clickloom.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: `codes` index into `vocabulary`, `offsets` mark text boundaries."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalizing the tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    offsets = sizes_to_offsets(is_nonempty)[
        sizes_to_offsets(pc.list_value_length(token_lists).to_numpy())
    ]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase tokens of Unicode letters and digits."""
    raw_tokens = tokenize_whitespace(texts)
    # Unicode operations are expensive, so apply them once per distinct token.
    lowercase_vocab = pc.utf8_lower(raw_tokens.vocabulary)
    subtokens = tokenize_whitespace(
        pc.replace_substring_regex(lowercase_vocab, r"[^\p{L}\p{M}\p{N}]+", " ")
    )
    sizes = subtokens.counts[raw_tokens.codes]
    codes = subtokens.codes[concat_ranges(subtokens.offsets[raw_tokens.codes], sizes)]
    return TokenizedTexts(
        subtokens.vocabulary, codes, sizes_to_offsets(sizes)[raw_tokens.offsets]
    )


def shingle_hashes(hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width`-word shingle starting at each word, truncated at the end of its text."""
    remaining_words = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    shingles = hashes.copy()
    for shift in range(1, width):
        shingles *= _HASH_MULTIPLIER
        shingles[:-shift] += hashes[shift:] * (remaining_words[:-shift] > shift)
    return shingles


def text_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every `width`-word shingle.

    Texts are ASCII-lowercased and split on whitespace. A text with fewer than `width` words yields
    one shingle, or none if it has no words.
    """
    tokens = tokenize_whitespace(pc.ascii_lower(texts))
    shingle_counts = np.maximum(tokens.counts - width + 1, tokens.counts > 0)
    hashes = shingle_hashes(tokens.hashes(), tokens.offsets, width)
    return (
        sizes_to_segment_ids(shingle_counts),
        hashes[concat_ranges(tokens.offsets[:-1], shingle_counts)],
    )
