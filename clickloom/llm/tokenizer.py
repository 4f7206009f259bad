"""A byte-level BPE vocabulary that travels with the tasks that use it."""

import base64
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from clickloom.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The usual split of byte-level vocabularies, with possessive repeats so that it seldom backtracks.
_PRETOKENIZE_PATTERN = r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

_LONG_WHITESPACE_CHARS = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{_LONG_WHITESPACE_CHARS},}}+(?=.)", re.DOTALL
)

# Whether a character that starts with a given byte of UTF-8 is sure not to be white space.
_IS_VISIBLE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)

# From a batch of texts to all their token ids and the offsets of the texts among those.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Tokenizer:
    """The bytes of each token, by id. The next free id ends a document; no text encodes to it."""

    pieces: tuple[bytes, ...]

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Read a tiktoken rank file; by default the multilingual one in `TOKENIZER_DIR`.

        Only this process needs to reach the file.
        """
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError("give the path of a rank file, or set TOKENIZER_DIR")
            path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        by_id = {int(rank): base64.b64decode(piece) for piece, rank in lines}
        return cls(tuple(by_id[rank] for rank in range(len(by_id))))

    @property
    def end_of_text(self) -> int:
        return len(self.pieces)

    @property
    def dtype(self) -> np.dtype:
        """The narrowest little-endian type that holds every id."""
        return np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    def encoder(self) -> Encoder:
        """Build the encoding function. That takes a moment, so a task does it once.

        No token reaches across the start of a word, so each different word of a batch is encoded
        once, and its ids are copied to wherever it stands.
        """
        ranks = {piece: rank for rank, piece in enumerate(self.pieces)}
        # Without a special token to search for, tiktoken finds an empty one at every byte.
        special = {"<|endoftext|>": self.end_of_text}
        bpe = tiktoken.Encoding(
            "corpus",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )
        widths = np.array([len(piece) for piece in self.pieces])

        def encode_text(text: str) -> np.ndarray:
            parts = [
                bpe.encode_to_numpy(part, disallowed_special=())
                for part in _split_long_whitespace(text)
            ]
            return parts[0] if len(parts) == 1 else np.concatenate(parts)

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            parts, is_word, edges = _split_at_words(texts)
            words = parts.filter(is_word).dictionary_encode()
            content, word_edges = unpack_binary(words.dictionary)
            of_words = encode_text(content.tobytes().decode())
            of_heads = [
                encode_text(head.decode())
                for head in parts.filter(~is_word).to_pylist()
            ]

            sizes = np.diff(
                np.searchsorted(sizes_to_offsets(widths[of_words]), word_edges)
            )
            sizes = np.append(sizes, np.fromiter(map(len, of_heads), np.int64))
            entries = np.empty(len(parts), np.int64)
            entries[is_word] = words.indices.to_numpy()
            entries[~is_word] = np.arange(len(words.dictionary), len(sizes))
            starts = sizes_to_offsets(sizes)[entries]
            sizes = sizes[entries]
            ids = np.concatenate([of_words, *of_heads])
            return ids[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)[edges]

        return encode


def _split_at_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """The parts of all texts, whether each is a word, and the offsets of the texts among them.

    A word starts with a space and a visible character. Before the first one stands the head.
    """
    content, edges = unpack_binary(texts)
    is_word = np.zeros(len(content) + 1, bool)
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    is_word[spaces] = _IS_VISIBLE[content[spaces + 1]]
    is_word[edges - 1] = False
    is_cut = is_word.copy()
    is_cut[edges] = True
    cuts = np.flatnonzero(is_cut)
    return pack_binary(content, cuts), is_word[cuts[:-1]], np.searchsorted(cuts, edges)


def _split_long_whitespace(text: str) -> list[str]:
    """Cut before the last character of each huge run of white space.

    The split pattern puts a boundary there too, but would overflow its stack in finding it.
    """
    if len(text) <= _LONG_WHITESPACE_CHARS:
        return [text]
    cuts = [gap.end() - 1 for gap in _LONG_WHITESPACE_PATTERN.finditer(text)]
    return [text[start:end] for start, end in zip([0, *cuts], [*cuts, None])]
