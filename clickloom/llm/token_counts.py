"""Per-section token counts, based on tokenizing the whole document.

Tokenizing sections separately would change the tokens at their boundaries, so the counts would not
sum to the document total.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, length, lit, struct

from clickloom.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    slice_batches,
    unpack_binary,
)
from clickloom.llm.documents import sanitize_text
from clickloom.llm.tokenizer import Tokenizer

ASSIGNMENT_RULES = ("first", "middle", "last")

_SECTIONS_SCHEMA = "array<struct<name: string, start: bigint, end: bigint>>"
_COUNTS_SCHEMA = (
    "doc_id bigint, section bigint, name string, start bigint, end bigint, "
    "n_tokens bigint, n_crossing bigint, doc_tokens bigint"
)


def section_token_counts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sections: Column | None = None,
    rule: str = "middle",
) -> DataFrame:
    """Return one row of token counts for each section of each input row.

    `sections` is an array of (name, start, end) in code points, with exclusive ends. It defaults to
    the text's lines, including line terminators. Each token is assigned to the sections containing
    the character selected by `rule`: its "first", "last" or "middle" one (the later on a tie).
    Counts for sections that partition a text therefore sum to `doc_tokens`. `n_crossing` counts
    tokens that lie only partly inside the section.

    Sections may overlap or leave gaps. They are clipped to the text, and a null bound defaults to
    the start or end of the text. A row without sections produces no output. A null or empty text
    has one empty line. Rows are processed independently, so null and duplicate ids pass through.
    """
    if rule not in ASSIGNMENT_RULES:
        raise ValueError(f"rule must be one of {ASSIGNMENT_RULES}")
    columns = [col("doc_id").cast("bigint"), sanitize_text().alias("text")]
    if sections is not None:
        columns.append(sections.cast(_SECTIONS_SCHEMA).alias("sections"))
    count_tokens = partial(_count_section_tokens, tokenizer=tokenizer, rule=rule)
    return docs.select(*columns).mapInArrow(count_tokens, _COUNTS_SCHEMA)


def field_token_counts(
    df: DataFrame,
    fields: Sequence[str],
    tokenizer: Tokenizer,
    separator: str = "\n",
    rule: str = "middle",
) -> DataFrame:
    """Concatenate the `fields` columns with `separator` and count the tokens in each field.

    Each separator counts toward the preceding field, and null fields are treated as empty. See
    `section_token_counts` for the output.
    """
    parts = [concat(sanitize_text(field), lit(separator)) for field in fields[:-1]]
    parts.append(sanitize_text(fields[-1]))
    sections, start = [], lit(0)
    for field, part in zip(fields, parts):
        end = start + length(part)
        sections.append(struct(lit(field), start.alias("start"), end.alias("end")))
        start = end
    docs = df.select(
        "doc_id", concat(*parts).alias("text"), array(*sections).alias("fields")
    )
    return section_token_counts(docs, tokenizer, col("fields"), rule)


def _count_section_tokens(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, rule: str
) -> Iterator[pa.RecordBatch]:
    encode = tokenizer.encoder()
    token_sizes = np.array([len(piece) for piece in tokenizer.pieces])
    for batch in slice_batches(batches, max_bytes=1 << 20):
        token_ids, token_offsets = encode(batch["text"])
        # Character offsets are relative to the whole slice, so one search covers all its sections.
        content, byte_offsets = unpack_binary(batch["text"])
        byte_to_char = sizes_to_offsets(content & 0xC0 != 0x80)
        token_bounds = sizes_to_offsets(token_sizes[token_ids])
        first_chars = byte_to_char[token_bounds[:-1] + 1] - 1
        last_chars = byte_to_char[token_bounds[1:]] - 1
        token_positions = {
            "first": first_chars,
            "middle": (first_chars + last_chars + 1) // 2,
            "last": last_chars,
        }[rule]

        lengths = np.diff(byte_to_char[byte_offsets])
        get_sections = (
            _get_explicit_sections
            if "sections" in batch.column_names
            else _get_line_sections
        )
        counts, names, starts, ends = get_sections(batch, lengths)
        rows = sizes_to_segment_ids(counts)
        lower, upper = (
            byte_to_char[byte_offsets[rows]] + bound for bound in (starts, ends)
        )
        n_overlapping = np.searchsorted(first_chars, upper) - np.searchsorted(
            last_chars, lower
        )
        n_contained = np.maximum(
            np.searchsorted(last_chars, upper) - np.searchsorted(first_chars, lower), 0
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "section": concat_ranges(np.zeros_like(counts), counts),
                "name": names,
                "start": starts,
                "end": ends,
                "n_tokens": np.searchsorted(token_positions, upper)
                - np.searchsorted(token_positions, lower),
                "n_crossing": np.where(lower < upper, n_overlapping - n_contained, 0),
                "doc_tokens": np.diff(token_offsets)[rows],
            }
        )


def _get_explicit_sections(batch: pa.RecordBatch, lengths: np.ndarray) -> tuple:
    counts = pc.list_value_length(batch["sections"]).fill_null(0).to_numpy()
    names, starts, ends = batch["sections"].flatten().flatten()
    limits = np.repeat(lengths, counts)
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, limits)
    return (
        counts,
        names,
        starts,
        np.clip(pc.coalesce(ends, limits).to_numpy(), starts, limits),
    )


def _get_line_sections(batch: pa.RecordBatch, lengths: np.ndarray) -> tuple:
    lines = pc.split_pattern(batch["text"], "\n")
    counts = pc.list_value_length(lines).to_numpy()
    line_offsets = sizes_to_offsets(pc.utf8_length(lines.flatten()).to_numpy() + 1)
    doc_starts = np.repeat(line_offsets[sizes_to_offsets(counts)[:-1]], counts)
    ends = np.minimum(line_offsets[1:] - doc_starts, np.repeat(lengths, counts))
    return counts, pa.repeat("line", len(ends)), line_offsets[:-1] - doc_starts, ends
