import random

import pyarrow as pa
import pytest

from clickloom.llm import queries
from clickloom.llm.license_templates import STANDARD_TEMPLATES
from clickloom.llm.licenses import (
    TemplateIndex,
    choose_rows_per_band,
    collision_probability,
    scan_licenses,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted, sql_to_pandas


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return set(zip(words, words[1:], words[2:]))


def test_each_template_matches_itself_at_every_offset():
    cases = [
        (
            name,
            offset,
            f"{random_text(offset, offset)}\n{template.upper()} {random_text(1, offset % 3 * 20)}",
        )
        for name, template in STANDARD_TEMPLATES
        for offset in range(34)
    ]
    index = TemplateIndex(STANDARD_TEMPLATES, 0.8, 3, 0.999)
    for (name, offset, _), matches in zip(
        cases, index.matches(pa.array([c[2] for c in cases]))
    ):
        assert [match[:3] for match in matches] == [(name, 1.0, offset)]


def test_lsh_retrieval_matches_exact_containment():
    rng = random.Random(2)
    templates = [
        (f"L{size}", random_text(size, size)) for size in (3, 7, 18, 19, 45, 160)
    ]
    texts, expected = [], []
    for i in range(900):
        name, template = rng.choice(templates)
        edited = " ".join(
            "x" if rng.random() < 0.06 else word for word in template.split()
        )
        texts.append(
            f"{random_text(-i - 0.5, i % 70)} {edited} {random_text(i + 0.25, 40)}"
        )
        containment = len(shingles(template) & shingles(edited)) / len(
            shingles(template)
        )
        expected.append([(name, containment)] if containment >= 0.8 else [])
    result = TemplateIndex(templates, 0.8, 3, 0.999).matches(pa.array(texts))
    assert [[match[:2] for match in matches] for matches in result] == expected
    assert 200 < expected.count([]) < 700


def test_chooses_max_rows_per_band_that_meets_target_recall():
    assert [choose_rows_per_band(size, 0.8, 0.999) for size in (1, 16)] == [1, 2]
    assert (
        collision_probability(13 / 35, 2) >= 0.999 > collision_probability(13 / 35, 3)
    )
    with pytest.raises(ValueError, match="no bands"):
        choose_rows_per_band(1, 0.8, 0.999999)
    with pytest.raises(ValueError, match="3 words"):
        TemplateIndex([("short", "two words")], 0.8, 3, 0.999)


def test_scan_preserves_edge_case_rows_and_detects_adjacent_notices(spark):
    gpl_notices = [
        f"Licensed under the GNU General Public License, version {n}." for n in (3, 2)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (7, f"{LONG_TEXT} All rights reserved"),
        (8, " ".join(gpl_notices)),
    ]
    result = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    result = collect_sorted(result, "doc_id", "licenses")
    assert len(result) == len(rows)
    assert [row for row in result if row[1]] == [
        (7, ["All-Rights-Reserved"]),
        (8, ["GPL-2.0", "GPL-3.0"]),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_license_scan_query_finds_mit_notices(spark, medium_tables):
    result = queries.license_scan(spark, medium_tables).where("licenses = 'MIT'")
    sql = "SELECT doc_id FROM documents WHERE text LIKE '%under the MIT License%' ORDER BY 1"
    assert (
        [row[0] for row in collect_sorted(result)]
        == list(sql_to_pandas(medium_tables, sql).doc_id)
        != []
    )
