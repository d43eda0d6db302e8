import re

import pytest

from outskirts.llm import licenses, queries
from outskirts.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import create_dataframe, get_executed_plan, collect_sorted_rows


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def expected_license_matches(text):
    """Return the top-scoring licenses per family, by shingle containment in the whole text."""
    text_shingles = shingles(text)
    scores = [
        (
            t.family,
            t.license,
            len(shingles(t.text) & text_shingles) / len(shingles(t.text)),
        )
        for t in TEMPLATES
    ]
    best_scores = {
        family: max(score for other, _, score in scores if other == family)
        for family, _, _ in scores
    }
    return sorted(
        {
            (name, score)
            for family, name, score in scores
            if score == best_scores[family] >= 0.8
        }
    )


def test_detects_every_template_at_every_alignment(spark):
    cases = [
        (template, offset)
        for template in TEMPLATES
        for offset in range(5, 5 + licenses.STRIDE)
    ]
    texts = [
        f"{generate_text(n, offset)}\n{t.text.upper()}. {generate_text(-n, n % 9)}"
        for n, (t, offset) in enumerate(cases)
    ]
    actual = collect_sorted_rows(licenses.scan_licenses(make_documents(spark, texts)))
    assert actual == [
        (n, template.license, 1.0, offset) for n, (template, offset) in enumerate(cases)
    ]


def test_edited_notices_match_down_to_containment_threshold(spark):
    words = max((t.text for t in TEMPLATES if t.license == "BSD"), key=len).split()
    edits = [
        [*words[:pos], "zzz", *words[pos + n_deleted :]]
        for pos in range(len(words))
        for n_deleted in (0, 1, 3)
    ]
    texts = [
        f"{generate_text(n, n % 11)} {' '.join(edit)} {generate_text(n, 30)}"
        for n, edit in enumerate(edits)
    ]
    expected = [
        (n, *match)
        for n, text in enumerate(texts)
        for match in expected_license_matches(text)
    ]
    assert len(texts) / 2 < len(expected) < len(texts)
    assert (
        collect_sorted_rows(
            licenses.scan_licenses(make_documents(spark, texts)),
            "doc_id",
            "license",
            "containment",
        )
        == expected
    )


def test_same_family_matches_are_suppressed_only_when_overlapping(spark):
    shared_phrase = (
        "General Public License as published by the Free Software Foundation,"
    )
    gpl = f"the GNU {shared_phrase} either version 3 of the License"
    lgpl = f"the GNU Lesser {shared_phrase} version 2.1 of the License"
    texts = [
        f"{first} {generate_text(1, 100)} {second}"
        for first, second in [(gpl, lgpl), (lgpl, gpl), (gpl, gpl)]
    ]
    assert collect_sorted_rows(
        licenses.scan_licenses(make_documents(spark, texts))
    ) == [
        (0, "GPL-3.0", 1.0, 0),
        (0, "LGPL-2.1", 15 / 18, 118),
        (1, "GPL-3.0", 1.0, 119),
        (1, "LGPL-2.1", 15 / 18, 0),
        (2, "GPL-3.0", 1.0, 0),
    ]


def test_scans_long_texts_fully_and_across_section_boundaries(spark, compiled_stages):
    offsets = [
        *range(licenses.SECTION_SHINGLES - 9, licenses.SECTION_SHINGLES + 2),
        200_000,
    ]
    texts = [
        generate_text(offset, offset) + " under the Apache License, Version 2.0"
        for offset in offsets
    ]
    actual = collect_sorted_rows(licenses.scan_licenses(make_documents(spark, texts)))
    assert actual == [
        (n, "Apache-2.0", 1.0, offset) for n, offset in enumerate(offsets)
    ]


def test_ignores_scattered_shingles_and_supports_multi_row_bands(spark):
    texts = [
        f"under the MIT {generate_text(1, 100)} the MIT license",
        "under the MIT license",
    ]
    result = licenses.scan_licenses(
        make_documents(spark, texts), TEMPLATES[:2], rows_per_band=2
    )
    assert collect_sorted_rows(result) == [(1, "MIT", 1.0, 0)]


@pytest.mark.parametrize("max_index_rows", [15_000, 1_000_000])
def test_handles_edge_case_rows_ties_and_conflicting_columns(
    spark, monkeypatch, max_index_rows
):
    monkeypatch.setattr(licenses, "MAX_INDEX_ROWS", max_index_rows)
    dual_license_text = "CC BY 4.0 or CC BY-SA 4.0"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, dual_license_text),
        (50, dual_license_text),
        (None, "All rights reserved"),
    ]
    docs = create_dataframe(
        spark,
        [(*row, 1, 2) for row in rows],
        f"{DOCUMENT_SCHEMA}, license int, key int",
    )
    assert collect_sorted_rows(licenses.scan_licenses(docs)) == [
        (50, "CC-BY-4.0", 1.0, 0),
        (50, "CC-BY-SA-4.0", 1.0, 5),
        (None, "All-Rights-Reserved", 1.0, 0),
    ]
    assert licenses.scan_licenses(make_documents(spark, [])).collect() == []


def test_band_count_is_derived_from_false_negative_rate(spark):
    bands = licenses.bands_needed(1, 0.8, 1e-4, 1)
    assert (7 / 8) ** bands <= 1e-4 < (7 / 8) ** (bands - 1)
    with pytest.raises(ValueError, match="shingles"):
        licenses.scan_licenses(
            make_documents(spark, ["a"]), [LicenseTemplate("X", "X", "too short")]
        )


def test_license_notices_on_stored_documents(spark, tables, compiled_stages):
    result = queries.license_notices(spark, tables)
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_executed_plan(result)
    )
    texts = sorted(read_stored_rows(tables, "documents", "doc_id", "text"))
    expected = [
        (doc_id, *match)
        for doc_id, text in texts
        for match in expected_license_matches(text)
    ]
    assert (
        expected
        and collect_sorted_rows(result, "doc_id", "license", "containment") == expected
    )
