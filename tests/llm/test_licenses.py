from __future__ import annotations

import pytest

from fleetgauge.llm.license_notices import NOTICES
from fleetgauge.llm.licenses import bands_needed, with_licenses
from tests.llm import plain
from tests.llm.corpora import (
    assert_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def test_band_count_meets_target_collision_probability():
    bands = bands_needed(0.2, 1e-6)
    assert (1 - 0.2**2) ** bands <= 1e-6 < (1 - 0.2**2) ** (bands - 1)


def test_detects_each_notice_at_every_offset_without_false_positives(spark):
    cases = [
        (
            name,
            f"{generate_text(offset, offset)}\n** {notice.upper()} **\n{generate_text(99, offset % 3)}",
        )
        for name, notice in NOTICES
        for offset in range(34)
    ]
    df = documents(spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)])
    result = with_licenses(df).select(
        "doc_id", "licenses", "license_matches.containment"
    )
    assert_rows(
        result, [(doc_id, [name], [1.0]) for doc_id, (name, _) in enumerate(cases)]
    )


def test_edited_notice_detection_matches_brute_force(spark):
    notices = [
        (f"license {size}", generate_text(size, size)) for size in (3, 9, 18, 33, 70)
    ]
    texts = [
        f"{generate_text(500 + seed, seed)} {replace_random_words(notice, seed, seed % min(8, len(notice.split())))} end"
        for _, notice in notices
        for seed in range(40)
    ]
    rows = list(enumerate([*texts, " ".join(notice for _, notice in notices)]))
    expected = plain.license_matches(rows, notices, 0.85)
    assert 40 < sum(bool(names) for _, names, _ in expected) < 160
    result = with_licenses(documents(spark, rows), notices)
    assert_rows(
        result.select("doc_id", "licenses", "license_matches.containment"), expected
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    notice = "Released under the MIT License."
    licensed_rows = [
        (None, notice),
        (15, notice),
        (15, notice),
        (50, f"{generate_text(0, 40_000)} {notice}"),
    ]
    fragmented_row = (
        51,
        f"under the {generate_text(0, 20)} the MIT {generate_text(1, 20)} MIT License",
    )
    result = with_licenses(
        with_conflicting_columns(
            documents(spark, [*make_edge_case_rows(), fragmented_row, *licensed_rows])
        )
    )
    expected = [(doc_id, []) for doc_id, _ in [*make_edge_case_rows(), fragmented_row]]
    expected += [(doc_id, ["MIT"]) for doc_id, _ in licensed_rows]
    assert_rows(result.select("doc_id", "licenses"), expected)


def test_handles_empty_input(spark):
    assert with_licenses(documents(spark, [])).collect() == []


def test_rejects_notice_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 2 words"):
        with_licenses(documents(spark, []), [("short", "word")])
