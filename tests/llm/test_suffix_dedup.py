from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import bwt
from fleetgauge.llm.suffix_dedup import ANCHOR_BYTES, remove_repeated_bytes
from fleetgauge.session import configured
from tests.llm import plain
from tests.llm.corpora import (
    assert_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes")


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=120), st.integers(1, 40))
def test_suffix_array_and_bounded_lcp_match_brute_force(body, limit):
    text = [*body, 0]
    symbols = np.array(text, np.uint16)
    suffix_array = bwt.build_suffix_array(symbols, limit)
    prefixes = [text[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(text[start : start + limit] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert bwt.compute_bounded_lcp(symbols[suffix_array - 1], limit).tolist() == [
        0,
        *expected_lcp,
    ]


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = make_edge_case_rows()
    result = remove_repeated_bytes(with_conflicting_columns(documents(spark, rows)))
    expected = [(*row, "theirs", "theirs") for row in plain.repeated_bytes(rows, 200)]
    assert_rows(result.select(*COLUMNS, "spans", "digest"), expected)


def test_minimum_repeat_length_is_200_bytes(spark):
    long, short, split = (random.Random(seed).randbytes(100).hex() for seed in range(3))
    rows = [
        *((1, f"<{long}>"), (2, f"[[{long}]")),
        *((3, f"<{short[1:]}>"), (4, f"[{short[1:]}]")),
        *((5, split[:100]), (6, split[100:]), (7, split)),
        *((8, "x" * 200), (9, "y" * 201)),
    ]
    result = remove_repeated_bytes(
        documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    spans_by_doc = {
        row.doc_id: list(map(tuple, row.removed_spans)) for row in result.collect()
    }
    assert {doc_id: spans for doc_id, spans in spans_by_doc.items() if spans} == {
        1: [(1, 201)],
        2: [(2, 202)],
        9: [(0, 201)],
    }


@pytest.mark.parametrize("length", [1, 12])
def test_dense_overlaps_in_a_small_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(70))))
        for doc_id in range(60)
    ]
    result = remove_repeated_bytes(documents(spark, rows), length)
    assert_rows(result.select(*COLUMNS), plain.repeated_bytes(rows, length))


def test_skewed_anchors_are_split_without_missing_repeats(spark):
    footer = generate_text(0, 25)
    rows = [
        (i, f"{generate_text(i % 70, 12)} {footer} {generate_text(-i, 12)}")
        for i in range(1, 100)
    ]
    rows += [(100 + i, "=" * (190 + 7 * i)) for i in range(20)]
    with configured(spark, {ANCHOR_BYTES.key: "700"}):
        result = remove_repeated_bytes(documents(spark, rows))
    assert_rows(result.select(*COLUMNS), plain.repeated_bytes(rows, 200))


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
