from __future__ import annotations

import random

import pytest

from fleetgauge.llm.substring_dedup import (
    drop_repeated_passages,
    remove_repeated_passages,
)
from tests.llm import plain
from tests.llm.corpora import (
    assert_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def assert_matches_brute_force(df, rows, window):
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            b" ".join(plain.utf8(row.kept_text).split()),
        )
        for row in remove_repeated_passages(df, window).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        plain.repeated_passages(rows, window), key=repr
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    assert_matches_brute_force(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        make_edge_case_rows(),
        50,
    )


def test_minimum_repeat_length_is_50_words_at_every_offset(spark):
    rows = []
    for offset in range(26):
        for first_id, length in ((100, 50), (300, 49)):
            passage = generate_text(first_id + offset, length)
            rows.append((first_id + offset, f"{'early ' * offset}{passage} end"))
            rows.append((first_id + 100 + offset, f"late late {passage}"))
    result = remove_repeated_passages(documents(spark, rows)).filter("n_removed > 0")
    actual = {
        row.doc_id: (row.kept_text, list(map(tuple, row.repeats)))
        for row in result.collect()
    }
    assert actual == {200 + n: ("late late", [(2, 50, 100 + n, n)]) for n in range(26)}


def test_long_duplicate_passage_is_one_maximal_repeat(spark):
    passage = generate_text(0, 900)
    df = documents(spark, [(1, f"a b c {passage} d"), (2, f"e {passage} f g")])
    (repeats,) = (
        remove_repeated_passages(df).filter("doc_id = 2").select("repeats").first()
    )
    assert list(map(tuple, repeats)) == [(1, 900, 1, 3)]


def test_repeat_count_is_bounded_for_periodic_text(spark):
    df = documents(spark, [(1, "la " * 20_000), (2, "la " * 20_000)])
    row = remove_repeated_passages(df).filter("doc_id = 2").first()
    assert row.n_removed == 20_000 and len(row.repeats) <= 2 * 20_000 / 50


@pytest.mark.parametrize("window", [1, 7, 8])
def test_dense_overlaps_in_a_small_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(50))))
        for doc_id in range(80)
    ]
    assert_matches_brute_force(documents(spark, rows), rows, window)


def test_handles_heavily_duplicated_documents_and_passages(spark):
    base = generate_text(0, 200)
    footer = generate_text(1, 40)
    rows = [(i, replace_random_words(base, i % 90, i % 3)) for i in range(150)]
    rows += [
        (200 + i, f"{generate_text(i, i % 30)} {footer} {generate_text(i % 4, 20)}")
        for i in range(150)
    ]
    random.Random(0).shuffle(rows)
    assert_matches_brute_force(documents(spark, rows), rows, 50)


def test_preserves_whitespace_and_columns_and_drops_only_emptied_rows(spark):
    passage = generate_text(0, 50)
    rows = [
        (1, f" {passage}\n"),
        (2, f"one\n\ntwo {passage} three"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    result = drop_repeated_passages(df)
    assert result.columns == df.columns
    assert_rows(
        result.select("doc_id", "text"), [rows[0], (2, "one\n\ntwo three"), *rows[3:]]
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
