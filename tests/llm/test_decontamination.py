from __future__ import annotations

import random

import pytest

from fleetgauge.llm.decontamination import drop_contaminated, with_contamination
from tests.llm import plain
from tests.llm.corpora import (
    assert_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "n_words", "hit_words", "item_ids")


def test_handles_edge_case_inputs_and_conflicting_columns(spark):
    items = [
        (10, generate_text(1, 30)),
        (9, generate_text(1, 12)),
        (9, generate_text(1, 12)),
        (9, generate_text(8, 10)),
    ]
    items += [
        (1, None),
        (2, "?!"),
        (3, "Word."),
        (4, "LA-DI la"),
        (None, generate_text(6, 15)),
    ]
    benchmark_df = with_conflicting_columns(documents(spark, items, "item_id"))
    result = with_contamination(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), benchmark_df
    )
    expected = plain.find_contamination(make_edge_case_rows(), items, 10)
    expected_with_counts = [(*row, len(row[2]), bool(row[2])) for row in expected]
    assert_rows(result.select(*COLUMNS, "n_hit", "contaminated"), expected_with_counts)


def test_drops_all_ten_word_overlaps_and_keeps_nine_word_overlaps(spark):
    words = generate_text(0, 40).split()
    contaminated_rows = [(n, f"so, {'; '.join(words[n : n + 10])}!") for n in range(31)]
    clean_rows = [(100 + n, f"so {' '.join(words[n : n + 9])} end") for n in range(32)]
    df = with_conflicting_columns(documents(spark, contaminated_rows + clean_rows))
    result = drop_contaminated(df, documents(spark, [(7, " ".join(words))], "item_id"))
    assert result.columns == df.columns
    assert_rows(result.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize("gram", [1, 6, 10])
def test_hash_ties_do_not_drop_matches(spark, gram):
    rng = random.Random(gram)
    texts = (" ".join(rng.choices("ab", k=rng.randint(7, 30))) for _ in range(90))
    rows = list(enumerate(texts))
    benchmark_df = documents(spark, rows[:15], "item_id")
    result = with_contamination(documents(spark, rows[15:]), benchmark_df, gram=gram)
    assert_rows(
        result.select(*COLUMNS), plain.find_contamination(rows[15:], rows[:15], 10)
    )


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, "some words")]
    assert with_contamination(
        documents(spark, []), documents(spark, rows, "item_id")
    ).isEmpty()
    result = with_contamination(documents(spark, rows), documents(spark, [], "item_id"))
    assert_rows(result.select(*COLUMNS), [(1, 2, [], [])])
