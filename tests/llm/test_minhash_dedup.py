from __future__ import annotations

import random

import numpy as np
import pytest

from fleetgauge.llm import minhash_dedup
from fleetgauge.llm.components import EDGES_PER_TASK, connected_components
from fleetgauge.llm.minhash_dedup import (
    BLOCK_SHINGLES,
    MinHashConfig,
    drop_near_duplicates,
    min_max_signatures,
    near_duplicate_groups,
)
from fleetgauge.llm.tiles import intersection_sizes
from fleetgauge.session import configured
from tests.llm import plain
from tests.llm.corpora import (
    assert_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    rng, matches = np.random.default_rng(0), []
    for _ in range(200):
        hashes = rng.integers(0, 2**64, 100, np.uint64)
        pair_hashes = np.concatenate([hashes[:90], hashes[10:]])
        left, right = min_max_signatures(pair_hashes, np.array([90, 90]), 120)
        matches.append(left == right)
    matches = np.array(matches)
    assert matches[:, 0::2].mean() == pytest.approx(0.8, abs=0.01)
    assert matches[:, 1::2].mean() == pytest.approx(0.8, abs=0.01)
    assert matches.reshape(-1, 6).all(axis=1).mean() == pytest.approx(0.8**6, abs=0.02)


def test_handles_edge_cases_and_conflicting_columns(spark):
    result = near_duplicate_groups(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert_rows(result, plain.find_near_duplicates(make_edge_case_rows(), 5))


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(prefix: str, start: int, stop: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(start, stop))

    rows = [
        (3, make_text("a", 0, 91)),
        (1, make_text("a", 10, 101)),
        (2, make_text("a", 20, 111)),
    ]
    rows += [(4, make_text("b", 0, 90)), (5, make_text("b", 10, 101))]
    result = near_duplicate_groups(
        documents(spark, rows), MinHashConfig(shingle_words=2)
    )
    assert_rows(
        result.select("doc_id", "component_id"),
        [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5)],
    )


def test_finds_all_duplicates_in_skewed_buckets(spark):
    base = generate_text(0, 150)
    boilerplate = generate_text(1, 100)
    texts = [replace_random_words(base, seed, 3 + seed % 9) for seed in range(200)]
    texts += [
        f"{boilerplate} {generate_text(10 + seed, 12 + seed % 40)}"
        for seed in range(200)
    ]
    texts += [replace_random_words(text, 999, 6) for text in texts[::7]] + texts[
        :1
    ] * 50
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    expected = plain.find_near_duplicates(rows, 2)
    assert 100 < sum(is_kept for *_, is_kept in expected) < 400
    assert_rows(
        near_duplicate_groups(documents(spark, rows), MinHashConfig(shingle_words=2)),
        expected,
    )


@pytest.mark.parametrize("block", [1 << 19, 20_000], ids=["one block", "many blocks"])
def test_candidate_pairs_stay_bounded_for_cluster_just_below_threshold(
    spark, block, monkeypatch
):
    base = generate_text(0, 100)
    pair_counts = []
    confirm = minhash_dedup._confirm
    texts = [replace_random_words(base, seed, 4) for seed in range(400)]
    texts += [f"{texts[0]} more{i}" for i in range(100)]
    rows = list(enumerate(texts))
    expected = plain.find_near_duplicates(rows, 2)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 390

    def confirm_spy(candidate_pairs, *args):
        pair_counts.append(candidate_pairs.count())
        return confirm(candidate_pairs, *args)

    monkeypatch.setattr(minhash_dedup, "_confirm", confirm_spy)
    with configured(spark, {BLOCK_SHINGLES.key: str(block)}):
        result = near_duplicate_groups(
            documents(spark, rows), MinHashConfig(shingle_words=2)
        )
    assert_rows(result, expected)
    assert sum(pair_counts) < 20 * len(rows)


@pytest.mark.parametrize("universe", [900, 5_000, 2**60])
def test_intersection_sizes_match_python_sets(universe):
    rng = random.Random(0)
    sets = [set(rng.sample(range(universe), rng.randint(1, 800))) for _ in range(20)]
    values = np.array([value for members in sets for value in members], np.uint64)
    actual = intersection_sizes(
        values, np.array(list(map(len, sets))), np.arange(8), np.arange(8, 20)
    )
    assert actual.tolist() == [
        [len(left & right) for right in sets[8:]] for left in sets[:8]
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(0, 300)
    other_text = generate_text(1, 20)
    expected = [
        (1, text),
        (3, other_text),
        (3, "same id"),
        (4, None),
        (5, None),
        (None, text),
        (None, text),
    ]
    df = with_conflicting_columns(
        documents(
            spark, [*expected, (2, replace_random_words(text, 0, 1)), (3, other_text)]
        )
    )
    result = drop_near_duplicates(df)
    assert result.columns == df.columns
    assert_rows(result.select("doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("links_per_task", [40, 1_000_000])
def test_connected_components_of_chains_stars_and_cycles(spark, links_per_task):
    chain = random.Random(0).sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
    ]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    with configured(spark, {EDGES_PER_TASK.key: str(links_per_task)}):
        result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_rows(
        result,
        [
            pair
            for pair in plain.find_connected_components(edges).items()
            if pair[0] != pair[1]
        ],
    )
