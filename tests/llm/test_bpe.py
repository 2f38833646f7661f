from __future__ import annotations

import random
import struct
from contextlib import closing

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import bpe
from fleetgauge.llm.texts import Texts
from fleetgauge.llm.vocabulary import (
    SPLIT_PATTERN,
    character_classes,
    read_ranks,
    word_starts,
)
from tests.llm import plain
from tests.llm.corpora import (
    assert_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_CHARS = "''' \n\t\x1c\x85  stremvldS1²٣é字!.\0\U0001f600\U00010400"


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def classes():
    return character_classes()


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=14), max_size=4))
def test_word_starts_match_split_pattern(classes, texts):
    expected, offset = [], 0
    for word in (word for text in texts for word in regex.findall(SPLIT_PATTERN, text)):
        expected.append(offset)
        offset += len(word.encode())
    assert (
        word_starts(Texts.of(pa.array(texts, pa.string())), classes).tolist()
        == expected
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_token_ids_match_tiktoken_with_cache_eviction(name, classes, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 0)
    monkeypatch.setattr(bpe, "_BYTES_PER_STEP", 9_000)
    monkeypatch.setattr(bpe, "_IDS_PER_QUERY", 1_000)
    ranks, rng = read_ranks(name), random.Random(0)
    texts = ["".join(rng.choices(EDGE_CASE_CHARS, k=30)) for _ in range(200)]
    texts += [
        char * length for char in "a= " for length in (2, 3, 7, 127, 128, 129, 700)
    ]
    texts += [
        generate_text(0, 900),
        generate_text(1, 400).replace(" ", ""),
        "<|endoftext|>",
        "",
    ]
    texts += [f"{chr(code)}'s 1{chr(code)}" for code in range(0xE000, 0x40000, 101)]
    column = pa.array(texts).cast(pa.binary())
    with closing(bpe.Codec(ranks, bpe.build_merge_table(ranks), classes)) as codec:
        ids = pa.concat_arrays(list(codec.encode([column])))
        assert ids.to_pylist() == list(map(plain.build_reference_encoder(ranks), texts))
        assert codec.decode(ids).equals(column)


def test_handles_edge_case_rows_and_conflicting_columns(spark, ranks):
    rows = [*make_edge_case_rows(), (99, "z" * 100_000)]
    encode = plain.build_reference_encoder(ranks)
    df = with_conflicting_columns(documents(spark, rows))
    expected = [(doc_id, encode(text), plain.utf8(text)) for doc_id, text in rows]
    decoded_df = bpe.with_decoded(bpe.with_token_ids(df, ranks), ranks)
    assert_rows(decoded_df.select("doc_id", "token_ids", "decoded"), expected)

    round_trip_df = bpe.with_round_trip(df, ranks)
    expected_packed = [
        (doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids), raw)
        for doc_id, ids, raw in expected
    ]
    assert_rows(
        round_trip_df.select("doc_id", "n_tokens", "packed_ids", "decoded"),
        expected_packed,
    )


def test_invalid_token_ids_decode_to_null(spark, ranks):
    token = ranks[b"a"]
    cases = [
        (None, b""),
        ([], b""),
        ([token], b"a"),
        ([token, None], None),
        ([token, -5], None),
    ]
    df = spark.createDataFrame(
        [(ids,) for ids, _ in cases], "token_ids array<int>"
    ).coalesce(1)
    assert_rows(bpe.with_decoded(df, ranks), cases)


def test_handles_empty_input(spark, ranks):
    assert bpe.with_round_trip(documents(spark, []), ranks).collect() == []
