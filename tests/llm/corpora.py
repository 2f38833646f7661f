"""Small synthetic test corpora and DataFrame assertion helpers."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names used by the operators, for testing collisions with input columns.
CONFLICTING_COLUMNS = (
    *(
        "digest",
        "start",
        "size",
        "anchor",
        "content",
        "spans",
        "places",
        "marks",
        "passages",
    ),
    *(
        "key",
        "bands",
        "component",
        "row",
        "unit",
        "words",
        "width",
        "fold",
        "target",
        "quality",
    ),
    *(
        "n_words",
        "n_removed",
        "n_tokens",
        "kept",
        "kept_text",
        "score",
        "predicted",
        "matches",
    ),
    *("licenses", "item_ids", "contaminated", "decoded", "vector", "root", "odd.name"),
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "ta",
    "ré",
    "ßu",
    "字",
    "por",
    "tion",
    "ver",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds share no long substrings."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new, unique words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build edge-case rows.

    Covers null, blank, periodic and very long texts; null, extreme and duplicate IDs; and
    duplicate rows.
    """
    passage = generate_text(1, 120)
    long_text = generate_text(2, 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "word"),
        (5, "WORD"),
        (6, passage),
        (7, f"  {generate_text(3, 30)}\n{passage}\t\t{generate_text(4, 9)} "),
        (8, passage.upper()),
        (9, "a" * 3_000),
        (10, "la di " * 400),
        (11, "la di " * 130),
        (12, long_text),
        (13, f"{generate_text(5, 10)} {long_text[60_000:90_000]}"),
        (14, generate_text(6, 80)),
        (14, generate_text(6, 80)),
        (15, generate_text(7, 70)),
        (15, generate_text(8, 70)),
        (16, generate_text(8, 70)),
        (17, "nul\0inside no break É é \U0001f600 it's 12.5"),
        (None, passage),
        (None, generate_text(9, 60)),
        (None, None),
        (-(2**63), generate_text(10, 55)),
        (2**63 - 1, generate_text(10, 55)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Create a multi-partition DataFrame from (ID, text) rows."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def assert_rows(df: DataFrame, expected_rows: list[tuple]) -> None:
    """Assert that `df` has exactly the expected rows, counting duplicates and ignoring order."""
    actual, expected = (
        Counter(repr(tuple(row)) for row in rows)
        for rows in (df.collect(), expected_rows)
    )
    extra, missing = (
        [row[:200] for row in rows][:5]
        for rows in (actual - expected, expected - actual)
    )
    assert (extra, missing) == ([], [])
