"""Test that each CLI command reads a table, runs its operator with options, and writes a table."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from fleetgauge.llm.cli import main
from fleetgauge.llm.token_rollups import TokenRollup

TEXTS = ["Hello world", "Hello world", "All rights reserved"]
DOCUMENTS = {
    "doc_id": [1, 2, 3],
    "text": TEXTS,
    "source": ["web"] * 3,
    "lang": ["en"] * 3,
    "token_ids": [[15496], [995], []],
}
TABLES = {
    "documents": DOCUMENTS,
    "benchmark": {"item_id": [1], "text": ["hello, world!"]},
    "labels": {"doc_id": [1, 3], "quality": [0, 0]},
    "vectors": {
        "vec_id": [1, 2],
        "embedding": [[1.0, 0.0], [1.0, 1.0]],
        "label": [0, 0],
    },
}


@pytest.fixture
def run(spark, tmp_path):
    paths = {name: str(tmp_path / f"{name}.parquet") for name in TABLES}
    for name, columns in TABLES.items():
        pq.write_table(pa.table(columns), paths[name])

    def run_command(command_line: str) -> str:
        command, input_path, *options = (
            paths.get(arg, arg) for arg in command_line.split()
        )
        main(
            [
                command,
                "--input",
                input_path,
                "--output",
                str(tmp_path / "out"),
                *options,
            ]
        )
        return str(tmp_path / "out")

    return run_command


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        ("filter-quality documents --labels labels", "doc_id", []),
        ("near-dedup documents", "doc_id", [1, 3]),
        ("substring-dedup documents --window 2", "doc_id", [1, 3]),
        ("suffix-dedup documents", "n_removed", [0, 0, 0]),
        ("embedding-dedup vectors --threshold 0.7", "component_id", [1, 1]),
        ("decontaminate documents --benchmark benchmark", "doc_id", [3]),
        (
            "scan-licenses documents",
            "licenses",
            [[], [], ["LicenseRef-All-Rights-Reserved"]],
        ),
        ("score documents --training documents", "n_known", [3, 3, 4]),
        ("encode benchmark", "token_ids", [[31373, 11, 995, 0]]),
        ("decode documents", "decoded", [b"", b" world", b"Hello"]),
    ],
)
def test_command_writes_expected_output(run, line, column, expected):
    assert sorted(pq.read_table(run(line))[column].to_pylist()) == expected


def test_does_not_overwrite_existing_output(run, tmp_path):
    (tmp_path / "out").mkdir()
    with pytest.raises(AnalysisException, match="already exists"):
        run("decode documents")


def test_count_tokens_is_idempotent_and_supports_subtraction(spark, run):
    for options in ("--batch 0", "--batch 0", "--batch 1 --subtract"):
        rollup = TokenRollup(spark, run(f"count-tokens documents {options}"))
    assert rollup.totals(0).select("n_documents", "n_tokens").collect() == [(3, 7)]
    assert rollup.totals().isEmpty()
