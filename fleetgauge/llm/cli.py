"""Run one corpus operator from a Parquet table to a new one."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.llm.bpe import with_decoded, with_token_ids
from fleetgauge.llm.decontamination import drop_contaminated
from fleetgauge.llm.embedding_dedup import CosineSearchConfig, embedding_groups
from fleetgauge.llm.licenses import with_licenses
from fleetgauge.llm.lm_scoring import score_texts, train_language_model
from fleetgauge.llm.minhash_dedup import MinHashConfig, drop_near_duplicates
from fleetgauge.llm.quality import drop_low_quality, train_quality_model
from fleetgauge.llm.substring_dedup import drop_repeated_passages
from fleetgauge.llm.suffix_dedup import remove_repeated_bytes
from fleetgauge.llm.token_rollups import (
    TokenRollup,
    bpe_tokenizer,
    deletion_deltas,
    token_counts,
)
from fleetgauge.llm.vocabulary import read_ranks
from fleetgauge.session import build_session
from fleetgauge.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    df = spark.read.parquet(args.input)
    with scratch_scope(spark):
        if args.command == "count-tokens":
            _count_tokens(df, args)
        else:
            _apply_command(df, args).write.parquet(args.output)


def _apply_command(df: DataFrame, args: argparse.Namespace) -> DataFrame:
    read_parquet = df.sparkSession.read.parquet
    match args.command:
        case "filter-quality":
            model = train_quality_model(df, read_parquet(args.labels))
            return drop_low_quality(df, model, args.threshold)
        case "near-dedup":
            return drop_near_duplicates(
                df, MinHashConfig(args.shingle_words, args.threshold)
            )
        case "substring-dedup":
            return drop_repeated_passages(df, args.window)
        case "suffix-dedup":
            return remove_repeated_bytes(df, args.min_length)
        case "embedding-dedup":
            return embedding_groups(df, CosineSearchConfig(args.threshold))
        case "decontaminate":
            return drop_contaminated(df, read_parquet(args.benchmark), args.window)
        case "scan-licenses":
            return with_licenses(df, containment=args.containment)
        case "score":
            return score_texts(
                df, train_language_model(read_parquet(args.training), args.depth)
            )
        case "encode":
            return with_token_ids(df, _ranks(args))
        case _:
            return with_decoded(df, _ranks(args))


def _count_tokens(documents: DataFrame, args: argparse.Namespace) -> None:
    counts = token_counts(documents, {args.vocabulary: bpe_tokenizer(_ranks(args))})
    rollup = TokenRollup(documents.sparkSession, args.output)
    is_new = rollup.commit(
        deletion_deltas(counts) if args.subtract else counts, args.batch
    )
    print(f"batch {args.batch} {'is now' if is_new else 'was already'} in the totals")


def _ranks(args: argparse.Namespace) -> dict[bytes, int]:
    return read_ranks(args.vocabulary, args.tokenizer_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetgauge.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, help_text: str, *tables: str, **defaults
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for table in ("input", "output", *tables):
            subparser.add_argument(f"--{table}", required=True, metavar="PATH")
        for option, value in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=type(value), default=value, help=f"default: {value!r}"
            )
        return subparser

    tokenizer_defaults = {"vocabulary": "byte_bpe_50k", "tokenizer_dir": ""}
    add_command(
        "filter-quality", "keep the documents that score well", "labels", threshold=0.7
    )
    add_command(
        "near-dedup",
        "keep one of each group of near copies",
        shingle_words=5,
        threshold=0.8,
    )
    add_command(
        "substring-dedup", "cut out the passages of earlier documents", window=50
    )
    add_command(
        "suffix-dedup",
        "add each text without its repeated byte strings",
        min_length=200,
    )
    add_command(
        "embedding-dedup", "group the vectors of a label by cosine", threshold=0.93
    )
    add_command(
        "decontaminate",
        "drop the documents that quote a benchmark",
        "benchmark",
        window=10,
    )
    add_command(
        "scan-licenses", "add the licenses whose notices a text holds", containment=0.85
    )
    add_command(
        "score", "give each text's code length under a byte model", "training", depth=3
    )
    add_command("encode", "add the token ids of each text", **tokenizer_defaults)
    add_command(
        "decode", "add the bytes that token ids stand for", **tokenizer_defaults
    )
    count_parser = add_command(
        "count-tokens",
        "commit documents to the totals at the output",
        **tokenizer_defaults,
    )
    count_parser.add_argument(
        "--batch", type=int, required=True, help="its number, from 0"
    )
    count_parser.add_argument(
        "--subtract", action="store_true", help="the documents left the corpus"
    )
    return parser
