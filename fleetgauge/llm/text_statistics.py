"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from fleetgauge.llm import arrays
from fleetgauge.llm.texts import LOWER_CASE, Texts, Words, column_blocks

_PUNCTUATION = ",.;:'\"()-?!"
_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": b" \t",
    "line_break_share": b"\n",
    "full_stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
    "symbol_share": "".join(
        c for c in string.punctuation if c not in _PUNCTUATION
    ).encode(),
}

STATISTIC_NAMES = (
    *_BYTE_CLASSES,
    "log_words",
    "shortness",
    "log_word_length",
    "long_word_share",
    "log_words_per_line",
    "repeated_word_share",
    "top_word_share",
    "repeated_phrase_share",
    "top_phrase_share",
    "repeated_line_share",
    "top_line_share",
)

_LONG_WORD_BYTES = 24
_PHRASE_WORDS = 3

# Swap spaces and newlines so that each line is tokenized as one word.
_SWAP_SPACE_NEWLINE = bytes.maketrans(b" \n", b"\n ")


def text_statistics(column: pa.Array) -> np.ndarray:
    """Compute a row of `STATISTIC_NAMES` values per text in a binary column. All are finite."""
    blocks = [_compute_block_statistics(texts) for _, texts in column_blocks(column)]
    return np.concatenate([np.empty((0, len(STATISTIC_NAMES))), *blocks])


def _compute_block_statistics(texts: Texts) -> np.ndarray:
    num_texts = len(texts.sizes)
    num_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(class_bytes)] = class_id
    bins = np.repeat(np.arange(num_texts) * num_classes, texts.sizes)
    bins += np.frombuffer(texts.raw.translate(byte_to_class.tobytes()), np.uint8)
    class_counts = np.bincount(bins, minlength=num_texts * num_classes).reshape(
        num_texts, num_classes
    )

    words = Words(texts, LOWER_CASE)
    lines = Words(texts, _SWAP_SPACE_NEWLINE)
    lengths = words.stops - words.starts
    inv_word_counts = 1 / np.maximum(words.counts, 1)
    return np.column_stack(
        [
            class_counts[:, 1:] / np.maximum(texts.sizes, 1)[:, None],
            np.log1p(words.counts),
            (1 + words.counts) ** -0.5,
            np.log1p(arrays.group_sums(lengths, words.bounds) * inv_word_counts),
            arrays.group_sums(lengths > _LONG_WORD_BYTES, words.bounds)
            * inv_word_counts,
            np.log1p(words.counts / np.maximum(lines.counts, 1)),
            *_repetition_ratios(*words.shingles(1)),
            *_repetition_ratios(*words.shingles(_PHRASE_WORDS)),
            *_repetition_ratios(*lines.shingles(1)),
        ]
    )


def _repetition_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text fractions of shingles that repeat any earlier one, and the most frequent."""
    text_idx = arrays.group_indices(counts)
    keys = np.sort(text_idx << 44 | (hashes >> 20).view(np.int64))
    group_starts = np.flatnonzero(arrays.changes(keys))
    repeats = np.diff(group_starts, append=len(keys)) - 1
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(max_repeats, text_idx[group_starts], repeats)
    total = np.maximum(counts, 1)
    return (
        np.bincount(text_idx[group_starts], repeats, len(counts)) / total,
        max_repeats / total,
    )
