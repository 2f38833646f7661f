"""Byte-level BPE vocabularies, and pre-tokenization of texts into independently encoded words."""

from __future__ import annotations

import base64
import functools
import os
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from fleetgauge.llm import arrays
from fleetgauge.llm.texts import Texts, binary_column, column_blocks

# Pre-tokenization regex for the rank files. `word_starts` is its vectorized implementation.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _WHITE: r"\s"}


def read_ranks(
    name: str = "byte_bpe_50k", folder: str | None = None
) -> dict[bytes, int]:
    """Load the token-to-ID mapping from `<name>.tiktoken`. `folder` defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the rank files, or set TOKENIZER_DIR")
    lines = map(bytes.split, Path(folder, f"{name}.tiktoken").read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@functools.cache
def character_classes() -> np.ndarray:
    """Build a lookup table from code point to one of the split pattern's four character classes.

    Each Unicode version adds letters, so the classes are derived from tiktoken to match its version.
    """
    characters = (
        "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        class_encoder = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        char_classes[
            list(map(ord, bytes(class_encoder.encode_ordinary(characters)).decode()))
        ] = char_class
    return char_classes


def split_words(
    column: pa.Array, char_classes: np.ndarray
) -> tuple[list[pa.Array], np.ndarray]:
    """Split a non-empty binary column into words. Return word chunks and each text's word count."""
    word_chunks, word_counts = [], []
    for _, texts in column_blocks(column):
        starts = word_starts(texts, char_classes)
        word_chunks.append(binary_column(texts.raw, np.append(starts, len(texts.raw))))
        word_counts.append(np.diff(np.searchsorted(starts, texts.bounds)))
    return word_chunks, np.concatenate(word_counts)


def word_starts(texts: Texts, char_classes: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each `SPLIT_PATTERN` match. Matches cover every byte."""
    data = np.frombuffer(texts.raw + bytes(4), np.uint8)
    byte_classes = _byte_classes(data, char_classes)
    is_text_boundary = np.zeros(len(data), bool)
    is_text_boundary[texts.bounds] = True
    is_start = arrays.changes(byte_classes) | is_text_boundary

    # Split off the last whitespace character before a word. A space becomes that word's prefix.
    last_whitespace = np.flatnonzero(
        (byte_classes[:-1] == _WHITE) & is_start[1:] & ~is_text_boundary[1:]
    )
    is_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    for _ in range(2):
        last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero(is_start & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == letter) & ~is_text_boundary[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_start[: len(texts.raw)])


def _byte_classes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(char_classes[:128].tobytes() + bytes(128)), np.uint8
    )
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_offsets[widths == width]
        code_points = data[starts].astype(np.int64) & 0x7F >> width
        for offset in range(1, width):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        byte_classes[starts[:, None] + np.arange(width)] = char_classes.take(
            code_points, mode="clip"
        )[:, None]
    return byte_classes
