"""Brute-force reference implementations of the corpus operators, for small inputs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from itertools import combinations, groupby

import numpy as np
import tiktoken

from fleetgauge.llm.vocabulary import SPLIT_PATTERN

END = 0xFF


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def windows(tokens, width: int) -> list[tuple]:
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def alphanumeric_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", utf8(text).lower())


def build_reference_encoder(
    ranks: dict[bytes, int],
) -> Callable[[str | None], list[int]]:
    encoder = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoder.encode_ordinary(text or "")


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in `edges` to the smallest node in its connected component."""
    components: dict[int, set[int]] = {}
    for a, b in edges:
        component_a = components.setdefault(a, {a})
        component_b = components.setdefault(b, {b})
        if component_a is not component_b:
            component_a |= component_b
            components.update(dict.fromkeys(component_b, component_a))
    return {node: min(component) for node, component in components.items()}


def repeated_bytes(rows: list[tuple], length: int) -> list[tuple]:
    """Remove every occurrence of duplicate substrings of at least `length` bytes.

    Returns (ID, byte count, removed byte count, removed span count, retained bytes) per row.
    """
    texts = [utf8(text) for _, text in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"\1" * length
        retained = bytes(byte for byte, is_removed in zip(text, mask) if not is_removed)
        results.append(
            (
                doc_id,
                len(text),
                sum(mask),
                sum(key for key, _ in groupby(mask)),
                retained,
            )
        )
    return results


def repeated_passages(rows: list[tuple], ngram_size: int) -> list[tuple]:
    """Remove word n-grams that also occur in a document with a lower ID.

    Returns (ID, word count, removed word count, space-joined retained words) per row.
    """
    first_doc_ids: dict[tuple, int] = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for ngram in windows(utf8(text).split(), ngram_size):
            first_doc_ids.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in rows:
        words, removed_indices = utf8(text).split(), set()
        for start, ngram in enumerate(windows(words, ngram_size)):
            if doc_id is not None and first_doc_ids[ngram] < doc_id:
                removed_indices.update(range(start, start + ngram_size))
        retained = b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results.append((doc_id, len(words), len(removed_indices), retained))
    return results


def find_near_duplicates(
    rows: list[tuple], ngram_size: int, threshold_pct: int = 80
) -> list[tuple]:
    """Cluster documents by the Jaccard similarity of their shingle sets.

    Returns (ID, shingle count, component ID, keep flag) per row.
    """
    docs = []
    for doc_id, text in rows:
        words = utf8(text).lower().split()
        docs.append(
            (
                doc_id,
                set(windows(words, min(ngram_size, len(words)))) if words else set(),
            )
        )
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in docs
        if shingles and doc_id is not None
    ]
    roots = find_connected_components(
        (a, b)
        for (a, left), (b, right) in combinations(candidates, 2)
        if 100 * min(len(left), len(right))
        >= threshold_pct * max(len(left), len(right))
        and (100 + threshold_pct) * len(left & right)
        >= threshold_pct * (len(left) + len(right))
    )
    return [
        (key, len(shingles), roots.get(key, key), roots.get(key, key) == key)
        for key, shingles in docs
    ]


def find_contamination(
    rows: list[tuple], benchmark: list[tuple], ngram_size: int
) -> list[tuple]:
    """Find n-gram overlap between documents and benchmark items.

    Returns (ID, word count, matched word indices, matched item IDs as sorted strings) per row.
    """
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        if words := alphanumeric_words(text):
            for ngram in windows(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    results = []
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        matched_indices = set()
        matched_ids = set()
        for size in sizes:
            for start, ngram in enumerate(windows(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_indices.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        results.append(
            (doc_id, len(words), sorted(matched_indices), sorted(map(str, matched_ids)))
        )
    return results


def compute_unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return (token count, known token count, training token count, log10 score) per text."""

    def tokenize(text: str | None) -> list[bytes | None]:
        return [*utf8(text).lower().split(), None]

    train_counts = Counter(token for text in train_texts for token in tokenize(text))
    total = train_counts.total()
    denom = total + 0.1 * (len(train_counts) + 1)
    freqs_per_text = (
        [train_counts[token] for token in tokenize(text)] for text in texts
    )
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            total,
            sum(math.log10((c + 0.1) / denom) for c in freqs),
        )
        for freqs in freqs_per_text
    ]


def compute_context_tree_scores(
    train_texts: list[str | None], texts: list[str | None], depth: int
) -> list:
    """Return each text's log10 probability under context tree weighting (CTW).

    Each bit is scored as P(training data followed by the bit) / P(training data).
    """

    def iter_bit_events(text: str | None) -> Iterable[tuple[str, bytes, int]]:
        data = bytes([END] * depth) + utf8(text).lower() + bytes([END])
        for offset in range(depth, len(data)):
            bits = f"{data[offset]:08b}"
            for bit_index, bit in enumerate(bits):
                yield bits[:bit_index], data[offset - depth : offset][::-1], int(bit)

    def weighted_log_prob(events: list[tuple[bytes, int]], level: int = 0) -> float:
        kt_log_prob = 0.0
        counts = [0, 0]
        children = defaultdict(list)
        for context, bit in events:
            kt_log_prob += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
            counts[bit] += 1
            children[context[: level + 1]].append((context, bit))
        if level == depth:
            return kt_log_prob
        split_log_prob = sum(
            weighted_log_prob(child, level + 1) for child in children.values()
        )
        return np.logaddexp(kt_log_prob, split_log_prob) - math.log(2)

    trees = defaultdict(list)
    for text in train_texts:
        for prefix, context, bit in iter_bit_events(text):
            trees[prefix].append((context, bit))

    @cache
    def score_bit(prefix: str, context: bytes, bit: int) -> float:
        return weighted_log_prob([*trees[prefix], (context, bit)]) - weighted_log_prob(
            trees[prefix]
        )

    return [
        sum(score_bit(*event) for event in iter_bit_events(text)) / math.log(10)
        for text in texts
    ]


def cluster_embeddings(rows: list[tuple], threshold: float) -> list[tuple]:
    """Cluster (ID, vector, label) rows by cosine similarity within each label and dimension.

    Returns (ID, degree, component ID, keep flag) per row.
    """
    groups = defaultdict(list)
    for index, (vec_id, vector, label) in enumerate(rows):
        if None not in (vec_id, vector, label) and None not in vector:
            if any(vector) and all(map(math.isfinite, vector)):
                groups[label, len(vector)].append(index)
    degrees, edges = Counter(), []
    for indices in groups.values():
        vectors = np.array([rows[index][1] for index in indices])
        norms = np.linalg.norm(vectors, axis=1)
        is_similar = np.triu(
            vectors @ vectors.T / np.outer(norms, norms) >= threshold, 1
        )
        for a, b in np.array(indices)[np.argwhere(is_similar)].tolist():
            degrees.update((a, b))
            edges.append((rows[a][0], rows[b][0]))
    roots = find_connected_components(edges)
    ids = [row[0] for row in rows]
    return [
        (i, degrees[n], roots.get(i, i), roots.get(i, i) == i)
        for n, i in enumerate(ids)
    ]


def license_matches(
    rows: list[tuple], notices: Iterable[tuple], threshold: float
) -> list[tuple]:
    """Match license notices against every window of every text by shingle containment.

    Returns (ID, sorted licenses, best containment score for each license) per row.
    """
    results = []
    for doc_id, text in rows:
        shingles, best_scores = windows(alphanumeric_words(text), 2), defaultdict(float)
        for name, notice in notices:
            notice_shingles = windows(alphanumeric_words(notice), 2)
            target = set(notice_shingles)
            stride = 2 ** math.ceil(math.log2(len(notice_shingles)))
            for start in range(
                0, 0 if target.isdisjoint(shingles) else len(shingles), stride
            ):
                score = len(
                    target.intersection(shingles[start : start + 2 * stride])
                ) / len(target)
                best_scores[name] = max(best_scores[name], score)
        licenses = sorted(
            name for name, score in best_scores.items() if score >= threshold
        )
        results.append((doc_id, licenses, [best_scores[name] for name in licenses]))
    return results
