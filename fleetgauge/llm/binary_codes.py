"""Binary quantization of unit vectors, with unbiased inner product estimates and error bounds.

Implements the estimator of Gao and Long, "RaBitQ" (2024). Each vector is randomly rotated and
quantized to its sign bits. Its *correction* factor is the inner product of the vector and its own
code. Dividing by this factor removes the quantization bias, and it also determines the error bound.

That estimate requires the other vector at full precision. Comparing two codes gives a coarser
estimate: each bit differs with probability angle / pi.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

_WORD_BITS = 64


@lru_cache(4)
def random_rotation(
    dimension: int, seed: int, least_bits: int = _WORD_BITS
) -> np.ndarray:
    """Sample a uniformly random rotation, padding the output dimension to a multiple of 64."""
    bits = -(-max(dimension, least_bits) // _WORD_BITS) * _WORD_BITS
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dimension)))
    return (q * np.sign(np.diag(r))).T


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and correction factor of each rotated unit vector."""
    codes = np.packbits(rotated > 0, axis=1).view(np.int64)
    return codes, np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])


def unpack_signs(codes: np.ndarray) -> np.ndarray:
    """Unpack codes into rows of +1 and -1. The dot product of two rows is their *agreement*."""
    return np.unpackbits(codes.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


@lru_cache(64)
def least_agreement(bits: int, product: float, miss_probability: float) -> int:
    """Return the code agreement threshold for vectors with inner product `product`.

    Their agreement falls below the threshold with probability at most `miss_probability`.
    """
    p_flip = math.acos(product) / math.pi
    tail_prob = 0.0
    for flips in range(bits, 0, -1):
        log_comb = math.log(math.comb(bits, flips))
        tail_prob += math.exp(
            log_comb + flips * math.log(p_flip) + (bits - flips) * math.log1p(-p_flip)
        )
        if tail_prob > miss_probability:
            return bits - 2 * flips
    return bits


def estimate_inner_products(
    codes: np.ndarray, corrections: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Return unbiased inner product estimates for all pairs of quantized and rotated vectors."""
    signs = unpack_signs(codes)
    signs /= (corrections * np.sqrt(signs.shape[1]))[:, None]
    return signs @ rotated.astype(np.float32).T


def error_bound(
    corrections: np.ndarray, bits: int, product: float, num_stddevs: float
) -> np.ndarray:
    """Return `num_stddevs` standard deviations of each code's estimate of the true `product`."""
    error_scale = np.sqrt(np.maximum(1 - corrections**2, 0)) / corrections
    return num_stddevs * error_scale * np.sqrt((1 - product**2) / (bits - 1))
