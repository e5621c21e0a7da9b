"""Randomly rotated one-bit codes, and inner products estimated from them (Gao and Long, 2024).

A rotated vector is quantized to the signs of its coordinates, plus a scale factor that makes the
estimate unbiased and a standard error. Estimation needs only bitwise AND and popcount between the
packed signs and the bit planes of a coarsely quantized query.
"""

import math
from dataclasses import dataclass

import numpy as np

MIN_BITS = 256

_MIXING_ROUNDS = 3
_QUERY_BIT_PLANES = 4


@dataclass(frozen=True)
class Rotation:
    """A random rotation that pads vectors to a multiple of 64 dimensions, and at least `min_bits`.

    It alternates random phases with Fourier transforms, so there is no matrix to store or broadcast.
    """

    min_bits: int = MIN_BITS
    seed: int = 0

    def bits(self, dimension: int) -> int:
        return 64 * math.ceil(max(dimension, self.min_bits) / 64)

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        padding = [(0, 0), (0, self.bits(vectors.shape[1]) - vectors.shape[1])]
        pairs = np.ascontiguousarray(np.pad(vectors, padding), np.float64).view(
            np.complex128
        )
        uniforms = (
            np.random.PCG64(self.seed).random_raw((_MIXING_ROUNDS, pairs.shape[1]))
            / 2.0**64
        )
        for phases in np.exp(2j * np.pi * uniforms):
            pairs = np.fft.fft(pairs * phases, norm="ortho")
        return pairs.view(np.float64)


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Quantize rotated vectors to (packed signs, scale, standard error per unit of query norm).

    The scale is the factor to apply to the result of `approx_sign_inner_products`.
    """
    num_bits = rotated.shape[1]
    squared_norm = np.square(rotated).sum(axis=1)
    l1_norm = np.abs(rotated).sum(axis=1)
    scale = np.divide(
        squared_norm, l1_norm, out=np.zeros_like(squared_norm), where=l1_norm > 0
    )
    std_error = np.sqrt(
        np.maximum(num_bits * scale**2 - squared_norm, 0) / (num_bits - 1)
    )
    return _pack_bits(rotated > 0), scale, std_error


def approx_sign_inner_products(queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Estimate the queries x codes matrix of inner products of rotated queries and sign vectors."""
    query_min = queries.min(axis=1, keepdims=True)
    step = np.ptp(queries, axis=1, keepdims=True) / (2**_QUERY_BIT_PLANES - 1)
    quantized = np.rint((queries - query_min) / np.where(step > 0, step, 1)).astype(
        np.uint8
    )

    bit_products = np.zeros((len(queries), len(codes)), np.int32)
    code_words = codes.T.copy()
    for plane in reversed(range(_QUERY_BIT_PLANES)):
        bit_products <<= 1
        for query_word, code_word in zip(
            _pack_bits(quantized >> plane & 1).T, code_words, strict=True
        ):
            bit_products += np.bitwise_count(query_word[:, None] & code_word)
    sign_sums = 2.0 * np.bitwise_count(codes).sum(axis=1) - queries.shape[1]
    return (
        step * (2.0 * bit_products - quantized.sum(axis=1, keepdims=True))
        + query_min * sign_sums
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)
