"""FarmHash Fingerprint64 for strings, vectorised over Arrow batches.

Spark has no built-in equivalent, and its 64-bit arithmetic raises on overflow where the hash needs wraparound.
"""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# FarmHash prime constants.
_K0 = np.uint64(0xC3A5C85C97CB3127)
_K1 = np.uint64(0xB492B66FBE98F273)
_K2 = np.uint64(0x9AE16A3B2F90404F)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fingerprint64(text: Column) -> Column:
    """Return the fingerprint of the text's UTF-8 bytes as a signed 64-bit integer, or null for null input."""
    return F.arrow_udf(_fingerprint_batch, LongType())(text)


def register_fingerprint(spark: SparkSession, name: str) -> None:
    """Register ``fingerprint64`` as a SQL function in the session."""
    spark.udf.register(name, F.arrow_udf(_fingerprint_batch, LongType()))


def _fingerprint_batch(texts: pa.Array) -> pa.Array:
    """Group strings by byte length and hash each group as a single byte matrix."""
    binary_array = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offset_buffer, byte_buffer = binary_array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    data = np.frombuffer(byte_buffer, np.uint8)
    lengths = np.diff(offsets)

    hashes = np.full(len(binary_array), _K2)
    for length in np.unique(lengths[lengths > 0]):
        row_indices = np.flatnonzero(lengths == length)
        hashes[row_indices] = _hash_rows(
            np.lib.stride_tricks.sliding_window_view(data, length)[offsets[row_indices]]
        )
    return pa.array(
        hashes.view(np.int64), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )


def _hash_rows(matrix: np.ndarray) -> np.ndarray:
    size = matrix.shape[1]
    factor = _K2 + np.uint64(2 * size)

    def read_word(offset: int, width: int = 8) -> np.ndarray:
        return (
            matrix[:, offset : offset + width]
            .copy()
            .view(f"<u{width}")[:, 0]
            .astype(np.uint64)
        )

    mix = partial(_hash_pair, factor=factor)
    if size > 64:
        return _hash_long_rows(read_word, size)
    if size < 4:
        first = read_word(0, 1) + (read_word(size // 2, 1) << 8)
        last = size + (read_word(size - 1, 1) << 2)
        return _fold((first * _K2) ^ (last * _K0)) * _K2
    if size < 8:
        return mix(size + (read_word(0, 4) << 3), read_word(size - 4, 4))
    if size <= 16:
        first = read_word(0) + _K2
        last = read_word(size - 8)
        return mix(
            _rotate_right(last, 37) * factor + first,
            (_rotate_right(first, 25) + last) * factor,
        )
    first = read_word(0) * (_K1 if size <= 32 else _K2)
    second = read_word(8)
    last = read_word(size - 8) * factor
    outer_mix = (
        _rotate_right(first + second, 43)
        + _rotate_right(last, 30)
        + read_word(size - 16) * _K2
    )
    outer_hash = mix(outer_mix, first + _rotate_right(second + _K2, 18) + last)
    if size <= 32:
        return outer_hash
    third = read_word(16) * factor
    fourth = read_word(24)
    inner_mix = (outer_mix + read_word(size - 32)) * factor
    return mix(
        _rotate_right(third + fourth, 43)
        + _rotate_right(inner_mix, 30)
        + (outer_hash + read_word(size - 24)) * factor,
        third + _rotate_right(fourth + first, 18) + inner_mix,
    )


def _hash_long_rows(read_word: Callable[[int], np.ndarray], size: int) -> np.ndarray:
    """Hash long inputs in 64-byte blocks using seven state words. The last 64 bytes use a different multiplier."""

    def weak_hash_32_bytes(
        offset: int, seed_low: np.ndarray, seed_high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        seeded_first = seed_low + read_word(offset)
        last = read_word(offset + 24)
        total = seeded_first + read_word(offset + 8) + read_word(offset + 16)
        return (
            total + last,
            _rotate_right(seed_high + seeded_first + last, 21)
            + _rotate_right(total, 44)
            + seeded_first,
        )

    seed = np.full_like(read_word(0), 81)
    x, y = seed * _K2 + read_word(0), seed * _K1 + 113
    z = _fold(y * _K2 + 113) * _K2
    v_low = v_high = w_low = w_high = np.zeros_like(seed)
    factor, weight = _K1, 1
    for offset in (*range(0, size - 64, 64), size - 64):
        if offset == size - 64:
            factor, weight = _K1 + ((z & 0xFF) << 1), 9
            w_low = w_low + (size - 1) % 64
            v_low = v_low + w_low
            w_low = w_low + v_low
        x = (_rotate_right(x + y + v_low + read_word(offset + 8), 37) * factor) ^ (
            w_high * weight
        )
        y = (
            _rotate_right(y + v_high + read_word(offset + 48), 42) * factor
            + v_low * weight
            + read_word(offset + 40)
        )
        z = _rotate_right(z + w_low, 33) * factor
        v_low, v_high = weak_hash_32_bytes(offset, v_high * factor, x + w_low)
        w_low, w_high = weak_hash_32_bytes(
            offset + 32, z + w_high, y + read_word(offset + 16)
        )
        x, z = z, x
    return _hash_pair(
        _hash_pair(v_low, w_low, factor) + _fold(y) * _K0 + z,
        _hash_pair(v_high, w_high, factor) + x,
        factor,
    )


def _hash_pair(first: np.ndarray, second: np.ndarray, factor: np.ndarray) -> np.ndarray:
    return _fold((second ^ _fold((first ^ second) * factor)) * factor) * factor


def _rotate_right(words: np.ndarray, bits: int) -> np.ndarray:
    return (words >> bits) | (words << (64 - bits))


def _fold(words: np.ndarray) -> np.ndarray:
    return words ^ (words >> 47)
