"""Vectorised 64-bit hashing with NumPy. Hashes are deterministic across processes and runs."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

SHORT_BYTES = 24
# Bitmasks that keep the lowest 0 to 8 bytes of a value.
_LOW_BYTES = np.array([256**n - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded pseudorandom bijection (SplitMix64) to unsigned 64-bit values."""
    mixed = values + np.uint64((seed + 1) * int(GOLDEN_RATIO) % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash the bytes of each string. The input must not contain nulls.

    Strings of up to SHORT_BYTES, which covers nearly all words, are hashed in vectorised steps of
    eight bytes.
    """
    raw = strings.cast(pa.large_binary())
    _, offset_buffer, data_buffer = raw.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(raw) + 1, 8 * raw.offset)
    padded = data_buffer[offsets[0] : offsets[-1]].to_pybytes() + bytes(SHORT_BYTES)
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    starts = offsets[:-1] - offsets[0]
    lengths = np.diff(offsets)

    hashes = mix64(lengths.astype(np.uint64))
    for offset in range(0, SHORT_BYTES, 8):
        block = uint64_windows[starts + offset] & _LOW_BYTES.take(
            lengths - offset, mode="clip"
        )
        hashes = mix64(hashes ^ block)
    long_idx = np.flatnonzero(lengths > SHORT_BYTES)
    hashes[long_idx] = np.fromiter(
        map(xxh3_64_intdigest, raw.take(long_idx).to_pylist()), np.uint64
    )
    return hashes


def scale_to_range(hashes: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Map hashes uniformly onto [0, `size`), preserving order. `size` must be less than 2^32."""
    shift = np.uint64(32)
    return (((hashes >> shift) * np.asarray(size, np.uint64)) >> shift).astype(np.int64)
