"""Batched exact block matching using the number-theoretic transform (NTT).

A block matches a window at an offset if the sum of squared differences there is 0. The cross term
of that sum is a convolution, which the transform computes for all offsets at once. It uses integer
arithmetic modulo a prime, so there is no rounding error.

Arrays have one column per block, so each step of the transform is vectorized over whole rows.
"""

from typing import NamedTuple

import numpy as np

# Primes of up to 31 bits with a root of unity of order 2^26, each mapped to a primitive root.
PRIMITIVE_ROOTS = {2_013_265_921: 31, 1_811_939_329: 13, 469_762_049: 3}
MAX_LENGTH = 1 << 26


def _reduce_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Return `values % prime` as uint32. In NumPy, dividing by a constant is much faster than %."""
    return values.astype(np.uint32) - (values // prime).astype(np.uint32) * np.uint32(
        prime
    )


def _reduce_sums(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce values below 2 * prime in place, relying on unsigned wraparound below `prime`."""
    return np.minimum(values, values - np.uint32(prime), out=values)


class _Factors(NamedTuple):
    """Row multipliers with precomputed quotients for Shoup's division-free modular product."""

    values: np.ndarray
    quotients: np.ndarray
    prime: int

    @classmethod
    def of(cls, values: np.ndarray, prime: int) -> "_Factors":
        column = values.astype(np.uint64)[:, None]
        return cls(column.astype(np.uint32), (column << np.uint64(32)) // prime, prime)

    def times(self, rows: np.ndarray) -> np.ndarray:
        high_bits = (
            (rows * self.quotients).astype("<u8", copy=False).view("<u4")[..., 1::2]
        )
        products = rows * self.values
        products -= high_bits * np.uint32(self.prime)
        return _reduce_sums(products, self.prime)


def _compute_twiddles(length: int, prime: int) -> list[_Factors]:
    """Return the twiddle factors for each stage, widest first. The final stage needs none."""
    root, powers = pow(PRIMITIVE_ROOTS[prime], (prime - 1) // length, prime), np.ones(
        1, np.uint64
    )
    while len(powers) < length // 2:
        powers = np.append(powers, powers * pow(root, len(powers), prime) % prime)
    return [
        _Factors.of(powers[:: 1 << level], prime)
        for level in range(length.bit_length() - 2)
    ]


def _get_butterfly_views(values: np.ndarray, span: int) -> np.ndarray:
    """Return views of the low and high inputs of all butterflies with rows `span` apart."""
    return values.reshape(-1, 2, span, values.shape[1]).swapaxes(0, 1)


def _apply_butterflies(values: np.ndarray, span: int, prime: int) -> None:
    """Replace each pair of rows `span` apart with their modular sum and difference, in place."""
    low, high = _get_butterfly_views(values, span)
    difference = np.uint32(prime) - high
    difference += low
    low += high
    high[:] = difference
    _reduce_sums(values, prime)


def _apply_twiddles(values: np.ndarray, twiddles: _Factors) -> None:
    _, high = _get_butterfly_views(values, len(twiddles.values))
    high[:] = twiddles.times(high)


def convolve(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    """Compute the cyclic convolution of each pair of columns. The length must be a power of two.

    The spectra stay in bit-reversed order between the Gentleman-Sande and Cooley-Tukey stages.
    Applying the transform a second time recovers the values, scaled and in reverse order.
    """
    if (length := len(left)) > MAX_LENGTH:
        raise ValueError(f"the primes allow transforms of at most {MAX_LENGTH} values")
    stages = _compute_twiddles(length, prime)
    spectra = np.ascontiguousarray(_reduce_mod(np.hstack([left, right]), prime))
    for twiddles in stages:
        _apply_butterflies(spectra, len(twiddles.values), prime)
        _apply_twiddles(spectra, twiddles)
    _apply_butterflies(spectra, 1, prime)

    product = _reduce_mod(np.multiply(*np.hsplit(spectra, 2), dtype=np.uint64), prime)
    _apply_butterflies(product, 1, prime)
    for twiddles in reversed(stages):
        _apply_twiddles(product, twiddles)
        _apply_butterflies(product, len(twiddles.values), prime)
    return _Factors.of(np.array([pow(length, -1, prime)]), prime).times(
        product[-np.arange(length)]
    )


def squared_differences(
    blocks: np.ndarray, windows: np.ndarray, prime: int
) -> np.ndarray:
    """Return each block's sum of squared differences at each window offset, modulo `prime`."""
    size = len(blocks)
    kernels = np.concatenate([blocks[::-1], np.zeros_like(blocks)])
    cross_terms = convolve(kernels, windows, prime)[size - 1 : -1]
    squares = np.square(np.concatenate([blocks, windows[:-1]]), dtype=np.uint64)
    if 3 * size * int(squares.max()) >= 2**63:
        squares %= prime
    prefix_sums = np.cumsum(squares, axis=0)
    block_sums = prefix_sums[size - 1]
    window_sums = prefix_sums[2 * size - 1 :] - prefix_sums[size - 1 : -size]
    return _reduce_mod(
        block_sums + window_sums + 2 * (np.uint32(prime) - cross_terms), prime
    )


def find_occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in the first half of each window where its block matches.

    Values must be unsigned and below 2^32. The block length must be a power of two, and windows
    twice as long. A sum is 0 if it is divisible by primes whose product exceeds its upper bound,
    so each additional prime only checks the blocks that still have unconfirmed matches.
    """
    max_sum = len(blocks) * int(max(blocks.max(), windows.max())) ** 2
    modulus, *other_primes = PRIMITIVE_ROOTS
    is_zero = squared_differences(blocks, windows, modulus) == 0
    for prime in other_primes:
        candidates = np.flatnonzero(is_zero.any(axis=0))
        if modulus > max_sum or not len(candidates):
            break
        sums = squared_differences(blocks[:, candidates], windows[:, candidates], prime)
        is_zero[:, candidates] &= sums == 0
        modulus *= prime
    return is_zero
