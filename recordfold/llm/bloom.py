"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built in shards by parallel tasks.

A key sets one bit in each of the eight words of a single 32-byte block, so a probe touches one
cache line. Twelve bits per key give a false positive rate of about 0.5%.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordfold.llm.hashing import scale_to_range, mix64

BLOCK_WORDS = 8
BLOCK_BYTES = 32


def _get_block_indices(keys: np.ndarray, n_blocks: np.ndarray | int) -> np.ndarray:
    return scale_to_range(mix64(keys, seed=-2), n_blocks)


def _get_bit_positions(keys: np.ndarray) -> np.ndarray:
    """Return each key's bit position in each word of its block."""
    return mix64(keys, seed=-3).view(np.uint8).reshape(-1, BLOCK_WORDS) & 31


def build_shard(keys: np.ndarray, bits_per_key: float) -> bytes:
    """Build a serialized filter shard of at least one block from unsigned 64-bit keys."""
    n_blocks = max(1, math.ceil(len(keys) * bits_per_key / (8 * BLOCK_BYTES)))
    bits = np.zeros((n_blocks, BLOCK_WORDS, 32), bool)
    bits[
        _get_block_indices(keys, n_blocks)[:, None],
        np.arange(BLOCK_WORDS),
        _get_bit_positions(keys),
    ] = True
    return np.packbits(bits, bitorder="little").tobytes()


def concatenate(
    shards: DataFrame, column: str, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a binary column of a materialized DataFrame into one array, ordered by `shard`.

    Returns the bytes and the shard offsets. The caller must check that they fit in driver memory.
    """
    sizes = np.zeros(n_shards + 1, np.int64)
    for shard, size in shards.select("shard", F.length(column)).collect():
        sizes[shard + 1] = size
    offsets = np.cumsum(sizes)
    buffer = np.empty(offsets[-1], np.uint8)
    for shard, chunk in shards.select("shard", column).toLocalIterator(
        prefetchPartitions=True
    ):
        buffer[offsets[shard] : offsets[shard + 1]] = np.frombuffer(chunk, np.uint8)
    return buffer, offsets


@dataclass(frozen=True)
class BlockedBloom:
    """A Bloom filter stored as concatenated shards, with their start offsets and the end offset."""

    content: np.ndarray
    starts: np.ndarray

    def may_hold(self, keys: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """Test each key for membership in its shard. False means the key is definitely absent."""
        block_offsets = self.starts // BLOCK_BYTES
        n_blocks = np.diff(block_offsets)[shards]
        maybe_present = n_blocks > 0
        if maybe_present.any():
            blocks = self.content.view("<u4").reshape(-1, BLOCK_WORDS)
            block_indices = block_offsets[shards] + _get_block_indices(keys, n_blocks)
            words = blocks.take(block_indices, axis=0, mode="clip")
            unset_bits = (~(words >> _get_bit_positions(keys)) & 1).astype(np.uint8)
            maybe_present &= unset_bits.view(np.uint64).ravel() == 0
        return maybe_present
