"""4-bit scalar quantisation of vectors, for pruning candidate pairs without false negatives.

Each code stores its *angular error* (slack): the angle between the original and quantised vector.
By the triangle inequality, two vectors are within a given angle only if their codes are within
that angle plus both errors.
"""

import math

import numpy as np
import pyarrow as pa

from recordfold.llm.multi_index import l2_normalize

# Compression ratio: the number of codes that fit in the space of one float32 vector.
CODES_PER_VECTOR = 8

# Number of quantisation levels on each side of 0.
_QUANTISATION_STEPS = 7
# Radians per unit of angular error in a code's last byte. One extra unit covers rounding errors.
_SLACK_UNIT = 1 / 128


def encode(unit_vectors: np.ndarray) -> pa.BinaryArray:
    """Quantise each row into a packed binary code. Rows must be L2-normalised."""
    quantised = np.rint(
        _QUANTISATION_STEPS
        * unit_vectors
        / np.abs(unit_vectors).max(axis=1, keepdims=True)
    )
    angular_error = np.arccos(
        (l2_normalize(quantised) * unit_vectors).sum(axis=1, keepdims=True).clip(max=1)
    )
    nibbles = (
        np.pad(quantised, ((0, 0), (0, quantised.shape[1] % 2))) + _QUANTISATION_STEPS
    ).astype(np.uint8)
    error_bytes = (np.ceil(angular_error / _SLACK_UNIT) + 1).astype(np.uint8)
    codes = np.hstack([nibbles[:, 0::2] << 4 | nibbles[:, 1::2], error_bytes])
    buffers = [None, pa.py_buffer(codes.tobytes())]
    return pa.Array.from_buffers(pa.binary(codes.shape[1]), len(codes), buffers).cast(
        pa.binary()
    )


class Codes:
    """Unpacked codes for one or more vectors of the same dimension."""

    def __init__(self, codes: pa.BinaryArray):
        byte_width = len(codes[0].as_py())
        _, data_buffer = codes.cast(pa.binary(byte_width)).buffers()
        rows = np.frombuffer(data_buffer, np.uint8, len(codes) * byte_width).reshape(
            -1, byte_width
        )
        self._steps = (
            np.hstack(np.divmod(rows[:, :-1], 16)).view(np.int8) - _QUANTISATION_STEPS
        )
        squared_norms = np.einsum(
            "ij,ij->i", self._steps, self._steps, dtype=np.float32
        )
        self._norms = np.sqrt(squared_norms)
        self._slack = rows[:, -1] * _SLACK_UNIT

    def may_link(
        self, left_rows: np.ndarray, right_rows: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Return a pairwise candidate mask that includes every pair reaching `min_cosine`."""
        a, b = (
            self._steps[rows] / self._norms[rows, None]
            for rows in (left_rows, right_rows)
        )
        max_angle = (
            math.acos(min_cosine)
            + self._slack[left_rows, None]
            + self._slack[right_rows].max()
        )
        return a @ b.T >= np.where(max_angle < math.pi, np.cos(max_angle), -np.inf)
