"""Vectorized word tokenization and n-gram hashing, using flat arrays within a task."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from recordfold.llm.hashing import GOLDEN_RATIO, hash_strings, mix64

# Words are delimited by these ASCII whitespace characters.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
# Bytes of text a task processes at a time, which keeps arrays small regardless of batch size.
SLICE_BYTES = 1 << 20


def slice_by_size(
    rows: pa.Array, sizes: np.ndarray, target_size: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices whose sizes sum to about `target_size`, without splitting a row."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // target_size, prepend=-1)
    )
    for start, length in zip(starts, np.diff(starts, append=len(rows))):
        yield rows.slice(start, length)


def slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about SLICE_BYTES, without splitting a text."""
    return slice_by_size(
        texts, pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, one slice at a time."""

    def apply_by_slice(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(text_slice) for text_slice in slice_texts(texts)])

    return F.arrow_udf(apply_by_slice, return_type)(text)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive `values` into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts, flattened in text order, with per-text word counts."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split texts into words, optionally lowercasing ASCII. Null texts have no words."""
        return cls.in_forms(
            pc.ascii_lower(texts) if lower else texts, lambda words: [words]
        )[0]

    @classmethod
    def in_forms(
        cls, texts: pa.Array, get_forms: Callable[[pa.Array], Iterable[pa.Array]]
    ) -> list["Words"]:
        """Return a `Words` per word form from `get_forms`, which receives each distinct word once."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
        codes, counts = codes[is_word], np.bincount(text_indices, minlength=len(texts))
        return [
            cls(hash_strings(form)[codes], counts)
            for form in get_forms(encoded.dictionary)
        ]

    def owners(self) -> np.ndarray:
        """Return the index of each word's parent text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self.hashes)
        )

    def is_first(self) -> np.ndarray:
        """Return a boolean mask of the first word in each text."""
        return self.remaining() == np.repeat(self.counts, self.counts)

    def ngrams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        remaining = self.remaining()
        ngram_hashes = self.hashes.copy()
        for offset in range(1, n):
            ngram_hashes *= GOLDEN_RATIO
            ngram_hashes[:-offset] += self.hashes[offset:] * (
                remaining[:-offset] > offset
            )
        return mix64(ngram_hashes, seed=n)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word `values` for each text."""
        return np.bincount(self.owners(), values, len(self.counts)).astype(np.float64)
