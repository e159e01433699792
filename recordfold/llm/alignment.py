"""Align the tokenizations of the same text under two vocabularies, A and B.

Model distillation and token label transfer need to know which tokens cover the same bytes. Each
encoding is a list of token end offsets in bytes. The shorter list probes the longer one using
galloping search. Shared boundaries split the tokens into groups, and the ranks of adjacent end
offsets give the range of B tokens that an A token overlaps.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordfold.llm.galloping import galloping_search
from recordfold.llm.vocabularies import Vocabulary
from recordfold.llm.words import list_array, map_texts, struct_array

_ALIGNMENT_FIELDS = (
    "a_ids",
    "b_ids",
    "a_sizes",
    "b_sizes",
    "overlap_starts",
    "overlap_ends",
)


@dataclass(frozen=True)
class _Encoding:
    """Concatenated tokens for a batch of texts, with a mask of the tokens that end a group."""

    ids: pa.ListArray
    counts: np.ndarray
    ends: np.ndarray
    is_cut: np.ndarray

    @classmethod
    def of(
        cls, ids: pa.ListArray, token_bytes: pa.ListArray, is_valid: np.ndarray
    ) -> "_Encoding":
        counts = ids.value_lengths().to_numpy()
        mask = np.repeat(is_valid, counts)
        ends = np.cumsum(
            pc.binary_length(token_bytes.values).to_numpy()[mask], dtype=np.int64
        )
        ids = list_array(ids.values.to_numpy()[mask], counts * is_valid)
        return cls(ids, counts * is_valid, ends, np.zeros(len(ends), bool))

    def group_sizes(self) -> pa.ListArray:
        boundaries = np.flatnonzero(self.is_cut).astype(np.int32)
        n_groups = np.diff(np.searchsorted(boundaries, self.ids.offsets.to_numpy()))
        return list_array(np.diff(boundaries, prepend=np.int32(-1)), n_groups)


def _encode(texts: pa.Array, vocabularies: tuple[Vocabulary, ...]) -> list[_Encoding]:
    """Encode texts with each vocabulary. Texts that are empty or fail any round trip get no ids."""
    texts = texts.fill_null("").cast(pa.string())
    expected = pc.binary_join_element_wise(" ", texts, "").cast(pa.binary())
    is_valid, encoded = pc.binary_length(texts).to_numpy() > 0, []
    for vocabulary in vocabularies:
        ids = vocabulary.encode(texts)
        token_bytes = pa.ListArray.from_arrays(
            ids.offsets, vocabulary.token_bytes.take(ids.values)
        )
        is_valid &= pc.equal(pc.binary_join(token_bytes, b""), expected).to_numpy(
            zero_copy_only=False
        )
        encoded.append((ids, token_bytes))
    return [_Encoding.of(ids, token_bytes, is_valid) for ids, token_bytes in encoded]


def _intersect_boundaries(
    shorter: _Encoding, longer: _Encoding, text_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Mark shared token boundaries in the selected texts. Return the ranks and a match mask."""
    probe_indices = np.flatnonzero(np.repeat(text_mask, shorter.counts))
    probe_ends = shorter.ends[probe_indices]
    ranks = galloping_search(probe_ends, longer.ends)
    is_match = longer.ends[ranks] == probe_ends
    shorter.is_cut[probe_indices[is_match]] = longer.is_cut[ranks[is_match]] = True
    return ranks, is_match


def align_texts(
    texts: pa.Array, a_vocab: Vocabulary, b_vocab: Vocabulary
) -> pa.StructArray:
    """Compute the token alignment of each text. See `align` for the output fields."""
    a, b = _encode(texts, (a_vocab, b_vocab))
    a_is_probe = a.counts <= b.counts
    a_ranks, _ = _intersect_boundaries(a, b, a_is_probe)
    b_ranks, b_matches = _intersect_boundaries(b, a, ~a_is_probe)

    # Where B is the probe side, an A boundary's rank is the number of searches ending before it.
    ranks = np.cumsum(np.bincount(b_ranks + b_matches, minlength=len(a.ends) + 1)[:-1])
    ranks += np.repeat(np.cumsum(b.counts * a_is_probe), a.counts)
    ranks[np.repeat(a_is_probe, a.counts)] = a_ranks
    starts = np.append(0, ranks + a.is_cut)[:-1]
    b_offsets = np.repeat(b.ids.offsets.to_numpy()[:-1], a.counts)
    return struct_array(
        a_ids=a.ids,
        b_ids=b.ids,
        a_sizes=a.group_sizes(),
        b_sizes=b.group_sizes(),
        overlap_starts=list_array((starts - b_offsets).astype(np.int32), a.counts),
        overlap_ends=list_array((ranks + 1 - b_offsets).astype(np.int32), a.counts),
    )


def align(docs_df: DataFrame, a_vocab: Vocabulary, b_vocab: Vocabulary) -> DataFrame:
    """Compute an `alignment` struct of arrays for each row of `docs_df` (doc_id, text).

    - `a_ids`, `b_ids`: the token ids under `a_vocab` and `b_vocab`.
    - `a_sizes`, `b_sizes`: the number of consecutive A and B tokens in each group.
    - `overlap_starts`, `overlap_ends`: for each A token, the start (inclusive) and end (exclusive)
      indices of the B tokens that share a byte with it.

    All arrays are empty if the text is null or empty, or if either tokenization does not decode to
    a space followed by the text. Invalid UTF-8 is replaced with U+FFFD. Texts are never truncated.
    When token counts are equal, A is the probe side, which does not affect the result. Rows are
    independent: null ids pass through, duplicate rows give duplicate results, other columns are
    ignored, and empty input gives empty output. No shuffle is required.
    """
    alignment = map_texts(
        lambda texts: align_texts(texts, a_vocab, b_vocab),
        F.make_valid_utf8("text"),
        ", ".join(f"{name} array<int>" for name in _ALIGNMENT_FIELDS),
    )
    return docs_df.select("doc_id", alignment.alias("alignment"))
