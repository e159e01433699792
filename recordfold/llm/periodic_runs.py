"""Detect periodic runs of words, such as the repetition loops produced by text generators.

Periods are searched one scale at a time: a block size of B words covers periods in (B / 2, B].
The stride is small enough that every run with such a period contains a block and its next
occurrence. A convolution finds where each block occurs in the window that follows it. Since the
block covers a full period, the distance to its nearest occurrence is that period, and extending
the match in both directions gives the run. A text of n words takes O(n * log(n)^2) time,
regardless of its content.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.llm import ntt
from recordfold.llm.words import list_array, map_texts, struct_array

# Blocks are matched in batches of about this many words so that they fit in the CPU cache.
WORDS_PER_BATCH = 1 << 15
_RUNS_SCHEMA = "array<struct<start long, length long, period long>>"


@dataclass(frozen=True)
class Settings:
    """Thresholds for a run: at least `min_words` words and `min_repeats` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 4:
            raise ValueError(
                "blocks would have to start at nearly every word for under 4 repeats"
            )

    def min_length(self, period: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum length, in words, of a run with this period."""
        return np.maximum(self.min_words, self.min_repeats * period)


@dataclass(frozen=True)
class _Tape:
    """Texts dictionary-encoded as 1-based word codes, with a 0 sentinel before and after each."""

    codes: np.ndarray
    spellings: pa.Array
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tape":
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[
            encoded.indices.to_numpy()
        ]
        text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
        codes = np.zeros(len(text_indices) + len(texts) + 1, np.uint32)
        codes[np.arange(len(text_indices)) + text_indices + 1] = (
            encoded.indices.to_numpy()[is_word] + 1
        )
        separators = np.flatnonzero(codes == 0)
        return cls(
            codes, encoded.dictionary, separators[:-1] + 1, np.diff(separators) - 1
        )

    def read(self, positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Gather word codes, one column per position and one row per offset; 0 if out of bounds."""
        return self.codes.take(positions + offsets[:, None], mode="clip")


def _get_block_starts(
    corpus: _Tape, stride: int, span: int, min_words: int
) -> np.ndarray:
    """Return every `stride`-th position with `span` words left, skipping texts under `min_words`."""
    n_blocks = np.where(
        corpus.counts >= min_words, (corpus.counts - span) // stride + 1, 0
    )
    base_offsets = corpus.starts - stride * (np.cumsum(n_blocks) - n_blocks)
    return np.repeat(base_offsets, n_blocks) + stride * np.arange(n_blocks.sum())


def _find_repeat_distances(
    corpus: _Tape, block_starts: np.ndarray, block_size: int
) -> np.ndarray:
    """Return the distance to each block's next occurrence, or 0 if none is within `block_size`."""
    windows = corpus.read(block_starts, np.arange(2 * block_size + 1))
    is_match = ntt.find_occurrences(windows[:block_size], windows[1:])
    return np.where(is_match.any(axis=0), is_match.argmax(axis=0) + 1, 0)


def _count_periodic_matches(
    corpus: _Tape, positions: np.ndarray, periods: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the leading `offsets` at which the word equals the word one period later."""
    is_mismatch = corpus.read(positions, offsets) != corpus.read(
        positions + periods, offsets
    )
    return np.where(is_mismatch.any(axis=0), is_mismatch.argmax(axis=0), len(offsets))


def _find_runs_at_scale(
    corpus: _Tape, block_size: int, settings: Settings
) -> np.ndarray:
    """Return (corpus offset, length, period) rows for periods in (block_size / 2, block_size]."""
    min_period = block_size // 2 + 1
    # In a run of `min_words` words, a longer period leaves fewer valid block positions.
    limiting_period = min(
        max(settings.min_words // settings.min_repeats, min_period), block_size
    )
    stride = settings.min_length(limiting_period) - limiting_period - block_size + 1
    block_starts = _get_block_starts(
        corpus, stride, block_size + min_period, settings.min_length(min_period)
    )
    batches = np.array_split(
        block_starts,
        min(len(block_starts), len(block_starts) * block_size // WORDS_PER_BATCH + 1),
    )
    distances = np.concatenate(
        [_find_repeat_distances(corpus, batch, block_size) for batch in batches]
    )
    seeds = block_starts[distances >= min_period]
    periods = distances[distances >= min_period]

    # If a match extends a full stride, the next block is a seed of the same run. Only a run's first
    # and last seeds stop short of that, so no seed needs to be extended beyond one stride.
    n_left = _count_periodic_matches(corpus, seeds, periods, -1 - np.arange(stride))
    n_right = _count_periodic_matches(
        corpus, seeds, periods, block_size + np.arange(stride)
    )
    starts = (seeds - n_left)[n_left < stride]
    ends = (seeds + block_size + n_right + periods)[n_right < stride]
    runs = np.stack([starts, ends - starts, periods[n_left < stride]], axis=1)
    return runs[runs[:, 1] >= settings.min_length(runs[:, 2])]


def _find_all_runs(corpus: _Tape, settings: Settings) -> np.ndarray:
    runs_by_scale = [np.zeros((0, 3), np.int64)]
    block_size = 1
    while settings.min_length(block_size // 2 + 1) <= corpus.counts.max():
        runs_by_scale.append(_find_runs_at_scale(corpus, block_size, settings))
        block_size *= 2
    runs = np.concatenate(runs_by_scale)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse_runs(corpus: _Tape, runs: np.ndarray) -> pa.Array:
    """Rebuild the texts, dropping the words of each run after its first period."""
    starts, lengths, periods = runs.T
    drop_starts = np.bincount(starts + periods, minlength=len(corpus.codes))
    drop_ends = np.bincount(starts + lengths, minlength=len(corpus.codes))
    retained_codes = corpus.codes[np.cumsum(drop_starts - drop_ends) == 0]
    words = corpus.spellings.take(retained_codes[retained_codes > 0] - 1).cast(
        pa.string()
    )
    return pc.binary_join(
        list_array(words, np.diff(np.flatnonzero(retained_codes == 0)) - 1), " "
    )


def find_runs_in_texts(
    texts: pa.Array, settings: Settings = Settings()
) -> pa.StructArray:
    """Return `n_words`, `runs` and `collapsed` for each text, as described in `find_runs`."""
    corpus = _Tape.of(texts)
    runs = _find_all_runs(corpus, settings)
    starts, lengths, periods = runs.T
    text_indices = np.searchsorted(corpus.starts, starts, side="right") - 1
    run_structs = struct_array(
        start=starts - corpus.starts[text_indices], length=lengths, period=periods
    )
    return struct_array(
        n_words=corpus.counts,
        runs=list_array(run_structs, np.bincount(text_indices, minlength=len(texts))),
        collapsed=_collapse_runs(corpus, runs),
    )


def find_runs(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return `n_words`, all `runs` and the `collapsed` text for each row of `docs` (doc_id, text).

    A run is a maximal span in which words one `period` apart are identical and no smaller period
    applies. Its `start` is a 0-based word index. Runs are sorted by start and then period, and may
    overlap or be nested. `collapsed` drops the words of each run after its first period and joins
    the remaining words with single spaces.

    A null or empty text has no runs and collapses to ''. Texts are searched in full; one with over
    134 million words fails the job. Rows are processed independently: null ids pass through,
    duplicate rows give duplicate results, other columns are ignored, and empty input gives an empty
    result. No shuffle is required.
    """
    schema = f"n_words long, runs {_RUNS_SCHEMA}, collapsed string"
    result = map_texts(
        lambda texts: find_runs_in_texts(texts, settings), F.col("text"), schema
    )
    return docs.select("doc_id", result.alias("found")).select("doc_id", "found.*")


def get_most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest length-to-period ratio, or null if there are no runs.

    Ratios are compared exactly, and ties go to the first run.
    """

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)
