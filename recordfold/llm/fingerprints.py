"""Text fingerprints from bottom-k sketches of shingles (Broder, 1997; Beyer et al., 2007).

A sketch is the sorted array of a text's k smallest distinct shingle hashes, which form a uniform
sample of its shingles. The k smallest hashes across two sketches are the sketch of their union, so
chunks of a text or corpus can be sketched independently and merged in any order. Estimates have a
standard error of about 1 / sqrt(k), and are exact for texts with fewer than k shingles.

Everything is implemented as native Spark expressions, without Python UDFs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordfold.functions.expressions import expand_struct, bind_once
from recordfold.llm.words import WHITESPACE_CHARS
from recordfold.operators.rollup import MAX_PARTIAL_LIMIT

# Hashes are integers in [0, HASH_RANGE).
HASH_RANGE = 2.0**63
_HEX_DIGITS = 16


@dataclass(frozen=True)
class BottomK:
    """Bottom-k sketching with `k` hashes over shingles of `shingle_words` unnormalised words.

    Texts are processed in chunks of `part_shingles` shingles to avoid sorting a long text at once.
    The chunk size does not affect results. Sketches can be compared and merged only if the other
    settings match.
    """

    k: int = 128
    shingle_words: int = 5
    part_shingles: int = 4096

    def __post_init__(self) -> None:
        if self.k < 2 or min(self.shingle_words, self.part_shingles) < 1:
            raise ValueError(
                f"a sketch needs two hashes, and shingles and parts a size: {self}"
            )

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a text.

        A text shorter than a shingle counts as one shingle. A text without words has none.
        """

        def sketch_words(words: Column) -> Column:
            last_start = F.greatest(F.size(words) - self.shingle_words, F.lit(0))

            def hash_shingle(position: Column) -> Column:
                shingle = (
                    F.get(words, position + offset)
                    for offset in range(self.shingle_words)
                )
                return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

            def merge_chunk(acc: Column, start: Column) -> Column:
                positions = F.sequence(
                    start, F.least(start + self.part_shingles - 1, last_start)
                )
                return self.merge(acc, F.transform(positions, hash_shingle))

            empty = F.array().cast("array<long>")
            chunk_starts = F.sequence(F.lit(0), last_start, F.lit(self.part_shingles))
            return F.when(
                F.size(words) > 0, F.aggregate(chunk_starts, empty, merge_chunk)
            ).otherwise(empty)

        return bind_once(
            F.array_remove(F.split(text, f"[{WHITESPACE_CHARS}]"), ""), sketch_words
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets."""
        return F.slice(F.sort_array(F.array_union(left, right)), 1, self.k)

    def n_shingles(self, sketch: Column) -> Column:
        """Return an unbiased estimate of the distinct shingle count from the k-th smallest hash."""
        estimate = (self.k - 1) * HASH_RANGE / self._ceiling(sketch)
        return F.coalesce(estimate, F.array_size(sketch).cast("double"))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets. Two empty texts score 1."""

        def compute_jaccard(counts: Column) -> Column:
            n_union = counts["one"] + counts["other"] - counts["both"]
            return F.when(n_union == 0, 1.0).otherwise(counts["both"] / n_union)

        return bind_once(self._sample(left, right), compute_jaccard)

    def containment(self, left: Column, right: Column) -> Column:
        """Estimate the fraction of shingles in `left` that also occur in `right`.

        Return 1 if `left` is empty, and null if the `right` text is so much larger that its sampled
        hash range contains no hashes from `left`.
        """
        fraction = bind_once(
            self._sample(left, right),
            lambda counts: F.try_divide(counts["both"], counts["one"]),
        )
        return F.when(F.array_size(left) == 0, 1.0).otherwise(fraction)

    def _ceiling(self, sketch: Column) -> Column:
        """Return the k-th smallest hash, or null if the sketch has fewer and is therefore exact."""
        return F.get(sketch, self.k - 1)

    def _sample(self, left: Column, right: Column) -> Column:
        """Count the hashes in each sketch and their intersection, within the range both cover."""

        def count_overlap(max_hash: Column) -> Column:
            def count_in_range(sketch: Column) -> Column:
                return F.array_size(F.filter(sketch, lambda value: value <= max_hash))

            return F.struct(
                count_in_range(left).alias("one"),
                count_in_range(right).alias("other"),
                F.array_size(F.array_intersect(left, right)).alias("both"),
            )

        return bind_once(
            F.least(*map(self._ceiling, (left, right)), F.lit(2**63 - 1)), count_overlap
        )


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a canonical string with 16 hex digits per hash."""
    digits = F.transform(sketch, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0"))
    return F.lower(F.array_join(digits, ""))


def from_hex(fingerprint: Column) -> Column:
    """Decode a sketch encoded by `to_hex`."""
    hashes = F.regexp_extract_all(fingerprint, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(hashes, lambda digits: F.conv(digits, 16, 10).cast("long"))


def fingerprint_documents(docs: DataFrame, sketcher: BottomK = BottomK()) -> DataFrame:
    """Return the `sketch`, hex `fingerprint` and `n_shingles` per row of `docs` (doc_id, text).

    A null text or one without words has an empty sketch, the fingerprint '' and no shingles. Texts
    are never truncated, and repeated shingles count once. Rows are processed independently, with no
    shuffle: null ids pass through, duplicate rows produce duplicate results, other columns are
    ignored, and empty input returns an empty result.
    """
    sketch = F.struct(sketcher.sketch(F.col("text")).alias("sketch"))
    return docs.select("doc_id", expand_struct(sketch)).withColumns(
        {
            "fingerprint": to_hex(F.col("sketch")),
            "n_shingles": sketcher.n_shingles(F.col("sketch")),
        }
    )


def compare_texts(
    df: DataFrame,
    text_col: str,
    other_cols: Sequence[str],
    sketcher: BottomK = BottomK(),
) -> DataFrame:
    """Replace the given text columns with their fingerprints and similarity metrics.

    Each becomes a struct with its `fingerprint` and `n_shingles`. The structs for `other_cols` also
    include their `resemblance` to `text_col` and the `containment` of `text_col` in them.

    Null texts are treated as empty. All remaining columns pass through, regardless of their names.
    Rows are processed independently, and empty input returns an empty result.
    """

    def summarise_sketches(sketches: Column) -> Column:
        def build_metrics(position: int) -> Column:
            reference = sketches[0]
            sketch = sketches[position]
            metrics = {
                "fingerprint": to_hex(sketch),
                "n_shingles": sketcher.n_shingles(sketch),
            }
            if position:
                metrics["resemblance"] = sketcher.resemblance(reference, sketch)
                metrics["containment"] = sketcher.containment(reference, sketch)
            return F.struct(*(value.alias(name) for name, value in metrics.items()))

        return F.struct(
            *(
                build_metrics(position).alias(name)
                for position, name in enumerate(names)
            )
        )

    names = [text_col, *other_cols]
    sketches = F.transform(F.array(*names), lambda text: sketcher.sketch(text))
    passthrough_cols = [f"`{name}`" for name in df.drop(*names).columns]
    return df.select(
        *passthrough_cols, expand_struct(bind_once(sketches, summarise_sketches))
    )


def fingerprint_groups(
    docs: DataFrame, group_col: str, sketcher: BottomK = BottomK()
) -> DataFrame:
    """Return the combined `sketch`, `fingerprint` and `n_shingles` for each value of `group_col`.

    A group might be a source, or a book stored as one row per chapter. Each task shuffles only its
    k smallest hashes per group, so groups can be arbitrarily large.

    Null keys form their own group. A group without words has an empty sketch, duplicate rows have
    no effect, other columns are ignored, and empty input returns an empty result.
    """
    if sketcher.k > MAX_PARTIAL_LIMIT:
        raise ValueError(
            f"tasks can merge sketches of at most {MAX_PARTIAL_LIMIT} hashes"
        )

    def keep_bottom_k(hashes: DataFrame, *keys: str) -> DataFrame:
        rank = F.dense_rank().over(
            Window.partitionBy(*keys).orderBy(F.asc_nulls_last("hash"))
        )
        return hashes.withColumn("rank", rank).filter(F.col("rank") <= sketcher.k)

    shingle_hash = F.explode_outer(sketcher.sketch(F.col("text"))).alias("hash")
    hashes = docs.select(F.col(group_col).alias("group"), shingle_hash).withColumn(
        "task", F.spark_partition_id()
    )
    # Duplicate hashes tie in rank and all pass the limit, so deduplicate before the final ranking.
    local_bottom_k = (
        keep_bottom_k(hashes, "group", "task").select("group", "hash").distinct()
    )
    bottom_k = keep_bottom_k(local_bottom_k, "group")
    merged = bottom_k.groupBy("group").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select(
        F.col("group").alias(group_col),
        "sketch",
        to_hex(F.col("sketch")).alias("fingerprint"),
        sketcher.n_shingles(F.col("sketch")).alias("n_shingles"),
    )
