"""Mix sources to target weights with exact word budgets, using only native Spark operators.

Each document gets a sort key hashed from its id, giving a deterministic random order within its
source. A source's budget consists of full epochs plus a remainder. The remainder is allocated to
the documents with the lowest keys, and the document that exhausts it is truncated. Prefix sums
locate that cutoff: they are computed within key ranges and offset by the totals of the preceding
ranges, so no task ever sorts an entire source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordfold.llm.words import WHITESPACE_CHARS, WORD_PATTERN
from recordfold.operators.joins import join_lookup
from recordfold.operators.numbering import with_row_number
from recordfold.scratch import materialize, materialize_with_count

# Each source has at least 2^MIN_RANGE_BITS key ranges, or more if they would exceed DOCS_PER_RANGE.
MIN_RANGE_BITS = 10
DOCS_PER_RANGE = 1_000_000


@dataclass(frozen=True)
class MixConfig:
    """Mix size as a fraction of the total word count, maximum epochs per source, and hash seed."""

    total_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def key(self, doc_id: Column, text: Column) -> Column:
        """Return a document's sort key: a seeded hash of its id, or its text if the id is null."""
        return F.xxhash64(F.lit(self.seed), doc_id, F.when(doc_id.isNull(), text))


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _take_first_words(text: Column, n: Column) -> Column:
    return F.array_join(
        F.slice(
            F.split(text, f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])"), 1, n
        ),
        "",
    )


def _source_join_key(source: Column) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(source.alias("source")).alias("group")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""
    sort_key = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))
    sources = materialize(
        docs.select("source").distinct().withColumn("order", sort_key), "sources"
    )
    weight_index = ((F.col("position") - 1) % len(weight_cycle)).cast("int")
    weight = F.get(F.lit([float(value) for value in weight_cycle]), weight_index)
    return with_row_number(sources, "order").select("source", weight.alias("weight"))


def _with_budget(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate word budgets by weight, redistributing any excess over a source's epoch cap."""
    max_words = F.col("source_size") * config.max_epochs
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = max_words <= F.col("weight") * words_per_weight
        n_capped, total_budget, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * config.total_share,
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight, (total_budget - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped

    target = F.least(max_words.cast("double"), F.col("weight") * words_per_weight)
    budget = F.round(target).cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    return sources.select(
        "group",
        "source_size",
        target.alias("target"),
        F.call_function("div", budget, epoch_size).alias("epochs"),
        (budget % epoch_size).alias("remainder"),
    )


def _compute_prefix_sums(
    doc_sizes: DataFrame, n_docs: int, n_sources: int
) -> DataFrame:
    """Return the word count (`key_size`) and prefix sum (`words_before`) per source and key."""
    range_bits = max(MIN_RANGE_BITS, (n_docs // DOCS_PER_RANGE).bit_length())
    with_range = doc_sizes.withColumn("range", F.shiftright("key", 64 - range_bits))
    range_totals = with_range.groupBy("group", "range").agg(F.sum("size").alias("size"))
    offset = F.sum("size").over(Window.partitionBy("group").orderBy("range")) - F.col(
        "size"
    )
    range_offsets = range_totals.select("group", "range", offset.alias("offset"))

    key_sizes = with_range.groupBy("group", "range", "key").agg(
        F.sum("size").alias("key_size")
    )
    running_total = F.sum("key_size").over(
        Window.partitionBy("group", "range").orderBy("key")
    )
    local_sums = key_sizes.withColumn("within", running_total)
    joined = join_lookup(
        local_sums,
        range_offsets,
        ["group", "range"],
        min(n_docs, n_sources << range_bits),
    )
    words_before = F.col("offset") + F.col("within") - F.col("key_size")
    return joined.select("group", "key", "key_size", words_before.alias("words_before"))


def _compute_sizes_and_offsets(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-document sizes and keys, and per-key offsets joined to their source budgets."""
    key = config.key(F.col("doc_id"), F.col("text")).alias("key")
    size = word_count(F.col("text")).alias("size")
    doc_sizes = docs.select("doc_id", _source_join_key(F.col("source")), key, size)
    doc_sizes, n_docs = materialize_with_count(doc_sizes, "sizes")

    weight = F.greatest(F.max("weight"), F.lit(0.0)).alias("weight")
    weights = weights.groupBy(_source_join_key(F.col("source"))).agg(weight)
    sources = doc_sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = sources.join(weights, "group", "left").fillna(0.0, ["weight"])
    sources, n_sources = materialize_with_count(sources, "sources")
    budgets = _with_budget(sources, config)
    return doc_sizes, join_lookup(
        _compute_prefix_sums(doc_sizes, n_docs, n_sources),
        budgets,
        ["group"],
        n_sources,
    )


def _allocate_partial_epoch(size: Column) -> Column:
    """Return the words taken in the partial epoch, prorated by size among rows sharing a key."""
    remaining = F.col("remainder") - F.col("words_before")
    prorated = F.call_function("div", remaining * size, F.col("key_size"))
    return (
        F.when(remaining <= 0, 0)
        .when(remaining >= F.col("key_size"), size)
        .otherwise(prorated)
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the number of words `taken` from each row of `docs` (doc_id, text, source).

    `weights` has `source` and `weight` columns; a source without a positive weight gets no budget.
    The words taken from a source, including repeats, sum to its `target` rounded to an integer.

    Null or empty texts have size 0, and a null source is treated as its own source. Rows with
    duplicate ids share a key; if the cutoff falls on it, each loses less than one word to rounding.
    Long texts are counted in full, other columns are ignored, and empty input gives an empty plan.
    """
    taken = F.col("epochs") * F.col("size") + _allocate_partial_epoch(F.col("size"))
    return join_lookup(
        *_compute_sizes_and_offsets(docs, weights, config), ["group", "key"]
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        taken.alias("taken"),
        "group.source",
        "words_before",
    )


def mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mix described by `plan_mix`: one row per document and epoch, with all columns.

    The document that exhausts a source's budget is truncated after its last allocated word, and
    `n_chars` is updated if that column exists. Documents with no words are dropped. The plan
    reduces to one cutoff per source, so texts are not shuffled unless there are very many sources.
    """
    remaining = F.col("remainder") - F.col("words_before")
    _, key_offsets = _compute_sizes_and_offsets(docs, weights, config)
    cutoffs = key_offsets.filter((remaining >= 0) & (remaining < F.col("key_size")))
    cutoffs, n_cutoffs = materialize_with_count(cutoffs, "cuts")

    row, text = F.col("row"), F.col("row.text")
    key = config.key(row["doc_id"], text)
    doc_structs = docs.filter(F.col("text").rlike(WORD_PATTERN)).select(
        F.struct("*").alias("row"), _source_join_key(F.col("source"))
    )
    copies = join_lookup(doc_structs, cutoffs, ["group"], n_cutoffs).select(
        "row",
        (F.col("epochs") + (key < F.col("key")).cast("int")).alias("n_whole"),
        F.when(key == F.col("key"), _allocate_partial_epoch(word_count(text)))
        .otherwise(0)
        .alias("n"),
    )
    n_copies = (F.col("n_whole") + (F.col("n") > 0).cast("int")).cast("int")
    copies = copies.select("*", F.posexplode(F.array_repeat(F.lit(0), n_copies)))

    truncated_text = _take_first_words(text, F.col("n").cast("int"))
    truncated_row = row.withField("text", truncated_text)
    if "n_chars" in docs.columns:
        truncated_row = truncated_row.withField(
            "n_chars", F.length(truncated_text).cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.col("pos") < F.col("n_whole"), row).otherwise(truncated_row)
    return copies.select(output_row.alias("row")).select("row.*")
