"""Impute missing science labels and total costs for the stored table.

Both models are tables of counts or medians, so they are trained by aggregation and applied by a
join. Rows whose value is known are split by id into a 'train' and a held-out 'test' fold.
"""

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordfold.functions.coerce import non_finite_to_null
from recordfold.functions.expressions import expand_struct
from recordfold.functions.lists import split_items
from recordfold.functions.text import has_text, null_to_empty, trim
from recordfold.operators.joins import broadcast_if_small, join_lookup
from recordfold.scratch import materialize, materialize_with_count

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
TEST_ID_SUFFIXES = ("0", "5")

# Pseudo-count used to smooth P(label | word) toward the label's prior.
SMOOTHING_ROWS = 5
# Minimum co-occurrence count and smoothed P(label | word) for a word to be a keyword of a label.
MIN_KEYWORD_ROWS = 2
MIN_KEYWORD_SHARE = 0.2
# Weights are scaled to integers so that their sums don't depend on summation order.
_WEIGHT_SCALE = 10**9

# Funding schemes with fewer training rows fall back to the global cost ratio.
MIN_SCHEME_ROWS = 3


def _assign_fold(is_known: Column) -> Column:
    is_held_out = F.substring("id", -1, 1).isin(*TEST_ID_SUFFIXES)
    return F.when(is_known, F.when(is_held_out, TEST).otherwise(TRAIN)).otherwise(
        UNLABELLED
    )


def _build_documents(stored: DataFrame) -> DataFrame:
    """Tokenize rows with text, returning `id`, `fold`, distinct `labels` and distinct `words`."""
    labels = F.array_distinct(split_items(null_to_empty(F.col("euroscivoc_labels"))))
    text = F.lower(F.concat_ws(" ", "title", "objective"))
    words = F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)
    )
    return (
        stored.filter(has_text(F.col("title")) | has_text(F.col("objective")))
        .select(
            "id", expand_struct(F.struct(labels.alias("labels"), words.alias("words")))
        )
        .withColumn("fold", _assign_fold(F.size("labels") > 0))
    )


def _compute_keyword_weights(
    train: DataFrame, label_counts: DataFrame, n_train: int
) -> DataFrame:
    """Return (word, label, weight) where P(label | word) meets the threshold and exceeds the prior."""
    cooccurrences = (
        train.select("words", F.posexplode("labels").alias("index", "label"))
        .withColumn("word", F.explode("words"))
        .groupBy("word", "label")
        .agg(
            F.count("*").alias("n_both"),
            F.count_if(F.col("index") == 0).alias("n_first"),
        )
        .withColumn("n_word", F.sum("n_first").over(Window.partitionBy("word")))
        .filter(F.col("n_both") >= MIN_KEYWORD_ROWS)
    )
    prior = F.col("n_label") / max(n_train, 1)
    posterior = (F.col("n_both") + SMOOTHING_ROWS * prior) / (
        F.col("n_word") + SMOOTHING_ROWS
    )
    weight = F.ceil(_WEIGHT_SCALE * F.pow(posterior - prior, 2))
    return (
        join_lookup(cooccurrences, label_counts, ["label"])
        .filter((posterior >= MIN_KEYWORD_SHARE) & (posterior > prior))
        .select("word", "label", weight.alias("weight"))
    )


def suggest_labels(stored: DataFrame) -> DataFrame:
    """Predict the label with the highest keyword score for each row with text.

    Rows without keywords get the most frequent label, which is also the baseline prediction.
    `is_hit` and `is_baseline_hit` flag whether each prediction is among the row's actual labels.
    """
    documents = materialize(_build_documents(stored), "documents")
    train = documents.filter(F.col("fold") == TRAIN)
    label_counts = (
        train.select(F.explode("labels").alias("label"))
        .groupBy("label")
        .agg(F.count("*").alias("n_label"))
    )
    most_frequent = label_counts.orderBy(F.desc("n_label"), "label").first()
    baseline = F.lit(most_frequent and most_frequent.label).cast("string")
    keywords = materialize_with_count(
        _compute_keyword_weights(train, label_counts, train.count()), "keywords"
    )
    top_labels = (
        documents.select("id", F.explode("words").alias("word"))
        .join(broadcast_if_small(*keywords), "word")
        .groupBy("id", "label")
        .agg(F.sum("weight").alias("score"))
        .groupBy("id")
        .agg(F.min(F.struct(-F.col("score"), "label"))["label"].alias("best"))
    )
    predicted = F.coalesce("best", baseline)
    return documents.join(top_labels, "id", "left").select(
        "id",
        "fold",
        predicted.alias("predicted_label"),
        F.array_contains("labels", predicted).alias("is_hit"),
        F.array_contains("labels", baseline).alias("is_baseline_hit"),
    )


def estimate_costs(stored: DataFrame) -> DataFrame:
    """Estimate each funded row's cost as its grant times its funding scheme's median cost ratio.

    Schemes fund a fixed share of the cost, which makes them the natural predictor. `error` is the
    absolute log ratio of the estimate to the known cost; `baseline_error` is the same metric
    using the grant itself as the estimate.
    """
    grant = non_finite_to_null(F.col("ecmaxcontribution"))
    cost = non_finite_to_null(F.col("totalcost"))
    funded = stored.filter(grant > 0).select(
        "id",
        _assign_fold(cost > 0).alias("fold"),
        F.upper(trim(F.col("fundingscheme"))).alias("scheme"),
        F.log(grant).alias("log_grant"),
        (F.log(cost) - F.log(grant)).alias("log_ratio"),
    )
    train = funded.filter(F.col("fold") == TRAIN)
    median = F.percentile_approx("log_ratio", 0.5)
    scheme_ratios = train.groupBy("scheme").agg(
        F.when(F.count("*") >= MIN_SCHEME_ROWS, median).alias("scheme_ratio")
    )
    predicted_log_ratio = F.coalesce(
        "scheme_ratio", F.lit(train.agg(median).first()[0])
    )
    clamped_cost = F.greatest(
        F.least(
            F.exp(F.col("log_grant") + predicted_log_ratio), F.lit(sys.float_info.max)
        ),
        F.lit(sys.float_info.min),
    )
    return join_lookup(funded, scheme_ratios, ["scheme"]).select(
        "id",
        "fold",
        F.when(F.isnotnull(predicted_log_ratio), clamped_cost).alias("predicted_cost"),
        F.abs(predicted_log_ratio - F.col("log_ratio")).alias("error"),
        F.abs("log_ratio").alias("baseline_error"),
    )
