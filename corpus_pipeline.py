"""Convert raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
All but the last return documents with all their columns. Each result is materialized as Parquet
in shared storage, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from recordfold.llm import mixing, pieces
from recordfold.llm.host_rules import evaluate_host_quality
from recordfold.llm.minhash import near_duplicates
from recordfold.llm.queries import (
    PIECE_MODEL_FILE,
    SOURCE_WEIGHTS,
    load_piece_model,
    get_tokenizer_path,
)
from recordfold.llm.resampling import resample_by_labels
from recordfold.llm.session import with_small_batches
from recordfold.llm.tables import read_table
from recordfold.llm.verdicts import (
    filter_kept_documents,
    filter_distinct_kept_documents,
)
from recordfold.scratch import materialize


@with_small_batches
def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by resampling towards those labelled as high quality.

    Null and empty texts are dropped; without labels, all other documents are kept. Duplicate rows
    are kept or dropped together. Long texts are scored in full, and ties at the cutoff are kept.
    Extra columns are preserved regardless of name, and empty input produces empty output.
    """
    return filter_kept_documents(
        docs, resample_by_labels(docs, read_table(spark, sf_dir, "labels"))
    )


@with_small_batches
def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and entire sources whose documents mostly fail.

    Null and empty texts are dropped, duplicate rows are kept or dropped together, and null is
    treated as its own source. Long texts are evaluated in full, and values at a threshold pass.
    Extra columns are preserved regardless of name, and empty input produces empty output.
    """
    return filter_kept_documents(docs, evaluate_host_quality(docs))


@with_small_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (5-word shingle similarity >= 0.8).

    Duplicate rows are reduced to one. Null and empty texts never match other texts and are kept.
    Long texts are compared in full, and ties on id between near-duplicates are broken by hash.
    Extra columns are preserved regardless of name, and empty input produces empty output.
    """
    return filter_distinct_kept_documents(docs, near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words.

    Each document is emitted once per epoch with its original id. Null and empty texts are dropped.
    Texts of any length are truncated only where the source's word budget runs out; duplicate rows
    tie at that boundary and are truncated together. Extra columns are preserved regardless of
    name, and empty input produces empty output.
    """
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


@with_small_batches
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token ids, and decode them as a round-trip check.

    Null and empty texts have no ids, and long texts are encoded in full. Duplicate rows produce
    duplicate results, extra columns are ignored, and empty input produces empty output.
    """
    return pieces.encode(docs, load_piece_model())


STAGES = [
    ("quality_classifier", select_by_quality),
    ("quality_rules", apply_rules),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Empty input produces empty output."""
    # Fail fast if the tokenizer is missing, even though only the last stage needs it.
    get_tokenizer_path(PIECE_MODEL_FILE)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
