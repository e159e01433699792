"""Entry points that run the operators on full corpus tables, given a session and data directory."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.llm import (
    fingerprints,
    language_model,
    minhash,
    mixing,
    pieces,
    token_links,
)
from recordfold.llm.alignment import align
from recordfold.llm.embedding_dedup import find_near_duplicate_vectors
from recordfold.llm.fixity import audit_replicas, build_merkle_forest
from recordfold.llm.host_rules import evaluate_host_quality
from recordfold.llm.periodic_runs import find_runs, get_most_repeated_run
from recordfold.llm.resampling import resample_by_labels
from recordfold.llm.session import with_small_batches
from recordfold.llm.style_tree import extract_main_text
from recordfold.llm.tables import read_table
from recordfold.llm.url_filter import classify_urls
from recordfold.llm.vocabularies import ByteLevelBpe, SentencePieceVocabulary

URL_RULES = """
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules (host, path, verdict)
"""
# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not (
        tokenizer_dir and os.path.isfile(path := os.path.join(tokenizer_dir, filename))
    ):
        raise FileNotFoundError(
            f"set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return path


def load_piece_model(tokenizer_dir: str | None = None) -> pieces.PieceModel:
    """Load the SentencePiece model used to tokenize the corpus."""
    return pieces.PieceModel.read(get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))


def page_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Classify each page using the corpus URL rules and a URL blocklist."""
    return classify_urls(pages, blocklist, pages.sparkSession.sql(URL_RULES))


def record_statuses(
    index: DataFrame, replicas: Mapping[str, str], replica_name: str
) -> DataFrame:
    """Add each record's audit `status` in the given replica to a `warc.write_warc` index.

    Audit findings at offsets missing from the index are included as extra rows.
    """
    findings = audit_replicas(build_merkle_forest(index.sparkSession, replicas)).filter(
        F.col("replica") == replica_name
    )
    joined = index.join(
        findings.select("file", "offset", "status"), ["file", "offset"], "full"
    )
    return joined.select(
        *index.columns, F.coalesce("status", F.lit("intact")).alias("status")
    )


@with_small_batches
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on 6/7 of them, flagging the rest as `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = language_model.score(docs, language_model.train(docs.filter(~is_held_out)))
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


@with_small_batches
def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a similarity threshold of 0.8."""
    docs = read_table(spark, data_dir, "documents")
    clusters = minhash.near_duplicates(docs, minhash.Settings(shingle_words=4)).drop(
        "text_hash"
    )
    return clusters.withColumn("kept", F.equal_null("doc_id", "component_id"))


@with_small_batches
def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and a verdict for each document, using its source as the host."""
    return evaluate_host_quality(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate words per document for a corpus-sized data mix, capped at three epochs."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster vectors within each label, at a cosine similarity threshold of 0.93."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


@with_small_batches
def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against high-quality text and flag the sampled documents."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample_by_labels(docs, labels).drop("text_hash")


@with_small_batches
def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


@with_small_batches
def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as piece ids and flag whether they round-trip to the original text."""
    return pieces.encode(read_table(spark, data_dir, "documents"), load_piece_model())


@with_small_batches
def aligned_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens into groups by byte span."""
    byte_level_vocab = ByteLevelBpe(get_tokenizer_path(BYTE_LEVEL_FILE, tokenizer_dir))
    piece_vocab = SentencePieceVocabulary(
        get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    return align(
        read_table(spark, data_dir, "documents"), byte_level_vocab, piece_vocab
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Link each document's byte-level tokens to its pieces and score the links by frequency."""
    doc_links = token_links.list_links(
        aligned_documents(spark, data_dir, tokenizer_dir)
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored = token_links.rate_links(
        doc_links.withColumn("groups_sha256", digest).drop("groups")
    )
    return scored.select(*scored.drop("groups_sha256").columns, "groups_sha256")


@with_small_batches
def repeating_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs and its text with the repeats collapsed."""
    return find_runs(read_table(spark, data_dir, "documents"))


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and run and collapsed-text digests."""
    doc_runs = find_runs(docs).withColumn("best", get_most_repeated_run(F.col("runs")))
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string("%s,%s,%s\n", run.start, run["length"], run.period),
    )
    return doc_runs.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's bottom-k sketch and estimated distinct shingle count."""
    return fingerprints.fingerprint_documents(read_table(spark, data_dir, "documents"))


def source_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's merged sketch and estimated distinct shingle count."""
    return fingerprints.fingerprint_groups(
        read_table(spark, data_dir, "documents"), "source"
    )
