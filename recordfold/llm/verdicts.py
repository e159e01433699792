"""Filter documents by an operator's keep/reject verdicts.

Verdicts are joined on `doc_id` and `text_hash`, so they match the correct row even when ids are
null or duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.operators.joins import broadcast_if_small
from recordfold.scratch import materialize_with_count

DOCUMENT_KEYS = ("doc_id", "text_hash")


def text_hash() -> Column:
    """Return the hash of the `text` column, aliased as `text_hash`."""
    return F.xxhash64("text").alias("text_hash")


def join_on_document_keys(
    docs: DataFrame, doc_keys: DataFrame, n_keys: int, how: str
) -> DataFrame:
    """Join to a narrow table of at most `n_keys` rows, broadcast if small to avoid shuffling text."""
    same_id = docs["doc_id"].eqNullSafe(doc_keys["doc_id"])
    same_text = F.xxhash64(docs["text"]) == doc_keys["text_hash"]
    return docs.join(broadcast_if_small(doc_keys, n_keys), same_id & same_text, how)


def filter_kept_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop documents whose verdict has `kept` set to false, preserving all columns."""
    rejected = verdicts.filter(~F.col("kept")).select(*DOCUMENT_KEYS)
    return join_on_document_keys(
        docs, *materialize_with_count(rejected, "rejected"), "left_anti"
    )


def filter_distinct_kept_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Filter like `filter_kept_documents`, and also deduplicate on id and text."""
    flagged_keys = (
        verdicts.groupBy(*DOCUMENT_KEYS, "kept").count().filter("NOT kept OR count > 1")
    )
    flagged_keys, n_flagged_keys = materialize_with_count(flagged_keys, "rejected")
    unique_docs = join_on_document_keys(docs, flagged_keys, n_flagged_keys, "left_anti")
    duplicate_keys = flagged_keys.filter("kept")
    if n_duplicate_keys := duplicate_keys.count():
        duplicate_docs = join_on_document_keys(
            docs, duplicate_keys, n_duplicate_keys, "left_semi"
        )
        return unique_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))
    return unique_docs
