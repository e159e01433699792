"""Corpus tables, each stored as a `<table>.parquet` file or directory in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from recordfold.sources.tables import repartition_if_needed, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema, repartitioning if it has too few partitions."""
    path = table_path(data_dir, name)
    return repartition_if_needed(spark.read.schema(SCHEMAS[name]).parquet(path), path)
