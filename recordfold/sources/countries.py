"""Lookup table mapping the country codes of participating organizations to country names."""

from pyspark.sql import DataFrame, SparkSession

from recordfold.sources.tables import empty_input, read_input


def read_countries(
    spark: SparkSession, data_dir: str | None, path: str | None = None
) -> DataFrame:
    """Read `code` and `country_name` from `path`, falling back to the table in `data_dir`.

    The table is Parquet, or a `.csv` file with a header. If neither location is given, the result
    is empty, so codes are used in place of names.
    """
    if path is None and data_dir is None:
        return empty_input(spark, "countries")
    if path is None:
        return read_input(spark, data_dir, "countries")
    df = (
        spark.read.csv(path, header=True)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    return df.select("code", "country_name").dropna()
