"""Map country codes to names, falling back to the code if it is not in the country table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.functions.expressions import typed_literal
from recordfold.functions.text import null_to_empty, trim
from recordfold.operators.joins import join_lookup

# Country tables of up to this many rows are inlined as a map literal; larger ones are joined.
MAX_INLINE_COUNTRIES = 1000


def resolve_country(df: DataFrame, countries: DataFrame, code: Column) -> DataFrame:
    """Add `country_code` (trimmed, upper case, '' for null), `country_name` and `is_known`."""
    country_lookup = countries.filter(F.col("code") != "").select(
        F.col("code").alias("country_code"), "country_name"
    )
    normalized = df.withColumn("country_code", F.upper(trim(null_to_empty(code))))
    return normalized.join(country_lookup, "country_code", "left").withColumns(
        {
            "country_name": F.coalesce("country_name", "country_code"),
            "is_known": F.isnotnull("country_name"),
        }
    )


def _join_names(
    df: DataFrame, countries: DataFrame, codes_col: str, names_col: str
) -> DataFrame:
    exploded = (
        df.select(codes_col)
        .distinct()
        .select("*", F.posexplode(codes_col).alias("_index", "_code"))
    )
    ordered_names = F.sort_array(F.collect_list(F.struct("_index", "country_name")))[
        "country_name"
    ]
    names_lookup = (
        resolve_country(exploded, countries, F.col("_code"))
        .groupBy(codes_col)
        .agg(F.array_distinct(ordered_names).alias(names_col))
    )
    return join_lookup(df, names_lookup, [codes_col]).withColumn(
        names_col, F.coalesce(names_col, codes_col)
    )


def with_country_names(
    df: DataFrame,
    countries: DataFrame,
    codes_col: str,
    names_col: str,
    max_inline: int = MAX_INLINE_COUNTRIES,
) -> DataFrame:
    """Add `names_col`: the distinct names, in order, for the trimmed codes in array `codes_col`."""
    country_rows = countries.select("code", "country_name").take(max_inline + 1)
    if len(country_rows) > max_inline:
        return _join_names(df, countries, codes_col, names_col)
    name_by_code = typed_literal(dict(country_rows), "map<string, string>")
    names = F.transform(
        F.transform(codes_col, F.upper),
        lambda code: F.coalesce(name_by_code[code], code),
    )
    return df.withColumn(names_col, F.array_distinct(names))
