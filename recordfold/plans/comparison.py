"""Compare the output of the main and legacy loads in a dry run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordfold.functions.expressions import typed_literal
from recordfold.operators import csv_bundles, json_bundles
from recordfold.operators.shape import conform_to_schema
from recordfold.schema import FLAT_COLUMNS
from recordfold.scratch import materialize, scratch_space
from recordfold.session import run_concurrently

_COUNTS = {
    "n_main": "in_main",
    "n_legacy": "in_legacy",
    "n_equal": "is_equal",
    "n_different": "NOT is_equal",
    "n_main_only": "is_shared AND in_main AND NOT in_legacy",
    "n_legacy_only": "is_shared AND in_legacy AND NOT in_main",
}


def compare_columns(main: DataFrame, legacy: DataFrame) -> DataFrame:
    """For each flat column, count non-null values per side and matches/mismatches on shared ids.

    Each side must have one row per id. Missing columns are treated as null.
    """
    main = conform_to_schema(main, FLAT_COLUMNS).alias("m")
    legacy = conform_to_schema(legacy, FLAT_COLUMNS).alias("l")
    struct_exprs = ", ".join(
        f"struct('{name}' AS column_name, m.{name} IS NOT NULL AS in_main,"
        f" l.{name} IS NOT NULL AS in_legacy, m.{name} = l.{name} AS is_equal)"
        for name in FLAT_COLUMNS
    )
    joined = main.join(legacy, F.expr("m.id = l.id"), "full")
    compared = joined.selectExpr(
        "m.id = l.id AS is_shared", f"inline(array({struct_exprs}))"
    )
    # A null placeholder row keeps each column in the result on empty input without affecting counts.
    column_names = F.explode(typed_literal(FLAT_COLUMNS, "array<string>")).alias(
        "column_name"
    )
    placeholders = main.sparkSession.range(1).select(column_names)
    counts = (
        F.count_if(F.expr(condition)).alias(name) for name, condition in _COUNTS.items()
    )
    return (
        compared.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*counts)
    )


def compare_loaders(archives: DataFrame, countries: DataFrame) -> DataFrame:
    """Consolidate the JSON and CSV archives separately, then run `compare_columns` on the results."""
    spark = archives.sparkSession
    with scratch_space(spark, "comparison") as scratch:

        def build_main_rows() -> DataFrame:
            elements = json_bundles.read_archives(archives)
            records, _ = scratch.save(json_bundles.extract_records(elements, countries))
            return json_bundles.consolidate_bundles(records, countries)

        def build_legacy_rows() -> DataFrame:
            records, _ = scratch.save(csv_bundles.read_archives(archives))
            return csv_bundles.consolidate_archives(records)

        return materialize(
            compare_columns(
                *run_concurrently(spark, build_main_rows, build_legacy_rows)
            ),
            "loaders",
        )
