"""Conform tables to the flat schema: column selection, casting, cleaning and schema evolution."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from recordfold.functions.coerce import non_finite_to_null, coerce_field
from recordfold.functions.expressions import expand_struct
from recordfold.functions.lists import join_items
from recordfold.functions.text import has_text
from recordfold.schema import (
    AMOUNT_FIELDS,
    COLUMN_TYPES,
    CONTENT_FIELDS,
    DATE_FIELDS,
    FLAT_COLUMNS,
    NUMBER_FIELDS,
)


def with_lower_case_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names. Raises ValueError if any names would collide."""
    lowercase_names = [name.lower() for name in df.columns]
    if duplicates := [
        name for name in df.columns if lowercase_names.count(name.lower()) > 1
    ]:
        raise ValueError(f"the column names {duplicates} differ only in case")
    return df.toDF(*lowercase_names)


def flat_columns_of(df: DataFrame) -> list[str]:
    """Return the flat columns present in `df`, in schema order."""
    return [name for name in FLAT_COLUMNS if name in df.columns]


def add_missing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add any missing target table `columns` as typed nulls, matching names case-insensitively."""
    present = {name.lower() for name in df.columns}
    missing = {
        name: F.lit(None).cast(COLUMN_TYPES[name])
        for name in columns
        if name not in present
    }
    return df.withColumns(missing) if missing else df


def conform_to_schema(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly the given target table columns in order, filling missing ones with null."""
    return add_missing_columns(df, columns).select(*columns)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream."""
    return df.select("*", expand_struct(F.struct(expr.alias(name))))


def unpack_array_to_columns(
    df: DataFrame, array: Column, names: Sequence[str]
) -> DataFrame:
    """Add or replace the columns `names` with the elements of an array evaluated once per row."""
    elements = {name: F.expr(f"_elements[{index}]") for index, name in enumerate(names)}
    return (
        with_column_evaluated_once(df, "_elements", array)
        .withColumns(elements)
        .drop("_elements")
    )


def transform_columns(
    df: DataFrame, columns: Sequence[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Apply `func` to each of the `columns` present in `df`. They must all have the same type.

    The function is mapped over an array of the columns, so it appears in the plan once instead of
    once per column. On wide tables this saves seconds of planning and codegen.
    """
    present = [name for name in columns if name in df.columns]
    return unpack_array_to_columns(
        df, F.transform(F.array(*present), lambda value: func(value)), present
    )


def with_typed_values(df: DataFrame) -> DataFrame:
    """Coerce the date and numeric project fields from strings to their target types."""
    fields = [name for name in (*DATE_FIELDS, *NUMBER_FIELDS) if name in df.columns]
    return df.withColumns({name: coerce_field(name) for name in fields})


def with_finite_amounts(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts with null, as neither JSON nor the store supports them."""
    return df.withColumns(
        {c: non_finite_to_null(F.col(c)) for c in AMOUNT_FIELDS if c in df.columns}
    )


def with_joined_lists(df: DataFrame) -> DataFrame:
    """Convert every array column to its storage format, a delimited string."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: join_items(F.col(name)) for name in array_columns})


def has_content() -> Column:
    """Whether the row's acronym, title or objective has text."""
    has_acronym, has_title, has_objective = (
        has_text(F.col(name)) for name in CONTENT_FIELDS
    )
    return has_acronym | has_title | has_objective


def evolve_schema(
    df: DataFrame, renames: Mapping[str, str], new_columns: Mapping[str, str]
) -> DataFrame:
    """Rename existing columns, then add any missing `new_columns` (name to type) as nulls."""
    renamed_df = df.toDF(*(renames.get(name, name) for name in df.columns))
    present = {name.lower() for name in renamed_df.columns}
    missing = {
        name: ddl for name, ddl in new_columns.items() if name.lower() not in present
    }
    return renamed_df.withColumns(
        {name: F.lit(None).cast(ddl) for name, ddl in missing.items()}
    )
