"""Search, aggregate and profile the stored table by the items in its delimited list columns."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordfold.functions.coerce import non_finite_to_null
from recordfold.functions.lists import PIPE, count_pieces, join_items, split_items
from recordfold.functions.text import has_text, preview
from recordfold.operators.countries import with_country_names
from recordfold.operators.merge import to_load_timestamp
from recordfold.operators.shape import with_column_evaluated_once

# Scalar columns are indexed as is; list columns are indexed by their lowercased items.
INDEXED_SCALAR_COLUMNS = ("acronym", "status", "frameworkprogramme")
INDEXED_LIST_COLUMNS = ("org_countries", "roles")


def _unpivot_lists(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot list columns into rows of `column_name` and delimited `text`."""
    return df.unpivot(list(id_columns), list(columns), "column_name", "text")


def explode_lists(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per id, list column and item, with the item's position and the list size."""
    return (
        with_column_evaluated_once(
            _unpivot_lists(df, ["id"], columns), "items", split_items(F.col("text"))
        )
        .withColumn("n_items", F.size("items"))
        .select(
            "id", "column_name", "n_items", F.posexplode("items").alias("index", "item")
        )
        .select(
            "id",
            "column_name",
            (F.col("index") + 1).alias("item_no"),
            "item",
            "n_items",
        )
    )


def get_top_items(df: DataFrame, columns: Sequence[str], top_n: int) -> DataFrame:
    """Return the `top_n` items by project count for each source programme and list column."""
    group_columns = ["programmesource", "column_name"]
    rank_window = Window.partitionBy(group_columns).orderBy(
        F.desc("n_projects"), "item"
    )
    return (
        _unpivot_lists(
            df.filter(F.isnotnull("programmesource")), ["programmesource"], columns
        )
        .select(
            *group_columns,
            F.explode(F.array_distinct(split_items(F.col("text")))).alias("item")
        )
        .groupBy(*group_columns, "item")
        .agg(F.count("*").alias("n_projects"))
        .select(
            *group_columns,
            F.row_number().over(rank_window).alias("place"),
            "item",
            "n_projects"
        )
        .filter(F.col("place") <= top_n)
    )


def profile_list_sizes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the populated count, multi-item count, and max and mean size of each list column."""

    def profile_column(name: str) -> Column:
        text = F.col(name)
        size = F.when(has_text(text), count_pieces(text))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(size).alias("n_populated"),
            F.count_if(text.contains(PIPE)).alias("n_multi"),
            F.max(size).alias("max_size"),
            F.avg(size).alias("mean_size"),
        )

    profiles_df = df.agg(F.array(*map(profile_column, columns)).alias("profiles"))
    return profiles_df.select(F.inline_outer("profiles"))


def preview_values(
    df: DataFrame, columns: Sequence[str], n_samples: int, length: int
) -> DataFrame:
    """Preview the first `n_samples` non-null values of each column, ordered by id."""

    def sample_column(name: str) -> DataFrame:
        sample_df = df.filter(F.isnotnull(name)).orderBy("id").limit(n_samples)
        return sample_df.select(
            F.lit(name).alias("column_name"), "id", F.col(name).alias("text")
        )

    sample_no = F.row_number().over(Window.partitionBy("column_name").orderBy("id"))
    return reduce(DataFrame.union, map(sample_column, columns)).select(
        "column_name",
        sample_no.alias("sample_no"),
        "id",
        preview(F.col("text"), length).alias("preview"),
    )


def _distinct_lowercase_items(column: str) -> Column:
    return F.array_distinct(split_items(F.lower(column)))


def build_inverted_index(df: DataFrame) -> DataFrame:
    """Build an inverted index with one row per `column_name`, `value` and project `id`."""
    values = [
        *map(F.array, INDEXED_SCALAR_COLUMNS),
        *map(_distinct_lowercase_items, INDEXED_LIST_COLUMNS),
    ]
    values_by_column = F.map_from_arrays(
        F.lit([*INDEXED_SCALAR_COLUMNS, *INDEXED_LIST_COLUMNS]), F.array(*values)
    )
    exploded_df = df.select(
        "id", F.explode(values_by_column).alias("column_name", "values")
    )
    return exploded_df.select(
        "column_name", F.explode("values").alias("value"), "id"
    ).dropna()


@dataclass(frozen=True)
class Search:
    """Filter conditions on stored projects, combined with AND. Unset conditions are ignored.

    `id_like` is a SQL LIKE pattern. A project must match at least one of `countries` and at least
    one of `roles`. Both are compared case-insensitively against whole list items.
    """

    ids: Collection[str] = ()
    id_like: str | None = None
    acronym: str | None = None
    status: str | None = None
    frameworkprogramme: str | None = None
    programmesource: str | None = None
    first_start: date | None = None
    last_start: date | None = None
    countries: Collection[str] = ()
    roles: Collection[str] = ()

    def indexed_values(self) -> dict[str, list[Column]]:
        """Return the accepted values for each indexed column that has a filter set."""
        scalar_filters = {name: getattr(self, name) for name in INDEXED_SCALAR_COLUMNS}
        scalar_values = {
            name: [F.lit(value)]
            for name, value in scalar_filters.items()
            if value is not None
        }
        list_filters = zip(INDEXED_LIST_COLUMNS, (self.countries, self.roles))
        return scalar_values | {
            name: [*map(F.lower, map(F.lit, items))]
            for name, items in list_filters
            if items
        }

    def run(self, df: DataFrame) -> DataFrame:
        """Return the matching rows. All non-list predicates are pushed down to the Parquet scan."""
        if self.ids:
            df = df.filter(F.col("id").isin(*self.ids))
        if self.id_like is not None:
            df = df.filter(F.col("id").like(self.id_like))
        for name, values in self.indexed_values().items():
            if name in INDEXED_LIST_COLUMNS:
                df = df.filter(
                    F.arrays_overlap(_distinct_lowercase_items(name), F.array(*values))
                )
            else:
                df = df.filter(F.col(name).isin(values))
        if self.programmesource is not None:
            df = df.filter(F.col("programmesource") == self.programmesource)
        if self.first_start is not None:
            df = df.filter(F.col("startdate") >= self.first_start)
        if self.last_start is not None:
            df = df.filter(F.col("startdate") <= self.last_start)
        return df


def summarize_by_source_and_year(df: DataFrame) -> DataFrame:
    """Return the project count and earliest and latest start dates per source and start year."""
    return df.groupBy("programmesource", F.year("startdate").alias("start_year")).agg(
        F.count("*").alias("n_projects"),
        F.min("startdate").alias("first_startdate"),
        F.max("startdate").alias("last_startdate"),
    )


def _with_country_arrays(df: DataFrame, countries_df: DataFrame) -> DataFrame:
    with_codes_df = with_column_evaluated_once(
        df, "codes", split_items(F.col("org_countries"))
    )
    return with_country_names(with_codes_df, countries_df, "codes", "names")


def aggregate_funding_by_country(df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Total projects and funding by country and start year. Grants count in full per country."""
    projects_df = _with_country_arrays(
        df.filter(F.isnotnull("startdate")), countries_df
    ).select(
        "names",
        F.year("startdate").alias("start_year"),
        (F.size("names") > 1).alias("is_international"),
        non_finite_to_null(F.col("ecmaxcontribution")).alias("amount"),
    )
    return (
        projects_df.withColumn("country_name", F.explode_outer("names"))
        .filter(F.isnotnull("country_name"))
        .groupBy("country_name", "start_year")
        .agg(
            F.count("*").alias("n_projects"),
            F.count_if("is_international").alias("n_international"),
            F.sum("amount").alias("contribution"),
        )
    )


def fill_country_names(
    df: DataFrame, countries_df: DataFrame, load_time: datetime
) -> DataFrame:
    """Backfill blank `org_country_names` from the country codes and add a `was_filled` flag."""
    needs_backfill = ~has_text(F.col("org_country_names")) & F.isnotnull(
        F.get("codes", 0)
    )
    updates = {
        "org_country_names": join_items(F.col("names")),
        "updated_at": to_load_timestamp(load_time),
    }
    return (
        _with_country_arrays(df, countries_df)
        .withColumn("was_filled", needs_backfill)
        .withColumns(
            {
                c: F.when(F.col("was_filled"), expr).otherwise(F.col(c))
                for c, expr in updates.items()
            }
        )
        .select(*df.columns, "was_filled")
    )
