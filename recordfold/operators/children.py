"""The five child tables of a project and their rollup into project-level columns."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.functions.coerce import canonical_id
from recordfold.functions.lists import join_items
from recordfold.functions.text import null_to_empty, trim
from recordfold.operators.countries import with_country_names
from recordfold.operators.rollup import Truncation, Rollup
from recordfold.operators.shape import with_column_evaluated_once, with_joined_lists

# Ids are unique only within a programme.
PROJECT_KEY = ("programme", "id")
# The legal basis is a scalar rather than a list: it takes the first row's value, untrimmed.
FIRST_ROW_COLUMNS = ("legalbasis",)
PROJECT_ROLLUP = Rollup(PROJECT_KEY, "row_no", FIRST_ROW_COLUMNS)


@dataclass(frozen=True, eq=False)
class Child:
    """The definition of a child table.

    `columns` maps each output column to the source keys that are coalesced to produce it.
    Keys use the casing of the JSON files; the corresponding table columns are lowercase.
    """

    role: str
    file_names: tuple[str, ...]
    columns: Mapping[str, tuple[str, ...]]

    @property
    def table(self) -> str:
        """The name of the raw input table."""
        return f"raw_{self.role}"

    def only(self, columns: Collection[str]) -> "Child":
        """Return a copy pruned to the given output columns, which makes the rollup cheaper."""
        return replace(
            self, columns={c: keys for c, keys in self.columns.items() if c in columns}
        )

    def values(self, get_field: Callable[[str], Column]) -> dict[str, Column]:
        """Map each output column to its first non-null source value from `get_field`, or ''."""
        default = F.lit("")
        return {
            name: F.coalesce(*map(get_field, keys), default)
            for name, keys in self.columns.items()
        }


ORGANIZATIONS = Child(
    "organizations",
    ("organization.json",),
    {
        "org_names": ("name",),
        "roles": ("role",),
        "org_countries": ("country",),
        "organization_urls": ("organizationURL",),
        "contact_forms": ("contactForm",),
        "cities": ("city",),
    },
)
TOPICS = Child(
    "topics", ("topics.json",), {"topics_codes": ("topic",), "topics_desc": ("title",)}
)
SCIENCE_TERMS = Child(
    "science_terms",
    ("euroSciVoc.json",),
    {
        "euroscivoc_codes": ("euroSciVocCode", "code", "euroSciVoc"),
        "euroscivoc_labels": ("euroSciVocTitle", "title", "label", "euroSciVocLabel"),
    },
)
WEB_LINKS = Child(
    "web_links", ("webLink.json", "webLinks.json"), {"project_urls": ("physUrl", "url")}
)
LEGAL_BASES = Child(
    "legal_bases", ("legalBasis.json",), {"legalbasis": ("legalBasis",)}
)
CHILDREN = (ORGANIZATIONS, TOPICS, SCIENCE_TERMS, WEB_LINKS, LEGAL_BASES)


def with_project_id(df: DataFrame) -> DataFrame:
    """Replace `projectid` with the canonical `id` and drop rows where it is null."""
    keyed = with_column_evaluated_once(df, "id", canonical_id(F.col("projectid")))
    return keyed.filter(F.isnotnull("id")).drop("projectid")


def extract_child_values(tables: Mapping[Child, DataFrame]) -> DataFrame:
    """Union the child tables, selecting the project key, `row_no` and the output column values.

    Each row is null in the columns that belong to other child tables.
    """

    def select_values(child: Child, df: DataFrame) -> DataFrame:
        exprs = child.values(lambda key: F.col(key.lower()))
        return df.select(
            "programme", "projectid", "row_no", *(exprs[c].alias(c) for c in exprs)
        )

    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return with_project_id(reduce(union, starmap(select_values, tables.items())))


def finalize_list_columns(
    df: DataFrame, countries: DataFrame | None = None
) -> DataFrame:
    """Join array columns into strings, first adding `org_country_names` if `countries` is given."""
    if countries is not None:
        names_column = "org_country_names"
        trimmed_countries = countries.withColumn(
            "country_name", trim(F.col("country_name"))
        )
        df = with_country_names(df, trimmed_countries, "org_countries", names_column)
        df = df.withColumn(names_column, F.array_remove(names_column, ""))
    return with_joined_lists(df)


def roll_up_children(
    tables: Mapping[Child, DataFrame],
    countries: DataFrame | None = None,
    truncation: Truncation | None = None,
) -> DataFrame:
    """Aggregate the child tables into one row per referenced project, with all output columns.

    A list is '' if the project has rows in that table but no values, and null if it has no rows.
    The tables are shuffled together, and the caller needs only one join for all of them.
    """
    return finalize_list_columns(
        PROJECT_ROLLUP.gather(extract_child_values(tables), truncation), countries
    )


def roll_up_coordinators(organizations: DataFrame) -> DataFrame:
    """Return coordinator names and counts per project, including projects with no coordinator."""
    is_coordinator = F.lower(trim(F.col("role"))) == "coordinator"
    name = null_to_empty(F.when(is_coordinator, F.col("name")))
    df = with_project_id(organizations).select(
        *PROJECT_KEY, "row_no", name.alias("names")
    )
    return PROJECT_ROLLUP.gather(df).select(
        *PROJECT_KEY,
        join_items(F.col("names")).alias("coordinator_names"),
        F.size("names").cast("bigint").alias("n_coordinators"),
    )
