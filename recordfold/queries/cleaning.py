"""Queries that clean and cast the raw tables and report the values lost in the process."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.functions import text
from recordfold.functions.coerce import coerce_field
from recordfold.operators import raw_profiles
from recordfold.operators.countries import resolve_country
from recordfold.operators.shape import with_typed_values
from recordfold.schema import CONTENT_FIELDS, DATE_FIELDS, NUMBER_FIELDS, PROJECT_FIELDS
from recordfold.sources.tables import read_input

TextRule = Callable[[Column], Column]


def _read_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_projects")


def _clean_content_fields(
    projects: DataFrame, clean: TextRule, sanitize: TextRule, max_length: int
) -> DataFrame:
    def exceeds_max_length(raw: Column) -> Column:
        # Sanitizing never lengthens a string, so values within the limit can skip a second pass.
        return (F.octet_length(raw) > max_length) & (
            F.length(sanitize(raw)) > max_length
        )

    was_truncated = F.greatest(
        *(exceeds_max_length(F.col(name)) for name in CONTENT_FIELDS), F.lit(False)
    )
    cleaned = [clean(F.col(name)).alias(name) for name in CONTENT_FIELDS]
    return projects.select("row_no", *cleaned, was_truncated.alias("was_cut"))


def id_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw project id with its canonical form."""
    return _read_projects(spark, data_dir).select(
        "row_no", F.col("id").alias("raw_id"), coerce_field("id").alias("id")
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean acronym, title and objective with the main load's rules, flagging truncation."""
    projects = _read_projects(spark, data_dir)
    return _clean_content_fields(
        projects, text.clean_text, text.scrub_text, text.MAX_LENGTH
    )


def clean_text_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean acronym, title and objective with the legacy load's rules, flagging truncation."""
    projects = _read_projects(spark, data_dir)
    return _clean_content_fields(
        projects, text.clean_legacy_text, text.scrub_legacy_text, text.LEGACY_MAX_LENGTH
    )


def date_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the three date fields to dates; invalid values become null."""
    return with_typed_values(
        _read_projects(spark, data_dir).select("row_no", *DATE_FIELDS)
    )


def numeric_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the amounts and record number to numbers; invalid or non-finite values become null."""
    return with_typed_values(
        _read_projects(spark, data_dir).select("row_no", *NUMBER_FIELDS)
    )


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the date and numeric values silently coerced to null, per programme and field."""
    return raw_profiles.coercion_losses(
        _read_projects(spark, data_dir), (*DATE_FIELDS, *NUMBER_FIELDS)
    )


def text_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that are blank, too long or contain NULs or line breaks, per programme and field."""
    return raw_profiles.text_anomalies(_read_projects(spark, data_dir), PROJECT_FIELDS)


def country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each organization's country name; unknown codes are passed through."""
    organizations = read_input(spark, data_dir, "raw_organizations")
    countries = read_input(spark, data_dir, "countries")
    resolved = resolve_country(organizations, countries, F.col("country"))
    return resolved.select("row_no", "country_code", "country_name", "is_known")


def unknown_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country codes missing from the lookup table, which a load would store as names."""
    return raw_profiles.find_unknown_countries(
        read_input(spark, data_dir, "raw_organizations"),
        read_input(spark, data_dir, "countries"),
    )
