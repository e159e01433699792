"""Entity resolution: cluster rows that refer to the same organization or project."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordfold.functions.coerce import coerce_field
from recordfold.functions.text import empty_to_null, trim
from recordfold.operators.components import with_cluster
from recordfold.operators.consolidate import RELEASE_ORDER
from recordfold.operators.joins import join_lookup
from recordfold.scratch import materialize


def cluster_organizations(organizations: DataFrame) -> DataFrame:
    """Return each name's cluster, linking names that match case-insensitively or share a URL."""
    name_url_counts = materialize(
        organizations.groupBy("name", "organizationurl")
        .count()
        .select(
            trim(F.col("name")).alias("org_name"),
            trim(F.col("organizationurl")).alias("link"),
            "count",
        )
        .withColumn("node", F.lower("org_name")),
        "sightings",
    ).filter(F.col("org_name") != "")
    name_counts = name_url_counts.groupBy("org_name", "node").agg(
        F.sum("count").alias("count")
    )
    links = name_url_counts.filter(F.col("link") != "").select("node", "link")
    clustered = with_cluster(name_counts, "node", links)
    cluster_stats = clustered.groupBy("cluster").agg(
        F.min("org_name").alias("cluster_name"),
        F.count("*").alias("n_names"),
        F.sum("count").alias("n_rows"),
    )
    return join_lookup(clustered, cluster_stats, ["cluster"]).select(
        "org_name", "cluster_name", "n_names", "n_rows"
    )


def cluster_projects(projects: DataFrame) -> DataFrame:
    """Cluster rows by shared id, record number or DOI, and map each to the surviving row."""
    identifiers = {
        "id": trim(coerce_field("id")),
        "rcn": coerce_field("rcn").cast("string"),
        "grantdoi": trim(F.col("grantdoi")),
    }
    normalized = materialize(
        projects.withColumns(identifiers).select(*RELEASE_ORDER, *identifiers),
        "identifiers",
    )
    # The prefix keeps an id from matching a record number with the same digits.
    prefixed_ids = [
        F.concat(F.lit(f"{name}:"), empty_to_null(F.col(name))) for name in identifiers
    ]
    links = normalized.select(
        F.col("row_no").alias("node"), F.explode(F.array(*prefixed_ids)).alias("link")
    )
    clustered = with_cluster(normalized, "row_no", links.dropna())
    cluster_stats = clustered.groupBy("cluster").agg(
        F.min(F.struct(*RELEASE_ORDER))["row_no"].alias("keeper_row_no"),
        F.count("*").alias("n_rows"),
        F.count_distinct(empty_to_null(F.col("id"))).alias("n_ids"),
    )
    return join_lookup(clustered, cluster_stats, ["cluster"]).select(
        "row_no", "keeper_row_no", "n_rows", "n_ids"
    )
