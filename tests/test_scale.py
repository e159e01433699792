"""Tests for query plan properties that only matter at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from recordfold import scratch
from recordfold.operators.countries import with_country_names
from recordfold.operators.dedupe import keep_first
from recordfold.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_lookup,
)
from recordfold.operators.numbering import with_row_number
from recordfold.operators.sampling import uniform_sample
from recordfold.queries import bundles, consolidation, feed, quality, stored
from recordfold.sources import tables
from tests.support.tables import get_physical_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.select("*", F.spark_partition_id().alias("partition")).toArrow()[
        "partition"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key in a third of its rows and a null key in a sixth."""
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 6 != 1, F.col("id"))
    return spark.range(60_000, numPartitions=24).withColumn("key", key)


def test_lookup_join_splits_hot_key_across_tasks(skewed, configure):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
    assert get_max_partition_fraction(joined_df) < 0.1
    group_sizes_df = (
        joined_df.withColumnRenamed("count", "size").groupBy("size").count()
    )
    assert dict(group_sizes_df.collect()) == {20_000: 20_000, 1: 30_000, None: 10_000}


@pytest.mark.parametrize("n_values", [4, 0])
def test_one_to_one_lookup_matches_standard_lookup_for_null_and_duplicate_keys(
    spark, n_values
):
    keys = [("a", "1"), ("a", None), (None, "1"), ("", ""), ("a", "1"), ("b", "1")]
    rows = [(n, *key) for n, key in enumerate(keys)]
    df = spark.createDataFrame(rows, "n int, programme string, id string")
    lookup_df = spark.createDataFrame(
        rows[:n_values], "found int, programme string, id string"
    )
    standard_df, one_to_one_df = (
        join_lookup(df, lookup_df, ["programme", "id"], one_to_one=one_to_one).orderBy(
            "n"
        )
        for one_to_one in (False, True)
    )
    assert one_to_one_df.schema == standard_df.schema
    assert one_to_one_df.collect() == standard_df.collect()
    expected = [0, None, None, 3, 0, None] if n_values else [None] * len(keys)
    assert [row.found for row in one_to_one_df.collect()] == expected


def test_row_numbering_distributes_skewed_group_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(30_000).select(
        "id", F.expr("id * id * id").alias("row_no"), (F.col("id") < 9).alias("few")
    )
    numbered_df = with_row_number(df, "row_no", ["few"])
    assert get_max_partition_fraction(numbered_df) < 0.3
    assert numbered_df.filter("position <> id + 1 - IF(few, 0, 9)").isEmpty()
    assert numbered_df.filter(F.isnotnull("position")).count() == 30_000

    globally_numbered_df = with_row_number(df, "row_no")
    assert "SinglePartition" not in get_physical_plan(globally_numbered_df)
    assert globally_numbered_df.filter("position = id + 1").count() == 30_000


def test_deduplicates_within_partitions_before_shuffle(skewed):
    plan = get_physical_plan(keep_first(skewed, ["key"], ["id"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_sample_has_exact_size_and_is_independent_of_partitioning(skewed):
    sample_ids, repartitioned_ids = (
        sorted(row.id for row in uniform_sample(df, "id", 500, 60_000).collect())
        for df in (skewed, skewed.repartition(3))
    )
    assert sample_ids == repartitioned_ids and len(set(sample_ids)) == 500
    assert 25_000 < sample_ids[250] < 35_000


def test_broadcasts_only_tables_within_row_limit(skewed, configure):
    configure(NO_BROADCAST)
    for n_rows, is_broadcast in ((10, True), (MAX_BROADCAST_ROWS + 1, False)):
        joined_df = skewed.join(broadcast_if_small(skewed.select("key"), n_rows), "key")
        assert ("BroadcastExchange" in get_physical_plan(joined_df)) is is_broadcast


@pytest.mark.parametrize("max_inline", [1, 1000], ids=["joined", "inline"])
def test_country_names_match_for_joined_and_inline_lookups(spark, odd_dir, max_inline):
    codes = [None, [], ["uk", "EL", "GB", "na"], ["uk", "EL", "GB", "na"], ["el"]]
    df = spark.createDataFrame(list(enumerate(codes)), "n int, codes array<string>")
    countries_df = tables.read_input(spark, odd_dir, "countries")
    result_df = with_country_names(
        df, countries_df, "codes", "names", max_inline
    ).orderBy("n")
    expected = ["Albion", "EL", "Namib"]
    assert [row.names for row in result_df.collect()] == [
        None,
        [],
        expected,
        expected,
        ["EL"],
    ]


@pytest.mark.parametrize(
    "query",
    [
        feed.project_field_mapping,
        feed.json_flatten,
        feed.embedded_rollup,
        feed.embedded_child_fill,
        feed.list_struct_extract,
        feed.field_type_profile,
        feed.extracted_field_report,
        feed.similar_field_names,
        bundles.field_frequency,
    ],
)
def test_json_is_parsed_once_with_python_only_as_fallback(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert plan.count("parseJson(concat(") == 1
    assert re.findall(r"(?:EvalPython|MapIn\w+) \W*(\w+)", plan) == [
        "read_refused_json"
    ]


def test_release_consolidation_scans_each_table_once(spark, odd_dir, configure):
    configure(NO_BROADCAST)
    plan = get_physical_plan(quality.quality_before_after(spark, odd_dir))
    assert plan.count("FileScan parquet") == 7
    assert not re.search("SinglePartition|Broadcast|Cartesian|EvalPython", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    search_plan = get_physical_plan(stored.project_search(spark, odd_dir))
    filters = re.search(r"PushedFilters: \[(.*?)\]", search_plan)[1]
    assert (
        "EqualTo(status,SIGNED)" in filters and "LessThanOrEqual(startdate" in filters
    )
    assert "objective" not in search_plan
    assert "contactform" not in get_physical_plan(
        consolidation.coordinator_rollup(spark, odd_dir)
    )


def test_repartitions_only_tables_with_too_few_row_groups(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MIN_BYTES_PER_TASK", 1)
    parallelism = spark.sparkContext.defaultParallelism
    repartitioned_df = tables.read_repartitioned(spark, odd_dir, "member_files")
    assert repartitioned_df.rdd.getNumPartitions() == parallelism
    repartitioned_df.write.parquet(str(tmp_path / "member_files.parquet"))
    assert "Exchange" not in get_physical_plan(
        tables.read_repartitioned(spark, str(tmp_path), "member_files")
    )


def test_cluster_scratch_path_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.new_scratch_path(session, "step").startswith(
        "hdfs:///shared/recordfold-step-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")
