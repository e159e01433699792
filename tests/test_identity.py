"""Clusters match a reference graph traversal, including for chain and star graphs."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pytest

from recordfold.operators.components import connected_components
from recordfold.queries import consolidation
from recordfold.scratch import new_scratch_path
from tests.support import model
from tests.support.tables import assert_same_rows, read_rows, collect_rows


def test_clusters_organizations_by_case_insensitive_name_and_url(spark, data_dir):
    match_keys, n_rows = defaultdict(set), Counter()
    for row in read_rows(data_dir, "raw_organizations"):
        if name := model.trim(row["name"]):
            match_keys[name] |= {
                ("name", name.lower()),
                *model.clean_values([row["organizationurl"]]),
            }
            n_rows[name] += 1
    expected = [
        {
            "org_name": name,
            "cluster_name": min(names),
            "n_names": len(names),
            "n_rows": sum(map(n_rows.get, names)),
        }
        for name, names in model.clusters(match_keys).items()
    ]
    actual = consolidation.organization_identity_clusters(spark, data_dir)
    assert_same_rows(collect_rows(actual), expected)


def test_clusters_projects_by_id_rcn_and_doi(spark, data_dir):
    match_keys, rank = {}, {}
    for row in read_rows(data_dir, "raw_projects"):
        identifiers = {
            "id": model.trim(model.canonicalize_id(row["id"])),
            "rcn": model.typed_value("rcn", row["rcn"]),
            "doi": model.trim(row["grantdoi"]),
        }
        match_keys[row["row_no"]] = {
            key for key in identifiers.items() if key[1] not in (None, "")
        }
        rank[row["row_no"]] = (row["priority"], row["row_no"])
    expected = [
        {
            "row_no": row_no,
            "keeper_row_no": min(rows, key=rank.get),
            "n_rows": len(rows),
            "n_ids": len(
                {key for row in rows for key in match_keys[row] if key[0] == "id"}
            ),
        }
        for row_no, rows in model.clusters(match_keys).items()
    ]
    assert_same_rows(
        collect_rows(consolidation.project_identity_clusters(spark, data_dir)), expected
    )


@pytest.mark.parametrize("node_type", ["bigint", "string"])
def test_connected_components_finds_long_chains_stars_and_pairs(spark, node_type):
    rng = random.Random(0)
    edges = [
        *pairwise(range(600)),
        *pairwise(rng.sample(range(1000, 1200), 200)),
        *((2000, leaf) for leaf in range(2001, 2500)),
        *(rng.sample(range(3000, 3400), 2) for _ in range(170)),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (9, 9), (9, None), edges[0]], "a bigint, b bigint"
    )
    typed_df = edges_df.select(edges_df.a.cast(node_type), edges_df.b.cast(node_type))
    actual = defaultdict(list)
    for node, cluster in connected_components(typed_df).collect():
        actual[cluster].append(int(node))

    edges_by_node = defaultdict(set)
    for edge_id, edge in enumerate(edges):
        for node in edge:
            edges_by_node[node].add(edge_id)
    expected = set(map(frozenset, model.clusters(edges_by_node).values()))
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_connected_components_cleans_up_intermediate_scratch_data(spark):
    scratch_dir = Path(urlparse(new_scratch_path(spark, "probe")).path).parent
    before = set(scratch_dir.glob("*"))
    edges_df = spark.createDataFrame(pairwise([5, 1, 7, 2, 9, 3]), "a bigint, b bigint")
    assert connected_components(edges_df).select("cluster").distinct().count() == 1
    assert [
        path.name.split("-")[1] for path in set(scratch_dir.glob("*")) - before
    ] == ["labels"]
