"""Test sketch and sampling error bounds, and that models beat their baselines on held-out rows."""

import math
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from recordfold.operators import imputation
from recordfold.plans import enrichment
from recordfold.queries import quality, stored
from recordfold.schema import AMOUNT_FIELDS, FLAT_COLUMNS
from recordfold.sources.tables import read_input, table_path
from tests.support import model
from tests.support.reports import read_summary
from tests.support.tables import read_rows, write_tables


@pytest.fixture(params=["large", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def collect_values_by_programme(
    data_dir, table, columns, convert=lambda _column, value: value
):
    return {
        (programme, column): [
            v for row in rows if (v := convert(column, row[column])) is not None
        ]
        for (programme,), rows in model.group_rows(
            read_rows(data_dir, table), "programme"
        ).items()
        for column in columns
    }


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    columns = [
        "projectid",
        "name",
        "role",
        "country",
        "organizationurl",
        "contactform",
        "city",
    ]
    values = collect_values_by_programme(data_dir, "raw_organizations", columns)
    rows = quality.approx_distinct_profile(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(values)
    for programme, column, n_values, estimate in rows:
        group_values = values[programme, column]
        assert n_values == len(group_values)
        assert estimate == pytest.approx(len(set(group_values)), rel=0.05)


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir):
    values = collect_values_by_programme(
        data_dir, "raw_projects", AMOUNT_FIELDS, model.typed_value
    )
    rows = quality.approx_amount_quantiles(spark, data_dir).collect()
    expected_keys = [
        (*key, pct) for key in values if values[key] for pct in (1, 25, 50, 75, 99)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected_keys)
    for programme, column, pct, n_values, amount in rows:
        group_values = values[programme, column]
        assert n_values == len(group_values) and amount in group_values
        assert 100 * fmean(value < amount for value in group_values) <= pct + 1
        assert 100 * fmean(value <= amount for value in group_values) >= pct - 1


def test_finds_all_frequent_values_with_bounded_count_error(spark, data_dir):
    rows = read_rows(data_dir, "raw_organizations")
    counts = Counter(
        (
            column,
            model.trim(
                model.canonicalize_id(row[column])
                if column == "projectid"
                else row[column]
            ),
        )
        for row in rows
        for column in ("projectid", "name", "country")
    )
    actual = {
        row[:2]: row[2]
        for row in quality.approx_frequent_values(spark, data_dir).collect()
    }
    assert {
        key for key, n in counts.items() if key[1] and n >= len(rows) / 100
    } <= actual.keys()
    for key, estimate in actual.items():
        assert key[1] and counts[key] >= len(rows) / 200 >= abs(estimate - counts[key])


def test_sampled_completeness_is_within_tolerance_and_exact_for_small_tables(
    spark, data_dir
):
    def is_populated(value):
        if isinstance(value, float):
            return not math.isnan(value)
        return bool(model.trim(value)) if isinstance(value, str) else value is not None

    projects = read_rows(data_dir, "stored_projects")
    rows = quality.sampled_completeness(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(
        FLAT_COLUMNS if projects else []
    )
    for column, n_sampled, estimate in rows:
        exact_pct = 100 * fmean(is_populated(row[column]) for row in projects)
        assert n_sampled == min(1000, len(projects))
        assert estimate == pytest.approx(
            exact_pct, abs=8 if len(projects) > 1000 else 1e-9
        )


def assign_fold(row, is_labelled):
    if not is_labelled:
        return "unlabelled"
    return "test" if row["id"].endswith(("0", "5")) else "train"


def parse_labels(row):
    return model.clean_values((row["euroscivoc_labels"] or "").split("|"))


def is_positive_finite(amount):
    return amount is not None and 0 < amount < math.inf


def test_predicts_training_label_for_every_row_with_text(spark, data_dir):
    projects = read_rows(data_dir, "stored_projects")
    rows = [
        row
        for row in projects
        if model.trim(row["title"]) or model.trim(row["objective"])
    ]
    folds = {row["id"]: assign_fold(row, parse_labels(row)) for row in rows}
    train_labels = {
        label
        for row in rows
        if folds[row["id"]] == "train"
        for label in parse_labels(row)
    }
    result = stored.science_label_imputation(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(folds.items())
    predictions = {row.id: row.predicted_label for row in result}
    assert set(predictions.values()) <= train_labels
    for same_text_rows in model.group_rows(rows, "title", "objective").values():
        assert len({predictions[row["id"]] for row in same_text_rows}) == 1


def test_predicts_cost_for_every_row_with_grant(spark, data_dir):
    projects = read_rows(data_dir, "stored_projects")
    rows = [row for row in projects if is_positive_finite(row["ecmaxcontribution"])]
    result = stored.total_cost_imputation(spark, data_dir).collect()
    folds = [
        (row["id"], assign_fold(row, is_positive_finite(row["totalcost"])))
        for row in rows
    ]
    assert sorted(row[:2] for row in result) == sorted(folds)
    assert all(is_positive_finite(row.predicted_cost) for row in result)


@pytest.mark.parametrize(("folder", "factor"), [("sample_dir", 1), ("large_dir", 2)])
def test_label_model_beats_most_frequent_label_baseline(
    spark, request, workspace, folder, factor
):
    data_dir = request.getfixturevalue(folder)
    labels = {
        row["id"]: parse_labels(row) for row in read_rows(data_dir, "stored_projects")
    }
    path = table_path(data_dir, "stored_projects")
    rows = enrichment.suggest_science_labels(spark, path, workspace.folder).collect()
    counts = Counter(
        label for row in rows if row.fold == "train" for label in labels[row.id]
    )
    most_frequent_label = max(sorted(counts), key=counts.get)
    test_rows = [row for row in rows if row.fold == "test"]
    hit_rate = fmean(row.predicted_label in labels[row.id] for row in test_rows)
    baseline = fmean(most_frequent_label in labels[row.id] for row in test_rows)
    assert hit_rate > factor * baseline
    assert read_summary(workspace.folder, "label_suggestions") == pytest.approx(
        {
            "n_test_rows": len(test_rows),
            "hit_rate": hit_rate,
            "baseline_hit_rate": baseline,
        }
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_cost_model_halves_grant_amount_baseline_error(
    spark, request, workspace, folder
):
    data_dir = request.getfixturevalue(folder)
    projects_by_id = {row["id"]: row for row in read_rows(data_dir, "stored_projects")}
    path = table_path(data_dir, "stored_projects")
    rows = enrichment.estimate_total_costs(spark, path, workspace.folder).collect()
    test_rows = [
        projects_by_id[row.id] | row.asDict() for row in rows if row.fold == "test"
    ]
    error, baseline = (
        fmean(
            abs(math.log(row[prediction_col] / row["totalcost"])) for row in test_rows
        )
        for prediction_col in ("predicted_cost", "ecmaxcontribution")
    )
    assert error <= baseline / 2
    assert read_summary(workspace.folder, "cost_estimates") == pytest.approx(
        {"n_test_rows": len(test_rows), "error": error, "baseline_error": baseline}
    )


@pytest.mark.parametrize(
    ("estimate", "column", "value"),
    [
        (imputation.suggest_labels, "euroscivoc_labels", "planted"),
        (imputation.estimate_costs, "totalcost", 1e12),
    ],
)
def test_held_out_values_do_not_leak_into_model(
    spark, sample_dir, estimate, column, value
):
    projects_df = read_input(spark, sample_dir, "stored_projects")
    perturbed_col = F.when(F.col("id").rlike(r"[05]\z"), value).otherwise(F.col(column))
    before, after = (
        {row[0]: row[2] for row in estimate(df).collect()}
        for df in (projects_df, projects_df.withColumn(column, perturbed_col))
    )
    assert before == after


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    row = {"id": "10", "title": "t", "euroscivoc_labels": "a", "ecmaxcontribution": 1.0}
    data_dir = write_tables(tmp_path, stored_projects=[row | {"totalcost": 2.0}])
    assert stored.science_label_imputation(spark, data_dir).collect() == [
        ("10", "test", None)
    ]
    assert stored.total_cost_imputation(spark, data_dir).collect() == [
        ("10", "test", None)
    ]
