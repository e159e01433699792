"""Impute missing values. Estimates are saved separately and never modify the stored table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordfold.operators import imputation
from recordfold.sinks.table import read_table
from recordfold.sinks.workspace import Workspace


def _save_and_evaluate(
    workspace: Workspace,
    name: str,
    estimates: DataFrame,
    metric_cols: Mapping[str, str],
) -> DataFrame:
    """Save the estimates as a table and report the mean of each metric column on the test set."""
    is_test = F.col("fold") == imputation.TEST
    metric_means = [
        F.avg(F.when(is_test, F.col(column).cast("double"))).alias(metric)
        for metric, column in metric_cols.items()
    ]
    observation = Observation()
    observed_estimates = estimates.observe(
        observation, F.count_if(is_test).alias("n_test_rows"), *metric_means
    )
    table = workspace.table(name)
    version = table.replace(
        observed_estimates.drop(*metric_cols.values()), observed=observation
    )
    workspace.write_summary(name, version.facts)
    return table.read()


def suggest_science_labels(
    spark: SparkSession, table_location: str, work_dir: str
) -> DataFrame:
    """Write `label_suggestions` and report the held-out hit rate against the baseline."""
    return _save_and_evaluate(
        Workspace(spark, work_dir),
        "label_suggestions",
        imputation.suggest_labels(read_table(spark, table_location)),
        {"hit_rate": "is_hit", "baseline_hit_rate": "is_baseline_hit"},
    )


def estimate_total_costs(
    spark: SparkSession, table_location: str, work_dir: str
) -> DataFrame:
    """Write `cost_estimates` and report the held-out error against the baseline."""
    return _save_and_evaluate(
        Workspace(spark, work_dir),
        "cost_estimates",
        imputation.estimate_costs(read_table(spark, table_location)),
        {"error": "error", "baseline_error": "baseline_error"},
    )
