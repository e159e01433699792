"""Stateful aggregation of streaming child rows into organization lists, in file order."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from recordfold.functions.lists import SEPARATOR
from recordfold.operators.children import (
    ORGANIZATIONS,
    PROJECT_ROLLUP,
    PROJECT_KEY,
    extract_child_values,
)
from recordfold.schema import string_ddl
from recordfold.sinks.workspace import Workspace
from recordfold.streaming.microbatch import (
    is_new_batch,
    preaggregate_partitions,
    with_materialized_batch,
    start,
)

# The output table in the job's work directory, and its list columns.
LISTS_TABLE = "organization_lists"
ORGANIZATION_LIST_COLUMNS = ("org_names", "roles", "org_countries")

# For each list, state holds its distinct values and the first row number of each value.
_STATE_SCHEMA = (
    "listed array<array<string>>, first_rows array<array<bigint>>, n_rows bigint"
)
_STRING_COLUMNS = (*PROJECT_KEY, *ORGANIZATION_LIST_COLUMNS)
# Sentinel that sorts rows with a null row number last.
_MAX_ROW_NO = (1 << 63) - 1


def _encode_state_updates(organizations_df: DataFrame) -> DataFrame:
    """Encode each project's state updates as `entry` strings: 'slot row_no count value'.

    Spark converts each column to pandas separately for every project, and numeric columns are the
    slowest. That overhead far exceeds the cost of a typical project's rows, so the four fields
    are packed into one column.
    """
    entries_df = PROJECT_ROLLUP.to_entries(
        extract_child_values(
            {ORGANIZATIONS.only(ORGANIZATION_LIST_COLUMNS): organizations_df}
        )
    )
    entries_df = entries_df.selectExpr(
        *PROJECT_KEY, "slot", "value", "row_no", "1L AS n_entries"
    )
    aggregated_df = preaggregate_partitions(
        entries_df, {"row_no": "min", "n_entries": "sum"}
    )
    entry = F.concat_ws(
        " ", "slot", F.coalesce("row_no", F.lit(_MAX_ROW_NO)), "n_entries", "value"
    )
    return aggregated_df.select(*PROJECT_KEY, entry.alias("entry"))


def _aggregate_lists(organizations_df: DataFrame) -> DataFrame:
    """Emit the updated lists and row count for each project that appears in a batch."""
    columns = pd.Index([*_STRING_COLUMNS, "n_rows"])

    def update_state(
        key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator:
        list_values, first_rows, n_rows = state.getOption or (
            [()] * len(ORGANIZATION_LIST_COLUMNS),
            [()] * len(ORGANIZATION_LIST_COLUMNS),
            0,
        )
        positions_by_slot = [
            dict(zip(*slot_state)) for slot_state in zip(list_values, first_rows)
        ]
        for pdf in pdfs:
            for entry in pdf.to_numpy()[:, -1]:
                slot, row_no, n_entries, value = entry.split(" ", 3)
                if value:
                    positions, first_row = positions_by_slot[int(slot)], int(row_no)
                    positions[value] = min(first_row, positions.get(value, first_row))
                # Each child row has one entry per slot, so counting one slot gives the row count.
                n_rows += int(n_entries) if slot == "0" else 0
        state.update(
            (
                [[*positions] for positions in positions_by_slot],
                [[*positions.values()] for positions in positions_by_slot],
                n_rows,
            )
        )
        joined_lists = (
            SEPARATOR.join(sorted(positions, key=positions.get))
            for positions in positions_by_slot
        )
        # Passing an array, a dtype and a prebuilt index avoids pandas inference for every project.
        row = np.array([(*key, *joined_lists, n_rows)], dtype=object)
        yield pd.DataFrame(row, columns=columns, dtype=object)

    grouped = _encode_state_updates(organizations_df).groupBy(*PROJECT_KEY)
    output_schema = f"{string_ddl(_STRING_COLUMNS)}, n_rows bigint"
    return grouped.applyInPandasWithState(
        update_state,
        output_schema,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def start_organization_lists(
    organizations_df: DataFrame, work_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of each project's name, role and country lists and its row count.

    State holds the first row number of each value, so a late row can still move its value earlier
    in the list. State size grows with the number of distinct values, not with duplicate rows.
    """
    workspace = Workspace(organizations_df.sparkSession, work_dir)
    table = workspace.keyed_table(LISTS_TABLE, PROJECT_KEY)

    def process_batch(lists_df: DataFrame, n_projects: int, batch_id: int) -> None:
        if is_new_batch(table, batch_id):
            table.put(lists_df, n_projects, {"batch_id": batch_id})

    handler = with_materialized_batch(workspace.spark, process_batch)
    return start(_aggregate_lists(organizations_df), handler, workspace, interval)
