"""Helpers for building large expressions that stay cheap to plan and to evaluate."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, build_expr: Callable[[Column], Column]) -> Column:
    """Return `build_expr(value)`, evaluating `value` once however often it is referenced."""
    return F.transform(F.array(value), build_expr)[0]


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    With a plain projection, Spark would inline the expression into every downstream filter on one
    of its fields. A generator blocks this predicate pushdown. A null struct yields null columns.
    """
    return F.inline(F.array(struct))


def typed_literal(value: Any, ddl: str) -> Column:
    """Convert a list or dict of any size to a single literal of the given DDL type."""
    return F.from_json(F.lit(json.dumps(value)), ddl)
