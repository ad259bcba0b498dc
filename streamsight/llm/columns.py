"""Keeping the callers' extra columns apart from the names that an operator uses inside."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _named(column: str) -> Column:
    return F.col("`" + column.replace("`", "``") + "`")


def keeps_other_columns(*own: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """For functions from documents to documents: columns not in ``own`` have neutral names inside and their own outside."""

    def wrap(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(step)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            inside = {c: c if c in own else f"other {i}" for i, c in enumerate(docs.columns)}
            outside = {name: c for c, name in inside.items()}
            found = step(docs.select(*(_named(c).alias(name) for c, name in inside.items())), *args, **kwargs)
            return found.select(*(_named(c).alias(outside.get(c, c)) for c in found.columns))

        return run

    return wrap
