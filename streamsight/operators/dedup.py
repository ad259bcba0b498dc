"""Removing redelivered events.

A redelivery repeats the whole row under the same id, so keeping any one row
per id is exact.  ``dropDuplicates`` plans a partial aggregate before the
shuffle: copies that meet in one map task collapse there, which keeps even an
id with a huge number of copies from flooding one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def dedup_events(df: DataFrame, id_cols: str | Sequence[str] = "event_id") -> DataFrame:
    """One row per distinct id, all columns unchanged."""
    cols = [id_cols] if isinstance(id_cols, str) else list(id_cols)
    return df.dropDuplicates(cols)
