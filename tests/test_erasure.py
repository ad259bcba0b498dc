"""Erasing users leaves all other rows, also when a run was interrupted."""

from __future__ import annotations

import tempfile

import pytest

from streamsight.plans.erasure import ErasableTable

#: Made-up raw lines; the first five belong to user 77, whatever follows.
LINES = ["77,1,2,pv,3", " +0077\t,x", "77", "077\r\n", "77,", "-77,1", "7 7,1", "770,1", "", None, "x,77", "77777777777777777777777,1"]


def _table(spark):
    table = ErasableTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lines")
    table.store(spark.createDataFrame([(i, "made up", v) for i, v in enumerate([*LINES, None])], "line_id long, source string, value string"))
    return table, spark.createDataFrame([(77,), (77,), (5,)], "user_id long")


def _ids(table):
    return sorted(r.line_id for r in table.read().collect())


def test_lines_of_a_user_are_erased_once(spark):
    table, users = _table(spark)
    assert table.erase(users) == 5
    assert _ids(table) == list(range(5, 13))
    assert table.erase(users) == 0
    assert _ids(table) == list(range(5, 13))


def test_an_interrupted_erasure_is_finished_by_the_next(spark, monkeypatch):
    table, users = _table(spark)
    with monkeypatch.context() as m:
        m.setattr(table, "_pend", lambda parts: (_ for _ in ()).throw(OSError("made up")))
        with pytest.raises(OSError):
            table.erase(users)
    assert _ids(table) == list(range(13))  # nothing was replaced yet
    finish = table.finish
    with monkeypatch.context() as m:
        calls = iter([finish, lambda: (_ for _ in ()).throw(OSError("made up"))])
        m.setattr(table, "finish", lambda: next(calls)())
        with pytest.raises(OSError):
            table.erase(users)
    # As if the parts had been removed, but not yet replaced.
    spark.createDataFrame([], "line_id long, source string, value string").write.mode("overwrite").parquet(f"{table.path}/data/part={_part_of_user(spark)}")
    assert table.erase(users) == 0
    assert _ids(table) == list(range(5, 13))


def _part_of_user(spark):
    from pyspark.sql import functions as F

    from streamsight.plans.erasure import _part

    return spark.range(77, 78).select(_part(F.col("id"))).first()[0]
