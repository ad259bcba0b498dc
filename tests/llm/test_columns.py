"""Extra columns of documents keep their names and values, whatever an operator calls its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamsight.llm.linededup import drop_recurring_lines
from streamsight.llm.mixing import replicate
from streamsight.llm.neardup import without_near_duplicates
from streamsight.llm.sharding import reshard

CLASHING = ("low", "at_most", "_of", "_copies", "_place", "_key", "_drop", "_gone", "_old", "_kind", "_chunk", "a `quoted` name", "a.b")


@pytest.mark.parametrize("step", [replicate, drop_recurring_lines, without_near_duplicates, lambda docs: reshard(docs, 2)], ids=["mixing", "lines", "near", "shards"])
def test_clashing_columns_come_back_as_they_were(spark, step):
    docs = spark.createDataFrame([(i, f"text {i} of a few words", "s", 10 + i, i % 3) for i in range(12)], "doc_id long, text string, source string, size long, old_shard int")
    docs = docs.select("*", *(F.concat(F.lit(f"{k} "), "doc_id").alias(c) for k, c in enumerate(CLASHING)))
    rows = step(docs).collect()
    assert rows and all(r[c] == f"{k} {r.doc_id}" for r in rows for k, c in enumerate(CLASHING))
