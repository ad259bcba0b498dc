"""Resharding by minimum-cost flow.

Given documents in old shards and the row capacities of new ones, find the
transfers that move the fewest bytes.  Rows of an old shard are grouped into
blocks of like size; a block's rows stay in the shard of the same number at no
cost, or move at their mean size.  The flow is solved over blocks and shards,
whose number does not grow with the data; documents are then dealt to shards
by their rank in the block, which Spark computes chunk by chunk.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamsight.llm.columns import keeps_other_columns
from streamsight.sources.tables import read_table

CHUNK_ROWS = 5_000


def min_cost_flow(edges: list[tuple[str, str, int, int]], source: str, sink: str) -> dict[tuple[str, str], int]:
    """Units on each edge of a maximal flow of least cost; ``edges`` are (from, to, capacity, cost >= 0), one per
    pair.  Successive shortest paths with potentials."""
    head, room, cost, leaving = [], [], [], defaultdict(list)
    for a, b, capacity, price in edges:
        for x, y, r, c in ((a, b, capacity, price), (b, a, 0, -price)):
            leaving[x].append(len(head))
            head.append(y)
            room.append(r)
            cost.append(c)
    height = defaultdict(int)
    while True:
        far, by, queue = {source: 0}, {}, [(0, source)]
        while queue:
            d, x = heapq.heappop(queue)
            if d > far[x]:
                continue
            for e in leaving[x]:
                y, new = head[e], d + cost[e] + height[x] - height[head[e]]
                if room[e] > 0 and new < far.get(y, float("inf")):
                    far[y], by[y] = new, e
                    heapq.heappush(queue, (new, y))
        if sink not in far:
            return {(a, b): room[2 * k + 1] for k, (a, b, _, _) in enumerate(edges) if room[2 * k + 1]}
        for x in list(leaving):
            height[x] += min(far.get(x, far[sink]), far[sink])
        path, x = [], sink
        while x != source:
            path.append(by[x])
            x = head[by[x] ^ 1]
        units = min(room[e] for e in path)
        for e in path:
            room[e] -= units
            room[e ^ 1] += units


def transfers(blocks: list[tuple[int, int, int, int]], capacities: list[int]) -> list[tuple[int, int, int, int]]:
    """``(old shard, class, new shard, rows)`` moving the fewest bytes.  ``blocks`` are (old shard, class, rows,
    bytes); an old shard beyond the new ones has no home, and all its rows move."""
    edges = [("moving", f"shard {s}", c, 0) for s, c in enumerate(capacities)]
    edges += [(f"shard {s}", "end", c, 0) for s, c in enumerate(capacities)]
    names = {}
    for old, kind, rows, size in blocks:
        names[block := f"block {old} {kind}"] = (old, kind)
        edges.append(("start", block, rows, 0))
        edges.append((block, "moving", rows, max(1, size // rows)))
        if 0 <= old < len(capacities):
            edges.append((block, f"shard {old}", rows, 0))
    flow = min_cost_flow(edges, "start", "end")
    out = [(*names[a], int(b[6:]), n) for (a, b), n in flow.items() if a in names and b != "moving"]
    arriving = [[s, flow.get(("moving", f"shard {s}"), 0)] for s in range(len(capacities))]
    for block, (old, kind) in names.items():
        left = flow.get((block, "moving"), 0)
        while left:
            while not arriving[-1][1]:
                arriving.pop()
            n = min(left, arriving[-1][1])
            out.append((old, kind, arriving[-1][0], n))
            arriving[-1][1] -= n
            left -= n
    return out


@keeps_other_columns("doc_id", "size", "old_shard", "shard", "slot")
def reshard(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with the new ``shard`` (0 to ``shards`` - 1) and the row's ``slot`` in it, gapless from 0.

    Needs ``doc_id``, ``size`` in bytes and the number of the ``old_shard``; null sizes count as 0 and a null
    old shard has no home.  Row counts of shards differ by one at most; shards that were largest get the extra
    rows.  Repeated rows are dealt one by one.  Columns named ``shard`` or ``slot`` are replaced."""
    docs = docs.drop("shard", "slot")
    size, old = F.coalesce("size", F.lit(0)), F.coalesce("old_shard", F.lit(-1))
    rows = docs.withColumns({"_old": old.cast("int"), "_kind": F.floor(F.log2(size + F.lit(1))).cast("int")})
    found = rows.groupBy("_old", "_kind").agg(F.count(F.lit(1)), F.sum(size)).collect()
    total, held = sum(r[2] for r in found), defaultdict(int)
    for r in found:
        held[r[0]] += r[2]
    extra = set(sorted(range(shards), key=lambda s: (-held[s], s))[:total % shards])
    plan = transfers(sorted(map(tuple, found)), [total // shards + (s in extra) for s in range(shards)])
    bounds, end = [], defaultdict(int)
    for o, kind, shard, n in sorted(plan):
        bounds.append((o, kind, end[o, kind], end[o, kind] + n, shard))
        end[o, kind] += n

    spark = docs.sparkSession
    ranges = spark.createDataFrame(bounds, "_old int, _kind int, _from long, _to long, shard int").groupBy("_old", "_kind").agg(
        F.array_sort(F.collect_list(F.struct("_to", "shard"))).alias("_ranges"))
    chunks = max(1, total // CHUNK_ROWS)
    rows = rows.withColumn("_chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int"))
    chunk, order = ["_old", "_kind", "_chunk"], ["doc_id", F.xxhash64(*docs.columns)]
    before = Window.partitionBy("_old", "_kind").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*chunk).agg(F.count(F.lit(1)).alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    rank = F.row_number().over(Window.partitionBy(*chunk).orderBy(*order)) - 1
    placed = (rows.join(starts, chunk).join(F.broadcast(ranges), ["_old", "_kind"]).withColumn("_rank", rank + F.col("_before"))
              .withColumn("shard", F.element_at(F.filter("_ranges", lambda r: r["_to"] > F.col("_rank")), 1)["shard"]))
    part = ["shard", *chunk]
    ahead = Window.partitionBy("shard").orderBy(*chunk).rowsBetween(Window.unboundedPreceding, -1)
    slots = placed.groupBy(*part).agg(F.count(F.lit(1)).alias("_n")).withColumn("_ahead", F.coalesce(F.sum("_n").over(ahead), F.lit(0))).drop("_n")
    slot = F.row_number().over(Window.partitionBy(*chunk, "shard").orderBy("_rank")) - 1
    return placed.join(slots, part).withColumn("slot", slot + F.col("_ahead")).select(*docs.columns, "shard", "slot")


def rewrite_affected(resharded: DataFrame, folder: str) -> None:
    """Write the shards that gain or lose rows below ``folder``, as ``shard=N``; others keep their old files, and
    what ``folder`` holds of them stays.  Shards that lose all their rows become empty."""
    moves = resharded.where(~F.col("old_shard").eqNullSafe(F.col("shard")))
    changed = moves.select(F.explode(F.array("old_shard", "shard")).alias("shard")).distinct()
    left = [r.shard for r in changed.where("shard >= 0").join(resharded.select("shard").distinct(), "shard", "left_anti").collect()]
    affected = resharded.join(F.broadcast(changed), "shard", "left_semi")
    affected.drop("old_shard").repartition("shard", F.floor(F.col("slot") / CHUNK_ROWS)).sortWithinPartitions("shard", "slot").write.partitionBy("shard").option(
        "partitionOverwriteMode", "dynamic").mode("overwrite").parquet(folder)
    for shard in left:
        resharded.drop("old_shard", "shard").limit(0).write.mode("overwrite").parquet(f"{folder}/shard={shard}")


def even_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents, stored so far in 32 shards by source, dealt to 40 shards of even row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("source"), F.lit(32)).cast("int").alias("old_shard"))
    return reshard(docs, 40).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                    F.lit(None).cast("int").alias("grown_shard"), "old_shard")
