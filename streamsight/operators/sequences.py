"""Ordered per-key scans that stay parallel when one key holds most of the rows.

Sequence questions ("the next event of this user", "the first payment after
this creation", "the session this event belongs to") are window functions over
each key's events in ``(ts, tie)`` order.  A plain ``Window.partitionBy(key)``
sends all rows of a key to one task, so a single hot key (a crawler, an account
under attack) would serialise the job.  Every scan here is instead a two-level
(parallel prefix) scan:

1. Rows are partitioned by ``(key, bucket)``, where the bucket cuts the key's
   timeline into fixed spans (``floor(epoch_seconds / bucket_s)``) or, for a
   key-less scan, cuts the id range.
2. A small summary - one row per non-empty ``(key, bucket)`` - carries what a
   bucket needs from its neighbours: the last event of the buckets before it,
   the first event of the buckets after it, or a running value.  It is built
   with a partial (map-side) aggregate and scanned per key over buckets.
3. The carried values enter each bucket as one or two marker rows that sort
   before or after every real row, and the bucket is scanned with ordinary
   window functions.

Only real rows leave the operator.  Results do not depend on the bucket size;
it only sets how finely a hot key is split.  Rows sharing the tie column
(redeliveries, equal in every column) sort next to each other and are reduced
to one inside the same scan, with no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamsight.functions.timefmt import MICROS, epoch_micros

REAL, BEFORE, AFTER = 0, -1, 1


def _keys(keys: str | Sequence[str] | None) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def time_bucket_col(ts: str, bucket_s: int) -> Column:
    return F.floor(epoch_micros(ts) / F.lit(bucket_s * MICROS)).cast("bigint")


def id_bucket_col(id_col: str, chunk: int) -> Column:
    return F.floor(F.col(id_col) / F.lit(chunk)).cast("bigint")


def _partition(keys: list[str]) -> list[str]:
    return keys + ["_b"]


def neighbours(df: DataFrame, keys: str | Sequence[str] | None, fields: Sequence[str],
               ts: str = "ts", tie: str = "event_id", bucket: Column | None = None,
               bucket_s: int = 3600) -> DataFrame:
    """Each distinct event (by ``tie``) with its key's previous and next event.

    Adds ``_prev`` and ``_next``: structs of ``ts, tie`` and ``fields`` of the
    neighbouring events in ``(ts, tie)`` order, null at the ends.  Neighbours
    are found however far apart they are.
    """
    ks = _keys(keys)
    cols = [ts, tie] + [c for c in fields if c not in (ts, tie)]
    ev = F.struct(*[F.col(c) for c in cols])
    b = bucket if bucket is not None else time_bucket_col(ts, bucket_s)
    base = df.withColumn("_b", b).withColumn("_ev", ev)

    # One row per (key, bucket): its first and last event, then the last event
    # of the previous non-empty bucket and the first of the next one.
    ends = base.groupBy(*_partition(ks)).agg(F.min("_ev").alias("_head"), F.max("_ev").alias("_tail"))
    wb = Window.partitionBy(*ks).orderBy("_b")
    links = ends.select(*_partition(ks), F.lag("_tail").over(wb).alias("_pt"),
                        F.lead("_head").over(wb).alias("_nh"))
    markers = (
        links.where(F.col("_pt").isNotNull()).select(*_partition(ks), F.col("_pt").alias("_ev"),
                                                     F.lit(BEFORE).alias("_kind"))
        .unionByName(links.where(F.col("_nh").isNotNull()).select(
            *_partition(ks), F.col("_nh").alias("_ev"), F.lit(AFTER).alias("_kind")))
    )
    rows = base.withColumn("_kind", F.lit(REAL)).unionByName(markers, allowMissingColumns=True)

    w = Window.partitionBy(*_partition(ks)).orderBy(F.col("_ev")[ts], F.col("_ev")[tie], "_kind")
    # A redelivered copy sorts right after its twin and is dropped.
    distinct = (rows.withColumn("_dup", F.lag(F.col("_ev")[tie]).over(w) == F.col("_ev")[tie])
                .where(F.col("_dup").isNull() | ~F.col("_dup")))
    scanned = distinct.select("*", F.lag("_ev").over(w).alias("_prev"), F.lead("_ev").over(w).alias("_next"))
    return scanned.where(F.col("_kind") == REAL).drop("_b", "_ev", "_kind", "_dup")


def carry(df: DataFrame, keys: str | Sequence[str] | None, value: Column, name: str,
          ts: str = "ts", tie: str = "event_id", bucket: Column | None = None, bucket_s: int = 3600,
          backward: bool = False, include_current: bool = True, dedup: bool = True) -> DataFrame:
    """Carry the nearest non-null ``value`` along each key's ``(ts, tie)`` order.

    Forward (default): each row gets the value of the latest row at or before
    it (strictly before with ``include_current=False``).  Backward: the
    earliest row at or after it.  ``value`` is typically a struct of the row
    that set it.  With ``dedup``, rows sharing ``tie`` count once.
    """
    ks = _keys(keys)
    b = bucket if bucket is not None else time_bucket_col(ts, bucket_s)
    order_key = F.struct(F.col(ts).alias("t"), F.col(tie).alias("i"))
    base = df.withColumn("_b", b).withColumn("_v", value).withColumn("_o", order_key)

    # Per bucket, the value nearest its far edge: the last one for a forward
    # scan, the first one for a backward scan.
    tagged = F.when(F.col("_v").isNotNull(), F.struct(F.col("_o").alias("o"), F.col("_v").alias("v")))
    pick = F.min if backward else F.max
    ends = base.groupBy(*_partition(ks)).agg(pick(tagged).alias("_edge"))
    if backward:
        wb = Window.partitionBy(*ks).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    else:
        wb = Window.partitionBy(*ks).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    links = ends.select(*_partition(ks), F.last(F.col("_edge")["v"], ignorenulls=True).over(wb).alias("_v"))
    markers = links.where(F.col("_v").isNotNull()).select(
        *_partition(ks), "_v", F.lit(AFTER if backward else BEFORE).alias("_kind"))
    rows = base.withColumn("_kind", F.lit(REAL)).unionByName(markers, allowMissingColumns=True)

    direction = (lambda c: F.col(c).desc()) if backward else (lambda c: F.col(c).asc())
    # Markers sort before every real row of the bucket in scan direction.
    first_in_scan = F.when(F.col("_kind") == REAL, 1).otherwise(0)
    w = Window.partitionBy(*_partition(ks)).orderBy(first_in_scan, direction(ts), direction(tie))
    if dedup:
        rows = (rows.withColumn("_dup", (F.col("_kind") == REAL) & (F.lag(F.col(tie)).over(w) == F.col(tie)))
                .where(F.col("_dup").isNull() | ~F.col("_dup")).drop("_dup"))
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    out = rows.withColumn(name, F.last("_v", ignorenulls=True).over(frame))
    return out.where(F.col("_kind") == REAL).drop("_b", "_v", "_o", "_kind")


def running_max_before(df: DataFrame, value: str, name: str, order_col: str = "event_id",
                       chunk: int = 1 << 20) -> DataFrame:
    """Greatest ``value`` among rows with a smaller ``order_col``, over the whole table.

    The table is cut into ranges of ``chunk`` ids; each range is scanned on
    its own and starts from the maximum of all earlier ranges, taken from a
    summary of one row per range.  Rows sharing ``order_col`` count once.
    """
    base = df.withColumn("_b", id_bucket_col(order_col, chunk))
    ends = base.groupBy("_b").agg(F.max(value).alias("_m"))
    wb = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    links = ends.select("_b", F.max("_m").over(wb).alias("_carry"))
    markers = links.where(F.col("_carry").isNotNull()).select("_b", F.col("_carry").alias(value),
                                                              F.lit(BEFORE).alias("_kind"))
    rows = base.withColumn("_kind", F.lit(REAL)).unionByName(markers, allowMissingColumns=True)
    w = Window.partitionBy("_b").orderBy("_kind", order_col)
    rows = (rows.withColumn("_dup", (F.col("_kind") == REAL) & (F.lag(order_col).over(w) == F.col(order_col)))
            .where(F.col("_dup").isNull() | ~F.col("_dup")).drop("_dup"))
    out = rows.withColumn(name, F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    return out.where(F.col("_kind") == REAL).drop("_b", "_kind")


def with_lookbehind(df: DataFrame, ts: str, within_s: int, bucket_s: int, ahead: bool = False) -> DataFrame:
    """Rows tagged with their time bucket ``_b`` plus copies (``_copy`` true) of the
    rows in the last ``within_s`` seconds of each bucket, placed in the next bucket,
    and with ``ahead`` those of its first ``within_s`` seconds, placed in the one before.

    A frame of ``within_s`` seconds over ``(key, _b)`` then sees every row
    it needs; results are kept for real rows only.  ``bucket_s`` must be at
    least ``within_s``.  The input is read once.
    """
    if bucket_s < within_s:
        raise ValueError("bucket_s must be at least within_s")

    def bucket(shift_s: int) -> Column:
        return F.floor((epoch_micros(ts) + F.lit(shift_s * MICROS)) / F.lit(bucket_s * MICROS)).cast("bigint")

    first = bucket(-within_s) if ahead else bucket(0)
    spread = df.withColumn("_home", bucket(0)).withColumn("_b", F.explode(F.sequence(first, bucket(within_s))))
    return spread.withColumn("_copy", F.col("_b") != F.col("_home")).drop("_home")


def close_neighbours(df: DataFrame, keys: str | Sequence[str], fields: Sequence[str], within_s: int,
                     ts: str = "ts", tie: str = "event_id", bucket_s: int = 3600) -> DataFrame:
    """Like ``neighbours``, for neighbours at most ``within_s`` seconds away; farther ones are null.

    Needs no summary of the other buckets, so the input is read and shuffled once.
    """
    ks = _keys(keys)
    event = F.struct(*[F.col(c) for c in [ts, tie] + [c for c in fields if c not in (ts, tie)]])
    rows = with_lookbehind(df, ts, within_s, bucket_s, ahead=True).withColumn("_ev", event)
    w = Window.partitionBy(*_partition(ks)).orderBy(ts, tie)
    distinct = (rows.withColumn("_dup", F.lag(tie).over(w) == F.col(tie))
                .where(F.col("_dup").isNull() | ~F.col("_dup")))
    scanned = distinct.select("*", F.lag("_ev").over(w).alias("_prev"), F.lead("_ev").over(w).alias("_next"))
    for name in ("_prev", "_next"):
        gap = F.abs(epoch_micros(ts) - F.unix_micros(F.col(name)[ts]))
        scanned = scanned.withColumn(name, F.when(gap <= F.lit(within_s * MICROS), F.col(name)))
    return scanned.where(~F.col("_copy")).drop("_b", "_copy", "_ev", "_dup")


def preceding(df: DataFrame, keys: str | Sequence[str], fields: Sequence[str], n: int = 2,
              ts: str = "ts", tie: str = "event_id", bucket_s: int = 3600) -> DataFrame:
    """Each distinct event with the ``n`` events of its key before it: ``_prev1`` (the nearest) to
    ``_prev<n>``, structs as in ``neighbours``, null where there are fewer.

    The summary holds the last ``n`` events of every bucket, cut on both sides of its shuffle.
    """
    ks = _keys(keys)
    event = F.struct(*[F.col(c) for c in [ts, tie] + [c for c in fields if c not in (ts, tie)]])
    base = df.withColumn("_b", time_bucket_col(ts, bucket_s)).withColumn("_ev", event)

    latest = Window.partitionBy(*_partition(ks)).orderBy(F.col(ts).desc(), F.col(tie).desc())
    # A dense rank gives the copies of an event one place.
    tails = (base.withColumn("_place", F.dense_rank().over(latest)).where(F.col("_place") <= n)
             .groupBy(*_partition(ks), ts, tie).agg(F.min("_ev").alias("_ev")))
    along = Window.partitionBy(*ks).orderBy(ts, tie)
    before = F.array(*[F.lag("_ev", i).over(along) for i in range(1, n + 1)])
    entered = F.lag("_b").over(along) != F.col("_b")
    markers = (tails.select(*_partition(ks), before.alias("_before"), entered.alias("_entered")).where("_entered")
               .select(*_partition(ks), F.explode("_before").alias("_ev")).where(F.col("_ev").isNotNull()))
    rows = base.withColumn("_real", F.lit(True)).unionByName(markers, allowMissingColumns=True)

    w = Window.partitionBy(*_partition(ks)).orderBy(F.col("_ev")[ts], F.col("_ev")[tie])
    distinct = (rows.withColumn("_dup", F.lag(F.col("_ev")[tie]).over(w) == F.col("_ev")[tie])
                .where(F.col("_dup").isNull() | ~F.col("_dup")))
    scanned = distinct.select("*", *[F.lag("_ev", i).over(w).alias(f"_prev{i}") for i in range(1, n + 1)])
    return scanned.where(F.col("_real")).drop("_b", "_ev", "_real", "_dup")
