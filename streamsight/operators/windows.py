"""Sliding-window counts and per-window top-N.

Sliding windows are epoch aligned: a window of ``size`` seconds starts at every
multiple of ``slide`` and holds ``start <= ts < end``, so each row falls in
``size / slide`` windows.

When ``slide`` divides ``size`` the counts are built from panes ("No Pane, No
Gain", Li et al., SIGMOD Record 2005): rows are first counted per key and
``slide``-long pane, with a map-side partial aggregate, so a hot key collapses
to one row per pane before any shuffle.  A pane's rows enter the window that
ends with the pane and leave ``size / slide`` windows later.  A running sum over
these changes gives runs of windows with the same count, and only the result is
spread over single windows: nothing is grouped or sorted by window and key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamsight.functions.timefmt import MICROS, epoch_micros


#: How many times as many partitions as usual hold the panes of which windows are made.
PANE_SPLIT = 4


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def pane_counts(df: DataFrame, keys: str | Sequence[str], ts: str, slide_s: int,
                weight: Column | None = None) -> DataFrame:
    """Count rows (or sum ``weight``) per key and epoch-aligned pane of ``slide_s`` seconds."""
    ks = _keys(keys)
    pane = F.floor(epoch_micros(ts) / F.lit(slide_s * MICROS)).cast("bigint")
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(*ks, pane.alias("_pane")).agg(measure.alias("cnt"))


def in_smaller_shares(panes: DataFrame, keys: str | Sequence[str], split: int = PANE_SPLIT) -> DataFrame:
    """``panes`` by key, in ``split`` times as many partitions as the session's shuffles have."""
    return panes.repartition(split * int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions")), *_keys(keys))


def window_runs(panes: DataFrame, keys: str | Sequence[str], fan: int, split: int | None = None) -> DataFrame:
    """Counts of windows of ``fan`` panes: ``*keys, _from, _to, cnt``, for windows that end with the start of pane
    ``_from`` up to, but not including, ``_to``.  ``panes`` has ``*keys, _pane, cnt``; a pane may have several rows.

    A run gives up to ``fan`` rows once it is spread over single windows.  ``split`` keeps a task's share small."""
    ks = _keys(keys)
    if split:
        panes = in_smaller_shares(panes, ks, split)
    enters = F.struct((F.col("_pane") + 1).alias("_from"), F.col("cnt").alias("_change"))
    leaves = F.struct((F.col("_pane") + 1 + fan).alias("_from"), (-F.col("cnt")).alias("_change"))
    along = Window.partitionBy(*ks).orderBy("_from")
    # Equal places share a sum, and all but the last of them give an empty run.
    runs = panes.select(*ks, F.inline(F.array(enters, leaves))).select(
        *ks, "_from", F.lead("_from").over(along).alias("_to"), F.sum("_change").over(along).alias("cnt"))
    return runs.where((F.col("_from") < F.col("_to")) & (F.col("cnt") > 0))


def _each_window(runs: DataFrame, keys: list[str]) -> DataFrame:
    return runs.select(*keys, "cnt", F.explode(F.sequence(F.col("_from"), F.col("_to") - 1)).alias("_end"))


def _pane_time(pane: Column, slide_s: int) -> Column:
    return F.timestamp_micros(pane * F.lit(slide_s * MICROS))


def sliding_counts(df: DataFrame, keys: str | Sequence[str], ts: str = "ts", size_s: int = 3600,
                   slide_s: int = 300) -> DataFrame:
    """Rows per key in every sliding window: ``window_start, window_end, *keys, cnt``.

    Windows with no rows for a key give no row; repeated rows count each time.
    """
    ks = _keys(keys)
    if size_s % slide_s == 0:
        fan = size_s // slide_s
        counts = _each_window(window_runs(pane_counts(df, ks, ts, slide_s), ks, fan, PANE_SPLIT), ks)
        return counts.select(_pane_time(F.col("_end") - fan, slide_s).alias("window_start"),
                             _pane_time(F.col("_end"), slide_s).alias("window_end"), *ks, "cnt")
    windowed = df.groupBy(F.window(ts, f"{size_s} seconds", f"{slide_s} seconds").alias("w"), *ks).count()
    return windowed.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           *ks, F.col("count").alias("cnt"))


def top_n_of_panes(panes: DataFrame, key: str, fan: int, slide_s: int, n: int, due: Column | None = None,
                    split: int | None = None) -> DataFrame:
    """Top ``n`` keys of every window of ``fan`` panes, as ``top_n_per_window`` ranks them, from ``_pane`` counts.
    ``due``, a condition on ``_end``, the pane that begins as a window ends, picks windows; ``split`` is that of ``window_runs``.

    Before ranking, counts that can't be among the first ``n`` of their window are left out.  Keys are dealt into
    groups; the highest counts of the groups belong to different keys, so the ``n``-th of them is reached by ``n``
    keys at least.  That gives one number per window, which every task gets.
    """
    runs = window_runs(panes, key, fan, split)
    best = runs.groupBy("_from", F.pmod(F.xxhash64(key), F.lit(8 * n)).alias("_group")).agg(F.max("cnt").alias("cnt"))
    least = best.groupBy(F.col("_from").alias("_end")).agg(F.get(F.sort_array(F.collect_list("cnt"), asc=False), F.lit(n - 1)).alias("_least"))
    windows = _each_window(runs, [key])
    counts = (windows if due is None else windows.where(due)).join(F.broadcast(least.where(F.col("_least").isNotNull())), "_end", "left")
    high = counts.where(F.col("_least").isNull() | (F.col("cnt") >= F.col("_least")))
    return top_n_per_window(high.select(_pane_time(F.col("_end"), slide_s).alias("window_end"), key, "cnt"), key, n)


def top_n_sliding(df: DataFrame, key: str, ts: str, size_s: int, slide_s: int, n: int) -> DataFrame:
    """Top ``n`` keys by rows of every sliding window: ``window_end, rnk, key, cnt``, ranked as in ``top_n_per_window``."""
    if size_s % slide_s:
        return top_n_per_window(sliding_counts(df, key, ts, size_s, slide_s), key, n)
    return top_n_of_panes(pane_counts(df, key, ts, slide_s), key, size_s // slide_s, slide_s, n, split=PANE_SPLIT)


def tumbling_counts(df: DataFrame, keys: str | Sequence[str], ts: str, size_s: int,
                    start_name: str = "window_start") -> DataFrame:
    """Rows per key in epoch-aligned, disjoint windows of ``size_s`` seconds."""
    ks = _keys(keys)
    counts = pane_counts(df, ks, ts, size_s)
    start = F.timestamp_micros(F.col("_pane") * F.lit(size_s * MICROS))
    return counts.select(start.alias(start_name), *ks, F.col("cnt").cast("bigint").alias("cnt"))


def rank_in_window(df: DataFrame, partition: str | Sequence[str], order: Sequence[Column],
                   name: str = "rnk") -> DataFrame:
    """Number rows from 1 within each partition in ``order``; ties get different numbers."""
    w = Window.partitionBy(*_keys(partition)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_n(df: DataFrame, partition: str | Sequence[str], order: Sequence[Column], n: int,
          name: str = "rnk") -> DataFrame:
    """Keep the first ``n`` rows of each partition in ``order``, numbered 1..n.

    Catalyst plans ``row_number() <= n`` as a WindowGroupLimit on both sides of
    the shuffle, so each map task forwards at most ``n`` rows per partition key.
    """
    ranked = rank_in_window(df, partition, order, name)
    return ranked.where(F.col(name) <= n).withColumn(name, F.col(name).cast("int"))


def top_n_per_window(counts: DataFrame, key: str, n: int, window_col: str = "window_end",
                     count_col: str = "cnt") -> DataFrame:
    """Rank keys of each window by count descending, then key ascending; keep ranks 1..n.

    Columns: ``window_col, rnk, key, cnt``.
    """
    ranked = top_n(counts, window_col, [F.col(count_col).desc(), F.col(key).asc()], n)
    return ranked.select(window_col, "rnk", key, count_col)
