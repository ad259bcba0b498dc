"""Text leaderboards: one block of text per window from a ranked table.

The block is built with array and string expressions over at most ``n`` rows
per window, so it stays a JVM-side aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamsight.functions.timefmt import format_time, time_offset

# Leaderboard layout of the original reports: a rule of 36 '=' signs, the time
# label, and per-rank labels for the key and the count.
RULE = "=" * 36
TIME_LABEL = "时间: "
ITEM_LABELS = ("商品 ID=", "浏览量=")
URL_LABELS = ("URL=", "流量=")


def leaderboard_report(ranked: DataFrame, key: str, labels: tuple[str, str] = ITEM_LABELS,
                       label_offset_ms: int = 0, window_col: str = "window_end",
                       rank_col: str = "rnk", count_col: str = "cnt") -> DataFrame:
    """``window_end, report`` with one text block per window of ``ranked``.

    The block is the rule, the time line (window end shifted by
    ``label_offset_ms``), one ``No<rank>:  <key label><key>  <count label><count>``
    line per rank in rank order, the rule, and an empty line.
    """
    key_label, count_label = labels
    line = F.concat(
        F.lit("No"), F.col(rank_col).cast("string"), F.lit(":  "),
        F.lit(key_label), F.col(key).cast("string"), F.lit("  "),
        F.lit(count_label), F.col(count_col).cast("string"),
    )
    per_window = ranked.groupBy(window_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("t")))).alias("_lines")
    )
    stamp = format_time(time_offset(F.col(window_col), label_offset_ms))
    report = F.concat(
        F.lit(RULE + "\n" + TIME_LABEL), stamp, F.lit("\n"),
        F.array_join(F.transform("_lines", lambda x: x["t"]), "\n"), F.lit("\n"),
        F.lit(RULE + "\n\n"),
    )
    return per_window.select(window_col, report.alias("report"))
