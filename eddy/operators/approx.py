"""Approximate and pruned aggregates for inputs too large for exact counting.

``approx_distinct_per_window`` builds one HyperLogLog sketch per window.
Sketches are partial aggregates: each task sketches its rows, only sketches
cross the shuffle, and they can be stored and merged later (hourly sketches
roll up to days with ``hll_union_agg``).  With ``lg_k = 14`` the relative
standard error is about 0.8 %, and small sets are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.time import epoch_us, from_us, micros
from eddy.operators.ranking import top_n, top_n_by_count
from eddy.operators.windows import windows_from_panes
from eddy.session import checkpoint_root


def distinct_sketches(df: DataFrame, item: str, ts: str, size="1 hour", lg_k: int = 14) -> DataFrame:
    """One HLL sketch of ``item`` per tumbling window: ``window_start, window_end, sketch``."""
    s = micros(size)
    w = F.floor(epoch_us(ts) / F.lit(s)).cast("long")
    return df.groupBy(w.alias("_w")).agg(F.hll_sketch_agg(F.col(item), lg_k).alias("sketch")).select(
        from_us(F.col("_w") * F.lit(s)).alias("window_start"), from_us((F.col("_w") + 1) * F.lit(s)).alias("window_end"),
        "sketch",
    )


def approx_distinct_per_window(df: DataFrame, item: str, ts: str, size="1 hour", lg_k: int = 14) -> DataFrame:
    """Estimated distinct ``item`` per window: ``window_start, window_end, uv_estimate``."""
    return distinct_sketches(df, item, ts, size, lg_k).select(
        "window_start", "window_end", F.hll_sketch_estimate("sketch").cast("double").alias("uv_estimate")
    )


def pruned_top_n(df: DataFrame, item: str, ts: str, size="1 hour", slide="5 minutes", n: int = 3,
                 candidates_per_pane: int = 20) -> DataFrame:
    """Top ``n`` items per sliding window, counting only items that lead some pane.

    Rows are counted per (item, pane) -- the slide -- with map-side partial
    aggregation.  Each pane keeps its ``candidates_per_pane`` largest items, and
    only those are expanded into the windows that contain the pane.  An item
    that is no candidate in a window's panes has at most ``bound`` = the sum of
    the panes' K-th largest counts; where the window's n-th candidate count is
    not strictly above ``bound`` the window is counted exactly instead.  So the
    ranking is always the exact one, while the expansion and the ranking touch
    only ``K`` items per pane for windows that pass the check.

    Output ``window_start, window_end, rank, item, cnt_estimate``.
    """
    size_us, slide_us = micros(size), micros(slide)
    if size_us % slide_us:
        raise ValueError("size must be a multiple of slide")
    per = size_us // slide_us
    # pane counts feed five branches below; materialise them once in the shared checkpoint folder
    checkpoint_root(df.sparkSession)
    panes = df.groupBy(item, F.floor(epoch_us(ts) / F.lit(slide_us)).cast("long").alias("_p")).agg(
        F.count(F.lit(1)).alias("_n")).checkpoint()
    by_pane = Window.partitionBy("_p").orderBy(F.col("_n").desc(), F.col(item).cast("string"))
    ranked = panes.withColumn("_r", F.row_number().over(by_pane))
    kth = ranked.where(F.col("_r") == candidates_per_pane).select("_p", F.col("_n").alias("_kth"))
    cand_panes = ranked.where(F.col("_r") <= candidates_per_pane)

    widest = panes.groupBy("_p").agg(F.count(F.lit(1)).alias("_c")).agg(F.max("_c")).first()[0]
    if widest is None or widest <= candidates_per_pane:
        # every item of every pane is a candidate: pruning cannot remove anything, count exactly
        exact_counts = windows_from_panes(panes.withColumnRenamed("_p", "_pane"), [item], size, slide)
        ranked_all = top_n_by_count(exact_counts, ["window_start"], item, n)
        return ranked_all.select("window_start", "window_end", "rank", item, F.col("cnt").cast("double").alias("cnt_estimate"))

    def windows_of(d):
        return d.withColumn("_w", F.explode(F.sequence(F.col("_p") - F.lit(per - 1), F.col("_p"))))

    pairs = windows_of(cand_panes.select(item, "_p")).select("_w", item).distinct()
    leaders = panes.join(cand_panes.select(item).distinct(), item, "left_semi")
    counts = windows_of(leaders).join(pairs, ["_w", item], "left_semi").groupBy("_w", item).agg(
        F.sum("_n").alias("cnt"))
    bound = windows_of(panes.select("_p").distinct().join(kth, "_p", "left")).groupBy("_w").agg(
        F.sum(F.coalesce("_kth", F.lit(0))).alias("_bound"))
    nth = top_n(counts, ["_w"], [F.col("cnt").desc(), F.col(item).cast("string")], n, "_r").groupBy("_w").agg(
        F.min("cnt").alias("_nth"), F.count(F.lit(1)).alias("_k"))
    checked = bound.join(nth, "_w", "left")
    safe = checked.where((F.col("_k") == n) & (F.col("_nth") > F.col("_bound"))).select("_w")
    unsafe = checked.join(safe, "_w", "left_anti").select("_w")
    unsafe_panes = unsafe.select(F.explode(F.sequence(F.col("_w"), F.col("_w") + F.lit(per - 1))).alias("_p")).distinct()
    exact = (windows_of(panes.join(unsafe_panes, "_p", "left_semi")).join(unsafe, "_w", "left_semi")
             .groupBy("_w", item).agg(F.sum("_n").alias("cnt")))
    chosen = counts.join(safe, "_w", "left_semi").unionByName(exact)
    top = top_n(chosen, ["_w"], [F.col("cnt").desc(), F.col(item).cast("string")], n, "rank")
    return top.select(
        from_us(F.col("_w") * F.lit(slide_us)).alias("window_start"),
        from_us(F.col("_w") * F.lit(slide_us) + F.lit(size_us)).alias("window_end"),
        "rank", item, F.col("cnt").cast("double").alias("cnt_estimate"),
    )
