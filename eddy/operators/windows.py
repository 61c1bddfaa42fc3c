"""Time-window aggregations: tumbling, sliding, gapped, session and the two
"early firing" shapes (a result after every row, and a result every step).

Design notes for large inputs:

* Sliding windows are counted per *pane* (the slide) first and only the
  per-pane partial counts are expanded into the ``size / slide`` windows that
  contain them.  The expansion therefore multiplies the number of (key, pane)
  groups, not the number of input rows, and the per-pane count is a partial
  aggregation that Spark combines map-side before the shuffle.  Neighbouring
  panes of a key are brought together first, so the expansion stays in its task.
* Session windows are built in two levels so a hot key does not put all its
  rows into one task: sessions are first cut inside (key, time bucket) groups,
  then the few local sessions of each key are merged across bucket borders.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.time import epoch_us, from_us, micros
from eddy.operators.running import tasks_for

Duration = str | int | timedelta

#: Window sizes of neighbouring windows that one task counts for a key.
SPAN = 8


def _cols(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def with_tumbling_window(df: DataFrame, ts: str, size: Duration) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding ``ts``."""
    s = micros(size)
    start = F.floor(epoch_us(ts) / F.lit(s)).cast("long") * F.lit(s)
    return df.withColumn("window_start", from_us(start)).withColumn("window_end", from_us(start + F.lit(s)))


def tumbling_count(df: DataFrame, keys, ts: str, size: Duration, count: Column | None = None) -> DataFrame:
    """Rows per key and tumbling window; windows without rows emit nothing.

    ``count`` overrides what is counted (for example ``F.count("username")``
    to skip nulls).  Output: ``keys..., window_start, window_end, cnt``.
    """
    k = _cols(keys)
    agg = (count if count is not None else F.count(F.lit(1))).alias("cnt")
    return with_tumbling_window(df, ts, size).groupBy(*k, "window_start", "window_end").agg(agg)


def sliding_count(df: DataFrame, keys, ts: str, size: Duration, slide: Duration) -> DataFrame:
    """Rows per key and sliding window ``[start, start + size)``, ``start`` a multiple of ``slide``.

    When ``size`` is a multiple of ``slide`` the count goes through per-pane
    partial counts (see module notes); otherwise Spark's ``window`` expansion
    is used.  A slide longer than the size is handled by ``gapped_count``.
    """
    k = _cols(keys)
    size_us, slide_us = micros(size), micros(slide)
    if slide_us > size_us:
        return gapped_count(df, k, ts, size, slide)
    if size_us % slide_us:
        w = F.window(F.col(ts), f"{size_us} microseconds", f"{slide_us} microseconds")
        return (
            df.groupBy(*k, w.alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(*k, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")
        )
    return windows_from_panes(pane_counts(df, k, ts, slide), k, size, slide, rows=df.count())


def pane_counts(df: DataFrame, keys, ts: str, slide: Duration, name: str = "_n") -> DataFrame:
    """Rows per key and pane (``_pane`` = epoch us // slide): the partial count behind sliding windows."""
    k = _cols(keys)
    slide_us = micros(slide)
    return df.groupBy(*k, F.floor(epoch_us(ts) / F.lit(slide_us)).cast("long").alias("_pane")).agg(
        F.count(F.lit(1)).alias(name))


def windows_from_panes(panes: DataFrame, keys, size: Duration, slide: Duration, n: str = "_n", rows: int | None = None) -> DataFrame:
    """Sum pane counts (``pane_counts``, possibly several partials per pane) into the
    ``size / slide`` windows that hold each pane: ``keys..., window_start, window_end, cnt``.

    With ``rows``, the most panes there can be, panes are shuffled instead of their
    windows, into tasks of a fixed number of windows.
    """
    k = _cols(keys)
    size_us, slide_us = micros(size), micros(slide)
    if size_us % slide_us:
        raise ValueError("size must be a multiple of slide")
    per = size_us // slide_us
    first, last, together = F.col("_pane") - F.lit(per - 1), F.col("_pane"), []
    if rows is not None:
        width, together = F.lit(SPAN * per), ["_span"]
        span = [F.floor(w / width).cast("long") for w in (first, last)]
        panes = panes.select(*k, "_pane", n, F.explode(F.sequence(*span)).alias("_span"))
        tasks = tasks_for(rows * per)
        panes = panes.repartition(*([tasks] if tasks else []), *k, "_span")
        first, last = F.greatest(first, F.col("_span") * width), F.least(last, (F.col("_span") + 1) * width - 1)
    expanded = panes.select(*k, *together, F.explode(F.sequence(first, last)).alias("_w"), n)
    counts = expanded.groupBy(*k, *together, "_w").agg(F.sum(n).cast("long").alias("cnt"))
    start = F.col("_w") * F.lit(slide_us)
    return counts.select(
        *k, from_us(start).alias("window_start"), from_us(start + F.lit(size_us)).alias("window_end"), "cnt"
    )


def gapped_count(df: DataFrame, keys, ts: str, size: Duration, slide: Duration) -> DataFrame:
    """Windows whose slide exceeds their size: ``[m * slide, m * slide + size)``.

    Rows in the remaining ``slide - size`` of each period belong to no window
    and are filtered out before any shuffle.
    """
    k = _cols(keys)
    size_us, slide_us = micros(size), micros(slide)
    if slide_us <= size_us:
        return sliding_count(df, k, ts, size, slide)
    t = epoch_us(ts)
    start = F.floor(t / F.lit(slide_us)).cast("long") * F.lit(slide_us)
    return (
        df.where(F.pmod(t, F.lit(slide_us)) < F.lit(size_us))
        .groupBy(*k, start.alias("_s"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(*k, from_us(F.col("_s")).alias("window_start"), from_us(F.col("_s") + F.lit(size_us)).alias("window_end"), "cnt")
    )


def session_count(df: DataFrame, key: str, ts: str, gap: Duration, bucket: Duration = "1 hour") -> DataFrame:
    """Sessions per key: rows sorted by ``ts`` stay in one session while each
    is less than ``gap`` after the previous one.

    Output ``key, session_start (first ts), session_end (last ts + gap), cnt``.
    Level one cuts sessions inside (key, bucket) groups; level two merges the
    local sessions of a key whose distance is below ``gap``.
    """
    gap_us, b_us = micros(gap), micros(bucket)
    t = epoch_us(ts)
    d = df.select(F.col(key), t.alias("_t"), F.floor(t / F.lit(b_us)).cast("long").alias("_b"))
    w1 = Window.partitionBy(key, "_b").orderBy("_t")
    d = d.withColumn("_new", F.when(F.col("_t") - F.lag("_t").over(w1) < F.lit(gap_us), 0).otherwise(1))
    d = d.withColumn("_ls", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    local = d.groupBy(key, "_b", "_ls").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    w2 = Window.partitionBy(key).orderBy("_first", "_b")
    local = local.withColumn(
        "_prev_last", F.max("_last").over(w2.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("_new", F.when(F.col("_first") - F.col("_prev_last") < F.lit(gap_us), 0).otherwise(1))
    local = local.withColumn("_sid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return local.groupBy(key, "_sid").agg(
        from_us(F.min("_first")).alias("session_start"),
        from_us(F.max("_last") + F.lit(gap_us)).alias("session_end"),
        F.sum("_n").alias("cnt"),
    ).drop("_sid")


def fire_each_row(df: DataFrame, keys, ts: str, size: Duration, arrival: list[str]) -> DataFrame:
    """A tumbling count re-emitted after every arriving row, plus a final row per window.

    ``arrival`` orders rows within a key and window (the arrival order).  Each
    row gives ``is_final = false`` and the count so far, itself included; each
    (key, window) gives one ``is_final = true`` row with the total and null
    arrival columns.  Partitioned by (key, window), so no group outgrows one
    window's rows.
    """
    k = _cols(keys)
    d = with_tumbling_window(df, ts, size)
    w = Window.partitionBy(*k, "window_start").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, 0)
    per_row = d.select(
        *k, "window_start", "window_end", *arrival, F.count(F.lit(1)).over(w).alias("cnt"), F.lit(False).alias("is_final")
    )
    finals = d.groupBy(*k, "window_start", "window_end").agg(F.count(F.lit(1)).alias("cnt"))
    finals = finals.select(
        *k, "window_start", "window_end", *[F.lit(None).cast(df.schema[a].dataType).alias(a) for a in arrival],
        "cnt", F.lit(True).alias("is_final"),
    )
    return per_row.unionByName(finals)


def fire_periodic(df: DataFrame, key: str, ts: str, order: str, size: Duration, step: Duration) -> DataFrame:
    """Cumulative count per key and tumbling window, emitted at every ``step``.

    The first tick is the first-arriving row's ``ts`` rounded up to the next
    multiple of ``step`` (strictly later); ticks follow every ``step`` while
    before the window end, plus a final tick at ``window_end - 1 ms``.  At each
    tick, ``cnt`` counts the key's rows of that window with ``ts <= tick``.

    Rows are first reduced to counts per (key, window, tick bucket), a partial
    aggregation bounded by the number of ticks, so a hot key never brings its
    raw rows into one task.
    """
    size_us, step_us = micros(size), micros(step)
    t = epoch_us(ts)
    ws = F.floor(t / F.lit(size_us)).cast("long") * F.lit(size_us)
    d = df.select(F.col(key), F.col(order), t.alias("_t"), ws.alias("_ws"))
    last_tick = F.col("_ws") + F.lit(size_us - 1000)
    # smallest tick at or after the row: a step multiple below the end, else the final tick
    up = F.ceil(F.col("_t") / F.lit(step_us)).cast("long") * F.lit(step_us)
    bucket = F.when(up < F.col("_ws") + F.lit(size_us), up).when(F.col("_t") <= last_tick, last_tick)
    counts = d.groupBy(key, "_ws", bucket.alias("_tick")).agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_tick").isNotNull()
    )
    first = d.groupBy(key, "_ws").agg(F.min_by("_t", F.struct(order, "_t")).alias("_t0"))
    first_tick = (F.floor(F.col("_t0") / F.lit(step_us)).cast("long") + F.lit(1)) * F.lit(step_us)
    end_excl = F.col("_ws") + F.lit(size_us)
    steps = F.when(
        first_tick < end_excl,
        F.sequence(first_tick, end_excl - F.lit(1), F.lit(step_us)),
    ).otherwise(F.array().cast("array<bigint>"))
    ticks = first.select(
        key, "_ws", F.explode(F.array_distinct(F.array_union(steps, F.array(F.col("_ws") + F.lit(size_us - 1000))))).alias("_tick")
    ).select(key, "_ws", "_tick", F.lit(0).cast("long").alias("_n"), F.lit(1).alias("_kind"))
    events = counts.select(key, "_ws", "_tick", "_n", F.lit(0).alias("_kind")).unionByName(ticks)
    w = Window.partitionBy(key, "_ws").orderBy("_tick", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        events.withColumn("cnt", F.sum("_n").over(w))
        .where(F.col("_kind") == 1)
        .select(
            key,
            from_us(F.col("_ws")).alias("window_start"),
            from_us(F.col("_ws") + F.lit(size_us)).alias("window_end"),
            from_us(F.col("_tick")).alias("tick_ts"),
            F.col("cnt").cast("long").alias("cnt"),
        )
    )


def session_ids(df: DataFrame, key: str, ts: str, gap: Duration, bucket: Duration = "1 hour") -> DataFrame:
    """Add ``_sid``: the start (epoch us) of the row's session within its key.

    Sessions are split where consecutive rows of a key are ``gap`` or more
    apart.  Computed in the same two levels as ``session_count`` (local
    sessions per (key, bucket), merged across bucket borders), so a key with a
    huge share of the rows is still handled by many tasks.
    """
    gap_us, b_us = micros(gap), micros(bucket)
    d = df.withColumn("_si_t", epoch_us(ts)).withColumn("_si_b", F.floor(F.col("_si_t") / F.lit(b_us)).cast("long"))
    w1 = Window.partitionBy(key, "_si_b").orderBy("_si_t")
    d = d.withColumn("_si_new", F.when(F.col("_si_t") - F.lag("_si_t").over(w1) < F.lit(gap_us), 0).otherwise(1))
    d = d.withColumn("_si_ls", F.sum("_si_new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    local = d.groupBy(key, "_si_b", "_si_ls").agg(F.min("_si_t").alias("_si_first"), F.max("_si_t").alias("_si_last"))
    w2 = Window.partitionBy(key).orderBy("_si_first", "_si_b")
    local = local.withColumn("_si_prev", F.max("_si_last").over(w2.rowsBetween(Window.unboundedPreceding, -1)))
    local = local.withColumn("_si_start", F.when(F.col("_si_first") - F.col("_si_prev") < F.lit(gap_us), None)
                             .otherwise(F.col("_si_first")))
    local = local.withColumn("_sid", F.last("_si_start", ignorenulls=True).over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    ids = local.select(F.col(key).alias("_sk"), F.col("_si_b").alias("_sb"), F.col("_si_ls").alias("_sl"), "_sid")
    j = d.join(ids, (d[key] == ids["_sk"]) & (d["_si_b"] == ids["_sb"]) & (d["_si_ls"] == ids["_sl"]), "inner")
    return j.drop("_sk", "_sb", "_sl", "_si_t", "_si_b", "_si_new", "_si_ls")
