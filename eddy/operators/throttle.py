"""Statistics of a feed, emitted a fixed time after the first row since the last emission.

Each emission decides when the next one can start, which is a chain over the whole
feed.  It is cut into spans of time: whatever timer runs when a span begins, it is due
within one interval, so the chain can enter the span only at one of its first few rows.
A *jump table* says for each of these where the chain leaves the span.  Tables of
spans combine into tables of longer spans the same way, and the walk over the longest
ones is short.  From there the entries of all spans follow, and each span gives its
emissions by itself, for any number of rows by the same plan.

The statistics are split likewise, into those within a span and the totals before it,
so a late row changes the numbers of later spans without touching their rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.time import epoch_us, from_us
from eddy.session import checkpoint_root

SPAN = 60  # intervals in a span
LONG = 100  # spans in a long one

SUMS = {"max_n": F.max, "min_n": F.min, "sum_n": F.sum, "cnt": F.sum}


def span_of(time: Column, interval_us: int) -> Column:
    return F.floor(time / F.lit(SPAN * interval_us)).cast("long")


def rows_by_time(df: DataFrame, value: str, interval_us: int, ts: str = "ts") -> DataFrame:
    """``span, start`` (the row's time) and the statistics of ``value`` at each time."""
    v = F.col(value).cast("long")
    times = df.groupBy(epoch_us(ts).alias("start")).agg(F.max(v).alias("max_n"), F.min(v).alias("min_n"), F.sum(v).alias("sum_n"), F.count(v).alias("cnt"))
    return times.select(span_of(F.col("start"), interval_us).alias("span"), "start", *SUMS)


def combined(parts: DataFrame, *keys: str) -> DataFrame:
    """One row per ``keys`` of partial statistics."""
    return parts.groupBy(*keys).agg(*(f(c).alias(c) for c, f in SUMS.items()))


def _timers(times: DataFrame, interval_us: int) -> DataFrame:
    return times.select("span", "start", (F.col("start") + interval_us).alias("due"))


def jump_tables(timers: DataFrame, width_us: int, interval_us: int) -> DataFrame:
    """For the rows at which a chain may enter each ``span``: when the last timer started within it is due."""

    def table(span: pd.DataFrame) -> pd.DataFrame:
        span = span.sort_values("start")
        start, due = span["start"].to_numpy(), span["due"].to_numpy()
        following = np.searchsorted(start, due, side="right")
        last = np.where(following < len(start), following, np.arange(len(start)))
        while (further := last[last]).tolist() != last.tolist():
            last = further
        entered = np.searchsorted(start, span["span"].iloc[0] * width_us + interval_us, side="right") + 1
        return pd.DataFrame({"span": span["span"].to_numpy()[:entered], "start": start[:entered], "due": due[last[:entered]]})

    return timers.groupBy("span").applyInPandas(table, "span long, start long, due long")


def chained(timers: DataFrame, entries: DataFrame) -> DataFrame:
    """``start, due`` of the timers that really start in each span, given its ``entry``."""

    def walk(span: pd.DataFrame) -> pd.DataFrame:
        span = span.sort_values("start")
        start, due = span["start"].to_numpy(), span["due"].to_numpy()
        following = np.searchsorted(start, due, side="right").tolist()
        at, visited = int(np.searchsorted(start, span["entry"].iloc[0])), []
        while at < len(start):
            visited.append(at)
            at = following[at]
        return pd.DataFrame({"start": start[visited], "due": due[visited]})

    return timers.join(entries, "span").groupBy("span").applyInPandas(walk, "start long, due long")


def span_entries(tables: DataFrame, interval_us: int) -> DataFrame:
    """``span, entry``: the first timer that starts in each span, from the spans' jump tables."""
    long_us = LONG * SPAN * interval_us
    grouped = tables.select(F.floor(F.col("start") / F.lit(long_us)).cast("long").alias("span"), "start", "due")
    top = jump_tables(grouped, long_us, interval_us).withColumn("span", F.lit(0).cast("long"))
    first = tables.agg(F.min("start").alias("entry")).where("entry IS NOT NULL").select(F.lit(0).cast("long").alias("span"), "entry")
    entries = lambda visited, width: visited.select(F.floor(F.col("start") / F.lit(width)).cast("long").alias("span"), F.col("start").alias("entry"))
    return entries(chained(grouped, entries(chained(top, first), long_us)), SPAN * interval_us)


def emissions_within(times: DataFrame, entries: DataFrame, interval_us: int) -> DataFrame:
    """``span, emit`` and the statistics of the span's rows up to each emission."""
    emits = chained(_timers(times, interval_us), entries).select(span_of(F.col("due"), interval_us).alias("span"), F.col("due").alias("emit"))
    nothing = [F.lit(None).cast("long").alias(c) for c in SUMS]
    both = times.select("span", F.col("start").alias("_at"), F.lit(None).cast("long").alias("emit"), *SUMS).unionByName(
        emits.select("span", F.col("emit").alias("_at"), "emit", *nothing))
    # rows at exactly an emission's time count before it
    so_far = Window.partitionBy("span").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.select("span", "emit", *(f(c).over(so_far).alias(c) for c, f in SUMS.items())).where("emit IS NOT NULL")


def with_totals(emissions: DataFrame, totals: DataFrame) -> DataFrame:
    """The emissions' statistics over all rows so far, from the ``totals`` of every span."""
    nothing = [F.lit(None).cast("long").alias(c) for c in SUMS]
    spans = combined(totals.select("span", *SUMS).unionByName(emissions.select("span", *nothing).distinct()), "span")
    before = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)  # one row per span
    spans = spans.select("span", *(f(c).over(before).alias(f"_{c}") for c, f in SUMS.items()))
    both = {"max_n": F.greatest("max_n", "_max_n"), "min_n": F.least("min_n", "_min_n"),
            **{c: F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0)) for c in ("sum_n", "cnt")}}
    found = emissions.join(spans, "span").select(from_us(F.col("emit")).alias("emit_ts"), *(e.alias(c) for c, e in both.items()))
    return found.select("emit_ts", F.col("max_n").cast("int"), F.col("min_n").cast("int"), "sum_n", "cnt", F.expr("sum_n div nullif(cnt, 0)").alias("avg_n"))


def throttled_stats(df: DataFrame, value: str, interval_us: int, ts: str = "ts") -> DataFrame:
    """``emit_ts, max_n, min_n, sum_n, cnt, avg_n`` of all rows up to each emission.

    A timer starts at the first row after the last one fired and fires ``interval_us``
    later; rows at exactly that time still count.  Totals never reset, null values only
    start timers, and the end of the input fires a pending timer.
    """
    checkpoint_root(df.sparkSession)
    times = rows_by_time(df, value, interval_us, ts).checkpoint()
    tables = jump_tables(_timers(times, interval_us), SPAN * interval_us, interval_us).checkpoint()
    return with_totals(emissions_within(times, span_entries(tables, interval_us), interval_us), combined(times, "span"))
