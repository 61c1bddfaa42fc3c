"""Joins of two event feeds: whole-history, interval, window and as-of control joins.

Interval and as-of joins add a time-bucket column to the equality key.  The
join then pairs only rows that are close in time, so a key with a huge share
of the rows is spread over many (key, bucket) tasks and never produces the
full cross product of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.time import epoch_us, from_us, micros
from eddy.operators.patterns import with_next


def history_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join over the whole history: every pair of rows with equal keys, once."""
    return left.join(right, on=key, how="inner")


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                  lower="-5 seconds", upper="5 seconds", bucket=None) -> DataFrame:
    """Pairs with equal ``key`` and ``left_ts + lower <= right_ts <= left_ts + upper`` (both inclusive).

    ``lower`` and ``upper`` are signed durations such as ``"-5 seconds"``.  Each
    left row is copied into the right-side time buckets its range touches (at
    most two when ``bucket`` is the range width) so that the equality key is
    (key, bucket) and each qualifying pair is found exactly once.
    """
    lo, hi = _signed(lower), _signed(upper)
    if hi < lo:
        raise ValueError("upper bound below lower bound")
    b = micros(bucket) if bucket is not None else max(hi - lo, 1_000_000)
    lt, rt = epoch_us(left_ts), epoch_us(right_ts)
    l2 = left.withColumn(
        "_jb", F.explode(F.sequence(F.floor((lt + F.lit(lo)) / F.lit(b)).cast("long"), F.floor((lt + F.lit(hi)) / F.lit(b)).cast("long")))
    )
    r2 = right.withColumn("_jb", F.floor(rt / F.lit(b)).cast("long")).withColumnRenamed(key, "_jk")
    cond = (
        (l2[key] == r2["_jk"]) & (l2["_jb"] == r2["_jb"])
        & (epoch_us(r2[right_ts]) >= epoch_us(l2[left_ts]) + F.lit(lo))
        & (epoch_us(r2[right_ts]) <= epoch_us(l2[left_ts]) + F.lit(hi))
    )
    return l2.join(r2, cond, "inner").drop("_jb", "_jk")


def _signed(d) -> int:
    if isinstance(d, str) and d.strip().startswith("-"):
        return -micros(d.strip()[1:])
    return micros(d)


def window_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, size="5 seconds") -> DataFrame:
    """Pairs with equal ``key`` whose times fall in the same tumbling window; adds ``window_start``."""
    s = micros(size)
    lw = left.withColumn("_w", F.floor(epoch_us(left_ts) / F.lit(s)).cast("long"))
    rw = right.withColumn("_w", F.floor(epoch_us(right_ts) / F.lit(s)).cast("long"))
    return lw.join(rw, on=[key, "_w"], how="inner").withColumn("window_start", from_us(F.col("_w") * F.lit(s))).drop("_w")


def control_ranges(control: DataFrame, ts: str, order: str, value: str, initial: str = "", bucket="1 day") -> DataFrame:
    """Turn control messages into validity ranges ``[from_us, to_us)`` of the value they set.

    Each message holds from its ``ts`` until the next message (ties by
    ``order``, the later one winning); the last holds forever (``to_us`` null).
    A leading range from the beginning of time carries ``initial``.  The next
    message is found per time bucket and completed across bucket borders
    (``with_next``), so the messages are never ordered in a single task.
    """
    msgs = control.select(F.lit(0).alias("_ck"), F.col(ts).alias("_ts"), F.col(order).alias("_ord"),
                          F.col(value).alias("value"),
                          F.floor(epoch_us(ts) / F.lit(micros(bucket))).cast("long").alias("_b"))
    msgs = with_next(msgs, "_ck", ["_ts"], 1, "_ts", "_ord").select(
        epoch_us("_ts").alias("from_us"), "value", epoch_us("_next1__ts").alias("to_us"))
    first = control.agg(F.min(epoch_us(ts)).alias("to_us")).select(
        F.lit(None).cast("long").alias("from_us"), F.lit(initial).alias("value"), "to_us"
    )
    return msgs.unionByName(first).where(F.col("from_us").isNull() | F.col("to_us").isNull() | (F.col("from_us") < F.col("to_us")))


def as_of_filter(events: DataFrame, control: DataFrame, ev_key: str, ev_ts: str, ctl_ts: str, ctl_order: str,
                 ctl_value: str, initial: str = "", bucket="1 day") -> DataFrame:
    """Keep events whose ``ev_key`` equals the control value in force at the event's time.

    The control value at time t is that of the latest message with ``ts <= t``
    (``initial`` before any).  Ranges are cut into day buckets (their total
    count is the number of messages plus the days spanned) and joined on
    (value, bucket), so each event meets only the ranges of its own day.
    Events with a null key never match.  Repeated events are kept as often as
    they occur.
    """
    b = micros(bucket)
    ranges = control_ranges(control, ctl_ts, ctl_order, ctl_value, initial)
    ev = events.withColumn("_t", epoch_us(ev_ts)).withColumn("_jb", F.floor(F.col("_t") / F.lit(b)).cast("long"))
    span = ev.agg(F.min("_jb").alias("_lo"), F.max("_jb").alias("_hi"))
    lo = F.greatest(F.coalesce(F.floor(F.col("from_us") / F.lit(b)).cast("long"), F.col("_lo")), F.col("_lo"))
    hi = F.least(F.coalesce(F.floor((F.col("to_us") - F.lit(1)) / F.lit(b)).cast("long"), F.col("_hi")), F.col("_hi"))
    r = ranges.crossJoin(F.broadcast(span)).select(
        "value", "from_us", "to_us",
        F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))).alias("_rb"),
    )
    cond = (
        (ev[ev_key] == r["value"]) & (ev["_jb"] == r["_rb"])
        & (r["from_us"].isNull() | (r["from_us"] <= ev["_t"]))
        & (r["to_us"].isNull() | (ev["_t"] < r["to_us"]))
    )
    return ev.join(r, cond, "left_semi").drop("_t", "_jb")
