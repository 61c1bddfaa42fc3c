"""Irregular events as values over time: even series and numbers of open intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.time import epoch_us, from_us, micros
from eddy.operators.patterns import with_next
from eddy.operators.running import Running, running


def _sum(column: str):
    return F.sum(column).cast("long")


def even_series(readings: DataFrame, key: str, value: str, step, ts: str = "ts", order: str = "seq", bucket="1 hour") -> DataFrame:
    """``key, step_start, readings, avg, min, max`` for every step from a key's first reading to its last.

    A value holds until the key's next reading, the last one to the end of its
    step; of readings at the same time only the one with the largest ``order``
    holds.  The average weighs each value by the time it held within the step.
    A busy key is cut into buckets of time, so its readings spread over tasks.
    """
    step_us = micros(step)
    floor = lambda t: t - F.pmod(t, F.lit(step_us))
    held = (
        readings.select(key, epoch_us(ts).alias("_t"), F.struct(order, value).alias("_v"))
        .groupBy(key, "_t").agg(F.max("_v").alias("_v"), F.count("*").alias("_n"))
        .select(key, "_t", F.col(f"_v.{value}").alias("_v"), "_n", F.floor(F.col("_t") / micros(bucket)).alias("_b"))
    )
    held = with_next(held, key, ["_t"], 1, ts="_t", seq="_n")
    held = held.withColumn("_end", F.coalesce("_next1__t", floor(F.col("_t")) + step_us))
    parts = held.select(key, "_t", "_end", "_v", "_n", F.explode(F.sequence(floor(F.col("_t")), floor(F.col("_end") - 1), F.lit(step_us))).alias("_s"))
    time = F.least("_end", F.col("_s") + step_us) - F.greatest("_t", "_s")
    return parts.groupBy(key, "_s").agg(
        F.sum(F.when(F.col("_t") >= F.col("_s"), F.col("_n")).otherwise(0)).alias("readings"),
        (F.sum(F.col("_v") * time) / F.sum(time)).alias("avg"), F.min("_v").alias("min"), F.max("_v").alias("max"),
    ).withColumn("_s", from_us(F.col("_s"))).withColumnRenamed("_s", "step_start")


def peak_open(intervals: DataFrame, start: str, end: str, size) -> DataFrame:
    """``window_start, window_end, peak, peak_ts``: the most intervals ``[start, end)`` open at once in each window.

    ``peak_ts`` is the earliest instant with that number.  Windows in which
    nothing is open give no row.  Openings and closings are summed per instant,
    then added up over time bucket by bucket, never in a single task.
    """
    size_us = micros(size)
    spans = intervals.select(epoch_us(start).alias("_from"), epoch_us(end).alias("_to"))
    first = F.col("_from") - F.pmod("_from", F.lit(size_us)) + size_us
    # a change of nothing at each window's start carries the number open there into the window
    carried = F.when(first < F.col("_to"), F.sequence(first, F.col("_to") - 1, F.lit(size_us))).otherwise(F.array().cast("array<bigint>"))
    changes = spans.select(F.explode(F.concat(
        F.array(F.struct(F.col("_from").alias("_t"), F.lit(1).alias("_n")), F.struct(F.col("_to").alias("_t"), F.lit(-1).alias("_n"))),
        F.transform(carried, lambda t: F.struct(t.alias("_t"), F.lit(0).alias("_n"))))).alias("_c")).select("_c._t", "_c._n")
    level = running(changes.groupBy("_t").agg(_sum("_n").alias("_n")), "_t", [Running("_open", "sum", F.col("_n"))], bucket_width=size_us)
    peaks = level.groupBy((F.col("_t") - F.pmod("_t", F.lit(size_us))).alias("_w")).agg(F.max(F.struct("_open", (-F.col("_t")).alias("_at"))).alias("_p"))
    return peaks.where("_p._open > 0").select(
        from_us(F.col("_w")).alias("window_start"), from_us(F.col("_w") + size_us).alias("window_end"),
        F.col("_p._open").cast("long").alias("peak"), from_us(-F.col("_p._at")).alias("peak_ts"))
