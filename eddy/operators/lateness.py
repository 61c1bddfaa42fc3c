"""Event-time watermarks and late data over a recorded arrival order.

In a stream, the watermark when a row arrives is the largest event time seen
before it, minus the tolerated disorder, minus one millisecond.  Over a table
with an arrival column (``seq``) the same value is a running maximum over all
rows with a smaller ``seq`` -- across every key -- which
``eddy.operators.running`` computes in parallel buckets instead of one task.
Rows are then tagged, never dropped: late rows become a side output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.time import epoch_us, from_us, micros
from eddy.operators.running import Running, running, tasks_for
from eddy.operators.windows import with_tumbling_window

ON_TIME, LATE = "on_time", "late"


def with_arrival_watermark(df: DataFrame, ts: str = "ts", order: str = "seq", delay="0 seconds",
                           bucket_width: int | None = None, name: str = "wm") -> DataFrame:
    """Add ``name``: max ``ts`` over rows with smaller ``order`` minus ``delay`` minus 1 ms (null for the first rows)."""
    d = running(df, order, [Running("_max_before", "max", epoch_us(ts))], strict=True, bucket_width=bucket_width)
    return d.withColumn(name, from_us(F.col("_max_before") - F.lit(micros(delay) + 1000))).drop("_max_before")


def tag_late_rows(df: DataFrame, ts: str = "ts", order: str = "seq", delay="0 seconds",
                  bucket_width: int | None = None, status: str = "status") -> DataFrame:
    """``status`` is ``late`` when ``ts`` is strictly below the arrival watermark, else ``on_time``."""
    d = with_arrival_watermark(df, ts, order, delay, bucket_width, "_wm")
    late = F.col("_wm").isNotNull() & (F.col(ts) < F.col("_wm"))
    return d.withColumn(status, F.when(late, F.lit(LATE)).otherwise(F.lit(ON_TIME))).drop("_wm")


def window_late_split(df: DataFrame, key: str, size="5 seconds", ts: str = "ts", order: str = "seq",
                      delay="0 seconds", bucket_width: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Tumbling counts that divert a row only when its window had closed at arrival.

    A window closes when ``window_end - 1 ms`` is at most the watermark.
    Returns ``(counts(key, window_start, window_end, cnt), diverted rows)``.
    """
    d = with_tumbling_window(with_arrival_watermark(df, ts, order, delay, bucket_width, "_wm"), ts, size)
    closed = F.col("_wm").isNotNull() & (epoch_us("window_end") - F.lit(1000) <= epoch_us("_wm"))
    d = d.withColumn("_closed", closed)
    kept, tasks = d.where(~F.col("_closed")), tasks_for(df.count())
    if tasks:
        kept = kept.repartition(tasks, key, "window_start")
    counts = kept.groupBy(key, "window_start", "window_end").agg(F.count(F.lit(1)).alias("cnt"))
    diverted = d.where(F.col("_closed")).drop("_closed", "_wm", "window_start", "window_end")
    return counts, diverted


def allowed_lateness(df: DataFrame, key: str, size="5 seconds", grace="5 seconds", ts: str = "ts",
                     order: str = "seq", delay="0 seconds", bucket_width: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Window counts that stay open ``grace`` past closing.

    With ``c = window_end - 1 ms``: a row is on time if it has no watermark or
    ``c`` exceeds it, a late update if ``c <= wm < c + grace``, too late
    otherwise.  Emits one ``close`` row per window with on-time rows (the
    on-time count) and one ``late`` row per late update, in arrival order, with
    the on-time count plus the late updates so far.  Returns
    ``(emits(key, window_start, window_end, emit, seq, cnt), too_late rows)``.
    """
    d = with_arrival_watermark(df, ts, order, delay, bucket_width, "_wm")
    emits, too_late = counts_with_grace(d, key, size, grace, ts, order, "_wm", tasks_for(df.count()))
    return emits, too_late.drop("_wm")


def counts_with_grace(df: DataFrame, key: str, size="5 seconds", grace="5 seconds", ts: str = "ts", order: str = "seq",
                      wm: str = "wm", tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``allowed_lateness`` over rows that carry the watermark of their arrival in ``wm``, shared by ``tasks`` if given."""
    g = micros(grace)
    d = with_tumbling_window(df, ts, size)
    c = epoch_us("window_end") - F.lit(1000)
    kind = (
        F.when(F.col(wm).isNull() | (c > epoch_us(wm)), F.lit(0))
        .when(c + F.lit(g) > epoch_us(wm), F.lit(1))
        .otherwise(F.lit(2))
    )
    d = d.withColumn("_kind", kind)
    too_late = d.where(F.col("_kind") == 2).drop("_kind", "window_start", "window_end")
    kept = d.where(F.col("_kind") < 2)
    if tasks:
        kept = kept.repartition(tasks, key, "window_start")
    whole = Window.partitionBy(key, "window_start")
    upto = whole.orderBy(order, "_kind").rowsBetween(Window.unboundedPreceding, 0)
    kept = kept.select(
        key, "window_start", "window_end", order, "_kind",
        F.sum(F.when(F.col("_kind") == 0, 1).otherwise(0)).over(whole).alias("_on_time"),
        F.sum(F.when(F.col("_kind") == 1, 1).otherwise(0)).over(upto).alias("_late_so_far"),
    )
    late_rows = kept.where(F.col("_kind") == 1).select(
        key, "window_start", "window_end", F.lit("late").alias("emit"), F.col(order).alias("seq"),
        (F.col("_on_time") + F.col("_late_so_far")).cast("long").alias("cnt"),
    )
    closes = kept.where(F.col("_kind") == 0).groupBy(key, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt")
    ).select(key, "window_start", "window_end", F.lit("close").alias("emit"), F.lit(None).cast("long").alias("seq"), "cnt")
    return closes.unionByName(late_rows), too_late
