"""Timer-driven operators: scheduled follow-ups and
rising-value alerts, evaluated over event time so results can be replayed.

At equal times, rows are handled before timers; at the end of the input every
pending timer fires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.time import epoch_us, from_us, micros
from eddy.operators.patterns import with_previous
from eddy.operators.running import Running, running
from eddy.operators.scan import KeyedProcessor, ordered_scan


def delayed_followups(df: DataFrame, key: str, ts: str, delay) -> DataFrame:
    """One follow-up per distinct (key, ts + delay); requests for the same key and time collapse."""
    return df.select(F.col(key), from_us(epoch_us(ts) + F.lit(micros(delay))).alias("fire_ts")).distinct()


class _RiseAlert(KeyedProcessor):
    """A rise starts a timer unless one runs; a fall cancels it; expiry alerts.

    ``row`` is ``(key, segment, t, value, seq, segment_end)``; at the end of a
    segment a pending timer fires only if it is due before the next segment's
    first reading (which is a fall and would cancel it).
    """

    def __init__(self, key, duration_us: int):
        super().__init__(key)
        self.duration = duration_us
        self.last = None
        self.due = None
        self.end = None

    def process(self, row):
        t, v, end = int(row[2]), float(row[3]), row[5]
        self.end = None if end is None or end != end else int(end)
        out = []
        if self.due is not None and self.due < t:
            out.append((self.key[0], self.due))
            self.due = None
        if self.last is not None:
            if v > self.last and self.due is None:
                self.due = t + self.duration
            elif v < self.last:
                self.due = None
        self.last = v
        return out

    def finish(self):
        if self.due is not None and (self.end is None or self.due < self.end):
            return [(self.key[0], self.due)]
        return []


def rising_alerts(df: DataFrame, key: str, value: str, duration="1 second", ts: str = "ts", seq: str = "seq",
                  bucket="1 hour") -> DataFrame:
    """Alert when ``value`` rises and does not fall for ``duration``.

    Rows with a null value are skipped.  A reading at exactly the due time is
    handled before the timer.  Output ``key, alert_ts``.

    After a falling reading no timer runs and the state is just that reading,
    so each key's readings are cut at falls into independent segments (found
    with a bucketed ``lag`` and numbered with a bucketed running count); the
    ordered scan is keyed by (key, segment), which spreads a busy key over many
    tasks.  A segment's pending timer fires only if due before the next
    segment's first reading.
    """
    d = df.where(F.col(value).isNotNull()).select(
        F.col(key), epoch_us(ts).alias("_t"), F.col(value).cast("double").alias("_v"), F.col(seq).alias("_s"),
        F.floor(epoch_us(ts) / F.lit(micros(bucket))).cast("long").alias("_b"))
    d = with_previous(d, key, ["_v"], "_t", "_s")
    fall = F.when(F.col("_prev__v").isNotNull() & (F.col("_v") < F.col("_prev__v")), 1).otherwise(0)
    d = running(d.withColumn("_fall", fall).drop("_b", "_prev__v"), "_t", [Running("_seg", "sum", F.col("_fall"))],
                keys=[key], tie=["_s"], bucket_width=micros(bucket))
    starts = d.groupBy(key, "_seg").agg(F.min("_t").alias("_start"))
    starts = starts.select(F.col(key).alias("_k2"), F.col("_seg").alias("_g2"),
                           F.lead("_start").over(Window.partitionBy(key).orderBy("_seg")).alias("_end"))
    d = d.join(starts, (d[key] == starts["_k2"]) & (d["_seg"] == starts["_g2"]), "inner")
    d = d.select(key, "_seg", "_t", "_v", "_s", F.col("_end").cast("string").alias("_end"))
    schema = f"{key} string, _alert long"
    out = ordered_scan(d, [key, "_seg"], ["_t", "_s"], lambda k: _RiseAlert(k, micros(duration)), schema)
    return out.select(key, from_us(F.col("_alert")).alias("alert_ts"))
