"""Throttled statistics of a running feed.

The state is a log: statistics per time, the jump table of every span of time, and where
the chain of timers enters each span.  A batch works out anew the spans it brought rows
for and those that the chain now enters elsewhere, and publishes their emissions as a
newer version.  Late rows thus replace the emissions they change, in the spans where
they change them, and reach all later totals when the result is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.time import micros
from eddy.operators import throttle
from eddy.streaming.runner import BatchLog, read_log, with_trigger

SUMS = "max_n long, min_n long, sum_n long, cnt long"
TIMES = f"span long, start long, {SUMS}"


def _newest(log: DataFrame) -> DataFrame:
    """The last version of every span."""
    return log.withColumn("_newest", F.max("batch_id").over(Window.partitionBy("span"))).where("batch_id = _newest").drop("batch_id", "_newest")


def watch_throttled(rows: DataFrame, value: str, out: str, checkpoint: str, interval: str = "10 seconds", trigger: str | None = None) -> StreamingQuery:
    """Keep the statistics of ``value`` current under ``out`` while ``rows`` (with ``ts``) stream in."""
    step = micros(interval)

    def derive(batch: DataFrame, bid: int):
        spark = batch.sparkSession
        log = lambda name, schema: read_log(spark, f"{out}/{name}", schema).where(F.col("batch_id") <= bid)
        of_batch = lambda df, b: df.where(F.col("batch_id") == b).drop("batch_id")
        touched = lambda: of_batch(log("times", TIMES), bid).select("span").distinct()

        def tables() -> DataFrame:
            times = log("times", TIMES).join(touched(), "span", "left_semi").select("span", "start").distinct()
            return throttle.jump_tables(times.withColumn("due", F.col("start") + step), throttle.SPAN * step, step)

        def entries() -> DataFrame:
            return throttle.span_entries(_newest(log("tables", "span long, start long, due long")), step)

        def emissions() -> DataFrame:
            known = log("entries", "span long, entry long")
            now = of_batch(known, bid)
            was = of_batch(known, bid - 1).withColumnRenamed("entry", "_was")
            moved = now.join(was, "span", "full_outer").where("NOT (entry <=> _was)").select("span")
            changed = touched().unionByName(moved).distinct()
            # a timer may fire in the span after the one it started in
            changed = changed.select(F.explode(F.array("span", F.col("span") + 1)).alias("span")).distinct()
            needed = changed.select(F.explode(F.array("span", F.col("span") - 1)).alias("span")).distinct()
            times = throttle.combined(log("times", TIMES).join(needed, "span", "left_semi"), "span", "start")
            found = throttle.emissions_within(times, now, step).join(changed, "span", "left_semi")
            emptied = changed.select("span", *(F.lit(None).cast("long").alias(c) for c in ("emit", *throttle.SUMS)))
            return found.unionByName(emptied)  # a version of every changed span, with or without emissions

        times = throttle.rows_by_time(batch, value, step)
        totals = lambda: of_batch(log("times", TIMES), bid).groupBy("span").agg(
            F.max("start").alias("last"), *(f(c).alias(c) for c, f in throttle.SUMS.items()))
        return {"times": times, "totals": totals, "tables": tables, "entries": entries, "emissions": emissions}

    w = rows.writeStream.foreachBatch(BatchLog(out, derive)).option("checkpointLocation", checkpoint)
    return with_trigger(w, trigger).start()


def throttled(spark: SparkSession, out: str, ended: bool = False) -> DataFrame:
    """The emissions standing now; once the input has ``ended``, also that of a pending timer."""
    totals = read_log(spark, f"{out}/totals", f"span long, last long, {SUMS}")
    found = _newest(read_log(spark, f"{out}/emissions", f"span long, emit long, {SUMS}")).where("emit IS NOT NULL")
    if not ended:
        found = found.join(totals.agg(F.max("last").alias("_now")), F.col("emit") <= F.col("_now")).drop("_now")
    return throttle.with_totals(found, totals)
