"""Streaming jobs: each takes a streaming DataFrame plus output and checkpoint
folders, starts a query and returns it; ``trigger=None`` drains the input
available now and stops (``availableNow``), any other value is a
processing-time interval (the checkpoint is written every trigger).

Readers (``*_result``) turn what a job wrote into the job's result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.time import epoch_us
from eddy.operators.lateness import LATE, ON_TIME
from eddy.operators.running import Running, running
from eddy.streaming.runner import BatchLog, read_log, with_trigger

Parser = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


# ------------------------------------------------------------------ partial aggregates per batch

def parsed_partials(lines: DataFrame, out: str, checkpoint: str, parse: Parser,
                    partial: Callable[[DataFrame], DataFrame], trigger: str | None = None,
                    name: str | None = None) -> StreamingQuery:
    """Parse landed lines batch by batch: rejects go to ``out/quarantine``, and
    ``partial(rows)`` (a partial aggregate of the batch) to ``out/partials``.

    Nothing is dropped for arriving late: every batch's rows enter its partial,
    and readers combine the partials of all batches.
    """

    def derive(batch: DataFrame, _bid: int):
        rows, bad = parse(batch)
        return {"quarantine": bad, "partials": partial(rows)}

    w = lines.writeStream.foreachBatch(BatchLog(out, derive)).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return with_trigger(w, trigger).start()


def parsed_rows(classified: DataFrame, out: str, checkpoint: str, columns: list[str], trigger: str | None = None) -> StreamingQuery:
    """Write classified lines batch by batch, in one pass per batch: valid ones (``columns``)
    under ``out/rows/batch_id=<b>/table=typed``, the others with ``path, line_no, line`` under
    ``.../table=quarantine``."""

    def write(batch: DataFrame, bid: int) -> None:
        keep = list(dict.fromkeys([*columns, "path", "line_no", "line"]))
        tagged = batch.select(*keep, F.when(F.col("valid"), F.lit("typed")).otherwise(F.lit("quarantine")).alias("table"))
        tagged.write.mode("overwrite").partitionBy("table").parquet(f"{out}/rows/batch_id={bid}")

    w = classified.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(w, trigger).start()


def parsed_rows_result(spark: SparkSession, out: str, schema: str, table: str = "typed") -> DataFrame:
    """The ``typed`` rows (or the ``quarantine``) written by ``parsed_rows``, all batches."""
    rows = read_log(spark, f"{out}/rows", f"{schema}, table string")
    return rows.where(F.col("table") == F.lit(table)).drop("table", "batch_id")


def summed(spark: SparkSession, out: str, keys: list[str], schema: str, value: str = "cnt") -> DataFrame:
    """Sum the per-batch partial counts of a ``parsed_partials`` or ``sql_partials`` job."""
    parts = read_log(spark, f"{out}/partials", schema)
    return parts.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))


def sql_partials(stream: DataFrame, view: str, sql: str, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Run ``sql`` over every micro-batch exposed as temporary view ``view``; each
    batch's result is one partial in ``out/partials``."""

    def derive(batch: DataFrame, _bid: int):
        batch.createOrReplaceTempView(view)
        return {"partials": batch.sparkSession.sql(sql)}

    w = stream.writeStream.foreachBatch(BatchLog(out, derive)).option("checkpointLocation", checkpoint)
    return with_trigger(w, trigger).start()


# ------------------------------------------------------------------ state-store aggregations

def updated_counts(stream: DataFrame, keys: list[str], out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Running count per key kept in the state store; each batch's updated totals
    (update output mode) are written to ``out/updates``.  No event time is
    involved, so nothing is ever dropped as late."""
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
    w = (counts.writeStream.outputMode("update")
         .foreachBatch(BatchLog(out, lambda b, _i: {"updates": b}))
         .option("checkpointLocation", checkpoint))
    return with_trigger(w, trigger).start()


def latest_counts(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    """The newest total per key from the ``updates`` log (totals only grow)."""
    ups = read_log(spark, f"{out}/updates", schema)
    return ups.groupBy(*keys).agg(F.max_by("cnt", "batch_id").alias("cnt"))


# ------------------------------------------------------------------ lateness across batches

def late_split_stream(rows: DataFrame, out: str, checkpoint: str, ts: str = "ts", order: str = "seq",
                      trigger: str | None = None) -> StreamingQuery:
    """Tag rows ``on_time``/``late`` against the arrival watermark, across micro-batches.

    Batch ``b`` reads only what earlier batches stored (``out/marks``: their
    largest event time and ``order`` value), so a replay of ``b`` recomputes
    the same tags and overwrites its own output.  Rows arrive in ``order``
    across batches; a copy of an already tagged row (same ``order`` value,
    delivered again in a later batch) takes the status its original got.
    """
    mark_schema = "max_us long, max_seq long"
    row_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields) + ", status string"

    def derive(batch: DataFrame, bid: int):
        spark = batch.sparkSession
        marks = read_log(spark, f"{out}/marks", mark_schema).where(F.col("batch_id") < bid)
        before, before_seq = marks.agg(F.max("max_us"), F.max("max_seq")).first()
        fresh, repeats = batch, None
        if before_seq is not None:
            seen = batch.where(F.col(order) <= F.lit(before_seq))
            if not seen.isEmpty():
                logged = (read_log(spark, f"{out}/rows", row_schema).where(F.col("batch_id") < bid)
                          .select(order, "status").dropDuplicates([order]))
                repeats = seen.join(logged, order, "inner").select(*batch.columns, "status")
                fresh = batch.join(repeats.select(order).distinct(), order, "left_anti")
        d = running(fresh, order, [Running("_m", "max", epoch_us(ts))], strict=True)
        prev = F.lit(before).cast("long")
        wm = F.when(F.col("_m").isNull() & prev.isNull(), F.lit(None)).otherwise(F.greatest(F.col("_m"), prev)) - F.lit(1000)
        tagged = d.withColumn("status", F.when(wm.isNotNull() & (epoch_us(ts) < wm), F.lit(LATE)).otherwise(F.lit(ON_TIME))).drop("_m")
        if repeats is not None:
            tagged = tagged.unionByName(repeats)
        mark = batch.agg(F.max(epoch_us(ts)).alias("max_us"), F.max(order).alias("max_seq")).select(
            F.greatest("max_us", prev).alias("max_us"),
            F.greatest("max_seq", F.lit(before_seq).cast("long")).alias("max_seq"))
        return {"rows": tagged, "marks": mark}

    w = rows.writeStream.foreachBatch(BatchLog(out, derive)).option("checkpointLocation", checkpoint)
    return with_trigger(w, trigger).start()


# ------------------------------------------------------------------ changelogs

def changelog_from_snapshots(prev: DataFrame, new: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Changelog rows turning ``prev`` images into ``new`` ones: ``+I`` for a new key,
    ``-U``/``+U`` for a changed one, ``-D`` for a key that disappeared.

    Each snapshot is read once: a branch for every kind of change would compute both anew."""
    p = prev.select(*keys, *[F.col(v).alias(f"_p_{v}") for v in values], F.lit(True).alias("_had"))
    j = new.withColumn("_has", F.lit(True)).join(p, keys, "full_outer")
    changed = F.lit(False)
    for v in values:
        changed = changed | ~F.col(v).eqNullSafe(F.col(f"_p_{v}"))
    ops = (F.when(F.col("_had").isNull(), F.array(F.lit("+I"))).when(F.col("_has").isNull(), F.array(F.lit("-D")))
           .when(changed, F.array(F.lit("-U"), F.lit("+U"))))
    image = lambda v: F.when(F.col("op").isin("-U", "-D"), F.col(f"_p_{v}")).otherwise(F.col(v)).alias(v)
    return j.select("*", F.explode(ops).alias("op")).select("op", *keys, *map(image, values))


def count_changelog(stream: DataFrame, key: str, order: str, out: str, checkpoint: str,
                    trigger: str | None = None) -> StreamingQuery:
    """Per-row changelog of a running count per ``key`` in ``out/rows``: ``+I`` with 1 for a key's
    first row, otherwise ``-U`` with the old and ``+U`` with the new count.

    Within a batch rows count in ``order``; what earlier batches counted is the sum of their
    ``out/totals``.  The running count is bucketed, so one busy key is shared by many tasks."""
    key_type = stream.schema[key].dataType.simpleString()

    def derive(batch: DataFrame, bid: int):
        totals = read_log(batch.sparkSession, f"{out}/totals", f"{key} {key_type}, n long").where(F.col("batch_id") < bid)
        before = totals.groupBy(F.col(key).alias("_key")).agg(F.sum("n").alias("_before"))
        counted = running(batch, order, [Running("_n", "count", F.lit(1))], keys=[key], tie=[order])
        counted = counted.join(before, counted[key].eqNullSafe(before["_key"]), "left")
        n = F.col("_n") + F.coalesce("_before", F.lit(0))
        image = lambda op, cnt: F.struct(F.lit(op).alias("op"), cnt.cast("long").alias("cnt"))
        images = F.when(n == 1, F.array(image("+I", n))).otherwise(F.array(image("-U", n - 1), image("+U", n)))
        rows = counted.select(F.col(order), key, F.explode(images).alias("_c")).select(order, "_c.op", key, "_c.cnt")
        return {"rows": rows, "totals": batch.groupBy(key).agg(F.count(F.lit(1)).alias("n"))}

    w = stream.select(key, order).writeStream.foreachBatch(BatchLog(out, derive)).option("checkpointLocation", checkpoint)
    return with_trigger(w, trigger).start()


def applied_changelog(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The live rows after applying a changelog in batch order (deletes remove the key)."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc(), F.when(F.col("op") == "+U", 0).otherwise(1))
    last = log.where(F.col("op") != "-U").withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return last.where(F.col("op") != "-D").select(*keys, *values)

