"""Keyed detectors over streams whose rows may arrive in any order.

Every micro-batch is logged, then what it may change is judged anew: the batch
operator runs over the events around the new ones, with and without them, and the
difference is committed as changes (``+1`` a row that now holds, ``-1`` one that no
longer does).  Events in order only ever add rows; a late event takes back what it
disproves, however late it is.  The log is the state that a restarted job continues
from, and a replayed batch overwrites its own parts.

How much lies "around" an event depends on the detector: events a fixed time away,
those of the same window, or all up to a *cut*, an event from which on nothing
depends on what came before it (a successful login resets the count of failures, a
long pause ends a session).  A batch first reads a short time around its events and
goes further only for keys without a cut there, so its cost follows the new events,
not the length of a key's history.

Spark's operators do the detection, so a busy key is split over tasks as in
batch jobs, and no state value or Python object holds a key's events.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.time import epoch_us, floor_us, micros
from eddy.session import checkpoint_root
from eddy.streaming.runner import BatchLog, read_log, with_trigger

#: What the batches up to one have read: the span of their event times and their largest arrival position.
MARKS = "first_us long, last_us long, arrived long"


def revised(events: DataFrame, key: str, detect: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
            reach: str | None = None, window: str | None = None, cut: Callable[[WindowSpec], Column] | None = None,
            ts: str = "ts", seq: str | None = "seq", due: str | None = None,
            prepare: Callable[[DataFrame, DataFrame, DataFrame], DataFrame] | None = None, prepared: str = "",
            aside: dict[str, Callable[[DataFrame], DataFrame]] | None = None, trigger: str | None = None) -> StreamingQuery:
    """Keep ``detect(all events so far)`` current under ``out/changes`` while ``events`` stream in.

    ``detect`` must treat each ``key`` by itself.  Name how far an event's influence goes:

    * ``reach``: it changes only rows that depend on events at most that far away;
    * ``window``: only rows of its own aligned window of that length;
    * ``cut``: only rows up to the next event for which ``cut(w)`` is true, ``w`` being
      the key's events in order of ``ts`` and ``seq``.

    Without any of them a batch reads its keys' whole history.

    With ``due``, changes are also published under ``out/emitted``, each as soon as some
    event's time has reached its ``due`` column: a wait or window counts once it is over.

    ``prepare(batch, marks, earlier)`` may add columns (``prepared``, as DDL) that depend on
    what earlier batches read.  ``aside`` names further outputs, made of each batch's own rows.  The returned query runs until stopped if a ``trigger`` is given.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in events.schema.fields) + (f", {prepared}" if prepared else "")
    detected: list[str] = []

    def derive(batch: DataFrame, bid: int):
        spark = batch.sparkSession
        before = marks_until(spark, out, bid - 1)

        def marks() -> DataFrame:
            new = read_log(spark, f"{out}/events", schema).where(F.col("batch_id") == bid)
            new = new.agg(F.min(epoch_us(ts)).alias("first_us"), F.max(epoch_us(ts)).alias("last_us"),
                          (F.max(seq).cast("long") if seq else F.lit(None).cast("long")).alias("arrived"))
            return before.unionByName(new).agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), F.max("arrived").alias("arrived"))

        def changes() -> DataFrame:
            log = read_log(spark, f"{out}/events", schema).where(F.col("batch_id") <= bid)
            new = log.where(F.col("batch_id") == bid)
            if bid == 0:
                found = detect(new.drop("batch_id")).withColumn("change", F.lit(1))
            else:
                history = _around(log, new, key, ts, seq, reach, window, cut, marks_until(spark, out, bid))
                found = detect(history.drop("batch_id")).withColumn("change", F.lit(1)).unionByName(
                    detect(history.where(F.col("batch_id") < bid).drop("batch_id")).withColumn("change", F.lit(-1)))
            columns = [c for c in found.columns if c != "change"]
            found = found.groupBy(*columns).agg(F.sum("change").alias("change")).where("change <> 0")
            detected[:] = [f"{f.name} {f.dataType.simpleString()}" for f in found.schema.fields]
            return found

        def emitted() -> DataFrame:
            """Changes of this batch that are due, and earlier ones that have become due since."""
            was, now = (marks_until(spark, out, b).first() for b in (bid - 1, bid))
            reached = lambda row: F.timestamp_micros(F.lit(row.last_us if row and row.last_us is not None else -(1 << 61)).cast("long"))
            log = read_log(spark, f"{out}/changes", ", ".join(detected)).where(F.col(due) <= reached(now))
            ready = log.where((F.col("batch_id") == bid) | ((F.col("batch_id") < bid) & (F.col(due) > reached(was))))
            columns = [c for c in ready.columns if c not in ("change", "batch_id")]
            return ready.groupBy(*columns).agg(F.sum("change").alias("change")).where("change <> 0")

        if prepare:
            batch = prepare(batch, before, read_log(spark, f"{out}/events", schema).where(F.col("batch_id") < bid))
        own = lambda make: lambda: make(read_log(spark, f"{out}/events", schema).where(F.col("batch_id") == bid).drop("batch_id"))
        parts = {"events": batch, "marks": marks, **{name: own(make) for name, make in (aside or {}).items()}, "changes": changes}
        return {**parts, "emitted": emitted} if due else parts

    w = events.writeStream.foreachBatch(BatchLog(out, derive)).option("checkpointLocation", checkpoint)
    return with_trigger(w, trigger).start()


def marks_until(spark: SparkSession, out: str, bid: int) -> DataFrame:
    """The marks as of batch ``bid``; no row before the first batch."""
    return read_log(spark, f"{out}/marks", MARKS).where(F.col("batch_id") == bid).drop("batch_id")


def _around(log: DataFrame, new: DataFrame, key: str, ts: str, seq: str | None, reach: str | None, window: str | None,
            cut: Callable[[WindowSpec], Column] | None, marks: DataFrame) -> DataFrame:
    """The events on whose outcome the new ones bear, and those that outcome depends on."""
    touched = new.select(F.col(key).alias("_touched")).distinct()
    if cut is not None:
        return _between_cuts(log, new, key, ts, seq, cut, marks)
    if reach is None and window is None:
        return log.join(touched, log[key].eqNullSafe(touched["_touched"]), "left_semi")
    span = new.agg(F.min(epoch_us(ts)), F.max(epoch_us(ts))).first()
    if span[0] is None:
        return new
    if window is not None:
        size = micros(window)
        start = floor_us(ts, size)
        touched = new.select(F.col(key).alias("_touched"), start.alias("_window")).distinct()
        near = _within(log, ts, span[0] // size * size, span[1] // size * size + size)
        return near.join(touched, near[key].eqNullSafe(touched["_touched"]) & (floor_us(ts, size) == touched["_window"]), "left_semi")
    near = _within(log, ts, span[0] - micros(reach), span[1] + micros(reach))
    return near.join(touched, near[key].eqNullSafe(touched["_touched"]), "left_semi")


def _within(log: DataFrame, ts: str, lo: int, hi: int) -> DataFrame:
    return log.where(F.col(ts).between(F.timestamp_micros(F.lit(lo).cast("long")), F.timestamp_micros(F.lit(hi).cast("long"))))


def _between_cuts(log: DataFrame, new: DataFrame, key: str, ts: str, seq: str | None, cut: Callable[[WindowSpec], Column],
                  marks: DataFrame, first_reach: int = 3_600_000_000) -> DataFrame:
    """Events of the new ones' keys from the last cut before them to the first one after them.

    Both cuts and the events before them are old, so they cut with and without the new ones.
    """
    checkpoint_root(log.sparkSession)
    earliest, latest, _ = marks.first()
    by_key = Window.partitionBy(key).orderBy(ts, *([seq] if seq else []))
    unsettled = new.groupBy(F.col(key).alias("_key")).agg(F.min(epoch_us(ts)).alias("_lo"), F.max(epoch_us(ts)).alias("_hi")).checkpoint()
    settled, reach = [], first_reach
    while True:
        span = unsettled.agg(F.min("_lo"), F.max("_hi")).first()
        if span[0] is None:
            break
        near = _within(log, ts, span[0] - reach, span[1] + reach)
        near = near.join(unsettled, near[key].eqNullSafe(unsettled["_key"]) & epoch_us(ts).between(F.col("_lo") - reach, F.col("_hi") + reach))
        near = near.withColumn("_before", epoch_us(F.lag(ts).over(by_key))).withColumn("_cut", cut(by_key)).withColumn("_at", epoch_us(ts))
        cuts = near.where(F.col("_cut") & (F.col("_before") < F.col("_at"))).groupBy(F.col("_key").alias("_cut_key")).agg(
            F.max(F.when(F.col("_at") < F.col("_lo"), F.col("_at"))).alias("_from"),
            F.min(F.when(F.col("_before") > F.col("_hi"), F.col("_at"))).alias("_to"))
        found = unsettled.join(cuts, unsettled["_key"].eqNullSafe(cuts["_cut_key"]), "left").select(
            "_key", "_lo", "_hi",
            F.coalesce("_from", F.when(F.col("_lo") - reach <= earliest, F.lit(earliest))).alias("_from"),
            F.coalesce("_to", F.when(F.col("_hi") + reach >= latest, F.lit(latest))).alias("_to")).checkpoint()
        done = F.col("_from").isNotNull() & F.col("_to").isNotNull()
        settled.append(found.where(done).select("_key", "_from", "_to"))
        unsettled, reach = found.where(~done).select("_key", "_lo", "_hi"), 16 * reach
    if not settled:
        return new
    extents = settled[0]
    for more in settled[1:]:
        extents = extents.unionByName(more)
    span = extents.agg(F.min("_from"), F.max("_to")).first()
    near = _within(log, ts, *span)
    return near.join(extents, near[key].eqNullSafe(extents["_key"]) & epoch_us(ts).between(F.col("_from"), F.col("_to")), "left_semi")


def standing(spark: SparkSession, out: str, schema: str, ended: bool = True) -> DataFrame:
    """The rows that hold after all changes committed so far.

    While the input has not ``ended``, only what was published as due.
    """
    changes = read_log(spark, f"{out}/{'changes' if ended else 'emitted'}", f"{schema}, change long")
    columns = [c for c in changes.columns if c not in ("change", "batch_id")]
    rows = changes.groupBy(*columns).agg(F.sum("change").alias("_n")).where("_n > 0")
    return rows.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_n")))).select(*columns)
