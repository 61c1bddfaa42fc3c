"""Window results kept current while a stream runs.

Rows are counted per pane (one slide of a window), and only these counts are logged.
Each micro-batch then works out the windows it must publish.  Those that time has just
completed go to ``completed``, each window once.  Complete ones that a late row changes
go to ``windows``, written whole as a newer version, which replaces the one before.  So a
late row corrects what was published, a replayed batch overwrites its own parts, and only
corrected windows have versions to compare.  Windows that are complete and unchanged are
never read again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.time import epoch_us, from_us, micros
from eddy.operators.windows import pane_counts, windows_from_panes
from eddy.streaming.runner import BatchLog, read_log, with_trigger


@dataclass(frozen=True)
class WindowTable:
    """A result table with rows for every window: counts per ``key``, or what ``publish`` makes of them.

    ``key`` is declared as DDL (``"product_id long"``) and never null.  A window is
    complete once the largest time read reaches its end plus ``delay``; with ``delay=None`` every
    batch publishes all windows it touches.  ``publish`` sees all counts of a window
    (``key, window_start, window_end, cnt``); ``columns`` declares what it adds to them.
    """

    key: str
    size: str
    slide: str
    delay: str | None = None
    publish: Callable[[DataFrame], DataFrame] | None = None
    columns: str = ""

    @property
    def name(self) -> str:
        return self.key.split()[0]

    @property
    def group(self) -> list[str]:
        """What is replaced at once: a window of one key, or a whole window where its keys are compared."""
        return ["window_start"] if self.publish else [self.name, "window_start"]

    @property
    def per(self) -> int:
        return micros(self.size) // micros(self.slide)

    def complete_until(self, last_us: int | None) -> int | None:
        """The last complete window, as a multiple of the slide; ``None`` before there is one."""
        if last_us is None:
            return None
        return (last_us - micros(self.delay) - micros(self.size)) // micros(self.slide)

    def run(self, stream: DataFrame, out: str, checkpoint: str, rows: Callable[[DataFrame], DataFrame] = lambda batch: batch,
            aside: dict[str, Callable[[DataFrame], DataFrame]] | None = None, trigger: str | None = None) -> StreamingQuery:
        """Count ``rows(batch)`` of every batch by their ``ts``; ``aside`` names further outputs of a batch."""

        def derive(batch: DataFrame, bid: int):
            spark = batch.sparkSession
            mark = lambda b: read_log(spark, f"{out}/marks", "last_us long").where(F.col("batch_id") == b).select("last_us")
            last = lambda b: (mark(b).first() or [None])[0]
            marks = lambda: batch.select(F.max(epoch_us("ts")).alias("last_us")).unionByName(mark(bid - 1)).agg(F.max("last_us").alias("last_us"))
            log = lambda: self._panes(spark, out).where(F.col("batch_id") <= bid)
            until = lambda b: self.complete_until(last(b))
            parts = {name: make(batch) for name, make in (aside or {}).items()}
            parts |= {"panes": pane_counts(rows(batch), self.name, "ts", self.slide), "marks": marks}
            if self.delay is not None:
                parts["completed"] = lambda: self._between(log(), until(bid - 1), until(bid))
            return parts | {"windows": lambda: self._changed(log(), bid, until)}

        w = stream.writeStream.foreachBatch(BatchLog(out, derive)).option("checkpointLocation", checkpoint)
        return with_trigger(w, trigger).start()

    def _panes(self, spark: SparkSession, out: str) -> DataFrame:
        return read_log(spark, f"{out}/panes", f"{self.key}, _pane long, _n long")

    def _windows_of(self, panes: DataFrame) -> DataFrame:
        within = F.explode(F.sequence(F.col("_pane") - F.lit(self.per - 1), F.col("_pane"))).alias("_w")
        return panes.select(*self.group[:-1], within)

    def _between(self, log: DataFrame, after: int | None, until: int | None) -> DataFrame:
        """Results of all windows later than ``after``, up to ``until``; ``None`` sets no bound."""
        start = lambda w: from_us(F.lit(w * micros(self.slide)))
        near, within = log.where(F.lit(after is None or after != until)), F.lit(True)
        if not self.publish:
            near = near.where(F.col(self.name).isNotNull())
        if after is not None:
            near, within = near.where(F.col("_pane") > after), F.col("window_start") > start(after)
        if until is not None:
            near, within = near.where(F.col("_pane") < until + self.per), within & (F.col("window_start") <= start(until))
        counts = windows_from_panes(near, self.name, self.size, self.slide, rows=near.count())
        return self._published(counts.where(within))

    def _changed(self, log: DataFrame, bid: int, until: Callable[[int], int | None]) -> DataFrame:
        """Results of the windows with rows in batch ``bid``; with a ``delay``, of those complete before it."""
        panes = log.where(F.col("batch_id") == bid)
        due = self._windows_of(panes)
        if self.delay is not None:
            was = until(bid - 1)
            late = F.lit(False) if was is None else F.col("_pane") < was + self.per
            due = self._windows_of(panes.where(late)).where(F.col("_w") <= F.lit(was))
        due = due.distinct()
        first, last = due.agg(F.min("_w"), F.max("_w")).first()
        near = log.where(F.col("_pane").between(first, last + self.per - 1) if first is not None else F.lit(False))
        held = due.select(*self.group[:-1], F.explode(F.sequence(F.col("_w"), F.col("_w") + F.lit(self.per - 1))).alias("_pane")).distinct()
        near = near.join(held, [*self.group[:-1], "_pane"], "left_semi")
        wanted = due.withColumn("window_start", from_us(F.col("_w") * F.lit(micros(self.slide)))).drop("_w")
        return self._published(windows_from_panes(near, self.name, self.size, self.slide).join(wanted, self.group, "left_semi"))

    def _published(self, counts: DataFrame) -> DataFrame:
        counts = counts.select(self.name, "window_start", "window_end", "cnt")
        return self.publish(counts) if self.publish else counts

    def result(self, spark: SparkSession, out: str, ended: bool = False) -> DataFrame:
        """The newest version of every published window; once the input has ``ended``, of all windows."""
        schema = f"{self.key}, window_start timestamp, window_end timestamp, cnt long" + (f", {self.columns}" if self.columns else "")
        written = read_log(spark, f"{out}/windows", schema)
        newest = F.max("batch_id").over(Window.partitionBy(*self.group))
        found = written.withColumn("_newest", newest).where("batch_id = _newest").drop("batch_id", "_newest")
        if self.delay is None:
            return found
        completed = read_log(spark, f"{out}/completed", schema).drop("batch_id")
        found = completed.join(written.select(*self.group), self.group, "left_anti").select(found.columns).unionByName(found)
        if not ended:
            return found
        until = self.complete_until(read_log(spark, f"{out}/marks", "last_us long").agg(F.max("last_us")).first()[0])
        return found.unionByName(self._between(self._panes(spark, out), until, None).select(found.columns))
