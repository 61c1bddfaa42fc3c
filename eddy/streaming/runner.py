"""Running streaming jobs and keeping their outputs exactly once.

``BatchLog`` is the sink most jobs here use: inside ``foreachBatch`` it writes
whatever the job derives from one micro-batch into ``<path>/batch_id=<b>``,
replacing that folder.  A replayed batch (after a crash between the write and
the checkpoint commit) therefore overwrites its own output instead of adding
to it, and Spark's file commit protocol keeps half-written files invisible.
Readers combine the per-batch parts (sum partial counts, take the latest
image), so results never depend on how the input was cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eddy.session import is_folder


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` drains what is available and stops; otherwise a processing-time interval."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def await_done(query: StreamingQuery, trigger: str | None = None) -> StreamingQuery:
    """Wait until the query has read what there is and ends; re-raise its failure.

    A query with a ``trigger`` goes on until it is stopped, so it is returned at once.
    """
    if trigger is not None:
        return query
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def stop_when_read(query: StreamingQuery) -> None:
    """Let a running query commit all input there is at its next triggers, then stop it."""
    query.processAllAvailable()
    query.stop()


class BatchLog:
    """A ``foreachBatch`` function writing ``derive(batch, batch_id)`` to ``<path>/batch_id=<b>``.

    ``derive`` may return one frame or a dict of named frames, each written
    under its own sub-folder (``<path>/<name>/batch_id=<b>``), in order; a
    value may also be a function returning the frame, called once the earlier
    parts are written, so it can read them back instead of recomputing them.
    """

    def __init__(self, path: str, derive: Callable[[DataFrame, int], DataFrame | dict[str, DataFrame]],
                 fmt: str = "parquet"):
        self.path = path.rstrip("/")
        self.derive = derive
        self.fmt = fmt

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.derive(batch, batch_id)
        parts = out if isinstance(out, dict) else {"": out}
        for name, df in parts.items():
            if callable(df):  # built only after the parts before it are written (and can read them)
                df = df()
            df.write.mode("overwrite").format(self.fmt).save(self.part(name, batch_id))

    def part(self, name: str, batch_id: int) -> str:
        """Folder of one named output of one batch."""
        base = f"{self.path}/{name}" if name else self.path
        return f"{base}/batch_id={batch_id}"


def read_log(spark: SparkSession, path: str, schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    """All committed parts of a ``BatchLog`` (with their ``batch_id``); empty if nothing was written."""
    if not is_folder(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], f"{schema}, batch_id int")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(f"{schema}, batch_id int")
    return reader.load(path)
