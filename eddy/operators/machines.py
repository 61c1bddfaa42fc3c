"""State machines over keyed event streams, driven by a transition table.

What an event does to a key is a map from the state it meets to the state it
leaves, and maps compose: the events of an hour act like one map.  So each (key,
hour) is worked out without knowing the state it starts in, the hours of a key are
composed into the state each of them starts in, and a key that holds a large share
of all events is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from eddy.operators.patterns import DEFAULT_BUCKET, distinct_events


def run_machine(df: DataFrame, key: str, event: str, table: Mapping[tuple[str, str], str], initial: str, unknown: str = "fail",
                ts: str = "ts", seq: str = "seq", bucket=DEFAULT_BUCKET) -> DataFrame:
    """Add ``met`` and ``state``: the state each event met and the one it left, in ``(ts, seq)`` order.

    ``table`` maps ``(state, event)`` to the next state; every key starts in
    ``initial``.  Rows that share ``seq`` are one event.  For a pair that the table
    lacks, ``unknown="fail"`` ends the query with an error naming the pair, while
    ``"stay"`` leaves the state as it was and ``state`` null, so that such events can be
    set aside.  A null event is such a pair too.
    """
    if unknown not in ("fail", "stay"):
        raise ValueError("unknown must be 'fail' or 'stay'")
    states = list(dict.fromkeys([initial, *(s for s, _ in table), *table.values()]))
    events = list(dict.fromkeys(e for _, e in table))
    moves = [[states.index(table.get((s, e), s)) for s in states] for e in events]
    stay = F.array(*(F.lit(k) for k in range(len(states))))
    move = stay
    for name, to in zip(events, moves):
        move = F.when(F.col(event) == F.lit(name), F.array(*map(F.lit, to))).otherwise(move)

    d = distinct_events(df, key, ts, seq, bucket).withColumn("_move", move)
    d = composed(d, [key, "_b"], [ts, seq])
    # what a whole bucket does, then the state in which each bucket of a key starts
    through = F.transform("_before", lambda s: F.get("_move", s))
    buckets = d.groupBy(key, "_b").agg(F.max_by(through, F.struct(ts, seq)).alias("_move"))
    buckets = composed(buckets, [key], ["_b"]).select(F.col(key).alias("_key"), F.col("_b").alias("_bucket"), F.get("_before", F.lit(0)).alias("_start"))
    d = d.join(buckets, d[key].eqNullSafe(buckets["_key"]) & (d["_b"] == buckets["_bucket"]))

    names = F.array(*map(F.lit, states))
    d = d.withColumn("met", F.get(names, F.get("_before", F.col("_start"))))
    known = F.lit(False)
    for (state, name) in table:
        known = known | ((F.col("met") == F.lit(state)) & (F.col(event) == F.lit(name)))
    met = F.concat(F.lit("no transition from state '"), F.col("met"), F.lit("' on event '"), F.coalesce(event, F.lit("null")), F.lit("'"))
    missing = F.raise_error(met).cast("string") if unknown == "fail" else F.lit(None).cast("string")
    state = F.when(F.coalesce(known, F.lit(False)), F.get(names, F.get("_move", F.get("_before", F.col("_start"))))).otherwise(missing)
    return d.withColumn("state", state).drop("_b", "_move", "_before", "_key", "_bucket", "_start")


def composed(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add ``_before``: the maps ``_move`` of a group's earlier rows, composed in ``order``.

    A map is an array that holds at ``s`` the state that ``s`` turns into.
    """
    ordered = df.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    place, move = ordered.columns.index("_place"), ordered.columns.index("_move")
    schema = StructType([*(f for f in ordered.schema.fields if f.name != "_place"), StructField("_before", ArrayType(IntegerType()))])

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for batch in batches:
            places = batch.column(place).to_numpy()
            if not len(places):
                continue
            moves = batch.column(move).flatten().to_numpy().reshape(len(places), -1)
            rows = np.arange(len(places))
            first = np.maximum.accumulate(np.where(places == 1, rows, 0))  # of the row's group in this batch
            through, step = moves.copy(), 1
            while step <= (rows - first).max():
                more = rows[rows - first >= step]
                through[more] = np.take_along_axis(through[more], through[more - step], 1)
                step *= 2
            if places[0] > 1:  # the group began in an earlier batch
                through[first == 0] = through[first == 0][:, carried]
            before = np.empty_like(through)
            before[1:] = through[:-1]
            before[places == 1] = np.arange(moves.shape[1])
            if places[0] > 1:
                before[0] = carried
            carried = through[-1].copy()
            column = pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1) * moves.shape[1], pa.int32()), pa.array(before.ravel(), pa.int32()))
            kept = [c for k, c in enumerate(batch.columns) if k != place]
            yield pa.record_batch([*kept, column], names=schema.fieldNames())

    return ordered.mapInArrow(compose, schema)
