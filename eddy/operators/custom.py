"""Hooks for user code that no built-in expression covers.

* ``map_with_setup``: a function over Arrow batches with set-up and
  tear-down once per task (``mapInPandas``).
* ``window_aggregate``: a user-defined *incremental* aggregate (create, add,
  merge, result) per key and window.  Accumulators are built per task first
  and only the accumulators are shuffled and merged, the way Spark's own
  partial aggregation works, so a hot key costs one accumulator per task.
* ``window_apply``: a function that sees all rows of one key and window
  (the ``applyInPandas`` call shape, run over sorted partitions); a group is
  bounded by what one window holds.
* ``keyed_fold``: a stateful fold over each key's rows in order (an ordered
  per-key scan, no per-group frame).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eddy.functions.time import epoch_us, from_us, micros
from eddy.operators.scan import KeyedProcessor, grouped_scan, ordered_scan


def map_with_setup(df: DataFrame, setup: Callable[[int], Any], fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
                   schema: StructType | str, teardown: Callable[[Any], None] | None = None) -> DataFrame:
    """Apply ``fn(resource, batch)`` to every Arrow batch of a task.

    ``setup(partition_id)`` runs once before the task's first batch and
    ``teardown(resource)`` once after its last, also when ``fn`` fails.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        resource = setup(ctx.partitionId() if ctx else 0)
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            if teardown is not None:
                teardown(resource)

    return df.mapInPandas(run, schema)


class IncrementalAggregate:
    """A user-defined aggregate in four parts; accumulators must pickle."""

    def create(self) -> Any:
        raise NotImplementedError

    def add(self, acc: Any, row: tuple) -> Any:
        raise NotImplementedError

    def merge(self, a: Any, b: Any) -> Any:
        raise NotImplementedError

    def result(self, acc: Any) -> tuple:
        raise NotImplementedError


def window_aggregate(df: DataFrame, keys: list[str], ts: str, size, agg: IncrementalAggregate, inputs: list[str],
                     result_schema: str) -> DataFrame:
    """Run ``agg`` per (keys, tumbling window of ``size``); adds ``window_start``/``window_end``.

    ``inputs`` are the columns handed to ``agg.add`` as a tuple.
    ``result_schema`` is the DDL of the fields ``agg.result`` returns.
    """
    s = micros(size)
    d = df.select(*keys, F.floor(epoch_us(ts) / F.lit(s)).cast("long").alias("_w"), *inputs)
    nk = len(keys)
    key_types = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)
    partial_schema = f"{key_types}, _w long, _acc binary"

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}
        for pdf in batches:
            for row in pdf.itertuples(index=False, name=None):
                g = row[: nk + 1]
                acc = accs.get(g)
                if acc is None:
                    acc = agg.create()
                accs[g] = agg.add(acc, row[nk + 1:])
        if accs:
            yield pd.DataFrame([(*g, pickle.dumps(a)) for g, a in accs.items()],
                               columns=[*keys, "_w", "_acc"], dtype=object)

    parts = d.mapInPandas(partial, partial_schema)
    out_fields = StructType.fromDDL(result_schema).fieldNames()
    final_schema = f"{key_types}, _w long, {result_schema}"

    merged = ordered_scan(parts, [*keys, "_w"], [], lambda k: _Merge(k, agg), final_schema)
    return merged.select(
        *keys, from_us(F.col("_w") * F.lit(s)).alias("window_start"), from_us((F.col("_w") + 1) * F.lit(s)).alias("window_end"),
        *out_fields,
    )


def window_apply(df: DataFrame, keys: list[str], ts: str, size, fn: Callable[[tuple, pd.DataFrame], pd.DataFrame],
                 schema: str) -> DataFrame:
    """Call ``fn((keys..., window_start_us), rows)`` once per key and tumbling window.

    ``fn`` returns any number of rows of ``schema``.  Groups are cut from
    sorted partitions (``grouped_scan``); one group is one key's rows in one
    window, so its size is bounded by the window length.
    """
    s = micros(size)
    d = df.withColumn("_w", F.floor(epoch_us(ts) / F.lit(s)).cast("long") * F.lit(s))

    return grouped_scan(d, [*keys, "_w"], [ts], fn, schema, hidden=["_w"])


class _Merge(KeyedProcessor):
    """Merges the per-task accumulators of one group and emits its result."""

    def __init__(self, key, agg: IncrementalAggregate):
        super().__init__(key)
        self.agg = agg
        self.acc = None

    def process(self, row):
        a = pickle.loads(row[-1])
        self.acc = a if self.acc is None else self.agg.merge(self.acc, a)
        return ()

    def finish(self):
        return [(*self.key, *self.agg.result(self.acc))]


class _Fold(KeyedProcessor):
    def __init__(self, key, init: Callable[[], Any], step: Callable[[Any, tuple], tuple[Any, list[tuple]]]):
        super().__init__(key)
        self.state = init()
        self.step = step

    def process(self, row):
        self.state, out = self.step(self.state, row)
        return out


def keyed_fold(df: DataFrame, keys: list[str], order: list[str], init: Callable[[], Any],
               step: Callable[[Any, tuple], tuple[Any, list[tuple]]], schema: str) -> DataFrame:
    """Fold each key's rows in ``order`` through ``step(state, row) -> (state, rows_out)``.

    ``row`` is a plain tuple in ``df``'s column order; emitted rows follow
    ``schema``.  State starts as ``init()`` for every key.
    """
    return ordered_scan(df, keys, order, lambda k: _Fold(k, init, step), schema)
