"""Ordered per-key scans for recurrences that no window expression states.

Some results depend on a sequential state machine with timers (a timer that a
later row can cancel, a one-to-one matcher with replacement).  For those the
rows are hash-partitioned by key and sorted inside each partition by
``(key, order...)`` -- Spark's external sort spills, so a large key does not
have to fit in memory -- and one Python function walks each partition's rows
in Arrow batches, carrying only the current key's small state.  There is no
per-group pandas frame and no collection of a group into one list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class KeyedProcessor:
    """Handles the rows of one key in order; subclasses override the hooks.

    ``process(row)`` receives a plain tuple in the input's column order;
    ``process`` and ``finish()`` return iterables of output tuples in the order
    of the output schema's fields.
    """

    def __init__(self, key: tuple):
        self.key = key

    def process(self, row: Any) -> Iterable[tuple]:
        return ()

    def finish(self) -> Iterable[tuple]:
        return ()


def _shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle width, given explicitly so that adaptive execution
    does not merge the Python-heavy stage into a few tasks."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_scan(df: DataFrame, keys: list[str], order: list[str], processor: Callable[[tuple], KeyedProcessor],
                 schema: StructType | str, partitions: int | None = None, columns: list[str] | None = None) -> DataFrame:
    """Run ``processor`` over each key's rows in ``order``; returns its output rows.

    ``processor(key)`` builds the state holder of a new key.  Rows of one key
    are contiguous after the sort, so state never outlives its key.
    ``columns`` limits what is handed to Python (the sort may use more);
    nullable integers are best passed as strings, since pandas would turn them
    into floats.
    """
    if not keys:
        raise ValueError("ordered_scan needs at least one key column")
    parts = df.repartition(partitions or _shuffle_partitions(df), *keys)
    parts = parts.sortWithinPartitions(*keys, *order)
    if columns is not None:
        parts = parts.select(*columns)
        df = df.select(*columns)
    out_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = out_schema.fieldNames()
    cols = df.columns
    key_idx = [cols.index(k) for k in keys]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key = None
        proc = None
        for pdf in batches:
            out: list[tuple] = []
            for row in pdf.itertuples(index=False, name=None):
                k = tuple(row[i] for i in key_idx)
                if k != current_key:
                    if proc is not None:
                        out.extend(proc.finish())
                    proc = processor(k)
                    current_key = k
                out.extend(proc.process(row))
            if out:
                yield pd.DataFrame(out, columns=names, dtype=object)
        if proc is not None:
            tail = list(proc.finish())
            if tail:
                yield pd.DataFrame(tail, columns=names, dtype=object)

    return parts.mapInPandas(run, out_schema)


def grouped_scan(df: DataFrame, keys: list[str], order: list[str],
                 fn: Callable[[tuple, pd.DataFrame], pd.DataFrame | None], schema: StructType | str,
                 partitions: int | None = None, hidden: list[str] | None = None) -> DataFrame:
    """Call ``fn(key, rows)`` once per key with all of that key's rows as one pandas frame.

    The same call shape as ``groupBy(keys).applyInPandas`` but without a separate
    Arrow round trip per group: rows are hash-partitioned by key and sorted, each
    Arrow batch is cut at key changes, and pieces of a group that straddle
    batches are joined before ``fn`` runs.  A group must fit in memory.
    ``hidden`` columns take part in grouping but are not handed to ``fn``.
    """
    if not keys:
        raise ValueError("grouped_scan needs at least one key column")
    parts = df.repartition(partitions or _shuffle_partitions(df), *keys)
    parts = parts.sortWithinPartitions(*keys, *order)
    out_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = out_schema.fieldNames()

    def emit(key, pieces):
        group = pieces[0] if len(pieces) == 1 else pd.concat(pieces, ignore_index=True)
        res = fn(key, group.reset_index(drop=True))
        return res if res is not None and len(res) else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending_key, pending = None, []
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            kv = [pdf[k].to_numpy() for k in keys]
            if hidden:
                pdf = pdf.drop(columns=hidden)
            change = np.zeros(n, dtype=bool)
            change[0] = True
            for arr in kv:
                change[1:] |= arr[1:] != arr[:-1]
            bounds = np.flatnonzero(change).tolist() + [n]
            outs = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                key = tuple(arr[a] for arr in kv)
                if pending and key != pending_key:
                    r = emit(pending_key, pending)
                    if r is not None:
                        outs.append(r)
                    pending = []
                if not pending:
                    pending_key = key
                pending.append(pdf.iloc[a:b])
                if b < n:
                    r = emit(pending_key, pending)
                    if r is not None:
                        outs.append(r)
                    pending = []
            if outs:
                yield pd.concat(outs, ignore_index=True)[names]
        if pending:
            r = emit(pending_key, pending)
            if r is not None:
                yield r[names]

    return parts.mapInPandas(run, out_schema)
