"""Running (prefix) aggregates that stay parallel for global and hot keys.

A running value over an arrival order, such as the largest timestamp seen so
far across all keys, is naturally written as a window ordered by ``seq`` with
no partition -- which moves every row into one task.  Instead:

1. the order column is cut into buckets (``bucket_width`` consecutive values),
2. each (key, bucket) is aggregated to one summary row (partial aggregation),
3. an exclusive prefix over the buckets of each key is taken on that small
   summary table,
4. the summary is joined back on (key, bucket) -- Spark broadcasts it when its
   measured size is small and shuffles otherwise -- and a window partitioned by
   (key, bucket) finishes the prefix inside each bucket.

Only ``sum``, ``count``, ``max`` and ``min`` are needed here; all four combine
associatively across buckets.  ``max`` and ``min`` also work on structs,
which is how "the latest value" is carried (max of ``struct(order, value)``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a bucket and of a task.  Both are fixed, so more rows make more tasks, not larger ones.
BUCKET_ROWS = 1 << 16
TASK_ROWS = 1 << 19

_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``out = fn(expr)`` over the rows so far."""

    out: str
    fn: str
    expr: Column


def tasks_for(rows: int) -> int | None:
    """Tasks that share ``rows``; none for few rows, whose number of tasks is left to Spark.

    Spark sizes tasks by their compressed bytes.  Ordered numbers and times shrink to a few
    bytes a row, so that a task of its choice may hold tens of millions of rows to sort.
    """
    return -(-rows // TASK_ROWS) if rows > TASK_ROWS else None


def auto_buckets(df: DataFrame, order: str) -> tuple[int, int | None]:
    """The bucket width over the order column, and the number of tasks (``tasks_for``).

    Reads only the row count, ``min`` and ``max`` of the column (answered from Parquet
    footers when aggregate push-down is on).  There are at least four buckets per core,
    none narrower than a few thousand values.
    """
    rows, lo, hi = df.agg(F.count("*"), F.min(order), F.max(order)).first()
    if lo is None:
        return BUCKET_ROWS, None
    buckets = max(4 * df.sparkSession.sparkContext.defaultParallelism, rows // BUCKET_ROWS)
    return max(4096, -(-(int(hi) - int(lo) + 1) // buckets)), tasks_for(rows)


def running(df: DataFrame, order: str, specs: list[Running], keys: list[str] | tuple = (),
            strict: bool = False, bucket_width: int | None = None, tie: list[str] | None = None) -> DataFrame:
    """Add running aggregates over an integral order column.

    ``strict=False`` aggregates the rows whose order value is at most the
    row's own (rows sharing an order value see each other); ``strict=True``
    only the rows with a smaller order value.  With ``tie`` the frame is a row
    frame ordered by ``[order] + tie`` instead (the order must then be unique).
    Keys may be null; a null key is its own group.  Without ``bucket_width``
    buckets and tasks are measured from the table.
    """
    width, tasks = (bucket_width, None) if bucket_width else auto_buckets(df, order)
    keys = list(keys)
    d = df.withColumn("_rb", F.floor(F.col(order) / F.lit(width)).cast("long"))
    d = d.select("*", *[s.expr.alias(f"_rv{i}") for i, s in enumerate(specs)])
    summary = d.groupBy(*keys, "_rb").agg(*[_AGG[s.fn](f"_rv{i}").alias(f"_rt{i}") for i, s in enumerate(specs)])
    before = Window.partitionBy(*keys).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *[F.col(k).alias(f"_rk{j}") for j, k in enumerate(keys)], F.col("_rb").alias("_rb2"),
        *[_AGG["sum" if s.fn == "count" else s.fn](f"_rt{i}").over(before).alias(f"_rp{i}") for i, s in enumerate(specs)],
    )
    if tasks and not keys:
        summary = F.broadcast(summary)  # a row for each bucket
    cond = [d["_rb"] == summary["_rb2"]] + [d[k].eqNullSafe(summary[f"_rk{j}"]) for j, k in enumerate(keys)]
    j = d.join(summary, cond, "inner").drop("_rb2", *[f"_rk{j}" for j in range(len(keys))])
    if tasks:
        j = j.repartition(tasks, *keys, "_rb")
    inner = Window.partitionBy(*keys, "_rb")
    if tie:
        inner = inner.orderBy(order, *tie).rowsBetween(Window.unboundedPreceding, -1 if strict else 0)
    else:
        inner = inner.orderBy(order).rangeBetween(Window.unboundedPreceding, -1 if strict else 0)
    outs = []
    for i, s in enumerate(specs):
        local = _AGG[s.fn](f"_rv{i}").over(inner)
        prev = F.col(f"_rp{i}")
        if s.fn in ("sum", "count"):
            both_null = local.isNull() & prev.isNull()
            zero = F.lit(0)
            val = F.when(both_null, F.lit(0) if s.fn == "count" else F.lit(None)).otherwise(
                F.coalesce(local, zero) + F.coalesce(prev, zero)
            )
            if s.fn == "count":
                val = val.cast("long")
        elif s.fn == "max":
            val = F.greatest(local, prev)
        else:
            val = F.least(local, prev)
        outs.append(val.alias(s.out))
    added = {"_rb"} | {f"_rv{i}" for i in range(len(specs))} | {f"_rp{i}" for i in range(len(specs))}
    rest = [c for c in j.columns if c not in added]
    return j.select(*rest, *outs)
