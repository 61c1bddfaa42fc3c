"""Jobs over the counter feed (``int_stream``): running values, histories,
sharding, throttled statistics and per-task mapping."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.aggregates import running_stats as _running_stats
from eddy.operators.aggregates import running_sum as _running_sum
from eddy.operators.aggregates import sorted_history as _sorted_history
from eddy.operators.custom import map_with_setup as _map_with_setup
from eddy.operators.layout import write_shards
from eddy.operators.throttle import throttled_stats as _throttled_stats
from eddy.session import work_path
from eddy.sources.tables import read_table


def counters(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "int_stream")


def running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per key ``n % 3``, the running sum of ``n`` in arrival order, one row per input row."""
    d = counters(spark, folder)
    out = _running_sum(d, (F.col("n") % 3).cast("int"), "n", "seq")
    return out.select("seq", "key", "running_sum")


RUNNING_SUM_SQL = """
SELECT seq, CAST(n % 3 AS INTEGER) AS key,
       sum(n) OVER (PARTITION BY n % 3 ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
FROM int_stream
"""


def running_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Running max, min, sum, count and integer average of ``n`` over all rows so far."""
    d = counters(spark, folder)
    out = _running_stats(d, "n", "seq")
    return out.select("seq", "max_n", "min_n", "sum_n", "cnt", "avg_n")


RUNNING_STATS_SQL = """
WITH r AS (SELECT seq,
       max(n) OVER w AS max_n, min(n) OVER w AS min_n, sum(n) OVER w AS sum_n, count(n) OVER w AS cnt
FROM int_stream WINDOW w AS (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, max_n, min_n, CAST(sum_n AS BIGINT) AS sum_n, cnt, CAST(sum_n // cnt AS BIGINT) AS avg_n FROM r
"""


def sorted_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per parity, all values of ``n`` ascending with duplicates."""
    return _sorted_history(counters(spark, folder), (F.col("n") % 2).cast("int"), "n", "parity")


SORTED_HISTORY_SQL = "SELECT CAST(n % 2 AS INTEGER) AS parity, list_sort(list(n)) AS vals FROM int_stream GROUP BY 1"


def partition_by_rule(spark: SparkSession, folder: str, shards: int = 4) -> DataFrame:
    """Write the feed as ``shards`` shards chosen by ``n % 3`` and report rows and ``sum(n)`` per shard."""
    path = work_path(spark, "int_shards")
    write_shards(counters(spark, folder), path, shards, F.col("n") % 3)
    written = spark.read.parquet(path)
    per_shard = written.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("n").cast("long")).alias("total_n"))
    all_shards = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    return all_shards.join(per_shard, "shard", "left").select(
        "shard", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("total_n", F.lit(0)).cast("long").alias("total_n"),
    )


PARTITION_BY_RULE_SQL = """
SELECT CAST(s AS INTEGER) AS shard, count(n) AS rows, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_n
FROM range(4) r(s) LEFT JOIN int_stream ON n % 3 = s GROUP BY s
"""


def throttled_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Running statistics emitted 10 s after the first row since the previous emission."""
    return _throttled_stats(counters(spark, folder), "n", 10_000_000)


THROTTLED_STATS_SQL = """
WITH RECURSIVE t AS (SELECT DISTINCT epoch_us(ts) AS t FROM int_stream),
chain(e) AS (
  SELECT min(t) + 10000000 FROM t
  UNION ALL
  SELECT (SELECT min(t.t) FROM t WHERE t.t > chain.e) + 10000000 FROM chain
  WHERE EXISTS (SELECT 1 FROM t WHERE t.t > chain.e))
SELECT make_timestamp(e) AS emit_ts, max(n) AS max_n, min(n) AS min_n, CAST(sum(n) AS BIGINT) AS sum_n,
       count(n) AS cnt, CAST(sum(n) // count(n) AS BIGINT) AS avg_n
FROM chain JOIN int_stream ON epoch_us(ts) <= e WHERE e IS NOT NULL GROUP BY e
"""


class _TaskLabel:
    """State opened once per task: the task's partition id, process and a row counter."""

    def __init__(self, partition_id: int):
        self.partition_id = partition_id
        self.pid = os.getpid()
        self.rows = 0


def _open(partition_id: int) -> _TaskLabel:
    return _TaskLabel(partition_id)


def _label(state: _TaskLabel, pdf: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({
        "seq": pdf["seq"], "n": pdf["n"], "n_squared": pdf["n"].astype("int64") ** 2,
        "task_id": state.partition_id,
        "row_in_task": range(state.rows + 1, state.rows + 1 + len(pdf)),
    })
    state.rows += len(pdf)
    return out


def _close(state: _TaskLabel) -> None:
    state.rows = -1


def map_with_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Square each counter value with a per-task mapper, labelling rows with the task that handled them."""
    return _map_with_setup(
        counters(spark, folder).select("seq", "n"), _open, _label,
        "seq long, n int, n_squared long, task_id int, row_in_task long", _close,
    )
