"""Physical layout of written tables: evenly filled files, rule-based shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_even_files(df: DataFrame, path: str, files: int, fmt: str = "parquet") -> None:
    """Write ``df`` as ``files`` files of near-equal row counts.

    Round-robin repartitioning deals rows out evenly (Spark sorts each input
    partition first, so a retried task deals the same rows to the same files).
    Nothing is sorted globally and no row is changed or dropped.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    df.repartition(files).write.mode("errorifexists").format(fmt).save(path)


def write_shards(df: DataFrame, path: str, shards: int, rule: Column, shard_col: str = "shard", fmt: str = "parquet") -> None:
    """Write ``df`` into ``shards`` shards chosen by ``rule``, one ``<shard_col>=<k>`` folder per non-empty shard.

    The rule gives an int in ``[0, shards)``; any other value, null included,
    fails the write.  Rows are gathered by shard, but a large shard is split over
    several tasks and files of the session's advisory partition size.
    """
    shard = rule.cast("int")
    valid = F.when(shard.between(0, shards - 1), shard).otherwise(F.raise_error(F.lit(f"the rule must choose a shard from 0 to {shards - 1}")).cast("int"))
    d = df.withColumn(shard_col, valid)
    d.hint("rebalance", F.col(shard_col)).write.mode("errorifexists").partitionBy(shard_col).format(fmt).save(path)
