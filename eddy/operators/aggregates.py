"""Unwindowed aggregations: counts per key, running sums and statistics,
sorted value histories and per-key maps.

Running results (one output row per input row) go through
``eddy.operators.running`` so that a global key, or a key holding a large
share of the rows, is still processed in parallel buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.running import Running, running


def count_by(df: DataFrame, keys, name: str = "cnt") -> DataFrame:
    """Rows per key (partial counts are combined map-side before the shuffle)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def running_sum(df: DataFrame, key_expr, value: str, order: str, bucket_width: int | None = None) -> DataFrame:
    """Per derived key, the sum of ``value`` over the rows with order at most the row's own."""
    d = df.withColumn("key", key_expr)
    return running(d, order, [Running("running_sum", "sum", F.col(value).cast("long"))], keys=["key"],
                   bucket_width=bucket_width)


def running_stats(df: DataFrame, value: str, order: str, bucket_width: int | None = None) -> DataFrame:
    """Max, min, 64-bit sum, count and truncated integer average of ``value`` so far, under one global key."""
    v = F.col(value)
    out = running(
        df,
        order,
        [Running("max_n", "max", v), Running("min_n", "min", v), Running("sum_n", "sum", v.cast("long")),
         Running("cnt", "count", v)],
        bucket_width=bucket_width,
    )
    return out.withColumn("avg_n", F.expr("sum_n div cnt"))


def sorted_history(df: DataFrame, key_expr, value: str, key_name: str = "key") -> DataFrame:
    """Per key, all values ascending with duplicates kept.

    Values are first counted per (key, value) -- a partial aggregation whose
    size is bounded by the distinct values -- and the list is rebuilt from
    those runs; the raw rows are never collected into one group.
    """
    runs = df.groupBy(key_expr.alias(key_name), F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    return runs.groupBy(key_name).agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct("_v", "_c"))),
                lambda r: F.array_repeat(r["_v"], r["_c"].cast("int")),
            )
        ).alias("vals")
    )


def value_counts_map(df: DataFrame, key: str, item: str, name: str) -> DataFrame:
    """Per ``key``, a map from each distinct ``item`` to its number of rows (null keys and items skipped)."""
    counts = df.where(F.col(key).isNotNull() & F.col(item).isNotNull()).groupBy(key, item).agg(
        F.count(F.lit(1)).alias("_c")
    )
    return counts.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct(item, "_c"))).alias(name))


def word_count(tokens: DataFrame, token: str = "token") -> DataFrame:
    """Occurrences per distinct word, compared exactly."""
    return tokens.groupBy(F.col(token).alias("word")).agg(F.count(F.lit(1)).alias("cnt"))
