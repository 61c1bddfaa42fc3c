"""Jobs over the behaviour log (``user_behavior``): hot items, views, windows.

Each job takes ``(spark, folder)``, reads the typed table from the folder and
returns a lazy DataFrame.  The SQL constants beside some jobs state the same
result in plain SQL over tables registered under their feed names; tests run
them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.approx import approx_distinct_per_window, pruned_top_n
from eddy.operators.custom import IncrementalAggregate, window_aggregate
from eddy.operators.lateness import allowed_lateness as _allowed_lateness
from eddy.operators.lateness import tag_late_rows, with_arrival_watermark
from eddy.operators.lateness import window_late_split as _window_late_split
from eddy.operators.layout import write_even_files
from eddy.operators.ranking import top_n_by_count
from eddy.operators.transforms import filter_equals, write_outputs
from eddy.operators.windows import gapped_count, sliding_count
from eddy.session import work_path
from eddy.sources.tables import read_table

VIEW = "pv"


def views(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the behaviour log whose type is exactly ``pv``."""
    return filter_equals(read_table(spark, folder, "user_behavior"), "type", VIEW)


def hot_items(view_rows: DataFrame, size: str = "1 hour", slide: str = "5 minutes", n: int = 3) -> DataFrame:
    """The ``n`` most viewed products per sliding window, ties by product id as text."""
    counts = sliding_count(view_rows, ["product_id"], "ts", size, slide)
    ranked = top_n_by_count(counts, ["window_start"], "product_id", n)
    return ranked.select("window_start", "window_end", "rank", "product_id", "cnt")


def hot_items_top_n(spark: SparkSession, folder: str) -> DataFrame:
    """The 3 most viewed products in every 1-hour window sliding by 5 minutes."""
    return hot_items(views(spark, folder))


HOT_ITEMS_TOP_N_SQL = """
WITH v AS (
  SELECT product_id, epoch_us(ts) // 300000000 AS pane FROM user_behavior WHERE type = 'pv'),
w AS (SELECT product_id, pane - i AS w FROM v, range(12) r(i)),
c AS (SELECT w, product_id, count(*) AS cnt FROM w GROUP BY 1, 2),
r AS (SELECT w, product_id, cnt,
             row_number() OVER (PARTITION BY w ORDER BY cnt DESC, CAST(product_id AS VARCHAR)) AS rank FROM c)
SELECT make_timestamp(w * 300000000) AS window_start, make_timestamp(w * 300000000 + 3600000000) AS window_end,
       CAST(rank AS INTEGER) AS rank, product_id, cnt
FROM r WHERE rank <= 3
"""


def filter_events(spark: SparkSession, folder: str) -> DataFrame:
    """Page-view rows of the behaviour log, unchanged."""
    return views(spark, folder)


FILTER_EVENTS_SQL = "SELECT seq, user_id, product_id, category_id, type, ts FROM user_behavior WHERE type = 'pv'"


def gapped_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Views per product in the first minute of every five minutes."""
    return gapped_count(views(spark, folder), ["product_id"], "ts", "1 minute", "5 minutes").select(
        "product_id", "window_start", "window_end", "cnt"
    )


GAPPED_WINDOW_COUNT_SQL = """
SELECT product_id, make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS window_start,
       make_timestamp((epoch_us(ts) // 300000000) * 300000000 + 60000000) AS window_end, count(*) AS cnt
FROM user_behavior WHERE type = 'pv' AND epoch_us(ts) % 300000000 < 60000000
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- lateness


def event_time_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Every behaviour row with the watermark in force at its arrival (disorder 5 s)."""
    ub = read_table(spark, folder, "user_behavior").select("seq", "ts")
    return with_arrival_watermark(ub, "ts", "seq", "5 seconds").select("seq", "ts", "wm")


_PREV_MAX_SQL = """
m AS (SELECT seq, max(ts) AS mts FROM user_behavior GROUP BY seq),
p AS (SELECT seq, epoch_us(max(mts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS prev FROM m)
"""

EVENT_TIME_WATERMARK_SQL = f"""
WITH {_PREV_MAX_SQL}
SELECT u.seq, u.ts, make_timestamp(p.prev - 5001000) AS wm FROM user_behavior u JOIN p USING (seq)
"""


def late_row_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rows tagged ``on_time`` or ``late`` (delay 0); written as a main and a side output in one pass."""
    ub = read_table(spark, folder, "user_behavior").select("seq", "product_id", "ts")
    tagged = tag_late_rows(ub, "ts", "seq", "0 seconds")
    path = work_path(spark, "late_row_split")
    write_outputs(tagged, path, tag="status")
    return spark.read.parquet(path).select("seq", "product_id", "ts", "status")


LATE_ROW_SPLIT_SQL = f"""
WITH {_PREV_MAX_SQL}
SELECT u.seq, u.product_id, u.ts,
       CASE WHEN p.prev IS NOT NULL AND epoch_us(u.ts) < p.prev - 1000 THEN 'late' ELSE 'on_time' END AS status
FROM user_behavior u JOIN p USING (seq)
"""


def window_late_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per product and 5-second window, counting rows whose window was
    still open at arrival; diverted rows go to a side output."""
    ub = read_table(spark, folder, "user_behavior").select("seq", "product_id", "ts")
    counts, diverted = _window_late_split(ub, "product_id", "5 seconds")
    write_outputs(diverted.withColumn("output", F.lit("diverted")), work_path(spark, "window_late_split_side"))
    return counts.select("product_id", "window_start", "window_end", "cnt")


WINDOW_LATE_SPLIT_SQL = f"""
WITH {_PREV_MAX_SQL},
r AS (SELECT u.product_id, (epoch_us(u.ts) // 5000000) * 5000000 AS ws, p.prev - 1000 AS wm
      FROM user_behavior u JOIN p USING (seq))
SELECT product_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, count(*) AS cnt
FROM r WHERE wm IS NULL OR ws + 5000000 - 1000 > wm GROUP BY 1, 2, 3
"""


def allowed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """5-second counts per product kept open 5 s past closing; too-late rows go to a side output."""
    ub = read_table(spark, folder, "user_behavior").select("seq", "product_id", "ts")
    emits, too_late = _allowed_lateness(ub, "product_id", "5 seconds", "5 seconds")
    write_outputs(too_late.withColumn("output", F.lit("too_late")), work_path(spark, "allowed_lateness_side"))
    return emits.select("product_id", "window_start", "window_end", "emit", "seq", "cnt")


ALLOWED_LATENESS_SQL = f"""
WITH {_PREV_MAX_SQL},
r AS (SELECT u.seq, u.product_id, (epoch_us(u.ts) // 5000000) * 5000000 AS ws, p.prev - 1000 AS wm
      FROM user_behavior u JOIN p USING (seq)),
k AS (SELECT *, CASE WHEN wm IS NULL OR ws + 4999000 > wm THEN 0
                     WHEN ws + 4999000 + 5000000 > wm THEN 1 ELSE 2 END AS kind FROM r),
o AS (SELECT product_id, ws, count(*) AS on_time FROM k WHERE kind = 0 GROUP BY 1, 2)
SELECT product_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       'close' AS emit, CAST(NULL AS BIGINT) AS seq, on_time AS cnt FROM o
UNION ALL
SELECT k.product_id, make_timestamp(k.ws), make_timestamp(k.ws + 5000000), 'late', k.seq,
       coalesce(o.on_time, 0) + row_number() OVER (PARTITION BY k.product_id, k.ws ORDER BY k.seq)
FROM k LEFT JOIN o USING (product_id, ws) WHERE k.kind = 1
"""


# ---------------------------------------------------------------- approximate


def approx_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct viewing users per hour from mergeable HLL sketches."""
    return approx_distinct_per_window(views(spark, folder), "user_id", "ts", "1 hour").select(
        "window_start", "window_end", "uv_estimate"
    )


def approx_hot_items(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 viewed products per 1-hour window sliding by 5 minutes, counting only pane leaders
    (with an exact fallback for windows where pruning could change the ranking)."""
    return pruned_top_n(views(spark, folder), "product_id", "ts", "1 hour", "5 minutes", 3).select(
        "window_start", "window_end", "rank", "product_id", "cnt_estimate")


APPROX_HOT_ITEMS_SQL = """
SELECT window_start, window_end, rank, product_id, CAST(cnt AS DOUBLE) AS cnt_estimate
FROM (""" + HOT_ITEMS_TOP_N_SQL + """)
"""


# ---------------------------------------------------------------- layout


def rebalance_files(spark: SparkSession, folder: str, files: int = 8) -> DataFrame:
    """The behaviour log rewritten as ``files`` evenly filled files; returns the rewritten table."""
    path = work_path(spark, "rebalanced_behavior")
    write_even_files(read_table(spark, folder, "user_behavior"), path, files)
    return spark.read.schema(read_table(spark, folder, "user_behavior").schema).parquet(path)


REBALANCE_FILES_SQL = "SELECT seq, user_id, product_id, category_id, type, ts FROM user_behavior"


# ---------------------------------------------------------------- user-defined window aggregate


class FunnelCounts(IncrementalAggregate):
    """Per group: views, carts, favourites and purchases (exact type values), and buys per view."""

    KINDS = ("pv", "cart", "fav", "buy")

    def create(self):
        return [0, 0, 0, 0]

    def add(self, acc, row):
        t = row[0]
        if t in self.KINDS:
            acc[self.KINDS.index(t)] += 1
        return acc

    def merge(self, a, b):
        return [x + y for x, y in zip(a, b)]

    def result(self, acc):
        pv, cart, fav, buy = acc
        return pv, cart, fav, buy, (buy / pv if pv else None)


def window_custom_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and hour, a user-defined funnel aggregate (views, carts, favourites, purchases)."""
    ub = read_table(spark, folder, "user_behavior").where(F.col("category_id").isNotNull())
    return window_aggregate(
        ub, ["category_id"], "ts", "1 hour", FunnelCounts(), ["type"],
        "views bigint, carts bigint, favs bigint, buys bigint, buys_per_view double",
    )


WINDOW_CUSTOM_AGGREGATE_SQL = """
SELECT category_id, make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS window_start,
       make_timestamp((epoch_us(ts) // 3600000000) * 3600000000 + 3600000000) AS window_end,
       count(*) FILTER (WHERE type = 'pv') AS views, count(*) FILTER (WHERE type = 'cart') AS carts,
       count(*) FILTER (WHERE type = 'fav') AS favs, count(*) FILTER (WHERE type = 'buy') AS buys,
       CASE WHEN count(*) FILTER (WHERE type = 'pv') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE type = 'buy') / count(*) FILTER (WHERE type = 'pv') END AS buys_per_view
FROM user_behavior WHERE category_id IS NOT NULL GROUP BY 1, 2, 3
"""
