"""Jobs over page clicks (``click_log``) and watch requests (``watch_requests``)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.aggregates import value_counts_map
from eddy.operators.custom import window_apply as _window_apply
from eddy.operators.joins import as_of_filter
from eddy.operators.transforms import fan_out
from eddy.operators.windows import fire_periodic, session_count as _session_count, tumbling_count
from eddy.session import work_path
from eddy.sources.tables import declared_source, read_table


def clicks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "click_log")


def project_usernames(spark: SparkSession, folder: str) -> DataFrame:
    """Each click mapped to its user name, one row out per row in."""
    return clicks(spark, folder).select("seq", "username")


PROJECT_USERNAMES_SQL = "SELECT seq, username FROM click_log"


def conditional_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """``./home`` passes once, ``./cart`` twice, every other url becomes ``other``."""
    return fan_out(clicks(spark, folder), "url", "./home", "./cart", "other", keep=["seq"])


CONDITIONAL_FAN_OUT_SQL = """
SELECT seq, unnest(CASE WHEN url = './home' THEN ['./home'] WHEN url = './cart' THEN ['./cart', './cart']
                        ELSE ['other'] END) AS value
FROM click_log
"""


def user_url_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, a map from each URL to that user's clicks on it."""
    return value_counts_map(clicks(spark, folder), "username", "url", "url_counts")


USER_URL_COUNTS_SQL = """
WITH c AS (SELECT username, url, count(*) AS n FROM click_log WHERE username IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2)
SELECT username, map_from_entries(list(struct_pack(k := url, v := n))) AS url_counts FROM c GROUP BY username
"""


def ingest_time_count(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user in 5-second windows of the collector's receive time."""
    c = clicks(spark, folder).where(F.col("username").isNotNull())
    return tumbling_count(c, ["username"], "received_at", "5 seconds").select(
        "username", "window_start", "window_end", "cnt"
    )


INGEST_TIME_COUNT_SQL = """
SELECT username, make_timestamp((epoch_us(received_at) // 5000000) * 5000000) AS window_start,
       make_timestamp((epoch_us(received_at) // 5000000) * 5000000 + 5000000) AS window_end, count(*) AS cnt
FROM click_log WHERE username IS NOT NULL GROUP BY 1, 2, 3
"""


def window_fire_periodic(spark: SparkSession, folder: str, step: str = "1 hour") -> DataFrame:
    """Cumulative clicks per user and UTC day, emitted every ``step`` from the first click and at the day's end."""
    c = clicks(spark, folder).where(F.col("username").isNotNull())
    return fire_periodic(c, "username", "ts", "seq", "1 day", step)


WINDOW_FIRE_PERIODIC_SQL = """
WITH c AS (SELECT username, seq, epoch_us(ts) AS t, (epoch_us(ts) // 86400000000) * 86400000000 AS ws
           FROM click_log WHERE username IS NOT NULL),
f AS (SELECT username, ws, arg_min(t, seq) AS t0 FROM c GROUP BY 1, 2),
k AS (SELECT username, ws, unnest(generate_series((t0 // 3600000000 + 1) * 3600000000, ws + 86400000000 - 1, 3600000000)) AS tick FROM f
      UNION SELECT username, ws, ws + 86400000000 - 1000 FROM f)
SELECT k.username, make_timestamp(k.ws) AS window_start, make_timestamp(k.ws + 86400000000) AS window_end,
       make_timestamp(k.tick) AS tick_ts,
       (SELECT count(*) FROM c WHERE c.username = k.username AND c.ws = k.ws AND c.t <= k.tick) AS cnt
FROM k
"""


def session_count(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user session, sessions split by 30 minutes of inactivity."""
    c = clicks(spark, folder).where(F.col("username").isNotNull())
    return _session_count(c, "username", "ts", "30 minutes").select("username", "session_start", "session_end", "cnt")


SESSION_COUNT_SQL = """
WITH c AS (SELECT username, epoch_us(ts) AS t FROM click_log WHERE username IS NOT NULL),
g AS (SELECT username, t, CASE WHEN t - lag(t) OVER (PARTITION BY username ORDER BY t) < 1800000000 THEN 0 ELSE 1 END AS nw FROM c),
s AS (SELECT username, t, sum(nw) OVER (PARTITION BY username ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT username, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 1800000000) AS session_end, count(*) AS cnt
FROM s GROUP BY username, sid
"""


def _url_visits(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Per user and hour: each URL visited, with its clicks and first and last click time (epoch us)."""
    username, window_us = key
    seen: dict = {}
    for url, t in zip(rows["url"].tolist(), rows["t"].tolist()):
        if url is None:
            continue
        hit = seen.get(url)
        seen[url] = [1, t, t] if hit is None else [hit[0] + 1, min(hit[1], t), max(hit[2], t)]
    vals = list(seen.values())
    return pd.DataFrame({
        "username": [username] * len(vals), "window_start_us": [window_us] * len(vals), "url": list(seen),
        "clicks": [v[0] for v in vals], "first_us": [v[1] for v in vals], "last_us": [v[2] for v in vals],
    })


def window_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and hour, a user function turns the window's clicks into one row per URL visited."""
    c = clicks(spark, folder).where(F.col("username").isNotNull()).select("username", "url", "ts")
    out = _window_apply(
        c.withColumn("t", F.unix_micros("ts")), ["username"], "ts", "1 hour", _url_visits,
        "username string, window_start_us long, url string, clicks long, first_us long, last_us long",
    )
    return out.select(
        "username", F.timestamp_micros("window_start_us").alias("window_start"), "url", "clicks",
        F.timestamp_micros("first_us").alias("first_ts"), F.timestamp_micros("last_us").alias("last_ts"),
    )


WINDOW_APPLY_SQL = """
SELECT username, make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS window_start, url,
       count(*) AS clicks, min(ts) AS first_ts, max(ts) AS last_ts
FROM click_log WHERE username IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2, 3
"""


def watched_user_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks of the user named by the latest watch request at the click's time."""
    c = clicks(spark, folder).select("seq", "username", "url", "ts")
    w = read_table(spark, folder, "watch_requests")
    return as_of_filter(c, w, "username", "ts", "ts", "seq", "username", initial="")


WATCHED_USER_CLICKS_SQL = """
SELECT c.seq, c.username, c.url, c.ts FROM click_log c
WHERE c.username = coalesce((SELECT w.username FROM watch_requests w WHERE w.ts <= c.ts
                             ORDER BY w.ts DESC, w.seq DESC LIMIT 1), '')
"""


def sql_ddl_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Declared source and sink tables over click data, filled by one SQL insert of clicks per user name."""
    name = work_path(spark, "ddl").rsplit("/", 1)[-1].replace("-", "_")
    sink_path = work_path(spark, "ddl_user_counts")
    src, sink = f"clicks_src_{name}", f"user_counts_{name}"
    spark.sql(
        f"CREATE TEMPORARY VIEW {src} (username STRING, url STRING) USING parquet "
        f"OPTIONS ({declared_source(spark, folder, 'click_log')})"
    )
    spark.sql(f"CREATE TABLE {sink} (username STRING, cnt BIGINT) USING parquet LOCATION '{sink_path}'")
    spark.sql(f"INSERT INTO {sink} SELECT username, COUNT(username) FROM {src} GROUP BY username")
    return spark.table(sink)


SQL_DDL_USER_COUNTS_SQL = "SELECT username, count(username) AS cnt FROM click_log GROUP BY username"
