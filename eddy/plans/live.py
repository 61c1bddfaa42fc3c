"""Alerts, sessions and window counts kept current while their feeds run.

Each ``watch_*`` job takes a stream, an output and a checkpoint folder and returns the
running query; with ``trigger="10 seconds"`` it goes on until stopped and writes its
checkpoint at every trigger, without one it reads what is there and ends.  Started
again on the same folders it continues.  Results are corrected by late rows (see
``eddy.streaming.revisions``): ``result`` gives those standing now, or with
``ended=True`` those after the end of the input, when everything pending is due.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.time import epoch_us, from_us, micros
from eddy.operators.lateness import counts_with_grace
from eddy.operators.patterns import orders_after_failures
from eddy.operators.running import Running, running
from eddy.operators.timers import rising_alerts
from eddy.operators.windows import fire_each_row, fire_periodic, session_count
from eddy.session import work_path
from eddy.sources.landing import KEYED_PREFIX, classify_keyed, lines_under
from eddy.sources.tables import read_table_stream
from eddy.streaming.revisions import revised, standing
from eddy.streaming.runner import await_done, read_log
from eddy.streaming.throttle import throttled, watch_throttled


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    return work_path(spark, name), work_path(spark, f"{name}_ck")


# ------------------------------------------------------------------ sensors

ALERTS = "sensor_id string, alert_ts timestamp"


def watch_sensors(readings: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """An alert for every rise that no fall follows within 1 second; a late reading may withdraw it."""
    readings = readings.where(F.col("temperature").isNotNull())
    falls = lambda w: F.col("temperature") < F.lag("temperature").over(w)
    return revised(readings, "sensor_id", lambda r: rising_alerts(r, "sensor_id", "temperature"), out, checkpoint,
                   cut=falls, due="alert_ts", trigger=trigger)


def sensor_alerts(spark: SparkSession, out: str, ended: bool = False) -> DataFrame:
    return standing(spark, out, ALERTS, ended)


def streaming_sensor_rise_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors whose temperature rises and does not fall for 1 second, from the stream of readings."""
    out, ck = _folders(spark, "sensor_alerts")
    await_done(watch_sensors(read_table_stream(spark, folder, "sensor_readings"), out, ck))
    return sensor_alerts(spark, out, ended=True)


# ------------------------------------------------------------------ clicks

SESSIONS = "username string, session_start timestamp, session_end timestamp, cnt long"
TICKS = "username string, window_start timestamp, window_end timestamp, tick_ts timestamp, cnt long"


def watch_sessions(clicks: DataFrame, out: str, checkpoint: str, gap: str = "30 minutes", trigger: str | None = None) -> StreamingQuery:
    """Clicks per session, published once the session is over; a late click may extend or join sessions."""
    clicks = clicks.where(F.col("username").isNotNull()).select("username", "seq", "ts")
    pause = micros(gap)
    return revised(clicks, "username", lambda c: session_count(c, "username", "ts", gap), out, checkpoint,
                   cut=lambda w: epoch_us("ts") - epoch_us(F.lag("ts").over(w)) >= pause, due="session_end", trigger=trigger)


def sessions(spark: SparkSession, out: str, ended: bool = False) -> DataFrame:
    return standing(spark, out, SESSIONS, ended)


def session_count_streaming(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user session, sessions ending after 30 minutes without a click, from the click stream."""
    out, ck = _folders(spark, "sessions")
    await_done(watch_sessions(read_table_stream(spark, folder, "click_log"), out, ck))
    return sessions(spark, out, ended=True)


def watch_daily_clicks(clicks: DataFrame, out: str, checkpoint: str, step: str = "1 hour", trigger: str | None = None) -> StreamingQuery:
    """Each user's clicks of the day so far, at every ``step`` that time reaches, new clicks or not."""
    clicks = clicks.where(F.col("username").isNotNull()).select("username", "seq", "ts")
    return revised(clicks, "username", lambda c: fire_periodic(c, "username", "ts", "seq", "1 day", step), out, checkpoint,
                   window="1 day", due="tick_ts", trigger=trigger)


def daily_clicks(spark: SparkSession, out: str, ended: bool = False) -> DataFrame:
    return standing(spark, out, TICKS, ended)


def streaming_window_fire_periodic(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative clicks per user and day, every hour from the first click to the day's end, from the click stream."""
    out, ck = _folders(spark, "daily_clicks")
    await_done(watch_daily_clicks(read_table_stream(spark, folder, "click_log"), out, ck))
    return daily_clicks(spark, out, ended=True)


# ------------------------------------------------------------------ keyed lines

LINE_COUNTS = "key string, window_start timestamp, window_end timestamp, path string, line_no long, cnt long, is_final boolean"


def watch_lines(lines: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """A count per key and 10 seconds after every valid line, and one more when the window closes."""
    rows = classify_keyed(lines_under(lines, KEYED_PREFIX)).where("valid").select("key", "ts", "path", "line_no")

    def counted(part: DataFrame) -> DataFrame:
        found = fire_each_row(part, ["key"], "ts", "10 seconds", ["path", "line_no"])
        return found.withColumn("due", F.when(F.col("is_final"), F.col("window_end")).otherwise(F.col("window_start")))

    return revised(rows, "key", counted, out, checkpoint, window="10 seconds", seq=None, due="due", trigger=trigger)


def line_counts(spark: SparkSession, out: str, ended: bool = False) -> DataFrame:
    return standing(spark, out, f"{LINE_COUNTS}, due timestamp", ended).drop("due")


def streaming_window_fire_each_row(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per key in 10-second windows, after every line and once more at the close, from the line stream."""
    out, ck = _folders(spark, "line_counts")
    await_done(watch_lines(read_table_stream(spark, folder, "landing_lines"), out, ck))
    return line_counts(spark, out, ended=True)


# ------------------------------------------------------------------ product counts with a grace period

GRACED = "product_id long, window_start timestamp, window_end timestamp, emit string, seq long, cnt long"


def with_stream_watermark(batch: DataFrame, marks: DataFrame, earlier: DataFrame) -> DataFrame:
    """Add ``wm``: the largest ``ts`` of all rows with a smaller ``seq``, in this batch or before it, less 1 ms.

    Batches follow each other in ``seq`` order.  A copy of a row that an earlier batch
    brought takes the watermark of that row.
    """
    mark = marks.first()
    d = running(batch, "seq", [Running("_before", "max", epoch_us("ts"))], strict=True)
    if mark is None or mark.last_us is None:
        return d.withColumn("wm", from_us(F.col("_before") - 1000)).drop("_before")
    d = d.withColumn("wm", from_us(F.greatest("_before", F.lit(mark.last_us)) - 1000)).drop("_before")
    copies = d.where(F.col("seq") <= mark.arrived).select(F.col("seq").alias("_copy")).distinct()
    known = earlier.join(copies, F.col("seq") == F.col("_copy"), "left_semi").groupBy(F.col("seq").alias("_known")).agg(F.first("wm").alias("_wm"))
    d = d.join(known, F.col("seq") == F.col("_known"), "left")
    return d.withColumn("wm", F.when(F.col("_known").isNotNull(), F.col("_wm")).otherwise(F.col("wm"))).drop("_known", "_wm")


def watch_products(rows: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Rows per product and 5 seconds: a count when the window closes, another for every row up to 5 seconds late.

    Later rows go to ``out/too_late``.
    """
    counts = lambda part: counts_with_grace(part, "product_id", "5 seconds", "5 seconds")
    # the close is due when time has reached the window's end, an update as soon as it arrives
    due = F.when(F.col("emit") == "close", from_us(epoch_us("window_end") - 1000)).otherwise(F.col("window_start"))
    return revised(rows.select("seq", "product_id", "ts"), "product_id", lambda part: counts(part)[0].withColumn("due", due),
                   out, checkpoint, window="5 seconds", due="due", prepare=with_stream_watermark, prepared="wm timestamp",
                   aside={"too_late": lambda part: counts(part)[1].drop("wm")}, trigger=trigger)


def product_counts(spark: SparkSession, out: str, ended: bool = False) -> DataFrame:
    return standing(spark, out, f"{GRACED}, due timestamp", ended).drop("due")


def too_late_rows(spark: SparkSession, out: str) -> DataFrame:
    return read_log(spark, f"{out}/too_late", "seq long, product_id long, ts timestamp").drop("batch_id")


def streaming_allowed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per product in 5-second windows that take late rows for 5 more seconds, from the behaviour stream."""
    out, ck = _folders(spark, "product_counts")
    await_done(watch_products(read_table_stream(spark, folder, "user_behavior"), out, ck))
    return product_counts(spark, out, ended=True)


# ------------------------------------------------------------------ counters

def streaming_throttled_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Running statistics of the counter stream, 10 seconds after the first row since the last emission."""
    out, ck = _folders(spark, "throttled")
    await_done(watch_throttled(read_table_stream(spark, folder, "int_stream"), "n", out, ck))
    return throttled(spark, out, ended=True)


# ------------------------------------------------------------------ orders after failed logins

FLAGS = "order_seq long, order_id long, user_id long, order_ts timestamp, login_seq long, login_ts timestamp, failures long"


def watch_break_ins(logins: DataFrame, orders: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Orders of sessions that began after three or more failed logins in a row, from two feeds read side by side."""
    attempts = logins.where(F.col("outcome").isin("fail", "success")).select(
        "user_id", "seq", "ts", F.col("outcome").alias("kind"), F.lit(None).cast("long").alias("order_id"))
    placed = orders.where(F.col("event") == "create-order").select("user_id", "seq", "ts", F.lit("order").alias("kind"), "order_id")
    # a success right after another leaves no failure to remember
    login = F.when(F.col("kind") != "order", F.col("kind"))
    twice = lambda w: (F.col("kind") == "success") & (F.last(login, ignorenulls=True).over(w.rowsBetween(-(1 << 31), -1)) == "success")
    return revised(attempts.unionByName(placed), "user_id", lambda e: orders_after_failures(e, "user_id"), out, checkpoint,
                   cut=twice, trigger=trigger)


def break_in_flags(spark: SparkSession, out: str) -> DataFrame:
    return standing(spark, out, FLAGS)


def orders_after_break_in(spark: SparkSession, folder: str) -> DataFrame:
    """Orders placed after a login that followed three or more failures, from the login and order streams."""
    out, ck = _folders(spark, "break_ins")
    await_done(watch_break_ins(read_table_stream(spark, folder, "logins"), read_table_stream(spark, folder, "order_events"), out, ck))
    return break_in_flags(spark, out)


ORDERS_AFTER_BREAK_IN_SQL = """
WITH l AS (SELECT DISTINCT seq, user_id, outcome, ts FROM logins WHERE outcome IN ('fail', 'success')),
f AS (SELECT *, sum(CASE WHEN outcome = 'fail' THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY ts, seq) AS fails FROM l),
s AS (SELECT user_id, seq, ts, fails - coalesce(lag(fails) OVER (PARTITION BY user_id ORDER BY ts, seq), 0) AS failures
      FROM f WHERE outcome = 'success'),
o AS (SELECT DISTINCT seq, order_id, user_id, ts FROM order_events WHERE event = 'create-order'),
j AS (SELECT o.seq AS order_seq, o.order_id, o.user_id, o.ts AS order_ts, s.seq AS login_seq, s.ts AS login_ts, s.failures,
             row_number() OVER (PARTITION BY o.seq ORDER BY s.ts DESC, s.seq DESC) AS r
      FROM o JOIN s ON s.user_id = o.user_id AND s.ts <= o.ts)
SELECT order_seq, order_id, user_id, order_ts, login_seq, login_ts, CAST(failures AS BIGINT) AS failures FROM j WHERE r = 1 AND failures >= 3
"""
