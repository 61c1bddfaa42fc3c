"""Streaming jobs over the feeds, each run over the input available now and
read back from what it committed.

The ``run_*`` jobs also run continuously: with a processing-time ``trigger`` they leave
the query running, with a checkpoint at every trigger, and the ``*_result`` readers give
the current result.  Without one they read what there is and end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.time import epoch_us, micros
from eddy.operators.joins import as_of_filter
from eddy.operators.patterns import deadlines
from eddy.operators.ranking import top_n_by_count
from eddy.operators.running import tasks_for
from eddy.operators.reconcile import reconcile
from eddy.operators.transforms import tokenize
from eddy.operators.windows import gapped_count, tumbling_count
from eddy.session import is_folder, work_path
from eddy.plans.alerts import failed_again
from eddy.plans.landing import BEHAVIOR_FIELDS_SQL, KEYED_FIELDS_SQL, WORD_COUNTS_SQL
from eddy.sources.landing import BEHAVIOR_PREFIX, KEYED_PREFIX, TEXT_PREFIX, classify_behavior, classify_keyed, lines_under
from eddy.sources.kafka import classify_behavior_records, line_records
from eddy.sources.tables import declared_source, read_table, read_table_stream
from eddy.streaming import jobs
from eddy.streaming.revisions import revised, standing
from eddy.streaming.runner import await_done, read_log, stop_when_read
from eddy.streaming.upsert import UpsertByKey
from eddy.streaming.windows import WindowTable

VIEW = "pv"
#: Delay for which no row is too late.  State then covers the whole stream; name the real disorder to bound it.
NEVER_LATE = "3650 days"


def _view_name(out: str, base: str) -> str:
    """A temporary view name unique to one run (its output folder), so runs sharing a session never clash."""
    return f"{base}_{out.rstrip('/').rsplit('-', 1)[-1]}"


def _landing_stream(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    return lines_under(read_table_stream(spark, folder, "landing_lines"), prefix)


def _views_of(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("type") == F.lit(VIEW))


def _valid(batch: DataFrame, columns: list[str]):
    rows = batch.where(F.col("valid")).select(*columns)
    bad = batch.where(~F.col("valid")).select("path", "line_no", "line")
    return rows, bad


def _behavior_lines(spark, folder, delay=None):
    lines = classify_behavior(_landing_stream(spark, folder, BEHAVIOR_PREFIX))
    return lines.withWatermark("ts", delay) if delay else lines


def _behavior_parse(batch):
    return _valid(batch, ["path", "line_no", "user_id", "product_id", "category_id", "type", "ts"])


# ------------------------------------------------------------------ behaviour CSV files as a stream

def _top3(counts: DataFrame) -> DataFrame:
    return top_n_by_count(counts, ["window_start"], "product_id", 3)


#: Views per product (exact string) in 1-hour windows sliding by 5 minutes, due 5 seconds after a window's end.
CSV_VIEW_COUNTS = WindowTable("product_id string", "1 hour", "5 minutes", "5 seconds")
#: Top 3 viewed products per 10-minute window sliding by 2 minutes, published as they change.
CSV_HOT_ITEMS = WindowTable("product_id string", "10 minutes", "2 minutes", None, _top3, "rank int")
#: Lines per key in 10-second windows, due 5 seconds after a window's end.
KEYED_COUNTS = WindowTable("key string", "10 seconds", "10 seconds", "5 seconds")
#: Top 3 viewed products per 1-hour window sliding by 5 minutes, once a day of disorder has passed.
HOT_ITEMS = WindowTable("product_id long", "1 hour", "5 minutes", "1 day", _top3, "rank int")


def _valid_views(batch: DataFrame) -> DataFrame:
    return _views_of(batch.where("valid"))


QUARANTINE = {"quarantine": lambda batch: batch.where("NOT valid").select("path", "line_no", "line")}


def run_csv_windows(table: WindowTable, lines: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep ``table`` current over the views in a stream of landed lines; invalid lines go to ``out/quarantine``."""
    lines = classify_behavior(lines_under(lines, BEHAVIOR_PREFIX))
    return table.run(lines, out, checkpoint, _valid_views, QUARANTINE, trigger)


def run_keyed_windows(lines: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep ``KEYED_COUNTS`` current over a stream of landed lines; invalid lines go to ``out/quarantine``."""
    lines = classify_keyed(lines_under(lines, KEYED_PREFIX))
    return KEYED_COUNTS.run(lines, out, checkpoint, lambda batch: batch.where("valid"), QUARANTINE, trigger)


def run_hot_items(behavior: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep ``HOT_ITEMS`` current over the behaviour stream."""
    return HOT_ITEMS.run(behavior, out, checkpoint, _views_of, trigger=trigger)


def csv_sliding_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Views per product in 1-hour windows sliding by 5 minutes, from behaviour CSV files read as a stream."""
    out, ck = work_path(spark, "csv_sliding_counts"), work_path(spark, "csv_sliding_counts_ck")
    await_done(run_csv_windows(CSV_VIEW_COUNTS, read_table_stream(spark, folder, "landing_lines"), out, ck))
    return CSV_VIEW_COUNTS.result(spark, out, ended=True)


def csv_hot_items_top3(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 viewed products per 10-minute window sliding by 2 minutes, from behaviour CSV files read as a stream."""
    out, ck = work_path(spark, "csv_hot_items"), work_path(spark, "csv_hot_items_ck")
    await_done(run_csv_windows(CSV_HOT_ITEMS, read_table_stream(spark, folder, "landing_lines"), out, ck))
    return CSV_HOT_ITEMS.result(spark, out, ended=True).select("window_start", "window_end", "rank", "product_id", "cnt")


def csv_hourly_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct viewing users per hour, from behaviour CSV files read as a stream."""
    out, ck = work_path(spark, "csv_hourly_uv"), work_path(spark, "csv_hourly_uv_ck")

    def partial(rows):
        v = _views_of(rows)
        hours = tumbling_count(v, ["user_id"], "ts", "1 hour")
        return hours.select("window_start", "window_end", "user_id")

    q = jobs.parsed_partials(_behavior_lines(spark, folder), out, ck, _behavior_parse, partial)
    await_done(q)
    seen = read_log(spark, f"{out}/partials", "window_start timestamp, window_end timestamp, user_id string")
    result = seen.groupBy("window_start", "window_end").agg(F.countDistinct("user_id").alias("uv"))
    result.write.parquet(f"{out}/hourly")
    return spark.read.parquet(f"{out}/hourly")


def keyed_line_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per key in 10-second event-time windows, from ``"key seconds"`` lines read as a stream."""
    out, ck = work_path(spark, "keyed_windows"), work_path(spark, "keyed_windows_ck")
    await_done(run_keyed_windows(read_table_stream(spark, folder, "landing_lines"), out, ck))
    return KEYED_COUNTS.result(spark, out, ended=True)


def run_word_counts(lines: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Count every word of a stream of landed lines; each batch publishes the counts it changed."""
    words = tokenize(lines_under(lines, TEXT_PREFIX), "line").select(F.col("token").alias("word"))
    return jobs.updated_counts(words, ["word"], out, checkpoint, trigger)


def word_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return jobs.latest_counts(spark, out, ["word"], "word string, cnt long")


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of every word of the prose files, read as a stream."""
    out, ck = work_path(spark, "word_counts"), work_path(spark, "word_counts_ck")
    await_done(run_word_counts(read_table_stream(spark, folder, "landing_lines"), out, ck))
    return word_counts_result(spark, out)


# ------------------------------------------------------------------ the behaviour log as a stream

def _views_stream(spark, folder):
    return read_table_stream(spark, folder, "user_behavior").where(F.col("type") == F.lit(VIEW))


def stream_as_view(spark: SparkSession, folder: str, view: str | None = None) -> DataFrame:
    """Views exposed to SQL as a view with an event-time column, read back as an insert-only changelog."""
    out, ck = work_path(spark, "views_changelog"), work_path(spark, "views_changelog_ck")
    view = view or _view_name(out, "behavior_views")
    _views_stream(spark, folder).withWatermark("ts", "5 seconds").createOrReplaceTempView(view)
    log = spark.sql(f"SELECT '+I' AS op, user_id, product_id, category_id, type, ts FROM {view}")
    await_done(log.writeStream.format("parquet").option("checkpointLocation", ck).trigger(availableNow=True).start(out))
    return spark.read.parquet(out)


# Views are counted per 5-minute pane in each micro-batch; only these pane counts are committed, and
# they are expanded into the 12 hopping windows holding each pane when windows are read.  A product's panes
# of 8 hours meet in one task first, so that panes are shuffled and not their windows.
PANE_COUNTS_SQL = """
SELECT product_id, CAST(floor(unix_micros(ts) / 300000000) AS BIGINT) AS pane, count(*) AS n
FROM {view} WHERE type = 'pv' GROUP BY 1, 2
"""

HOP_FROM_PANES_SQL = """
SELECT product_id, CAST(sum(n) AS BIGINT) AS cnt, timestamp_micros(w * 300000000) AS window_start,
       timestamp_micros(w * 300000000 + 3600000000) AS window_end
FROM (SELECT /*+ REPARTITION({tasks}product_id, span) */ product_id, pane, n, span
      FROM {panes} LATERAL VIEW explode(sequence(floor((pane - 11) / 96), floor(pane / 96))) s AS span)
LATERAL VIEW explode(sequence(greatest(pane - 11, span * 96), least(pane, span * 96 + 95))) t AS w
GROUP BY product_id, span, w
"""


def hop_counts(spark: SparkSession, panes: str) -> DataFrame:
    """Views per product and hopping window, from a view of pane counts."""
    tasks = tasks_for(12 * spark.table(panes).count())
    return spark.sql(HOP_FROM_PANES_SQL.format(panes=panes, tasks=f"{tasks}, " if tasks else ""))


PANE_SCHEMA = "product_id long, pane long, n long"


def sql_hop_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """SQL over the behaviour stream: views per product in 1-hour windows starting every 5 minutes."""
    out, ck = work_path(spark, "sql_hop"), work_path(spark, "sql_hop_ck")
    view = _view_name(out, "behavior_batch")
    stream = read_table_stream(spark, folder, "user_behavior").withWatermark("ts", "5 seconds")
    await_done(jobs.sql_partials(stream, view, PANE_COUNTS_SQL.format(view=view), out, ck))
    panes = _view_name(out, "behavior_pane_counts")
    read_log(spark, f"{out}/partials", PANE_SCHEMA).createOrReplaceTempView(panes)
    return hop_counts(spark, panes).select(
        "product_id", "cnt", "window_start", "window_end")


TOP_ROWS_SQL = """
SELECT window_start, window_end, product_id, cnt, row_num FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY cnt DESC, CAST(product_id AS STRING)) AS row_num
  FROM {counts}) WHERE row_num <= 3
"""


TOP_KEYS, TOP_VALUES = ["window_end", "row_num"], ["window_start", "product_id", "cnt"]
TOP_LOG_SCHEMA = "op string, window_end timestamp, row_num int, window_start timestamp, product_id long, cnt long"


def sql_hot_items(spark: SparkSession, folder: str) -> DataFrame:
    """SQL top 3 per sliding window over the behaviour stream, published as a changelog of inserts and updates."""
    stream = read_table_stream(spark, folder, "user_behavior").withWatermark("ts", "5 seconds")
    return sql_top_result(spark, run_sql_top(spark, stream))


def sql_top_result(spark: SparkSession, out: str) -> DataFrame:
    """The live ranking after applying the published changelog."""
    final = jobs.applied_changelog(read_log(spark, f"{out}/changelog", TOP_LOG_SCHEMA), TOP_KEYS, TOP_VALUES)
    return final.select("window_start", "window_end", "product_id", "cnt", F.col("row_num").cast("int").alias("row_num"))


def run_sql_top(spark: SparkSession, stream: DataFrame, trigger: str | None = None, out: str | None = None,
                checkpoint: str | None = None) -> str:
    """Each batch commits its pane counts (SQL over the batch as a view), re-ranks the windows it
    touched in SQL and writes the difference to the previous ranking as ``+I``/``-U``/``+U`` rows."""
    out = out or work_path(spark, "sql_top")
    ck = checkpoint or work_path(spark, "sql_top_ck")
    view = _view_name(out, "behavior_top_batch")
    keys, values, log_schema = TOP_KEYS, TOP_VALUES, TOP_LOG_SCHEMA
    log = None

    def derive(batch, bid):
        s = batch.sparkSession
        batch.createOrReplaceTempView(view)

        def changelog():
            # this batch's pane counts, as just committed (small: no second pass over the batch)
            part = s.read.schema(PANE_SCHEMA).parquet(log.part("partials", bid))
            windows = part.select(F.explode(F.sequence(F.col("pane") - F.lit(11), F.col("pane"))).alias("w")).distinct()
            panes = windows.select(F.explode(F.sequence(F.col("w"), F.col("w") + F.lit(11))).alias("pane")).distinct()
            earlier = read_log(s, f"{out}/partials", PANE_SCHEMA).where(F.col("batch_id") < bid).drop("batch_id")
            needed = earlier.join(panes, "pane", "left_semi").unionByName(part)
            needed.createOrReplaceTempView(f"{view}_panes_{bid}")
            totals = hop_counts(s, f"{view}_panes_{bid}").join(
                windows.select(F.timestamp_micros(F.col("w") * F.lit(300000000)).alias("window_start")), "window_start",
                "left_semi")
            totals.createOrReplaceTempView(f"{view}_counts_{bid}")
            new = s.sql(TOP_ROWS_SQL.format(counts=f"{view}_counts_{bid}"))
            touched = windows.select(F.timestamp_micros((F.col("w") + F.lit(12)) * F.lit(300000000)).alias("window_end"))
            prev_log = read_log(s, f"{out}/changelog", log_schema).where(F.col("batch_id") < bid)
            prev = jobs.applied_changelog(prev_log, keys, values).join(touched, "window_end", "left_semi")
            return jobs.changelog_from_snapshots(prev, new, keys, values)

        return {"partials": s.sql(PANE_COUNTS_SQL.format(view=view)), "changelog": changelog}

    log = jobs.BatchLog(out, derive)

    w = stream.writeStream.foreachBatch(log).option("checkpointLocation", ck)
    await_done(jobs.with_trigger(w, trigger).start(), trigger)
    return out


def streaming_hot_items_top_n(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 viewed products per 1-hour window sliding by 5 minutes, each window ranked once it is complete."""
    out, ck = work_path(spark, "stream_top"), work_path(spark, "stream_top_ck")
    await_done(run_hot_items(read_table_stream(spark, folder, "user_behavior"), out, ck))
    return HOT_ITEMS.result(spark, out, ended=True).select("window_start", "window_end", "rank", "product_id", "cnt")


def streaming_late_row_split(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour rows tagged on time or late against the arrival watermark, across micro-batches."""
    return late_split_result(spark, run_late_split(spark, read_table_stream(spark, folder, "user_behavior")))


def run_late_split(spark: SparkSession, rows: DataFrame, trigger: str | None = None, out: str | None = None,
                   checkpoint: str | None = None) -> str:
    out = out or work_path(spark, "late_split")
    checkpoint = checkpoint or work_path(spark, "late_split_ck")
    await_done(jobs.late_split_stream(rows.select("seq", "product_id", "ts"), out, checkpoint, trigger=trigger), trigger)
    return out


def late_split_result(spark: SparkSession, out: str) -> DataFrame:
    rows = read_log(spark, f"{out}/rows", "seq long, product_id long, ts timestamp, status string")
    return rows.select("seq", "product_id", "ts", "status")


# ------------------------------------------------------------------ counter feed to files

CHECKPOINT_INTERVAL = "10 seconds"


def exactly_once_file_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Every counter row as a ``seq,n`` text line in files that appear only on commit."""
    out, ck = work_path(spark, "counter_lines"), work_path(spark, "counter_lines_ck")
    stop_when_read(run_line_sink(read_table_stream(spark, folder, "int_stream"), out, ck, CHECKPOINT_INTERVAL))
    return committed_lines(spark, out)


def run_line_sink(rows: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Write counter rows as lines; every trigger commits its files and the checkpoint together."""
    lines = rows.select(F.concat_ws(",", F.col("seq").cast("string"), F.col("n").cast("string")).alias("value"))
    w = lines.writeStream.format("text").option("checkpointLocation", checkpoint)
    return await_done(jobs.with_trigger(w, trigger).start(out), trigger)


def committed_lines(spark: SparkSession, out: str) -> DataFrame:
    """Lines of the file sink as Spark reads them: through its commit log, so
    files of attempts that never committed are not seen."""
    parts = F.split(F.col("value"), ",")
    return spark.read.text(out).select(parts[0].cast("long").alias("seq"), parts[1].cast("int").alias("n"))


def run_view_counts(rows: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Incremental views per product over a growing log; resumes from ``checkpoint``."""
    return await_done(jobs.updated_counts(_views_of(rows), ["product_id"], out, checkpoint, trigger), trigger)


def view_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return jobs.latest_counts(spark, out, ["product_id"], "product_id long, cnt long")


# ------------------------------------------------------------------ payments as streams

def streaming_interval_join(spark: SparkSession, folder: str, delay: str = NEVER_LATE) -> DataFrame:
    """Stream-stream interval join of the ledgers: same order, gateway within 5 s of the shop time."""
    out = run_interval_join(spark, read_table_stream(spark, folder, "app_payments"),
                            read_table_stream(spark, folder, "gateway_payments"), delay)
    return spark.read.parquet(out)


def run_interval_join(spark: SparkSession, app_rows: DataFrame, gateway_rows: DataFrame, delay: str = NEVER_LATE,
                      trigger: str | None = None, out: str | None = None, checkpoint: str | None = None) -> str:
    """Pairs of the two ledger streams with equal order and gateway time within 5 s of the shop time.

    Both sides carry a watermark of ``delay``, which bounds the join state; the
    pairs go to an exactly-once file sink at ``out``.
    """
    out = out or work_path(spark, "stream_interval")
    checkpoint = checkpoint or work_path(spark, "stream_interval_ck")
    a = app_rows.select("order_id", "payment_id", F.col("ts").alias("app_ts"))
    g = gateway_rows.select(F.col("order_id").alias("g_order_id"), "txn_id", F.col("ts").alias("gateway_ts"))
    a, g = a.withWatermark("app_ts", delay), g.withWatermark("gateway_ts", delay)
    cond = (a["order_id"] == g["g_order_id"]) & F.expr(
        "gateway_ts BETWEEN app_ts - INTERVAL 5 SECONDS AND app_ts + INTERVAL 5 SECONDS")
    pairs = a.join(g, cond, "inner").select("order_id", "payment_id", "txn_id", "app_ts", "gateway_ts")
    w = pairs.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    await_done(jobs.with_trigger(w, trigger).start(out), trigger)
    return out


RECONCILED = "order_id long, payment_id long, txn_id string, status string, decided_at timestamp"


def ledger_events(app_rows: DataFrame, gateway_rows: DataFrame) -> DataFrame:
    """Both ledgers as one event feed keyed by order; ``shop`` tells whose entry it is."""
    a = app_rows.select("order_id", "ts", F.lit(True).alias("shop"), "payment_id", F.lit(None).cast("string").alias("txn_id"))
    g = gateway_rows.select("order_id", "ts", F.lit(False).alias("shop"), F.lit(None).cast("long").alias("payment_id"), "txn_id")
    return a.unionByName(g)


def run_reconciliation(spark: SparkSession, events: DataFrame, tolerance: str = "5 seconds", trigger: str | None = None,
                       out: str | None = None, checkpoint: str | None = None) -> str:
    """Reconcile the ledger event stream per order; entries may arrive in any order and however late."""
    out = out or work_path(spark, "reconciliation")
    checkpoint = checkpoint or work_path(spark, "reconciliation_ck")

    def matched(ledgers: DataFrame) -> DataFrame:
        return reconcile(ledgers.where("shop"), ledgers.where("NOT shop"), "order_id", "payment_id", "txn_id", "ts",
                         tolerance, ("app", "gateway"), decided="decided_at")

    pause = None if tolerance is None else micros(tolerance)
    await_done(revised(events, "order_id", matched, out, checkpoint, seq=None, due="decided_at", trigger=trigger,
                       cut=pause and (lambda w: epoch_us("ts") - epoch_us(F.lag("ts").over(w)) > pause)), trigger)
    return out


def reconciliation_result(spark: SparkSession, out: str, ended: bool = True) -> DataFrame:
    """Matches and unmatched entries; unless the input has ``ended``, only entries whose wait is over."""
    return standing(spark, out, RECONCILED, ended).drop("decided_at")


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The shop's and the gateway's payments read as streams and matched one to one per order within 5 s;
    every entry is reported once, unmatched ones when their wait ends."""
    events = ledger_events(read_table_stream(spark, folder, "app_payments"),
                           read_table_stream(spark, folder, "gateway_payments"))
    return reconciliation_result(spark, run_reconciliation(spark, events))


# ------------------------------------------------------------------ clicks as streams

def run_watched_clicks(spark: SparkSession, clicks: DataFrame, requests: DataFrame, trigger: str | None = None,
                       out: str | None = None) -> str:
    """Two connected streams: watch requests land in a control table; each micro-batch of clicks
    keeps the clicks whose user is the one watched at the click's time, per the control table as
    committed when the batch runs."""
    out = out or work_path(spark, "watched_clicks")
    control = f"{out}/control"
    w = requests.writeStream.format("parquet").option("checkpointLocation", f"{out}/_control_ck")
    await_done(jobs.with_trigger(w, trigger).start(control), trigger)

    def derive(batch: DataFrame, _bid: int):
        spark = batch.sparkSession
        committed = is_folder(spark, control)  # not before the first request
        requests_so_far = spark.read.schema(requests.schema).parquet(control) if committed else spark.createDataFrame([], requests.schema)
        return {"rows": as_of_filter(batch, requests_so_far, "username", "ts", "ts", "seq", "username", initial="")}

    w = clicks.select("seq", "username", "url", "ts").writeStream.foreachBatch(jobs.BatchLog(out, derive)).option(
        "checkpointLocation", f"{out}/_clicks_ck")
    await_done(jobs.with_trigger(w, trigger).start(), trigger)
    return out


def watched_user_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks of the user named by the latest watch request at the click's time, from the click and
    request streams."""
    out = run_watched_clicks(spark, read_table_stream(spark, folder, "click_log"),
                             read_table_stream(spark, folder, "watch_requests"))
    return read_log(spark, f"{out}/rows", "seq long, username string, url string, ts timestamp").drop("batch_id")


def click_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user name as a per-row changelog (``+I`` then ``-U``/``+U`` pairs)."""
    out, ck = work_path(spark, "click_changelog"), work_path(spark, "click_changelog_ck")
    await_done(jobs.count_changelog(read_table_stream(spark, folder, "click_log"), "username", "seq", out, ck))
    return read_log(spark, f"{out}/rows", "seq long, op string, username string, cnt long").select(
        "seq", "op", "username", "cnt")


def upsert_user_counts(spark: SparkSession, folder: str, buckets: int = 16) -> DataFrame:
    """Clicks per user name merged batch by batch into a keyed table (replays leave it unchanged)."""
    target, ck = work_path(spark, "user_counts_table"), work_path(spark, "user_counts_ck")
    clicks = read_table_stream(spark, folder, "click_log").where(F.col("username").isNotNull())
    counts = clicks.groupBy("username").agg(F.count(F.lit(1)).alias("cnt"))
    sink = UpsertByKey(target, "username", buckets)
    w = counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", ck)
    await_done(jobs.with_trigger(w, None).start())
    return sink.read(spark)


# ------------------------------------------------------------------ detectors on streams

def run_state_machine(spark: SparkSession, logins: DataFrame, trigger: str | None = None, out: str | None = None,
                      checkpoint: str | None = None) -> str:
    """The login state machine over a login stream."""
    out = out or work_path(spark, "login_machine")
    checkpoint = checkpoint or work_path(spark, "login_machine_ck")
    await_done(revised(logins, "user_id", failed_again, out, checkpoint, cut=lambda w: F.col("outcome") == "success", trigger=trigger), trigger)
    return out


def state_machine_result(spark: SparkSession, out: str) -> DataFrame:
    return standing(spark, out, "user_id long, seq long, ts timestamp")


def streaming_state_machine_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Third and further consecutive failed logins per user, from the login stream."""
    return state_machine_result(spark, run_state_machine(spark, read_table_stream(spark, folder, "logins")))


def run_order_deadlines(spark: SparkSession, orders: DataFrame, trigger: str | None = None, out: str | None = None,
                        checkpoint: str | None = None) -> str:
    """Payments and missed 5-second deadlines over an order-event stream."""
    out = out or work_path(spark, "order_deadlines")
    checkpoint = checkpoint or work_path(spark, "order_deadlines_ck")

    def judged(events: DataFrame) -> DataFrame:
        found = deadlines(events, "order_id", "event", "create-order", "pay-order", "5 seconds")
        return found.withColumn("status", F.when(F.col("status") == "closed", "paid").otherwise(F.col("status")))

    # an event bears on deadlines up to 5 s after it, and these on events up to 5 s before them
    await_done(revised(orders, "order_id", judged, out, checkpoint, reach="10 seconds", due="event_ts", trigger=trigger), trigger)
    return out


def order_deadline_result(spark: SparkSession, out: str, ended: bool = True) -> DataFrame:
    """Paid and timed-out orders; unless the input has ``ended``, only deadlines that time has passed."""
    return standing(spark, out, "order_id long, status string, event_ts timestamp", ended)


def streaming_order_deadline(spark: SparkSession, folder: str) -> DataFrame:
    """Paid and timed-out orders from the order-event stream, state kept across batches."""
    return order_deadline_result(spark, run_order_deadlines(spark, read_table_stream(spark, folder, "order_events")))


def gapped_top3(rows: DataFrame) -> DataFrame:
    """Top 3 products per 1-minute window starting every 5 minutes."""
    counts = gapped_count(_views_of(rows), ["product_id"], "ts", "1 minute", "5 minutes")
    return top_n_by_count(counts, ["window_start"], "product_id", 3).select(
        "window_start", "window_end", "rank", "product_id", "cnt")


# ------------------------------------------------------------------ SQL with declared tables

WINDOWED_USER_COUNTS_SQL = """
SELECT username, window.start AS window_start, window.end AS window_end, COUNT(username) AS cnt
FROM {view} GROUP BY username, window(ts, '5 seconds')
"""


def sql_ddl_windowed_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user name in 5-second windows, over a click source declared in SQL with event
    time and a 3-second watermark, inserted into a declared sink table."""
    tag = work_path(spark, "t").rsplit("-", 1)[-1]
    src, sink, view = f"timed_clicks_{tag}", f"windowed_user_counts_{tag}", f"timed_clicks_batch_{tag}"
    out, ck = work_path(spark, "sql_windowed"), work_path(spark, "sql_windowed_ck")
    spark.sql(f"CREATE TABLE {src} (username STRING, url STRING, ts TIMESTAMP) USING parquet "
              f"OPTIONS ({declared_source(spark, folder, 'click_log')})")
    spark.sql(f"CREATE TABLE {sink} (username STRING, window_start TIMESTAMP, window_end TIMESTAMP, cnt BIGINT) "
              f"USING parquet LOCATION '{work_path(spark, 'sql_windowed_sink')}'")
    stream = spark.sql(f"SELECT * FROM STREAM({src}) WATERMARK ts DELAY OF INTERVAL 3 SECONDS")
    await_done(jobs.sql_partials(stream, view, WINDOWED_USER_COUNTS_SQL.format(view=view), out, ck))
    read_log(spark, f"{out}/partials",
             "username string, window_start timestamp, window_end timestamp, cnt long").createOrReplaceTempView(f"{view}_parts")
    spark.sql(f"INSERT INTO {sink} SELECT username, window_start, window_end, SUM(cnt) FROM {view}_parts "
              f"GROUP BY username, window_start, window_end")
    return spark.table(sink)


# ------------------------------------------------------------------ message topics

def kafka_publish_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """The records that publishing the behaviour files produces: one unkeyed record per line.

    ``eddy.sources.kafka.publish`` writes them to a topic when the Kafka
    connector and a broker are available.
    """
    return line_records(lines_under(read_table(spark, folder, "landing_lines"), BEHAVIOR_PREFIX))


def run_record_top3(spark: SparkSession, records: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> DataFrame:
    """Top 3 viewed products per 1-minute window every 5 minutes from a stream of behaviour records.

    Unparseable records go to ``out/quarantine``; partial counts are combined and
    the ranking is written to ``out/ranking``.
    """
    q = jobs.parsed_partials(
        classify_behavior_records(records), out, checkpoint, _behavior_parse,
        lambda rows: gapped_count(_views_of(rows), ["product_id"], "ts", "1 minute", "5 minutes"), trigger,
    )
    await_done(q)
    counts = jobs.summed(spark, out, ["product_id", "window_start", "window_end"],
                         "product_id string, window_start timestamp, window_end timestamp, cnt long")
    ranked = top_n_by_count(counts, ["window_start"], "product_id", 3)
    ranked.select("window_start", "window_end", "rank", "product_id", "cnt").write.parquet(f"{out}/ranking")
    return spark.read.parquet(f"{out}/ranking")


# ------------------------------------------------------------------ the same results in SQL, for checks

_VIEW_LINES_SQL = f"""{BEHAVIOR_FIELDS_SQL.strip()},
pv AS (SELECT f[1] AS user_id, f[2] AS product_id,
              CAST(CASE WHEN ltrim(f[5], '0') = '' THEN '0' ELSE ltrim(f[5], '0') END AS BIGINT) * 1000000 AS t
       FROM v WHERE ok AND f[4] = 'pv')
"""

CSV_SLIDING_VIEW_COUNTS_SQL = f"""
WITH {_VIEW_LINES_SQL},
w AS (SELECT product_id, t // 300000000 - i AS w FROM pv, range(12) r(i))
SELECT product_id, make_timestamp(w * 300000000) AS window_start, make_timestamp(w * 300000000 + 3600000000) AS window_end,
       count(*) AS cnt FROM w GROUP BY product_id, w
"""

CSV_HOT_ITEMS_TOP3_SQL = f"""
WITH {_VIEW_LINES_SQL},
w AS (SELECT product_id, t // 120000000 - i AS w FROM pv, range(5) r(i)),
c AS (SELECT w, product_id, count(*) AS cnt FROM w GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY cnt DESC, product_id) AS rank FROM c)
SELECT make_timestamp(w * 120000000) AS window_start, make_timestamp(w * 120000000 + 600000000) AS window_end,
       CAST(rank AS INTEGER) AS rank, product_id, cnt FROM r WHERE rank <= 3
"""

CSV_HOURLY_UNIQUE_VISITORS_SQL = f"""
WITH {_VIEW_LINES_SQL}
SELECT make_timestamp((t // 3600000000) * 3600000000) AS window_start,
       make_timestamp((t // 3600000000) * 3600000000 + 3600000000) AS window_end, count(DISTINCT user_id) AS uv
FROM pv GROUP BY t // 3600000000
"""

KEYED_LINE_WINDOW_COUNTS_SQL = f"""
WITH {KEYED_FIELDS_SQL}
SELECT key, make_timestamp((secs // 10) * 10000000) AS window_start, make_timestamp((secs // 10) * 10000000 + 10000000) AS window_end,
       count(*) AS cnt FROM v GROUP BY key, secs // 10
"""

STREAMING_WORD_COUNT_SQL = WORD_COUNTS_SQL

STREAM_AS_VIEW_SQL = """
SELECT '+I' AS op, user_id, product_id, category_id, type, ts FROM user_behavior WHERE type = 'pv'
"""

SQL_HOP_VIEW_COUNTS_SQL = """
WITH w AS (SELECT product_id, epoch_us(ts) // 300000000 - i AS w FROM user_behavior, range(12) r(i) WHERE type = 'pv')
SELECT product_id, count(*) AS cnt, make_timestamp(w * 300000000) AS window_start,
       make_timestamp(w * 300000000 + 3600000000) AS window_end FROM w GROUP BY product_id, w
"""

SQL_HOT_ITEMS_SQL = """
WITH w AS (SELECT product_id, epoch_us(ts) // 300000000 - i AS w FROM user_behavior, range(12) r(i) WHERE type = 'pv'),
c AS (SELECT w, product_id, count(*) AS cnt FROM w GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY cnt DESC, CAST(product_id AS VARCHAR)) AS row_num FROM c)
SELECT make_timestamp(w * 300000000) AS window_start, make_timestamp(w * 300000000 + 3600000000) AS window_end,
       product_id, cnt, CAST(row_num AS INTEGER) AS row_num FROM r WHERE row_num <= 3
"""

EXACTLY_ONCE_FILE_SINK_SQL = "SELECT seq, n FROM int_stream"

CLICK_COUNT_CHANGELOG_SQL = """
WITH r AS (SELECT seq, username, row_number() OVER (PARTITION BY username ORDER BY seq) AS c FROM click_log)
SELECT seq, '+I' AS op, username, CAST(1 AS BIGINT) AS cnt FROM r WHERE c = 1
UNION ALL SELECT seq, '-U', username, c - 1 FROM r WHERE c > 1
UNION ALL SELECT seq, '+U', username, c FROM r WHERE c > 1
"""

UPSERT_USER_COUNTS_SQL = "SELECT username, count(*) AS cnt FROM click_log WHERE username IS NOT NULL GROUP BY username"

SQL_DDL_WINDOWED_USER_COUNTS_SQL = """
SELECT username, make_timestamp((epoch_us(ts) // 5000000) * 5000000) AS window_start,
       make_timestamp((epoch_us(ts) // 5000000) * 5000000 + 5000000) AS window_end, count(username) AS cnt
FROM click_log GROUP BY username, epoch_us(ts) // 5000000
"""

KAFKA_PUBLISH_BEHAVIOR_SQL = """
SELECT CAST(NULL AS VARCHAR) AS key, line AS value FROM landing_lines WHERE starts_with(path, 'landing/behavior/')
"""
