"""Jobs over the order life cycle (``order_events``): routing, payment
timeouts, deadlines and a per-order fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.custom import keyed_fold as _keyed_fold
from eddy.operators.machines import run_machine
from eddy.operators.patterns import deadlines, distinct_events, followed_within, with_next
from eddy.operators.transforms import tag_outputs, write_outputs
from eddy.session import work_path
from eddy.sources.tables import read_table

CREATE, PAY, MODIFY = "create-order", "pay-order", "modify-order"


def orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_events")


def route_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Known event types to the main output, everything else to the side output, in one pass."""
    tagged = tag_outputs(orders(spark, folder), F.col("event").isin(CREATE, PAY, MODIFY))
    path = work_path(spark, "order_routes")
    write_outputs(tagged, path)
    return spark.read.schema(tagged.schema).parquet(path).select("seq", "order_id", "user_id", "event", "ts", "output")


ROUTE_OUTPUTS_SQL = """
SELECT seq, order_id, user_id, event, ts,
       CASE WHEN event IN ('create-order', 'pay-order', 'modify-order') THEN 'main' ELSE 'side' END AS output
FROM order_events
"""


def order_payment_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Creates directly followed by a pay within 5 s are ``paid``; creates without one time out.

    Matches go to the main output and timeouts to a side output.
    """
    m = followed_within(orders(spark, folder), "order_id", "event", CREATE, PAY, "5 seconds")
    m = m.select("order_id", F.col("first_seq").alias("create_seq"), F.col("first_ts").alias("create_ts"),
                 F.when(F.col("status") == "matched", F.lit("paid")).otherwise(F.col("status")).alias("status"),
                 "event_ts")
    path = work_path(spark, "order_timeouts")
    write_outputs(m, path, tag="status")
    return spark.read.schema(m.schema).parquet(path).select("order_id", "create_seq", "create_ts", "status", "event_ts")


# One row per distinct event (copies share seq), then the next event of the order.
_ORDER_NEXT_SQL = """
e AS (SELECT DISTINCT seq, order_id, event, ts FROM order_events),
n AS (SELECT *, lead(event) OVER w AS ne, lead(ts) OVER w AS nt FROM e
      WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq))
"""

ORDER_PAYMENT_TIMEOUTS_SQL = f"""
WITH {_ORDER_NEXT_SQL}
SELECT order_id, seq AS create_seq, ts AS create_ts,
       CASE WHEN nt IS NULL OR epoch_us(nt) - epoch_us(ts) >= 5000000 THEN 'timeout' ELSE 'paid' END AS status,
       CASE WHEN nt IS NULL OR epoch_us(nt) - epoch_us(ts) >= 5000000 THEN make_timestamp(epoch_us(ts) + 5000000)
            ELSE CAST(nt AS TIMESTAMP) END AS event_ts
FROM n WHERE event = 'create-order'
  AND (nt IS NULL OR epoch_us(nt) - epoch_us(ts) >= 5000000 OR ne = 'pay-order')
"""


def order_deadline(spark: SparkSession, folder: str) -> DataFrame:
    """Every pay reported ``paid``; each create's 5-second deadline reports ``timeout`` unless paid by then."""
    d = deadlines(orders(spark, folder), "order_id", "event", CREATE, PAY, "5 seconds")
    return d.select("order_id", F.when(F.col("status") == "closed", F.lit("paid")).otherwise(F.col("status")).alias("status"),
                    "event_ts")


ORDER_DEADLINE_SQL = """
WITH e AS (SELECT DISTINCT seq, order_id, event, epoch_us(ts) AS t FROM order_events
           WHERE event IN ('create-order', 'pay-order')),
d AS (SELECT DISTINCT order_id, t + 5000000 AS t FROM e WHERE event = 'create-order'),
u AS (SELECT order_id, t, seq, event, 0 AS kind FROM e
      UNION ALL SELECT order_id, t, NULL, NULL, 1 FROM d),
l AS (SELECT *, last_value(event IGNORE NULLS) OVER (PARTITION BY order_id ORDER BY t, kind, seq
                                                     ROWS UNBOUNDED PRECEDING) AS latest FROM u)
SELECT order_id, 'paid' AS status, make_timestamp(t) AS event_ts FROM e WHERE event = 'pay-order'
UNION ALL
SELECT order_id, 'timeout', make_timestamp(t) FROM l WHERE kind = 1 AND latest = 'create-order'
"""


def _lifecycle_step(state, row):
    """Fold one order's events: remember the first create, report each pay with its delay since that create."""
    # row: (order_id, seq, event, ts_us)
    order_id, seq, event, t = row[0], int(row[1]), row[2], int(row[3])
    first_create, pays, last_seq = state
    if seq == last_seq:
        return state, []
    out = []
    if event == CREATE and first_create is None:
        first_create = t
    elif event == PAY:
        pays += 1
        delay = None if first_create is None else t - first_create
        out.append((order_id, seq, pays, delay))
    return (first_create, pays, seq), out


def keyed_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, in time order: each payment with its number and its delay since the order's first create."""
    o = orders(spark, folder).select("order_id", "seq", "event", F.unix_micros("ts").alias("t"))
    out = _keyed_fold(o, ["order_id"], ["t", "seq"], lambda: (None, 0, None), _lifecycle_step,
                      "order_id long, pay_seq long, pay_number int, delay_us long")
    return out.select("order_id", "pay_seq", "pay_number", (F.col("delay_us") / 1e6).alias("seconds_since_create"))


KEYED_FOLD_SQL = """
WITH e AS (SELECT DISTINCT seq, order_id, event, epoch_us(ts) AS t FROM order_events),
w AS (SELECT *, min(CASE WHEN event = 'create-order' THEN t END) OVER o AS first_create,
             sum(CASE WHEN event = 'pay-order' THEN 1 ELSE 0 END) OVER o AS pay_number
      FROM e WINDOW o AS (PARTITION BY order_id ORDER BY t, seq ROWS UNBOUNDED PRECEDING))
SELECT order_id, seq AS pay_seq, CAST(pay_number AS INTEGER) AS pay_number,
       (t - first_create) / 1e6 AS seconds_since_create
FROM w WHERE event = 'pay-order'
"""


#: How an order's status may change.
ORDER_STATUS = {("new", CREATE): "open", ("open", MODIFY): "open", ("open", PAY): "paid"}


def status_history(events: DataFrame, table: dict[tuple[str, str], str] = ORDER_STATUS, initial: str = "new") -> tuple[DataFrame, DataFrame]:
    """Each order's statuses with the time they held, and the events that ``table`` doesn't allow.

    An impossible event changes nothing; it comes back with the status it ``met``.
    """
    run = run_machine(events.select("order_id", "seq", "event", "ts"), "order_id", "event", table, initial, unknown="stay")
    allowed = distinct_events(run.where(F.col("state").isNotNull()), "order_id").select("order_id", "seq", "state", "ts", "_b")
    spans = with_next(allowed, "order_id", ["ts"], 1).select(
        "order_id", "seq", F.col("state").alias("status"), F.col("ts").alias("valid_from"), F.col("_next1_ts").alias("valid_to"))
    return spans, run.where(F.col("state").isNull()).drop("state")


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each order was open and paid; impossible events go to a side output with the status they met."""
    spans, impossible = status_history(orders(spark, folder))
    impossible.write.parquet(work_path(spark, "impossible_order_events"))
    return spans


ORDER_STATUS_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT seq, order_id, event, ts FROM order_events),
c AS (SELECT *, count(CASE WHEN event = 'create-order' THEN 1 END) OVER w AS creates FROM e
      WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq)),
-- the first create opens an order, the first pay after it closes it
p AS (SELECT *, count(CASE WHEN event = 'pay-order' AND creates > 0 THEN 1 END) OVER w AS pays FROM c
      WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq)),
k AS (SELECT order_id, seq, ts, CASE WHEN event = 'pay-order' THEN 'paid' ELSE 'open' END AS status FROM p
      WHERE event = 'create-order' AND creates = 1
         OR event = 'modify-order' AND creates > 0 AND pays = 0
         OR event = 'pay-order' AND creates > 0 AND pays = 1)
SELECT order_id, seq, status, ts AS valid_from, lead(ts) OVER (PARTITION BY order_id ORDER BY ts, seq) AS valid_to FROM k
"""
