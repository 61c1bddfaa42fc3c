"""Jobs that answer questions about the shop: journeys, retention, capacity, disorder, differences.

Each takes ``(spark, folder)`` and returns a lazy DataFrame; the SQL beside it
states the same result over tables registered under their feed names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.time import epoch_us, micros
from eddy.operators.running import Running, running
from eddy.operators.series import even_series, peak_open
from eddy.operators.windows import session_count
from eddy.sources.tables import read_table


def purchase_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with the buyer's views and cart actions of the product since the previous purchase.

    An action belongs to the journey numbered by the purchases before it.
    """
    actions = read_table(spark, folder, "user_behavior").where(F.col("type").isin("pv", "cart", "buy"))
    actions = actions.select("seq", "user_id", "product_id", "type", "ts", epoch_us("ts").alias("at")).dropDuplicates(["seq"])
    bought = F.col("type") == "buy"
    numbered = running(actions, "at", [Running("journey", "count", F.when(bought, 1))], ["user_id", "product_id"],
                       strict=True, bucket_width=micros("1 day"), tie=["seq"])
    journeys = numbered.groupBy("user_id", "product_id", "journey").agg(
        F.max(F.when(bought, F.struct("seq", "ts"))).alias("purchase"),
        F.count_if(F.col("type") == "pv").alias("views"), F.count_if(F.col("type") == "cart").alias("carts"),
        F.min(F.when(F.col("type") == "pv", F.col("ts"))).alias("first_view_ts"))
    return journeys.where("purchase is not null").select("purchase.seq", "user_id", "product_id", "purchase.ts", "views", "carts", "first_view_ts")


PURCHASE_JOURNEYS_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, product_id, type, ts FROM user_behavior WHERE type IN ('pv', 'cart', 'buy')),
b AS (SELECT *, lag(ts) OVER w AS last_ts, lag(seq) OVER w AS last_seq FROM a WHERE type = 'buy'
      WINDOW w AS (PARTITION BY user_id, product_id ORDER BY ts, seq))
SELECT b.seq, b.user_id, b.product_id, b.ts, count(*) FILTER (a.type = 'pv') AS views, count(*) FILTER (a.type = 'cart') AS carts,
       min(a.ts) FILTER (a.type = 'pv') AS first_view_ts
FROM b LEFT JOIN a ON a.user_id = b.user_id AND a.product_id = b.product_id AND (a.ts < b.ts OR a.ts = b.ts AND a.seq < b.seq)
  AND (b.last_ts IS NULL OR a.ts > b.last_ts OR a.ts = b.last_ts AND a.seq > b.last_seq)
GROUP BY b.seq, b.user_id, b.product_id, b.ts
"""


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Users of each first day who were active again, by days since.

    A user is reduced to the set of active days before the shuffle.
    """
    day = F.floor(epoch_us("ts") / micros("1 day")).cast("int")
    days = read_table(spark, folder, "user_behavior").groupBy("user_id").agg(F.collect_set(day).alias("days"))
    active = days.select(F.array_min("days").alias("cohort"), F.explode("days").alias("day"))
    counted = active.groupBy("cohort", (F.col("day") - F.col("cohort")).alias("days_later")).agg(F.count("*").alias("users"))
    size = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return counted.select(F.date_from_unix_date("cohort").alias("cohort_day"), "days_later", "users", (F.col("users") / size).alias("retention"))


USER_RETENTION_SQL = """
WITH f AS (SELECT user_id, CAST(min(ts) AS DATE) AS cohort_day FROM user_behavior GROUP BY 1),
n AS (SELECT cohort_day, count(*) AS size FROM f GROUP BY 1)
SELECT cohort_day, CAST(CAST(ts AS DATE) - cohort_day AS INT) AS days_later, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) / any_value(size) AS retention
FROM user_behavior JOIN f USING (user_id) JOIN n USING (cohort_day) GROUP BY 1, 2
"""


def disorder_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many behaviour rows need which tolerated disorder, in whole seconds, to be on time."""
    rows = read_table(spark, folder, "user_behavior").select("seq", epoch_us("ts").alias("at"))
    rows = running(rows, "seq", [Running("latest", "max", F.col("at"))], strict=True)
    behind = F.col("latest") - 1_000 - F.col("at")  # of a watermark without tolerance
    needed = F.when(behind > 0, F.ceil(behind / 1_000_000)).otherwise(0).cast("long")
    counted = rows.groupBy(needed.alias("delay_seconds")).agg(F.count("*").alias("cnt"))
    so_far = running(counted, "delay_seconds", [Running("on_time", "sum", F.col("cnt"))], bucket_width=3_600)
    return so_far.crossJoin(F.broadcast(counted.agg(F.sum("cnt").alias("total")))).select(
        "delay_seconds", "cnt", (F.col("on_time") / F.col("total")).alias("on_time_share"))


DISORDER_PROFILE_SQL = """
WITH m AS (SELECT seq, max(epoch_us(ts)) AS latest FROM user_behavior GROUP BY seq),
p AS (SELECT seq, max(latest) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM m),
d AS (SELECT CAST(greatest(0, coalesce(ceil((p.latest - 1000 - epoch_us(ts)) / 1000000), 0)) AS BIGINT) AS delay_seconds
      FROM user_behavior JOIN p USING (seq))
SELECT delay_seconds, count(*) AS cnt, sum(count(*)) OVER (ORDER BY delay_seconds) / sum(count(*)) OVER () AS on_time_share
FROM d GROUP BY 1
"""


def peak_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """The most visitors online at once in every hour; a visit lasts until 30 minutes after its last click."""
    clicks = read_table(spark, folder, "click_log").where("username is not null")
    return peak_open(session_count(clicks, "username", "ts", "30 minutes"), "session_start", "session_end", "1 hour")


PEAK_VISITORS_SQL = """
WITH c AS (SELECT username, epoch_us(ts) AS t, epoch_us(lag(ts) OVER (PARTITION BY username ORDER BY ts)) AS before
           FROM click_log WHERE username IS NOT NULL),
n AS (SELECT *, count(*) FILTER (before IS NULL OR t - before >= 1800000000) OVER (PARTITION BY username ORDER BY t) AS visit FROM c),
s AS (SELECT min(t) AS a, max(t) + 1800000000 AS b FROM n GROUP BY username, visit),
i AS (SELECT a AS t FROM s UNION SELECT unnest(generate_series((a // 3600000000 + 1) * 3600000000, b - 1, 3600000000)) FROM s),
o AS (SELECT i.t, i.t // 3600000000 * 3600000000 AS w, count(*) AS online FROM i JOIN s ON s.a <= i.t AND i.t < s.b GROUP BY i.t)
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 3600000000) AS window_end, online AS peak, make_timestamp(t) AS peak_ts
FROM o QUALIFY row_number() OVER (PARTITION BY w ORDER BY online DESC, t) = 1
"""


def sensor_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Time-weighted average, lowest and highest temperature of every sensor and minute, silent minutes included."""
    finite = "temperature is not null and not isnan(temperature) and abs(temperature) < double('infinity')"
    series = even_series(read_table(spark, folder, "sensor_readings").where(finite), "sensor_id", "temperature", "1 minute")
    return series.select("sensor_id", F.col("step_start").alias("minute_start"), "readings", F.col("avg").alias("avg_temperature"),
                         F.col("min").alias("min_temperature"), F.col("max").alias("max_temperature"))


SENSOR_MINUTES_SQL = """
WITH r AS (SELECT sensor_id, epoch_us(ts) AS t, seq, temperature AS v FROM sensor_readings WHERE isfinite(temperature)),
u AS (SELECT sensor_id, t, arg_max(v, seq) AS v FROM r GROUP BY 1, 2),
h AS (SELECT *, coalesce(lead(t) OVER (PARTITION BY sensor_id ORDER BY t), (t // 60000000 + 1) * 60000000) AS e FROM u),
m AS (SELECT sensor_id, unnest(generate_series(min(t) // 60000000 * 60000000, max(t), 60000000)) AS m FROM r GROUP BY 1),
n AS (SELECT sensor_id, t // 60000000 * 60000000 AS m, count(*) AS n FROM r GROUP BY 1, 2)
SELECT m.sensor_id, make_timestamp(m.m) AS minute_start, coalesce(any_value(n.n), 0) AS readings,
       sum(v * (least(e, m.m + 60000000) - greatest(t, m.m))) / sum(least(e, m.m + 60000000) - greatest(t, m.m)) AS avg_temperature,
       min(v) AS min_temperature, max(v) AS max_temperature
FROM m JOIN h ON h.sensor_id = m.sensor_id AND h.t < m.m + 60000000 AND h.e > m.m LEFT JOIN n ON n.sensor_id = m.sensor_id AND n.m = m.m
GROUP BY m.sensor_id, m.m
"""


def settlement_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose payments in the shop's books differ from what the gateway settled; both ledgers are summed in one shuffle."""
    cents, none, settled = F.col("amount_cents"), F.lit(0).cast("long"), F.col("status") == "SETTLED"
    shop = read_table(spark, folder, "app_payments").select("order_id", cents.alias("shop"), none.alias("settled"), none.alias("pending"))
    gateway = read_table(spark, folder, "gateway_payments").select(
        "order_id", none.alias("shop"), F.when(settled, cents).otherwise(0).alias("settled"), F.when(settled, 0).otherwise(cents).alias("pending"))
    sums = shop.unionByName(gateway).groupBy("order_id").agg(*(F.sum(c).alias(f"{c}_cents") for c in ("shop", "settled", "pending")))
    return sums.withColumn("difference_cents", F.col("shop_cents") - F.col("settled_cents")).where("difference_cents <> 0")


SETTLEMENT_DIFFERENCES_SQL = """
WITH s AS (SELECT order_id, sum(amount_cents) AS shop FROM app_payments GROUP BY 1),
g AS (SELECT order_id, sum(amount_cents) FILTER (status = 'SETTLED') AS settled, sum(amount_cents) FILTER (status <> 'SETTLED') AS pending
      FROM gateway_payments GROUP BY 1),
j AS (SELECT order_id, CAST(coalesce(shop, 0) AS BIGINT) AS shop_cents, CAST(coalesce(settled, 0) AS BIGINT) AS settled_cents,
             CAST(coalesce(pending, 0) AS BIGINT) AS pending_cents FROM s FULL JOIN g USING (order_id))
SELECT *, shop_cents - settled_cents AS difference_cents FROM j WHERE shop_cents <> settled_cents
"""
