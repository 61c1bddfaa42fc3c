"""Live jobs over feeds that arrive in pieces and out of order, stopped and restarted
after each piece: what stands must equal the batch operators over all rows so far."""

import datetime as dt
import random
import time

import pytest
from oracle import spark_rows
from pyspark.sql import functions as F

from eddy.operators.lateness import allowed_lateness
from eddy.operators.patterns import orders_after_failures
from eddy.operators.timers import rising_alerts
from eddy.operators.windows import fire_each_row, fire_periodic, session_count
from eddy.plans import live
from eddy.session import work_path
from eddy.sources.tables import schema_of

START = dt.datetime(2026, 3, 2)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def feed(spark, name):
    """A folder that pieces of a feed can be added to, and the stream over it."""
    folder = work_path(spark, f"feed_{name}")

    def add(rows):
        spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.mode("append").parquet(folder)

    return add, lambda: spark.readStream.schema(schema_of(name)).parquet(folder)


def sensor_rows(rng):
    rows = [(k, f"s{k % 2}", rng.choice([20.0, 20.1, 20.2, 20.3, None]), at(k * 0.2 + rng.choice([0, 0, 0, 0.3, 3]))) for k in range(240)]
    # one sensor that has only risen for hours: its state goes back to the first reading
    return rows + [(500 + k, "up", float(k), at(k * 1800)) for k in range(12)]


def click_rows(rng):
    return [(k, rng.choice(["ann", "bob", None, "Ann"]), "./home", at(k * 400 + rng.choice([0, 0, -900, 7000])), at(k * 400)) for k in range(250)]


def behavior_rows(rng):
    rows = [(k, 1, rng.choice([7, 8]), None, "pv", at(k // 3 + rng.choice([0, 0, 0, -4, -9, -20]))) for k in range(200)]
    return rows + [rows[59], rows[60], rows[199]]


def line_rows(rng):
    stamp = lambda k: int((at(k // 4 + rng.choice([0, 0, 15])) - dt.datetime(1970, 1, 1)).total_seconds())
    return [("landing/keyed/feed-1", k, rng.choice(["a", "b"]) + f" {stamp(k)}" if k % 9 else "broken") for k in range(1, 180)]


def parsed(lines):
    rows = live.classify_keyed(lines).where("valid").select("key", "ts", "path", "line_no")
    return fire_each_row(rows, ["key"], "ts", "10 seconds", ["path", "line_no"])


def named(clicks):
    return clicks.where("username IS NOT NULL")


CASES = {
    "sensors": ("sensor_readings", sensor_rows, live.watch_sensors, live.sensor_alerts, "alert_ts",
                lambda r: rising_alerts(r, "sensor_id", "temperature")),
    "sessions": ("click_log", click_rows, live.watch_sessions, live.sessions, "session_end",
                 lambda c: session_count(named(c), "username", "ts", "30 minutes")),
    "daily clicks": ("click_log", click_rows, live.watch_daily_clicks, live.daily_clicks, "tick_ts",
                     lambda c: fire_periodic(named(c), "username", "ts", "seq", "1 day", "1 hour")),
    "lines": ("landing_lines", line_rows, live.watch_lines, live.line_counts, None, parsed),
    "products": ("user_behavior", behavior_rows, live.watch_products, live.product_counts, None,
                 lambda b: allowed_lateness(b.select("seq", "product_id", "ts"), "product_id")[0]),
}


@pytest.mark.parametrize("name", CASES)
def test_live_job_equals_batch_after_every_restart(spark, name):
    table, make, watch, result, due, batch = CASES[name]
    rows = make(random.Random(8))
    add, stream = feed(spark, table)
    out, checkpoint = work_path(spark, "live"), work_path(spark, "live_ck")
    size, seen = len(rows) // 3 + 1, []
    for start in range(0, len(rows), size):
        piece = rows[start : start + size]
        add(piece)
        seen += piece
        live.await_done(watch(stream(), out, checkpoint))
        so_far = spark.createDataFrame(seen, schema_of(table))
        want = batch(so_far)
        assert spark_rows(result(spark, out, ended=True).select(want.columns)) == spark_rows(want)
        if due:
            now = max(r[[f.name for f in schema_of(table)].index("ts")] for r in seen if r[2 if table == "sensor_readings" else 1] is not None)
            published = spark_rows(result(spark, out).select(want.columns))
            assert published == spark_rows(want.where(F.col(due) <= F.lit(now))) and published
    if name == "products":
        want = allowed_lateness(so_far.select("seq", "product_id", "ts"), "product_id")[1]
        assert spark_rows(live.too_late_rows(spark, out).select(want.columns)) == spark_rows(want)


def test_break_in_flags_are_withdrawn_by_late_logins(spark):
    add_logins, logins = feed(spark, "logins")
    add_orders, orders = feed(spark, "order_events")
    out, checkpoint = work_path(spark, "flags"), work_path(spark, "flags_ck")

    def flags(new_logins, new_orders):
        if new_logins:
            add_logins([(seq, 1, outcome, at(t)) for seq, outcome, t in new_logins])
        if new_orders:
            add_orders([(seq, 10 + seq, 1, "create-order", at(t)) for seq, t in new_orders])
        live.await_done(live.watch_break_ins(logins(), orders(), out, checkpoint))
        return sorted((r.order_seq, r.login_seq, r.failures) for r in live.break_in_flags(spark, out).collect())

    assert flags([(1, "fail", 1), (2, "fail", 2), (3, "fail", 3), (4, "success", 4)], [(1, 5), (2, 4), (3, 3)]) == [(1, 4, 3), (2, 4, 3)]
    assert flags([(5, "fail", 0), (5, "fail", 0)], []) == [(1, 4, 4), (2, 4, 4)]
    assert flags([(6, "success", 2.5)], [(4, 90000)]) == [(3, 6, 3)]  # a login in between took the failures
    assert flags([(7, "fail", 2.6), (8, "fail", 2.7)], []) == [(1, 4, 3), (2, 4, 3), (3, 6, 3), (4, 4, 3)]


def test_live_job_runs_until_stopped_and_resumes(spark):
    add, stream = feed(spark, "sensor_readings")
    out, checkpoint = work_path(spark, "running"), work_path(spark, "running_ck")
    add([(1, "s", 1.0, at(0)), (2, "s", 2.0, at(1))])
    query = live.watch_sensors(stream(), out, checkpoint, trigger="1 second")

    def wait_for(batch):
        until = time.time() + 120
        while query.lastProgress is None or query.lastProgress.batchId < batch or query.status["isTriggerActive"]:
            assert query.isActive and time.time() < until
            time.sleep(0.2)

    wait_for(0)
    assert live.sensor_alerts(spark, out).count() == 0  # time has not reached the alert
    add([(3, "s", 2.0, at(3))])
    wait_for(1)
    assert live.sensor_alerts(spark, out).count() == 1 and query.isActive
    query.stop()
    add([(4, "s", 0.0, at(1.5))])  # late: the fall that disproves it
    live.await_done(live.watch_sensors(stream(), out, checkpoint))
    assert [r.alert_ts for r in live.sensor_alerts(spark, out, ended=True).collect()] == [at(4)]


def test_orders_after_failures_matches_a_loop(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 2]), k, at(rng.randint(0, 20000)), rng.choice(["fail", "fail", "fail", "success", "order"]), k) for k in range(400)]
    want = set()
    for user in (1, 2):
        fails, login = 0, None
        for _, seq, ts, kind, order in sorted((r for r in rows if r[0] == user), key=lambda r: (r[2], r[3] == "order", r[1])):
            if kind == "order" and login and login[2] >= 3:
                want.add((seq, order, user, *login))
            elif kind == "success":
                login, fails = (seq, ts, fails), 0
            fails += kind == "fail"
    df = spark.createDataFrame(rows + rows[:50], "user_id long, seq long, ts timestamp, kind string, order_id long")
    got = [(r.order_seq, r.order_id, r.user_id, r.login_seq, r.login_ts, r.failures) for r in orders_after_failures(df, "user_id").collect()]
    assert len(got) == len(want) > 20 and set(got) == want
