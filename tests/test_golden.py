"""Small hand-made inputs with known answers, including the edge cases the
operators decide (ties, equal times, repeats, empty words)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eddy.operators import aggregates, joins, lateness, patterns, ranking, reconcile, throttle, timers, transforms, windows
from eddy.operators.graph import dag_paths
from eddy.operators.machines import run_machine
from eddy.plans.alerts import LOGIN_MACHINE, failed_again


def ts(seconds):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def secs(value):
    return (value - dt.datetime(1970, 1, 1)).total_seconds()


def test_tokenize_keeps_inner_empty_words(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("   ",), ("x\ty",)], "line string")
    got = sorted((r.line, r.pos, r.token) for r in transforms.tokenize(df, "line", keep=["line"]).collect())
    assert got == sorted([(" a  b  ", 1, ""), (" a  b  ", 2, "a"), (" a  b  ", 3, ""), (" a  b  ", 4, "b"),
                          ("", 1, ""), ("x\ty", 1, "x\ty")])


def test_fan_out(spark):
    df = spark.createDataFrame([("white",), ("black",), ("blue",), (None,)], "c string")
    got = sorted(r.value for r in transforms.fan_out(df, "c", "white", "black", "other").collect())
    assert got == sorted(["white", "black", "black", "other", "other"])


def test_running_sum_per_key(spark):
    df = spark.createDataFrame([(i, i) for i in range(1, 9)], "seq long, n int")
    out = aggregates.running_sum(df, (F.col("n") % 3).cast("int"), "n", "seq", bucket_width=2)
    got = {r.seq: (r.key, r.running_sum) for r in out.collect()}
    assert [got[s][1] for s in (3, 6)] == [3, 9]
    assert [got[s][1] for s in (1, 4, 7)] == [1, 5, 12]
    assert [got[s][1] for s in (2, 5, 8)] == [2, 7, 15]


def test_running_stats_integer_average(spark):
    df = spark.createDataFrame([(1, 1), (2, 10)], "seq long, n int")
    last = aggregates.running_stats(df, "n", "seq").orderBy("seq").collect()[-1]
    assert (last.max_n, last.min_n, last.avg_n, last.sum_n, last.cnt) == (10, 1, 5, 11, 2)


def test_running_buckets_match_single_window(spark):
    rows = [(s, (s * 7919) % 13, s % 4) for s in range(200)] + [(50, 3, 2), (50, 3, 2)]
    df = spark.createDataFrame(rows, "seq long, v int, k int")
    from pyspark.sql import Window
    from eddy.operators.running import Running, running
    for strict in (False, True):
        got = running(df, "seq", [Running("s", "sum", F.col("v")), Running("m", "max", F.col("v"))], keys=["k"],
                      strict=strict, bucket_width=7)
        w = Window.partitionBy("k").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1 if strict else 0)
        want = df.select("seq", "v", "k", F.sum("v").over(w).alias("s"), F.max("v").over(w).alias("m"))
        assert sorted(map(tuple, got.select("seq", "v", "k", "s", "m").collect())) == sorted(map(tuple, want.collect()))


def test_sorted_history_keeps_duplicates(spark):
    df = spark.createDataFrame([(3,), (1,), (3,), (2,)], "n int")
    out = aggregates.sorted_history(df, (F.col("n") % 2).cast("int"), "n", "parity").collect()
    assert {r.parity: r.vals for r in out} == {1: [1, 3, 3], 0: [2]}


def test_tumbling_window_edges(spark):
    df = spark.createDataFrame([("k", ts(0)), ("k", ts(9.999)), ("k", ts(10))], "key string, ts timestamp")
    got = {secs(r.window_start): r.cnt for r in windows.tumbling_count(df, ["key"], "ts", "10 seconds").collect()}
    assert got == {0: 2, 10: 1}


def test_gapped_windows(spark):
    df = spark.createDataFrame([("k", ts(t)) for t in (0, 59, 60, 299, 300)], "key string, ts timestamp")
    got = {(secs(r.window_start), secs(r.window_end)): r.cnt
           for r in windows.gapped_count(df, ["key"], "ts", "60 seconds", "300 seconds").collect()}
    assert got == {(0, 60): 2, (300, 360): 1}


def test_fire_each_row_then_final(spark):
    df = spark.createDataFrame([("k", ts(1), 1), ("k", ts(2), 2)], "key string, ts timestamp, n long")
    got = sorted((r.is_final, r.cnt) for r in windows.fire_each_row(df, ["key"], "ts", "10 seconds", ["n"]).collect())
    assert got == [(False, 1), (False, 2), (True, 2)]


def test_fire_periodic_ticks(spark):
    df = spark.createDataFrame([("u", ts(0.5), 1), ("u", ts(2.5), 2)], "k string, ts timestamp, seq long")
    out = windows.fire_periodic(df, "k", "ts", "seq", "4 seconds", "1 second").orderBy("tick_ts").collect()
    assert [(secs(r.tick_ts), r.cnt) for r in out] == [(1, 1), (2, 1), (3, 2), (3.999, 2)]


def test_sessions_split_at_gap(spark):
    df = spark.createDataFrame([("u", ts(t)) for t in (0, 1799, 3598, 5398, 5401)], "u string, ts timestamp")
    out = windows.session_count(df, "u", "ts", "30 minutes", bucket="10 minutes").collect()
    assert sorted((secs(r.session_start), r.cnt) for r in out) == [(0, 3), (5398, 2)]


def test_top_n_ties_by_text(spark):
    df = spark.createDataFrame([(0, 9, 1), (0, 10, 1)], "w int, product_id long, cnt long")
    out = ranking.top_n_by_count(df, ["w"], "product_id", 3).orderBy("rank").collect()
    assert [r.product_id for r in out] == [10, 9]


def test_interval_join_inclusive_bounds(spark):
    left = spark.createDataFrame([("tram", ts(300)), ("ferry", ts(304))], "key string, lt timestamp")
    right = spark.createDataFrame(
        [("tram", ts(294.999)), ("tram", ts(295)), ("tram", ts(300)), ("tram", ts(305)), ("tram", ts(305.001)), ("ferry", ts(299))],
        "key string, rt timestamp")
    got = sorted((r.key, secs(r.rt)) for r in joins.interval_join(left, right, "key", "lt", "rt", "-5 seconds", "5 seconds").collect())
    assert got == [("ferry", 299), ("tram", 295), ("tram", 300), ("tram", 305)]


def test_window_join_same_window_only(spark):
    # the closest pair (59.9 and 60) lies in two windows, the furthest one (60 and 64.9) in one
    left = spark.createDataFrame([("lamp", ts(59.9)), ("lamp", ts(60)), ("desk", ts(61))], "key string, lt timestamp")
    right = spark.createDataFrame([("lamp", ts(60)), ("lamp", ts(64.9)), ("lamp", ts(65)), ("sofa", ts(61))], "key string, rt timestamp")
    got = sorted((r.key, secs(r.lt), secs(r.rt)) for r in joins.window_join(left, right, "key", "lt", "rt").collect())
    assert got == [("lamp", 60, 60), ("lamp", 60, 64.9)]


def test_as_of_filter(spark):
    # made-up control messages and clicks for the test
    control = spark.createDataFrame([(1, ts(2), "Mary"), (2, ts(5), "Alice")], "seq long, ts timestamp, name string")
    clicks = spark.createDataFrame([("Mary", ts(t)) for t in (1, 3, 6)] + [("Alice", ts(t)) for t in (4, 5)] + [("", ts(0))],
                                   "user string, ts timestamp")
    got = sorted((r.user, secs(r.ts)) for r in joins.as_of_filter(clicks, control, "user", "ts", "ts", "seq", "name").collect())
    assert got == [("", 0), ("Alice", 5), ("Mary", 3)]


def test_dag_paths_and_cycles(spark):
    edges = [("fetch", "clean"), ("clean", "train"), ("clean", "report"), ("survey", "report"), ("clean", "train"), ("report", "mail")]
    got = sorted(r.path for r in dag_paths(spark.createDataFrame(edges, "src string, dst string")).collect())
    assert got == ["fetch => clean => report => mail", "fetch => clean => train", "survey => report => mail"]
    cyclic = spark.createDataFrame([("start", "p"), ("p", "q"), ("q", "r"), ("r", "p"), ("loop", "back"), ("back", "loop")], "src string, dst string")
    with pytest.raises(Exception, match="(?i)cycle"):
        dag_paths(cyclic).collect()


def _late_input(spark, times):
    return spark.createDataFrame([(i, "p", ts(t)) for i, t in enumerate(times)], "seq long, product_id string, ts timestamp")


def test_late_rows_and_window_lateness(spark):
    df = _late_input(spark, [1, 4, 2, 5, 3])
    tagged = {r.seq: r.status for r in lateness.tag_late_rows(df).collect()}
    assert [tagged[i] for i in range(5)] == ["on_time", "on_time", "late", "on_time", "late"]
    counts, diverted = lateness.window_late_split(df, "product_id", "5 seconds")
    assert {secs(r.window_start): r.cnt for r in counts.collect()} == {0: 3, 5: 1}
    assert [r.seq for r in diverted.collect()] == [4]


def test_allowed_lateness_updates(spark):
    df = _late_input(spark, [1, 5, 2, 10, 3])
    emits, too_late = lateness.allowed_lateness(df, "product_id", "5 seconds", "5 seconds")
    got = sorted((secs(r.window_start), r.emit, r.cnt) for r in emits.collect())
    assert (0, "close", 1) in got and (0, "late", 2) in got
    assert [r.seq for r in too_late.collect()] == [4]


def test_throttled_stats(spark):
    df = spark.createDataFrame([(1, ts(0)), (2, ts(4)), (3, ts(25))], "n int, ts timestamp")
    out = throttle.throttled_stats(df, "n", 10_000_000).orderBy("emit_ts").collect()
    assert [(secs(r.emit_ts), r.sum_n) for r in out] == [(10, 3), (35, 6)]


def test_rising_alert(spark):
    df = spark.createDataFrame([("s", float(v), ts(t), i) for i, (v, t) in enumerate([(1, 0), (2, .3), (2, .6), (3, 1.5), (1, 1.8)])],
                               "sensor string, v double, ts timestamp, seq long")
    out = timers.rising_alerts(df, "sensor", "v", "1 second").collect()
    assert [round(secs(r.alert_ts), 3) for r in out] == [1.3]


def test_followups_collapse(spark):
    df = spark.createDataFrame([("hello", ts(1)), ("hello", ts(1))], "key string, ts timestamp")
    assert [secs(r.fire_ts) for r in timers.delayed_followups(df, "key", "ts", "1 second").collect()] == [2]


def _logins(spark, rows):
    return spark.createDataFrame([(i, u, o, ts(t)) for i, (u, o, t) in enumerate(rows)],
                                 "seq long, user string, outcome string, ts timestamp")


def test_three_failures(spark):
    # made-up logins: ann fails four times with bo's attempts between, bo is saved by a success
    df = _logins(spark, [
        ("ann", "success", 100), ("bo", "fail", 102), ("ann", "fail", 110), ("bo", "fail", 111), ("ann", "fail", 125), ("bo", "success", 126),
        ("ann", "fail", 140), ("bo", "fail", 141), ("ann", "fail", 190), ("ann", "success", 200), ("ann", "fail", 201)])
    fail = F.col("outcome") == "fail"
    m = patterns.adjacent_matches(df, "user", [fail, fail, fail]).collect()
    assert sorted((secs(r.ts_1), secs(r.ts_2), secs(r.ts_3)) for r in m) == [(110, 125, 140), (125, 140, 190)]
    alerts = failed_again(df.withColumnRenamed("user", "user_id")).collect()
    assert sorted(secs(r.ts) for r in alerts) == [140, 190]


def _orders(spark, rows):
    return spark.createDataFrame([(i, o, e, ts(t)) for i, (o, e, t) in enumerate(rows)],
                                 "seq long, order_id string, event string, ts timestamp")


def test_order_timeouts_and_deadlines(spark):
    create, pay = "create-order", "pay-order"
    df = _orders(spark, [
        ("quick", create, 100), ("changed", create, 101), ("exact", create, 102), ("changed", "gift-wrap", 103), ("quick", pay, 104),
        ("changed", pay, 105), ("exact", pay, 107), ("slow", create, 110), ("never", create, 111), ("slow", pay, 119)])
    followed = sorted((r.order_id, r.status, secs(r.event_ts)) for r in patterns.followed_within(df, "order_id", "event", create, pay).collect())
    assert followed == [("exact", "timeout", 107), ("never", "timeout", 116), ("quick", "matched", 104), ("slow", "timeout", 115)]
    deadlines = sorted((r.order_id, r.status, secs(r.event_ts)) for r in patterns.deadlines(df, "order_id", "event", create, pay).collect())
    assert deadlines == [("changed", "closed", 105), ("exact", "closed", 107), ("never", "timeout", 116),
                         ("quick", "closed", 104), ("slow", "closed", 119), ("slow", "timeout", 115)]


def test_reconcile_with_and_without_tolerance(spark):
    left = spark.createDataFrame([("rent", "a1", ts(50)), ("phone", "a2", ts(70)), ("water", "a3", ts(90))], "key string, pid string, ts timestamp")
    right = spark.createDataFrame([("phone", "g1", ts(40)), ("rent", "g2", ts(54)), ("tax", "g3", ts(80))], "key string, tid string, ts timestamp")
    strict = sorted((r.key, r.status) for r in reconcile.reconcile(left, right, "key", "pid", "tid").collect())
    assert strict == [("phone", "left_unmatched"), ("phone", "right_unmatched"), ("rent", "left_first"), ("tax", "right_unmatched"), ("water", "left_unmatched")]
    loose = sorted((r.key, r.status) for r in reconcile.reconcile(left, right, "key", "pid", "tid", tolerance=None).collect())
    assert loose == [("phone", "right_first"), ("rent", "left_first"), ("tax", "right_unmatched"), ("water", "left_unmatched")]


def test_detectors_agree_across_bucket_sizes(spark):
    # made-up login and order events; 1-second buckets cut every key's run many times
    import random

    rnd = random.Random(7)
    logins, orders = [], []
    for s in range(400):
        t = ts(s * 0.7 + rnd.random())
        logins.append((s, rnd.choice(["u1", "u2", "u3"]), rnd.choice(["fail", "fail", "success", "FAIL", None]), t))
        orders.append((s, rnd.choice(["o1", "o2"]), rnd.choice(["create-order", "pay-order", "modify-order"]), t))
    logins += logins[:20]
    lg = spark.createDataFrame(logins, "seq long, user string, outcome string, ts timestamp")
    od = spark.createDataFrame(orders, "seq long, order_id string, event string, ts timestamp")
    fail = F.col("outcome") == "fail"

    def rows(df):
        return sorted(map(tuple, df.collect()))

    for small, big in [("1 second", "1 day")]:
        assert rows(patterns.adjacent_matches(lg, "user", [fail] * 3, bucket=small)) == \
            rows(patterns.adjacent_matches(lg, "user", [fail] * 3, bucket=big))
        assert rows(run_machine(lg, "user", "outcome", LOGIN_MACHINE, "INITIAL", "stay", bucket=small)) == \
            rows(run_machine(lg, "user", "outcome", LOGIN_MACHINE, "INITIAL", "stay", bucket=big))
        assert rows(patterns.followed_within(od, "order_id", "event", "create-order", "pay-order", bucket=small)) == \
            rows(patterns.followed_within(od, "order_id", "event", "create-order", "pay-order", bucket=big))
        assert rows(patterns.deadlines(od, "order_id", "event", "create-order", "pay-order", bucket=small)) == \
            rows(patterns.deadlines(od, "order_id", "event", "create-order", "pay-order", bucket=big))


def _reconcile_model(left, right, tol):
    """Straightforward model: per key, walk both ledgers in (t, side, id) order."""
    out = []
    events = sorted([(k, t, 0, i) for k, i, t in left] + [(k, t, 1, i) for k, i, t in right])
    by_key = {}
    for k, t, side, i in events:
        by_key.setdefault(k, []).append((t, side, i))
    names = ("left", "right")
    for k, rows in by_key.items():
        waiting = [None, None]
        for t, side, i in rows:
            for s in (0, 1):
                if waiting[s] and t - waiting[s][0] > tol:
                    out.append((k, waiting[s][1] if s == 0 else None, waiting[s][1] if s == 1 else None, f"{names[s]}_unmatched"))
                    waiting[s] = None
            other = waiting[1 - side]
            if other:
                pair = (i, other[1]) if side == 0 else (other[1], i)
                out.append((k, pair[0], pair[1], f"{names[1 - side]}_first"))
                waiting[1 - side] = None
                continue
            if waiting[side]:
                out.append((k, waiting[side][1] if side == 0 else None, waiting[side][1] if side == 1 else None,
                            f"{names[side]}_unmatched"))
            waiting[side] = (t, i)
        for s in (0, 1):
            if waiting[s]:
                out.append((k, waiting[s][1] if s == 0 else None, waiting[s][1] if s == 1 else None, f"{names[s]}_unmatched"))
    return sorted(out, key=repr)


def test_reconcile_matches_a_model(spark):
    import random

    rnd = random.Random(3)
    left, right = [], []
    for n in range(300):
        k = rnd.choice(["k1", "k2", "k3", "k4"])
        t = rnd.choice([0, 5, 6, 10]) + n * 2.5
        (left if rnd.random() < 0.5 else right).append((k, f"{'a' if n % 2 else 'g'}{n:04d}", float(t)))
    ldf = spark.createDataFrame([(k, i, ts(t)) for k, i, t in left], "key string, pid string, ts timestamp")
    rdf = spark.createDataFrame([(k, i, ts(t)) for k, i, t in right], "key string, tid string, ts timestamp")
    got = sorted(map(tuple, reconcile.reconcile(ldf, rdf, "key", "pid", "tid", tolerance="5 seconds").collect()), key=repr)
    assert got == _reconcile_model(left, right, 5.0)


def _rise_model(readings, duration):
    """Per sensor in (t, seq) order: rise starts a timer unless one runs, fall cancels, expiry alerts."""
    out = []
    by_key = {}
    for k, v, t, s in sorted(readings, key=lambda r: (r[0], r[2], r[3])):
        if v is not None:
            by_key.setdefault(k, []).append((t, v))
    for k, rows in by_key.items():
        last, due = None, None
        for t, v in rows:
            if due is not None and due < t:
                out.append((k, due))
                due = None
            if last is not None:
                if v > last and due is None:
                    due = t + duration
                elif v < last:
                    due = None
            last = v
        if due is not None:
            out.append((k, due))
    return sorted(out)


def test_rising_alerts_match_a_model_across_segments(spark):
    import random

    rnd = random.Random(11)
    readings = []
    for s in range(500):
        k = rnd.choice(["s1", "s2"])
        t = round(s * 0.37 + rnd.choice([0, 0, 0.5]), 2)
        v = rnd.choice([None, 10.0, 10.1, 10.2, 10.2, 9.9]) if rnd.random() < 0.9 else 850.0
        readings.append((k, v, t, s))
    df = spark.createDataFrame([(k, v, ts(t), s) for k, v, t, s in readings],
                               "sensor string, v double, ts timestamp, seq long")
    want = [(k, round(d, 3)) for k, d in _rise_model(readings, 1.0)]
    for bucket in ("2 seconds", "1 day"):
        got = sorted((r.sensor, round(secs(r.alert_ts), 3)) for r in
                     timers.rising_alerts(df, "sensor", "v", "1 second", bucket=bucket).collect())
        assert got == want
