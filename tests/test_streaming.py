"""Streaming jobs fed in several micro-batches, stopped and restarted: the
final results must equal the batch operators' results on the same rows."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from eddy.operators import lateness, patterns
from eddy.plans import streams
from eddy.plans.alerts import failed_again
from eddy.session import work_path
from eddy.sources.tables import schema_of
from eddy.streaming import jobs
from eddy.streaming.upsert import UpsertByKey


def ts(seconds):
    return dt.datetime(2026, 3, 2) + dt.timedelta(seconds=seconds)


def land(spark, folder, name, chunks):
    """Write each chunk of rows as its own file, oldest first (file streams pick files by age)."""
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.parquet(os.path.join(folder, f"part={i:03d}"))
        time.sleep(0.05)


def stream_of(spark, folder, name):
    return (spark.readStream.schema(schema_of(name)).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_late_split_across_batches(spark):
    times = [1, 4, 2, 5, 3, 9, 7, 12, 6, 13, 13, 10]
    rows = [(i, 100, 7, 1, "pv", ts(t)) for i, t in enumerate(times)]
    rows.append(rows[3])  # a repeated row shares its seq
    folder = work_path(spark, "in_behavior")
    land(spark, folder, "user_behavior", [rows[:4], rows[4:9], rows[9:]])
    out = streams.run_late_split(spark, stream_of(spark, folder, "user_behavior"))
    got = sorted(map(tuple, streams.late_split_result(spark, out).collect()))
    batch = spark.createDataFrame(rows, schema_of("user_behavior")).select("seq", "product_id", "ts")
    want = sorted(map(tuple, lateness.tag_late_rows(batch).select("seq", "product_id", "ts", "status").collect()))
    assert got == want
    assert {r[3] for r in got} == {"on_time", "late"}


def test_file_sink_restart_neither_loses_nor_repeats(spark):
    folder, out, ck = work_path(spark, "in_ints"), work_path(spark, "lines"), work_path(spark, "lines_ck")
    chunks = [[(i, i % 1000, ts(i)) for i in range(a, a + 50)] for a in (0, 50, 100, 150)]
    land(spark, folder, "int_stream", chunks[:2])
    streams.run_line_sink(stream_of(spark, folder, "int_stream"), out, ck)
    land(spark, os.path.join(folder, "more"), "int_stream", chunks[2:])
    streams.run_line_sink(stream_of(spark, folder, "int_stream"), out, ck)
    got = sorted((r.seq, r.n) for r in streams.committed_lines(spark, out).collect())
    assert got == [(i, i % 1000) for i in range(200)]


def test_view_counts_resume_from_checkpoint(spark):
    folder, out, ck = work_path(spark, "in_views"), work_path(spark, "views"), work_path(spark, "views_ck")
    rows = [(i, i % 5, 10 + i % 3, 4, "pv" if i % 4 else " pv", ts(i)) for i in range(120)]
    land(spark, folder, "user_behavior", [rows[:40], rows[40:80]])
    streams.run_view_counts(stream_of(spark, folder, "user_behavior"), out, ck)
    land(spark, os.path.join(folder, "later"), "user_behavior", [rows[80:]])
    streams.run_view_counts(stream_of(spark, folder, "user_behavior"), out, ck)
    got = {r.product_id: r.cnt for r in streams.view_counts_result(spark, out).collect()}
    want = {}
    for r in rows:
        if r[4] == "pv":
            want[r[2]] = want.get(r[2], 0) + 1
    assert got == want


def test_login_machine_with_disorder_across_batches(spark):
    # made-up login attempts; the third batch brings events older than the second's
    events = [(1, 1, "fail", 1), (2, 1, "fail", 2), (3, 2, "fail", 3), (4, 1, "success", 20),
              (5, 1, "fail", 21), (6, 1, "fail", 22), (7, 1, "fail", 23), (8, 1, "fail", 24),
              (9, 2, "fail", 4), (10, 2, "FAIL", 5), (11, 2, "fail", 6), (12, 2, "fail", 7)]
    rows = [(s, u, o, ts(t)) for s, u, o, t in events]
    arrival = [rows[0:2] + rows[3:5], rows[5:9], [rows[2]] + rows[9:]]
    folder = work_path(spark, "in_logins")
    land(spark, folder, "logins", arrival)
    out = streams.run_state_machine(spark, stream_of(spark, folder, "logins"))
    got = sorted(map(tuple, streams.state_machine_result(spark, out).collect()))
    batch = spark.createDataFrame(rows, schema_of("logins"))
    want = sorted(map(tuple, failed_again(batch).collect()))
    assert got == want and len(want) == 4


def test_order_deadlines_stream_matches_batch(spark):
    events = [(1, 1, 9, "create-order", 1), (2, 2, 9, "create-order", 2), (3, 1, 9, "pay-order", 3),
              (4, 3, 9, "create-order", 10), (5, 3, 9, "pay-order", 15), (6, 4, 9, "create-order", 20),
              (7, 4, 9, "modify-order", 21), (8, 4, 9, "pay-order", 29), (8, 4, 9, "pay-order", 29),
              (9, 5, 9, "pay-order", 30)]
    rows = [(s, o, u, e, ts(t)) for s, o, u, e, t in events]
    folder = work_path(spark, "in_orders")
    land(spark, folder, "order_events", [rows[3:6], rows[:3], rows[6:]])
    out = streams.run_order_deadlines(spark, stream_of(spark, folder, "order_events"))
    got = sorted(map(tuple, streams.order_deadline_result(spark, out).collect()))
    batch = spark.createDataFrame(rows, schema_of("order_events"))
    d = patterns.deadlines(batch, "order_id", "event", "create-order", "pay-order")
    want = sorted(map(tuple, d.select("order_id", F.when(F.col("status") == "closed", "paid").otherwise(F.col("status")),
                                      "event_ts").collect()))
    assert got == want


def test_login_failures_are_remembered_over_pause_and_restart(spark):
    # made-up login attempts: two failures, an hour's pause, a restart, a third; then a success two days late
    folder, out, ck = work_path(spark, "in_pause"), work_path(spark, "pause"), work_path(spark, "pause_ck")

    def alerts(*arriving):
        land(spark, os.path.join(folder, str(arriving[0][0])), "logins", [[(s, u, o, ts(t)) for s, u, o, t in arriving]])
        streams.run_state_machine(spark, stream_of(spark, folder, "logins"), out=out, checkpoint=ck)
        return sorted((r.user_id, r.seq) for r in streams.state_machine_result(spark, out).collect())

    assert alerts((1, 1, "fail", 1), (2, 1, "fail", 2), (3, None, "fail", 2)) == []
    assert alerts((4, 2, "success", 3600)) == []
    assert alerts((5, 1, "fail", 3700), (5, 1, "fail", 3700)) == [(1, 5)]
    assert alerts((6, 2, "fail", 180000), (7, 1, "fail", 180000)) == [(1, 5), (1, 7)]
    assert alerts((8, 1, "success", 3)) == []
    parts = spark.read.parquet(f"{out}/changes").groupBy("seq").agg(F.sum("change").alias("n")).collect()
    assert {r.seq: r.n for r in parts} == {5: 0, 7: 0}


def test_deadlines_fire_when_time_has_passed_and_yield_to_late_payments(spark):
    folder, out, ck = work_path(spark, "in_due"), work_path(spark, "due"), work_path(spark, "due_ck")

    def found(ended, *arriving):
        land(spark, os.path.join(folder, str(arriving[0][0])), "order_events", [[(s, o, 9, e, ts(t)) for s, o, e, t in arriving]])
        streams.run_order_deadlines(spark, stream_of(spark, folder, "order_events"), out=out, checkpoint=ck)
        return sorted((r.order_id, r.status, r.event_ts) for r in streams.order_deadline_result(spark, out, ended).collect())

    assert found(False, (1, 1, "create-order", 10), (2, 2, "create-order", 11)) == []
    assert found(False, (3, 3, "pay-order", 15), (4, 3, "pay-order", 15)) == [
        (1, "timeout", ts(15)), (3, "paid", ts(15)), (3, "paid", ts(15))]
    assert found(False, (5, 4, "create-order", 200000)) == [
        (1, "timeout", ts(15)), (2, "timeout", ts(16)), (3, "paid", ts(15)), (3, "paid", ts(15))]
    assert found(True, (6, 1, "pay-order", 12)) == [
        (1, "paid", ts(12)), (2, "timeout", ts(16)), (3, "paid", ts(15)), (3, "paid", ts(15)), (4, "timeout", ts(200005))]


def test_late_ledger_entry_replaces_unmatched_row(spark):
    fa, fg = work_path(spark, "late_app"), work_path(spark, "late_gw")
    out, ck = work_path(spark, "late_ledgers"), work_path(spark, "late_ledgers_ck")

    def found(ended):
        events = streams.ledger_events(stream_of(spark, fa, "app_payments"), stream_of(spark, fg, "gateway_payments"))
        streams.run_reconciliation(spark, events, out=out, checkpoint=ck)
        return sorted(map(tuple, streams.reconciliation_result(spark, out, ended).collect()), key=repr)

    land(spark, fa, "app_payments", [[(1, 10, 100, ts(0)), (2, 11, 100, ts(4))]])
    land(spark, fg, "gateway_payments", [[("t9", 12, 100, "SETTLED", ts(6))]])
    assert found(False) == [(10, 1, None, "app_unmatched")]
    land(spark, os.path.join(fa, "more"), "app_payments", [[(3, 13, 100, ts(90000))]])
    land(spark, os.path.join(fg, "more"), "gateway_payments", [[("t1", 10, 100, "SETTLED", ts(3))]])
    assert found(True) == [(10, 1, "t1", "app_first"), (11, 2, None, "app_unmatched"), (12, None, "t9", "gateway_unmatched"),
                           (13, 3, None, "app_unmatched")]


def test_click_count_changelog_over_batches(spark):
    folder, out, ck = work_path(spark, "in_clicks"), work_path(spark, "counted"), work_path(spark, "counted_ck")
    names = ["ann", "bob", "ann", None, "ann", None, "bob"]
    stream_schema = "seq long, username string"

    def run(rows):
        spark.createDataFrame(rows, stream_schema).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(stream_schema).parquet(folder)
        streams.await_done(streams.jobs.count_changelog(stream, "username", "seq", out, ck))

    run([(i, n) for i, n in enumerate(names[:3])])
    run([(i, n) for i, n in enumerate(names[3:], 3)] + [(6, "bob")])
    want, counts = [], {}
    for i, n in [*enumerate(names), (6, "bob")]:
        c = counts[n] = counts.get(n, 0) + 1
        want += [(i, "+I", n, 1)] if c == 1 else [(i, "-U", n, c - 1), (i, "+U", n, c)]
    got = spark.read.parquet(f"{out}/rows").select("seq", "op", "username", "cnt").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_upsert_replay_leaves_table_unchanged(spark):
    target = work_path(spark, "upsert")
    sink = UpsertByKey(target, "username", buckets=4)
    b0 = spark.createDataFrame([("ann", 2), ("bob", 1)], "username string, cnt long")
    b1 = spark.createDataFrame([("bob", 3), ("cy", 1)], "username string, cnt long")
    sink(b0, 0)
    sink(b1, 1)
    sink(b1, 1)
    assert sorted(map(tuple, sink.read(spark).collect())) == [("ann", 2), ("bob", 3), ("cy", 1)]


def test_streaming_reconciliation_equals_batch(spark, data_dir):
    from eddy.plans import payments

    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_dir, folder)
        got = sorted(map(tuple, streams.payment_reconciliation(spark, path).collect()), key=repr)
        want = sorted(map(tuple, payments.payment_reconciliation(spark, path).collect()), key=repr)
        assert got == want and len(got) > 0


def test_reconciliation_stream_in_batches_with_waits(spark):
    # made-up ledgers: a gateway entry 3 s after the shop, one 9 s after (no match), a retry, and a lone entry
    app = [(1, 10, 100, ts(0)), (2, 11, 100, ts(20)), (3, 12, 100, ts(40)), (4, 12, 100, ts(42))]
    gw = [("t1", 10, 100, "SETTLED", ts(3)), ("t2", 11, 100, "SETTLED", ts(29)), ("t3", 13, 100, "PENDING", ts(50))]
    fa, fg = work_path(spark, "in_app"), work_path(spark, "in_gw")
    land(spark, fa, "app_payments", [app[:2], app[2:]])
    land(spark, fg, "gateway_payments", [gw[:1], gw[1:]])
    events = streams.ledger_events(stream_of(spark, fa, "app_payments"), stream_of(spark, fg, "gateway_payments"))
    out = streams.run_reconciliation(spark, events)
    got = sorted(map(tuple, streams.reconciliation_result(spark, out).collect()), key=repr)
    assert got == sorted([(10, 1, "t1", "app_first"), (11, 2, None, "app_unmatched"), (11, None, "t2", "gateway_unmatched"),
                          (12, 3, None, "app_unmatched"), (12, 4, None, "app_unmatched"), (13, None, "t3", "gateway_unmatched")],
                         key=repr)


def test_watched_clicks_streams_equal_batch(spark, data_dir):
    from eddy.plans import clicks

    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_dir, folder)
        got = sorted(map(tuple, streams.watched_user_clicks(spark, path).collect()), key=repr)
        want = sorted(map(tuple, clicks.watched_user_clicks(spark, path).collect()), key=repr)
        assert got == want and len(got) > 0


def test_sql_top_changelog_across_batches(spark):
    from eddy.operators.ranking import top_n_by_count
    from eddy.operators.windows import sliding_count

    rows = [(i, 1, p, 4, "pv", ts(t)) for i, (p, t) in enumerate(
        [(7, 10), (8, 20), (9, 30), (7, 400), (9, 410), (9, 420), (8, 700), (8, 710), (8, 720), (8, 3700), (7, 20)])]
    folder = work_path(spark, "in_top")
    land(spark, folder, "user_behavior", [rows[:3], rows[3:6], rows[6:]])
    out = streams.run_sql_top(spark, stream_of(spark, folder, "user_behavior"))
    log = spark.read.parquet(f"{out}/changelog")
    assert {r.op for r in log.select("op").distinct().collect()} >= {"+I", "-U", "+U"}
    got = sorted(map(tuple, streams.sql_top_result(spark, out).collect()))
    batch = spark.createDataFrame(rows, schema_of("user_behavior"))
    counts = sliding_count(batch, ["product_id"], "ts", "1 hour", "5 minutes")
    want = sorted(map(tuple, top_n_by_count(counts, ["window_end"], "product_id", 3, rank_col="row_num").select(
        "window_start", "window_end", "product_id", "cnt", "row_num").collect()))
    assert got == want


def test_sql_top_counts_the_windows_of_a_batch_once(spark, monkeypatch):
    plans, real = [], jobs.changelog_from_snapshots

    def watched(*given):
        found = real(*given)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(jobs, "changelog_from_snapshots", watched)
    folder = work_path(spark, "in_top_once")
    land(spark, folder, "user_behavior", [[(0, 1, 7, 4, "pv", ts(10))], [(1, 1, 8, 4, "pv", ts(20))]])
    streams.run_sql_top(spark, stream_of(spark, folder, "user_behavior"))
    assert [plan.count("Generate explode(sequence(greatest(") for plan in plans] == [1] * len(plans) and plans


def test_changelog_of_every_kind_of_change(spark):
    prev = spark.createDataFrame([("kept", 1, None), ("changed", 1, 5), ("emptied", 1, 5), ("gone", 1, None), (None, 1, 5)], "k string, a int, b int")
    new = spark.createDataFrame([("kept", 1, None), ("changed", 2, 5), ("emptied", 1, None), ("added", None, 3), (None, 1, 5)], "k string, a int, b int")
    found = jobs.changelog_from_snapshots(prev, new, ["k"], ["a", "b"])
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("-U", "changed", 1, 5), ("+U", "changed", 2, 5), ("-U", "emptied", 1, 5), ("+U", "emptied", 1, None),
        ("-D", "gone", 1, None), ("+I", "added", None, 3), ("-D", None, 1, 5), ("+I", None, 1, 5)], key=repr)


def test_interval_join_restart_neither_loses_nor_repeats_pairs(spark):
    from eddy.operators.joins import interval_join

    app = [(i, 100 + i % 7, 50, ts(i * 3)) for i in range(40)]
    gw = [(f"t{i:03d}", 100 + i % 7, 50, "SETTLED", ts(i * 3 + (i % 5) - 2)) for i in range(40)]
    fa, fg = work_path(spark, "ij_app"), work_path(spark, "ij_gw")
    out, ck = work_path(spark, "ij_out"), work_path(spark, "ij_ck")
    land(spark, fa, "app_payments", [app[:20]])
    land(spark, fg, "gateway_payments", [gw[:15]])
    streams.run_interval_join(spark, stream_of(spark, fa, "app_payments"), stream_of(spark, fg, "gateway_payments"),
                              "1 hour", out=out, checkpoint=ck)
    land(spark, os.path.join(fa, "more"), "app_payments", [app[20:]])
    land(spark, os.path.join(fg, "more"), "gateway_payments", [gw[15:]])
    streams.run_interval_join(spark, stream_of(spark, fa, "app_payments"), stream_of(spark, fg, "gateway_payments"),
                              "1 hour", out=out, checkpoint=ck)
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    a = spark.createDataFrame(app, schema_of("app_payments")).select("order_id", "payment_id", F.col("ts").alias("app_ts"))
    g = spark.createDataFrame(gw, schema_of("gateway_payments")).select("order_id", "txn_id", F.col("ts").alias("gateway_ts"))
    want = sorted(map(tuple, interval_join(a, g, "order_id", "app_ts", "gateway_ts").select(
        "order_id", "payment_id", "txn_id", "app_ts", "gateway_ts").collect()))
    assert got == want and len(want) > 10


def test_partial_counts_resume_and_replay(spark):
    from eddy.operators.windows import tumbling_count
    from eddy.sources.landing import classify_keyed, parse_keyed
    from eddy.streaming import jobs
    from eddy.streaming.runner import BatchLog

    # made-up landed lines, some malformed on purpose
    lines = [("landing/keyed/f1", i + 1, f"{k} {1772409600 + i * 3}") for i, k in enumerate("aabacbbca")]
    lines += [("landing/keyed/f2", 1, "a  5"), ("landing/keyed/f2", 2, ""), ("landing/keyed/f2", 3, "b 1772409601 x")]
    folder, out, ck = work_path(spark, "in_lines"), work_path(spark, "line_counts"), work_path(spark, "line_counts_ck")

    def run():
        stream = classify_keyed(stream_of(spark, folder, "landing_lines"))
        q = jobs.parsed_partials(stream, out, ck, lambda b: (b.where("valid").select("path", "line_no", "key", "ts"),
                                                             b.where("NOT valid").select("path", "line_no", "line")),
                                 lambda rows: tumbling_count(rows, ["key"], "ts", "10 seconds"))
        streams.await_done(q)

    land(spark, folder, "landing_lines", [lines[:5]])
    run()
    land(spark, os.path.join(folder, "later"), "landing_lines", [lines[5:]])
    run()
    got = sorted(map(tuple, jobs.summed(spark, out, ["key", "window_start", "window_end"],
                                        "key string, window_start timestamp, window_end timestamp, cnt long").collect()))
    rows, bad = parse_keyed(spark.createDataFrame(lines, schema_of("landing_lines")))
    want = sorted(map(tuple, tumbling_count(rows, ["key"], "ts", "10 seconds").collect()))
    assert got == want
    assert spark.read.parquet(f"{out}/quarantine").count() == bad.count() == 2

    log = BatchLog(work_path(spark, "replay"), lambda b, _i: b)
    part = spark.createDataFrame([(1,), (2,)], "x int")
    log(part, 7)
    log(part, 7)
    assert spark.read.parquet(log.path).count() == 2


def test_word_counts_resume(spark):
    folder, out, ck = work_path(spark, "in_words"), work_path(spark, "words"), work_path(spark, "words_ck")
    for k, text in enumerate(["a b  a", "b c", "a"]):
        spark.createDataFrame([("landing/text/doc.txt", k, text)], schema_of("landing_lines")).write.mode("append").parquet(folder)
        streams.await_done(streams.run_word_counts(spark.readStream.schema(schema_of("landing_lines")).parquet(folder), out, ck))
    assert {r.word: r.cnt for r in streams.word_counts_result(spark, out).collect()} == {"a": 3, "b": 2, "": 1, "c": 1}


def test_triggered_sink_commits_stops_and_resumes(spark):
    folder, out, ck = work_path(spark, "in_ints"), work_path(spark, "lines"), work_path(spark, "lines_ck")
    for part in range(3):
        rows = [(k, k % 7, ts(k)) for k in range(100 * part, 100 * part + 100)]
        spark.createDataFrame(rows, schema_of("int_stream")).write.mode("append").parquet(folder)
        query = streams.run_line_sink(spark.readStream.schema(schema_of("int_stream")).parquet(folder), out, ck, "1 second")
        assert query.isActive
        streams.stop_when_read(query)
        assert sorted((r.seq, r.n) for r in streams.committed_lines(spark, out).collect()) == [(k, k % 7) for k in range(100 * part + 100)]
