"""Windows published by a stream that comes in pieces, with restarts in between."""

import datetime as dt
import random

import pytest
from oracle import spark_rows
from pyspark.sql import functions as F

from eddy.operators.ranking import top_n_by_count
from eddy.operators.windows import sliding_count
from eddy.plans import streams
from eddy.session import work_path
from eddy.sources.landing import classify_behavior, classify_keyed
from eddy.sources.tables import schema_of
from eddy.streaming.runner import read_log
from eddy.streaming.windows import WindowTable

START = dt.datetime(2026, 3, 2)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def in_pieces(spark, name, pieces, run):
    """Add one piece after another to a feed and run the job anew over it; yields all rows so far."""
    folder, out, checkpoint = work_path(spark, "feed"), work_path(spark, "windows"), work_path(spark, "windows_ck")
    seen = []
    for piece in pieces:
        spark.createDataFrame(piece, schema_of(name)).coalesce(1).write.mode("append").parquet(folder)
        seen += piece
        streams.await_done(run(spark.readStream.schema(schema_of(name)).parquet(folder), out, checkpoint))
        yield out, spark.createDataFrame(seen, schema_of(name)), max(r[-1] for r in seen)


def test_rankings_wait_for_completion_and_are_corrected(spark):
    rng = random.Random(1)
    view = lambda seq, hours: (seq, 1, rng.choice([9, 10, 11, 12, 13]), None, rng.choice(["pv", "pv", "cart"]), at(3600 * hours))
    pieces = [[view(k, rng.uniform(0, 20)) for k in range(60)],
              [view(100 + k, rng.uniform(20, 40)) for k in range(60)],  # completes the first hours
              [view(200 + k, rng.uniform(0, 60)) for k in range(60)],  # late views and later ones
              [view(300, 1)]]
    published = []
    for out, rows, now in in_pieces(spark, "user_behavior", pieces, streams.run_hot_items):
        counts = sliding_count(rows.where("type = 'pv'"), "product_id", "ts", "1 hour", "5 minutes")
        want = top_n_by_count(counts, ["window_start"], "product_id", 3)
        assert spark_rows(streams.HOT_ITEMS.result(spark, out, ended=True).select(want.columns)) == spark_rows(want)
        due = want.where(F.col("window_end") <= F.lit(now - dt.timedelta(days=1)))
        published.append(spark_rows(streams.HOT_ITEMS.result(spark, out).select(want.columns)))
        assert published[-1] == spark_rows(due)
    assert not published[0] and published[1] and published[1] - published[2]  # some rankings were replaced


def behavior_lines(rng, start, size):
    line = lambda: f"u,{rng.choice(['7', ' 7', '8'])},1,pv,{int((at(rng.randint(0, 9000)) - dt.datetime(1970, 1, 1)).total_seconds())}"
    return [("landing/behavior/a.csv", start + k, line() if k % 7 else "broken") for k in range(size)]


def keyed_lines(rng, start, size):
    return [("landing/keyed/feed", start + k, f"k{k % 3} {1772409600 + rng.randint(0, 300)}" if k % 7 else "broken") for k in range(size)]


@pytest.mark.parametrize("job", ["counts", "ranking", "keyed"])
def test_line_windows_over_restarts(spark, job):
    rng = random.Random(2)
    table, key, size, slide, run = {
        "counts": (streams.CSV_VIEW_COUNTS, "product_id", "1 hour", "5 minutes", lambda *a: streams.run_csv_windows(streams.CSV_VIEW_COUNTS, *a)),
        "ranking": (streams.CSV_HOT_ITEMS, "product_id", "10 minutes", "2 minutes", lambda *a: streams.run_csv_windows(streams.CSV_HOT_ITEMS, *a)),
        "keyed": (streams.KEYED_COUNTS, "key", "10 seconds", "10 seconds", streams.run_keyed_windows),
    }[job]
    make, classify = (keyed_lines, classify_keyed) if job == "keyed" else (behavior_lines, classify_behavior)
    for out, lines, _ in in_pieces(spark, "landing_lines", [make(rng, 100 * k, 50) for k in range(3)], run):
        want = sliding_count(classify(lines).where("valid"), key, "ts", size, slide)
        if job == "ranking":
            want = top_n_by_count(want, ["window_start"], "product_id", 3)
        assert spark_rows(table.result(spark, out, ended=True).select(want.columns)) == spark_rows(want)
        assert spark.read.parquet(f"{out}/quarantine").count() == classify(lines).where("NOT valid").count() > 0


def test_only_corrected_windows_have_versions(spark):
    views = lambda start, *minutes: [("landing/behavior/a.csv", start + k, f"u,7,1,pv,{1772409600 + 60 * m}") for k, m in enumerate(minutes)]
    broken = [("landing/behavior/a.csv", 0, "broken")]
    run = lambda *a: streams.run_csv_windows(streams.CSV_VIEW_COUNTS, *a)
    versions, found = [], []
    for out, *_ in in_pieces(spark, "landing_lines", [broken, views(1, 0, 200), views(3, 400), views(4, 2)], run):
        versions.append(read_log(spark, f"{out}/windows", "product_id string, window_start timestamp, cnt long").count())
        found.append(streams.CSV_VIEW_COUNTS.result(spark, out).agg(F.count("*"), F.sum("cnt")).first())
    assert versions == [0, 0, 0, 12]  # only the last view came after its windows were complete
    assert [tuple(f) for f in found] == [(0, None), (12, 12), (24, 24), (24, 36)]


@pytest.mark.parametrize("publish, kept", [(None, 1), (lambda counts: counts, 2)])
def test_rows_without_a_key(spark, publish, kept):
    """Counts of one key need the key; where keys are compared, rows without one form their own group."""
    table = WindowTable("product_id long", "1 hour", "1 hour", "5 seconds", publish)
    rows = [(k, 1, key, None, "pv", at(seconds)) for k, (key, seconds) in enumerate([(None, 0), (7, 0), (None, 9000), (7, 9000)])]
    for out, *_ in in_pieces(spark, "user_behavior", [rows], table.run):
        assert table.result(spark, out).count() == kept and table.result(spark, out, ended=True).count() == 2 * kept
