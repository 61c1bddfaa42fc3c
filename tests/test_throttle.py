"""Throttled statistics, in batch and live, against a walk over the sorted rows."""

import datetime as dt
import random

import pytest
from oracle import spark_rows

from eddy.operators import throttle
from eddy.operators.throttle import throttled_stats
from eddy.session import work_path
from eddy.streaming.runner import await_done
from eddy.streaming.throttle import throttled, watch_throttled

START = dt.datetime(2026, 3, 2)
SCHEMA = "seq long, n int, ts timestamp"
STEP = dt.timedelta(seconds=10)


def by_walk(rows):
    emits, due = [], None
    for ts in sorted({r[2] for r in rows}):
        if due is None or ts > due:
            due = ts + STEP
            emits.append(due)
    found = []
    for emit in emits:
        seen = [n for _, n, ts in rows if ts <= emit and n is not None]
        total = sum(seen)
        found.append((emit, max(seen), min(seen), total, len(seen), int(total / len(seen))))
    return found


def rows_in(rng, count, until, first=0):
    return [(first + k, rng.randint(-50, 50), START + dt.timedelta(seconds=rng.choice([round(rng.uniform(0, until), 3), rng.randint(0, until)])))
            for k in range(count)]


@pytest.fixture
def short_spans(monkeypatch):
    monkeypatch.setattr(throttle, "SPAN", 2)
    monkeypatch.setattr(throttle, "LONG", 3)


@pytest.mark.parametrize("count, until", [(1, 1), (400, 600), (60, 4000), (900, 130)])
def test_batch(spark, short_spans, count, until):
    rows = rows_in(random.Random(count), count, until)
    assert sorted(map(tuple, throttled_stats(spark.createDataFrame(rows, SCHEMA), "n", 10_000_000).collect())) == by_walk(rows)


def test_nothing(spark):
    assert throttled_stats(spark.createDataFrame([], SCHEMA), "n", 10_000_000).count() == 0


def test_live_with_late_rows_and_restarts(spark, short_spans):
    rng = random.Random(9)
    folder, out, checkpoint = (work_path(spark, n) for n in ("feed", "throttled", "throttled_ck"))
    seen = []
    # in order, then only late ones, then one before all others, which moves the whole chain
    for piece in (rows_in(rng, 150, 300), rows_in(rng, 20, 200, 200), [(300, 5, START - dt.timedelta(seconds=3))], rows_in(rng, 60, 700, 400)):
        spark.createDataFrame(piece, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        seen += piece
        await_done(watch_throttled(spark.readStream.schema(SCHEMA).parquet(folder), "n", out, checkpoint))
        want, now = by_walk(seen), max(r[2] for r in seen)
        assert sorted(map(tuple, throttled(spark, out, ended=True).collect())) == want
        assert sorted(map(tuple, throttled(spark, out).collect())) == [r for r in want if r[0] <= now]
    assert sum(spark_rows(throttled(spark, out)).values()) > 20
