"""State machines against a plain loop over random transition tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eddy.operators.machines import run_machine

START = dt.datetime(2026, 3, 2)
SCHEMA = "user string, seq long, ts timestamp, event string, state_of_user int"


def events(rng, names, size):
    rows = [(rng.choice(["a", "a", "a", "b", None]), k, START + dt.timedelta(minutes=rng.randint(0, 900)), rng.choice(names), 1) for k in range(size)]
    return rows + rng.sample(rows, size // 10)  # copies count once


def by_loop(rows, table, initial):
    state, found = {}, set()
    for user, seq, ts, event, _ in sorted(set(rows), key=lambda r: (r[2], r[1])):
        met = state.get(user, initial)
        state[user] = table.get((met, event), met)
        found.add((user, seq, met, table.get((met, event))))
    return found


@pytest.mark.parametrize("seed", range(3))
def test_random_tables(spark, seed):
    rng = random.Random(seed)
    states, names = [f"s{k}" for k in range(rng.randint(1, 6))], ["x", "y", "z", None, "X"]
    table = {(s, e): rng.choice(states) for s in states for e in ("x", "y", "z") if rng.random() < 0.7} or {("s0", "x"): "s0"}
    rows = events(rng, names, 1500)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)  # groups that span batches
    try:
        run = run_machine(spark.createDataFrame(rows, SCHEMA), "user", "event", table, "s0", unknown="stay")
        found = [(r.user, r.seq, r.met, r.state) for r in run.collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == 1500 and set(found) == by_loop(rows, table, "s0")


def test_unknown_transition_fails_and_names_the_pair(spark):
    rows = spark.createDataFrame([("a", 1, START, "open", 1), ("a", 2, START, "burn", 1)], SCHEMA)
    with pytest.raises(Exception, match="no transition from state 'opened' on event 'burn'"):
        run_machine(rows, "user", "event", {("new", "open"): "opened"}, "new").collect()
    assert run_machine(rows.where(F.lit(False)), "user", "event", {("new", "open"): "opened"}, "new").count() == 0
