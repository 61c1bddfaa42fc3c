"""Run stages of random graphs with cycles, and the declared table over CSV files."""

import random

import pytest

from eddy.operators.graph import run_stages
from eddy.plans.landing import csv_user_counts
from eddy.session import work_path


def by_peeling(edges):
    tasks, edges = {t for e in edges for t in e}, set(edges)
    stages, stage = {}, 0
    while ready := {t for t in tasks - stages.keys() if all(s in stages for s, d in edges if d == t)}:
        stages |= dict.fromkeys(ready, stage)
        stage += 1
    return {t: stages.get(t) for t in tasks}


@pytest.mark.parametrize("seed", range(3))
def test_random_graphs(spark, seed):
    rng = random.Random(seed)
    edges = [(f"t{a}", f"t{b}") for a, b in ((rng.randint(0, 60), rng.randint(0, 60)) for _ in range(50)) if a < b or rng.random() < 0.08]
    edges += edges[:5] + [("alone", "alone"), ("alone", "behind"), ("behind", "t60"), ("x", "y"), ("y", "x")]
    found = {r.task: r.stage for r in run_stages(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert found == by_peeling(edges) and None in found.values()


def test_long_chain(spark):
    edges = [(f"t{k}", f"t{k + 1}") for k in range(5000)] + [("t0", "t5000")]
    found = {r.task: r.stage for r in run_stages(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert found == {f"t{k}": k for k in range(5001)}


def test_no_tasks(spark):
    assert run_stages(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_csv_table_over_odd_lines(spark):
    valid = ["u1,1,2,pv,1772409600", '"u,1,2,pv,1', '"u,1,2",pv,0005', ",1,2,pv,1,,,", "u1,,,,7", " u1,1,2,buy,253402300799", "u1,1,2,pv,1772409600", "é,#,\\,',3"]
    broken = ["", " ", "u1,1,2,pv", "u1,1,2,pv,1,x", "u1,1,2,pv,1,,x,", "u1,1,2,pv,1\r", "u1,1,2,pv, 1", "u1,1,2,pv,+1", "u1,1,2,pv,253402300800", "u1,1,2,pv,", "a,b,c,d,e",
              "u1,1,2,pv,99999999999999999999999", "u1,1,2,pv,٣"]
    path = work_path(spark, "odd_csv")
    spark.createDataFrame([(line,) for line in [*valid, *broken]], "value string").write.text(path)
    found = {r.user_id: r.cnt for r in csv_user_counts(spark, path).collect()}
    assert found == {"u1": 3, '"u': 2, "": 1, " u1": 1, "é": 1}
