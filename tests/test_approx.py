"""Approximate jobs against exact answers computed by DuckDB."""

import os

import duckdb
import pytest
from oracle import assert_same

from eddy.plans import behavior


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unique_visitor_estimates_within_five_percent(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    got = {r.window_start: r.uv_estimate for r in behavior.approx_unique_visitors(spark, path).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    exact = dict(con.execute(
        f"SELECT make_timestamp((epoch_us(ts) // 3600000000) * 3600000000), count(DISTINCT user_id) "
        f"FROM read_parquet('{path}/user_behavior.parquet') WHERE type = 'pv' GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for hour, n in exact.items():
        assert abs(got[hour] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pruned_hot_items_equal_the_exact_ranking(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    assert assert_same(behavior.approx_hot_items(spark, path), behavior.APPROX_HOT_ITEMS_SQL, path, ["user_behavior"]) > 0


def test_pruning_falls_back_when_candidates_are_too_few(spark):
    import datetime as dt

    from eddy.operators.approx import pruned_top_n

    base = dt.datetime(2026, 3, 2)
    # many products with equal counts: no pane's leaders can prove the top 3, so the exact path decides
    rows = [(p, base + dt.timedelta(seconds=p)) for p in range(60) for _ in range(2)]
    df = spark.createDataFrame(rows, "product_id long, ts timestamp")
    out = pruned_top_n(df, "product_id", "ts", "1 hour", "5 minutes", 3, candidates_per_pane=2).where(
        "window_start = timestamp'2026-03-02 00:00:00'").orderBy("rank").collect()
    assert [r.product_id for r in out] == [0, 1, 10]
