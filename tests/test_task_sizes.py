"""Larger tables are shared by more tasks, with the same results."""

import pytest
from oracle import spark_rows
from pyspark.sql import functions as F

from eddy.operators import aggregates, graph, lateness, running, windows
from eddy.plans import analysis, streams
from eddy.streaming import jobs
from eddy.streaming.windows import WindowTable

ROWS, TASK = 12_000, 1_000


@pytest.fixture
def arrivals(spark, monkeypatch):
    monkeypatch.setattr(running, "TASK_ROWS", TASK)
    times = F.timestamp_seconds(F.col("id") - F.col("id") % 7 * 2)
    return spark.range(ROWS).select(F.col("id").alias("seq"), (F.col("id") % 5).alias("product_id"), times.alias("ts"))


def test_late_rows(arrivals):
    tagged = lateness.tag_late_rows(arrivals)
    assert tagged.rdd.getNumPartitions() == ROWS // TASK
    latest, late = None, 0
    for seq in range(ROWS):
        at = seq - seq % 7 * 2
        late += latest is not None and at < latest
        latest = at if latest is None else max(latest, at)
    assert tagged.where("status = 'late'").count() == late > 0


def test_rows_of_closed_windows(arrivals):
    counts, diverted = lateness.window_late_split(arrivals, "product_id")
    assert diverted.rdd.getNumPartitions() == ROWS // TASK
    assert counts.agg(F.sum("cnt")).first()[0] + diverted.count() == ROWS


def test_counts_of_open_windows(arrivals):
    counts, _ = lateness.window_late_split(arrivals, "product_id")
    assert counts.rdd.getNumPartitions() == ROWS // TASK
    assert counts.count() == counts.select("product_id", "window_start").distinct().count() > 0


def test_watermarks(arrivals):
    marked = lateness.with_arrival_watermark(arrivals, delay="5 seconds")
    assert marked.rdd.getNumPartitions() == ROWS // TASK and marked.where("wm is null").count() == 1


def test_counts_with_grace(arrivals):
    emits, _ = lateness.allowed_lateness(arrivals, "product_id")
    plan = emits.where("emit = 'late'")._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f", {ROWS // TASK}), REPARTITION_BY_NUM") == 2  # for the watermark, and for the windows


def test_sliding_windows(arrivals):
    counts = windows.sliding_count(arrivals, "product_id", "ts", "1 minute", "5 seconds")
    assert counts.rdd.getNumPartitions() == 12 * ROWS // TASK
    # panes are shuffled, and their windows stay where they are made
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Generate explode")]
    assert counts.agg(F.sum("cnt")).first()[0] == 12 * ROWS


def test_windows_in_sql(arrivals, spark):
    panes = windows.pane_counts(arrivals, "product_id", "ts", "5 minutes", "n").withColumnRenamed("_pane", "pane")
    panes.createOrReplaceTempView("panes_of_arrivals")
    counts = streams.hop_counts(spark, "panes_of_arrivals")
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Generate explode")]
    want = windows.sliding_count(arrivals, "product_id", "ts", "1 hour", "5 minutes").select(counts.columns)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, want.collect()))


def test_windows_of_a_stream(arrivals, spark, tmp_path):
    table = WindowTable("product_id long", "1 minute", "5 seconds", "1 hour")
    arrivals.write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(arrivals.schema).parquet(f"{tmp_path}/in")
    table.run(stream, f"{tmp_path}/out", f"{tmp_path}/ck").awaitTermination(120)
    files = list(tmp_path.glob("out/completed/batch_id=0/*.parquet"))  # one for each task with rows
    assert len(files) > ROWS // TASK
    want = windows.sliding_count(arrivals, "product_id", "ts", "1 minute", "5 seconds")
    assert spark_rows(table.result(spark, f"{tmp_path}/out", ended=True).select(want.columns)) == spark_rows(want)


def test_few_keys(arrivals):
    sums = aggregates.running_sum(arrivals, F.col("seq") % 3, "seq", "seq")
    assert sums.rdd.getNumPartitions() == ROWS // TASK
    assert sums.where(f"seq = {ROWS - 1}").first().running_sum == sum(range(2, ROWS, 3))


def test_disorder(arrivals, spark, tmp_path):
    full = arrivals.select("seq", F.lit(1).cast("long").alias("user_id"), "product_id", F.lit(1).cast("long").alias("category_id"), F.lit("pv").alias("type"), "ts")
    full.write.parquet(f"{tmp_path}/user_behavior.parquet")
    found = analysis.disorder_profile(spark, str(tmp_path))
    assert f", {ROWS // TASK}), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert found.agg(F.sum("cnt")).first()[0] == ROWS


def test_late_rows_of_a_stream(arrivals, spark, tmp_path, monkeypatch):
    tasks, real = [], jobs.running

    def watched(*given, **named):
        found = real(*given, **named)
        tasks.append(found.rdd.getNumPartitions())
        return found

    monkeypatch.setattr(jobs, "running", watched)
    arrivals.write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(arrivals.schema).parquet(f"{tmp_path}/in")
    jobs.late_split_stream(stream, f"{tmp_path}/out", f"{tmp_path}/ck", trigger=None).awaitTermination(120)
    assert tasks == [ROWS // TASK]


def test_edges_are_never_broadcast(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "c")], "src string, dst string")
    joins = []
    frame = type(edges)
    checkpoint = frame.checkpoint

    def watched(df, *given, **named):
        joins.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *given, **named)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(frame, "checkpoint", watched)
        assert sorted(r.path for r in graph.dag_paths(edges).collect()) == ["a => b => c", "a => c"]
    assert any("SortMergeJoin" in plan for plan in joins) and not any("BroadcastHashJoin" in plan for plan in joins)
