"""Streams over tables stored as one file or as a folder of part files."""

import datetime as dt

import pytest

from eddy.plans import clicks, orders, streams
from eddy.sources.tables import SCHEMAS, read_table
from eddy.streaming.runner import read_log
from eddy.streaming.upsert import UpsertByKey


@pytest.mark.parametrize("job, table", [
    (streams.sql_hop_view_counts, "user_behavior"),
    (streams.exactly_once_file_sink, "int_stream"),
    (clicks.sql_ddl_user_counts, "click_log"),
    (streams.sql_ddl_windowed_user_counts, "click_log"),
    (streams.upsert_user_counts, "click_log"),
])
def test_folder_of_parts_equals_one_file(spark, data_dir, tmp_path, job, table):
    source = f"{data_dir}/sf0.001"
    read_table(spark, source, table).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    expected, found = job(spark, source), job(spark, str(tmp_path))
    assert found.count() > 0
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_pairs_join_however_late_they_arrive(spark, tmp_path):
    noon = dt.datetime(2026, 3, 2, 12)
    rows = [(1, 10, 500, noon), (2, 20, 700, noon + dt.timedelta(days=5))]
    late = [("a", 20, 700, "SETTLED", noon + dt.timedelta(days=5)), ("b", 10, 500, "SETTLED", noon + dt.timedelta(seconds=2))]
    apps, gateway = str(tmp_path / "app"), str(tmp_path / "gateway")
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for app, paid in zip(rows, late):  # the second batch brings the partner of the first one's entry, five days late
        spark.createDataFrame([app], SCHEMAS["app_payments"]).write.mode("append").parquet(apps)
        spark.createDataFrame([paid], SCHEMAS["gateway_payments"]).write.mode("append").parquet(gateway)
        read = [spark.readStream.schema(SCHEMAS[t]).parquet(p) for t, p in (("app_payments", apps), ("gateway_payments", gateway))]
        streams.run_interval_join(spark, *read, out=out, checkpoint=checkpoint)
    assert {r.order_id for r in spark.read.parquet(out).collect()} == {10, 20}


def test_work_folder_as_uri(spark, tmp_path):
    folder = f"file://{tmp_path}"
    assert read_log(spark, f"{folder}/none", "word string").count() == 0
    table = UpsertByKey(f"{folder}/upsert", "name")
    table(spark.createDataFrame([("a", 1), ("b", 1)], "name string, n long"), 0)
    table(spark.createDataFrame([("a", 3)], "name string, n long"), 1)
    assert {tuple(r) for r in table.read(spark).select("name", "n").collect()} == {("a", 3), ("b", 1)}


def test_empty_table_gives_empty_outputs(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["order_events"]).write.parquet(f"{tmp_path}/order_events.parquet")
    assert orders.route_outputs(spark, str(tmp_path)).count() == 0
    assert orders.order_payment_timeouts(spark, str(tmp_path)).count() == 0
