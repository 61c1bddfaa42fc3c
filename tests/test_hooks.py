"""Jobs without a SQL statement: exact round trips and invariants."""

import os

from pyspark.sql import functions as F

from eddy.plans import counters
from eddy.sources.kafka import line_records, records_as_lines
from eddy.sources.landing import BEHAVIOR_PREFIX, lines_under
from eddy.sources.tables import read_table


def test_topic_records_round_trip_the_lines(spark, data_dir):
    lines = lines_under(read_table(spark, os.path.join(data_dir, "odd"), "landing_lines"), BEHAVIOR_PREFIX)
    records = line_records(lines).select(
        F.col("key").cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"),
        F.lit("behavior").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
    assert records.where(F.col("key").isNotNull()).count() == 0
    back = sorted(r.line for r in records_as_lines(records).collect())
    assert back == sorted(r.line for r in lines.collect())


def test_mapper_labels_rows_by_task(spark, data_dir):
    out = counters.map_with_setup(spark, os.path.join(data_dir, "sf0.01")).collect()
    src = read_table(spark, os.path.join(data_dir, "sf0.01"), "int_stream").count()
    assert len(out) == src and all(r.n_squared == r.n * r.n for r in out)
    per_task = {}
    for r in out:
        per_task.setdefault(r.task_id, []).append(r.row_in_task)
    for positions in per_task.values():
        assert sorted(positions) == list(range(1, len(positions) + 1))
