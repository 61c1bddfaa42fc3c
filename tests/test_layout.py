"""Written layouts: evenly filled files and rule-chosen shards."""

import glob
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eddy.operators.layout import write_even_files, write_shards
from eddy.session import work_path
from eddy.sources.tables import read_table


def test_even_files(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        df = read_table(spark, os.path.join(data_dir, folder), "user_behavior")
        path = work_path(spark, "even")
        write_even_files(df, path, 8)
        sizes = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(os.path.join(path.replace("file:", ""), "*.parquet"))]
        total = df.count()
        assert len(sizes) == 8 and sum(sizes) == total
        lo, hi = math.floor(0.9 * total / 8), math.ceil(1.1 * total / 8)
        assert all(lo <= s <= hi for s in sizes)


def test_shards_follow_the_rule(spark, data_dir):
    df = read_table(spark, os.path.join(data_dir, "sf0.01"), "int_stream")
    path = work_path(spark, "shards")
    write_shards(df, path, 4, F.col("n") % 3)
    shards = sorted(os.path.basename(p) for p in glob.glob(os.path.join(path.replace("file:", ""), "shard=*")))
    assert shards == ["shard=0", "shard=1", "shard=2"]
    back = spark.read.parquet(path)
    assert back.where((F.col("n") % 3) != F.col("shard")).count() == 0
    assert back.count() == df.count()


def test_large_shard_is_written_by_several_tasks(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before, path = spark.conf.get(size), work_path(spark, "shards")
    spark.conf.set(size, "100KB")
    try:
        write_shards(spark.range(0, 200_000, 1, 8), path, 4, F.when(F.col("id") < 10, 2).otherwise(1))
    finally:
        spark.conf.set(size, before)
    assert len(glob.glob(os.path.join(path.replace("file:", ""), "shard=1", "*.parquet"))) > 1
    assert spark.read.parquet(path).where("shard = 2").count() == 10


@pytest.mark.parametrize("rule", [4, -1, None])
def test_rule_outside_the_shards_fails(spark, rule):
    with pytest.raises(Exception, match="shard from 0 to 3"):
        write_shards(spark.range(3), work_path(spark, "shards"), 4, F.lit(rule))


def test_one_pass_ingest_splits_every_line(spark, data_dir):
    from eddy.sources.landing import (BEHAVIOR_PREFIX, classify_behavior, lines_under, read_quarantine, read_typed,
                                      write_typed_and_quarantine)

    for folder in ("sf0.01", "odd"):
        lines = lines_under(read_table(spark, os.path.join(data_dir, folder), "landing_lines"), BEHAVIOR_PREFIX)
        cols = ["path", "line_no", "user_id", "product_id", "category_id", "type", "ts"]
        typed, quarantine = write_typed_and_quarantine(classify_behavior(lines), work_path(spark, "ingest"), cols)
        t, q = read_typed(spark, typed, cols), read_quarantine(spark, quarantine)
        assert t.count() + q.count() == lines.count() and q.count() > 0
        assert t.where(F.col("ts").isNull()).count() == 0
