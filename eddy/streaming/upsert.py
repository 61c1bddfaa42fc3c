"""Merge each micro-batch into a keyed table, in place and idempotently.

The target is a Parquet table partitioned by a hash bucket of the key.  A
batch carries the *totals so far* of the keys it touched (update output mode
of a streaming aggregation), so merging is "replace these keys' rows": only
the buckets holding touched keys are rewritten (dynamic partition
overwrite), every other bucket stays as it is.  Replaying a batch writes the
same totals again and leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.session import is_folder


class UpsertByKey:
    def __init__(self, path: str, key: str, buckets: int = 16):
        self.path = path.rstrip("/")
        self.key = key
        self.buckets = buckets

    def _bucket(self):
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int").alias("bucket")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates = batch.select("*", self._bucket())
        staged = f"{self.path}/staging/batch_id={batch_id}"
        if is_folder(spark, f"{self.path}/table"):
            current = spark.read.parquet(f"{self.path}/table")
            touched = updates.select("bucket").distinct()
            keep = current.join(touched, "bucket", "left_semi").join(
                updates.select(self.key), self.key, "left_anti")
            merged = keep.unionByName(updates.select(*keep.columns))
        else:
            merged = updates
        merged.write.mode("overwrite").parquet(staged)
        spark.read.parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{self.path}/table")

    def read(self, spark: SparkSession) -> DataFrame:
        """The target table without its bucket column."""
        return spark.read.parquet(f"{self.path}/table").drop("bucket")
