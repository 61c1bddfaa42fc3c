"""Typed readers for the shop's event feeds.

Each feed is one Parquet table under a folder; it is read with a fixed schema
(nothing is inferred) so a drifting file fails loudly instead of silently
changing types.  Reads are lazy: Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eddy.session import is_folder

SCHEMAS: dict[str, str] = {
    "user_behavior": "seq bigint, user_id bigint, product_id bigint, category_id bigint, type string, ts timestamp",
    "landing_lines": "path string, line_no bigint, line string",
    "click_log": "seq bigint, username string, url string, ts timestamp, received_at timestamp",
    "watch_requests": "seq bigint, ts timestamp, username string",
    "logins": "seq bigint, user_id bigint, outcome string, ts timestamp",
    "order_events": "seq bigint, order_id bigint, user_id bigint, event string, ts timestamp",
    "sensor_readings": "seq bigint, sensor_id string, temperature double, ts timestamp",
    "app_payments": "payment_id bigint, order_id bigint, amount_cents bigint, ts timestamp",
    "gateway_payments": "txn_id string, order_id bigint, amount_cents bigint, status string, ts timestamp",
    "task_edges": "src string, dst string",
    "int_stream": "seq bigint, n int, ts timestamp",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one feed with its fixed schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same feed read as a stream of files.

    The table may be one file or a folder of part files.  A streaming source
    takes a single file only by a pattern, hence the one-letter class.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{table_path(folder, name)[:-1]}[t]")


def declared_source(spark: SparkSession, folder: str, name: str) -> str:
    """The ``OPTIONS`` of a feed declared in SQL, be it one file or a folder of part files."""
    path = table_path(folder, name)
    return f"path '{path}'" if is_folder(spark, path) else f"path '{folder}', pathGlobFilter '{name}.parquet'"


def read_stream_dir(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files holding rows of feed ``name``, read as a stream."""
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
