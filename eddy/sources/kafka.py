"""Message-topic transport for the behaviour feed.

Records follow Spark's Kafka source schema (``key``, ``value`` binary,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``), so the
parsing and ranking code runs unchanged on ``readStream.format("kafka")``
and on any other frame of that shape.  The Kafka connector package
(``spark-sql-kafka``) must be on the classpath for ``publish`` and
``subscribe``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.sources.landing import classify_behavior

KAFKA_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
                "timestamp timestamp, timestampType int")


def line_records(lines: DataFrame, line: str = "line") -> DataFrame:
    """One unkeyed record per line: ``key`` null, ``value`` the line unchanged (UTF-8)."""
    return lines.select(F.lit(None).cast("string").alias("key"), F.col(line).alias("value"))


def publish(records: DataFrame, servers: str, topic: str) -> None:
    """Write records (string or binary ``key``/``value``) to a topic, batch mode."""
    (records.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def subscribe(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A topic as a stream of Kafka-shaped records."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting).load())


def records_as_lines(records: DataFrame) -> DataFrame:
    """Kafka-shaped records as landed lines: ``path`` is ``topic/partition``, ``line_no`` the offset."""
    return records.select(
        F.concat_ws("/", F.col("topic"), F.col("partition").cast("string")).alias("path"),
        F.col("offset").alias("line_no"),
        F.col("value").cast("string").alias("line"),
    )


def classify_behavior_records(records: DataFrame) -> DataFrame:
    """Behaviour CSV carried in record values, parsed with the landed-file rules."""
    return classify_behavior(records_as_lines(records))
