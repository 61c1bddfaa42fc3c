"""Parsers for raw text feeds as they land: behaviour CSV, keyed lines, prose.

The input is a DataFrame of lines ``(path, line_no, line)``, batch or
streaming; the same expressions serve both.  Parsing is pure JVM-side column
work (split, regex, casts), so it stays inside whole-stage code generation.
Invalid lines are never dropped silently: every parser returns a pair of
frames, the typed rows and a quarantine of the rejected lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import epoch_seconds_ts, is_epoch_seconds, split_dropping_trailing

BEHAVIOR_PREFIX = "landing/behavior/"
KEYED_PREFIX = "landing/keyed/"
TEXT_PREFIX = "landing/text/"

BEHAVIOR_FIELDS = ["user_id", "product_id", "category_id", "type"]


def lines_under(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines whose path starts with ``prefix`` (pushed into the scan as a prefix filter)."""
    return lines.where(F.col("path").startswith(prefix))


def _behavior_fields() -> Column:
    return split_dropping_trailing(F.col("line"), ",")


def behavior_valid(fields: Column) -> Column:
    return (F.size(fields) == F.lit(5)) & is_epoch_seconds(F.try_element_at(fields, F.lit(5)))


def classify_behavior(lines: DataFrame) -> DataFrame:
    """Lines with their parsed fields and a validity flag ``valid`` (one projection, no filter).

    Keeps ``path, line_no, line``; adds ``user_id, product_id, category_id,
    type`` (exact strings) and ``ts`` (null when invalid).
    """
    f = lines.select("path", "line_no", "line", _behavior_fields().alias("_f"))
    ok = F.coalesce(behavior_valid(F.col("_f")), F.lit(False))
    return f.select(
        "path", "line_no", "line",
        *[F.when(ok, F.try_element_at("_f", F.lit(i + 1))).alias(name) for i, name in enumerate(BEHAVIOR_FIELDS)],
        F.when(ok, epoch_seconds_ts(F.try_element_at("_f", F.lit(5)))).alias("ts"),
        ok.alias("valid"),
    )


def parse_behavior(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headerless ``user_id,product_id,category_id,type,epoch_seconds`` lines.

    A line is valid when it splits into exactly five comma-separated fields
    (trailing empty fields dropped) and the fifth is plain digits within the
    timestamp range.  The four text fields are kept exactly as written.
    Returns ``(rows, quarantine)``; rows carry ``path`` and ``line_no``.
    """
    return split_valid(classify_behavior(lines), ["path", "line_no", *BEHAVIOR_FIELDS, "ts"])


def classify_keyed(lines: DataFrame) -> DataFrame:
    """Keyed lines with ``key``, ``ts`` and a validity flag ``valid``."""
    f = lines.select("path", "line_no", "line", split_dropping_trailing(F.col("line"), " ").alias("_f"))
    ok = F.coalesce((F.size("_f") >= F.lit(2)) & is_epoch_seconds(F.try_element_at("_f", F.lit(2))), F.lit(False))
    return f.select(
        "path", "line_no", "line", F.when(ok, F.try_element_at("_f", F.lit(1))).alias("key"),
        F.when(ok, epoch_seconds_ts(F.try_element_at("_f", F.lit(2)))).alias("ts"), ok.alias("valid"),
    )


def parse_keyed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``"<key> <epoch_seconds>"`` lines split on single spaces.

    Valid with at least two fields whose second is plain digits; the key is the
    first field exactly and further fields are ignored.  Returns
    ``(rows(path, line_no, key, ts), quarantine(path, line_no, line))``.
    """
    return split_valid(classify_keyed(lines), ["path", "line_no", "key", "ts"])


def write_typed_and_quarantine(classified: DataFrame, path: str, columns: list[str]) -> tuple[str, str]:
    """Write classified lines in one pass: valid ones (``columns``) under ``<path>/table=typed``,
    the others (``path, line_no, line``) under ``<path>/table=quarantine``.

    Returns the two folders.  One write over the lines means the landed text is
    scanned once, not once per output table.
    """
    keep = list(dict.fromkeys([*columns, "path", "line_no", "line"]))
    out = classified.select(*keep, F.when(F.col("valid"), F.lit("typed")).otherwise(F.lit("quarantine")).alias("table"))
    out.write.mode("errorifexists").partitionBy("table").parquet(path)
    return f"{path}/table=typed", f"{path}/table=quarantine"


def read_typed(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(folder).select(*columns)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).select("path", "line_no", "line")


def split_valid(classified: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split classified lines into typed rows and the quarantine ``(path, line_no, line)``."""
    rows = classified.where(F.col("valid")).select(*columns)
    bad = classified.where(~F.col("valid")).select("path", "line_no", "line")
    return rows, bad


def read_text_files(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """Text files as ``(path, line)`` using the file-metadata column for the path.

    Plain text sources carry no line numbers; feeds that need them land as a
    lines table instead (see ``eddy.sources.tables``).
    """
    reader = spark.readStream if stream else spark.read
    df = reader.format("text").load(folder)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
