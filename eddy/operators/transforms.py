"""Row-level transformations: projection, exact filters, tokenizing, fan-out
and routing to named outputs.  All are narrow (no shuffle) and JVM-side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import split_dropping_trailing


def project(df: DataFrame, *cols: str | Column) -> DataFrame:
    """One row out per row in, keeping or computing the given columns."""
    return df.select(*cols)


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and spaces matter, nulls dropped).

    Written as a plain equality so Parquet scans receive it as a pushed filter.
    """
    return df.where(F.col(column) == F.lit(value))


def tokenize(df: DataFrame, line: str = "line", keep: list[str] | None = None, sep: str = " ") -> DataFrame:
    """One row per word of ``line``, with its 1-based position ``pos`` and the word as ``token``.

    Splitting follows ``split_dropping_trailing``: an empty line gives one empty
    word, a line of only separators gives none, doubled or leading separators
    give empty words.  No case folding or Unicode normalisation.
    """
    keep = keep or []
    words = split_dropping_trailing(F.col(line), sep)
    return df.select(*keep, F.posexplode(words).alias("_p", "token")).select(
        *keep, (F.col("_p") + F.lit(1)).cast("int").alias("pos"), "token"
    )


def fan_out(df: DataFrame, column: str, once: str, twice: str, other_label: str, keep: list[str] | None = None,
            out: str = "value") -> DataFrame:
    """Emit ``once`` one time, ``twice`` two times, and ``other_label`` once for every other value (null included)."""
    keep = keep or []
    c = F.col(column)
    repeated = (
        F.when(c == F.lit(once), F.array(F.lit(once)))
        .when(c == F.lit(twice), F.array(F.lit(twice), F.lit(twice)))
        .otherwise(F.array(F.lit(other_label)))
    )
    return df.select(*keep, F.explode(repeated).alias(out))


def tag_outputs(df: DataFrame, main_condition: Column, tag: str = "output", main: str = "main", side: str = "side") -> DataFrame:
    """Name the output each row goes to: ``main`` where the condition holds, else ``side``."""
    return df.withColumn(tag, F.when(F.coalesce(main_condition, F.lit(False)), F.lit(main)).otherwise(F.lit(side)))


def write_outputs(df: DataFrame, path: str, tag: str = "output", fmt: str = "parquet") -> None:
    """Write every output to its own sub-folder ``<path>/<tag>=<name>`` in one pass over the data."""
    df.write.mode("errorifexists").partitionBy(tag).format(fmt).save(path)
