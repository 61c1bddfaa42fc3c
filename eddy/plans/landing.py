"""Jobs over raw landed text (``landing_lines``): typed ingestion with a
quarantine, tokenizing, keyed-line window counts and scheduled follow-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.timers import delayed_followups as _delayed_followups
from eddy.operators.transforms import tokenize as _tokenize
from eddy.operators.windows import fire_each_row
from eddy.session import work_path
from eddy.sources.landing import (BEHAVIOR_PREFIX, KEYED_PREFIX, TEXT_PREFIX, classify_behavior, classify_keyed,
                                  lines_under, parse_keyed, read_typed, write_typed_and_quarantine)
from eddy.sources.tables import read_table, read_table_stream
from eddy.streaming.jobs import parsed_rows, parsed_rows_result
from eddy.streaming.runner import await_done


def landing(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    return lines_under(read_table(spark, folder, "landing_lines"), prefix)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every prose line, split on single spaces, with their 1-based position."""
    return _tokenize(landing(spark, folder, TEXT_PREFIX), "line", keep=["path", "line_no"])


# Lines of the prose feed split the same way in SQL (trailing spaces dropped first).
TEXT_WORDS_SQL = """
t AS (SELECT path, line_no,
             CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
                  ELSE string_split(rtrim(line, ' '), ' ') END AS w
      FROM landing_lines WHERE starts_with(path, 'landing/text/'))
"""

TOKENIZE_SQL = f"""
WITH {TEXT_WORDS_SQL}
SELECT path, line_no, CAST(generate_subscripts(w, 1) AS INTEGER) AS pos, unnest(w) AS token FROM t
"""


def ingest_behavior_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed behaviour rows from the landed CSV lines; rejects go to a quarantine table.

    Both tables are written under the work folder; the typed table is returned.
    """
    columns = ["path", "line_no", "user_id", "product_id", "category_id", "type", "ts"]
    typed, _ = write_typed_and_quarantine(classify_behavior(landing(spark, folder, BEHAVIOR_PREFIX)),
                                          work_path(spark, "behavior_ingest"), columns)
    return read_typed(spark, typed, columns)


# Valid behaviour lines in SQL: five comma fields (trailing empties dropped), digits-only time.
BEHAVIOR_FIELDS_SQL = """
f AS (SELECT path, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
      FROM landing_lines WHERE starts_with(path, 'landing/behavior/')),
v AS (SELECT *, len(f) = 5 AND regexp_full_match(f[5], '[0-9]+')
                AND length(ltrim(f[5], '0')) <= 12
                AND (ltrim(f[5], '0') = '' OR CAST(ltrim(f[5], '0') AS BIGINT) <= 253402300799) AS ok FROM f)
"""

INGEST_BEHAVIOR_CSV_SQL = f"""
WITH {BEHAVIOR_FIELDS_SQL}
SELECT path, line_no, f[1] AS user_id, f[2] AS product_id, f[3] AS category_id, f[4] AS type,
       make_timestamp(CAST(CASE WHEN ltrim(f[5], '0') = '' THEN '0' ELSE ltrim(f[5], '0') END AS BIGINT) * 1000000) AS ts
FROM v WHERE ok
"""


def ingest_keyed_lines(spark: SparkSession, folder: str, trigger: str | None = None) -> DataFrame:
    """Typed ``(key, ts)`` rows from ``"key seconds"`` lines read as a stream of files.

    Each micro-batch writes its typed rows and its malformed lines (with path,
    line number and text) to a table and a quarantine, once per batch id.
    """
    out, ck = work_path(spark, "keyed_ingest"), work_path(spark, "keyed_ingest_ck")
    lines = classify_keyed(lines_under(read_table_stream(spark, folder, "landing_lines"), KEYED_PREFIX))
    await_done(parsed_rows(lines, out, ck, ["path", "line_no", "key", "ts"], trigger))
    rows = parsed_rows_result(spark, out, "path string, line_no long, key string, ts timestamp, line string")
    return rows.select("path", "line_no", "key", "ts")


# Valid keyed lines in SQL: at least two space-separated fields, the second digits-only.
KEYED_FIELDS_SQL = """
f AS (SELECT path, line_no, line,
             CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
                  ELSE string_split(rtrim(line, ' '), ' ') END AS f
      FROM landing_lines WHERE starts_with(path, 'landing/keyed/')),
v AS (SELECT path, line_no, f[1] AS key,
             CAST(CASE WHEN ltrim(f[2], '0') = '' THEN '0' ELSE ltrim(f[2], '0') END AS BIGINT) AS secs
      FROM f WHERE len(f) >= 2 AND regexp_full_match(f[2], '[0-9]+') AND length(ltrim(f[2], '0')) <= 12
                   AND (ltrim(f[2], '0') = '' OR CAST(ltrim(f[2], '0') AS BIGINT) <= 253402300799))
"""

INGEST_KEYED_LINES_SQL = f"""
WITH {KEYED_FIELDS_SQL}
SELECT path, line_no, key, make_timestamp(secs * 1000000) AS ts FROM v
"""


def window_fire_each_row(spark: SparkSession, folder: str) -> DataFrame:
    """10-second counts per key re-emitted after every arriving line, plus one final row per window."""
    rows, _ = parse_keyed(landing(spark, folder, KEYED_PREFIX))
    out = fire_each_row(rows, ["key"], "ts", "10 seconds", ["path", "line_no"])
    return out.select("key", "window_start", "window_end", "path", "line_no", "cnt", "is_final")


WINDOW_FIRE_EACH_ROW_SQL = f"""
WITH {KEYED_FIELDS_SQL},
w AS (SELECT key, path, line_no, (secs // 10) * 10000000 AS ws FROM v)
SELECT key, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, path, line_no,
       count(*) OVER (PARTITION BY key, ws ORDER BY path, line_no ROWS UNBOUNDED PRECEDING) AS cnt, false AS is_final
FROM w
UNION ALL
SELECT key, make_timestamp(ws), make_timestamp(ws + 10000000), NULL, NULL, count(*), true FROM w GROUP BY key, ws
"""


def delayed_followups(spark: SparkSession, folder: str) -> DataFrame:
    """A follow-up 9,999 ms after each keyed line, one per distinct key and due time."""
    rows, _ = parse_keyed(landing(spark, folder, KEYED_PREFIX))
    return _delayed_followups(rows, "key", "ts", "9999 ms")


DELAYED_FOLLOWUPS_SQL = f"""
WITH {KEYED_FIELDS_SQL}
SELECT DISTINCT key, make_timestamp(secs * 1000000 + 9999000) AS fire_ts FROM v
"""


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word over all prose lines (batch form of the streaming word count)."""
    return _tokenize(landing(spark, folder, TEXT_PREFIX), "line").groupBy(F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


WORD_COUNTS_SQL = f"""
WITH {TEXT_WORDS_SQL}
SELECT word, count(*) AS cnt FROM (SELECT unnest(w) AS word FROM t) GROUP BY word
"""


# Quotes are ordinary characters and only a line feed ends a line.  A line that hasn't five fields comes whole
# in ``malformed``; it is still valid if the fields beyond the fifth are empty.
CSV_SOURCE_SQL = """
CREATE TABLE {table} (user_id STRING, product_id STRING, category_id STRING, type STRING, epoch_seconds STRING, malformed STRING)
USING csv OPTIONS (path '{path}', recursiveFileLookup 'true', header 'false', quote '', lineSep '\\n', mode 'PERMISSIVE',
                   columnNameOfCorruptRecord 'malformed', columnPruning 'false')
"""

USER_COUNTS_INSERT_SQL = """
INSERT INTO {sink}
SELECT user_id, COUNT(*) FROM (
  SELECT COALESCE(user_id, '') AS user_id, ltrim('0', epoch_seconds) AS seconds FROM {source}
  WHERE epoch_seconds RLIKE '^[0-9]+\\\\z' AND (malformed IS NULL OR malformed RLIKE '^([^,]*,){{4}}[^,]*,+\\\\z'))
WHERE length(seconds) < 12 OR length(seconds) = 12 AND seconds <= '253402300799'
GROUP BY user_id
"""


def csv_user_counts(spark: SparkSession, path: str) -> DataFrame:
    """Actions per user, from a table declared over the behaviour CSV files under ``path`` to a declared sink, in SQL."""
    location = work_path(spark, "csv_user_counts")
    tag = location.rsplit("-", 1)[-1]
    source, sink = f"behavior_csv_{tag}", f"user_counts_{tag}"
    spark.sql(CSV_SOURCE_SQL.format(table=source, path=path))
    spark.sql(f"CREATE TABLE {sink} (user_id STRING, cnt BIGINT) USING parquet LOCATION '{location}'")
    spark.sql(USER_COUNTS_INSERT_SQL.format(sink=sink, source=source))
    return spark.table(sink)
