"""Jobs over job dependency graphs (``task_edges``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.operators.graph import dag_paths as _dag_paths, run_stages
from eddy.session import checkpoint_root
from eddy.sources.tables import read_table


def dag_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every root-to-terminal path of the dependency graphs, written ``A => B => D``."""
    checkpoint_root(spark)
    return _dag_paths(read_table(spark, folder, "task_edges"), "src", "dst")


DAG_PATHS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM task_edges),
roots AS (SELECT DISTINCT src FROM e WHERE src NOT IN (SELECT dst FROM e)),
p(path, last, hops, root) AS (
  SELECT src || ' => ' || dst, dst, 1, src FROM e WHERE src IN (SELECT src FROM roots)
  UNION ALL
  SELECT p.path || ' => ' || e.dst, e.dst, p.hops + 1, p.root FROM p JOIN e ON p.last = e.src)
SELECT path, root, last AS terminal, CAST(hops AS INTEGER) AS hops FROM p WHERE last NOT IN (SELECT src FROM e)
"""


def task_run_order(spark: SparkSession, folder: str) -> DataFrame:
    """The stage in which each task can run, as early as its dependencies allow."""
    return run_stages(read_table(spark, folder, "task_edges"))


TASK_RUN_ORDER_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM task_edges),
tasks AS (SELECT src AS task FROM e UNION SELECT dst FROM e),
-- longest way from a task without dependencies; the graphs here have no cycles
w(task, stage) AS (
  SELECT task, 0 FROM tasks WHERE task NOT IN (SELECT dst FROM e)
  UNION SELECT e.dst, w.stage + 1 FROM w JOIN e ON e.src = w.task)
SELECT task, CAST(max(stage) AS INTEGER) AS stage FROM w GROUP BY task
"""
