"""Paths and run orders of dependency graphs held as edge tables.

Paths are grown breadth-first by joining the frontier with the edge table
once per hop.  The loop runs on the driver but only counts rows; the paths
themselves stay distributed, and every hop's frontier is checkpointed to the
shared work folder so lineage does not grow with the depth.  Joins with the
edges go by shuffle: a broadcast would pass them through the driver at every hop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.session import checkpoint_root


class CycleError(RuntimeError):
    """Raised when the edge table is not acyclic."""


def dag_paths(edges: DataFrame, src: str = "src", dst: str = "dst", sep: str = " => ", max_hops: int | None = None) -> DataFrame:
    """Every path from a root (no incoming edge) to a terminal (no outgoing edge).

    Repeated edges count once.  Output ``path, root, terminal, hops``.  Fails
    with ``CycleError`` when the graph has a cycle, reachable from a root or
    not.
    """
    spark = edges.sparkSession
    e = edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d")).distinct().checkpoint()
    nodes = e.select(F.col("_s").alias("_n")).union(e.select(F.col("_d").alias("_n"))).distinct()
    n_nodes = nodes.count()
    limit = max_hops if max_hops is not None else n_nodes
    roots = e.select("_s").distinct().join(e.select(F.col("_d").alias("_s")).distinct(), "_s", "left_anti")
    has_out = e.select(F.col("_s").alias("_last")).distinct().withColumn("_out", F.lit(True))

    frontier = roots.select(F.array(F.col("_s")).alias("_p"), F.col("_s").alias("_last"))
    finished: list[DataFrame] = []
    hops = 0
    while True:
        step = frontier.join(e.hint("merge"), frontier["_last"] == e["_s"], "inner").select(
            F.when(F.array_contains(F.col("_p"), F.col("_d")), F.raise_error(F.lit("cycle in dependency graph")))
            .otherwise(F.concat(F.col("_p"), F.array(F.col("_d"))))
            .alias("_p"),
            F.col("_d").alias("_last"),
        )
        step = step.join(has_out.hint("merge"), "_last", "left").checkpoint()
        hops += 1
        if step.isEmpty():
            break
        if hops > limit:
            raise CycleError(f"paths longer than {limit} hops: the graph has a cycle")
        finished.append(step.where(F.col("_out").isNull()).select("_p"))
        frontier = step.where(F.col("_out").isNotNull()).select("_p", "_last")
    if not finished:
        if n_nodes:
            raise CycleError("no root reaches a terminal: the graph has a cycle")
        return spark.createDataFrame([], "path string, root string, terminal string, hops int")
    paths = finished[0]
    for f in finished[1:]:
        paths = paths.unionByName(f)
    covered = paths.select(F.explode("_p").alias("_n")).distinct().count()
    if covered != n_nodes:
        raise CycleError("some tasks lie on no root-to-terminal path: the graph has a cycle")
    return paths.select(
        F.array_join("_p", sep).alias("path"), F.col("_p")[0].alias("root"),
        F.element_at("_p", -1).alias("terminal"), (F.size("_p") - F.lit(1)).cast("int").alias("hops"),
    )


def run_stages(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``task, stage``: 0 for a task that waits for none, else one more than the latest it waits for.

    Tasks on a cycle, or behind one, can never run: their stage is null.  Repeated edges
    count once.  Chains of tasks that each wait for a single other one are followed by
    doubling, whatever their length; what is left takes one round for each further level
    of tasks that wait for several.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d")).distinct().checkpoint()
    waits = e.groupBy("_d").agg(F.count("*").alias("_missing"), F.first("_s").alias("_to"))
    tasks = e.select(F.explode(F.array("_s", "_d")).alias("task")).distinct()

    # tasks that wait for one other: how far it is to the first that doesn't
    chains = waits.where("_missing = 1").select(F.col("_d").alias("task"), "_to", F.lit(1).cast("long").alias("_steps"), F.lit(True).alias("_moved")).checkpoint()
    size, jumped = chains.count(), 1
    while jumped < 2 * size and not chains.where("_moved").isEmpty():
        onward = chains.select(F.col("task").alias("_to"), F.col("_to").alias("_further"), F.col("_steps").alias("_more"))
        chains = chains.join(onward, "_to", "left").select(
            "task", F.coalesce("_further", "_to").alias("_to"), (F.col("_steps") + F.coalesce("_more", F.lit(0))).alias("_steps"),
            F.col("_further").isNotNull().alias("_moved")).checkpoint()
        jumped *= 2
    chains = chains.where("NOT _moved").drop("_moved")  # the others go round a cycle

    # levels of the tasks that wait for several, reached through the chains
    several = waits.where("_missing > 1").select("_d", "_missing")
    links = e.join(several.select("_d"), "_d", "left_semi").join(chains.withColumnRenamed("task", "_s"), "_s", "left").select(
        F.coalesce("_to", "_s").alias("_s"), "_d", (F.coalesce("_steps", F.lit(0)) + 1).alias("_steps")).checkpoint()
    reached = tasks.join(waits.select(F.col("_d").alias("task")), "task", "left_anti").withColumn("stage", F.lit(0).cast("long")).checkpoint()
    done, waiting = reached, several.withColumn("_stage", F.lit(0).cast("long"))
    while not reached.isEmpty():
        news = links.join(reached.withColumnRenamed("task", "_s"), "_s").groupBy("_d").agg(
            F.count("*").alias("_came"), F.max(F.col("stage") + F.col("_steps")).alias("_new"))
        waiting = waiting.join(news, "_d", "left").select(
            "_d", (F.col("_missing") - F.coalesce("_came", F.lit(0))).alias("_missing"), F.greatest("_stage", "_new").alias("_stage")).checkpoint()
        reached = waiting.where("_missing = 0").select(F.col("_d").alias("task"), F.col("_stage").alias("stage")).checkpoint()
        waiting = waiting.where("_missing > 0")
        done = done.unionByName(reached)
    behind = chains.join(done.withColumnRenamed("task", "_to"), "_to").select("task", (F.col("stage") + F.col("_steps")).alias("stage"))
    return tasks.join(done.unionByName(behind), "task", "left").select("task", F.col("stage").cast("int").alias("stage"))
