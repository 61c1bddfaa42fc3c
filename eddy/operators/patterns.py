"""Sequence detection over keyed event streams, in event-time order.

Each key's events are cut into time buckets, and all work is partitioned by
(key, bucket), so a key holding a large share of the rows is still spread over
many tasks:

* copies of one event (rows sharing ``seq``) are adjacent in ``(ts, seq)``
  order and are collapsed with ``lag`` inside the bucket;
* "the next events" (``lead``) are taken inside the bucket and completed at the
  bucket's end from a small summary holding the first rows of every bucket;
* running counts and "latest value" states use the bucketed prefix scan of
  ``eddy.operators.running``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.time import epoch_us, from_us, micros
from eddy.operators.running import Running, running

DEFAULT_BUCKET = "1 hour"


def _bucketed(df: DataFrame, ts: str, bucket) -> DataFrame:
    return df.withColumn("_b", F.floor(epoch_us(ts) / F.lit(micros(bucket))).cast("long"))


def distinct_events(df: DataFrame, key: str, ts: str = "ts", seq: str = "seq", bucket=DEFAULT_BUCKET) -> DataFrame:
    """Collapse rows that share ``seq`` (copies of one event); adds the bucket column ``_b``."""
    d = _bucketed(df, ts, bucket)
    w = Window.partitionBy(key, "_b").orderBy(ts, seq)
    return d.withColumn("_prev_seq", F.lag(seq).over(w)).where(
        F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col(seq))
    ).drop("_prev_seq")


def with_next(events: DataFrame, key: str, cols: list[str], m: int, ts: str = "ts", seq: str = "seq") -> DataFrame:
    """Add ``_next{i}_{col}``: the value of ``col`` in the key's i-th next event (i = 1..m), or null.

    ``events`` carries the bucket column ``_b`` (see ``distinct_events``).
    Inside a bucket this is ``lead``; past the bucket's end the value comes from
    the first ``m`` events of the following buckets, gathered in a summary with
    one row per (key, bucket).
    """
    w = Window.partitionBy(key, "_b").orderBy(ts, seq)
    whole = Window.partitionBy(key, "_b")
    d = events.withColumn("_i", F.row_number().over(w)).withColumn("_cnt", F.count(F.lit(1)).over(whole))
    heads = d.where(F.col("_i") <= m).groupBy(key, "_b").agg(
        F.array_sort(F.collect_list(F.struct(F.col(ts).alias("_st"), F.col(seq).alias("_sq"),
                                             *[F.col(c).alias(c) for c in cols]))).alias("_h"))
    after = Window.partitionBy(key).orderBy("_b").rowsBetween(1, m)
    heads = heads.select(F.col(key).alias("_hk"), F.col("_b").alias("_hb"),
                         F.slice(F.flatten(F.collect_list("_h").over(after)), 1, m).alias("_after"))
    j = d.join(heads, (d[key] == heads["_hk"]) & (d["_b"] == heads["_hb"]), "left").drop("_hk", "_hb")
    nexts = []
    for i in range(1, m + 1):
        for c in cols:
            spill = F.try_element_at("_after", (F.col("_i") + F.lit(i) - F.col("_cnt")).cast("int"))[c]
            nexts.append(F.when(F.col("_i") + F.lit(i) <= F.col("_cnt"), F.lead(c, i).over(w)).otherwise(spill)
                         .alias(f"_next{i}_{c}"))
    return j.select("*", *nexts).drop("_i", "_cnt", "_after")


def with_previous(events: DataFrame, key: str, cols: list[str], ts: str = "ts", seq: str = "seq") -> DataFrame:
    """Add ``_prev_{col}``: the value of ``col`` in the key's previous event, or null.

    ``events`` carries the bucket column ``_b``.  Inside a bucket this is
    ``lag``; a bucket's first event takes the last event of the key's previous
    non-empty bucket from a summary with one row per (key, bucket).
    """
    w = Window.partitionBy(key, "_b").orderBy(ts, seq)
    d = events.withColumn("_i", F.row_number().over(w))
    last = F.max(F.struct(F.col(ts).alias("_st"), F.col(seq).alias("_sq"), *[F.col(c).alias(c) for c in cols]))
    tails = d.groupBy(key, "_b").agg(last.alias("_tail"))
    before = Window.partitionBy(key).orderBy("_b")
    tails = tails.select(F.col(key).alias("_tk"), F.col("_b").alias("_tb"), F.lag("_tail").over(before).alias("_before"))
    j = d.join(tails, (d[key] == tails["_tk"]) & (d["_b"] == tails["_tb"]), "left").drop("_tk", "_tb")
    prevs = [F.when(F.col("_i") > 1, F.lag(c).over(w)).otherwise(F.col("_before")[c]).alias(f"_prev_{c}") for c in cols]
    return j.select("*", *prevs).drop("_i", "_before")


def adjacent_matches(df: DataFrame, key: str, steps: list[Column], ts: str = "ts", seq: str = "seq",
                     bucket=DEFAULT_BUCKET) -> DataFrame:
    """Runs of ``len(steps)`` adjacent events of one key where event i satisfies ``steps[i]``.

    Matches overlap (each event may start a match).  Output: ``key``,
    ``first_seq`` and ``ts_1 .. ts_n`` (the matched events' times).
    """
    n = len(steps)
    d = distinct_events(df, key, ts, seq, bucket).select(
        key, seq, ts, "_b", *[F.coalesce(s, F.lit(False)).alias(f"_s{i}") for i, s in enumerate(steps)]
    )
    flags = [f"_s{i}" for i in range(1, n)]
    d = with_next(d, key, [ts, *flags], n - 1, ts, seq) if n > 1 else d
    ok = F.col("_s0")
    cols = [F.col(ts).alias("ts_1")]
    for i in range(1, n):
        ok = ok & F.coalesce(F.col(f"_next{i}__s{i}"), F.lit(False))
        cols.append(F.col(f"_next{i}_{ts}").alias(f"ts_{i + 1}"))
    return d.where(ok).select(key, F.col(seq).alias("first_seq"), *cols)


def followed_within(df: DataFrame, key: str, event: str, first: str, then: str, within="5 seconds",
                    ts: str = "ts", seq: str = "seq", bucket=DEFAULT_BUCKET) -> DataFrame:
    """A ``first`` event directly followed, in under ``within``, by ``then``.

    Per ``first`` event: ``matched`` with the follower's time when the next
    event is ``then`` and less than ``within`` later; ``timeout`` at
    ``ts + within`` when there is no next event or it comes ``within`` or more
    later; nothing when another event comes first.  Output ``key, first_seq,
    first_ts, status ('matched' | 'timeout'), event_ts``.
    """
    lim = micros(within)
    d = distinct_events(df, key, ts, seq, bucket).select(key, seq, ts, event, "_b")
    d = with_next(d, key, [event, ts], 1, ts, seq)
    d = d.withColumnRenamed(f"_next1_{event}", "_ne").withColumnRenamed(f"_next1_{ts}", "_nt")
    gap = epoch_us("_nt") - epoch_us(ts)
    starts = d.where(F.col(event) == F.lit(first))
    status = (
        F.when(F.col("_nt").isNull() | (gap >= F.lit(lim)), F.lit("timeout"))
        .when(F.col("_ne") == F.lit(then), F.lit("matched"))
    )
    ev_ts = F.when(status == F.lit("timeout"), from_us(epoch_us(ts) + F.lit(lim))).otherwise(F.col("_nt"))
    return starts.select(
        key, F.col(seq).alias("first_seq"), F.col(ts).alias("first_ts"), status.alias("status"), ev_ts.alias("event_ts")
    ).where(F.col("status").isNotNull())


def deadlines(df: DataFrame, key: str, event: str, opener: str, closer: str, after="5 seconds",
              ts: str = "ts", seq: str = "seq", bucket=DEFAULT_BUCKET) -> DataFrame:
    """Every ``closer`` reports ``closed``; each ``opener`` sets a deadline ``after`` later that
    reports ``timeout`` when the latest opener-or-closer at or before it is an opener.

    Events other than the two are ignored.  A closer exactly at a deadline is in
    time.  Each distinct deadline of a key is checked once.  Output ``key,
    status ('closed' | 'timeout'), event_ts``.

    Events and deadlines are merged on one integral order ``2 * t + kind``
    (events before deadlines at equal times); the latest event at each point is
    a running maximum of ``(order, seq, event)``.
    """
    lim = micros(after)
    ev = distinct_events(df.where(F.col(event).isin(opener, closer)), key, ts, seq, bucket)
    ev = ev.select(key, epoch_us(ts).alias("_t"), F.col(seq).alias("_seq"), F.col(event).alias("_e"), F.lit(0).alias("_kind"))
    due = (
        ev.where(F.col("_e") == F.lit(opener))
        .select(key, (F.col("_t") + F.lit(lim)).alias("_t"))
        .distinct()
        .select(key, "_t", F.lit(None).cast("long").alias("_seq"), F.lit(None).cast("string").alias("_e"), F.lit(1).alias("_kind"))
    )
    both = ev.unionByName(due).withColumn("_o", F.col("_t") * F.lit(2) + F.col("_kind"))
    latest = F.when(F.col("_kind") == 0, F.struct(F.col("_o"), F.col("_seq"), F.col("_e")))
    both = running(both, "_o", [Running("_latest", "max", latest)], keys=[key], tie=["_seq"],
                   bucket_width=2 * micros(bucket))
    closed = both.where((F.col("_kind") == 0) & (F.col("_e") == F.lit(closer))).select(
        key, F.lit("closed").alias("status"), from_us(F.col("_t")).alias("event_ts")
    )
    timeouts = both.where((F.col("_kind") == 1) & (F.col("_latest._e") == F.lit(opener))).select(
        key, F.lit("timeout").alias("status"), from_us(F.col("_t")).alias("event_ts")
    )
    return closed.unionByName(timeouts)


def orders_after_failures(df: DataFrame, key: str, threshold: int = 3, ts: str = "ts", seq: str = "seq",
                          bucket=DEFAULT_BUCKET) -> DataFrame:
    """Orders of a session whose login came after ``threshold`` or more failed attempts in a row.

    ``df`` holds both feeds; ``kind`` is ``fail``, ``success`` or ``order``, and
    ``order_id`` is null for logins.  Copies of a row count once.  An order belongs to
    the key's latest success at or before its time.  Output ``order_seq, order_id, key,
    order_ts, login_seq, login_ts, failures``.
    """
    d = df.select(key, seq, ts, "kind", "order_id").distinct().withColumn("_t", epoch_us(ts))
    width = micros(bucket)
    logins = running(d.where(F.col("kind") != "order"), "_t", [Running("_fails", "sum", F.when(F.col("kind") == "fail", 1).otherwise(0))],
                     keys=[key], tie=[seq], bucket_width=width).where(F.col("kind") == "success")
    logins = running(logins, "_t", [Running("_earlier", "max", F.col("_fails"))], keys=[key], tie=[seq], strict=True, bucket_width=width)
    both = logins.withColumn("failures", (F.col("_fails") - F.coalesce("_earlier", F.lit(0))).cast("long")).drop("_fails", "_earlier").unionByName(
        d.where(F.col("kind") == "order").withColumn("failures", F.lit(None).cast("long")))
    # logins before orders at equal times
    both = both.withColumn("_o", F.col("_t") * 2 + F.when(F.col("kind") == "order", 1).otherwise(0))
    latest = F.when(F.col("kind") == "success", F.struct("_o", seq, ts, "failures"))
    both = running(both, "_o", [Running("_login", "max", latest)], keys=[key], tie=[seq], bucket_width=2 * width)
    return both.where((F.col("kind") == "order") & (F.col("_login.failures") >= threshold)).select(
        F.col(seq).alias("order_seq"), "order_id", key, F.col(ts).alias("order_ts"), F.col(f"_login.{seq}").alias("login_seq"),
        F.col(f"_login.{ts}").alias("login_ts"), F.col("_login.failures").alias("failures"))
