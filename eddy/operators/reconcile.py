"""One-to-one reconciliation of two ledgers that record the same payments.

Per key (an order), both ledgers' rows are taken in time order -- at equal
times left rows first, then by their ids.  Each side holds at most one
waiting row.  An arriving row matches the other side's waiting row when that
one is at most ``tolerance`` older; otherwise it waits, displacing (and
reporting) a waiting row of its own side.  A waiting row is reported
unmatched when displaced, when ``tolerance`` passes without a match, or at
the end of the input.  Every input row appears in exactly one output row.

The recurrence (displacement, expiry) is sequential per key, so it runs as an
ordered per-key scan: rows are hash-partitioned and sorted, and each key's
small state (two waiting slots) is carried through the sorted stream.  After
a gap longer than the tolerance every waiting row has expired, so a key's rows
are first cut at such gaps into independent segments (``session_ids``) and
the scan is keyed by (key, segment): a key with a huge share of the rows is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.time import epoch_us, from_us, micros
from eddy.operators.scan import KeyedProcessor, ordered_scan
from eddy.operators.windows import session_ids


class _Matcher(KeyedProcessor):
    def __init__(self, key, tolerance_us: int | None, left: str, right: str):
        super().__init__(key)
        self.tol = tolerance_us
        self.names = (left, right)
        self.waiting: list = [None, None]  # per side: (t, id)

    def _unmatched(self, side, ident, decided):
        left_id, right_id = (ident, None) if side == 0 else (None, ident)
        return (self.key[0], left_id, right_id, f"{self.names[side]}_unmatched", decided)

    def _wait_end(self, start):
        return None if self.tol is None else start + self.tol

    def _expire(self, t, out):
        if self.tol is None:
            return
        for side in (0, 1):
            w = self.waiting[side]
            if w is not None and t - w[0] > self.tol:
                out.append(self._unmatched(side, w[1], self._wait_end(w[0])))
                self.waiting[side] = None

    def process(self, row):
        # row: (key, [segment,] t, side, left_id, right_id)
        t, side = int(row[-4]), int(row[-3])
        ident = row[-2] if side == 0 else row[-1]
        out: list = []
        self._expire(t, out)
        other = self.waiting[1 - side]
        if other is not None:
            left_id, right_id = (ident, other[1]) if side == 0 else (other[1], ident)
            out.append((self.key[0], left_id, right_id, f"{self.names[1 - side]}_first", t))
            self.waiting[1 - side] = None
            return out
        mine = self.waiting[side]
        if mine is not None:
            out.append(self._unmatched(side, mine[1], t))
        self.waiting[side] = (t, ident)
        return out

    def finish(self):
        return [self._unmatched(s, w[1], self._wait_end(w[0])) for s, w in enumerate(self.waiting) if w is not None]


def reconcile(left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str, ts: str = "ts",
              tolerance="5 seconds", names: tuple[str, str] = ("left", "right"),
              decided: str | None = None) -> DataFrame:
    """Match ``left`` and ``right`` rows one to one per ``key`` (see module notes).

    ``tolerance=None`` never expires a waiting row.  Output: ``key, left_id,
    right_id, status`` with status ``<name>_first`` (the named side waited) or
    ``<name>_unmatched``; ``decided`` names a further column with the time at
    which the outcome was known (null for a wait that never ends).
    """
    tol = None if tolerance is None else micros(tolerance)
    l_type = left.schema[left_id].dataType.simpleString()
    r_type = right.schema[right_id].dataType.simpleString()
    k_type = left.schema[key].dataType.simpleString()
    lrows = left.select(
        F.col(key), epoch_us(ts).alias("_t"), F.lit(0).alias("_side"),
        F.col(left_id).alias("_lsort"), F.lit(None).cast(r_type).alias("_rsort"),
        F.col(left_id).cast("string").alias("_lid"), F.lit(None).cast("string").alias("_rid"),
    )
    rrows = right.select(
        F.col(key), epoch_us(ts).alias("_t"), F.lit(1).alias("_side"),
        F.lit(None).cast(l_type).alias("_lsort"), F.col(right_id).alias("_rsort"),
        F.lit(None).cast("string").alias("_lid"), F.col(right_id).cast("string").alias("_rid"),
    )
    both = lrows.unionByName(rrows)
    keys = [key]
    if tol is not None:
        both = session_ids(both.withColumn("_ts", from_us(F.col("_t"))), key, "_ts", tol + 1).drop("_ts")
        keys = [key, "_sid"]
    schema = f"{key} {k_type}, _lid string, _rid string, status string, _decided long"
    out = ordered_scan(both, keys, ["_t", "_side", "_lsort", "_rsort"], lambda k: _Matcher(k, tol, *names), schema,
                       columns=[*keys, "_t", "_side", "_lid", "_rid"])
    return out.select(key, F.col("_lid").cast(l_type).alias(left_id), F.col("_rid").cast(r_type).alias(right_id), "status",
                      *([from_us(F.col("_decided")).alias(decided)] if decided else []))
