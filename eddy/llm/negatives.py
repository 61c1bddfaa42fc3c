"""Hard negatives: for an anchor and a similar row of its label, the most similar rows of other labels.

Anchors are compared with all rows in blocks.  Rows are dealt into groups by
their id, anchors into parts small enough for one task, and each task multiplies
one part with one group, keeping of every anchor only the pairs that could still
count.  What is left is sorted by (anchor, falling score, id) in one shuffle, so a
single pass over each partition meets a positive before the negatives of its
window: it opens the window, hands out the negatives that follow and forgets them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.tables import batches, stage

PART = 100_000  # anchors that one task compares
BLOCK = 512  # anchors multiplied at once with a batch of rows
HELD = 1_000_000  # pairs held before all but the best are dropped

PAIRS = pa.schema([("anchor", pa.int64()), ("score", pa.int64()), ("id", pa.int64())])
MINED = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("rank", pa.int32()), ("negative_id", pa.int64()),
                   ("positive_score", pa.int64()), ("negative_score", pa.int64())])


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
         id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of two vectors whose components ``x`` became
    ``floor(scale * x)``; ties go to the smaller id.  The positives of an anchor
    are its best rows of the same label.  The negatives of a positive are the best
    rows of other labels that score at least ``percent`` % of it and no more than it.

    Rows without id, label or vector, or with a null or infinite component or one
    that is no number, take no part.  Rows sharing an id are copies and count once.
    Shorter vectors count as filled with zeros; an empty one scores 0.  An anchor
    without positives, and a positive without negatives, give no row.
    """
    rows = rows.select(F.col(id).alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"),
                       F.coalesce(is_anchor, F.lit(False)).alias("asks")).where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    anchors = rows.where("asks")
    everything = F.array(F.lit(-(1 << 62)).cast("long")), F.array(F.lit(1 << 62).cast("long"))
    sizes = rows.agg(F.count("*"), F.count_if("asks")).first()

    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    alike = _compared(rows, anchors.select("*", everything[0].alias("low"), everything[1].alias("high")), sizes, True, positives, scale)
    alike = stage(alike.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= positives).drop("_rank"), "positives")

    low = F.expr(f"(score * {percent} + 99) div 100")
    windows = alike.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(low).alias("low"), F.collect_list("score").alias("high"))
    other = _compared(rows, anchors.join(windows, "id"), sizes, False, negatives, scale)

    keyed = alike.where("score >= 0").withColumn("is_negative", F.lit(0)).unionByName(other.withColumn("is_negative", F.lit(1)))
    ordered = keyed.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "is_negative", "id")

    def emit(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches(_windows(parts, negatives, percent), MINED)

    return ordered.select("anchor", "score", "is_negative", "id").mapInArrow(
        emit, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def _windows(parts: Iterator[pa.RecordBatch], negatives: int, percent: int) -> Iterator[tuple]:
    """Negatives of every positive, from pairs sorted by anchor and falling score."""
    anchor, last, opened = None, None, []
    for part in parts:
        for of, score, is_negative, id in zip(*(c.to_pylist() for c in part.columns)):
            if of != anchor:
                anchor, last, opened = of, None, []
            if not is_negative:
                opened.append([id, score, 0])
            elif id != last:  # a pair found for several positives comes several times in a row
                last = id
                opened = [w for w in opened if w[2] < negatives and percent * w[1] <= 100 * score]
                for window in opened:
                    window[2] += 1
                    yield anchor, window[0], window[2], id, window[1], score


def _compared(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int], same_label: bool, keep: int, scale: int) -> DataFrame:
    """``anchor, score, id``: for each anchor and range ``low``..``high`` at least the ``keep`` best pairs in it.

    Rows are copied once for every part of the anchors, anchors once for every group
    of rows; there are as many groups as keep the anchors' copies below the rows'.
    """
    parts = max(1, -(-sizes[1] // PART))
    groups = max(16, parts * sizes[0] // (2 * max(1, sizes[1])))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    nothing = F.lit(None).cast("array<long>")
    asked = rows.select(dealt(groups).alias("group"), each(parts).alias("part"), F.lit(1).alias("is_row"), "id", "label", "vector",
                        nothing.alias("low"), nothing.alias("high"))
    asking = anchors.select(each(groups).alias("group"), dealt(parts).alias("part"), F.lit(0).alias("is_row"),
                            "id", "label", "vector", "low", "high")
    cell = (F.col("group") * F.lit(parts) + F.col("part")).cast("int")
    both = asking.unionByName(asked).select(cell.alias("cell"), "is_row", "id", "label", "vector", "low", "high")
    both = both.repartitionById(groups * parts, F.col("cell")).sortWithinPartitions("cell", "is_row", "id")

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, block, last = None, None, None
        for part in parts:
            cells, is_row = part.column(0).to_numpy(), part.column(1).to_numpy()
            cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(is_row) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(cells)]):
                if cells[start] != current:
                    if block is not None:
                        yield from block.found()
                    current, block, last = cells[start], _Anchors(same_label, keep), None
                run = part.slice(start, end - start)
                if last != is_row[start]:
                    last, seen = is_row[start], None
                ids = run.column(2).to_numpy()
                new = np.append(seen is None or ids[0] != seen, ids[1:] != ids[:-1])
                seen = ids[-1]
                vectors, usable = _whole_numbers(run.column(4), scale)
                taken = np.flatnonzero(new & usable)
                labels, vectors = run.column(3).to_numpy()[taken], vectors[taken]
                if is_row[start]:
                    block.compare(ids[taken], labels, vectors)
                else:
                    block.add(ids[taken], labels, vectors, run.column(5).take(pa.array(taken)), run.column(6).take(pa.array(taken)))
        if block is not None:
            yield from block.found()

    return both.mapInArrow(compare, "anchor long, score long, id long")


def _whole_numbers(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as rows of whole numbers, and which of them are finite."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    longest = int(sizes.max(initial=0))
    wide = np.zeros((len(sizes), longest))
    wide[np.arange(longest) < sizes[:, None]] = values
    usable = np.isfinite(wide).all(1)
    return np.floor(scale * np.where(usable[:, None], wide, 0)), usable


class _Anchors:
    """A part of the anchors and the best pairs found for them."""

    def __init__(self, same_label: bool, keep: int):
        self.same_label, self.keep = same_label, keep
        self.added: list[tuple] = []
        self.ids = None
        self.held: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def add(self, *block) -> None:
        self.added.append(block)

    def settle(self) -> None:
        """Anchors as arrays, one entry for every range of an anchor."""
        longest = max(b[2].shape[1] for b in self.added)
        self.ids = np.concatenate([b[0] for b in self.added])
        self.labels = np.concatenate([b[1] for b in self.added])
        self.vectors = np.concatenate([np.pad(b[2], ((0, 0), (0, longest - b[2].shape[1]))) for b in self.added])
        self.largest = np.abs(self.vectors).max(initial=0)
        ranges = np.concatenate([b[3].value_lengths().to_numpy(zero_copy_only=False) for b in self.added]).astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum(ranges)])
        self.low = np.concatenate([b[3].flatten().to_numpy() for b in self.added]).astype(np.float64)
        self.high = np.concatenate([b[4].flatten().to_numpy() for b in self.added]).astype(np.float64)
        self.added = []

    def compare(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        if self.ids is None and self.added:
            self.settle()
        if self.ids is None or not len(self.ids) or not len(ids):
            return
        shared = min(vectors.shape[1], self.vectors.shape[1])
        bound = self.largest * np.abs(vectors).max(initial=0) * max(1, shared)
        if bound >= 2**53:
            raise ValueError("components too large for exact scores")
        exact = np.float32 if bound < 2**24 else np.float64
        columns = np.ascontiguousarray(vectors[:, :shared].T, exact)
        for at in range(0, len(self.ids), BLOCK):
            to = min(at + BLOCK, len(self.ids))
            scores = self.vectors[at:to, :shared].astype(exact) @ columns
            starts, ends = self.first[at:to], self.first[at + 1 : to + 1]
            some = ends > starts
            least = np.full(to - at, np.inf)
            least[some] = np.minimum.reduceat(self.low[: ends[-1]], starts[some]) if some.any() else np.inf
            possible = (scores >= least[:, None].astype(exact)) & ((self.labels[at:to, None] == labels) == self.same_label)
            anchor, row = np.nonzero(possible)
            score, anchor = scores[anchor, row].astype(np.float64), anchor + at
            other = self.ids[anchor] != ids[row]
            anchor, row, score = anchor[other], row[other], score[other]
            for k in range(int((ends - starts).max(initial=0))):
                place = self.first[anchor] + k
                there = place < self.first[anchor + 1]
                place, r, s = place[there], row[there], score[there]
                fits = (s >= self.low[place]) & (s <= self.high[place])
                self.held.append((place[fits], s[fits].astype(np.int64), ids[r[fits]]))
                self.size += int(fits.sum())
            if self.size > HELD:
                self.drop()

    def drop(self) -> None:
        """Keep the best pairs of every range; rows come by rising id, so later ones must beat the worst kept."""
        place, score, id = (np.concatenate(c) for c in zip(*self.held))
        order = np.lexsort((id, -score, place))
        place, score, id = place[order], score[order], id[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        full = rank == self.keep - 1
        self.low[place[full]] = np.maximum(self.low[place[full]], score[full] + 1)
        kept = rank < self.keep
        self.held = [(place[kept], score[kept], id[kept])]
        self.size = int(kept.sum())

    def found(self) -> Iterator[pa.RecordBatch]:
        if self.held:
            self.drop()
            place, score, id = self.held[0]
            anchor = self.ids[np.searchsorted(self.first, place, side="right") - 1]
            yield pa.record_batch([pa.array(anchor), pa.array(score), pa.array(id)], schema=PAIRS)
