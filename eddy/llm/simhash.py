"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Two fingerprints that differ in at most ``radius`` bits agree on at least two of
``radius + 2`` blocks of bits.  For each pair of blocks, the fingerprints that
agree on both form a shard with a BK-tree of its own: a node's children are keyed
by their Hamming distance to it, and a search follows only the edges whose key
lies within the radius of its own distance.  Shards go to the tasks by a shuffle
of distinct fingerprints, since all of them together have no size bound that
would allow to broadcast them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.components import components
from eddy.llm.tables import stage, utf8

#: One bit of each byte.
LANES = np.uint64(0x0101010101010101)


def fingerprint(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the 64-bit hashes."""
    counts = np.zeros(64, np.int64)
    for k in range(8):  # bits k, k+8, ... counted side by side, one byte each
        lanes = (hashes >> np.uint64(k)) & LANES
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255)) if len(lanes) else lanes
        counts[k::8] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) over the word shingles of each whole text."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for part in parts:
            found = np.zeros(len(part), np.uint64)
            for row, text in enumerate(part.column(1)):
                words = text.as_py().lower().split()
                if words:
                    joined = b" ".join(words)
                    ends = np.cumsum([len(w) + 1 for w in words])
                    n = min(shingle, len(words))
                    starts = np.concatenate(([0], ends[: len(words) - n]))
                    spans = zip(starts.tolist(), (ends[n - 1 :] - 1).tolist())
                    found[row] = fingerprint(np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], np.uint64))
            yield pa.record_batch([part.column(0).cast(pa.int64()), pa.array(found.view(np.int64))], schema=schema)

    return docs.select("doc_id", utf8().alias("text")).mapInArrow(hashed, "doc_id long, fingerprint long")


def search(codes: np.ndarray, radius: int) -> np.ndarray:
    """For each distinct code the index of a representative: equal for codes linked within ``radius``.

    Builds the BK-tree of ``codes`` node by node and sends all searches through
    it together: a node splits the codes below it by distance, and passes each
    search to the children it may still find something in.
    """
    group = np.arange(len(codes))

    def root(of: np.ndarray) -> np.ndarray:
        while True:
            up = group[of]
            if (up == of).all():
                return of
            of = group[up]

    everything = np.arange(len(codes))
    open_nodes = [(everything, everything)]  # codes below the node, searches that reach it
    while open_nodes:
        below, searches = open_nodes.pop()
        node, below = below[0], below[1:]
        distance = np.bitwise_count(codes[searches] ^ codes[node])
        linked = root(searches[distance <= radius])
        if len(linked):
            group[linked] = linked.min()
        key = np.bitwise_count(codes[below] ^ codes[node])
        for k in np.unique(key):
            reach = searches[np.abs(distance.astype(np.int16) - int(k)) <= radius]
            if len(reach):
                open_nodes.append((below[key == k], reach))
    return root(everything)


def shards(codes: DataFrame, radius: int, bits: int = 64) -> DataFrame:
    """Every fingerprint once for each pair of blocks: ``shard`` names the pair and the bits there."""
    n = radius + 2
    edges = [bits * k // n for k in range(n + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(a | b))) for i, (a, b) in enumerate(combinations(signed, 2))]
    return codes.select("fingerprint", F.explode(F.array(*keys)).alias("shard"))


def links(codes: DataFrame, radius: int) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints within ``radius`` bits, directly or through others."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def linked(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in whole_groups(parts):
            of, codes = shard
            starts = np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1])))
            sizes = np.diff(np.append(starts, len(of)))
            for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
                own = codes[start : start + size]
                to = search(own.view(np.uint64), radius)
                apart = to != np.arange(size)
                if apart.any():
                    yield pa.record_batch([pa.array(own[apart]), pa.array(own[to[apart]])], schema=schema)

    return shards(codes, radius).repartition("shard").sortWithinPartitions("shard").select("shard", "fingerprint").mapInArrow(linked, "a long, b long")


def whole_groups(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Sorted batches as arrays, cut so that rows with the same first column stay together."""
    held: list[tuple[np.ndarray, ...]] = []
    for part in parts:
        if not len(part):
            continue
        columns = tuple(c.to_numpy(zero_copy_only=False) for c in part.columns)
        cut = int(np.searchsorted(columns[0], columns[0][-1]))
        if cut:
            yield tuple(map(np.concatenate, zip(*held, tuple(c[:cut] for c in columns))))
            held = []
        held.append(tuple(c[cut:] for c in columns))
        if len(held) > 1 and held[0][0][0] != held[-1][0][0]:
            yield tuple(map(np.concatenate, zip(*held[:-1])))
            held = held[-1:]
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  Texts
    without words (null, empty, blank) have fingerprint zero and are linked as
    any other.  Repeated rows are kept; other columns are ignored.
    """
    prints = stage(fingerprints(docs, shingle), "fingerprints")
    first = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = components(links(first, radius)).withColumnRenamed("node", "fingerprint")
    joined = first.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = joined.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
