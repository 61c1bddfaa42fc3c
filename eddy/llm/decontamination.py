"""Benchmark passages in training documents, found in a positional inverted index.

The index is partitioned by document, as search engines do: each row covers a
block of whole documents and lists, for every term there, its positions.  A
phrase is looked up in all blocks by intersecting the lists of its terms, shifted
by the terms' places in the phrase, from the rarest term on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.tables import stage, utf8
from eddy.llm.words import plain_words

#: Words of a block; one longer document makes a block of its own.
BLOCK = 200_000
#: Positions left free between two documents, so that no match spans both.
GAP = 1_000
#: Bytes of benchmark text sent to the tasks at once; a larger benchmark is searched in several parts.
SENT = 16_000_000

INDEX = pa.schema([
    ("doc_ids", pa.list_(pa.int64())), ("doc_words", pa.list_(pa.int32())),
    ("terms", pa.list_(pa.binary())), ("counts", pa.list_(pa.int32())), ("positions", pa.binary()),
])


def build_index(docs: DataFrame) -> DataFrame:
    """The written index of ``docs`` (``doc_id``, ``text``); null texts have no words."""

    def build(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, words = [], [], []

        def block() -> pa.RecordBatch:
            coded = pa.array(words, pa.binary()).dictionary_encode()
            codes, lengths = coded.indices.to_numpy(), np.array(sizes)
            at = np.arange(len(words)) + np.repeat(np.arange(len(sizes)) * GAP, lengths)
            order = np.argsort(codes, kind="stable")
            row = [ids, sizes, coded.dictionary, np.bincount(codes, minlength=len(coded.dictionary)), at[order].astype("<u4").tobytes()]
            return pa.record_batch([pa.array([x], f.type) for x, f in zip(row, INDEX)], schema=INDEX)

        for part in parts:
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                found = plain_words(text.as_py())
                if words and len(words) + len(found) > BLOCK or len(ids) >= BLOCK // 10:
                    yield block()
                    ids, sizes, words = [], [], []
                ids.append(doc_id)
                sizes.append(len(found))
                words += found
        if ids:
            yield block()

    ddl = "doc_ids array<long>, doc_words array<int>, terms array<binary>, counts array<int>, positions binary"
    return stage(docs.select("doc_id", utf8().alias("text")).mapInArrow(build, ddl), "word-index", "zstd")


def phrases(items: list[tuple[str | None, bytes]], size: int) -> dict[tuple[bytes, ...], set[str]]:
    """Every window of ``size`` words, with the items that have it; a shorter item is one window."""
    found: dict[tuple[bytes, ...], set[str]] = {}
    for item_id, text in items:
        words = plain_words(text)
        for k in range(max(1, len(words) - size + 1) if words else 0):
            found.setdefault(tuple(words[k : k + size]), set()).update([] if item_id is None else [item_id])
    return found


def intersect(lists: list[np.ndarray], offsets: list[int], slop: int = 0) -> np.ndarray:
    """Where a phrase starts, given its terms' sorted positions, from the shortest list on.

    With ``slop``, each term may stand up to so many words off its place.
    """
    order = sorted(range(len(lists)), key=lambda k: len(lists[k]))
    starts = lists[order[0]].astype(np.int64) - offsets[order[0]]
    for k in order[1:]:
        if not len(starts):
            break
        wanted = starts + offsets[k]
        after = np.searchsorted(lists[k], wanted - slop)
        near = lists[k][np.minimum(after, len(lists[k]) - 1)].astype(np.int64)
        starts = starts[(after < len(lists[k])) & (near <= wanted + slop)]
    return starts


def matches(index: DataFrame, items: list[tuple[str | None, bytes]], size: int = 13, slop: int = 0) -> DataFrame:
    """``block, place, doc_id, n_words, items, spans`` of every indexed document.

    ``spans`` are the merged word ranges ``[start, end)`` of the document in
    which a phrase of ``items`` occurs, exactly or with ``slop`` by proximity.
    """
    windows = phrases(items, size)
    terms = pa.array(sorted({t for w in windows for t in w}), pa.binary())
    number = {t: k for k, t in enumerate(terms.to_pylist())}
    # phrases by their terms' numbers, short ones filled up with the number of a term that is everywhere
    coded = np.full((len(windows), size), len(number), np.int32)
    for row, window in enumerate(windows):
        coded[row, : len(window)] = [number[t] for t in window]
    sent = index.sparkSession.sparkContext.broadcast((terms, coded, [sorted(i) for i in windows.values()]))
    schema = pa.schema([("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_words", pa.int64()),
                        ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.list_(pa.int32())))])

    def find(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, coded, named = sent.value
        for part in parts:
            for row in range(len(part)):
                block, doc_ids, doc_words, own, counts, positions = (c[row] for c in part.columns)
                sizes, ends = doc_words.values.to_numpy(), np.cumsum(counts.values.to_numpy())
                positions = np.frombuffer(positions.as_py(), "<u4")
                firsts = np.cumsum(sizes + GAP) - sizes - GAP
                there = pc.index_in(terms, own.values).fill_null(-1).to_numpy()
                present = np.append(there >= 0, True)
                items: dict[int, set[str]] = {}
                spans: dict[int, list] = {}
                for w in np.flatnonzero(present[coded].all(axis=1)) if len(coded) else ():
                    used = there[coded[w][coded[w] < len(there)]]
                    starts = intersect([positions[ends[t - 1] if t else 0 : ends[t]] for t in used], list(range(len(used))), slop)
                    for start, doc in zip(starts.tolist(), (np.searchsorted(firsts, starts + slop, "right") - 1).tolist()):
                        items.setdefault(doc, set()).update(named[w])
                        low = max(0, start - int(firsts[doc]) - slop)
                        spans.setdefault(doc, []).append((low, min(int(sizes[doc]), start - int(firsts[doc]) + len(used) + slop)))
                n = len(sizes)
                yield pa.record_batch([
                    pa.array([block.as_py()] * n, pa.int64()), pa.array(range(n), pa.int32()), doc_ids.values, pa.array(sizes, pa.int64()),
                    pa.array([sorted(items.get(k, ())) for k in range(n)], schema.field("items").type),
                    pa.array([merged(spans.get(k, [])) for k in range(n)], schema.field("spans").type),
                ], schema=schema)

    numbered = index.select(F.monotonically_increasing_id().alias("block"), "doc_ids", "doc_words", "terms", "counts", "positions")
    return numbered.mapInArrow(find, "block long, place int, doc_id long, n_words long, items array<string>, spans array<array<int>>")


def merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Overlapping and touching ranges as one."""
    out: list[list[int]] = []
    for low, high in sorted(spans):
        if out and low <= out[-1][1]:
            out[-1][1] = max(out[-1][1], high)
        else:
            out.append([low, high])
    return out


def overlap(index: DataFrame, benchmark: DataFrame, size: int = 13, one_in: int = 20) -> DataFrame:
    """``doc_id, n_words, n_hit, items, spans, contaminated`` for every indexed document.

    A word is hit inside any occurrence of ``size`` consecutive words of an item
    of ``benchmark`` (``item_id``, ``text``), and a document is contaminated if
    at least one in ``one_in`` of its words is hit.  Items without words match
    nothing; an item without id hits but isn't listed; repeated items count once.
    """
    rows, parts, held = benchmark.select(F.col("item_id").cast("string"), utf8().alias("text")), [[]], 0
    for item_id, text in rows.toLocalIterator():
        if held > SENT:
            parts.append([])
            held = 0
        parts[-1].append((item_id, bytes(text)))
        held += len(text)
    found = [matches(index, part, size) for part in parts]
    result = found[0]
    if len(found) > 1:
        for more in found[1:]:
            result = result.unionByName(more)
        result = result.groupBy("block", "place").agg(
            F.any_value("doc_id").alias("doc_id"), F.any_value("n_words").alias("n_words"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"))
    # ranges in order: each adds what lies beyond the furthest end so far
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, x: F.struct(F.greatest(s.end, x[1]).alias("end"), (s.n + F.greatest(x[1] - F.greatest(s.end, x[0]), F.lit(0))).alias("n")), lambda s: s.n)
    return result.withColumn("n_hit", covered.cast("long")).select(
        "doc_id", "n_words", "n_hit", "items", "spans",
        ((F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))
