"""Long passages that occur more than once in a corpus, byte for byte.

The suffixes of many documents are sorted at once by building their joint
Burrows-Wheeler transform column by column: each round prepends one symbol to
every document, finds the new suffixes' places from the transform itself, and
merges them into the files that hold the transform and the common prefixes, read
and written in order.  Suffixes that share ``min_length`` bytes then stand next
to each other with a common prefix that says so.

A symbol is a block of ``min_length / 5`` bytes, so a passage is five symbols
long and few rounds suffice; a text counts as one document for each offset of
its blocks.  Only places that may repeat take part: passages of equal content
also hold the same smallest hash of their short substrings, so stretches are
grouped by it, and a stretch whose hash occurs only once is unique.  Equal stretches
enter the collection once, with their number.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.simhash import whole_groups
from eddy.llm.tables import stage, utf8

SYMBOLS = 5  # of a passage of the minimum length
GRAM = 64  # bytes hashed together to group stretches
LONGEST = 160  # starts of passages in one stretch
CHUNK = 400_000  # bytes hashed at once
SORTED = 60_000  # starts sorted at once, unless one group of stretches has more
FACTORS = [np.uint64(0x9E3779B97F4A7C15 + 2 * 0x632BE59BD9B4E019 * k & 0xFFFFFFFFFFFFFFFF | 1) for k in range(8)]


def mix(a: np.ndarray, b: np.ndarray, k: int) -> np.ndarray:
    x = a * FACTORS[k] + b
    return (x ^ (x >> np.uint64(29))) * FACTORS[7]


def gram_hashes(data: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """64-bit hashes of all substrings of each size, by doubling; the last ``size - 1`` are void."""
    powers, size = [data.astype(np.uint64) + np.uint64(1)], 1
    while 2 * size <= max(sizes):
        last = powers[-1]
        powers.append(mix(last, np.append(last[size:], np.zeros(size, np.uint64)), size.bit_length() % 7))
        size *= 2
    found = []
    for wanted in sizes:
        done, total = 0, None
        for k in reversed(range(len(powers))):
            if wanted >> k & 1:
                part = np.append(powers[k][done:], np.zeros(done, np.uint64))
                total, done = part if total is None else mix(total, part, k % 7), done + (1 << k)
        found.append(total)
    return found


def stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut the passage starts of joined texts where the smallest hash in the passage changes.

    Returns each stretch's key (that hash), how often the stretch has it, its
    content hash, first start and number of starts.
    """
    grams, = gram_hashes(data, GRAM)
    least, width = grams, 1
    while 2 * width <= length - GRAM + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = length - GRAM + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    at = np.arange(len(least))
    text = np.searchsorted(ends, at, "right")
    valid = at + length <= ends[text]
    starts = np.flatnonzero(valid & np.concatenate(([True], (least[1:] != least[:-1]) | (text[1:] != text[:-1]))))
    stops = np.minimum(np.append(starts[1:], len(least)), ends[text[starts]] - length + 1)
    pieces = -(-(stops - starts) // LONGEST)  # of long stretches, as in periodic text
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts, stops = np.repeat(starts, pieces) + place * LONGEST, np.repeat(stops, pieces)
    n = np.minimum(stops - starts, LONGEST)
    last, content = starts + n - 1 + length - GRAM, n.astype(np.uint64)
    for step in range(0, LONGEST + length, GRAM):
        content = mix(content, grams[np.minimum(starts + step, last)], 5)
    # text that repeats with a short period holds its key more than once
    span = np.arange(LONGEST + length - GRAM)
    near = grams[np.minimum(starts[:, None] + span, last[:, None])] == least[starts, None]
    times = (near & (span <= (last - starts)[:, None])).sum(1)
    return least[starts].view(np.int64), times, content.view(np.int64), starts, n


def find_stretches(texts: DataFrame, length: int) -> DataFrame:
    schema = pa.schema([("key", pa.int64()), ("times", pa.int64()), ("content", pa.int64()), ("doc_id", pa.int64()),
                        ("text_hash", pa.int64()), ("start", pa.int32()), ("n", pa.int32())])

    def find(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes = np.array([len(t.as_buffer()) for t in part.column(2)], np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK, prepend=0)) if len(sizes) else ()
            for low, high in zip([0, *cuts], [*cuts, len(sizes)]):
                joined = b"".join(t.as_py() for t in part.column(2)[low:high])
                if len(joined) < length:
                    continue
                ends = np.cumsum(sizes[low:high])
                key, times, content, starts, n = stretches(np.frombuffer(joined, np.uint8), ends, length)
                text = np.searchsorted(ends, starts, "right")
                yield pa.record_batch([
                    pa.array(key), pa.array(times), pa.array(content), part.column(0)[low:high].take(pa.array(text)), part.column(1)[low:high].take(pa.array(text)),
                    pa.array(starts - (ends - sizes[low:high])[text], pa.int32()), pa.array(n, pa.int32())], schema=schema)

    return texts.mapInArrow(find, "key long, times long, content long, doc_id long, text_hash long, start int, n int")


def joint_transform(symbols: np.ndarray, names: np.ndarray, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of many documents: their names, and how many symbols (up to five) each shares with the one before.

    Row ``j`` of ``symbols`` is the ``j``-th symbol from each document's end, zero
    beyond its start, and ``names`` holds the names of the suffixes it begins.
    """
    rounds, documents = symbols.shape

    def written(kind: str, step: int, size: int, dtype: type) -> np.ndarray:
        return np.memmap(f"{folder}/{kind}-{step % 2}", dtype, "w+", shape=(size,))

    transform, shared, named = written("bwt", 0, documents, np.uint64), written("lcp", 0, documents, np.int8), written("names", 0, documents, np.int32)
    named[:] = -1
    latest = np.arange(documents)  # place of each document's longest suffix so far
    for step in range(1, rounds + 1):
        active = np.flatnonzero(symbols[step - 1])
        transform[latest[active]] = symbols[step - 1, active]
        # a suffix with a symbol before it makes the suffix one longer; these sort by symbol, then as they stand
        rests = np.flatnonzero(transform)
        order = np.argsort(transform[rests], kind="stable")
        rests = rests[order]
        first = transform[rests]
        place = np.zeros(len(transform), np.int64)
        place[rests] = np.arange(documents, documents + len(rests))
        # symbols shared beyond the first: the least number between the two rests
        beyond, at = np.zeros(max(0, len(rests) - 1), np.int8), np.arange(len(shared))
        for least in range(1, SYMBOLS):
            lower = np.maximum.accumulate(np.where(shared < least, at, -1))
            beyond += lower[rests[1:]] <= rests[:-1]
        fresh = np.zeros(documents + len(rests), bool)
        latest[active] = place[latest[active]]
        fresh[latest[active]] = True
        size = len(fresh)
        new_transform, new_shared, new_named = (written(k, step, size, t) for k, t in (("bwt", np.uint64), ("lcp", np.int8), ("names", np.int32)))
        new_transform[~fresh] = transform
        new_named[~fresh] = named
        new_named[latest[active]] = names[step - 1, active]
        new_shared[documents + 1 :] = np.where(first[1:] == first[:-1], 1 + beyond, 0)
        transform, shared, named = new_transform, new_shared, new_named
    return np.array(named), np.array(shared)


def repeated_starts(texts: list[bytes], starts: np.ndarray, length: int, folder: str) -> np.ndarray:
    """For every passage start of the stretches ``texts``, whether the passage occurs at another one."""
    width = length // SYMBOLS
    blocks, = gram_hashes(np.frombuffer(b"".join(texts), np.uint8), width)
    blocks = np.maximum(blocks, np.uint64(1))
    base = np.cumsum([0, *map(len, texts[:-1])])
    name = np.cumsum(starts) - starts
    offsets = np.minimum(starts, width)
    text = np.repeat(np.arange(len(texts)), offsets)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(offsets) - offsets, offsets)
    passages = (starts[text] - 1 - offset) // width + 1  # that begin in this document
    rounds = int(passages.max()) + SYMBOLS - 1
    symbols, names = np.zeros((rounds, len(text)), np.uint64), np.full((rounds, len(text)), -1)
    for j in range(rounds):
        block = passages + SYMBOLS - 2 - j
        there = np.flatnonzero(block >= 0)
        at = offset[there] + width * block[there]
        symbols[j, there] = blocks[base[text[there]] + at]
        if j >= SYMBOLS - 1:
            names[j, there] = name[text[there]] + at
    named, shared = joint_transform(symbols, names, folder)
    alike = (shared >= SYMBOLS) | (np.append(shared[1:], 0) >= SYMBOLS)
    found = np.zeros(int(starts.sum()), bool)
    found[named[alike & (named >= 0)]] = True
    return found


def repeated_ranges(strings: DataFrame, length: int) -> DataFrame:
    """Ranges of repeated passage starts, ``low`` to ``high``, in each distinct stretch."""
    schema = pa.schema([("key", pa.int64()), ("content", pa.int64()), ("low", pa.int32()), ("high", pa.int32())])

    def ranges(key: np.ndarray, content: np.ndarray, copies: np.ndarray, starts: np.ndarray, texts: np.ndarray) -> pa.RecordBatch:
        with tempfile.TemporaryDirectory() as folder:
            found = repeated_starts(list(texts), starts, length, folder)
        found |= np.repeat(copies > 1, starts)
        text = np.repeat(np.arange(len(starts)), starts)
        inside = np.append(False, found[1:] & found[:-1] & (text[1:] == text[:-1]))
        low = np.flatnonzero(found & ~inside)
        high = np.flatnonzero(found & ~np.append(inside[1:], False)) + 1
        first, of = np.cumsum(starts) - starts, text[low]
        return pa.record_batch([pa.array(key[of]), pa.array(content[of]), pa.array(low - first[of], pa.int32()), pa.array(high - first[of], pa.int32())], schema=schema)

    def sort(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in whole_groups(parts):
            held.append(group)
            size += int(group[3].sum())
            if size > SORTED:
                yield ranges(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        if held:
            yield ranges(*map(np.concatenate, zip(*held)))

    return strings.repartition("key").sortWithinPartitions("key").mapInArrow(sort, "key long, content long, low int, high int")


def cut_strings(texts: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """The bytes of the ``chosen`` stretches, listed by document."""
    schema = pa.schema([("key", pa.int64()), ("content", pa.int64()), ("copies", pa.int64()), ("n", pa.int32()), ("bytes", pa.binary())])

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for text, lists in zip(part.column(0), zip(*(part.column(k) for k in range(1, 6)))):
                if lists[0].is_valid:
                    data, (key, content, copies, start, n) = text.as_py(), (x.values for x in lists)
                    cuts = [data[a : a + k - 1 + length] for a, k in zip(start.to_pylist(), n.to_pylist())]
                    yield pa.record_batch([key, content, copies, n, pa.array(cuts, pa.binary())], schema=schema)

    names = ["key", "content", "copies", "start", "n"]
    by_text = chosen.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct(*names)).alias("cuts"))
    return with_text(texts, by_text).select("text", *(F.col("cuts")[c].alias(c) for c in names)).mapInArrow(
        cut, "key long, content long, copies long, n int, bytes binary")


def with_text(texts: DataFrame, more: DataFrame) -> DataFrame:
    """Every text with its row of ``more``; both uses share one shuffle of the texts."""
    more = more.withColumnsRenamed({"doc_id": "of_doc", "text_hash": "of_hash"})
    return texts.join(more, (F.col("text_hash") == F.col("of_hash")) & F.col("doc_id").eqNullSafe(F.col("of_doc")), "left")


def remove_repeats(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Take every passage of ``min_length`` bytes that occurs elsewhere out of the texts, wherever it occurs.

    Returns ``doc_id, n_bytes, removed, kept`` for every row of ``docs``
    (``doc_id``, ``text``): ``removed`` lists the maximal removed byte ranges, and
    ``kept`` holds the remaining bytes (a cut may fall inside a character).
    Overlapping occurrences and those in one text count; matches never span two
    texts.  A repeated row is an occurrence of its own.  A null text is empty;
    other columns are ignored.
    """
    if min_length % SYMBOLS or min_length < 2 * GRAM:
        raise ValueError(f"min_length must be a multiple of {SYMBOLS}, from {2 * GRAM} on")
    texts = docs.select("doc_id", utf8().alias("text")).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = stage(find_stretches(texts, min_length), "stretches")
    again = found.groupBy("key").agg(F.sum("times").alias("times")).where("times > 1").select("key")
    found = stage(found.drop("times").join(again, "key"), "repeated-stretches")

    one = F.min(F.struct("doc_id", "text_hash", "start", "n")).alias("one")
    chosen = found.groupBy("key", "content").agg(F.count("*").alias("copies"), one).select("key", "content", "copies", "one.*")
    ranges = repeated_ranges(cut_strings(texts, chosen, min_length), min_length)
    spans = found.join(ranges, ["key", "content"]).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") - 1 + min_length).alias("high"))).alias("spans"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(pa.list_(pa.int32()))), ("kept", pa.binary())])

    def remove(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for low in range(0, len(part), 500):
                few, removed, kept = part.slice(low, 500), [], []
                for text, lows, highs in zip(*few.columns[1:]):
                    data, gone, rest, end = text.as_py(), [], [], 0
                    for a, b in sorted(zip(lows.as_py() or (), highs.as_py() or ())):
                        if gone and a <= gone[-1][1]:
                            gone[-1][1] = max(b, gone[-1][1])
                        else:
                            gone.append([a, b])
                    for a, b in gone:
                        rest.append(data[end:a])
                        end = b
                    removed.append(gone)
                    kept.append(b"".join([*rest, data[end:]]))
                sizes = [len(t.as_buffer()) for t in few.column(1)]
                yield pa.record_batch([few.column(0), pa.array(sizes, pa.int64()), pa.array(removed, schema.field("removed").type), pa.array(kept, pa.binary())], schema=schema)

    return with_text(texts, spans).select("doc_id", "text", F.col("spans.low"), F.col("spans.high")).mapInArrow(
        remove, "doc_id long, n_bytes long, removed array<array<int>>, kept binary")
