"""Recurring lines (menus, notices, licences) found as log templates.

Lines are parsed by a tree of fixed depth, as logs are: the first level is the
number of tokens, the next ones the leading tokens, and a leaf holds lines that
may have one template.  Tokens with digits are variable fields from the start.
In a leaf, a token that many documents have at the same place is part of the
template, and any other is a variable field too.  Lines whose template recurs in
many documents are dropped.

The longer a line, the fewer documents it takes; a line of over 50 words goes if
it stands in two.

Copies of a document aren't boilerplate, edited ones neither, so a line must occur
in documents that are unrelated.  Two documents with the line are related if they
also have most of their other text in common, or hardly any other text.  That is
judged by samples of short byte strings, those with the smallest hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.repeats import gram_hashes
from eddy.llm.tables import batches, stage

FIELD = b"<*>"
DIGITS = b"0123456789"
LONG = 51  # words of a line that may not even stand in two documents
GRAM = 8  # bytes hashed together to compare documents
SAMPLE = 64  # hashes kept of a document
CHUNK = 400_000  # bytes hashed at once
PLACE = np.uint64(24)  # low bits of a sampled hash that hold its line
COPY, SAME_REST = 0.7, 0.5  # shares of common text that relate two documents: of all text, of all but the line


def needed(words: int, min_documents: int) -> int:
    """How many unrelated documents make a line of so many words boilerplate."""
    return min(min_documents, max(2, min_documents - (min_documents - 2) * words // LONG))


def parse(docs: DataFrame, depth: int, min_documents: int) -> DataFrame:
    """Every line with a token: its place, leaf and masked tokens, and how many documents it takes."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("line", pa.int32()), ("leaf", pa.int64()),
                        ("masked_hash", pa.int64()), ("needed", pa.int32()), ("masked", pa.string())])

    def parsed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        def signed(data: bytes) -> int:
            return xxh64_intdigest(data) - (1 << 63)

        def rows() -> Iterator[tuple]:
            for part in parts:
                for doc_id, text_hash, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2)):
                    for k, line in enumerate(text.as_py().split(b"\n")):
                        tokens = line.split()
                        if not tokens:
                            continue
                        if line.translate(None, DIGITS) != line:
                            tokens = [FIELD if t.translate(None, DIGITS) != t else t for t in tokens]
                        masked = b" ".join(tokens)
                        leaf = signed(b"%d " % len(tokens) + b" ".join(tokens[:depth]))
                        yield doc_id, text_hash, k, leaf, signed(masked), needed(len(tokens), min_documents), masked.decode()

        return batches(rows(), schema)

    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(parsed, "doc_id long, text_hash long, line int, leaf long, masked_hash long, needed int, masked string")


def samples(texts: list[bytes]) -> Iterator[bytes]:
    """Of each text the smallest hashes of its short strings, each with its line in the low bits.

    The first number is the bound up to which a sample is complete.
    """
    gap = bytes(GRAM - 1)  # so that no string spans two lines
    lines = [[line.strip() + gap for line in text.split(b"\n")] for text in texts]
    sizes = [[len(line) for line in own] for own in lines]
    data = np.frombuffer(b"".join(chain.from_iterable(lines)), np.uint8)
    line = np.repeat(np.concatenate([np.arange(len(own), dtype=np.uint64) for own in lines]), np.concatenate(sizes))
    used = np.flatnonzero(data)
    hashes = gram_hashes(data, GRAM)[0][used] >> PLACE << PLACE | line[used]
    ends = np.searchsorted(used, np.cumsum([sum(own) for own in sizes]))
    for start, end in pairwise([0, *ends.tolist()]):
        own = hashes[start:end]
        if len(own) > 4 * SAMPLE:  # leaves room for strings that recur in the text
            own = np.partition(own, 4 * SAMPLE)[: 4 * SAMPLE]
        least = own[np.unique(own >> PLACE, return_index=True)[1]][:SAMPLE]
        complete = len(least) < SAMPLE and end - start <= 4 * SAMPLE
        yield np.append(np.uint64(2**64 - 1) if complete else least[-1], least).tobytes()


def sampled(docs: DataFrame) -> DataFrame:
    """``text_hash, sample`` of every distinct text."""
    schema = pa.schema([("text_hash", pa.int64()), ("sample", pa.binary())])

    def sample(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes = np.array([len(t.as_buffer()) for t in part.column(1)], np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK, prepend=0)).tolist()
            for low, high in pairwise([0, *cuts, len(sizes)]):
                if low < high:
                    found = samples(part.column(1)[low:high].to_pylist())
                    yield pa.record_batch([part.column(0)[low:high], pa.array(found, pa.binary())], schema=schema)

    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(sample, "text_hash long, sample binary").dropDuplicates(["text_hash"])


def related(a: tuple, b: tuple) -> bool:
    """Whether two documents, each as the bound of its sample, the sample, and that without the line, share their text."""
    bound = min(a[0], b[0])
    for x, y, share in ((a[1], b[1], COPY), (a[2], b[2], SAME_REST)):
        if sum(h <= bound for h in x & y) >= share * sum(h <= bound for h in x | y):
            return True
    return False


def unrelated(found: DataFrame) -> DataFrame:
    """Of each ``kind`` in a partition sorted by it, documents unrelated to each other: all, or as many as ``needed``."""

    def choose(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, chosen = None, []
        for part in parts:
            rows = []
            for row, (of, enough) in enumerate(zip(part.column(0).to_pylist(), part.column(1).to_pylist())):
                if of != kind:
                    kind, chosen = of, []
                if len(chosen) >= enough:
                    continue
                sample = np.frombuffer(part.column(3)[row].as_py(), np.uint64)
                hashes = (sample >> PLACE).tolist()
                lines = set(part.column(2)[row].as_py())
                places = (sample & np.uint64((1 << 24) - 1)).tolist()
                document = hashes[0], set(hashes[1:]), {h for h, k in zip(hashes[1:], places[1:]) if k not in lines}
                if not any(related(document, other) for other in chosen):
                    chosen.append(document)
                    rows.append(row)
            yield part.take(pa.array(rows, pa.int64()))

    return found.sortWithinPartitions("kind").mapInArrow(choose, "kind long, needed int, lines array<int>, sample binary")


def templates(lines: DataFrame, min_documents: int, depth: int, max_fields: float) -> DataFrame:
    """``leaf, masked_hash, kind`` of the lines whose template, named by ``kind``, occurs in ``min_documents`` texts or more."""
    seen = lines.select("leaf", "masked_hash", "text_hash").distinct()
    busy = lines.select("leaf", "text_hash").distinct().groupBy("leaf").count().where(F.col("count") >= min_documents).select("leaf")
    seen = stage(seen.join(busy, "leaf"), "busy-leaves")

    kinds = seen.groupBy("leaf", "masked_hash").agg(F.count("*").alias("documents"))
    spelled = lines.select("leaf", "masked_hash", "masked").join(busy, "leaf").groupBy("leaf", "masked_hash").agg(F.first("masked").alias("masked"))
    fields = stage(kinds.join(spelled, ["leaf", "masked_hash"]).select(
        "leaf", "masked_hash", "documents", F.posexplode(F.split("masked", " ")).alias("at", "token")), "line-fields")
    fixed = fields.groupBy("leaf", "at", "token").agg(F.sum("documents").alias("n")).where(
        (F.col("n") >= min_documents) | (F.col("at") < depth)).select("leaf", "at", "token", F.lit(True).alias("fixed"))
    is_field = F.col("fixed").isNull() | (F.col("token") == FIELD.decode())
    # a template is told by the sum of hashes of its fixed tokens and their places
    found = fields.join(fixed, ["leaf", "at", "token"], "left").groupBy("leaf", "masked_hash").agg(
        F.avg(is_field.cast("int")).alias("fields"),
        F.bit_xor(F.when(is_field, F.lit(0).cast("long")).otherwise(F.xxhash64("at", "token"))).alias("template"))
    found = stage(found.where(F.col("fields") <= max_fields).select("leaf", "masked_hash", F.xxhash64("leaf", "template").alias("kind")), "line-templates")
    often = seen.join(found, ["leaf", "masked_hash"]).select("kind", "text_hash").distinct().groupBy("kind").count()
    return found.join(often.where(F.col("count") >= min_documents), "kind").select("leaf", "masked_hash", "kind")


def recurring(docs: DataFrame, lines: DataFrame, min_documents: int, depth: int, max_fields: float) -> DataFrame:
    """``leaf, masked_hash`` of the lines that occur in enough unrelated documents, by their template or word for word."""
    by_template = templates(lines, min_documents, depth, max_fields).withColumn("needed", F.lit(min_documents))
    alike = lines.where(F.col("needed") < min_documents).select("leaf", "masked_hash", "needed", "text_hash").distinct()
    alike = alike.groupBy("leaf", "masked_hash", "needed").count().where("count >= needed")
    kinds = stage(by_template.unionByName(alike.select("leaf", "masked_hash", F.col("masked_hash").alias("kind"), "needed")), "line-kinds")

    places = lines.select("leaf", "masked_hash", "text_hash", "line").join(kinds, ["leaf", "masked_hash"])
    places = places.groupBy("text_hash", "kind", "needed").agg(F.collect_set("line").alias("lines"))
    # chosen where the texts lie first, so that no task gets all documents of a frequent line
    found = unrelated(places.join(sampled(docs), "text_hash").select("kind", "needed", "lines", "sample"))
    found = unrelated(found.repartition("kind")).groupBy("kind", "needed").count().where("count >= needed").select("kind")
    return kinds.join(found, "kind").select("leaf", "masked_hash").distinct()


def drop_recurring(
    docs: DataFrame, min_documents: int = 10, depth: int = 3, max_fields: float = 0.34, counted_as: str | None = None,
) -> DataFrame:
    """``docs`` with the recurring lines taken out of ``text``; every row and all other columns stay.

    A line's template may have at most ``max_fields`` variable fields among its
    tokens, and must occur in ``min_documents`` unrelated documents; lines that are
    equal but for numbers need fewer, the longer they are.  Blank lines stay, and null texts stay null.  ``counted_as`` names a
    column to add with the number of dropped lines.
    """
    lines = stage(parse(docs, depth, min_documents), "lines")
    found = recurring(docs, lines, min_documents, depth, max_fields)
    dropped = lines.select("doc_id", "text_hash", "line", "leaf", "masked_hash").join(found, ["leaf", "masked_hash"]).groupBy(
        "doc_id", "text_hash").agg(F.collect_set("line").alias("lines"))
    dropped = dropped.select(F.struct("doc_id", "text_hash").alias("key"), "lines")
    row = docs.select(F.struct(*docs.columns).alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))
    joined = row.join(dropped, row.key.eqNullSafe(dropped.key), "left").select("row", "lines")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, k: ~F.array_contains("lines", k)), "\n")
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(kept)
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    if counted_as:
        columns.append(F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).cast("long").alias(counted_as))
    return joined.select(*columns)
