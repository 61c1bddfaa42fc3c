"""Token counts of documents without building their token ids.

A tokenizer splits text into pre-tokens and encodes each on its own, so the pieces of
a pre-token are counted once in the whole corpus and joined to the documents' pre-token
frequencies.  The commonest pre-tokens make up most of what documents hold; their
counts, a table of bounded size, go to every task and are summed there.  Only the
others leave the tasks, to be joined by a shuffle.

Distinct pre-tokens travel in packed blocks, one row for many of them: as rows of
their own they would be most of what the job shuffles.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.tables import batches, stage, utf8

#: Pre-tokens whose counts go to every task, and the longest of them in bytes.
COMMON = 200_000
LONGEST = 40
#: Distinct pre-tokens that one task gathers before it hands them on.
GATHERED = 100_000
#: Groups that pre-tokens are dealt into by checksum; a task merges one at a time.
BUCKETS = 1_024
#: Pre-tokens encoded at once.
ENCODED = 1_000

BLOCKS = pa.schema([("bucket", pa.int32()), ("words", pa.binary()), ("docs", pa.binary())])
PIECES = pa.schema([("word", pa.binary()), ("docs", pa.int64()), ("pieces", pa.int64())])
PARTS = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("known", pa.int64()),
                   ("words", pa.list_(pa.binary())), ("times", pa.list_(pa.int64()))])


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer_file`` is a ``tokenizers`` JSON file whose pre-tokenizer never
    joins text across white space.  A null or empty text has no tokens; repeated
    rows are counted each; a null ``doc_id`` stays null; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), utf8().alias("text"))
    blocks = docs.select("text").mapInArrow(_distinct, "bucket int, words binary, docs binary").repartition("bucket").sortWithinPartitions("bucket")
    pieces = stage(blocks.mapInArrow(_encoder(Path(tokenizer_file).read_text()), "word binary, docs long, pieces long"), "pieces", "zstd")

    common = pieces.where(F.length("word") <= LONGEST).orderBy(F.desc("docs"), "word").limit(COMMON).select("word", "pieces")
    sent = docs.sparkSession.sparkContext.broadcast({bytes(w): n for w, n in common.toArrow().to_pandas().itertuples(index=False)})

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value

        def rows() -> Iterator[tuple]:
            row = TaskContext.get().partitionId() << 40
            for part in parts:
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    data, total, words, times = text.as_py(), 0, [], []
                    for word, n in Counter(data.split()).items():
                        if (size := known.get(word)) is None:
                            words.append(word)
                            times.append(n)
                        else:
                            total += size * n
                    yield row, doc_id, len(data), total, words, times
                    row += 1

        return batches(rows(), PARTS, 2000)

    counted = docs.mapInArrow(count, "row long, doc_id long, n_bytes long, known long, words array<binary>, times array<long>")
    counted = stage(counted, "counted", "zstd")
    rare = counted.select("row", F.explode(F.arrays_zip("words", "times")).alias("_w")).select("row", F.col("_w.words").alias("word"), F.col("_w.times").alias("times"))
    rare = rare.join(pieces.select("word", "pieces"), "word").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("rare"))
    n = F.col("known") + F.coalesce("rare", F.lit(0))
    return counted.select("row", "doc_id", "n_bytes", "known").join(rare, "row", "left").select(
        "doc_id", "n_bytes", n.alias("n_tokens"), (n > limit).alias("over_limit"))


def _distinct(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every pre-token of a task with the number of its documents, in blocks by bucket."""

    def blocks(found: Counter) -> Iterator[tuple]:
        buckets = defaultdict(list)
        for word in found:
            buckets[crc32(word) % BUCKETS].append(word)
        for bucket, words in buckets.items():
            yield bucket, b" ".join(words), np.array([found[w] for w in words], "<i8").tobytes()

    def rows() -> Iterator[tuple]:
        found = Counter()
        for part in parts:
            for text in part.column(0):
                found.update(set(text.as_py().split()))
                if len(found) > GATHERED:
                    yield from blocks(found)
                    found.clear()
        yield from blocks(found)

    return batches(rows(), BLOCKS, 1_000)


def _encoder(model: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merges the blocks of each bucket, which follow one another, and adds how many tokens each pre-token makes."""

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        blocks = (block for part in parts for block in zip(*(c.to_pylist() for c in part.columns)))
        for _, same in groupby(blocks, itemgetter(0)):
            docs = Counter()
            for _, words, n in same:
                for word, k in zip(words.split(), np.frombuffer(n, "<i8").tolist()):
                    docs[word] += k
            words = list(docs)
            for some in (words[at : at + ENCODED] for at in range(0, len(words), ENCODED)):
                found = tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
                yield pa.record_batch([pa.array(some, pa.binary()), pa.array([docs[w] for w in some]), pa.array([len(f) for f in found], pa.int64())], schema=PIECES)

    return encode
