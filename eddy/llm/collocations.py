"""Phrases whose words belong together, mined in two passes over a corpus of any size.

A phrase that is frequent in the whole corpus is frequent, in proportion, in at
least one of its shards.  The first pass therefore counts each of a few shards
completely and keeps what reaches that shard's share of the wanted count.  It counts
hashes, so that tasks exchange packed numbers, not text; a clash can only add a
candidate.  The phrases kept by any shard are united in a bit table of bounded
size.  The second pass counts every phrase the table lets through, as text and over
all shards, which gives exact counts and removes what should not have passed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eddy.llm.tables import batches, stage

SHARDS = 4  # fewer than the wanted count, or a single occurrence would be frequent in a shard
CHUNK = 1_000_000  # words counted at once
SLICE = 1 << 22  # bytes of a text cut into words at once
BUCKET = 1 << 23  # bytes of text whose phrases are compared in one group
LARGEST_TABLE = 28  # log2 of the bits in the table of candidates: 32 MB

#: Every separator of pieces becomes a full stop, which no word contains; A-Z become a-z.
PLAIN = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
END = b"."

COUNTED = pa.schema([("lang", pa.string()), ("shard", pa.int32()), ("bucket", pa.int64()), ("words", pa.int64()),
                     ("phrases", pa.binary()), ("counts", pa.binary())])
PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("n", pa.int64())])


def mine(docs: DataFrame, min_count: int = 10, contained: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two and three words of every ``lang``, with
    ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the parts on either side of its weakest
    cut, ``n`` all words of the language; ``score`` is ``1000000 * a * a / (l * r)``,
    rounded down.  A phrase goes if at least ``contained`` % of its occurrences lie in
    one longer frequent phrase.  Phrases never cross ``.,;:!?`` or line ends.

    A null ``lang`` counts as ``und``; null and empty texts have no words; repeated
    rows count each; ties go to the more frequent, then the first in byte order.
    Texts are read whole, in slices.  Without frequent phrases the result is empty.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    table, words = candidates(docs, min_count)
    counts = stage(count(docs, table).where(F.col("n") >= min_count), "phrases")
    return rank(counts, words, contained, top)


def candidates(docs: DataFrame, min_count: int) -> tuple[np.ndarray, DataFrame]:
    """A bit table that holds every phrase of two or three words that occurs ``min_count``
    times, and perhaps others; and ``lang, words``, the number of words."""
    shards = max(1, min(SHARDS, min_count - 1))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    table_bits = min(LARGEST_TABLE, max(16, int(size).bit_length()))
    bucket_bits = min(table_bits - 3, max(4, (int(size) // BUCKET).bit_length()))

    counted_as = np.min_scalar_type(min_count)  # higher counts tell no more

    def count_shard(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId() % shards

        def rows() -> Iterator[tuple]:
            for lang, words in chunks(parts):
                _, hashes = numbered(words)
                n = int((hashes[:-2] != 0).sum())
                found, counts = np.unique(np.concatenate([h[h != 0] for h in phrase_hashes(hashes)]), return_counts=True)
                buckets = found >> np.uint64(64 - bucket_bits)
                cuts = np.flatnonzero(np.diff(buckets)) + 1
                rest = packed(found >> np.uint64(40 - bucket_bits))
                counts = np.minimum(counts, min_count).astype(counted_as)
                yield lang, shard, -1, n, b"", b""
                if len(found):
                    for start, end in zip([0, *cuts], [*cuts, len(found)]):
                        yield lang, shard, int(buckets[start]), 0, rest[3 * start : 3 * end], counts[start:end].tobytes()

        return batches(rows(), COUNTED, 256)

    counted = stage(docs.mapInArrow(count_shard, "lang string, shard int, bucket long, words long, phrases binary, counts binary"), "shards")
    share = counted.groupBy("lang", "shard").agg(F.sum("words").alias("words"))
    total = share.groupBy("lang").agg(F.sum("words").alias("words"))
    support = share.withColumnRenamed("words", "_own").join(total, "lang").where("words > 0").select(
        "lang", "shard", F.expr(f"(_own * {min_count} + words - 1) div words").alias("support"))

    def frequent(group: pa.Table) -> pa.Table:
        bits = np.zeros(1 << (table_bits - bucket_bits), bool)
        phrases = defaultdict(list)
        for lang, shard, least, keys, counts in zip(*(group.column(c) for c in ("lang", "shard", "support", "phrases", "counts"))):
            phrases[lang.as_py(), shard.as_py(), least.as_py()].append((unpacked(keys.as_buffer()), np.frombuffer(counts.as_buffer(), counted_as)))
        for (_, _, least), found in phrases.items():
            keys, counts = (np.concatenate(c) for c in zip(*found))
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order].astype(np.int64)
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            kept = keys[starts][np.add.reduceat(counts, starts) >= least]
            bits[kept >> np.uint32(24 - (table_bits - bucket_bits))] = True
        return pa.table({"bucket": pa.array([group.column("bucket")[0].as_py()], pa.int64()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    kept = counted.where("bucket >= 0").join(support, ["lang", "shard"]).select("bucket", "lang", "shard", "support", "phrases", "counts")
    table = np.zeros((1 << table_bits) // 8, np.uint8)
    width = len(table) >> bucket_bits
    for row in kept.groupBy("bucket").applyInArrow(frequent, "bucket long, bits binary").collect():  # the table's size in all
        table[row.bucket * width : (row.bucket + 1) * width] = np.frombuffer(row.bits, np.uint8)
    return table, total


def packed(hashes: np.ndarray) -> bytes:
    """The lowest 24 bits of each hash: as buckets grow in number with the corpus, they tell enough phrases apart."""
    return hashes.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()


def unpacked(data: pa.Buffer) -> np.ndarray:
    wide = np.zeros((len(data) // 3, 4), np.uint8)
    wide[:, :3] = np.frombuffer(data, np.uint8).reshape(-1, 3)
    return wide.view("<u4").ravel()


def count(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """``lang, phrase, size, n`` for all words and for the phrases that ``table`` lets through."""
    sent = docs.sparkSession.sparkContext.broadcast(table)
    table_bits = len(table).bit_length() + 2

    def count_part(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sent.value

        def rows() -> Iterator[tuple]:
            for lang, words in chunks(parts):
                names, hashes = numbered(words)
                ids, texts = names
                wide = np.int64(len(texts))
                one, two, three = ids[:-2].astype(np.int64), ids[1:-1], ids[2:]
                yield from counted(lang, 1, texts, one[one != 0], wide)
                for size, hashed, key in zip((2, 3), phrase_hashes(hashes), (one * wide + two, (one * wide + two) * wide + three)):
                    place = hashed >> np.uint64(64 - table_bits)
                    passes = (hashed != 0) & ((bits[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8) & 1) == 1)
                    yield from counted(lang, size, texts, key[passes], wide)

        return batches(rows(), PHRASES)

    found = docs.mapInArrow(count_part, "lang string, phrase string, size int, n long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def counted(lang: str, size: int, texts: list[str], keys: np.ndarray, wide: np.int64) -> Iterator[tuple]:
    """Phrases and their counts, from keys that hold one word number after the other."""
    keys, counts = np.unique(keys, return_counts=True)
    places = [(keys // wide**k % wide).tolist() for k in reversed(range(size))]
    for *words, n in zip(*places, counts.tolist()):
        yield lang, " ".join([texts[w] for w in words]), size, n


def chunks(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of many texts of one language, with ``END`` after each piece.

    The last two words only complete phrases that start before them; they come again
    at the head of the language's next chunk, so every phrase starts in one chunk.
    """
    held, size = defaultdict(list), 0
    for part in parts:
        for lang, text in zip(part.column(0).to_pylist(), part.column(1)):
            data, at = text.as_buffer(), 0
            while at < len(data):
                piece = data[at : at + SLICE].to_pybytes()
                if at + SLICE < len(data):  # end at a space, or take the word that fills the slice in full
                    cut = max(piece.rfind(b" "), piece.rfind(b"\n"), piece.rfind(b"\t")) + 1
                    piece = piece[:cut] if cut else _to_next_space(data, at)
                at += len(piece)
                words = piece.translate(PLAIN).replace(END, b" . ").split()
                held[lang] += words
                size += len(words)
                if size > CHUNK:
                    for k, words in held.items():
                        if len(words) > 2:
                            yield k, words
                            held[k] = words[-2:]
                    size = 0
            held[lang].append(END)
    for lang, words in held.items():
        yield lang, [*words, END, END]


def _to_next_space(data: pa.Buffer, at: int) -> bytes:
    rest = data[at:].to_pybytes()
    ends = [k for k in (rest.find(c, SLICE) for c in (b" ", b"\n", b"\t")) if k >= 0]
    return rest[: min(ends) + 1] if ends else rest


class _Numbers(dict):
    """Numbers words in order of appearance; the end of a piece is 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def numbered(words: list[bytes]) -> tuple[tuple[np.ndarray, list[str]], np.ndarray]:
    """The words as numbers with the texts these stand for, and as hashes (0 for the end of a piece)."""
    numbers = _Numbers({END: 0})
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    hashes = np.fromiter(map(xxh64_intdigest, numbers), np.uint64, len(numbers)) | np.uint64(1)
    hashes[0] = 0
    return (ids, [w.decode("utf-8", "replace") for w in numbers]), hashes[ids]


def phrase_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the phrases of two and of three words that start at each word; 0 where a piece ends before."""
    one, two, three = words[:-2], words[1:-1], words[2:]
    pair = _mixed(one, two)
    triple = _mixed(pair, three)
    pair[(one == 0) | (two == 0)] = 0
    triple[(pair == 0) | (three == 0)] = 0
    return pair, triple


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a ^ (b >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29)) | np.uint64(1)


def rank(counts: DataFrame, words: DataFrame, contained: int, top: int) -> DataFrame:
    """The best phrases of every language, from the counts of all frequent phrases and words."""
    split = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(split, start, size), " ")
    longer = counts.where("size = 3").select("lang", F.explode(F.array_distinct(F.array(part(1, 2), part(2, 2)))).alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("_longer"))
    left = counts.where("size > 1").join(longer, ["lang", "phrase"], "left").where(
        f"_longer IS NULL OR 100 * _longer < {contained} * n").select("lang", "phrase", "size", F.col("n").alias("a"))

    cuts = left.select("*", F.explode(F.when(F.col("size") == 2, F.array(F.lit(1))).otherwise(F.array(F.lit(1), F.lit(2)))).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.array_join(F.slice(split, F.lit(1), F.col("cut")), " ").alias("first"),
                       F.array_join(F.slice(split, F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("rest"))
    # a common word begins or ends a large share of all phrases: deal these out, and copy the counts of single words
    salts = 16
    copies = F.when(F.col("size") == 1, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    sized = counts.where("size < 3").select("lang", F.col("phrase").alias("part"), F.col("n").alias("of_part"), F.explode(copies).alias("salt"))
    for side, name in (("first", "l"), ("rest", "r")):
        salt = F.when(F.contains(F.col(side), F.lit(" ")), 0).otherwise(F.pmod(F.xxhash64("phrase"), F.lit(salts)).cast("int"))
        cuts = cuts.withColumn("salt", salt).join(
            sized.select("lang", "salt", F.col("part").alias(side), F.col("of_part").alias(name)), ["lang", "salt", side])
    score = F.expr("CAST(1000000 * CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0)) AS DECIMAL(38,0)) div (CAST(l AS DECIMAL(15,0)) * CAST(r AS DECIMAL(15,0)))")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("_cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = weakest.select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(words.withColumnRenamed("words", "n"), "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
