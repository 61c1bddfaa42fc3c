"""Mixture-controlled packing of documents into training sequences.

Every source is a queue of tokens served in turns of equal length.  In each
window a source may take as many turns as its share of the mixture earns it;
what it earned but could not use (a fraction of a turn) is its deficit and is
carried to the next window.  The running sum of a source's earnings has a closed
form, so each turn finds its window from its position in the queue alone, and
windows are filled in parallel, whichever partition the tokens come from.

Turns are cut while a partition is tokenized, so token ids are never shuffled.
What a partition leaves of a queue, less than one turn, is packed by best fit.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eddy.llm.tables import batches, stage, utf8

#: Words remembered by one task; beyond that it starts afresh and encodes them again.
REMEMBERED = 300_000
#: Characters encoded at once, up to the next word.
STRETCH = 4_000
#: A window has fewer sequences than this, whatever the number of sources.
STRIDE = 1 << 24
#: Leftovers packed together in one task.
LEFTOVERS = 20_000

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("source", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("part", pa.int64()), ("turn", pa.int64()), ("turn_offset", pa.int64()), ("turn_length", pa.int64()),
])
PIECES_DDL = "doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, part long, turn long, turn_offset long, turn_length long"


def byte_ranks(model: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level vocabulary numbered in the order of its merges; else nothing."""
    parts = json.loads(model)
    vocabulary, merges = parts["model"].get("vocab", {}), parts["model"].get("merges", [])
    pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges)
    byte_level = (parts.get("pre_tokenizer") or {}).get("type") == "ByteLevel" and not parts.get("normalizer")
    if not byte_level or any(vocabulary.get(a + b) != 256 + k for k, (a, b) in enumerate(pairs)):
        return {}
    # printable Latin-1 characters stand for their own byte, and those from 256 on for the others
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = (b for b in range(256) if b not in set(shown))
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    added = {t["content"] for t in parts.get("added_tokens", [])}
    return {bytes(byte[c] for c in token): k for token, k in vocabulary.items() if token not in added}


class TextIds:
    """Token ids (little-endian unsigned 32-bit) of a text.

    A byte-level pre-tokenizer always splits before a space that follows another
    character than white space, so text may be cut there.  Stretches of plain
    text are encoded by their byte pairs alone.  In those with special tokens or
    rare scripts, each word goes through the whole tokenizer once.
    """

    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    CUT = re.compile(r"(?<=\S)(?= )")

    def __init__(self, model: str):
        self.model, ranks = model, byte_ranks(model)
        special = [re.escape(t["content"]) for t in json.loads(model).get("added_tokens", [])]
        self.unusual = re.compile("|".join(["[\u0250-\U0010ffff]", *special]))
        self.pairs = tiktoken.Encoding("text", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={}) if ranks else None
        self.words: dict[str, list[int]] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        whole = Tokenizer.from_str(self.model)
        whole.no_padding()
        whole.no_truncation()
        return whole

    def word(self, word: str) -> list[int]:
        if word not in self.words:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            self.words[word] = self.tokenizer.encode(word, add_special_tokens=False).ids
        return self.words[word]

    def stretches(self, text: str) -> Iterator[str]:
        start = 0
        while cut := self.CUT.search(text, start + STRETCH):
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def __call__(self, text: str) -> bytes:
        ids: list[bytes] = []
        for part in self.stretches(text):
            if self.pairs and not self.unusual.search(part):
                found = self.pairs.encode_ordinary(part)
            else:
                found = [i for word in self.CUT.split(part) for i in self.word(word)]
            ids.append(np.array(found, "<u4").tobytes())
        return b"".join(ids)


def cut_turns(docs: DataFrame, tokenizer_file: str, turn: int, end_id: int) -> DataFrame:
    """Tokenize ``docs`` and cut each source's tokens into turns, one row per piece of a document."""
    model, end = Path(tokenizer_file).read_text(), np.array([end_id], "<u4").tobytes()

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part_id = TextIds(model), TaskContext.get().partitionId()
        queues: dict[str, list] = {}  # source: turns cut so far, tokens in the open turn, its pieces

        def closed(source: str, queue: list) -> Iterator[tuple]:
            number, filled, pieces = queue
            for doc_id, start, length, crc, total, offset in pieces:
                yield doc_id, source, start, length, crc, total, part_id, number, offset, filled
            queue[:] = [number + 1, 0, []]

        def rows() -> Iterator[tuple]:
            for part in parts:
                for doc_id, source, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2)):
                    ids = memoryview(ids_of(text.as_py()) + end)
                    total, start = len(ids) // 4, 0
                    queue = queues.setdefault(source, [0, 0, []])
                    while start < total:
                        length = min(total - start, turn - queue[1])
                        crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                        queue[2].append((doc_id, start, length, crc, total, queue[1]))
                        queue[1] += length
                        start += length
                        if queue[1] == turn:
                            yield from closed(source, queue)
            for source, queue in queues.items():
                yield from closed(source, queue)

        return batches(rows(), PIECES)

    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, PIECES_DDL)


def pack(
    docs: DataFrame, tokenizer_file: str, mixture: Mapping[str, float] | None = None,
    length: int = 1024, turn: int = 256, window: int = 64, end_id: int = 0,
) -> DataFrame:
    """Pack all tokens of ``docs`` (``doc_id, source, text``) into sequences of at most ``length`` tokens.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset, source``.  ``mixture`` gives the sources' target shares
    (any scale); a source it doesn't name, and every source without it, counts by
    its own number of tokens.  ``window`` is the number of sequences that
    together meet the mixture; ``length`` must be four times ``turn``.

    A null text is empty and packs as its end token; documents without a source
    share the queue named ``""``; repeated rows are packed each; other columns are ignored.
    """
    if length != 4 * turn or turn & (turn - 1):
        raise ValueError("a sequence holds four turns, and a turn a power of two tokens")
    pieces = stage(cut_turns(docs, tokenizer_file, turn, end_id), "turns")
    full = pieces.where(F.col("turn_length") == turn)

    queues = full.where("turn_offset = 0").groupBy("source", "part").agg(F.count("*").alias("turns"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    queues = queues.select("source", "part", F.coalesce(F.sum("turns").over(before), F.lit(0)).alias("before"), "turns")
    shares = queues.groupBy("source").agg(F.sum("turns").cast("double").alias("share"))
    if mixture:
        named = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in mixture.items()], "source string, target double")
        total = shares.agg(F.sum("share").alias("total"))
        wanted = sum(mixture.values())
        shares = shares.join(named, "source", "left").crossJoin(total).select(
            "source", F.coalesce(F.col("target") / wanted * F.col("total"), "share").alias("share"))
    total = shares.agg(F.sum("share").alias("total"))
    earned = shares.crossJoin(total).select("source", (F.col("share") / F.col("total") * (4 * window)).alias("earned"))

    # the n-th turn of a queue is served in the window in which the source has earned n turns
    served = (F.col("before") + F.col("turn") + 1) / F.col("earned")
    placed = full.join(queues.select("source", "part", "before").join(earned, "source"), ["source", "part"]).select(
        pieces["*"], served.alias("served"), (F.ceil(served) - 1).alias("window"))
    in_window = Window.partitionBy("window")
    placed = placed.withColumn("slot", F.dense_rank().over(in_window.orderBy("served", "source", "part", "turn")) - 1)
    placed = placed.withColumn("slots", F.max("slot").over(in_window) + 1)
    # three turns left at a window's end make a sequence of two and one of one: both need no padding
    alone = (F.col("slots") % 4 == 3) & (F.col("slot") == F.col("slots") - 1)
    packed = placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("window") * STRIDE + F.floor(F.col("slot") / 4) + alone.cast("long")).alias("sequence_id"),
        (F.when(alone, 0).otherwise(F.col("slot") % 4 * turn) + F.col("turn_offset")).cast("long").alias("offset"),
        "source",
    )
    return packed.unionByName(_pack_leftovers(pieces.where(F.col("turn_length") < turn), length))


def _pack_leftovers(pieces: DataFrame, length: int) -> DataFrame:
    """Best fit of the queues' last, incomplete turns, a bounded number of them in each task."""
    units = pieces.where("turn_offset = 0").count()
    groups = max(1, -(-units // LEFTOVERS))

    def fit(turns: pd.DataFrame) -> pd.DataFrame:
        units = turns[turns.turn_offset == 0].sort_values(["turn_length", "source", "part"], ascending=[False, True, True])
        room: list[tuple[int, int]] = []  # (free tokens, sequence), in order
        place, made = {}, 0
        for source, part, size in zip(units.source, units.part, units.turn_length):
            k = bisect_left(room, (size, -1))
            free, sequence = room.pop(k) if k < len(room) else (length, made)
            made += sequence == made
            place[source, part] = sequence, length - free
            if free > size:
                insort(room, (free - size, sequence))
        at = [place[key] for key in zip(turns.source, turns.part)]
        first = (1 << 62) + int(turns.leftover.iloc[0]) * STRIDE
        return turns.assign(sequence_id=[first + s for s, _ in at], offset=turns.turn_offset + [o for _, o in at])[
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"]]

    return (
        pieces.withColumn("leftover", F.pmod(F.xxhash64("source", "part"), F.lit(groups)))
        .groupBy("leftover")
        .applyInPandas(fit, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string")
    )
