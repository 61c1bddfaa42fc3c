"""Class-based bigram language model: perplexity of documents.

Every word of the training text has a class.  The most frequent words are sorted
into classes by the exchange algorithm: each word in turn moves to the class that
makes the training text likeliest, until none moves.  Then all other words choose
theirs side by side, each by all its neighbours; a word that gains less than it
costs to name a class stays in the open class, which also has one share left for
unseen words.  A word is predicted by its class, given the previous word's class,
and by its share in the class, so the probabilities of all possible words add up
to one.

Words are counted and classed over the whole training text by shuffles.  What
reaches the driver has fixed bounds: the frequent words and the pair counts of the
first ones and of classes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, repeat
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.tables import batches, stage, utf8

#: The end of a text; no word is empty.
END = b""
#: Words that change classes in turn, before all others choose theirs.
CLUSTERED = 1_024
CLASSES = 64
#: Frequent words sent to every task with their counts; the others meet theirs in a join.
SENT = 100_000
#: Distinct words counted in one task before it hands them on.
COUNTED = 500_000
#: Code of a word whose class is not known yet.
UNKNOWN = 255
#: Weight of the classes' overall frequencies in a transition, in observations.
PRIOR = 50.0


@dataclass(frozen=True)
class Model:
    words: DataFrame  # word, n, class: every word of the training text
    tokens: int
    distinct: int
    frequent: dict[bytes, tuple[int, int, float]]  # word: count, class, log10 share in the class
    transitions: np.ndarray  # log10 probability of a class (column) after another (row)
    sizes: list[int]  # tokens of each class; of the open one also its distinct words, and one for unseen words

    @property
    def open_class(self) -> int:
        return len(self.transitions) - 1

    @property
    def open_size(self) -> int:
        return self.sizes[-1]


def tokens_of(text: bytes) -> list[bytes]:
    """Words between white space, A-Z lower-cased, and the end of the text."""
    return [*text.lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts, summed in each task before the shuffle."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, counter = pa.schema([("word", pa.binary()), ("n", pa.int64())]), Counter()
        for part in parts:
            for text in part.column(0):
                counter.update(tokens_of(text.as_py()))
                if len(counter) > COUNTED:
                    yield from batches(counter.items(), schema)
                    counter.clear()
        yield from batches(counter.items(), schema)

    return docs.select(utf8().alias("text")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_pairs(docs: DataFrame, words: list[bytes]) -> np.ndarray:
    """How often each of ``words``, or another (the last number), follows each; a text starts after an end."""
    size, number = len(words) + 1, {w: k for k, w in enumerate(words)}

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for part in parts:
            ids = [number[END]]
            for text in part.column(0):
                ids.extend(map(number.get, tokens_of(text.as_py()), repeat(size - 1)))
            ids = np.array(ids)
            pairs += np.bincount(ids[:-1] * size + ids[1:], minlength=size * size)
        found = np.flatnonzero(pairs)
        yield pa.record_batch([pa.array(found), pa.array(pairs[found])], names=["pair", "n"])

    found = docs.select(utf8().alias("text")).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(size, size)


def exchange(pairs: np.ndarray, classes: int, rounds: int = 20) -> np.ndarray:
    """The class of each word, from the counts of word pairs.

    The last two classes belong to the last two words (the end and the open
    class), which stay.  Words start in turn in the others, frequent ones first.
    """
    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    n = len(pairs)
    free = max(1, min(classes - 2, n - 2))
    of = np.append(np.arange(n - 2) % free, [free, free + 1])
    member = np.eye(free + 2)[of]
    after, before = pairs @ member, pairs.T @ member  # of each word: counts of classes that follow and precede it
    joint = member.T @ after
    for _ in range(rounds):
        moved = 0
        for w in range(n - 2):
            old, itself = of[w], pairs[w, w]
            right, left = after[w].copy(), before[w].copy()
            right[old] -= itself
            left[old] -= itself
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= itself
            rows, columns = joint.sum(1)[:free], joint.sum(0)[:free]
            k = np.arange(free)
            with_row = gain(joint[:free] + right) - gain(joint[:free])
            with_column = gain(joint[:, :free].T + left) - gain(joint[:, :free].T)
            own = joint[k, k]
            better = (with_row.sum(1) - with_row[k, k] + with_column.sum(1) - with_column[k, k]
                      + gain(own + right[:free] + left[:free] + itself) - gain(own)
                      - gain(rows + pairs[w].sum()) + gain(rows) - gain(columns + pairs[:, w].sum()) + gain(columns))
            new = int(np.argmax(better)) if better.max() > better[old] + 1e-6 else old
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += itself
            if new != old:
                moved += 1
                of[w] = new
                for table, counts in ((after, pairs[:, w]), (before, pairs[w])):
                    table[:, old] -= counts
                    table[:, new] += counts
        if not moved:
            break
    return of


def log_transitions(joint: np.ndarray) -> np.ndarray:
    """log10 probability of a class (column) after another (row), from the counts of class pairs."""
    shares = (joint.sum(0) + 1) / (joint.sum() + len(joint))
    return np.log10((joint + PRIOR * shares) / (joint.sum(1, keepdims=True) + PRIOR))


def choose_classes(docs: DataFrame, named: dict[bytes, int], joint: np.ndarray) -> DataFrame:
    """``word, n, class`` of all words outside ``named``, whose classes have the pair counts ``joint``.

    A word's neighbours outside ``named`` count as members of the open class, the last one.
    """
    size, transitions = len(joint), log_transitions(joint)
    # what a class (column) gains between two others, by its words' shares; to name one costs as much as log10 of their number
    gains = (transitions - np.log10(joint.sum(0) + 1))[:, None] + transitions.T[None]
    gains = gains.reshape(size * size, size).astype(np.float32)
    cost = np.append(np.full(size - 1, log10(size)), 0.0)

    def list_neighbours(words: list[bytes], between: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        number: dict[bytes, int] = {}
        ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
        flat = np.concatenate(between)[np.argsort(ids, kind="stable")].astype(np.int32)
        ends = np.append(0, np.cumsum(np.bincount(ids, minlength=len(number)))).astype(np.int32)
        rows = pa.record_batch([pa.array(list(number), pa.binary()), pa.ListArray.from_arrays(ends, flat)], names=["word", "between"])
        return (rows.slice(k, 20_000) for k in range(0, rows.num_rows, 20_000))

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, between = [], []
        for part in parts:
            for text in part.column(0):
                words = tokens_of(text.as_py())
                of = np.fromiter(map(named.get, words, repeat(size - 1)), np.int32, len(words))
                free = of == size - 1
                held.extend(compress(words, free.tolist()))
                between.append((np.append(named[END], of[:-1]) * size + np.append(of[1:], 0))[free])
                if len(held) > COUNTED:
                    yield from list_neighbours(held, between)
                    held, between = [], []
        if held:
            yield from list_neighbours(held, between)

    def choose(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_n, last_gain = None, 0, np.zeros(size)  # a word may go on in the next batch

        def chosen(words: list[bytes], n: np.ndarray, gain: np.ndarray) -> pa.RecordBatch:
            classes = np.argmax(gain - cost, 1)
            return pa.record_batch([pa.array(words, pa.binary()), pa.array(n, pa.int64()), pa.array(classes, pa.int32())], names=["word", "n", "class"])

        for part in parts:
            if not part.num_rows:
                continue
            words, ends = part.column(0).to_pylist(), part.column(1).offsets.to_numpy().astype(np.int64)
            flat, ends = part.column(1).flatten().to_numpy(), ends - ends[0]
            starts = np.array([0, *(k for k in range(1, len(words)) if words[k] != words[k - 1])])
            n = np.diff(np.append(ends[starts], ends[-1]))
            gain = sum_groups(gains, flat, ends[starts])
            words = [words[k] for k in starts]
            if words[0] == last:
                n[0] += last_n
                gain[0] += last_gain
            elif last is not None:
                yield chosen([last], np.array([last_n]), last_gain[None])
            last, last_n, last_gain = words[-1], n[-1], gain[-1]
            yield chosen(words[:-1], n[:-1], gain[:-1])
        if last is not None:
            yield chosen([last], np.array([last_n]), last_gain[None])

    found = docs.select(utf8().alias("text")).mapInArrow(count, "word binary, between array<int>")
    return found.repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word binary, n long, class int")


def sum_groups(table: np.ndarray, rows: np.ndarray, starts: np.ndarray, step: int = 50_000) -> np.ndarray:
    """Sums of the ``table`` rows numbered in ``rows``, for groups that begin at ``starts``; ``step`` rows are looked up at once."""
    sums = np.zeros((len(starts), table.shape[1]))
    for low in range(0, len(rows), step):
        first = np.searchsorted(starts, low, "right") - 1
        within = starts[first : np.searchsorted(starts, low + step)]
        sums[first : first + len(within)] += np.add.reduceat(table[rows[low : low + step]], np.maximum(within - low, 0))
    return sums


def coded(docs: DataFrame, frequent: dict[bytes, tuple[int, int, float]], words: DataFrame, sizes: list[int]) -> DataFrame:
    """The class of every word of every text (``doc_id``, ``text``), a byte each, in ``codes``.

    Also sums over its words: ``n_tokens``, ``n_known``, ``base`` (log10 of their counts and one)
    and ``shares`` (log10 of their shares in their classes).  ``others`` lists the classes and
    places of words outside ``frequent``; only in these places ``codes`` is still ``UNKNOWN``.
    """
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("known", pa.int64()),
                        ("base", pa.float64()), ("shares", pa.float64()), ("codes", pa.binary()), ("n_rest", pa.int64()), ("rest", pa.list_(pa.binary()))])

    def code(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        number = {w: k for k, w in enumerate(frequent)}
        counts, classes, shares = (np.array([*column, last]) for column, last in zip(zip(*frequent.values()), (0, UNKNOWN, 0.0)))
        bases, classes = np.log10(counts + 1), classes.astype(np.uint8)

        def rows() -> Iterator[tuple]:
            row = first
            for part in parts:
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    words = tokens_of(text.as_py())
                    ids = np.fromiter(map(number.get, words, repeat(len(number))), np.int64, len(words))
                    rest = list(compress(words, (ids == len(number)).tolist()))
                    yield (row, doc_id, len(words), int(np.count_nonzero(counts[ids])), float(bases[ids].sum()),
                           float(shares[ids].sum()), classes[ids].tobytes(), len(rest), rest)
                    row += 1

        return batches(rows(), schema, 2_000)

    ddl = "row long, doc_id long, n_tokens long, known long, base double, shares double, codes binary, n_rest long, rest array<binary>"
    partly = stage(docs.select("doc_id", utf8().alias("text")).mapInArrow(code, ddl), "partly-coded")
    # words outside the tasks' own list meet their classes in a join; those that don't are unseen
    n, last = F.col("n"), len(sizes) - 1
    share = F.when(F.col("class") == last, F.log10((n + 1) / sizes[-1])).otherwise(
        F.log10(n / F.element_at(F.array(*map(F.lit, sizes)), F.col("class") + 1)))
    found = partly.select("row", F.posexplode("rest").alias("at", "word")).join(words, "word").groupBy("row").agg(
        F.count("*").alias("more_known"), F.sum(F.log10(n + 1)).alias("more_base"), F.sum(share).alias("more_shares"),
        F.collect_list(F.col("at").cast("long") * 256 + F.col("class")).alias("others"))
    more = F.coalesce("more_known", F.lit(0))
    return partly.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + more).alias("n_known"), (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base"),
        (F.col("shares") + F.coalesce("more_shares", F.lit(0.0)) - (F.col("n_rest") - more) * log10(sizes[-1])).alias("shares"), "codes", "others")


def classes_of(codes: pa.BinaryScalar, others: pa.ListScalar, open_class: int) -> np.ndarray:
    """The classes of a text's words, from a row of ``coded``."""
    of = np.frombuffer(codes.as_py(), np.uint8).astype(np.int64)
    rest = np.flatnonzero(of == UNKNOWN)
    of[rest] = open_class
    if others.is_valid:
        at = others.values.to_numpy()
        of[rest[at >> 8]] = at & 255
    return of


def count_transitions(texts: DataFrame, size: int, end: int) -> np.ndarray:
    """How often each class follows each in ``coded`` texts."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for part in parts:
            for codes, others in zip(part.column(0), part.column(1)):
                of = classes_of(codes, others, size - 1)
                pairs += np.bincount(np.append(end, of[:-1]) * size + of, minlength=size * size)
        found = np.flatnonzero(pairs)
        yield pa.record_batch([pa.array(found), pa.array(pairs[found])], names=["pair", "n"])

    found = texts.select("codes", "others").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(size, size)


def fit(docs: DataFrame, clustered: int = CLUSTERED, classes: int = CLASSES) -> Model:
    """Learn from all rows of ``docs`` (``text``); without rows, every text is made of unseen words."""
    if classes > UNKNOWN:
        raise ValueError(f"classes must be at most {UNKNOWN}")
    counts = stage(count_words(docs), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = {bytes(r.word): r.n for r in counts.orderBy(F.desc("n"), "word").limit(clustered + 1).collect()}
    ends = counts.where(F.length("word") == 0).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    first = [w for w in frequent if w != END][:clustered] + [END]
    pairs = count_pairs(docs, first)
    of = exchange(pairs, classes)
    member = np.eye(of.max() + 1)[of]
    named = {w: int(c) for w, c in zip(first, of)}
    listed = docs.sparkSession.createDataFrame([(bytearray(w), frequent.get(w, ends), c) for w, c in named.items()], "word binary, n long, class int")
    words = stage(choose_classes(docs, named, member.T @ pairs @ member).unionByName(listed.where("n > 0")), "word-classes")
    sizes = [0] * (len(member[0]) - 1) + [1]
    for c, n, several in words.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        sizes[c] += n + (several if c == len(sizes) - 1 else 0)
    known = {END: (ends, named[END], 0.0)}
    for word, n, c in words.orderBy(F.desc("n"), "word").limit(SENT).collect():
        known[bytes(word)] = (n, c, log10((n + 1) / sizes[c]) if c == len(sizes) - 1 else log10(n / sizes[c]))
    texts = coded(docs.select(F.lit(0).cast("long").alias("doc_id"), "text"), known, words, [max(1, n) for n in sizes])
    transitions = log_transitions(count_transitions(texts, len(sizes), named[END]))
    return Model(words, total, distinct, known, transitions, [max(1, n) for n in sizes])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The likelihood of every text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, n_tokens`` (words and the end), ``n_known`` (those in the
    training text), ``train_tokens``, ``base_score`` (log10 probability by
    add-one word frequencies), ``score`` (by the model) and ``perplexity``.  A
    null text is empty; repeated rows are scored each; other columns are ignored.
    """
    transitions, end, open_class = model.transitions, model.frequent[END][1], model.open_class

    def follow(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            likely = []
            for codes, others in zip(part.column("codes"), part.column("others")):
                of = classes_of(codes, others, open_class)
                likely.append(transitions[np.append(end, of[:-1]), of].sum())
            yield pa.record_batch([*part.columns[:5], pa.array(likely, pa.float64())], names=[*part.schema.names[:5], "likely"])

    texts = coded(docs, model.frequent, model.words, model.sizes).mapInArrow(
        follow, "doc_id long, n_tokens long, n_known long, base double, shares double, likely double")
    return texts.select(
        "doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * log10(model.tokens + model.distinct + 1)).alias("base_score"),
        (F.col("likely") + F.col("shares")).alias("score"),
    ).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
