"""Toxicity of documents, learned per sentence from labels of whole documents.

Multiple-instance learning: a document is a bag of sentences and toxic if any of
them is.  Each sentence gets a logistic score from its words, a noisy-or combines
them, and the document labels train the weights through it.  The sentences that
score high are the offending ones, though none was ever labelled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.tables import batches, utf8
from eddy.llm.words import plain_words

SENTENCE_END = re.compile(rb"[.!?\n]+")
#: Labelled documents that the model is fitted on at most, of either label.
SAMPLE = 6_000
#: Words and word beginnings that may carry weight.
VOCABULARY = 4_096
#: Standard errors by which the labels' rates of a word must differ for it to count as evidence.
SIGNIFICANT = 5.0
#: Words whose weight one scoring task remembers.
REMEMBERED = 100_000


def evidence(word: bytes) -> list[bytes]:
    """A word and its beginnings, which inflected and compound forms share."""
    return [word, *(word[:k] + b"*" for k in (4, 5, 6) if len(word) >= k)]


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, vocabulary: int = VOCABULARY) -> tuple[dict[bytes, float], float]:
    """Weights and bias from ``labels`` (``doc_id``, ``toxic``) and the texts of at most ``2 * sample`` of them.

    The sample takes the smallest hashes of ``doc_id``, so it is the same on
    every run.  Without labels of both kinds nothing is learned: no weights, and
    a bias that scores every text zero.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for y in (0, 1)]
    bags = docs.select("doc_id", utf8().alias("text")).join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("toxic", "text")

    def frequencies(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of: tuple[Counter, Counter] = Counter(), Counter()
        for part in parts:
            for toxic, text in zip(part.column(0).to_pylist(), part.column(1)):
                of[toxic].update({e for w in set(plain_words(text.as_py())) for e in evidence(w)})
        rows = ((e, of[0][e], of[1][e]) for e in of[0].keys() | of[1].keys())
        yield from batches(rows, pa.schema([("evidence", pa.binary()), ("clean", pa.int64()), ("toxic", pa.int64())]))

    bags = bags.withColumn("toxic", F.col("toxic").cast("int"))
    n = dict(bags.groupBy("toxic").count().collect())
    if len(n) < 2:
        return {}, -np.inf
    rate = [F.sum(k) / n[y] for y, k in enumerate(("clean", "toxic"))]
    seen = (F.sum("clean") + F.sum("toxic") + 1) / (n[0] + n[1] + 2)
    error = F.sqrt(seen * (1 - seen) * (1 / n[0] + 1 / n[1]))
    chosen_evidence = (
        bags.mapInArrow(frequencies, "evidence binary, clean long, toxic long").groupBy("evidence")
        .agg((F.abs(rate[1] - rate[0]) / error).alias("tells"))
        .where(F.col("tells") >= SIGNIFICANT).orderBy(F.desc("tells"), "evidence").limit(vocabulary).collect())
    index = {bytes(row.evidence): k for k, row in enumerate(chosen_evidence)}

    def sentences(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for part in parts:
                for toxic, text in zip(part.column(0).to_pylist(), part.column(1)):
                    found = [[index[e] for w in plain_words(s) for e in evidence(w) if e in index] for s in SENTENCE_END.split(text.as_py())]
                    told = [s for s in found if s]
                    yield toxic, len(found) - len(told), [k for s in told for k in s], [len(s) for s in told]
        yield from batches(rows(), pa.schema([("toxic", pa.int32()), ("bare", pa.int32()), ("evidence", pa.list_(pa.int32())), ("lengths", pa.list_(pa.int32()))]), 2_000)

    rows = bags.mapInArrow(sentences, "toxic int, bare int, evidence array<int>, lengths array<int>").toArrow()
    weights, bias = _train(rows, len(index))
    return {e: float(weights[k]) for e, k in index.items() if abs(weights[k]) > 1e-3}, float(bias)


def _train(bags: pa.Table, size: int, steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Noisy-or over logistic sentence scores, by Adam on the mean log loss of balanced labels."""
    toxic, bare = (bags[c].to_numpy().astype(float) for c in ("toxic", "bare"))
    evidence_ids = bags["evidence"].combine_chunks().flatten().to_numpy()
    lengths = bags["lengths"].combine_chunks()
    sentence = np.repeat(np.arange(len(lengths.flatten())), lengths.flatten().to_numpy())
    bag = np.repeat(np.arange(len(toxic)), lengths.value_lengths().to_numpy())
    balance = np.where(toxic > 0, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
    w, first, second = (np.zeros(size + 1) for _ in range(3))
    w[-1] = -5.0
    for step in range(1, steps + 1):
        s = np.bincount(sentence, w[evidence_ids], len(bag)) + w[-1]
        q, q0 = 1 / (1 + np.exp(-s)), 1 / (1 + np.exp(-w[-1]))
        clean = np.exp(-np.bincount(bag, np.logaddexp(0, s), len(toxic)) - bare * np.logaddexp(0, w[-1]))
        pull = balance * np.where(toxic > 0, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        each = q * pull[bag]
        gradient = np.append(np.bincount(evidence_ids, each[sentence], size) + decay * w[:-1], each.sum() + (bare * pull).sum() * q0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], w[-1]


def judge(model: tuple[dict[bytes, float], float]) -> Callable[[bytes], tuple[float, list[str]]]:
    """A function from a text to its noisy-or score and the sentences that alone are likelier toxic than not."""
    weights, bias = model

    class Known(dict):
        def __missing__(self, word: bytes) -> float:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found = sum(weights.get(e, 0.0) for e in evidence(word))
            return found

    weight = Known().__getitem__

    def judged(text: bytes) -> tuple[float, list[str]]:
        clean, offending = 1.0, []
        for sentence in SENTENCE_END.split(text):
            s = bias + sum(map(weight, plain_words(sentence)))
            toxic = 1 / (1 + exp(-s)) if s > -700 else 0.0
            clean *= 1 - toxic
            if toxic > 0.5:
                offending.append(sentence.decode().strip())
        return 1 - clean, offending

    return judged


def score(docs: DataFrame, model: tuple[dict[bytes, float], float], threshold: float = 0.7) -> DataFrame:
    """``doc_id, score, predicted, offending`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the noisy-or over all sentences, ``predicted`` 1 from
    ``threshold`` on, and ``offending`` lists the offending sentences of such a
    document.  A null text scores as an empty one; repeated rows are scored each;
    other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("predicted", pa.int32()), ("offending", pa.list_(pa.string()))])

    def scored(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judged = judge(model)

        def rows() -> Iterator[tuple]:
            for part in parts:
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    toxic, offending = judged(text.as_py())
                    yield doc_id, toxic, int(toxic >= threshold), offending if toxic >= threshold else []

        return batches(rows(), schema, 2_000)

    return docs.select("doc_id", utf8().alias("text")).mapInArrow(scored, "doc_id long, score double, predicted int, offending array<string>")


def keep_clean(docs: DataFrame, model: tuple[dict[bytes, float], float], threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, whole and without a shuffle."""

    @F.arrow_udf("double")
    def toxic(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        judged = judge(model)
        for part in parts:
            yield pa.array((judged(text.as_py())[0] for text in part), pa.float64())

    return docs.where(toxic(utf8()) < threshold)
