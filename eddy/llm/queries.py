"""The corpus jobs as named queries: ``(spark, folder)`` to one result table each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import classlm, collocations, decontamination, hosts, lines, packing, personal, repeats, simhash, tokens, toxicity, urls
from eddy.llm.tables import read

#: Which sites a crawl takes; the longest fitting rule wins.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048."""
    return tokens.count_tokens(read(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, each source in proportion to its size."""
    return packing.pack(read(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def domain_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Documents kept by the quality rules of their own text and of their source."""
    return hosts.filter_by_domain(read(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pages allowed or blocked by their URL."""
    return urls.filter_urls(read(spark, folder, "pages"), URL_RULES)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly equal fingerprints."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def held_out(remainder: int, of: int):
    """Rows kept from training, by a checksum of their ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == remainder


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, folder, "documents")
    model = toxicity.fit(docs, read(spark, folder, "labels").where(~held_out(1, 3)))
    return toxicity.score(docs, model).select("doc_id", held_out(1, 3).alias("held_out"), "score", "predicted", "offending")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in 13-word passages of benchmark items."""
    index = decontamination.build_index(read(spark, folder, "documents"))
    found = decontamination.overlap(index, read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines whose template recurs across the corpus."""
    return lines.drop_recurring(read(spark, folder, "documents").select("doc_id", "text"), counted_as="n_dropped")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document under a class-based model learned from six sevenths of them."""
    docs = read(spark, folder, "documents")
    found = classlm.score(docs, classlm.fit(docs.where(~held_out(2, 7))))
    return found.select("doc_id", held_out(2, 7).alias("held_out"), *found.columns[1:])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the passages of 200 bytes that occur elsewhere."""
    found = repeats.remove_repeats(read(spark, folder, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x[1] - x[0])
    return found.select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: how much of each plain kind, and where all of it lies."""
    plain = ("email", "ip", "card", "phone")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    of = lambda *kinds: F.filter("found", lambda s: s.kind.isin(*kinds))
    return personal.find_personal(read(spark, folder, "documents")).select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in plain),
        F.sha2(listed(of(*plain)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 closest-knit phrases of two and three words in every language."""
    return collocations.mine(read(spark, folder, "documents"))
