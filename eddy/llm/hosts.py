"""Quality rules judged per domain: documents of failing domains go as a whole.

A domain with few documents says little about itself, so its failure rate is
shrunk towards that of all domains: the rates are given a beta prior fitted to
the domains' own spread (by moments).  A domain fails if most of its documents
do, or if it is surely far worse than the others: their prior, fitted without it,
sets the limit, so one bad domain can't widen the spread that it is judged by.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.tables import stage

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

#: Rules of a single document: name and failure condition over the columns of ``text_features``.
RULES: dict[str, Column | str] = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}
BASE = ("short", "repetitive")


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def text_features(docs: DataFrame, domain: str = "source") -> DataFrame:
    """Word, symbol and repetition counts of each whole text; a null text has none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select(
        "doc_id", F.col(domain).alias("domain"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )
    return counted.select(
        "doc_id", "domain", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )


def repeated_words(words: Column, n: int = 3) -> Column:
    """Words lying in an ``n``-word window that the text holds twice or more.

    Windows are compared by a 64-bit hash: sorted, equal ones are neighbours.
    """
    def windows(w: Column) -> Column:
        return F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size(w) - n),
            lambda i: F.struct(F.xxhash64(*(F.get(w, i + k) for k in range(n))).alias("hash"), i.alias("at"))))

    def twice(s: Column) -> Column:
        return F.filter(s, lambda x, k: (x.hash == F.get(s, k + 1).hash) | (x.hash == F.get(s, k - 1).hash))

    def covered(s: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.transform(s, lambda x: F.array(*(x["at"] + k for k in range(n)))))))

    return F.when(F.size(words) >= n, let(let(words, windows), lambda s: covered(twice(s)))).otherwise(0)


def judge_domains(features: DataFrame, rules: Mapping[str, str] = RULES, max_rate: float = 0.5, usual: float = 0.1, deviations: float = 4.0) -> DataFrame:
    """``domain, n_docs, rate_<rule>..., domain_kept``: shrunk failure rates and the verdict of each domain.

    A domain is dropped if a rule's shrunk rate exceeds ``max_rate``, or if it
    lies, less two standard errors, more than ``deviations`` standard deviations
    above the mean of all other domains and above ``usual``.  A domain without
    others is judged by ``max_rate`` alone.  Documents without a domain form one
    of their own.
    """
    failed = {r: F.coalesce(F.expr(c).cast("long"), F.lit(0)) for r, c in rules.items()}
    domains = features.groupBy("domain").agg(F.count("*").alias("n_docs"), *(F.sum(c).alias(r) for r, c in failed.items()))
    # what the moments of the rates need, as sums from which a domain's own part can be taken
    own = {"domains": F.lit(1.0), "n_docs": F.col("n_docs"), "inverse": 1 / F.col("n_docs")}
    for r in rules:
        own |= {r: F.col(r), f"rate_{r}": F.col(r) / F.col("n_docs"), f"square_{r}": (F.col(r) / F.col("n_docs")) ** 2}
    totals = domains.agg(*(F.sum(c).alias(f"all_{name}") for name, c in own.items()))

    def prior(r: str, others: bool) -> tuple[Column, Column]:
        """Mean and variance of a rule's rate over all domains, or all others, less the spread that sampling alone gives."""
        total = {name: F.col(f"all_{name}") - c if others else F.col(f"all_{name}") for name, c in own.items()}
        mean = F.try_divide(total[r], total["n_docs"])
        square = total[f"square_{r}"] - F.try_divide(total[f"rate_{r}"] ** 2, total["domains"])
        sampling = mean * (1 - mean) * F.try_divide(total["inverse"], total["domains"])
        return mean, F.greatest(F.try_divide(square, total["domains"] - 1) - sampling, F.lit(1e-6))

    def judged(r: str) -> Column:
        mean, spread = prior(r, others=False)
        weight = F.greatest(mean * (1 - mean) / spread - 1, F.lit(1.0))  # of the prior, in documents
        rate = (F.col(r) + weight * mean) / (F.col("n_docs") + weight)
        error = F.sqrt(rate * (1 - rate) / (F.col("n_docs") + weight + 1))
        mean, spread = prior(r, others=True)
        far = (mean + deviations * F.sqrt(spread) < rate - 2 * error) & (rate - 2 * error > usual)
        return F.struct(rate.alias("rate"), ((rate > max_rate) | F.coalesce(far, F.lit(False))).alias("fails"))

    found = domains.crossJoin(F.broadcast(totals)).select("domain", "n_docs", *(judged(r).alias(r) for r in rules))
    fails = F.exists(F.array(F.lit(False), *(F.col(r).fails for r in rules)), lambda x: x)
    return found.select("domain", "n_docs", *(F.col(r).rate.alias(f"rate_{r}") for r in rules), (~fails).alias("domain_kept"))


def filter_by_domain(docs: DataFrame, domain: str = "source", rules: Mapping[str, str] = RULES, max_rate: float = 0.5) -> DataFrame:
    """Features, ``base_failed`` and ``kept`` of every row of ``docs`` (``doc_id``, ``text`` and the domain column).

    A row is kept if it passes the base rules itself and its domain is kept.
    Null and empty texts fail for being short; repeated rows are judged each;
    other columns are ignored; no rows give no rows.
    """
    features = stage(text_features(docs, domain), "text-features")
    domains = judge_domains(features, rules, max_rate).withColumnRenamed("domain", "of_domain")
    base = F.expr(" or ".join(f"({rules[r]})" for r in BASE if r in rules) or "false")
    return features.join(domains, F.col("domain").eqNullSafe(F.col("of_domain")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & F.col("domain_kept")).alias("kept"), "domain")
