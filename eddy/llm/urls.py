"""URL filtering: allow and block rules first, a character language model for the rest.

URLs that a rule allows or blocks teach two variable-order Markov models of
characters.  A URL without a rule is judged by the difference of its log
likelihoods under the two, per character, against a threshold calibrated on the
URLs with a rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.tables import stage

#: Spark judges a table made from a file by the size of the file.  Compressed URLs, and above all
#: their grams, are many times larger in memory, so no join here may gather them for a broadcast.
SHUFFLED = "merge"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A text begins with this character, so that its first characters have a context.
START = "\u0002"
#: Characters that an unseen one is drawn from.
ALPHABET = 256


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    rest = F.when(url.contains("://"), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null without one.

    A rule such as ``example.org/fr/`` fits the host, all its subdomains, and
    the paths that begin as its own.  ``rules`` is a hand-written list.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: len(r[1])):
        of_host, _, of_path = text.partition("/")
        fits = ((host == of_host) | host.endswith(f".{of_host}")) & path.startswith(f"/{of_path}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def grams(text: Column, order: int) -> Column:
    """Each character of ``text`` with up to ``order`` characters before it."""
    padded = F.concat(F.lit(START), text)
    return F.transform(
        F.when(F.length(text) > 0, F.sequence(F.lit(2), F.length(text) + 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.substring(padded, F.greatest(i - order, F.lit(1)), F.least(i, F.lit(order + 1))))


def log_ratios(texts: DataFrame, order: int = 4) -> DataFrame:
    """Log likelihood ratio per character, accepted over rejected, of each ``text``.

    ``texts`` has distinct rows ``text, accepted, rejected``: how many URLs with
    a rule of either kind have this text.  Contexts of every length up to
    ``order`` are counted and interpolated by Witten-Bell: the more different
    characters follow a context, the more weight the next shorter one gets.
    """
    spelled = texts.select("text", "accepted", "rejected", F.explode(grams(F.col("text"), order)).alias("gram"))
    counted = spelled.groupBy("gram").agg(F.sum("accepted").alias("a"), F.sum("rejected").alias("r"))
    counted = stage(counted, "url-grams")

    # every suffix of a gram: context of length n and its character
    suffixes = counted.select("gram", "a", "r", F.explode(F.sequence(F.lit(1), F.length("gram"))).alias("n")).select(
        "gram", "n", "a", "r", F.expr("substring(gram, -n, n - 1)").alias("context"), F.expr("right(gram, 1)").alias("symbol"))
    model = suffixes.groupBy("context", "symbol").agg(F.sum("a").alias("a"), F.sum("r").alias("r"))
    of_context = Window.partitionBy("context")
    model = model.select("context", "symbol", *(c.alias(n) for k in ("a", "r") for c, n in (
        (F.col(k), k), (F.sum(k).over(of_context), f"{k}_total"), (F.sum((F.col(k) > 0).cast("long")).over(of_context), f"{k}_kinds"))))
    levels = suffixes.drop("a", "r").join(model.hint(SHUFFLED), ["context", "symbol"]).groupBy("gram").agg(
        F.sort_array(F.collect_list(F.struct("n", "a", "a_total", "a_kinds", "r", "r_total", "r_kinds"))).alias("levels"))

    def probability(k: str) -> Column:
        return F.aggregate("levels", F.lit(1.0 / ALPHABET), lambda p, x: F.when(
            x[f"{k}_total"] > 0, (x[k] + x[f"{k}_kinds"] * p) / (x[f"{k}_total"] + x[f"{k}_kinds"])).otherwise(p))

    ratios = levels.select("gram", (F.log(probability("a")) - F.log(probability("r"))).alias("ratio"))
    return spelled.join(ratios.hint(SHUFFLED), "gram").groupBy("text").agg(F.avg("ratio").alias("score"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], order: int = 4) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages`` (``page_id``, ``url``).

    ``rules`` are pairs of ``allow`` or ``block`` and a host with a path.  The
    threshold lies midway between the mean scores of allowed and blocked URLs.
    Where it can't be had (no URL of one kind), and for a URL without host and
    path (null, empty or without ``://``), nothing speaks against a page: it is
    allowed.  Repeated rows are judged each; other columns are ignored.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = url_parts(url)
    parted = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, said = longest_rule(F.col("host"), F.col("path"), rules)
    ruled = parted.select("page_id", "host", "path", rule.alias("rule"), said.alias("said"), F.concat("host", "path").alias("text"))

    texts = ruled.groupBy("text").agg(
        F.sum((F.col("said") == "allow").cast("long")).alias("accepted"), F.sum((F.col("said") == "block").cast("long")).alias("rejected"))
    texts = texts.select("text", F.coalesce("accepted", F.lit(0)).alias("accepted"), F.coalesce("rejected", F.lit(0)).alias("rejected"))
    texts = stage(texts, "url-texts")
    scores = stage(log_ratios(texts, order), "url-scores")
    means = scores.join(texts.hint(SHUFFLED), "text").agg(
        (F.sum(F.col("score") * F.col("accepted")) / F.nullif(F.sum("accepted"), F.lit(0))).alias("allowed"),
        (F.sum(F.col("score") * F.col("rejected")) / F.nullif(F.sum("rejected"), F.lit(0))).alias("blocked"))
    threshold = means.select(((F.col("allowed") + F.col("blocked")) / 2).alias("threshold"))

    judged = F.when(F.col("score") < F.col("threshold"), "block").otherwise("allow")
    return ruled.join(scores.hint(SHUFFLED), "text", "left").crossJoin(F.broadcast(threshold)).select(
        "page_id", "host", "path", "rule", F.coalesce("said", judged).alias("verdict"), "score")
