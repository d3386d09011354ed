"""Allowing or blocking pages by their URL: rules first, then character models of both kinds of URL.

URLs that a rule decides train two character models, one of allowed and one of blocked
URLs.  Each blends contexts of up to ORDER characters: a context seen often speaks for
itself, a rare one leans on the next shorter one.  The other URLs are decided by the mean
difference of log-likelihood per character, against a threshold set on held-out URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.llm.shared import cut_lineage, table


@dataclass(frozen=True)
class Rule:
    """A verdict on a host with its subdomains, for paths that start with the rule's path."""

    verdict: str
    pattern: str


RULES = (Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"),
         Rule("allow", "com/fr/"), Rule("block", "com/de/"))
ORDER = 4
#: Weight of the next shorter context, in characters seen; code points that a character is drawn from.
SMOOTHING, ALPHABET = 2.0, 256.0
#: One fold of hosts in so many sets the threshold; share of its allowed URLs that may be blocked.
FOLDS, LOST = 5, 0.05


def host_of(url: Column) -> Column:
    """From the first :// up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct (size, rule, ruling) of the longest rule that fits, or null; of equal ones the last in the alphabet."""
    def fit(rule: Rule) -> Column:
        domain, slash, rest = rule.pattern.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        return F.when(fits, F.struct(F.lit(len(rule.pattern)).alias("size"), F.lit(rule.pattern).alias("rule"),
                                     F.lit(rule.verdict).alias("ruling")))

    return F.array_max(F.array(*map(fit, rules)))


def _blend(counts: DataFrame, order: int) -> DataFrame:
    """Per run of ``order`` + 1 characters, the probability of its last one under either model."""
    size = order + 1
    runs = counts.groupBy(F.right("gram", F.lit(size)).alias("run")).agg(F.sum("allowed").alias("a"), F.sum("blocked").alias("b"))
    runs = runs.withColumn("context", F.substring("run", 1, order))
    totals = runs.groupBy(F.col("context").alias("of")).agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"))
    found = runs.join(totals, F.col("context") == F.col("of"))
    if order:
        shorter = _blend(counts, order - 1).toDF("tail", "short_a", "short_b")
        found = found.join(shorter, F.right("run", F.lit(order)) == F.col("tail"))
    else:
        found = found.withColumns({"short_a": F.lit(1 / ALPHABET), "short_b": F.lit(1 / ALPHABET)})
    return found.select("run", *((F.col(x) + SMOOTHING * F.col(f"short_{x}")).__truediv__(F.col(f"all_{x}") + SMOOTHING).alias(f"p_{x}")
                                 for x in "ab"))


def score_addresses(addresses: DataFrame) -> DataFrame:
    """Rows (digest, score) for distinct addresses, from (address, digest, ruling, held); above zero speaks for allowing."""
    letters = F.split(F.concat(F.lit("\x02" * ORDER), "address", F.lit("\x03")), "")
    grams = F.transform(F.sequence(F.lit(1), F.size("letters") - ORDER),
                        lambda i: F.array_join(F.slice("letters", i, ORDER + 1), ""))
    grams = cut_lineage(addresses.withColumn("letters", letters)
                        .select("digest", "ruling", "held", F.explode(grams).alias("gram")))
    taught = ~F.col("held")
    counts = cut_lineage(grams.groupBy("gram").agg(
        F.sum((taught & F.col("ruling").eqNullSafe("allow")).cast("double")).alias("allowed"),
        F.sum((taught & F.col("ruling").eqNullSafe("block")).cast("double")).alias("blocked")))
    odds = _blend(counts, ORDER).select("run", F.log(F.col("p_a") / F.col("p_b")).alias("odds")).repartition("run", "odds")
    return (grams.where(F.col("ruling").isNull() | F.col("held")).select("digest", "gram")
            .join(odds, F.col("gram") == F.col("run")).groupBy("digest").agg(F.avg("odds").alias("score")))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, *, key: str = "page_id", url: str = "url") -> DataFrame:
    """Rows (key, host, path, rule, verdict, score), one for each row of ``pages``.

    A URL without ``://``, null included, has an empty host and path and fits no
    rule; the models then judge the empty address.  Where a rule decides, the score
    may be null.  Without rules or held-out URLs the threshold is zero.
    """
    split = pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    split = split.withColumns({"fit": longest_rule(F.col("host"), F.col("path"), rules),
                               "digest": F.xxhash64("host", "path")}).select("*", "fit.rule", "fit.ruling")
    held = F.col("ruling").isNotNull() & (F.pmod(F.xxhash64("host"), F.lit(FOLDS)) == 0)
    addresses = split.select(F.concat("host", "path").alias("address"), "digest", "ruling", held.alias("held")).distinct()
    scores = cut_lineage(score_addresses(addresses))
    allowed = addresses.where("held and ruling = 'allow'").select("digest").join(scores, "digest")
    threshold = min(0.0, allowed.agg(F.percentile_approx("score", LOST, 10_000)).first()[0] or 0.0)
    scores = scores.select(F.col("digest").alias("of"), "score").repartition("of", "score")
    judged = F.when(F.coalesce("score", F.lit(0.0)) >= threshold, "allow").otherwise("block")
    return (split.join(scores, F.col("digest") == F.col("of"), "left")
            .select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("ruling", judged).alias("verdict"), "score"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(table(spark, folder, "pages"))
