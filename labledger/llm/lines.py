"""Quality rules for documents: word and line counts, and lines that a whole host repeats.

Menus, footers and notices recur on many pages of a host.  Normalised lines are
hashed and the distinct texts of a host that hold each are counted.  Lines above the
limit are boilerplate, and a document that consists mostly of them is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.llm.shared import bind, cut_lineage, sized, table, words

SYMBOLS = "[#*$%&|<>]"
#: A line is boilerplate in more than this share of a host's texts, and in more than so many.
LINE_SHARE, LINE_TEXTS = 0.02, 3
#: Share of its characters that a document must keep without boilerplate.
LEFT_SHARE = 0.3
WINDOW = 5
SENT_ROWS = 500_000


def repeated_words(found: Column, size: int = WINDOW) -> Column:
    """How many words lie in runs of ``size`` words that occur twice or more, the first included."""
    def covered(starts: Column) -> Column:
        zero = F.struct(F.lit(0).alias("words"), F.lit(-size).alias("last"))
        return F.aggregate(starts, zero, lambda s, p: F.struct(
            (s.words + F.least(F.lit(size), p - s.last)).alias("words"), p.alias("last")), lambda s: s.words)

    def twice(runs: Column) -> Column:
        return F.array_sort(F.transform(F.filter(runs, lambda r, i: (
            F.get(runs, i - 1).run.eqNullSafe(r.run) | F.get(runs, i + 1).run.eqNullSafe(r.run))), lambda r: r.place))

    def count(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("run"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            bind(placed, lambda runs: covered(twice(runs))))

    def runs(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - size),
                           lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(size))))

    return bind(found, lambda w: F.when(F.size(w) >= size, bind(runs(w), count)).otherwise(0)).cast("long")


def text_counts(text: Column) -> Column:
    """Counts of one text: words, their characters, symbols, repeated lines and repeated words."""
    content = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(content, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words")))


def boilerplate_share(docs: DataFrame, text: str, host: str) -> DataFrame:
    """Rows (host, digest, share) of the texts that hold boilerplate lines of their host.

    ``digest`` hashes the text, so copies of a text count once and share a row.
    """
    normal = F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), "\n"), F.trim)
    lines = cut_lineage(docs.select(
        F.col(host).alias("host"), F.xxhash64(text).alias("digest"), F.explode(F.array_remove(normal, "")).alias("line"))
        .select("host", "digest", F.xxhash64("line").alias("line"), F.length("line").alias("chars")))
    texts = lines.groupBy(F.col("host").alias("of")).agg(F.count_distinct("digest").alias("texts"))
    counted = (lines.groupBy("host", "line").agg(F.count_distinct("digest").alias("holding"))
               .where(F.col("holding") > LINE_TEXTS))
    common = cut_lineage(
        counted.join(texts, F.col("host").eqNullSafe(F.col("of")))
        .where(F.col("holding") > LINE_SHARE * F.col("texts"))
        .select(F.coalesce("host", F.lit("")).alias("of"), F.col("line").alias("common")))
    marked = lines.join(sized(common, SENT_ROWS), (F.coalesce("host", F.lit("")) == F.col("of"))
                        & (F.col("line") == F.col("common")), "left")
    return (marked.groupBy("host", "digest")
            .agg((F.sum(F.when(F.col("common").isNotNull(), F.col("chars")).otherwise(0)) / F.sum("chars")).alias("share"))
            .where("share > 0"))


def judge_documents(docs: DataFrame, *, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Counts and verdict of each row: base_failed by counts alone, kept if boilerplate left enough of it as well.

    Null and blank texts have no words, so they fail.  Rows without a host are
    judged as one host.
    """
    counted = docs.select(F.col(key).alias("key"), F.col(host).alias("host"), F.xxhash64(text).alias("digest"),
                          text_counts(F.col(text)).alias("counts")).select("key", "host", "digest", "counts.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    shares = boilerplate_share(docs, text, host).select(
        F.col("host").alias("of"), F.col("digest").alias("of_digest"), F.col("share").alias("boilerplate")).repartition("of", "of_digest", "boilerplate")
    return (counted.join(shares, (F.col("digest") == F.col("of_digest")) & F.col("host").eqNullSafe(F.col("of")), "left")
            .withColumns({"boilerplate": F.coalesce("boilerplate", F.lit(0.0)), "base_failed": failed})
            .withColumn("kept", ~F.col("base_failed") & (1 - F.col("boilerplate") >= LEFT_SHARE))
            .select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "boilerplate"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document, with its source as the host."""
    return judge_documents(table(spark, folder, "documents"))
