"""Benchmark questions leaked into documents, verbatim or with other numbers, names and units.

Both sides are turned into templates: each word that is a number, a name or a unit
becomes a typed slot.  Windows of template words are hashed and joined.  A document
that holds enough of a question's windows leaks it, provided that the slots were
filled consistently: one value of the question always became one value of the text.
A question whose plain words all stand in a row in a document is leaked in any case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.llm.shared import bind, cut_lineage, sized, table, words

WINDOW = 5
#: Share of a question's windows, and of its slot values, that must be found again.
SHARED, CONSISTENT = 0.8, 0.8
#: Benchmark windows or leaks that are sent to all executors, at most; more are joined by a shuffle.
SENT_ROWS = 500_000

UNITS = ("mm cm dm km mi ft yd kg mg lb oz ml cl dl mph kmh ms min hrs hours minutes seconds days weeks months years "
         "meters metres miles feet inches grams kilograms pounds liters litres dollars cents euros percent degrees").split()
_NUMBERS = (
    (rf"(?<=[0-9] ?)(?:{'|'.join(UNITS)}|%|°C|°F)(?![\p{{L}}])", "<unit>"),
    (r"[$€£]?[0-9]+(?:[.,:/][0-9]+)*", "<number>"),
)
#: Words that often begin a sentence, and so are no names for their capital.
OPENERS = ("A About After All Also An And Another Any Are As At Because Before Both But By Can Could Did Do Does During Each Every Few "
           "Find For From Given Had Has Have He Her Here His How However I If In Is It Its Let Many More Most My No Not Now Of On Once One "
           "Or Our She Should Since So Some Such Suppose That The Their Then There These They This Those Through To Today Under Until Was "
           "We Were What When Where Which While Who Whose Why Will With Would Yes You Your").split()
#: Any other capitalised word is a name, wherever it stands, so that what comes before a text changes nothing.
_NAME = (rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}'-])(?!(?:{'|'.join(OPENERS)})(?!\p{{L}}))\p{{Lu}}[\p{{L}}'-]*", "<name>")


def template_words(text: Column) -> Column:
    """Words of a text in lower case with typed slots, one for each word."""
    with_numbers = text
    for pattern, slot in _NUMBERS:
        with_numbers = F.regexp_replace(with_numbers, pattern, slot)
    text = F.when(text.rlike("[0-9]"), with_numbers).otherwise(text)
    return words(F.lower(F.regexp_replace(text, *_NAME)))


def windows(found: Column, size: int = WINDOW) -> Column:
    """Hash of each run of ``size`` words; none for shorter texts."""
    def hashed(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - size),
                           lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(size))))

    return bind(found, lambda w: F.when(F.size(w) >= size, hashed(w)).otherwise(F.array().cast("array<bigint>")))


def _consistent(question: Column, template: Column, passage: Column) -> Column:
    """Distinct slot values of a question over the distinct pairs with what stands in their place."""
    filled = F.filter(F.arrays_zip(question.alias("q"), template.alias("t"), passage.alias("p")),
                      lambda s: s.t.contains("<"))
    pairs = F.array_distinct(F.transform(filled, lambda s: F.struct(s.q, s.p)))
    return F.size(F.array_distinct(F.transform(filled, lambda s: s.q))) / F.greatest(F.size(pairs), F.lit(1))


def _verbatim(keyed: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Rows (key, digest, item, shared) for the questions whose words all stand in a row in a text, in any case."""
    plain = items.select("item", F.xxhash64("q").alias("version"), windows(F.transform("q", F.lower), window).alias("asked"))
    wanted = cut_lineage(plain.select("item", "version", F.size("asked").alias("size"), F.posexplode("asked").alias("place", "window")).distinct())
    seen = keyed.select("key", "digest", F.posexplode(windows(words(F.lower("body")), window)).alias("at", "window"))
    return (seen.join(sized(wanted, SENT_ROWS), "window")
            .groupBy("key", "digest", "item", "version", "size", (F.col("at") - F.col("place")).alias("begin"))
            .agg(F.count_distinct("place").alias("found")).where("found = size")
            .select("key", "digest", "item", F.lit(1.0).alias("shared")).distinct())


def _alike(keyed: DataFrame, items: DataFrame) -> DataFrame:
    """Rows (key, digest, item, shared, begins) for the questions of which a text holds enough template windows.

    ``begins`` are the places where the question may begin: where half of the windows needed stand in
    line, and where most do.
    """
    wanted = items.select("item", F.posexplode(windows(F.col("t"))).alias("place", "window"))
    wanted = cut_lineage(wanted.groupBy("item", "window").agg(F.min("place").alias("place")))
    sizes = wanted.groupBy("item").agg(F.count("*").alias("size"))
    seen = keyed.select("key", "digest", F.posexplode(windows(template_words(F.col("body")))).alias("at", "window"))
    in_line = (seen.join(sized(wanted, SENT_ROWS), "window")
               .groupBy("key", "digest", "item", (F.col("at") - F.col("place")).alias("begin"))
               .agg(F.collect_set("window").alias("windows")))
    found = in_line.groupBy("key", "digest", "item").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("windows")))).alias("found"),
        F.max(F.size("windows")).alias("most"), F.collect_list(F.struct(F.size("windows").alias("held"), "begin")).alias("places"))
    enough = F.least(F.col("size") * F.lit(SHARED / 2), F.col("most"))
    return (found.join(sized(sizes, SENT_ROWS), "item").withColumn("shared", F.col("found") / F.col("size"))
            .where(F.col("shared") >= SHARED)
            .select("key", "digest", "item", "shared", F.filter("places", lambda p: p.held >= enough).begin.alias("begins")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text",
               item: str = "item_id", question: str = "text") -> DataFrame:
    """Rows (key, digest, item_id, shared) for each question that a document leaks.

    ``shared`` is the share of the question's distinct template windows found in
    the document, and one for a question that it holds word for word.  Of several passages
    like a question, one with consistent slots is enough.  ``digest`` is a hash of the text, which
    tells documents of one key apart; equal documents give one row.  Questions shorter than a window are
    only found word for word.  Null texts, and questions that are null or have no words, neither leak nor are leaked.
    """
    items = cut_lineage(benchmark.where(F.col(question).isNotNull()).select(
        F.col(item).alias("item"), words(F.col(question)).alias("q"), template_words(F.col(question)).alias("t")))
    keyed = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), F.col(text).alias("body"))
    near = cut_lineage(_alike(keyed, items))

    # Only questions with slots need a second look at the texts.
    slotted = items.where(F.exists("t", lambda w: w.contains("<")))
    doubtful = near.join(slotted.select("item").distinct(), "item", "left_semi").select(
        F.col("key").alias("leak_key"), F.col("digest").alias("leak_digest"), "item", "begins")

    def nowhere_consistent(body: Column) -> Column:
        return F.forall("begins", lambda b: _consistent(
            F.col("q"), F.col("t"), F.slice(body, F.greatest(b, F.lit(0)) + 1, F.size("q"))) < CONSISTENT)

    changed = (keyed.join(sized(doubtful, SENT_ROWS), F.col("key").eqNullSafe(F.col("leak_key"))
                          & (F.col("digest") == F.col("leak_digest")))
               .join(slotted, "item").where(bind(words(F.col("body")), nowhere_consistent))
               .select(F.col("key").alias("bad_key"), F.col("digest").alias("bad_digest"), F.col("item").alias("bad_item")))
    alike = near.join(changed, F.col("key").eqNullSafe(F.col("bad_key")) & (F.col("digest") == F.col("bad_digest"))
                      & F.col("item").eqNullSafe(F.col("bad_item")), "left_anti").select("key", "digest", "item", "shared")
    short = items.where(F.size("q").between(1, WINDOW - 1))
    leaks = alike.union(_verbatim(keyed, items, WINDOW))
    for (size,) in short.select(F.size("q")).distinct().collect():  # at most one less than the window's words
        leaks = leaks.union(_verbatim(keyed, short.where(F.size("q") == size), size))
    return (leaks.groupBy("key", "digest", "item").agg(F.max("shared").alias("shared"))
            .select(F.col("key").alias(key), "digest", F.col("item").alias(item), "shared"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that leak no benchmark question."""
    leaks = find_leaks(docs, benchmark, key=key, text=text).select(F.col(key).alias("_leak_key"), "digest").distinct()
    leaks = cut_lineage(leaks.withColumnRenamed("digest", "_leak_digest"))
    return docs.join(sized(leaks, SENT_ROWS), docs[key].eqNullSafe(F.col("_leak_key"))
                     & (F.xxhash64(docs[text]) == F.col("_leak_digest")), "left_anti")


def leaked_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions that documents leak, with the share of each that was found."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("digest")
