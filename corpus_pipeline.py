"""From raw documents to training sequences: filter, deduplicate, decontaminate, mask and encode.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last
return the columns of ``docs``.  ``run`` applies the stages in order, each to what the
one before it kept.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.llm import pieces, quality, secrets, simhash, templates
from labledger.llm.shared import table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit(docs, table(spark, folder, "labels"))
    return docs.where(quality.score(F.col("text"), model) >= quality.ACCEPTED)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the lowest id, or of those without any."""
    keyed = docs.withColumn("_row", F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text")))
    kept = (simhash.near_duplicates(keyed, key="_row").where("_row = component_id")
            .select(F.col("_row").alias("_kept")).distinct())
    return keyed.join(kept, F.col("_row") == F.col("_kept"), "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that leak no benchmark question."""
    return templates.without_leaks(docs, table(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked and the lengths of changed texts set anew."""
    masked = docs.withColumn("_masked", secrets.mask_secrets(F.col("text")))
    length = F.when(F.col("_masked") != F.col("text"), F.length("_masked")).otherwise(F.col("n_chars"))
    return masked.withColumns({"n_chars": length.cast(docs.schema["n_chars"].dataType), "text": F.col("_masked")}).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of each document, with the check that they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    return pieces.encode_texts(docs, model).drop("text")


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secret masking", without_secrets),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded documents of a folder; each stage reads what the one before it wrote to the shared folder."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="corpus-")
    place = f"{shared.rstrip('/')}/corpus-{uuid.uuid4()}"
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, folder)
        if number < len(STAGES):
            docs.write.parquet(f"{place}/{number}")
            docs = spark.read.parquet(f"{place}/{number}")
    return docs
