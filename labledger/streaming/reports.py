"""Report intake: store reports as they arrive, and put those that break a rule in quarantine.

Each micro-batch appends its good reports to the report table and the others, with the rules they
break, to the quarantine.  A third table, the log, has one row for each different version of a
report: its id, a digest and its rules, but no text.  A batch is judged against the log of the batches
before it.  So a report sent again is stored once, a second version under the same id is refused,
and a batch repeated after a stop writes the same rows as before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.model import RAW_SCHEMAS, REPORT_STATUSES
from labledger.sources.store import write_split
from labledger.streaming.common import BATCH, batch_path, read_batches, run_available, table_stream

_ROW = [f.name for f in RAW_SCHEMAS["reports"].fields]
STORED, QUARANTINE, LOG = "reports", "quarantine", "log"


def _broken_rules() -> Column:
    """Names of the rules that a report breaks by itself."""
    missing = ((F.col("exercise_id").isNotNull() & F.col("_eid").isNull())
               | (F.col("submitted_by").isNotNull() & F.col("_sid").isNull()))
    rules = F.array(F.when(~F.col("status").isin(*REPORT_STATUSES), F.lit("check")), F.when(missing, F.lit("foreign_key")),
                    F.when(F.exists(F.array(*(F.col(c).isNull() for c in _ROW)), lambda null: null), F.lit("not_null")))
    return F.array_compact(rules)


def report_intake_stream(spark: SparkSession, source: str, output: str,
                         static: dict[str, DataFrame]) -> DataFrame:
    """Take in all reports that have arrived; return id, accepted and rules for every report so far."""
    exercises = static["exercises"].select(F.col("id").alias("_eid"))
    students = static["students"].select(F.col("id").alias("_sid"))
    reports = table_stream(spark, source, "reports")
    digest = F.sha2(F.to_json(F.array(*(F.col(c).cast("string") for c in _ROW))), 256)
    checked = (reports.join(exercises, F.col("exercise_id") == F.col("_eid"), "left")
               .join(students, F.col("submitted_by") == F.col("_sid"), "left")
               .select(*_ROW, digest.alias("digest"), _broken_rules().alias("rules")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["digest"])
        versions = fresh.select("id", "digest")
        log = read_batches(batch.sparkSession, f"{output}/{LOG}")
        if log is not None:
            earlier = log.where(F.col(BATCH) < batch_id).select("id", "digest")
            fresh = fresh.join(earlier.select("digest"), "digest", "left_anti")
            versions = versions.union(earlier.join(versions.select("id"), "id", "left_semi")).distinct()
        rivals = versions.groupBy("id").count().where("count > 1").select("id", F.array(F.lit("unique")).alias("rival"))
        judged = fresh.join(rivals, "id", "left").withColumn("all_rules", F.concat("rules", F.coalesce("rival", F.array().cast("array<string>"))))
        good = F.size("all_rules") == 0
        write_split(judged, {
            batch_path(f"{output}/{STORED}", batch_id): lambda rows: rows.where(good).select(*_ROW),
            batch_path(f"{output}/{QUARANTINE}", batch_id): lambda rows: rows.where(~good).select(*_ROW, F.col("all_rules").alias("rules")),
            batch_path(f"{output}/{LOG}", batch_id): lambda rows: rows.select("id", "digest", "rules")})

    run_available(checked.writeStream.foreachBatch(publish), f"{output}/_checkpoints/reports")
    return intake_verdicts(read_batches(spark, f"{output}/{LOG}"))


def intake_verdicts(log: DataFrame) -> DataFrame:
    """One row for each report id: whether it was accepted, and all rules that its versions break."""
    merged = log.groupBy("id").agg(F.flatten(F.collect_set("rules")).alias("rules"), (F.count("*") > 1).alias("rivals"))
    rules = F.array_sort(F.array_distinct(F.concat("rules", F.when(F.col("rivals"), F.array(F.lit("unique")))
                                                   .otherwise(F.array().cast("array<string>")))))
    return merged.select("id", (F.size(rules) == 0).alias("accepted"), rules.alias("rules"))


def accepted_reports(spark: SparkSession, output: str) -> DataFrame:
    """The report table, without reports of which another version was refused later."""
    refused = read_batches(spark, f"{output}/{QUARANTINE}").select("id")
    return read_batches(spark, f"{output}/{STORED}").drop(BATCH).join(refused, "id", "left_anti")
