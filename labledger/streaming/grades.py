"""Grades as they stream in: finalization, the live leaderboard, live scenario grades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.functions.numeric import to_cents
from labledger.model import GRADE_MAX, GRADE_MIN
from labledger.operators.ranking import dense_rank_bounded
from labledger.functions.numeric import mean_grade_rounded
from labledger.plans.grading import GRADE_COLUMNS, finalize_grades, judge_bonus_requests, stored_bonuses
from labledger.plans.views import V1_COLUMNS, student_scenario_final_grades
from labledger.streaming.common import (
    BATCH,
    batch_path,
    latest_batch,
    latest_per_key,
    read_batches,
    run_available,
    table_stream,
)
from labledger.sources.store import is_committed, write_once


def finalize_grade_stream(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Append each arriving grade, once per id, with its derived final grade."""
    grades = table_stream(spark, source, "grades").dropDuplicates(["id"])
    finalized = finalize_grades(grades).select(*GRADE_COLUMNS)
    run_available(finalized.writeStream.format("parquet").option("path", f"{output}/grades"),
                  f"{output}/_checkpoints/grades")
    return spark.read.parquet(f"{output}/grades")


def accepted_grade_rows(grades: DataFrame, exercises: DataFrame, reports: DataFrame) -> DataFrame:
    """Grade rows that pass the load rules against the stored exercises and reports."""
    ok = (F.col("id").isNotNull() & F.col("exercise_id").isNotNull()
          & F.col("exercise_grade").isNotNull() & F.col("report_id").isNotNull()
          & F.col("exercise_grade").between(GRADE_MIN, GRADE_MAX)
          & (F.col("report_grade").isNull() | F.col("report_grade").between(GRADE_MIN, GRADE_MAX)))
    ex = exercises.select(F.col("id").alias("_eid"))
    rep = reports.select(F.col("id").alias("_rid"))
    return (grades.filter(ok)
            .join(ex, F.col("exercise_id") == F.col("_eid"), "left_semi")
            .join(rep, F.col("report_id") == F.col("_rid"), "left_semi"))


def leaderboard_stream(spark: SparkSession, source: str, output: str,
                       static: dict[str, DataFrame]) -> DataFrame:
    """Keep per-group totals as grades arrive and rewrite the ranked leaderboard each batch."""
    grades = accepted_grade_rows(table_stream(spark, source, "grades").dropDuplicates(["id"]),
                                 static["exercises"], static["reports"])
    finalized = finalize_grades(grades)
    ex = (static["exercises"].select(F.col("id").alias("_eid"), "group_id")
          .join(static["student_groups"].select(F.col("id").alias("group_id")), "group_id"))
    totals = (finalized.join(ex, finalized["exercise_id"] == ex["_eid"], "inner")
              .groupBy("group_id")
              .agg(F.count(F.lit(1)).alias("exercises_completed"),
                   F.sum(to_cents("final_grade")).alias("_S"), F.count("final_grade").alias("_N")))
    root = f"{output}/leaderboard"

    def publish(batch: DataFrame, batch_id: int) -> None:
        board = batch.select("group_id", F.col("exercises_completed").cast("bigint"),
                             mean_grade_rounded(F.col("_S"), F.col("_N")).alias("average_grade"))
        write_once(dense_rank_bounded(board, "average_grade", "rank", max_values=2002),
                   batch_path(root, batch_id))

    run_available(totals.writeStream.outputMode("complete").foreachBatch(publish),
                  f"{output}/_checkpoints/leaderboard")
    return latest_batch(read_batches(spark, root))


# Live scenario grades ---------------------------------------------------------------

def _store_new(rows: DataFrame, root: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Store the rows of a batch whose ids no earlier batch stored; return them, and all rows stored so far."""
    rows = rows.dropDuplicates(["id"])
    if batch_id:
        earlier = read_batches(rows.sparkSession, root).where(F.col(BATCH) < batch_id)
        rows = rows.join(earlier.select("id"), "id", "left_anti")
    new = write_once(rows, batch_path(root, batch_id))
    return new, read_batches(rows.sparkSession, root).where(F.col(BATCH) <= batch_id).drop(BATCH)


def scenario_grades_stream(spark: SparkSession, source: str, output: str,
                           static: dict[str, DataFrame]) -> DataFrame:
    """Maintain per-student scenario grades while grades and bonus requests stream in.

    Each batch stores its accepted grades and bonuses, then derives anew, from all that are
    stored, the view's rows of every group and scenario they concern.  These rows are appended
    per batch; the table is the newest row per key.
    """
    exercises = static["exercises"]
    arrivals = (table_stream(spark, source, "grades").withColumn("_table", F.lit("grades"))
                .unionByName(table_stream(spark, source, "bonus_requests").withColumn("_table", F.lit("bonus_requests")),
                             allowMissingColumns=True))
    root = f"{output}/student_scenario_final_grades"

    def publish(batch: DataFrame, batch_id: int) -> None:
        if is_committed(spark, batch_path(root, batch_id)):
            return
        graded = accepted_grade_rows(batch.where("_table = 'grades'"), exercises, static["reports"])
        judged = judge_bonus_requests(batch.where("_table = 'bonus_requests'"), exercises,
                                      static["attack_scenarios"], static["students"])
        new_grades, grades = _store_new(finalize_grades(graded).select(*GRADE_COLUMNS), f"{output}/grades", batch_id)
        new_bonuses, bonuses = _store_new(stored_bonuses(judged), f"{output}/bonus_grades", batch_id)
        news = new_grades.select("exercise_id").union(new_bonuses.select("exercise_id")).distinct()
        concerned = (exercises.join(news, exercises["id"] == news["exercise_id"], "left_semi")
                     .select("group_id", "attack_scenario_id").distinct())
        write_once(student_scenario_final_grades(
            static["students"], static["student_groups"],
            exercises.join(concerned, ["group_id", "attack_scenario_id"], "left_semi"),
            static["attack_scenarios"], grades, bonuses), batch_path(root, batch_id))

    run_available(arrivals.writeStream.foreachBatch(publish),
                  f"{output}/_checkpoints/student_scenario_final_grades")
    return latest_per_key(read_batches(spark, root), ["student_id", "attack_scenario_id"]).select(*V1_COLUMNS)
