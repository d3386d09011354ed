"""Approximate distribution reports: quantiles, distinct counts and heavy requesters.

Quantiles use ``percentile_approx`` (a mergeable sketch built with partial
aggregation, so a popular scenario never lands whole in one task) with an
accuracy of 10,000, i.e. a rank error far below 1% of a group's size.
Distinct authors use HyperLogLog++ at a 1% relative standard deviation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01
HEAVY_SHARE = 0.01


def scenario_grade_quantiles(v1: DataFrame) -> DataFrame:
    q = F.percentile_approx(F.col("final_scenario_grade").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return (v1.groupBy("attack_scenario_id")
            .agg(F.count(F.lit(1)).alias("results"), q.alias("_q"))
            .select("attack_scenario_id", "results", F.col("_q")[0].alias("p50_grade"),
                    F.col("_q")[1].alias("p90_grade")))


def exercise_duration_quantiles(timing: DataFrame) -> DataFrame:
    q = F.percentile_approx("duration_seconds", [0.5, 0.9], QUANTILE_ACCURACY)
    return (timing.groupBy("attack_scenario_id")
            .agg(F.count(F.lit(1)).alias("attempts"), F.first("needed_seconds").alias("_needed"),
                 q.alias("_q"))
            .select("attack_scenario_id", "attempts",
                    (F.col("_needed") / F.lit(60.0)).alias("needed_minutes"),
                    (F.col("_q")[0] / F.lit(60.0)).alias("p50_minutes"),
                    (F.col("_q")[1] / F.lit(60.0)).alias("p90_minutes")))


def distinct_report_authors(reports: DataFrame, exercises: DataFrame) -> DataFrame:
    ex = exercises.select(F.col("id").alias("_eid"), "attack_scenario_id")
    return (reports.join(ex, reports["exercise_id"] == ex["_eid"], "inner")
            .groupBy("attack_scenario_id")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.approx_count_distinct("submitted_by", DISTINCT_RSD).cast("double").alias("authors")))


def heavy_bonus_requesters(requests: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Students sending at least ``share`` of all distinct request ids.

    Per-student counts of distinct ids are exact (two partial aggregations), so
    the reported share is exact, which is within any estimate's tolerance.
    """
    ids = requests.select("student_id", "id").dropDuplicates()
    total = ids.select("id").distinct().agg(F.count(F.lit(1))).scalar()
    per_student = ids.groupBy("student_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_student.withColumn("request_share", F.col("_n") / total)
            .filter(F.col("request_share") >= share)
            .select("student_id", "request_share"))
