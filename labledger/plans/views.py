"""The two standing views: per-student scenario grades and the group leaderboard.

Both are computed over pre-aggregated inputs.  Grade rows are summed per
exercise and bonuses per (student, exercise) before the fan-out joins, and the
join multiplicities of a row-level join are carried as weights:

* for a student s and exercise e with grade rows G and bonus rows B, the
  row-level join holds |G| x max(1, |B|) rows, so the grade sums are weighted
  by max(1, |B|) and the bonus sum by |G|.

Means are exact: sums are integer cents and the rounding is integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labledger.functions.numeric import (
    GRADE_TYPE,
    SUM_TYPE,
    from_cents,
    mean_grade_rounded,
    round_ratio_half_away,
    to_cents,
)
from labledger.operators.ranking import dense_rank_bounded

V1_COLUMNS = ("attack_scenario_id", "student_id", "first_name", "last_name", "scenario_type",
              "scenario_level", "scenario_grade", "total_bonus", "final_scenario_grade")


def grades_per_exercise(grades: DataFrame) -> DataFrame:
    """exercise_id, g_sum (cents of non-null final grades), g_n (non-null), g_rows (all rows)."""
    return grades.groupBy("exercise_id").agg(
        F.sum(to_cents("final_grade")).alias("g_sum"),
        F.count("final_grade").alias("g_n"),
        F.count(F.lit(1)).alias("g_rows"))


def _bonus_shares(graded: DataFrame, bonuses: DataFrame) -> DataFrame:
    """Per student, an array of what their bonuses add to the sums of each group and scenario."""
    keys = ("student_id", "group_id", "attack_scenario_id")
    again = F.col("b_n") - 1
    per_exercise = (bonuses.select("student_id", "exercise_id", to_cents("bonus_grade").alias("_b")).join(graded, "exercise_id")
                    .groupBy("exercise_id", *keys, "g_sum", "g_n", "g_rows")
                    .agg(F.sum("_b").alias("b_sum"), F.count(F.lit(1)).alias("b_n")))
    return (per_exercise.select(*keys, (F.col("g_sum") * again).alias("s"), (F.col("g_n") * again).alias("n"),
                                (F.coalesce(F.col("b_sum"), F.lit(0)) * F.col("g_rows")).alias("b"))
            .repartition("student_id").groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("s", "n", "b")))
            .groupBy("student_id").agg(F.collect_list(F.struct("group_id", "attack_scenario_id", "s", "n", "b")).alias("_shares")))


def _scenario_grade_parts(students: DataFrame, groups: DataFrame, exercises: DataFrame,
                          scenarios: DataFrame, grades: DataFrame, bonuses: DataFrame) -> DataFrame:
    """Sums per student and scenario.

    Grades are added up by group and scenario first, and what a student's bonuses add goes with the
    student.  The join of students and scenarios, by far the most rows, is thus never shuffled.
    """
    grp = groups.select(F.col("id").alias("_gid"))
    sc = scenarios.select(F.col("id").alias("_sid"), F.col("type").alias("scenario_type"),
                          F.col("level").alias("scenario_level"))
    graded = (exercises.select(F.col("id").alias("exercise_id"), "group_id", "attack_scenario_id")
              .join(grp, F.col("group_id") == F.col("_gid"), "left_semi")
              .join(grades_per_exercise(grades), "exercise_id", "inner"))
    per_group = (graded.groupBy("group_id", "attack_scenario_id")
                 .agg(F.sum("g_sum").alias("g_sum"), F.sum("g_n").alias("g_n"))
                 .join(sc, F.col("attack_scenario_id") == F.col("_sid"), "inner"))
    st = students.filter(F.col("group_id").isNotNull()).select(
        F.col("id").alias("student_id"), "first_name", "last_name", F.col("group_id").alias("_sgroup"))
    share = F.get(F.filter("_shares", lambda x: (x.group_id == F.col("group_id"))
                           & (x.attack_scenario_id == F.col("attack_scenario_id"))), F.lit(0))
    rows = (st.join(_bonus_shares(graded, bonuses), "student_id", "left")
            .join(per_group, F.col("_sgroup") == F.col("group_id"), "inner").withColumn("_share", share))

    def added(c: str) -> Column:
        return F.coalesce(F.col(f"_share.{c}"), F.lit(0))

    return rows.select("student_id", "attack_scenario_id", "first_name", "last_name", "scenario_type", "scenario_level",
                       (F.col("g_sum") + added("s")).alias("_S"), (F.col("g_n") + added("n")).alias("_N"), added("b").alias("_B"))


def student_scenario_final_grades(students: DataFrame, groups: DataFrame, exercises: DataFrame,
                                  scenarios: DataFrame, grades: DataFrame,
                                  bonuses: DataFrame) -> DataFrame:
    """Per (student, scenario): mean final grade, bonus total and their clamped sum.

    ``grades`` carry the derived final_grade; ``bonuses`` are stored bonuses
    (student_id, exercise_id, bonus_grade).  Unsorted; see ``sorted_by_name``.
    """
    parts = _scenario_grade_parts(students, groups, exercises, scenarios, grades, bonuses)
    s, n, b = F.col("_S"), F.col("_N"), F.col("_B")
    total = round_ratio_half_away(s + b * n, n)
    final_cents = F.when(n > 0, F.least(F.greatest(total, F.lit(0)), F.lit(2000))).otherwise(F.lit(0))
    return parts.select(
        "attack_scenario_id", "student_id", "first_name", "last_name", "scenario_type",
        "scenario_level",
        mean_grade_rounded(s, n).alias("scenario_grade"),
        from_cents(b, SUM_TYPE).alias("total_bonus"),
        from_cents(final_cents, GRADE_TYPE).alias("final_scenario_grade"))


def sorted_by_name(v1: DataFrame) -> DataFrame:
    return v1.orderBy("first_name", "last_name", "student_id", "attack_scenario_id")


def group_leaderboard(groups: DataFrame, exercises: DataFrame, grades: DataFrame) -> DataFrame:
    """Per group: grade rows over its exercises, rounded mean final grade, dense rank (nulls first)."""
    g = grades_per_exercise(grades)
    grp = groups.select(F.col("id").alias("group_id"))
    per_group = (exercises.select(F.col("id").alias("exercise_id"), "group_id")
                 .join(g, "exercise_id", "inner")
                 .groupBy("group_id")
                 .agg(F.sum("g_rows").alias("exercises_completed"),
                      F.sum("g_sum").alias("_S"), F.sum("g_n").alias("_N"))
                 .join(grp, "group_id", "inner"))
    board = per_group.select("group_id", F.col("exercises_completed").cast("bigint"),
                             mean_grade_rounded(F.col("_S"), F.col("_N")).alias("average_grade"))
    # Rounded means of grades in 0..20 take at most 2,001 values plus null.
    return dense_rank_bounded(board, "average_grade", "rank", max_values=2002)
