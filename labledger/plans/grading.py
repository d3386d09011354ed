"""Grading and the early-finish bonus rule as set-based jobs.

* grade finalization derives every final grade from its report and exercise
  grades, ignoring whatever value was typed in;
* the bonus rule judges each bonus request on its own: one point is added to
  the carried value when the exercise finished strictly before the scenario's
  needed time, and the request is refused otherwise;
* accepted requests become the stored bonus table, numbered in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labledger.functions.numeric import GRADE_TYPE, SUM_TYPE, final_grade
from labledger.functions.rules import (
    ACCEPTED,
    UNKNOWN_STUDENT,
    bonus_outcome,
    bonus_stored_value,
)
from labledger.functions.times import MICROS_PER_SECOND, micros_between, needed_seconds
from labledger.functions.numeric import floor_div
from labledger.operators.dedupe import merge_copies, split_repeated
from labledger.operators.lookup import lookup
from labledger.operators.ordered import number_in_order, running_max_before
from labledger.operators.validate import flag_missing_parent
from labledger.plans.views import group_leaderboard
from labledger.sources.store import is_committed, write_once

GRADE_COLUMNS = ("id", "exercise_id", "exercise_grade", "report_id", "report_grade", "final_grade")


def finalize_grades(grades: DataFrame) -> DataFrame:
    """Replace final_grade by 0.4 x report_grade + 0.6 x exercise_grade (exact, rounded)."""
    return grades.withColumn("final_grade", final_grade("report_grade", "exercise_grade"))


def distinct_grades(grades_raw: DataFrame) -> DataFrame:
    """Every distinct raw grade row, with its final grade derived."""
    return finalize_grades(grades_raw.dropDuplicates()).select(*GRADE_COLUMNS)


def exercise_timing(exercises: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per exercise: scenario, duration and needed time in seconds, and the early flag.

    The scenario catalogue is small and bounded, so the join is a broadcast
    hash join chosen by Spark's size estimate; skew on popular scenarios
    therefore never reaches a shuffle.
    """
    needed = scenarios.select(F.col("id").alias("_sid"),
                              needed_seconds("needed_time").alias("needed_seconds"))
    micros = micros_between("start_time", "end_time")
    return (exercises.join(needed, exercises["attack_scenario_id"] == needed["_sid"], "inner")
            .select(F.col("id").alias("exercise_id"), "attack_scenario_id", "group_id",
                    F.floor(micros / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("duration_seconds"),
                    "needed_seconds",
                    (micros < F.col("needed_seconds") * F.lit(MICROS_PER_SECOND)).alias("early")))


def judge_bonus_requests(requests: DataFrame, exercises: DataFrame, scenarios: DataFrame,
                         students: DataFrame) -> DataFrame:
    """Outcome of the bonus rule for each request row.

    Output: id, student_id, exercise_id, bonus_grade, outcome, stored_bonus.
    Requests are judged independently; nothing checks group membership.
    ``students`` must hold each id once, as the accepted table does.
    """
    known = students.select(F.col("id").alias("_stid"))
    rows = requests.join(known, requests["student_id"] == known["_stid"], "left")
    return _judge(rows.withColumn("_unknown", F.col("_stid").isNull()), exercises, scenarios)


def _judge(requests: DataFrame, exercises: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Judge requests whose column _unknown says that no such student is stored."""
    timing = exercise_timing(exercises, scenarios).select(
        F.col("exercise_id").alias("_eid"), "early")
    judged = requests.join(timing, requests["exercise_id"] == timing["_eid"], "left")
    rule = bonus_outcome(F.col("early"), F.col("bonus_grade"))
    outcome = F.when((rule == ACCEPTED) & F.col("_unknown"), F.lit(UNKNOWN_STUDENT)).otherwise(rule)
    return (judged.withColumn("outcome", outcome)
            .select("id", "student_id", "exercise_id", "bonus_grade", "outcome",
                    bonus_stored_value(F.col("outcome"), F.col("bonus_grade")).alias("stored_bonus")))


def award_bonus(requests_raw: DataFrame, exercises: DataFrame, scenarios: DataFrame,
                students: DataFrame) -> DataFrame:
    """One row per distinct request: id, student_id, exercise_id, outcome, stored_bonus.

    Copies and unknown students are found by their ids alone, so that whole requests are shuffled once, to their exercises.
    """
    requests = flag_missing_parent(merge_copies(requests_raw, ["id"]), "student_id", students.select("id"), "_orphan")
    unknown = F.col("_orphan") | F.col("student_id").isNull()
    return _judge(requests.withColumn("_unknown", unknown), exercises, scenarios).select(
        "id", "student_id", "exercise_id", "outcome", "stored_bonus")


def stored_bonuses(awarded: DataFrame) -> DataFrame:
    """The stored bonus table: accepted requests keyed by request id."""
    return awarded.filter(F.col("outcome") == ACCEPTED).select(
        "id", "student_id", "exercise_id", F.col("stored_bonus").alias("bonus_grade"))


def number_bonuses(stored: DataFrame) -> DataFrame:
    """Serial ids 1, 2, 3 ... in arrival (request id) order, with no gap or repeat."""
    numbered = number_in_order(stored, "id", "bonus_id")
    return numbered.select("bonus_id", F.col("id").alias("request_id"), "student_id",
                           "exercise_id", F.col("bonus_grade").cast(GRADE_TYPE))


def reapply_bonus(stored: DataFrame, exercises: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Update every stored bonus with its own value: the rule fires again on each row.

    A refused update leaves the row as it was.
    """
    timing = exercise_timing(exercises, scenarios).select(F.col("exercise_id").alias("_eid"), "early")
    j = stored.join(timing, stored["exercise_id"] == timing["_eid"], "left")
    outcome = bonus_outcome(F.col("early"), F.col("bonus_grade"))
    new = F.when(outcome == ACCEPTED, (F.col("bonus_grade") + F.lit(1)).cast(GRADE_TYPE)).otherwise(
        F.col("bonus_grade"))
    return j.select("id", F.col("bonus_grade").cast(GRADE_TYPE).alias("old_bonus"),
                    new.alias("new_bonus"), outcome.alias("outcome"))


def bonus_ledger(stored: DataFrame, students: DataFrame, exercises: DataFrame) -> DataFrame:
    """Per student: bonuses held, their sum, distinct exercises and those of their own group."""
    st = students.select(F.col("id").alias("_sid"), F.col("group_id").alias("_sgroup"))
    ex = exercises.select(F.col("id").alias("_eid"), F.col("group_id").alias("_egroup"))
    j = (stored.join(st, stored["student_id"] == st["_sid"], "left")
         .join(ex, stored["exercise_id"] == ex["_eid"], "left"))
    own = F.col("_sgroup").isNotNull() & (F.col("_sgroup") == F.col("_egroup"))
    return (j.groupBy("student_id")
            .agg(F.count(F.lit(1)).alias("bonuses"),
                 F.sum("bonus_grade").cast(SUM_TYPE).alias("bonus_sum"),
                 F.count_distinct("exercise_id").alias("exercises"),
                 F.count(F.when(own, F.lit(1))).alias("own_group")))


def late_bonus_requests(requests_raw: DataFrame) -> DataFrame:
    """Requests that arrived more than a day after a later-made request had arrived.

    Arrival order is id order.  The latest requested_at among lower ids is a
    running maximum computed range by range (no single-task window).
    """
    rows = requests_raw.select("id", "requested_at").dropDuplicates()
    with_prev = running_max_before(rows, "id", "requested_at", "_latest_before")
    lateness = micros_between(F.col("requested_at"), F.col("_latest_before"))
    return (with_prev.withColumn("_late", lateness)
            .filter(F.col("_late") > F.lit(86_400 * MICROS_PER_SECOND))
            .select("id", "requested_at",
                    floor_div(F.col("_late"), MICROS_PER_SECOND).alias("lateness_seconds")))


def append_early_bonuses(numbered: DataFrame, students: DataFrame, exercises: DataFrame, scenarios: DataFrame,
                         root: str) -> DataFrame:
    """Award one point to every member of a group for each exercise the group finished early.

    A student who holds a bonus on the exercise already gets no other.  ``numbered`` is the stored bonus table;
    it is written to ``root`` as one batch and the new bonuses, numbered on from its last number, as another.
    Returns the new bonuses.  A rerun finds them written and awards nothing twice.
    """
    spark, columns = numbered.sparkSession, ("student_id", "exercise_id", "bonus_grade", "bonus_id")
    stored, awarded = write_once(numbered.select(*columns), f"{root}/batch=requested"), f"{root}/batch=early"
    if is_committed(spark, awarded):
        return spark.read.parquet(awarded)
    early = exercise_timing(exercises, scenarios).filter("early").select("exercise_id", "group_id")
    earned = (students.select(F.col("id").alias("student_id"), "group_id").join(early, "group_id")
              .join(stored, ["student_id", "exercise_id"], "left_anti")
              .select("student_id", "exercise_id", F.lit(1).cast(GRADE_TYPE).alias("bonus_grade"),
                      F.xxhash64("student_id", "exercise_id").alias("_order")))
    last = stored.agg(F.max("bonus_id")).first()[0] or 0
    return write_once(number_in_order(earned, "_order", "bonus_id", last=last).select(*columns), awarded)


def graded_again(grades: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split grades into the stored ones and their corrections.

    Of several grades for one report and exercise the lowest id is the stored one.  The others correct it in the order
    of their ids, so the last one holds.  Corrections carry the stored grade's id and the values it takes,
    nulls included.  A grade without a report or exercise stands alone.

    Only grades whose report has several are compared, so the others stay where they are.
    """
    several, single = split_repeated(grades, ["report_id"])
    values = F.struct("exercise_grade", "report_grade", "final_grade")
    alone = F.when(F.col("report_id").isNull() | F.col("exercise_id").isNull(), F.col("id"))
    versions = several.groupBy("exercise_id", "report_id", alone.alias("_alone")).agg(
        F.min("id").alias("id"), F.max("id").alias("_last"), F.min_by(values, "id").alias("old"), F.max_by(values, "id").alias("new"))
    stored = versions.select("id", "exercise_id", "report_id", "old.*").select(*GRADE_COLUMNS)
    return single.select(*GRADE_COLUMNS).unionByName(stored), lookup(versions.filter("_last > id").select("id", "new.*"))


def leaderboard_moves(groups: DataFrame, exercises: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Average grade and rank of each group under two states of the same grade table."""
    old, new = (group_leaderboard(groups, exercises, grades).select(
        "group_id", F.col("exercises_completed").alias("grade_rows"), F.col("average_grade").alias(f"{name}_average"),
        F.col("rank").cast("bigint").alias(f"{name}_rank")) for name, grades in (("old", before), ("new", after)))
    return old.join(new.drop("grade_rows"), "group_id")
