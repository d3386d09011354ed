"""Everything stored about single students, found without reading whole tables.

The tables are written once more in the order of the student a row is about.  Parquet
keeps the lowest and highest student of every part of a file, so a lookup by student
skips all parts but those that hold the student's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.functions.numeric import GRADE_TYPE
from labledger.sources.store import write_once

STUDENT = "about_student"


def write_by_student(students: DataFrame, reports: DataFrame, grades: DataFrame, bonuses: DataFrame, root: str) -> None:
    """Write the four tables under ``root``, ordered by their new column ``about_student``.

    A grade is about the student who submitted its report.  The rows of a student with very many of them are
    spread over several files, because rows are ordered by their id too.
    """
    authors = reports.select(F.col("id").alias("report_id"), F.col("submitted_by").alias(STUDENT))
    tables = {"students": students.withColumn(STUDENT, F.col("id")),
              "reports": reports.withColumn(STUDENT, F.col("submitted_by")),
              "grades": grades.join(authors, "report_id", "left"),
              "bonus_grades": bonuses.withColumn(STUDENT, F.col("student_id"))}
    for name, rows in tables.items():
        write_once(rows.repartitionByRange(STUDENT, "id"), f"{root}/{name}", sort_within=[STUDENT, "id"])


def student_records(spark: SparkSession, root: str, students: Sequence[int]) -> DataFrame:
    """One row for each stored row about one of ``students``, from the tables of ``write_by_student``."""
    none = F.lit(None)
    parts = {"students": (none, none, F.concat("first_name", F.lit(" "), "last_name")),
             "reports": (F.col("exercise_id"), none, F.col("content")),
             "grades": (F.col("exercise_id"), F.col("final_grade"), none),
             "bonus_grades": (F.col("exercise_id"), F.col("bonus_grade"), none)}
    found = None
    for name, (exercise, points, text) in parts.items():
        rows = spark.read.parquet(f"{root}/{name}").where(F.col(STUDENT).isin(*students)).select(
            F.col(STUDENT).cast("bigint").alias("student_id"), F.lit(name).alias("table_name"), F.col("id").cast("bigint").alias("row_id"),
            exercise.cast("bigint").alias("exercise_id"), points.cast(GRADE_TYPE).alias("points"), text.cast("string").alias("text"))
        found = rows if found is None else found.unionByName(rows)
    return found
