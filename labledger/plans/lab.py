"""One folder of lab tables and everything derived from it, built lazily.

``Lab`` wires the jobs together the way the nightly run does: the bulk load
yields the accepted tables, grades carry their derived final grade, bonus
requests are judged into the stored bonus table and reservation requests are
admitted into the lab reservation table.  Each attribute is a DataFrame plan
built on first use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.functions.rules import ACCEPTED
from labledger.model import RAW_SCHEMAS, RAW_TABLES
from labledger.plans import grading, reservations, views
from labledger.plans.load import BulkLoad
from labledger.sources.parts import create_table, read_table, update_rows
from labledger.sources.store import is_committed, shared_root, source_fingerprint, write_once, write_split
from labledger.sources.tables import RawTables, table_path


def stored_root(spark: SparkSession, root: str) -> str:
    """Folder of the tables derived from the raw tables in ``root``.

    It lives in the cluster's shared folder and is keyed by a fingerprint of
    the raw files, so every job over the same inputs reads the same validated
    tables, and changed inputs get a new folder.
    """
    paths = [table_path(root, t) for t in RAW_SCHEMAS]
    return f"{shared_root(spark)}/labledger/stored/{source_fingerprint(spark, paths)}"


class Lab:
    def __init__(self, spark: SparkSession, root: str,
                 accepted_tables: dict[str, DataFrame] | None = None,
                 store: str | None = None):
        """``accepted_tables`` (optional) are already validated tables, e.g. read back
        from a bulk load's output; they replace the in-plan validation.

        ``store`` (optional) is a folder where validated and derived tables are
        written once and read back: each table then scans its parents' written
        rows instead of re-running their validation, and later jobs reuse them.
        Without it every table is a pure plan over the raw tables.
        """
        self.spark = spark
        self.root = root
        self.raw = RawTables(spark, root)
        self.store = store
        self.load = BulkLoad(self.raw, store=store)
        self.given = accepted_tables or {}

    @classmethod
    def stored(cls, spark: SparkSession, root: str) -> "Lab":
        """A Lab whose derived tables live in the shared folder (see ``stored_root``)."""
        return cls(spark, root, store=stored_root(spark, root))

    def _keep(self, name: str, build) -> DataFrame:
        """The derived table ``name``: read when already written, else built and written."""
        if not self.store:
            return build()
        path = f"{self.store}/{name}"
        if is_committed(self.spark, path):
            return self.spark.read.parquet(path)
        return write_once(build(), path)

    def accepted(self, table: str, texts: bool = True) -> DataFrame:
        """The validated table; a job that needs no long texts of it says so by ``texts=False``."""
        if table in self.given:
            return self.given[table]
        self.load.prepare((table,), texts=texts)
        return self.load.accepted(table, texts)

    @cached_property
    def quarantine(self) -> DataFrame:
        """Rows the bulk load rejects, one per broken rule."""
        return self._keep("quarantine", self.load.all_quarantine)

    @cached_property
    def grades(self) -> DataFrame:
        """Accepted grades with their derived final grade."""
        return self.accepted("grades")

    @cached_property
    def timing(self) -> DataFrame:
        return grading.exercise_timing(self.accepted("exercises"), self.accepted("attack_scenarios"))

    @cached_property
    def awarded(self) -> DataFrame:
        """Every bonus request with its outcome.

        With a store, accepted requests are written as the stored bonus table, refused ones beside it.
        """
        def judge() -> DataFrame:
            return grading.award_bonus(self.raw["bonus_requests"], self.accepted("exercises"),
                                       self.accepted("attack_scenarios"), self.accepted("students"))
        if not self.store:
            return judge()
        stored, refused = f"{self.store}/bonus_grades", f"{self.store}/bonus_refusals"
        if not (is_committed(self.spark, stored) and is_committed(self.spark, refused)):
            write_split(judge(), {stored: grading.stored_bonuses,
                                  refused: lambda judged: judged.where(F.col("outcome") != ACCEPTED).drop("stored_bonus")})
        held = self.spark.read.parquet(stored).select(
            "id", "student_id", "exercise_id", F.lit(ACCEPTED).alias("outcome"), F.col("bonus_grade").alias("stored_bonus"))
        return held.unionByName(self.spark.read.parquet(refused), allowMissingColumns=True)

    @cached_property
    def bonuses(self) -> DataFrame:
        """The stored bonus table, keyed by request id."""
        awarded = self.awarded  # with a store, this writes the table
        return self.spark.read.parquet(f"{self.store}/bonus_grades") if self.store else grading.stored_bonuses(awarded)

    @cached_property
    def numbered_bonuses(self) -> DataFrame:
        """The stored bonus table with serial ids in arrival order."""
        return self._keep("numbered_bonuses", lambda: grading.number_bonuses(self.bonuses))

    @cached_property
    def finalized_grades(self) -> DataFrame:
        """Every distinct raw grade row with its derived final grade."""
        return self._keep("finalized_grades", lambda: grading.distinct_grades(self.raw["grades"]))

    @cached_property
    def admission(self) -> DataFrame:
        """Every reservation request with its outcome."""
        return self._keep("reservation_outcomes", lambda: reservations.reservation_admission(
            self.raw["reservation_requests"], self.accepted("instructors")))

    @cached_property
    def lab_reservations(self) -> DataFrame:
        """The stored lab reservation table: admitted requests, keyed by request id."""
        return self._keep("lab_reservations", lambda: reservations.admitted_reservations(
            self.raw["reservation_requests"], self.admission))

    def updated(self, table: str, rows: DataFrame, changes: DataFrame) -> DataFrame:
        """``rows`` stored as ``table`` and updated once by ``changes``, which name them by id."""
        root = f"{self.store}/{table}"
        create_table(rows, root)
        update_rows(changes, root, version=1)
        return read_table(self.spark, root)

    @cached_property
    def scenario_grades(self) -> DataFrame:
        """The per-student scenario grade view, unsorted."""
        return self._keep("student_scenario_final_grades", lambda: views.student_scenario_final_grades(
            self.accepted("students"), self.accepted("student_groups"), self.accepted("exercises"),
            self.accepted("attack_scenarios"), self.grades, self.bonuses))

    @cached_property
    def leaderboard(self) -> DataFrame:
        return views.group_leaderboard(self.accepted("student_groups"), self.accepted("exercises"),
                                       self.grades)

    @cached_property
    def vm_links(self) -> DataFrame:
        """Accepted links between scenarios and the VMs prepared for them."""
        return self.accepted("attack_scenario_vms")


def register_lab_views(lab: Lab) -> list[str]:
    """Expose the raw tables, the accepted tables and both views by name for Spark SQL.

    Raw tables keep their names; accepted ones are ``accepted_<table>``; the
    views are ``student_scenario_final_grades`` and ``group_leaderboard``.
    """
    from labledger.model import LOAD_ORDER
    names = []
    for t in RAW_TABLES:
        lab.raw[t].createOrReplaceTempView(t)
        names.append(t)
    for t in LOAD_ORDER:
        lab.accepted(t).createOrReplaceTempView(f"accepted_{t}")
        names.append(f"accepted_{t}")
    lab.scenario_grades.createOrReplaceTempView("student_scenario_final_grades")
    lab.leaderboard.createOrReplaceTempView("group_leaderboard")
    return names + ["student_scenario_final_grades", "group_leaderboard"]
