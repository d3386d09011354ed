"""Deletes carried through the stored tables by their declared delete actions.

The stored tables are the accepted entity tables plus the stored bonus table
(``bonus_grades``, accepted bonus requests keyed by request id) and the lab
reservation table (``lab_reservations``, admitted requests keyed by request
id).  A lab is only a number, so deleting a lab deletes the VMs and
reservations that name it.

Deleted keys are collected table by table in an order where every parent
comes before its children, each step a semi join of the child against the
parent's deleted keys.  A set-null action keeps the child and clears the
column.  A grade's report reference falls back to a default that names no
report, so a surviving grade that points at a deleted report blocks the whole
delete: nothing changes and the blocking grades are reported instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labledger.model import FOREIGN_KEYS, KEYS, ForeignKey
from labledger.operators.lookup import lookup

LABS = "labs"

DELETE_EDGES: tuple[ForeignKey, ...] = FOREIGN_KEYS + (
    ForeignKey("vms", "lab_id", LABS, "cascade"),
    ForeignKey("lab_reservations", "lab_id", LABS, "cascade"),
)

DELETE_ORDER: tuple[str, ...] = (
    LABS, "instructors", "student_groups", "students", "attack_scenarios", "cves",
    "attack_scenario_cves", "vms", "attack_scenario_vms", "lab_reservations", "exercises", "reports", "grades",
    "bonus_grades",
)

EFFECT_COLUMNS = ("table_name", "row_id", "row_id2", "effect", "column_name")


def _key(table: str) -> tuple[str, ...]:
    return KEYS.get(table, ("id",))


def _ids(df: DataFrame, table: str) -> DataFrame:
    return df.select(*_key(table))


class CascadeDelete:
    """Plans for deleting ``keys`` (one column, the key) from ``table`` of ``db``."""

    def __init__(self, db: Mapping[str, DataFrame], table: str, keys: DataFrame):
        self.db = db
        self.deleted: dict[str, DataFrame] = {}
        self.nulled: list[tuple[str, str, DataFrame]] = []
        first = keys.select(F.col(keys.columns[0]).alias(_key(table)[0])) if table != LABS \
            else keys.select(F.col(keys.columns[0]).alias("id"))
        for t in DELETE_ORDER:
            parts = [first] if t == table else []
            if t != LABS:
                for fk in DELETE_EDGES:
                    if fk.table == t and fk.on_delete == "cascade" and fk.parent in self.deleted:
                        parent = self.deleted[fk.parent].select(F.col("id").alias("_pid"))
                        hit = db[t].join(parent, db[t][fk.column] == parent["_pid"], "left_semi")
                        parts.append(_ids(hit, t))
            if parts:
                out = parts[0]
                for p in parts[1:]:
                    out = out.unionByName(p)
                self.deleted[t] = out.distinct()
        for fk in DELETE_EDGES:
            if fk.on_delete == "set_null" and fk.parent in self.deleted:
                parent = self.deleted[fk.parent].select(F.col("id").alias("_pid"))
                child = self.survivors(fk.table)
                hit = child.join(parent, child[fk.column] == parent["_pid"], "left_semi")
                self.nulled.append((fk.table, fk.column, _ids(hit, fk.table)))

    def survivors(self, table: str) -> DataFrame:
        rows = self.db[table]
        if table in self.deleted:
            rows = rows.join(self.deleted[table], list(_key(table)), "left_anti")
        return rows

    def blocking_grades(self) -> DataFrame:
        """Surviving grades whose report is deleted (ids)."""
        if "reports" not in self.deleted:
            return self.db["grades"].select("id").limit(0)
        gone = self.deleted["reports"].select(F.col("id").alias("_rid"))
        grades = self.survivors("grades")
        return grades.join(gone, grades["report_id"] == gone["_rid"], "left_semi").select("id")

    def _all_effects(self) -> DataFrame:
        """Every deleted, nulled and blocking row, computed once and checkpointed.

        The result is small next to the tables (only affected keys), and every
        later step (the report, the blocked check, the rewritten tables) reads
        it instead of re-deriving the cascade.
        """
        if getattr(self, "_effects", None) is not None:
            return self._effects
        frames = []
        for t, keys in self.deleted.items():
            if t == LABS:
                continue
            k = _key(t)
            frames.append(keys.select(F.lit(t).alias("table_name"), F.col(k[0]).alias("row_id"),
                                      (F.col(k[1]) if len(k) > 1 else F.lit(None)).cast("bigint").alias("row_id2"),
                                      F.lit("deleted").alias("effect"),
                                      F.lit(None).cast("string").alias("column_name")))
        for t, column, keys in self.nulled:
            frames.append(keys.select(F.lit(t).alias("table_name"), F.col("id").alias("row_id"),
                                      F.lit(None).cast("bigint").alias("row_id2"),
                                      F.lit("set_null").alias("effect"),
                                      F.lit(column).alias("column_name")))
        frames.append(self.blocking_grades().select(
            F.lit("grades").alias("table_name"), F.col("id").alias("row_id"),
            F.lit(None).cast("bigint").alias("row_id2"), F.lit("blocked").alias("effect"),
            F.lit(None).cast("string").alias("column_name")))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        self._effects = out.checkpoint()
        return self._effects

    def is_blocked(self) -> bool:
        return not self._all_effects().filter(F.col("effect") == "blocked").isEmpty()

    def effects(self) -> DataFrame:
        """Affected rows, or only the blocking grades when the delete is blocked."""
        everything = self._all_effects()
        blocked = everything.filter(F.col("effect") == "blocked")
        if self.is_blocked():
            return blocked
        return everything.filter(F.col("effect") != "blocked")

    def changed_tables(self) -> dict[str, DataFrame]:
        """The stored tables that the delete changes (survivors with set-null columns cleared).

        The affected keys are sent to the tables, whose rows with all their text stay where they are.
        """
        everything = self._all_effects()
        changed = {r.table_name for r in everything.select("table_name").distinct().collect()}
        out = {}
        for t, rows in self.db.items():
            if t not in changed:
                continue
            k = list(_key(t))
            gone = everything.filter((F.col("table_name") == t) & (F.col("effect") == "deleted"))
            gone = lookup(gone.select(*[F.col(c).alias(n) for c, n in zip(("row_id", "row_id2"), k)]))
            rows = rows.join(gone, k, "left_anti")
            for table, column, _ in self.nulled:
                if table != t:
                    continue
                hit = lookup(everything.filter((F.col("table_name") == t) & (F.col("column_name") == column))
                             .select(F.col("row_id").alias("_nid"), F.lit(True).alias("_hit")))
                rows = (rows.join(hit, rows["id"] == hit["_nid"], "left")
                        .withColumn(column, F.when(F.col("_hit"), F.lit(None))
                                    .otherwise(F.col(column)).cast(rows.schema[column].dataType))
                        .drop("_nid", "_hit"))
            out[t] = rows
        return out


def is_blank(col: F.Column) -> F.Column:
    """Empty, or only Unicode white space."""
    return col.rlike(r"(?U)^\s*$")


def delete_blank_reports(reports: DataFrame, grades: DataFrame) -> DataFrame:
    """Candidates (blank reports) with their blocking grades; all go only if none is blocked."""
    candidates = reports.filter(is_blank(F.col("content"))).select(F.col("id").alias("report_id"))
    per_report = grades.groupBy("report_id").agg(F.count(F.lit(1)).alias("_g"))
    counted = (candidates.join(per_report, "report_id", "left")
               .select("report_id", F.coalesce(F.col("_g"), F.lit(0)).cast("bigint").alias("blocking_grades")))
    total = counted.agg(F.sum("blocking_grades")).scalar()
    return counted.withColumn("deleted", F.coalesce(total, F.lit(0)) == 0)
