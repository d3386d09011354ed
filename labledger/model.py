"""Declared model of the training-lab database: schemas, constraints and delete actions.

Everything here is plain data.  The validation operators, the bulk load, the
integrity checks and the referential deletes are all driven from these
declarations, so a change to a rule is made in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

GRADE = DecimalType(4, 2)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


# Raw tables as received.  Every column is read nullable: the required-column
# rules are checked as data, never enforced by the reader.
RAW_SCHEMAS: dict[str, StructType] = {
    "instructors": _schema(
        ("id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
        ("date_birth", DateType())),
    "student_groups": _schema(("id", LongType()), ("instructor_id", LongType())),
    "students": _schema(
        ("id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
        ("date_birth", DateType()), ("group_id", LongType())),
    "attack_scenarios": _schema(
        ("id", LongType()), ("level", StringType()), ("type", StringType()),
        ("description", StringType()), ("needed_time", StringType()),
        ("instructor_id", LongType())),
    "cves": _schema(("id", LongType()), ("reference", StringType()), ("name", StringType())),
    "attack_scenario_cves": _schema(("id_attack_scenario", LongType()), ("id_cve", LongType())),
    "vms": _schema(("id", LongType()), ("ip", StringType()), ("lab_id", LongType())),
    "attack_scenario_vms": _schema(("id_attack_scenario", LongType()), ("id_vm", LongType())),
    "exercises": _schema(
        ("id", LongType()), ("group_id", LongType()), ("attack_scenario_id", LongType()),
        ("vm_id", LongType()), ("start_time", TimestampNTZType()), ("end_time", TimestampNTZType())),
    "reports": _schema(
        ("id", LongType()), ("exercise_id", LongType()), ("submitted_by", LongType()),
        ("content", StringType()), ("submitted_at", TimestampNTZType()), ("status", StringType())),
    "grades": _schema(
        ("id", LongType()), ("exercise_id", LongType()), ("exercise_grade", GRADE),
        ("report_id", LongType()), ("report_grade", GRADE), ("final_grade", GRADE)),
    "bonus_requests": _schema(
        ("id", LongType()), ("student_id", LongType()), ("exercise_id", LongType()),
        ("bonus_grade", GRADE), ("requested_at", TimestampNTZType())),
    "reservation_requests": _schema(
        ("id", LongType()), ("lab_id", LongType()), ("instructor_id", LongType()),
        ("start_time", TimestampNTZType()), ("end_time", TimestampNTZType()),
        ("requested_at", TimestampNTZType())),
}

# Tables that the checks over raw rows cover.  The links to prepared VMs come from the
# machine rooms and not with the lab's records; they are only validated when they are used.
RAW_TABLES: tuple[str, ...] = tuple(t for t in RAW_SCHEMAS if t != "attack_scenario_vms")

# Long texts, which make up most of their table and are needed by few jobs.
LONG_TEXTS: dict[str, tuple[str, ...]] = {"reports": ("content",)}

# The ten entity tables of the bulk load, in a valid load order (parents first).
LOAD_ORDER: tuple[str, ...] = (
    "instructors", "student_groups", "students", "attack_scenarios", "cves",
    "attack_scenario_cves", "vms", "exercises", "reports", "grades",
)

# Key columns.  The link tables have composite keys; every other table is keyed by id.
KEYS: dict[str, tuple[str, ...]] = {t: ("id",) for t in RAW_SCHEMAS}
KEYS["attack_scenario_cves"] = ("id_attack_scenario", "id_cve")
KEYS["attack_scenario_vms"] = ("id_attack_scenario", "id_vm")

# Columns that may be null.  Every other column is required.
OPTIONAL: dict[str, frozenset[str]] = {
    "instructors": frozenset({"date_birth"}),
    "student_groups": frozenset({"instructor_id"}),
    "students": frozenset({"group_id"}),
    "attack_scenarios": frozenset(),
    "cves": frozenset(),
    "attack_scenario_cves": frozenset(),
    "vms": frozenset({"lab_id"}),
    "attack_scenario_vms": frozenset(),
    "exercises": frozenset({"group_id", "vm_id"}),
    "reports": frozenset(),
    "grades": frozenset({"report_grade", "final_grade"}),
    "bonus_requests": frozenset(),
    "reservation_requests": frozenset({"lab_id", "instructor_id"}),
}


def required_columns(table: str) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[table].fields if f.name not in OPTIONAL[table]]


# Declared character limits of the varchar columns.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "instructors": {"first_name": 32, "last_name": 32},
    "students": {"first_name": 32, "last_name": 32},
    "cves": {"reference": 32, "name": 32},
    "vms": {"ip": 45},
}

# Declared labels of the two enumerations, in declaration order.
LEVELS: tuple[str, ...] = ("advanced", "intermediate", "beginner")
SCENARIO_TYPES: tuple[str, ...] = (
    "web", "network", "privilege_escalation", "active_directory", "password", "crypto", "forensics")
ENUMS: dict[str, dict[str, tuple[str, ...]]] = {
    "attack_scenarios": {"level": LEVELS, "type": SCENARIO_TYPES},
}

# Declared defaults, applied to columns a batch of incoming rows omits.
DEFAULTS: dict[str, dict[str, object]] = {
    "bonus_requests": {"bonus_grade": "0.00"},
    "reports": {"status": "submitted"},
    "grades": {"exercise_grade": "0.00", "report_grade": "0.00"},
}

# Allowed report states.
REPORT_STATUSES: tuple[str, ...] = ("submitted", "under_review", "graded")

# Columns whose values must be unique across a table, besides the key.
UNIQUE_COLUMNS: dict[str, tuple[str, ...]] = {
    "cves": ("reference", "name"),
    "vms": ("ip",),
}

# Bounds of stored grades and bonuses.
GRADE_MIN, GRADE_MAX = 0, 20
BONUS_MIN, BONUS_MAX = -5, 5


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    on_delete: str  # "cascade", "set_null" or "set_default"


# Foreign keys between the stored tables.  Lab ids name no stored table and are
# never checked.  bonus_grades and lab_reservations are the stored forms of
# accepted bonus and reservation requests.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("student_groups", "instructor_id", "instructors", "set_null"),
    ForeignKey("students", "group_id", "student_groups", "set_null"),
    ForeignKey("attack_scenarios", "instructor_id", "instructors", "cascade"),
    ForeignKey("attack_scenario_cves", "id_attack_scenario", "attack_scenarios", "cascade"),
    ForeignKey("attack_scenario_cves", "id_cve", "cves", "cascade"),
    ForeignKey("attack_scenario_vms", "id_attack_scenario", "attack_scenarios", "cascade"),
    ForeignKey("attack_scenario_vms", "id_vm", "vms", "cascade"),
    ForeignKey("exercises", "group_id", "student_groups", "set_null"),
    ForeignKey("exercises", "attack_scenario_id", "attack_scenarios", "cascade"),
    ForeignKey("exercises", "vm_id", "vms", "set_null"),
    ForeignKey("reports", "exercise_id", "exercises", "cascade"),
    ForeignKey("reports", "submitted_by", "students", "cascade"),
    ForeignKey("grades", "exercise_id", "exercises", "cascade"),
    ForeignKey("grades", "report_id", "reports", "set_default"),
    ForeignKey("bonus_grades", "student_id", "students", "cascade"),
    ForeignKey("bonus_grades", "exercise_id", "exercises", "cascade"),
    ForeignKey("lab_reservations", "instructor_id", "instructors", "cascade"),
)


def load_foreign_keys(table: str) -> list[ForeignKey]:
    """Foreign keys checked when ``table`` is bulk loaded (parents load earlier)."""
    return [fk for fk in FOREIGN_KEYS if fk.table == table]


# Foreign keys of the raw tables checked against the raw parents, request tables included.
RAW_FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("student_groups", "instructor_id", "instructors", "set_null"),
    ForeignKey("attack_scenarios", "instructor_id", "instructors", "cascade"),
    ForeignKey("reservation_requests", "instructor_id", "instructors", "cascade"),
    ForeignKey("students", "group_id", "student_groups", "set_null"),
    ForeignKey("exercises", "group_id", "student_groups", "set_null"),
    ForeignKey("attack_scenario_cves", "id_attack_scenario", "attack_scenarios", "cascade"),
    ForeignKey("exercises", "attack_scenario_id", "attack_scenarios", "cascade"),
    ForeignKey("attack_scenario_cves", "id_cve", "cves", "cascade"),
    ForeignKey("exercises", "vm_id", "vms", "set_null"),
    ForeignKey("reports", "exercise_id", "exercises", "cascade"),
    ForeignKey("grades", "exercise_id", "exercises", "cascade"),
    ForeignKey("bonus_requests", "exercise_id", "exercises", "cascade"),
    ForeignKey("reports", "submitted_by", "students", "cascade"),
    ForeignKey("bonus_requests", "student_id", "students", "cascade"),
    ForeignKey("grades", "report_id", "reports", "set_default"),
)


@dataclass(frozen=True)
class TableLayout:
    """Lookup keys a written table is clustered by, and an optional folder split."""
    sort_keys: tuple[str, ...]
    partition_by: tuple[str, ...] = field(default_factory=tuple)


# File layouts that serve the frequent lookups: the level filter, the
# instructor, group/scenario, grade and vulnerability joins.
LAYOUTS: dict[str, TableLayout] = {
    "attack_scenarios": TableLayout(("level",), ("level",)),
    "student_groups": TableLayout(("instructor_id",)),
    "exercises": TableLayout(("group_id", "attack_scenario_id")),
    "grades": TableLayout(("exercise_id", "final_grade")),
    "attack_scenario_cves": TableLayout(("id_cve", "id_attack_scenario")),
}
