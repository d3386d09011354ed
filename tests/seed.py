"""A small invented lab whose reports can be worked out by hand, written as raw tables.

Three groups attempt four scenarios in six exercises.  Everything here, people and
grades included, is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from labledger.model import RAW_SCHEMAS

BORN = dt.date(2001, 5, 17)
#: exercise: (group, scenario, VM, start, minutes, report's author, exercise grade, report grade)
ATTEMPTS = {
    1: (1, 1, 1, "2025-03-03 09:00", 70, 1, 15, 10),   # early; final grade 13
    2: (2, 1, 2, "2025-03-04 09:00", 90, 3, 10, 20),   # exactly on time; 14
    3: (1, 3, 3, "2025-03-05 13:00", 100, 2, 20, 10),  # early; 16
    4: (2, 3, 3, "2025-03-06 13:00", 150, 4, 5, 10),   # late; 7
    5: (3, 2, 4, "2025-03-07 10:00", 50, 7, 10, 15),   # early; 12
    6: (3, 4, 1, "2025-03-10 10:00", 40, 5, 20, 20),   # early; 20
}


def _t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def seed_rows() -> dict[str, list[tuple]]:
    ends = {n: _t(a[3]) + dt.timedelta(minutes=a[4]) for n, a in ATTEMPTS.items()}
    group_of = {1: 1, 2: 1, 3: 2, 4: 2, 5: 3, 6: 3, 7: 3}
    return {
        "instructors": [(i, f"Guide{i}", "Marsh", BORN) for i in (1, 2, 3)],
        "student_groups": [(1, 1), (2, 1), (3, 2)],
        "students": [(i, f"Pupil{i}", "Reed", BORN, g) for i, g in group_of.items()],
        "attack_scenarios": [(1, "beginner", "web", "Form.", "01:30:00", 1), (2, "intermediate", "network", "Port.", "01:00", 1),
                             (3, "advanced", "crypto", "Key.", "02:00:00", 2), (4, "advanced", "web", "Cookie.", "00:45:00", 3)],
        "cves": [(i, f"REF-{i}", f"Flaw {i}") for i in (1, 2, 3)],
        "attack_scenario_cves": [(1, 1), (2, 1), (3, 2), (4, 3)],
        "vms": [(1, "10.1.0.1", 1), (2, "10.1.0.2", 1), (3, "10.2.0.1", 2), (4, "10.3.0.1", 3)],
        "attack_scenario_vms": [(1, 1), (1, 1), (2, 1), (4, 1), (2, 2), (3, 4), (1, 99), (99, 3)],
        "exercises": [(n, a[0], a[1], a[2], _t(a[3]), ends[n]) for n, a in ATTEMPTS.items()],
        "reports": [(n, n, a[5], f"Findings {n}.", ends[n] + dt.timedelta(hours=1), "graded") for n, a in ATTEMPTS.items()],
        "grades": [(n, n, Decimal(a[6]), n, Decimal(a[7]), None) for n, a in ATTEMPTS.items()],
        "bonus_requests": [(k, student, exercise, Decimal(0), _t("2025-03-12 08:00"))
                           for k, (student, exercise) in enumerate([(1, 1), (3, 2), (2, 3), (5, 6)], start=1)],
        "reservation_requests": [(k, lab, instructor, _t(start), _t(start) + dt.timedelta(hours=2), _t("2025-02-01 08:00"))
                                 for k, (lab, instructor, start) in enumerate(
                                     [(1, 1, "2025-03-03 09:00"), (2, 2, "2025-03-05 13:00"), (1, 3, "2025-03-10 09:00")], 1)],
    }


def write_tables(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write each table's rows as ``<folder>/<table>.parquet`` under its declared schema."""
    for table, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(rows.get(table, []), schema).coalesce(1).write.parquet(
            f"{folder}/{table}.parquet")
    return folder
