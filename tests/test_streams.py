"""Streams fed in several micro-batches end where the batch jobs do, and reruns add nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from labledger.model import RAW_SCHEMAS
from labledger.plans import jobs
from labledger.streaming.grades import scenario_grades_stream
from labledger.streaming.reports import accepted_reports, report_intake_stream
from tests.compare import diff, spark_rows
from tests.conftest import data_dir

STREAMS = {
    "grade_stream_finalization": "grade_finalization",
    "bonus_request_stream": "bonus_award",
    "reservation_request_stream": "reservation_admission",
    "leaderboard_stream": "group_leaderboard",
    "scenario_grades_stream": "student_scenario_final_grades",
}


@pytest.fixture(scope="module")
def split_folder(spark, tmp_path_factory):
    """The smallest tables rewritten as folders of four files that land one after another.

    Each file holds the next range of ids and is written after the previous
    one, so the file stream sees them in arrival (id) order.
    """
    source = data_dir("sf0.001")
    folder = str(tmp_path_factory.mktemp("split"))
    for table, schema in RAW_SCHEMAS.items():
        df = spark.read.schema(schema).parquet(f"{source}/{table}.parquet")
        key = schema.fields[0].name
        bounds = df.approxQuantile(key, [0.25, 0.5, 0.75], 0.0)
        edges = [None, *bounds, None]
        for k in range(4):
            part = df
            if edges[k] is not None:
                part = part.filter(F.col(key) > edges[k])
            if edges[k + 1] is not None:
                part = part.filter(F.col(key) <= edges[k + 1])
            part.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.fixture()
def small_batches(spark):
    spark.conf.set("labledger.stream.maxFilesPerTrigger", "1")
    yield
    spark.conf.unset("labledger.stream.maxFilesPerTrigger")


@pytest.mark.parametrize("stream, batch", list(STREAMS.items()))
def test_stream_ends_like_batch(spark, split_folder, scratch, small_batches, stream, batch):
    want = getattr(jobs, batch)(spark, split_folder)
    got = getattr(jobs, stream)(spark, split_folder, output=scratch)
    cols = want.columns
    only_stream, only_batch = diff(spark_rows(got, cols), spark_rows(want, cols))
    assert not only_stream and not only_batch, (only_stream, only_batch)
    again = getattr(jobs, stream)(spark, split_folder, output=scratch)
    assert again.count() == got.count()


def test_report_intake_matches_bulk_load_rules(spark, split_folder, scratch, small_batches):
    got = {r.id: (r.accepted, tuple(r.rules)) for r in
           jobs.report_intake_stream(spark, split_folder, output=scratch).collect()}
    quarantine = jobs.lab_bulk_load(spark, split_folder).filter(F.col("table_name") == "reports")
    rules = {}
    for r in quarantine.collect():
        rules.setdefault(r.row_id, set()).add(r.rule)
    for rid, (accepted, broken) in got.items():
        assert accepted == (rid not in rules)
        assert set(broken) == rules.get(rid, set())


def test_reports_are_stored_once_and_refused_ones_kept_apart(spark, tmp_path, small_batches):
    known = {t: spark.range(1, 4) for t in ("exercises", "students")}
    noon = dt.datetime(2025, 5, 5, 12)

    def report(key, exercise=1, student=1, content="x", moved=0, status="graded"):
        return key, exercise, student, content, noon + dt.timedelta(microseconds=moved), status

    def arrive(*rows):
        spark.createDataFrame(rows, RAW_SCHEMAS["reports"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/reports.parquet")
        found = report_intake_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out", known)
        return {r.id: tuple(r.rules) for r in found.collect() if r.accepted == (not r.rules)}

    first = arrive(report(1), report(1), report(2, content=""), report(3, exercise=9, status="Graded"), report(4, content=None), report(5))
    assert first == {1: (), 2: (), 3: ("check", "foreign_key"), 4: ("not_null",), 5: ()}
    # Report 1 comes again unchanged, 5 a microsecond later than before.
    second = arrive(report(1), report(5, moved=1), report(6, student=2))
    assert second == first | {5: ("unique",), 6: ()}
    assert sorted(r.id for r in accepted_reports(spark, f"{tmp_path}/out").collect()) == [1, 2, 6]
    assert sorted(r.id for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()) == [3, 4, 5]


def test_scenario_grades_follow_late_bonuses_and_rewrite_only_what_moved(spark, tmp_path, small_batches):
    """Two groups with an exercise each; the second batch resends a grade and brings a bonus for one student."""
    nine = dt.datetime(2025, 5, 5, 9)

    def rows(table, *values):
        return spark.createDataFrame(values, RAW_SCHEMAS[table])

    known = {
        "student_groups": rows("student_groups", (1, None), (2, None)),
        "students": rows("students", (1, "A", "A", None, 1), (2, "B", "B", None, 1), (3, "C", "C", None, 2)),
        "attack_scenarios": rows("attack_scenarios", (1, "beginner", "web", "x", "02:00:00", 1)),
        "exercises": rows("exercises", *((g, g, 1, None, nine, nine + dt.timedelta(hours=1)) for g in (1, 2))),
        "reports": spark.range(1, 3)}

    def arrive(grades, requests):
        for table, new in (("grades", grades), ("bonus_requests", requests)):
            rows(table, *new).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/{table}.parquet")
        found = scenario_grades_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out", known).collect()
        return {r.student_id: (float(r.scenario_grade), float(r.total_bonus), float(r.final_scenario_grade)) for r in found}

    ten, twelve = Decimal(10), Decimal(12)
    grades = [(1, 1, ten, 1, ten, None), (2, 2, twelve, 2, twelve, None)]
    first = arrive(grades, [(1, 3, 2, Decimal(0), nine)])
    assert first == {1: (10, 0, 10), 2: (10, 0, 10), 3: (12, 1, 13)}
    assert arrive(grades[:1], [(2, 1, 1, Decimal(2), nine)]) == first | {1: (10, 3, 13)}
    moved = spark.read.parquet(f"{tmp_path}/out/student_scenario_final_grades/batch=1")
    assert sorted(r.student_id for r in moved.collect()) == [1, 2]
