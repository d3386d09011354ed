"""Jobs without reference SQL: their written tables and their results against exact versions."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from labledger.model import FOREIGN_KEYS, LAYOUTS, LOAD_ORDER
from labledger.plans import jobs
from labledger.plans.lab import Lab
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_incremental_append_is_repeatable(spark, folder, scratch):
    first = {(r.table_name, r.row_id): r.outcome
             for r in jobs.incremental_exercise_append(spark, folder, output=scratch).collect()}
    stored = spark.read.parquet(f"{scratch}/stored/exercises")
    before = stored.count()
    again = {(r.table_name, r.row_id): r.outcome
             for r in jobs.incremental_exercise_append(spark, folder, output=scratch).collect()}
    assert again == first
    assert spark.read.parquet(f"{scratch}/stored/exercises").count() == before
    assert stored.select("id").distinct().count() == before
    assert {"duplicate", "appended", "rejected"} >= set(first.values())


def test_clustered_tables_hold_the_input_rows(spark, folder, scratch):
    counts = {r.table_name: r.rows for r in jobs.write_clustered_tables(spark, folder, output=scratch).collect()}
    lab = Lab.stored(spark, folder)
    for table in LAYOUTS:
        written = spark.read.parquet(f"{scratch}/{table}").select(*lab.accepted(table).columns)
        assert counts[table] == lab.accepted(table).count()
        assert written.exceptAll(lab.accepted(table)).count() == 0
    levels = {p.name for p in __import__("pathlib").Path(f"{scratch}/attack_scenarios").iterdir()
              if p.name.startswith("level=")}
    assert levels == {f"level={v}" for v in ("advanced", "intermediate", "beginner")}


def test_cascade_leaves_no_orphans(spark, folder, scratch):
    effects = jobs.run_delete(spark, folder, "instructors", 1, "t", output=scratch)
    if effects.filter(F.col("effect") == "blocked").count():
        pytest.skip("the delete is blocked on this data")
    lab = Lab.stored(spark, folder)
    tables = {t: spark.read.parquet(f"{scratch}/{t}") if Path(f"{scratch}/{t}").exists() else lab.accepted(t)
              for t in (*LOAD_ORDER, "attack_scenario_vms")}
    changed = {r.table_name for r in effects.select("table_name").distinct().collect()}
    assert {p.name for p in Path(scratch).iterdir() if not p.name.startswith("_")} == changed
    assert tables["instructors"].filter(F.col("id") == 1).count() == 0
    for fk in FOREIGN_KEYS:
        if fk.table not in tables or fk.parent not in tables:
            continue
        child, parent = tables[fk.table], tables[fk.parent].select(F.col("id").alias("_p"))
        orphans = child.filter(F.col(fk.column).isNotNull()).join(
            parent, F.col(fk.column) == F.col("_p"), "left_anti")
        assert orphans.count() == 0, (fk.table, fk.column)


def test_nightly_counts_match_the_jobs(spark, folder, scratch):
    counts = {r.name: r.rows for r in jobs.lab_nightly_refresh(spark, folder, output=scratch).collect()}
    assert counts["group_leaderboard"] == jobs.group_leaderboard(spark, folder).count()
    assert counts["student_scenario_final_grades"] == jobs.student_scenario_final_grades(spark, folder).count()
    assert counts["bonus_grades"] == jobs.bonus_grades_numbering(spark, folder).count()
    assert counts["quarantine"] == jobs.lab_bulk_load(spark, folder).count()
    assert counts["top_advanced_students"] <= 5


def _rank_ok(values, got, q, tolerance=0.01):
    values = sorted(values)
    n = len(values)
    exact_rank = math.ceil(q * n)
    slack = max(1, int(tolerance * n))
    ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
    return any(abs(r - exact_rank) <= slack for r in ranks)


def test_approximate_quantiles_within_rank_error(spark):
    path = data_dir("odd")
    lab = Lab.stored(spark, path)
    values = {}
    for r in lab.scenario_grades.select("attack_scenario_id", "final_scenario_grade").collect():
        values.setdefault(r.attack_scenario_id, []).append(float(r.final_scenario_grade))
    for r in jobs.approx_scenario_grade_quantiles(spark, path).collect():
        assert r.results == len(values[r.attack_scenario_id])
        assert _rank_ok(values[r.attack_scenario_id], r.p50_grade, 0.5)
        assert _rank_ok(values[r.attack_scenario_id], r.p90_grade, 0.9)


def test_approximate_distinct_authors_within_five_percent(spark):
    path = data_dir("odd")
    lab = Lab.stored(spark, path)
    ex = lab.accepted("exercises").select(F.col("id").alias("_e"), "attack_scenario_id")
    exact = {r.attack_scenario_id: r.n for r in lab.accepted("reports")
             .join(ex, F.col("exercise_id") == F.col("_e"))
             .groupBy("attack_scenario_id").agg(F.count_distinct("submitted_by").alias("n")).collect()}
    for r in jobs.approx_distinct_report_authors(spark, path).collect():
        assert abs(r.authors - exact[r.attack_scenario_id]) <= 0.05 * exact[r.attack_scenario_id]
