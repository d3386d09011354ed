"""Entry points: each job takes a SparkSession and the folder of raw lab tables.

Every function returns the job's result as a DataFrame over the whole tables
of that folder.  Jobs whose purpose includes writing tables write them under
``output`` (default: a folder per job under ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.functions.numeric import SUM_TYPE, GRADE_TYPE
from labledger.plans import grading, reports, reservations, usage, views
from labledger.plans.lab import Lab


# Views -----------------------------------------------------------------------

def student_scenario_final_grades(spark: SparkSession, path: str) -> DataFrame:
    """Per student and scenario: mean grade, bonus total, clamped final; sorted by name."""
    return views.sorted_by_name(Lab.stored(spark, path).scenario_grades)


def group_leaderboard(spark: SparkSession, path: str) -> DataFrame:
    """Per group: grade rows, rounded mean final grade and dense rank."""
    return Lab.stored(spark, path).leaderboard


# Reports over the views --------------------------------------------------------

def top_advanced_students(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_students(Lab.stored(spark, path).scenario_grades, "advanced", 5)


def top_students_by_level(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_students_by_level(Lab.stored(spark, path).scenario_grades, 5)


def hard_scenario_masters(spark: SparkSession, path: str) -> DataFrame:
    return reports.hard_scenario_masters(Lab.stored(spark, path).scenario_grades)


def level_grade_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.level_grade_summary(Lab.stored(spark, path).scenario_grades)


def approx_scenario_grade_quantiles(spark: SparkSession, path: str) -> DataFrame:
    from labledger.plans import approx
    return approx.scenario_grade_quantiles(Lab.stored(spark, path).scenario_grades)


# Reports over the accepted tables ------------------------------------------------

def above_average_groups(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reports.above_average_groups(lab.accepted("instructors"), lab.accepted("student_groups"),
                                        lab.accepted("exercises"), lab.grades)


def students_completing_all(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reports.students_completing_all(lab.accepted("students"), lab.accepted("student_groups"),
                                           lab.accepted("exercises"), lab.accepted("attack_scenarios"))


def scenarios_by_type(spark: SparkSession, path: str) -> DataFrame:
    return reports.scenarios_by_type(Lab.stored(spark, path).accepted("attack_scenarios"))


def scenarios_by_level(spark: SparkSession, path: str) -> DataFrame:
    return reports.scenarios_by_level(Lab.stored(spark, path).accepted("attack_scenarios"))


def most_used_cves(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reports.most_used_cves(lab.accepted("cves"), lab.accepted("attack_scenario_cves"),
                                  lab.accepted("attack_scenarios"), lab.accepted("exercises"),
                                  lab.grades)


def vm_scenario_counts(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reports.vm_scenario_counts(lab.accepted("vms"), lab.vm_links)


def exercise_early_flags(spark: SparkSession, path: str) -> DataFrame:
    return reports.exercise_early_flags(Lab.stored(spark, path).timing)


def early_finish_rates(spark: SparkSession, path: str) -> DataFrame:
    return reports.early_finish_rates(Lab.stored(spark, path).timing)


def instructor_overview(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reports.instructor_overview(lab.accepted("instructors"), lab.accepted("student_groups"),
                                       lab.accepted("attack_scenarios"), lab.lab_reservations)


def report_turnaround(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reports.report_turnaround(lab.accepted("reports", texts=False), lab.accepted("exercises"))


def group_scenario_coverage(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reports.group_scenario_coverage(lab.accepted("exercises"), lab.accepted("attack_scenarios"))


def cve_group_exposure(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reports.cve_group_exposure(lab.accepted("cves"), lab.accepted("attack_scenario_cves"),
                                      lab.accepted("exercises"))


def foreign_group_submissions(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reports.foreign_group_submissions(lab.accepted("students"), lab.accepted("exercises"),
                                             lab.accepted("reports", texts=False), lab.raw["bonus_requests"])


def status_grade_mismatch(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reports.status_grade_mismatch(lab.accepted("reports", texts=False), lab.grades)


def multi_report_exercises(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reports.multi_report_exercises(lab.accepted("exercises"), lab.accepted("reports", texts=False), lab.grades)


def student_transcript(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reports.student_transcript(lab.accepted("students"), lab.accepted("exercises"),
                                      lab.accepted("reports", texts=False), lab.grades, lab.bonuses)


def vm_exercise_load(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reports.vm_exercise_load(lab.accepted("vms"), lab.accepted("exercises"))


def final_grade_histogram(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reports.final_grade_histogram(lab.grades, lab.accepted("exercises"))


def group_monthly_progress(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reports.group_monthly_progress(lab.accepted("exercises"), lab.grades)


def copied_reports(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reports.copied_reports(lab.accepted("reports"), lab.accepted("exercises"))


def instructor_grading_load(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reports.instructor_grading_load(lab.accepted("instructors"), lab.accepted("student_groups"),
                                           lab.accepted("exercises"), lab.grades)


def vm_peak_concurrency(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return usage.vm_peak_concurrency(lab.accepted("vms"), lab.accepted("exercises"))


def prepared_vm_assignment(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return usage.prepared_vm_assignment(lab.accepted("exercises"), lab.vm_links)


def comparable_grades(spark: SparkSession, path: str) -> DataFrame:
    from labledger.plans import comparison
    lab = Lab.stored(spark, path)
    return comparison.comparable_grades(lab.accepted("exercises"), lab.grades)


def student_record_lookup(spark: SparkSession, path: str, output: str | None = None,
                          students: tuple[int, ...] = (5, 12)) -> DataFrame:
    """Every stored row about ``students``, from tables written in the order of students."""
    from labledger.plans import records
    lab, out = Lab.stored(spark, path), _out(spark, "student_record_lookup", path, output)
    records.write_by_student(lab.accepted("students"), lab.accepted("reports"), lab.grades, lab.bonuses, out)
    return records.student_records(spark, out, students)


# Grading and bonuses ----------------------------------------------------------------

def grade_finalization(spark: SparkSession, path: str) -> DataFrame:
    """Every distinct raw grade row with its final grade derived."""
    return Lab.stored(spark, path).finalized_grades


def bonus_award(spark: SparkSession, path: str) -> DataFrame:
    return Lab.stored(spark, path).awarded


def bonus_outcome_summary(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reports.bonus_outcome_summary(lab.awarded, lab.accepted("exercises"))


def bonus_grades_numbering(spark: SparkSession, path: str) -> DataFrame:
    return Lab.stored(spark, path).numbered_bonuses


def bonus_update_reapply(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    outcome = grading.reapply_bonus(lab.bonuses, lab.accepted("exercises"), lab.accepted("attack_scenarios"))
    changed = outcome.filter(F.col("new_bonus") != F.col("old_bonus")).select("id", F.col("new_bonus").alias("bonus_grade"))
    lab.updated("bonus_grades_reapplied", lab.bonuses, changed)
    return outcome


def bonus_ledger(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return grading.bonus_ledger(lab.bonuses, lab.accepted("students"), lab.accepted("exercises"))


def automatic_bonus_award(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Bonuses for members of early groups who asked for none, added to the stored bonuses."""
    lab, out = Lab.stored(spark, path), _out(spark, "automatic_bonus_award", path, output)
    return grading.append_early_bonuses(lab.numbered_bonuses, lab.accepted("students"), lab.accepted("exercises"),
                                        lab.accepted("attack_scenarios"), out)


def grade_correction_update(spark: SparkSession, path: str) -> DataFrame:
    """The leaderboard before and after later grades of a report correct its stored grade."""
    lab = Lab.stored(spark, path)
    stored, corrections = grading.graded_again(lab.grades)
    corrected = lab.updated("grades_corrected", stored, corrections)
    return grading.leaderboard_moves(lab.accepted("student_groups"), lab.accepted("exercises"), stored, corrected)


# Reservations -------------------------------------------------------------------------

def reservation_conflicts(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reservations.reservation_conflicts(lab.raw["reservation_requests"], lab.accepted("instructors"))


def reservation_admission(spark: SparkSession, path: str) -> DataFrame:
    """Outcome of every request; admitted ones are written as the lab reservation table."""
    lab = Lab.stored(spark, path)
    lab.lab_reservations  # written on first use
    return lab.admission


def reservation_overlap_islands(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reservations.reservation_overlap_islands(lab.raw["reservation_requests"],
                                                    lab.accepted("instructors"))


def reservation_overlap_pairs(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return reservations.reservation_overlap_pairs(lab.raw["reservation_requests"],
                                                  lab.accepted("instructors"))


def lab_utilization(spark: SparkSession, path: str) -> DataFrame:
    return reservations.lab_utilization(Lab.stored(spark, path).lab_reservations)


def reservation_usage(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    return usage.reservation_usage(lab.lab_reservations, lab.accepted("vms"), lab.accepted("exercises"))


def lab_hourly_occupancy(spark: SparkSession, path: str) -> DataFrame:
    """Labs without any reservation have rows too, if a raw VM row names them."""
    lab = Lab.stored(spark, path)
    return usage.lab_hourly_occupancy(lab.lab_reservations, lab.raw["vms"])


def reservation_alternatives(spark: SparkSession, path: str) -> DataFrame:
    """The next free time for every request that was refused for overlap."""
    lab = Lab.stored(spark, path)
    refused = lab.admission.filter(F.col("outcome") == reservations.OVERLAP).select("id")
    return reservations.reservation_alternatives(lab.raw["reservation_requests"].join(refused, "id", "left_semi"),
                                                 lab.lab_reservations)


def reservation_extension_update(spark: SparkSession, path: str) -> DataFrame:
    lab = Lab.stored(spark, path)
    outcome = reservations.extend_reservations(lab.lab_reservations)
    lab.updated("lab_reservations_extended", lab.lab_reservations,
                outcome.filter(F.col("outcome") == "accepted").select("id", "end_time"))
    return outcome


# Loading, checks and merges ----------------------------------------------------------

def _inputs(spark: SparkSession, path: str) -> str:
    from labledger.model import RAW_SCHEMAS
    from labledger.sources.store import source_fingerprint
    from labledger.sources.tables import table_path
    return source_fingerprint(spark, [table_path(path, t) for t in RAW_SCHEMAS])


def _out(spark: SparkSession, job: str, path: str, output: str | None) -> str:
    """Output folder of a job that writes its tables anew whenever its inputs change."""
    from labledger.sources.store import output_root
    return output or output_root(spark, job, path, _inputs(spark, path))


def _kept_out(spark: SparkSession, job: str, path: str, output: str | None) -> str:
    """Output folder of a job that adds to what it stored before."""
    from labledger.sources.store import output_root
    return output or output_root(spark, job, path)


def run_bulk_load(spark: SparkSession, path: str, output: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Validate the entity tables in load order and write accepted tables and quarantine.

    Each accepted table is written before its children are validated, so their
    foreign keys are checked against the written rows.  Returns the written
    accepted tables and quarantine, read back.
    """
    from labledger.model import LOAD_ORDER
    from labledger.plans.load import BulkLoad
    from labledger.sources.store import is_committed, write_once
    from labledger.sources.tables import RawTables

    load = BulkLoad(RawTables(spark, path), store=output)
    load.prepare()
    accepted = {t: load.accepted(t) for t in LOAD_ORDER}
    qpath = f"{output}/quarantine"
    if is_committed(spark, qpath):
        return accepted, spark.read.parquet(qpath)
    return accepted, write_once(load.all_quarantine(), qpath)


def lab_bulk_load(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Quarantine rows of the bulk load; accepted tables and quarantine are written.

    By default they are written to the shared store every other job reads.
    """
    from labledger.plans.lab import stored_root
    _, quarantine = run_bulk_load(spark, path, output or stored_root(spark, path))
    return quarantine


def quarantine_summary(spark: SparkSession, path: str) -> DataFrame:
    from labledger.plans.checks import quarantine_summary as summary
    return summary(Lab.stored(spark, path).quarantine)


def check_required_columns(spark: SparkSession, path: str) -> DataFrame:
    from labledger.plans import checks
    return checks.check_required_columns(Lab.stored(spark, path).raw)


def check_duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    from labledger.plans import checks
    return checks.check_duplicate_keys(Lab.stored(spark, path).raw)


def check_orphan_references(spark: SparkSession, path: str) -> DataFrame:
    from labledger.plans import checks
    return checks.check_orphan_references(Lab.stored(spark, path).raw)


def check_value_rules(spark: SparkSession, path: str) -> DataFrame:
    from labledger.plans import checks
    return checks.check_value_rules(Lab.stored(spark, path).raw)


def check_enum_labels(spark: SparkSession, path: str) -> DataFrame:
    from labledger.plans import checks
    return checks.check_enum_labels(Lab.stored(spark, path).raw)


def check_text_and_times(spark: SparkSession, path: str) -> DataFrame:
    from labledger.plans import checks
    return checks.check_text_and_times(Lab.stored(spark, path).raw)


def duplicate_cve_entries(spark: SparkSession, path: str) -> DataFrame:
    from labledger.plans import checks
    return checks.duplicate_cve_entries(Lab.stored(spark, path).raw["cves"])


def resent_row_merge(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Write every raw table with identical repeats merged; summarize what was merged."""
    from labledger.model import RAW_TABLES
    from labledger.operators.dedupe import VERSIONS
    from labledger.plans import checks
    from labledger.sources.store import write_once
    out = _out(spark, "resent_row_merge", path, output)
    raw = Lab.stored(spark, path).raw
    for t in RAW_TABLES:
        write_once(checks.merge_resent_rows(raw, t).drop(VERSIONS), f"{out}/{t}")
    summary = checks.resent_row_summary(raw)
    return summary.select("table_name", "rows_read", "rows_kept", "conflicting_keys")


# Approximate reports ---------------------------------------------------------------------

def approx_exercise_duration_quantiles(spark: SparkSession, path: str) -> DataFrame:
    from labledger.plans import approx
    return approx.exercise_duration_quantiles(Lab.stored(spark, path).timing)


def approx_distinct_report_authors(spark: SparkSession, path: str) -> DataFrame:
    from labledger.plans import approx
    lab = Lab.stored(spark, path)
    return approx.distinct_report_authors(lab.accepted("reports", texts=False), lab.accepted("exercises"))


def approx_heavy_bonus_requesters(spark: SparkSession, path: str) -> DataFrame:
    from labledger.plans import approx
    return approx.heavy_bonus_requesters(Lab.stored(spark, path).raw["bonus_requests"])


# Deletes -------------------------------------------------------------------------------------

def stored_tables(lab: Lab) -> dict[str, DataFrame]:
    """The stored tables a delete works on."""
    from labledger.model import LOAD_ORDER
    db = {t: lab.accepted(t) for t in LOAD_ORDER}
    db["attack_scenario_vms"] = lab.vm_links
    db["bonus_grades"] = lab.bonuses
    db["lab_reservations"] = lab.lab_reservations
    return db


def run_delete(spark: SparkSession, path: str, table: str, key: int, job: str,
               output: str | None = None) -> DataFrame:
    """Delete row ``key`` of ``table`` (or lab number ``key``) with every delete action.

    Writes the changed tables under ``output`` unless the delete is blocked,
    and returns the affected rows (or the blocking grades).
    """
    from labledger.plans.deletes import LABS, CascadeDelete
    from labledger.sources.store import write_once
    lab = Lab.stored(spark, path)
    db = stored_tables(lab)
    if table == LABS:
        keys = spark.range(key, key + 1).select(F.col("id").cast("bigint"))
    else:
        keys = db[table].filter(F.col("id") == F.lit(key)).select("id")
    delete = CascadeDelete(db, table, keys)
    effects = delete.effects()
    if not delete.is_blocked():
        out = _out(spark, job, path, output)
        for name, rows in delete.changed_tables().items():
            write_once(rows, f"{out}/{name}")
    return effects


def delete_instructor_cascade(spark: SparkSession, path: str) -> DataFrame:
    return run_delete(spark, path, "instructors", 1, "delete_instructor_cascade").select(
        "table_name", "row_id", "row_id2", "effect", "column_name")


def _records(effects: DataFrame) -> DataFrame:
    """Effects on the lab's own records, without the links to prepared VMs, which go with either end."""
    return effects.filter(F.col("table_name") != "attack_scenario_vms")


def delete_lab_cascade(spark: SparkSession, path: str) -> DataFrame:
    return _records(run_delete(spark, path, "labs", 1, "delete_lab_cascade")).select(
        "table_name", "row_id", "effect", "column_name")


def delete_scenario_cascade(spark: SparkSession, path: str) -> DataFrame:
    return _records(run_delete(spark, path, "attack_scenarios", 3, "delete_scenario_cascade")).select(
        "table_name", "row_id", "row_id2", "effect")


def delete_student_blockers(spark: SparkSession, path: str) -> DataFrame:
    return run_delete(spark, path, "students", 7, "delete_student_blockers").select(
        "table_name", "row_id", "effect")


def delete_group_set_null(spark: SparkSession, path: str) -> DataFrame:
    return run_delete(spark, path, "student_groups", 1, "delete_group_set_null").select(
        "table_name", "row_id", "effect", "column_name")


def delete_blank_reports(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Blank reports, their blocking grades, and whether the one-statement delete went through."""
    from labledger.plans.deletes import delete_blank_reports as blank
    from labledger.sources.store import write_once
    lab = Lab.stored(spark, path)
    reports_ = lab.accepted("reports")
    result = blank(reports_, lab.grades)
    if result.filter(~F.col("deleted")).isEmpty():
        gone = result.select(F.col("report_id").alias("id"))
        write_once(reports_.join(gone, "id", "left_anti"),
                   f"{_out(spark, 'delete_blank_reports', path, output)}/reports")
    return result


# Streams -----------------------------------------------------------------------------------
# Each stream reads the folder's tables as file streams and keeps its progress
# under its output folder, so a rerun resumes instead of starting over.

def _static(spark: SparkSession, path: str, output: str, tables: tuple[str, ...]) -> dict[str, DataFrame]:
    """Accepted tables a stream is judged against, as written by the shared store."""
    lab = Lab.stored(spark, path)
    return {t: lab.accepted(t) for t in tables}


def grade_stream_finalization(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    from labledger.streaming.grades import finalize_grade_stream
    return finalize_grade_stream(spark, path, _kept_out(spark, "grade_stream_finalization", path, output))


def bonus_request_stream(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    from labledger.streaming.requests import bonus_request_stream as run
    out = _kept_out(spark, "bonus_request_stream", path, output)
    static = _static(spark, path, out, ("exercises", "attack_scenarios", "students"))
    return run(spark, path, out, static)


def reservation_request_stream(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    from labledger.streaming.requests import reservation_request_stream as run
    out = _kept_out(spark, "reservation_request_stream", path, output)
    return run(spark, path, out, _static(spark, path, out, ("instructors",)))


def leaderboard_stream(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    from labledger.streaming.grades import leaderboard_stream as run
    out = _kept_out(spark, "leaderboard_stream", path, output)
    static = _static(spark, path, out, ("student_groups", "exercises", "reports"))
    return run(spark, path, out, static)


def scenario_grades_stream(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    from labledger.streaming.grades import scenario_grades_stream as run
    out = _kept_out(spark, "scenario_grades_stream", path, output)
    static = _static(spark, path, out, ("students", "student_groups", "exercises",
                                        "attack_scenarios", "reports"))
    return run(spark, path, out, static)


def report_intake_stream(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    from labledger.streaming.reports import report_intake_stream as run
    out = _kept_out(spark, "report_intake_stream", path, output)
    static = _static(spark, path, out, ("exercises", "students"))
    return run(spark, path, out, static)


# Stored-table writers -----------------------------------------------------------------------

def late_bonus_requests(spark: SparkSession, path: str) -> DataFrame:
    return grading.late_bonus_requests(Lab.stored(spark, path).raw["bonus_requests"])


def write_clustered_tables(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    from labledger.plans.refresh import clustered_tables
    from labledger.model import LAYOUTS
    lab = Lab.stored(spark, path)
    out = _out(spark, "write_clustered_tables", path, output)
    return clustered_tables({t: lab.accepted(t) for t in LAYOUTS}, out)


def incremental_exercise_append(spark: SparkSession, path: str, output: str | None = None,
                                before: str = "2025-09-01 00:00:00") -> DataFrame:
    """Store exercises starting before ``before`` (with their reports and grades), then
    append every raw exercise, report and grade row as one new batch, which counts copies once."""
    from labledger.plans.refresh import APPEND_TABLES, append_batch, initial_store
    lab = Lab.stored(spark, path)
    stored_root = f"{_kept_out(spark, 'incremental_exercise_append', path, output)}/stored"
    initial_store(lab, stored_root, before)
    batch = {t: lab.raw[t] for t in APPEND_TABLES}
    return append_batch(spark, lab.load, batch, stored_root, _inputs(spark, path))


def lab_nightly_refresh(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    from labledger.plans.refresh import nightly_refresh
    return nightly_refresh(spark, path, _out(spark, "lab_nightly_refresh", path, output),
                           run_bulk_load)
