"""Reports over the accepted tables and the two views.

Every report is a DataFrame plan.  Joins to the bounded scenario, CVE and VM
catalogues are left to Spark's size-checked broadcast; fan-outs are
pre-aggregated before they join (grade rows per scenario before the CVE links,
distinct group/scenario pairs before the CVE links).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from labledger.functions.numeric import GRADE_TYPE, SUM_TYPE, from_cents, mean_grade_rounded, to_cents
from labledger.functions.times import micros_between
from labledger.operators.lookup import lookup
from labledger.operators.ranking import dense_rank_bounded
from labledger.plans.views import grades_per_exercise

_WIDE = DecimalType(38, 0)


def _top_order():
    return [F.col("final_scenario_grade").desc_nulls_last(), F.col("student_id").asc(),
            F.col("attack_scenario_id").asc()]


def top_students(v1: DataFrame, level: str = "advanced", k: int = 5) -> DataFrame:
    """The k best student-scenario results at one level; ties by student, then scenario."""
    return (v1.filter(F.col("scenario_level") == level)
            .orderBy(*_top_order()).limit(k)
            .select("attack_scenario_id", "student_id", "first_name", "last_name",
                    "scenario_type", "final_scenario_grade"))


def top_students_by_level(v1: DataFrame, k: int = 5) -> DataFrame:
    """The k best results per level; Spark limits each map task to k rows per level first."""
    w = Window.partitionBy("scenario_level").orderBy(*_top_order())
    return (v1.withColumn("position", F.row_number().over(w).cast("bigint"))
            .filter(F.col("position") <= k)
            .select("scenario_level", "position", "attack_scenario_id", "student_id",
                    "final_scenario_grade"))


def hard_scenario_masters(v1: DataFrame) -> DataFrame:
    """Top scorers (ties kept) of each scenario where some grade is below the overall mean.

    The mean is exact: a grade g (cents) is below sum/count when g x count < sum.
    """
    overall = v1.agg(F.sum(to_cents("scenario_grade")).cast(_WIDE).alias("s"),
                     F.count("scenario_grade").cast(_WIDE).alias("n"))
    total_sum = overall.select("s").scalar()
    total_n = overall.select("n").scalar()
    per_scenario = v1.groupBy("attack_scenario_id").agg(
        F.min(to_cents("scenario_grade")).alias("_min_cents"),
        F.max("final_scenario_grade").alias("_best"))
    hard = per_scenario.filter(F.col("_min_cents").cast(_WIDE) * total_n < total_sum)
    return (v1.join(lookup(hard), "attack_scenario_id", "inner")
            .filter(F.col("final_scenario_grade") == F.col("_best"))
            .orderBy(F.col("scenario_grade").asc_nulls_last(), "attack_scenario_id", "student_id")
            .select("attack_scenario_id", "student_id", "first_name", "last_name",
                    "final_scenario_grade"))


def above_average_groups(instructors: DataFrame, groups: DataFrame, exercises: DataFrame,
                         grades: DataFrame) -> DataFrame:
    """Instructor and group pairs whose mean final grade beats the mean of all grades."""
    overall = grades.agg(F.sum(to_cents("final_grade")).cast(_WIDE).alias("s"),
                         F.count("final_grade").cast(_WIDE).alias("n"))
    total_sum = overall.select("s").scalar()
    total_n = overall.select("n").scalar()
    g = grades_per_exercise(grades)
    ins = instructors.select(F.col("id").alias("_iid"),
                             F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
                             .alias("instructor_full_name"))
    per_group = (groups.select(F.col("id").alias("group_id"), "instructor_id")
                 .join(ins, F.col("instructor_id") == F.col("_iid"), "inner")
                 .join(exercises.select(F.col("id").alias("exercise_id"), "group_id"), "group_id")
                 .join(g, "exercise_id")
                 .groupBy("_iid", "instructor_full_name", "group_id")
                 .agg(F.sum("g_sum").alias("_S"), F.sum("g_n").alias("_N")))
    beats = per_group.filter((F.col("_N") > 0)
                             & (F.col("_S").cast(_WIDE) * total_n > total_sum * F.col("_N").cast(_WIDE)))
    out = beats.select("instructor_full_name", "group_id",
                       mean_grade_rounded(F.col("_S"), F.col("_N")).alias("average_grades"))
    return dense_rank_bounded(out, "average_grades", "rank", max_values=2002)


def students_completing_all(students: DataFrame, groups: DataFrame, exercises: DataFrame,
                            scenarios: DataFrame) -> DataFrame:
    """Names of students whose group attempted every scenario (a multiset: namesakes repeat)."""
    catalogue_size = scenarios.agg(F.count(F.lit(1))).scalar()
    sc = scenarios.select(F.col("id").alias("_sid"))
    done = (exercises.select("group_id", "attack_scenario_id")
            .join(groups.select(F.col("id").alias("group_id")), "group_id")
            .join(sc, F.col("attack_scenario_id") == F.col("_sid"))
            .groupBy("group_id").agg(F.count_distinct("attack_scenario_id").alias("_n"))
            .filter(F.col("_n") == catalogue_size))
    return (students.join(done, "group_id", "inner")
            .select(F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
                    .alias("student_full_name")))


def scenarios_by_type(scenarios: DataFrame) -> DataFrame:
    return scenarios.groupBy("type").agg(F.count(F.lit(1)).alias("total"))


def scenarios_by_level(scenarios: DataFrame) -> DataFrame:
    return (scenarios.groupBy("level").agg(F.count(F.lit(1)).alias("total"))
            .orderBy(F.col("total").desc(), "level"))


def most_used_cves(cves: DataFrame, links: DataFrame, scenarios: DataFrame, exercises: DataFrame,
                   grades: DataFrame) -> DataFrame:
    """Per CVE: grade rows over the exercises of the scenarios using it, largest first."""
    per_scenario = (exercises.select(F.col("id").alias("exercise_id"), "attack_scenario_id")
                    .join(grades.select("exercise_id"), "exercise_id")
                    .groupBy("attack_scenario_id").agg(F.count(F.lit(1)).alias("_rows")))
    sc = scenarios.select(F.col("id").alias("attack_scenario_id"))
    used = (links.select(F.col("id_attack_scenario").alias("attack_scenario_id"), "id_cve")
            .join(sc, "attack_scenario_id")
            .join(per_scenario, "attack_scenario_id")
            .groupBy("id_cve").agg(F.sum("_rows").cast("bigint").alias("times_used")))
    return (cves.join(used, cves["id"] == used["id_cve"], "inner")
            .orderBy(F.col("times_used").desc(), "id")
            .select("reference", "name", "times_used"))


def vm_scenario_counts(vms: DataFrame, vm_links: DataFrame) -> DataFrame:
    """Per VM: the number of scenarios linked to it, largest first."""
    counts = vm_links.groupBy("id_vm").agg(F.count(F.lit(1)).alias("scenarios"))
    return (vms.join(counts, vms["id"] == counts["id_vm"], "inner")
            .orderBy(F.col("scenarios").desc(), "id")
            .select("ip", "scenarios"))


def exercise_early_flags(timing: DataFrame) -> DataFrame:
    return timing.select("exercise_id", "attack_scenario_id", "duration_seconds",
                         "needed_seconds", "early")


def early_finish_rates(timing: DataFrame) -> DataFrame:
    return (timing.groupBy("attack_scenario_id")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(F.col("early"), F.lit(1))).alias("early_attempts"))
            .withColumn("early_share", F.col("early_attempts") / F.col("attempts")))


def instructor_overview(instructors: DataFrame, groups: DataFrame, scenarios: DataFrame,
                        reservations: DataFrame) -> DataFrame:
    """Per accepted instructor: groups supervised, scenarios written, reservations held."""
    def per(df: DataFrame, name: str) -> DataFrame:
        return (df.filter(F.col("instructor_id").isNotNull()).groupBy("instructor_id")
                .agg(F.count(F.lit(1)).alias(name)))
    out = instructors.select(F.col("id").alias("instructor_id"))
    for df, name in ((groups, "groups"), (scenarios, "scenarios"),
                     (reservations, "admitted_reservations")):
        out = out.join(per(df, name), "instructor_id", "left")
    return out.select("instructor_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                         for c in ("groups", "scenarios", "admitted_reservations")])


def report_turnaround(reports: DataFrame, exercises: DataFrame) -> DataFrame:
    """Per scenario: reports, those submitted before the exercise ended, mean delay in minutes."""
    ex = exercises.select(F.col("id").alias("_eid"), "attack_scenario_id", "end_time")
    delay = micros_between(F.col("end_time"), F.col("submitted_at"))
    j = reports.join(ex, reports["exercise_id"] == ex["_eid"], "inner").withColumn("_d", delay)
    return (j.groupBy("attack_scenario_id")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count(F.when(F.col("_d") < 0, F.lit(1))).alias("before_end"),
                 F.sum(F.col("_d").cast(_WIDE)).alias("_sum"))
            .select("attack_scenario_id", "reports", "before_end",
                    (F.col("_sum").cast("double") / F.col("reports") / F.lit(60_000_000.0))
                    .alias("mean_delay_minutes")))


def bonus_outcome_summary(awarded: DataFrame, exercises: DataFrame) -> DataFrame:
    ex = exercises.select(F.col("id").alias("_eid"), "attack_scenario_id")
    return (awarded.join(ex, awarded["exercise_id"] == ex["_eid"], "left")
            .groupBy("attack_scenario_id", "outcome")
            .agg(F.count_distinct("id").alias("requests")))


def group_scenario_coverage(exercises: DataFrame, scenarios: DataFrame) -> DataFrame:
    total = scenarios.agg(F.count(F.lit(1))).scalar()
    return (exercises.filter(F.col("group_id").isNotNull())
            .groupBy("group_id")
            .agg(F.count_distinct("attack_scenario_id").alias("scenarios_attempted"))
            .withColumn("scenarios_total", total.cast("bigint"))
            .withColumn("complete", F.col("scenarios_attempted") == F.col("scenarios_total")))


def level_grade_summary(v1: DataFrame) -> DataFrame:
    return (v1.groupBy("scenario_level")
            .agg(F.count(F.lit(1)).alias("results"),
                 F.count_distinct("student_id").alias("students"),
                 F.sum(to_cents("final_scenario_grade")).alias("_c"))
            .select("scenario_level", "results", "students",
                    (F.col("_c") / F.col("results") / F.lit(100.0)).alias("mean_final")))


def cve_group_exposure(cves: DataFrame, links: DataFrame, exercises: DataFrame) -> DataFrame:
    """Per CVE: distinct exercises and groups that practised a scenario using it.

    Each exercise has one scenario, so exercise counts add up over a CVE's
    scenarios; groups are first reduced to distinct (scenario, group) pairs.
    """
    per_scenario = exercises.groupBy("attack_scenario_id").agg(F.count(F.lit(1)).alias("_ex"))
    pairs = (exercises.filter(F.col("group_id").isNotNull())
             .select("attack_scenario_id", "group_id").distinct())
    lk = links.select(F.col("id_attack_scenario").alias("attack_scenario_id"),
                      F.col("id_cve").alias("cve_id"))
    ex_counts = (lk.join(per_scenario, "attack_scenario_id")
                 .groupBy("cve_id").agg(F.sum("_ex").cast("bigint").alias("exercises")))
    grp_counts = (lk.join(pairs, "attack_scenario_id")
                  .groupBy("cve_id").agg(F.count_distinct("group_id").alias("groups")))
    return (cves.select(F.col("id").alias("cve_id"), "reference")
            .join(ex_counts, "cve_id", "inner")
            .join(grp_counts, "cve_id", "left")
            .select("cve_id", "reference", "exercises",
                    F.coalesce(F.col("groups"), F.lit(0)).cast("bigint").alias("groups")))


def foreign_group_submissions(students: DataFrame, exercises: DataFrame, reports: DataFrame,
                              requests: DataFrame) -> DataFrame:
    """Reports and bonus requests by a student on an exercise outside their own group."""
    st = students.select(F.col("id").alias("_sid"), F.col("group_id").alias("student_group_id"))
    ex = exercises.select(F.col("id").alias("_eid"), F.col("group_id").alias("exercise_group_id"))
    rep = reports.select(F.lit("report").alias("source"), F.col("id").alias("row_id"),
                         F.col("submitted_by").alias("student_id"), "exercise_id")
    req = (requests.select("id", "student_id", "exercise_id").dropDuplicates()
           .select(F.lit("bonus_request").alias("source"), F.col("id").alias("row_id"),
                   "student_id", "exercise_id"))
    both = rep.unionByName(req)
    j = (both.join(st, both["student_id"] == st["_sid"], "inner")
         .join(ex, both["exercise_id"] == ex["_eid"], "inner"))
    foreign = ~F.coalesce(F.col("student_group_id") == F.col("exercise_group_id"), F.lit(False))
    return j.filter(foreign).select("source", "row_id", "student_id", "exercise_id",
                                    "student_group_id", "exercise_group_id")


def status_grade_mismatch(reports: DataFrame, grades: DataFrame) -> DataFrame:
    per_report = grades.groupBy("report_id").agg(F.count(F.lit(1)).alias("_g"))
    j = reports.join(per_report, reports["id"] == per_report["report_id"], "left")
    rows = F.coalesce(F.col("_g"), F.lit(0)).cast("bigint")
    kind = (F.when((F.col("status") == "graded") & (rows == 0), F.lit("graded_without_grade"))
            .when((rows > 0) & (F.col("status") != "graded"), F.lit("grade_without_graded_status")))
    return (j.select(F.col("id").alias("report_id"), "status", rows.alias("grade_rows"),
                     kind.alias("kind"))
            .filter(F.col("kind").isNotNull()))


def multi_report_exercises(exercises: DataFrame, reports: DataFrame, grades: DataFrame) -> DataFrame:
    r = reports.groupBy("exercise_id").agg(F.count(F.lit(1)).alias("reports"))
    g = grades.groupBy("exercise_id").agg(F.count(F.lit(1)).alias("grades"))
    out = (exercises.select(F.col("id").alias("exercise_id"))
           .join(r, "exercise_id", "left").join(g, "exercise_id", "left")
           .select("exercise_id", F.coalesce(F.col("reports"), F.lit(0)).cast("bigint").alias("reports"),
                   F.coalesce(F.col("grades"), F.lit(0)).cast("bigint").alias("grades")))
    return out.filter((F.col("reports") > 1) | (F.col("grades") > 1))


def student_transcript(students: DataFrame, exercises: DataFrame, reports: DataFrame,
                       grades: DataFrame, bonuses: DataFrame) -> DataFrame:
    """Per student and each exercise of their group: grading, bonuses and own reports.

    An exercise carries the members of its group, and bonuses and reports are dealt out by exercise
    beside it.  The rows of each member, by far the most, are thus made last and never shuffled.
    """
    members = (students.filter(F.col("group_id").isNotNull()).groupBy("group_id")
               .agg(F.collect_list("id").alias("_members")))
    ex = exercises.join(members, "group_id").select(
        F.col("id").alias("exercise_id"), "attack_scenario_id", "_members", F.lit(True).alias("_member"))
    b = bonuses.select("exercise_id", "student_id", to_cents("bonus_grade").alias("_b"))
    own = reports.select("exercise_id", F.col("submitted_by").alias("student_id"), F.lit(True).alias("_rep"))
    dealt = (ex.unionByName(b, allowMissingColumns=True).unionByName(own, allowMissingColumns=True)
             .repartition("exercise_id"))
    per_student = (dealt.withColumn("student_id", F.explode(F.coalesce("_members", F.array("student_id"))))
                   .groupBy("exercise_id", "student_id")
                   .agg(F.max("attack_scenario_id").alias("attack_scenario_id"), F.sum("_b").alias("_b"),
                        F.max("_rep").alias("_rep"), F.max("_member").alias("_member")))
    j = per_student.filter("_member").join(grades_per_exercise(grades), "exercise_id", "left")
    return j.select("student_id", "exercise_id", "attack_scenario_id",
                    F.coalesce(F.col("g_rows"), F.lit(0)).cast("bigint").alias("grade_rows"),
                    mean_grade_rounded(F.col("g_sum"), F.col("g_n")).alias("mean_final"),
                    from_cents(F.coalesce(F.col("_b"), F.lit(0)), SUM_TYPE).alias("bonus_total"),
                    F.coalesce(F.col("_rep"), F.lit(False)).alias("report_submitted"))


def vm_exercise_load(vms: DataFrame, exercises: DataFrame) -> DataFrame:
    per_vm = (exercises.filter(F.col("vm_id").isNotNull()).groupBy("vm_id")
              .agg(F.count(F.lit(1)).alias("exercises"),
                   F.count_distinct("group_id").alias("groups"),
                   F.count_distinct("attack_scenario_id").alias("scenarios")))
    out = vms.select(F.col("id").alias("vm_id"), "ip").join(per_vm, "vm_id", "left")
    return out.select("vm_id", "ip", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                       for c in ("exercises", "groups", "scenarios")])


def final_grade_histogram(grades: DataFrame, exercises: DataFrame) -> DataFrame:
    ex = exercises.select(F.col("id").alias("exercise_id"), "attack_scenario_id")
    bands = grades.select("exercise_id", F.floor("final_grade").cast("int").alias("bucket"))
    per_ex = bands.groupBy("exercise_id", "bucket").agg(F.count(F.lit(1)).alias("_n"))
    return (per_ex.join(ex, "exercise_id", "inner")
            .groupBy("attack_scenario_id", "bucket")
            .agg(F.sum("_n").cast("bigint").alias("grade_rows")))


def group_monthly_progress(exercises: DataFrame, grades: DataFrame) -> DataFrame:
    """Per group and month with grades: their mean, its change since the group's last such month, and the mean to date.

    Means are exact.  A month's grades are added up first, so the windows see one row for each month.
    """
    ex = exercises.filter(F.col("group_id").isNotNull()).select(
        F.col("id").alias("exercise_id"), "group_id", F.trunc("start_time", "month").alias("month"))
    monthly = (grades_per_exercise(grades.filter(F.col("final_grade").isNotNull())).join(ex, "exercise_id")
               .groupBy("group_id", "month").agg(F.sum("g_sum").alias("_s"), F.sum("g_n").alias("_n")))
    months = Window.partitionBy("group_id").orderBy("month")
    mean, to_date = F.col("mean_grade"), months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly.withColumn("mean_grade", mean_grade_rounded(F.col("_s"), F.col("_n")))
            .select("group_id", "month", F.col("_n").cast("bigint").alias("grade_rows"), "mean_grade",
                    (mean - F.lag(mean).over(months)).cast(GRADE_TYPE).alias("change"),
                    mean_grade_rounded(F.sum("_s").over(to_date), F.sum("_n").over(to_date)).alias("mean_to_date")))


def copied_reports(reports: DataFrame, exercises: DataFrame) -> DataFrame:
    """Reports whose text, apart from letter case and white space, another group handed in too.

    Texts are compared by a SHA-256 digest, so no text is shuffled.  Empty and blank reports are left out.
    """
    groups = exercises.filter(F.col("group_id").isNotNull()).select(F.col("id").alias("exercise_id"), "group_id")
    text = F.trim(F.regexp_replace(F.lower("content"), r"(?U)\s+", " "))
    digests = (reports.select(F.col("id").alias("report_id"), "exercise_id", "submitted_at", text.alias("_text"))
               .where("_text != ''").withColumn("_digest", F.sha2("_text", 256)).drop("_text")
               .join(groups, "exercise_id"))
    shared = (digests.groupBy("_digest", "group_id").agg(F.min(F.struct("submitted_at", "report_id")).alias("_first"))
              .groupBy("_digest").agg(F.min("_first").alias("_first"), F.count("*").alias("groups"))
              .where("groups > 1"))
    return digests.join(shared, "_digest").select(
        "report_id", "group_id", F.col("_first.report_id").alias("first_report_id"), "groups")


def instructor_grading_load(instructors: DataFrame, groups: DataFrame, exercises: DataFrame, grades: DataFrame) -> DataFrame:
    """Per instructor: the grade rows over the groups they supervise, and their exact mean final grade."""
    per_group = (grades_per_exercise(grades).join(exercises.select(F.col("id").alias("exercise_id"), "group_id"), "exercise_id")
                 .groupBy("group_id").agg(*(F.sum(c).alias(c) for c in ("g_rows", "g_sum", "g_n"))))
    load = (groups.select(F.col("id").alias("group_id"), "instructor_id").join(per_group, "group_id")
            .groupBy("instructor_id").agg(*(F.sum(c).alias(c) for c in ("g_rows", "g_sum", "g_n"))))
    return (instructors.select(F.col("id").alias("instructor_id")).join(load, "instructor_id", "left")
            .select("instructor_id", F.coalesce("g_rows", F.lit(0)).cast("bigint").alias("grade_rows"),
                    mean_grade_rounded(F.col("g_sum"), F.col("g_n")).alias("mean_final_grade")))
