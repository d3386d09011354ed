"""Jobs that write the lab's stored tables: clustered layout, incremental append, nightly run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.model import LAYOUTS, LOAD_ORDER, RAW_SCHEMAS
from labledger.plans import grading, reports, reservations, views
from labledger.plans.lab import Lab
from labledger.operators.validate import apply_defaults
from labledger.plans.load import BulkLoad
from labledger.sources.store import write_once

APPEND_TABLES = ("exercises", "reports", "grades")


def write_clustered(df: DataFrame, table: str, path: str) -> DataFrame:
    """Write ``table`` range-partitioned and sorted by its lookup keys.

    Range partitioning gives each file a narrow slice of the keys, so Parquet
    min/max statistics let a key filter or join skip most files; a level
    filter on scenarios prunes whole folders.
    """
    layout = LAYOUTS[table]
    keys = list(layout.partition_by) + [k for k in layout.sort_keys if k not in layout.partition_by]
    out = df.repartitionByRange(*keys) if keys else df
    return write_once(out, path, partition_by=layout.partition_by, sort_within=keys)


def clustered_tables(accepted: Mapping[str, DataFrame], output: str) -> DataFrame:
    counts = []
    for table in LAYOUTS:
        written = write_clustered(accepted[table], table, f"{output}/{table}")
        counts.append(written.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(table).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _read_stored(spark: SparkSession, root: str, table: str, skip_batch: str) -> DataFrame:
    stored = spark.read.option("basePath", f"{root}/{table}").parquet(f"{root}/{table}")
    return stored.filter(F.col("batch") != skip_batch).drop("batch")


def append_batch(spark: SparkSession, full: BulkLoad, batch: Mapping[str, DataFrame],
                 stored_root: str, batch_name: str) -> DataFrame:
    """Validate a batch of exercises, reports and grades against stored rows and append it.

    Columns the batch omits take their declared defaults first.

    Outcome per batch row: duplicate (its id is already stored), rejected (it
    breaks a load rule, with foreign keys met by stored rows or accepted batch
    rows) or appended.  Appends go to ``<table>/batch=<batch_name>``; the stored
    set a batch is judged against excludes its own folder, so rerunning the
    same batch gives the same outcomes and appends nothing twice.
    """
    batch = {t: apply_defaults(df, t) for t, df in batch.items()}
    stored = {t: _read_stored(spark, stored_root, t, batch_name) for t in APPEND_TABLES}
    raw = {t: (batch[t] if t in APPEND_TABLES else full.raw[t]) for t in RAW_SCHEMAS}
    holder: dict[str, BulkLoad] = {}

    def parent_keys(table: str) -> DataFrame | None:
        if table in APPEND_TABLES:
            return (stored[table].select("id")
                    .unionByName(holder["load"].accepted(table).select("id")).distinct())
        return full.accepted(table).select("id")

    load = BulkLoad(raw, parent_keys=parent_keys)
    holder["load"] = load
    outcomes = []
    for t in APPEND_TABLES:
        ids = batch[t].select("id").distinct()
        known = stored[t].select(F.col("id").alias("_known")).distinct().withColumn("_dup", F.lit(True))
        bad = load.quarantine(t).select(F.col("row_id").alias("_bad")).distinct().withColumn(
            "_rej", F.lit(True))
        o = (ids.join(known, ids["id"] == known["_known"], "left")
             .join(bad, ids["id"] == bad["_bad"], "left")
             .select(F.lit(t).alias("table_name"), F.col("id").alias("row_id"),
                     F.when(F.col("_dup"), F.lit("duplicate")).when(F.col("_rej"), F.lit("rejected"))
                     .otherwise(F.lit("appended")).alias("outcome")))
        # Hashing the ids spares sorting the rows with their texts.
        new_rows = load.accepted(t).join(stored[t].select("id").hint("shuffle_hash"), "id", "left_anti")
        write_once(new_rows, f"{stored_root}/{t}/batch={batch_name}")
        outcomes.append(o)
    out = outcomes[0]
    for o in outcomes[1:]:
        out = out.unionByName(o)
    return out


def initial_store(lab: Lab, stored_root: str, before: str) -> None:
    """Stored set: accepted exercises starting before ``before``, with their reports and grades."""
    ex = lab.accepted("exercises").filter(F.col("start_time") < F.lit(before).cast("timestamp_ntz"))
    ids = ex.select(F.col("id").alias("_x")).hint("shuffle_hash")
    write_once(ex, f"{stored_root}/exercises/batch=base")
    for t in ("reports", "grades"):
        rows = lab.accepted(t).join(ids, F.col("exercise_id") == F.col("_x"), "left_semi")
        write_once(rows, f"{stored_root}/{t}/batch=base")


REPORT_QUERIES = (
    "top_advanced_students", "hard_scenario_masters", "above_average_groups",
    "students_completing_all", "scenarios_by_type", "scenarios_by_level", "most_used_cves",
    "vm_scenario_counts",
)


def nightly_refresh(spark: SparkSession, path: str, output: str,
                    bulk_load) -> DataFrame:
    """Load and validate, finalize grades, judge requests, rebuild both views and the reports.

    ``bulk_load(spark, path, output)`` writes the accepted tables and the
    quarantine and returns them read back.  Every later step reads written
    tables, and every write is skipped when already committed, so a rerun
    after a stop finishes the run without writing any row twice.
    """
    accepted, quarantine = bulk_load(spark, path, output)
    lab = Lab(spark, path, accepted_tables=accepted)
    written: dict[str, DataFrame] = dict(accepted)
    written["quarantine"] = quarantine
    awarded = write_once(lab.awarded, f"{output}/bonus_requests_judged")
    written["bonus_grades"] = write_once(grading.stored_bonuses(awarded), f"{output}/bonus_grades")
    admission = write_once(lab.admission, f"{output}/reservation_outcomes")
    written["lab_reservations"] = write_once(
        reservations.admitted_reservations(lab.raw["reservation_requests"], admission),
        f"{output}/lab_reservations")
    v1 = write_once(views.student_scenario_final_grades(
        accepted["students"], accepted["student_groups"], accepted["exercises"],
        accepted["attack_scenarios"], accepted["grades"], written["bonus_grades"]),
        f"{output}/student_scenario_final_grades")
    written["student_scenario_final_grades"] = v1
    written["group_leaderboard"] = write_once(
        views.group_leaderboard(accepted["student_groups"], accepted["exercises"], accepted["grades"]),
        f"{output}/group_leaderboard")
    built = {
        "top_advanced_students": reports.top_students(v1, "advanced", 5),
        "hard_scenario_masters": reports.hard_scenario_masters(v1),
        "above_average_groups": reports.above_average_groups(
            accepted["instructors"], accepted["student_groups"], accepted["exercises"], accepted["grades"]),
        "students_completing_all": reports.students_completing_all(
            accepted["students"], accepted["student_groups"], accepted["exercises"],
            accepted["attack_scenarios"]),
        "scenarios_by_type": reports.scenarios_by_type(accepted["attack_scenarios"]),
        "scenarios_by_level": reports.scenarios_by_level(accepted["attack_scenarios"]),
        "most_used_cves": reports.most_used_cves(
            accepted["cves"], accepted["attack_scenario_cves"], accepted["attack_scenarios"],
            accepted["exercises"], accepted["grades"]),
        "vm_scenario_counts": reports.vm_scenario_counts(
            accepted["vms"], lab.vm_links),
    }
    for name in REPORT_QUERIES:
        written[name] = write_once(built[name], f"{output}/{name}")
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows")
              for name, df in written.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
