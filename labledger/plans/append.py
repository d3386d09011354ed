"""Appending rows in statements that store all their rows or none.

One row that breaks a rule refuses its whole statement.  Most rules look at a row and at
the tables it refers to.  Ids, references, names and addresses must also be new: a value is
taken if a row stored by an earlier statement holds it, but not if that statement was
refused.  So only statements that share such a value depend on each other; they are
settled in rounds (see ``operators.admission``), all others at once.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labledger.functions.rules import ACCEPTED
from labledger.model import KEYS, RAW_SCHEMAS, UNIQUE_COLUMNS
from labledger.operators.admission import admitted_in_order
from labledger.plans.grading import judge_bonus_requests
from labledger.plans.lab import Lab
from labledger.plans.load import as_stored, row_rules
from labledger.sources.store import is_committed, write_once

BONUSES = "bonus_requests"


def _judged(lab: Lab, table: str, rows: DataFrame) -> DataFrame:
    """``rows`` as they would be stored, with ``_bad``: whether one breaks a rule by itself or names a missing row."""
    if table == BONUSES:
        timing = lab.accepted("exercises"), lab.accepted("attack_scenarios"), lab.accepted("students")
        outcome = judge_bonus_requests(rows, *timing).select("id", "outcome", "stored_bonus").dropDuplicates(["id"])
        return (rows.join(outcome, "id", "left")
                .withColumn("_bad", ~F.coalesce(F.col("outcome") == ACCEPTED, F.lit(False)))
                .withColumn("bonus_grade", F.coalesce("stored_bonus", "bonus_grade")).drop("outcome", "stored_bonus"))
    rows, orphans = lab.load.flag_orphans(rows, table)
    broken = [F.coalesce(r.broken, F.lit(False)) for r in row_rules(table) + orphans]
    rows = rows.withColumn("_bad", reduce(or_, broken)).drop(*(f"_orphan_{r.column}" for r in orphans))
    return lab.load.finish(table, rows)


def _values(table: str, rows: DataFrame, *also: str) -> DataFrame:
    """The values of ``rows`` that no two stored rows may share, as rows (place, value)."""
    key = F.concat_ws(",", *(F.col(k).cast("string") for k in KEYS[table]))
    held = [("key", key), *((c, as_stored(table, c)) for c in UNIQUE_COLUMNS.get(table, ()))]
    return (rows.select(*also, F.inline(F.array(*(F.struct(F.lit(c).alias("place"), v.alias("value")) for c, v in held))))
            .dropna(subset=["value"]))


def append_statements(lab: Lab, table: str, rows: DataFrame, output: str, stored: DataFrame | None = None) -> DataFrame:
    """Append ``rows`` to ``table`` in the order of their column ``statement``; whole statements or nothing of them.

    ``stored`` holds the table's rows so far, none by default.  Rows are judged by the rules of the bulk
    load, bonus requests by the bonus rule, against the accepted rows of ``lab``.  Identical rows of a
    statement count once, and rows without a statement are left out.

    Returns one row for each statement: statement, rows (distinct ones) and stored.  The rows of stored
    statements are written to ``<output>/<table>``, with final grades derived and bonuses awarded.  Once
    that is complete, a rerun reads the same outcome and writes nothing more.
    """
    spark, outcome = lab.spark, f"{output}/statements/{table}"
    if is_committed(spark, outcome):
        return spark.read.parquet(outcome)
    columns = [f.name for f in RAW_SCHEMAS[table].fields]
    incoming = rows.dropna(subset=["statement"]).select("statement", *columns).distinct()
    judged = _judged(lab, table, incoming).checkpoint()
    held = _values(table, judged, "statement").groupBy("place", "value", "statement").count().checkpoint()
    # These are refused whatever other statements do: a bad row, a value held twice or one that is stored.
    doomed = judged.where("_bad").select("statement").unionByName(held.where("count > 1").select("statement"))
    if stored is not None:
        doomed = doomed.unionByName(held.join(_values(table, stored), ["place", "value"], "left_semi").select("statement"))
    doomed = doomed.distinct().checkpoint()
    rivals = held.join(doomed, "statement", "left_anti")
    contested = rivals.groupBy("place", "value").count().where("count > 1")
    claims = (rivals.join(contested, ["place", "value"], "left_semi")
              .select(F.col("statement").alias("id"), "place", "value").checkpoint())
    late = claims.select("id").distinct().join(admitted_in_order(claims, ["place", "value"]), "id", "left_anti")
    refused = doomed.unionByName(late.withColumnRenamed("id", "statement")).checkpoint()
    write_once(judged.join(refused, "statement", "left_anti").select(*columns), f"{output}/{table}")
    counts = judged.groupBy("statement").agg(F.count("*").alias("rows"))
    return write_once(counts.join(refused.withColumn("_refused", F.lit(True)), "statement", "left")
                      .select("statement", "rows", F.col("_refused").isNull().alias("stored")), outcome)
