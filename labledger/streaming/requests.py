"""Bonus and reservation requests judged as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.functions.rules import ACCEPTED
from labledger.operators.intervals import ADMITTED, OVERLAP, admit_first_come, as_micros, overlaps_earlier
from labledger.plans.grading import judge_bonus_requests
from labledger.plans.reservations import INVALID, classify_validity
from labledger.sources.store import is_committed, write_once
from labledger.streaming.common import BATCH, batch_path, read_batches, run_available, table_stream

RESERVATION_COLUMNS = ("id", "lab_id", "instructor_id", "start_time", "end_time")


def bonus_request_stream(spark: SparkSession, source: str, output: str,
                         static: dict[str, DataFrame]) -> DataFrame:
    """Judge each arriving request once; store accepted bonuses, record refusals with a reason."""
    requests = table_stream(spark, source, "bonus_requests").dropDuplicates(["id"])
    judged = judge_bonus_requests(requests, static["exercises"], static["attack_scenarios"],
                                  static["students"]).select(
        "id", "student_id", "exercise_id", "outcome", "stored_bonus")
    judged_root, stored_root, refused_root = (f"{output}/{t}" for t in ("judged", "bonus_grades", "refused"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Judged once and written; both tables derive from the written rows.
        known = write_once(batch, batch_path(judged_root, batch_id))
        write_once(known.filter(F.col("outcome") == ACCEPTED), batch_path(stored_root, batch_id))
        write_once(known.filter(F.col("outcome") != ACCEPTED), batch_path(refused_root, batch_id))

    run_available(judged.writeStream.foreachBatch(publish), f"{output}/_checkpoints/bonus_requests")
    parts = [read_batches(spark, r) for r in (stored_root, refused_root)]
    out = None
    for p in parts:
        if p is not None:
            p = p.drop(BATCH)
            out = p if out is None else out.unionByName(p)
    return out


def judge_reservation_batch(batch: DataFrame, instructors: DataFrame,
                            stored: DataFrame | None) -> DataFrame:
    """Outcomes of one batch of requests against the reservations already stored.

    A request overlapping a stored reservation is refused first; the rest are
    admitted first come, first served among themselves.
    """
    classified = classify_validity(batch, instructors)
    periods = as_micros(classified.filter(F.col("valid") & F.col("lab_id").isNotNull()))
    if stored is not None:
        held = as_micros(stored.filter(F.col("lab_id").isNotNull()))
        clash = overlaps_earlier(periods, held, earlier_only=False)
        periods = periods.join(clash, "id", "left_anti")
    decided = admit_first_come(periods).withColumnRenamed("outcome", "_decided")
    out = classified.join(decided, "id", "left")
    outcome = (F.when(~F.col("valid"), F.lit(INVALID))
               .when(F.col("lab_id").isNull(), F.lit(ADMITTED))
               .when(F.col("_decided").isNull(), F.lit(OVERLAP))
               .otherwise(F.col("_decided")))
    return out.select(*RESERVATION_COLUMNS, outcome.alias("outcome"))


def reservation_request_stream(spark: SparkSession, source: str, output: str,
                               static: dict[str, DataFrame]) -> DataFrame:
    """Admit requests as they arrive; the stored reservations carry over between batches."""
    requests = table_stream(spark, source, "reservation_requests")
    stored_root, outcome_root = f"{output}/lab_reservations", f"{output}/outcomes"

    def publish(batch: DataFrame, batch_id: int) -> None:
        if is_committed(spark, batch_path(outcome_root, batch_id)):
            return
        earlier = read_batches(spark, stored_root)
        if earlier is not None:
            earlier = earlier.filter(F.col(BATCH) < batch_id).drop(BATCH)
        judged = judge_reservation_batch(batch.dropDuplicates(["id"]), static["instructors"],
                                         earlier).persist()
        write_once(judged.filter(F.col("outcome") == ADMITTED).select(*RESERVATION_COLUMNS),
                   batch_path(stored_root, batch_id))
        write_once(judged.select("id", "lab_id", "outcome"), batch_path(outcome_root, batch_id))
        judged.unpersist()

    run_available(requests.writeStream.foreachBatch(publish),
                  f"{output}/_checkpoints/reservation_requests")
    return read_batches(spark, outcome_root).drop(BATCH)
