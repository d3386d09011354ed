"""Lab reservation requests: validity, conflicts, first-come-first-served admission.

A request is invalid when it does not end after it starts, or names an
instructor that was not accepted.  Valid requests of one lab conflict when
their half-open periods overlap; a request with no lab never conflicts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labledger.functions.numeric import floor_div
from labledger.functions.times import MICROS_PER_SECOND, seconds_between
from labledger.operators.intervals import (
    ADMITTED,
    OVERLAP,
    MICROS_PER_MINUTE,
    admit_first_come,
    as_micros,
    overlap_islands,
    overlap_pairs,
    overlaps_earlier,
)
from labledger.operators.ordered import number_in_order
from labledger.sources.store import is_committed, write_once

RESERVATION_COLUMNS = ("id", "lab_id", "instructor_id", "start_time", "end_time")
INVALID = "invalid"
STORED_OVERLAP = "stored_overlap"
BATCH_OVERLAP = "batch_overlap"
CONFLICT = "conflict"
CLEAR = "clear"
EXTENSION_MINUTES = 30
#: Refused requests of one lab that are looked up together.
LOOKUP_ROWS = 100_000


def classify_validity(requests: DataFrame, instructors: DataFrame) -> DataFrame:
    """Add boolean ``valid`` to each request."""
    known = instructors.select(F.col("id").alias("_iid"))
    r = requests.join(known, requests["instructor_id"] == known["_iid"], "left")
    valid = (F.coalesce(F.col("end_time") > F.col("start_time"), F.lit(False))
             & ~(F.col("instructor_id").isNotNull() & F.col("_iid").isNull()))
    return r.withColumn("valid", valid).drop("_iid")


def valid_lab_periods(requests: DataFrame, instructors: DataFrame) -> DataFrame:
    """Valid requests that name a lab, with their periods in microseconds (_s, _e)."""
    v = classify_validity(requests, instructors).filter(F.col("valid") & F.col("lab_id").isNotNull())
    return as_micros(v)


def reservation_conflicts(requests: DataFrame, instructors: DataFrame) -> DataFrame:
    """One batch insert's view: conflict when an earlier valid request of the lab overlaps."""
    classified = classify_validity(requests, instructors)
    periods = as_micros(classified.filter(F.col("valid") & F.col("lab_id").isNotNull()))
    hit = overlaps_earlier(periods, periods, earlier_only=True).withColumn("_hit", F.lit(True))
    out = classified.join(hit, "id", "left")
    outcome = (F.when(~F.col("valid"), F.lit(INVALID))
               .when(F.col("_hit"), F.lit(CONFLICT)).otherwise(F.lit(CLEAR)))
    return out.select("id", "lab_id", outcome.alias("outcome"))


def reservation_admission(requests: DataFrame, instructors: DataFrame) -> DataFrame:
    """Each request its own insert, by ascending id: admitted, overlap or invalid."""
    classified = classify_validity(requests, instructors)
    periods = as_micros(classified.filter(F.col("valid") & F.col("lab_id").isNotNull()))
    decided = admit_first_come(periods)
    out = classified.join(decided.withColumnRenamed("outcome", "_decided"), "id", "left")
    outcome = (F.when(~F.col("valid"), F.lit(INVALID))
               .when(F.col("lab_id").isNull(), F.lit(ADMITTED))
               .otherwise(F.col("_decided")))
    return out.select("id", "lab_id", outcome.alias("outcome"))


def admitted_reservations(requests: DataFrame, admission: DataFrame) -> DataFrame:
    """The stored lab reservation table: admitted requests, keyed by request id."""
    ok = admission.filter(F.col("outcome") == ADMITTED).select("id")
    return requests.join(ok, "id", "left_semi").select(*RESERVATION_COLUMNS)


def number_reservations(reservations: DataFrame, last: int = 0) -> DataFrame:
    """The lab reservation table with serial numbers by ascending request id, going on from ``last``."""
    return number_in_order(reservations, "id", "reservation_id", last=last).select("reservation_id", *RESERVATION_COLUMNS)


def append_reservations(batch: DataFrame, instructors: DataFrame, root: str, name: str) -> DataFrame:
    """Add the batch ``name`` of reservation requests to the reservations stored under ``root``.

    Requests are taken by ascending id.  One is invalid as in ``reservation_admission``, else stored_overlap
    if a stored reservation of its lab overlaps it, else batch_overlap if one admitted before it from
    the batch does, else admitted.  Admitted ones are numbered on from the last stored number.

    Returns id, lab_id, outcome and reservation_id, which is null for refused requests.  The stored table has one folder
    for each batch.  A batch is judged against the others stored before it and written once, so that a rerun gives the
    same outcomes and appends nothing twice.
    """
    spark, outcomes = batch.sparkSession, f"{root}/outcomes/batch={name}"
    if is_committed(spark, outcomes):
        return spark.read.parquet(outcomes)
    stored = spark.read.option("basePath", f"{root}/reservations").parquet(f"{root}/reservations").where(F.col("batch") != name)
    classified = classify_validity(batch, instructors).checkpoint()
    periods = as_micros(classified.filter(F.col("valid") & F.col("lab_id").isNotNull()))
    held = as_micros(stored.filter(F.col("lab_id").isNotNull())).withColumn("id", F.col("reservation_id"))
    taken = overlaps_earlier(periods, held, earlier_only=None).withColumn("_taken", F.lit(True)).checkpoint()
    decided = admit_first_come(periods.join(taken, "id", "left_anti")).withColumnRenamed("outcome", "_decided")
    outcome = (F.when(~F.col("valid"), F.lit(INVALID)).when(F.col("_taken"), F.lit(STORED_OVERLAP))
               .when(F.col("_decided") == OVERLAP, F.lit(BATCH_OVERLAP)).otherwise(F.lit(ADMITTED)))
    judged = (classified.join(taken, "id", "left").join(decided, "id", "left")
              .select(*RESERVATION_COLUMNS, outcome.alias("outcome")).checkpoint())
    last = stored.agg(F.max("reservation_id")).first()[0] or 0
    admitted = write_once(number_reservations(judged.filter(F.col("outcome") == ADMITTED), last),
                          f"{root}/reservations/batch={name}")
    return write_once(judged.join(admitted.select("id", "reservation_id"), "id", "left")
                      .select("id", "lab_id", "outcome", "reservation_id"), outcomes)


def reservation_overlap_islands(requests: DataFrame, instructors: DataFrame) -> DataFrame:
    periods = valid_lab_periods(requests, instructors)
    return overlap_islands(periods).select("id", "lab_id", "island_id", "island_size")


def reservation_overlap_pairs(requests: DataFrame, instructors: DataFrame) -> DataFrame:
    periods = valid_lab_periods(requests, instructors)
    pairs = overlap_pairs(periods)
    overlap = F.least("_e1", "_e2") - F.greatest("_s1", "_s2")
    return pairs.select("first_id", "second_id", "lab_id",
                        floor_div(overlap, MICROS_PER_SECOND).alias("overlap_seconds"))


def lab_utilization(reservations: DataFrame) -> DataFrame:
    """Per lab and start month: admitted reservations and the seconds they reserve."""
    r = reservations.filter(F.col("lab_id").isNotNull())
    return (r.groupBy("lab_id", F.trunc(F.to_date("start_time"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("reservations"),
                 F.sum(seconds_between("start_time", "end_time")).cast("bigint").alias("reserved_seconds")))


def extend_reservations(reservations: DataFrame, minutes: int = EXTENSION_MINUTES) -> DataFrame:
    """Ask to extend every reservation with a lab by ``minutes``, one update at a time by id.

    Admitted reservations of a lab never overlap, and an extension only moves
    an end later.  An earlier reservation's extension is refused if it would
    reach this one's start, so it can never reach into this one's period; hence
    an update is refused exactly when its new period overlaps another stored
    period of the lab, and the outcome does not depend on the update order.
    """
    base = as_micros(reservations.filter(F.col("lab_id").isNotNull()))
    extended = base.withColumn("_e", F.col("_e") + F.lit(minutes * MICROS_PER_MINUTE))
    refused = overlaps_earlier(extended, base, earlier_only=False).withColumn("_refused", F.lit(True))
    out = base.join(refused, "id", "left")
    accepted = F.col("_refused").isNull()
    new_end = F.when(accepted, F.col("end_time") + F.expr(f"INTERVAL {minutes} MINUTES")).otherwise(
        F.col("end_time"))
    return out.select("id", "lab_id",
                      F.when(accepted, F.lit("accepted")).otherwise(F.lit("refused")).alias("outcome"),
                      new_end.alias("end_time"))


def _first_gap(room: np.ndarray, at: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """For each place in ``at``, the first from there on with the needed room; the last has room for all."""
    widest = [room]  # at level k, the most room in 2**k places from each
    while 2 ** len(widest) <= len(room):
        half = 2 ** (len(widest) - 1)
        widest.append(np.maximum(widest[-1][:-half], widest[-1][half:]))
    for k in reversed(range(len(widest))):
        inside = at < len(widest[k])
        narrow = inside & (widest[k][np.where(inside, at, 0)] < needed)
        at = at + narrow * 2 ** k
    return at


def reservation_alternatives(refused: DataFrame, reservations: DataFrame, lookup_rows: int = LOOKUP_ROWS) -> DataFrame:
    """For each refused request, the next time its lab is free for as long as it asked.

    That is always the end of a reservation with enough room behind it.  A lab's reservations don't overlap, so
    there are no more of them than fit in time, and each task holds those of one lab.  The requests of a lab
    that many want are spread over several tasks.
    """
    asked = as_micros(refused).select("id", "lab_id", "_s", (F.col("_e") - F.col("_s")).alias("_needed"))
    by_start = Window.partitionBy("lab_id").orderBy("_s")
    gaps = (as_micros(reservations.filter(F.col("lab_id").isNotNull()))
            .select("lab_id", "end_time", "_e", (F.lead("_s").over(by_start) - F.col("_e")).alias("_room")))
    parts = asked.groupBy("lab_id").agg(F.ceil(F.count("*") / F.lit(lookup_rows)).alias("_parts"))

    def look(asked: pa.Table, gaps: pa.Table) -> pa.Table:
        gaps = gaps.sort_by("_e")
        room = gaps["_room"].fill_null(np.iinfo(np.int64).max).to_numpy()
        at = np.searchsorted(gaps["_e"].to_numpy(), asked["_s"].to_numpy(), side="right")
        found = _first_gap(room, at, asked["_needed"].to_numpy())
        return pa.table({"id": asked["id"], "lab_id": asked["lab_id"], "next_start": gaps["end_time"].take(pa.array(found))})

    asked = asked.join(parts, "lab_id").withColumn("_part", F.pmod(F.xxhash64("id"), F.col("_parts"))).drop("_parts")
    gaps = gaps.join(parts, "lab_id").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1))).drop("_parts")
    return (asked.groupBy("lab_id", "_part").cogroup(gaps.groupBy("lab_id", "_part"))
            .applyInArrow(look, "id long, lab_id long, next_start timestamp_ntz"))
