"""How lab machines and reserved labs are used over time.

All periods are half-open, so one that starts as another ends does not overlap it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labledger.functions.numeric import floor_div
from labledger.operators.intervals import MICROS_PER_MINUTE, as_micros, epoch_micros, overlaps_between
from labledger.operators.placement import placed_in_order

HOUR = 60 * MICROS_PER_MINUTE
WEEK_HOURS = 168
WEEK = WEEK_HOURS * HOUR
#: Hours from the Monday before 1970-01-01, a Thursday, to that day.
TO_MONDAY = 72


def vm_peak_concurrency(vms: DataFrame, exercises: DataFrame) -> DataFrame:
    """Per VM: the most exercises that ran on it at one moment, and the first moment with that many.

    Starts count up and ends count down; the running count is carried from day to day by
    each day's sum, so a busy VM is spread over as many tasks as it has days.
    """
    e = exercises.filter(F.col("vm_id").isNotNull())
    steps = (e.select("vm_id", F.inline(F.array(F.struct(F.col("start_time").alias("at"), F.lit(1).alias("step")),
                                                F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("step")))))
             .groupBy("vm_id", "at").agg(F.sum("step").alias("step"))
             .withColumn("day", F.to_date("at")))
    earlier = Window.partitionBy("vm_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (steps.groupBy("vm_id", "day").agg(F.sum("step").alias("_net"))
            .select("vm_id", "day", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("_before")))
    today = Window.partitionBy("vm_id", "day").orderBy("at")
    running = (steps.join(days, ["vm_id", "day"])
               .withColumn("running", F.col("_before") + F.sum("step").over(today)))
    # The largest count, and of its moments the earliest.
    top = running.groupBy("vm_id").agg(F.max(F.struct("running", -epoch_micros("at"), "at")).alias("top"))
    return (vms.select(F.col("id").alias("vm_id")).join(top, "vm_id", "left")
            .select("vm_id", F.coalesce(F.col("top.running"), F.lit(0)).cast("bigint").alias("peak"),
                    F.col("top.at").alias("peak_start")))


def reservation_usage(reservations: DataFrame, vms: DataFrame, exercises: DataFrame) -> DataFrame:
    """Per reservation of a lab: exercises that ran on the lab's machines meanwhile, and the time they used.

    Reservations of a lab never overlap each other, so an exercise meets few of them.  Time when several
    exercises ran counts once: sorted by start, each adds what lies behind the latest end before it.
    """
    held = as_micros(reservations.filter(F.col("lab_id").isNotNull())).select("id", "lab_id", "_s", "_e")
    machines = vms.select(F.col("id").alias("vm_id"), "lab_id").filter(F.col("lab_id").isNotNull())
    ran = as_micros(exercises.join(machines, "vm_id")).select("id", "lab_id", "_s", "_e")
    met = overlaps_between(held, ran).select(
        "first_id", F.greatest("_s1", "_s2").alias("_s"), F.least("_e1", "_e2").alias("_e"))
    before = Window.partitionBy("first_id").orderBy("_s", "_e").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("_e") - F.greatest(F.col("_s"), F.max("_e").over(before)), F.lit(0))
    used = (met.withColumn("_fresh", fresh).groupBy("first_id")
            .agg(F.count("*").alias("exercises"), floor_div(F.sum("_fresh"), 1_000_000).alias("used_seconds")))
    return (held.join(used, F.col("id") == F.col("first_id"), "left")
            .select(F.col("id").alias("reservation_id"), "lab_id",
                    *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("exercises", "used_seconds"))))


def _monday(micros: Column) -> Column:
    """The last Monday 00:00 that is not after a moment."""
    return micros - F.pmod(micros + F.lit(TO_MONDAY * HOUR), F.lit(WEEK))


def lab_hourly_occupancy(reservations: DataFrame, vms: DataFrame) -> DataFrame:
    """Per lab and hour of the week: the share of time that reservations hold the lab.

    The time measured is whole weeks around all reservations.  A reservation's whole weeks are added to
    every hour as a number; only what remains, less than a week, becomes a row for each hour.
    """
    held = as_micros(reservations.filter(F.col("lab_id").isNotNull())).select("lab_id", "_s", "_e")
    span = held.agg((_monday(F.max("_e") - 1) + F.lit(WEEK) - _monday(F.min("_s"))).alias("span"))
    weeks = floor_div(F.col("_e") - F.col("_s"), WEEK)
    whole = held.groupBy("lab_id").agg(F.sum(weeks).alias("_weeks"))
    rest = held.withColumn("_e", F.col("_e") - weeks * F.lit(WEEK)).where("_e > _s")
    hours = (rest.withColumn("_h", F.explode(F.sequence(floor_div(F.col("_s"), HOUR), floor_div(F.col("_e") - 1, HOUR))))
             .groupBy("lab_id", F.pmod(F.col("_h") + F.lit(TO_MONDAY), F.lit(WEEK_HOURS)).alias("_hour"))
             .agg(F.sum(F.least(F.col("_e"), (F.col("_h") + 1) * HOUR) - F.greatest(F.col("_s"), F.col("_h") * HOUR)).alias("_held")))
    labs = held.select("lab_id").union(vms.select("lab_id").dropna()).distinct()
    grid = labs.withColumn("_hour", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(WEEK_HOURS - 1).cast("bigint"))))
    total = F.coalesce("_held", F.lit(0)) + F.coalesce("_weeks", F.lit(0)) * F.lit(HOUR)
    return (grid.join(hours, ["lab_id", "_hour"], "left").join(whole, "lab_id", "left")
            .withColumn("_span", span.scalar()).where("_span is not null")
            .select("lab_id", (floor_div(F.col("_hour"), 24) + 1).cast("int").alias("weekday"), (F.col("_hour") % 24).cast("int").alias("hour"),
                    (total / (F.col("_span") / F.lit(WEEK_HOURS))).alias("occupancy")))


def prepared_vm_assignment(exercises: DataFrame, links: DataFrame) -> DataFrame:
    """Give each exercise the lowest VM that is prepared for its scenario and free all the while.

    Exercises are taken by start, then id.  ``links`` are the accepted (id_attack_scenario, id_vm) pairs.
    Output: exercise_id, outcome (assigned, none_free or not_prepared), vm_id.
    """
    prepared = links.groupBy(F.col("id_attack_scenario").alias("attack_scenario_id")).agg(
        F.sort_array(F.collect_set(F.col("id_vm").cast("bigint"))).alias("places"))
    wanted = as_micros(exercises.join(prepared, "attack_scenario_id", "left")).select("id", "places", "_s", "_e").checkpoint()
    placed = placed_in_order(wanted.where("places is not null"))
    outcome = (F.when(F.col("place").isNotNull(), "assigned").when(F.col("places").isNotNull(), "none_free")
               .otherwise("not_prepared"))
    return (wanted.join(placed, "id", "left")
            .select(F.col("id").cast("bigint").alias("exercise_id"), outcome.alias("outcome"), F.col("place").alias("vm_id")))
