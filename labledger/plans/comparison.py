"""Grades made comparable between groups that attempted different scenarios.

Each final grade is taken as a common mean plus what the group adds plus what the
scenario adds.  The parts are those with the least squared error, where large additions
cost too, so that a group with a single grade stays close to the mean.

They solve a linear system with one unknown for each group and scenario.  It is solved by
conjugate gradients: each step joins the current direction to the counts of grades by group and
scenario and sums them up again, so the system never leaves the cluster.  The counts are dealt out by
group once and stay where they are: a step sends them the direction and shuffles only sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labledger.operators.lookup import SENT_ROWS

#: The squared error left, as a share of that at the start, at which the solution counts as found.
LEFT = 1e-14


def _by_side(cells: DataFrame, *sums: str) -> DataFrame:
    """Sums over the cells of each group and of each scenario, as rows (kind, id, sums)."""
    sides = (F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("id"), *sums) for kind in ("group", "scenario"))
    return cells.select(F.inline(F.array(*sides))).groupBy("kind", "id").agg(*(F.sum(c).alias(c) for c in sums))


def comparable_grades(exercises: DataFrame, grades: DataFrame) -> DataFrame:
    """Per group and per scenario: its grade rows, and the grade it would have among average others.

    Grades without a final grade and exercises without a group are left out.
    """
    attempts = exercises.dropna(subset=["group_id"]).select(
        F.col("id").alias("exercise_id"), F.col("group_id").alias("group"), F.col("attack_scenario_id").alias("scenario"))
    cells = (attempts.join(grades.dropna(subset=["final_grade"]), "exercise_id").groupBy("group", "scenario")
             .agg(F.count("*").alias("n"), F.sum("final_grade").cast("double").alias("total"))
             .repartition("group").checkpoint())
    rows, total = cells.agg(F.sum("n"), F.sum("total")).first()
    mean = total / rows if rows else 0.0
    # Unknowns are what each side adds (x); the mean is one more, kept as a number.
    side = (_by_side(cells.withColumn("r", F.col("total") - F.col("n") * F.lit(mean)), "n", "r")
            .withColumns({"x": F.lit(0.0), "p": F.col("r") / (F.col("n") + 1)}).checkpoint())
    error = side.agg(F.sum(F.col("r") * F.col("p"))).first()[0] or 0.0
    sent = F.broadcast if side.count() <= SENT_ROWS else lambda direction: direction
    mean_r = mean_p = 0.0
    goal = error * LEFT
    while error > goal:
        p = {kind: sent(side.where(F.col("kind") == kind).select(F.col("id").alias(kind), F.col("p").alias(f"p_{kind}")))
             for kind in ("group", "scenario")}
        moved = (cells.join(p["group"], "group").join(p["scenario"], "scenario")
                 .withColumn("q", F.col("n") * (F.col("p_group") + F.col("p_scenario") + F.lit(mean_p))))
        side = (side.join(_by_side(moved, "q"), ["kind", "id"]).withColumn("q", F.col("q") + F.col("p")).checkpoint())
        pq, mean_q = side.agg(F.sum(F.col("p") * F.col("q")),
                              F.sum(F.when(F.col("kind") == "group", F.col("q") - F.col("p")))).first()
        step = error / (pq + mean_p * mean_q)
        mean, mean_r = mean + step * mean_p, mean_r - step * mean_q
        side = side.withColumns({"x": F.col("x") + F.lit(step) * F.col("p"), "r": F.col("r") - F.lit(step) * F.col("q")})
        scaled = F.col("r") / (F.col("n") + 1)
        left = side.agg(F.sum(F.col("r") * scaled)).first()[0] + mean_r ** 2 / rows
        mean_p = mean_r / rows + left / error * mean_p
        side = side.withColumn("p", scaled + F.lit(left / error) * F.col("p")).drop("q")
        error = left
    return side.select("kind", "id", F.col("n").alias("grade_rows"), (F.col("x") + F.lit(mean)).alias("adjusted_grade"))
