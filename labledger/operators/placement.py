"""Placing items one at a time, by start, each at the first of its places that is free.

Who gets a place depends on everybody who came before, so time is cut into stretches with
about the same number of items.  All stretches are worked through side by side, each with
the places that earlier items still hold when it begins.  At first nobody holds any; then
the stretches that began with wrong ones are repeated, until none is left.  The first
stretch is right at once, the next one a round later at the latest, and so on.  In practice
a few rounds do, because what held a place long ago no longer matters.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labledger.functions.numeric import floor_div

HOUR = 3_600_000_000
#: Items in one stretch; one hour's items always stay together.
STRETCH_ITEMS = 10_000


def _with_stretches(items: DataFrame, size: int) -> DataFrame:
    """Add the stretch in which each item starts (``_from``) and the one in which it ends (``_to``)."""
    hours = items.withColumns({"_first": floor_div(F.col("_s"), HOUR), "_last": floor_div(F.col("_e") - 1, HOUR)})
    counts = hours.groupBy(F.col("_first").alias("_hour")).count()
    before = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)  # a row for each hour of the calendar
    stretches = (hours.agg(F.min("_first").alias("a"), F.max("_last").alias("b"))
                 .select(F.explode(F.sequence("a", "b")).alias("_hour")).join(counts, "_hour", "left")
                 .select("_hour", floor_div(F.coalesce(F.sum("count").over(before), F.lit(0)), size).alias("_stretch")).checkpoint())
    return (hours.join(stretches.toDF("_first", "_from"), "_first").join(stretches.toDF("_last", "_to"), "_last")
            .drop("_first", "_last"))


def placed_in_order(items: DataFrame, stretch_items: int = STRETCH_ITEMS) -> DataFrame:
    """Rows (id, place): the place of each item, or null where all its places were taken.

    ``items`` has a unique ``id``, an array ``places`` in order of preference and a half-open period
    (_s, _e) in microseconds.  Items are taken by ascending start, then id.  One without a place is in nobody's way.
    """
    items = _with_stretches(items.select("id", "places", "_s", "_e"), stretch_items).checkpoint()

    def place(rows: pa.Table, held: pa.Table) -> pa.Table:
        until = dict(zip(held["place"].to_pylist(), held["until"].to_pylist(), strict=True))
        rows = rows.sort_by([("_s", "ascending"), ("id", "ascending")])
        got = []
        for places, start, end in zip(*(rows[c].to_pylist() for c in ("places", "_s", "_e")), strict=True):
            free = next((p for p in places or () if until.get(p, start) <= start), None)
            if free is not None:
                until[free] = end
            got.append(free)
        return pa.table({"id": rows["id"], "place": pa.array(got, pa.int64()), "_e": rows["_e"], "_from": rows["_from"], "_to": rows["_to"]})

    def run(rows: DataFrame, held: DataFrame) -> DataFrame:
        return (rows.groupBy("_from").cogroup(held.groupBy("_from"))
                .applyInArrow(place, "id long, place long, _e long, _from long, _to long"))

    def carried(placed: DataFrame) -> DataFrame:
        """The places held into later stretches."""
        return (placed.where("place is not null and _to > _from")
                .select("place", "_e", F.explode(F.sequence(F.col("_from") + 1, F.col("_to"))).alias("_from"))
                .groupBy("_from", "place").agg(F.max("_e").alias("until")))

    held = carried(items.withColumn("place", F.lit(None).cast("long")))
    placed = run(items, held).checkpoint()
    while True:
        now = carried(placed).checkpoint()
        wrong = now.exceptAll(held).union(held.exceptAll(now)).select("_from").distinct().checkpoint()
        if wrong.isEmpty():
            return placed.select("id", "place")
        again = run(items.join(wrong, "_from", "left_semi"), now.join(wrong, "_from", "left_semi"))
        placed = placed.join(wrong, "_from", "left_anti").unionByName(again).checkpoint()
        held = now
