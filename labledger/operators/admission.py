"""First come, first served over claims, in rounds of joins.

Every item claims one or more places, and of several items that claim the same place
only one can have it.  Taken one at a time by ascending id, an item is admitted unless
an admitted one is in its way; refused items are in nobody's way.

The same outcome is reached in rounds.  An item with the lowest id at all its places has
nobody before it, so all such items are admitted at once; then whoever they are in the way
of is refused, and the rest goes on.  Each round decides the first of every chain of rivals,
so the number of rounds grows with the longest such chain and not with the number of items,
and no task ever has to hold all the rivals for a place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def admitted_in_order(claims: DataFrame, places: Sequence[str], in_the_way: Column | None = None) -> DataFrame:
    """The ids that are admitted when items are taken by ascending id, one row each.

    ``claims`` has a row for each item and place: ``id``, the columns ``places`` and others.
    ``in_the_way`` tells for two items at the same place whether the admitted one, ``a``,
    keeps the waiting one, ``w``, out; by default it always does.  Claims with a null id or place are ignored.
    """
    waiting = claims.dropna(subset=["id", *places]).checkpoint()
    admitted = None
    while not waiting.isEmpty():
        first = waiting.groupBy(*places).agg(F.min("id").alias("_first"))
        winners = (waiting.join(first, list(places)).groupBy("id")
                   .agg(F.max("_first").alias("_last"), F.min("_first").alias("_first"))
                   .where("_first = id and _last = id").select("id").checkpoint())
        admitted = winners if admitted is None else admitted.unionByName(winners)
        rest = waiting.join(winners, "id", "left_anti")
        taken = waiting.join(winners, "id", "left_semi")
        same = [F.col(f"w.{p}") == F.col(f"a.{p}") for p in places]
        out = (rest.alias("w").join(taken.alias("a"), same if in_the_way is None else [*same, in_the_way], "left_semi")
               .select("id").distinct())
        waiting = rest.join(out, "id", "left_anti").checkpoint()
    return admitted if admitted is not None else waiting.select("id")
