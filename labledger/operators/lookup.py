"""Small sides of joins, found first so that the large side stays where it is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows up to which a table of a few numbers is sent to every executor.
SENT_ROWS = 1_000_000


def lookup(found: DataFrame) -> DataFrame:
    """``found``, computed now, for the small side of a join.

    It is sent to all executors if it has at most SENT_ROWS rows, so that the other side isn't
    shuffled.  A larger one is left to a shuffled join.
    """
    found = found.checkpoint()
    return F.broadcast(found) if found.count() <= SENT_ROWS else found
