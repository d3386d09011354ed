"""The lab's business rules as column expressions.

* the early-finish bonus rule: a request on an exercise finished strictly
  before its scenario's needed time adds one point to the value it carries;
* the reservation overlap test: two periods of one lab overlap when each starts
  before the other ends (touching periods do not overlap).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labledger.functions.numeric import GRADE_TYPE
from labledger.model import BONUS_MAX, BONUS_MIN

ACCEPTED = "accepted"
OUT_OF_RANGE = "out_of_range"
MAX_REACHED = "max_reached"
NOT_EARLY = "not_early"
UNKNOWN_STUDENT = "unknown_student"


def bonus_outcome(early: Column, bonus: Column) -> Column:
    """Outcome of the bonus rule for a carried value ``bonus``; the first matching case wins.

    ``early`` is null when the exercise is unknown, which never counts as early.
    """
    raised = bonus + F.lit(1)
    in_range = (raised >= BONUS_MIN) & (raised <= BONUS_MAX)
    return (F.when(early & (bonus < 5) & in_range, F.lit(ACCEPTED))
            .when(early & (bonus < 5), F.lit(OUT_OF_RANGE))
            .when(bonus == 5, F.lit(MAX_REACHED))
            .otherwise(F.lit(NOT_EARLY)))


def bonus_stored_value(outcome: Column, bonus: Column) -> Column:
    """Value stored for an accepted request: the carried value plus one point."""
    return F.when(outcome == ACCEPTED, (bonus + F.lit(1)).cast(GRADE_TYPE))


def periods_overlap(s1: Column, e1: Column, s2: Column, e2: Column) -> Column:
    """Half-open periods [s1, e1) and [s2, e2) share some instant."""
    return (s1 < e2) & (e1 > s2)
