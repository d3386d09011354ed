"""Exact decimal and integer-cent arithmetic on columns.

Grades are decimal(4,2).  Means are taken over integer cents and rounded with
integer arithmetic, so that no double or intermediate decimal rounding can move
a result across a half-cent boundary.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

GRADE_TYPE = DecimalType(4, 2)
SUM_TYPE = DecimalType(12, 2)


def to_cents(col: Column | str) -> Column:
    """decimal(p,2) value as a bigint number of cents (exact)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * F.lit(100)).cast("bigint")


def from_cents(cents: Column | str, dtype: DecimalType = GRADE_TYPE) -> Column:
    """bigint cents back to a two-place decimal (exact)."""
    c = F.col(cents) if isinstance(cents, str) else cents
    return (c.cast(DecimalType(20, 0)) * F.lit(Decimal("0.01"))).cast(dtype)


def floor_div(num: Column, den: int | Column) -> Column:
    """Integer division rounded toward minus infinity, exact for bigint inputs."""
    d = den if isinstance(den, Column) else F.lit(den)
    return ((num - F.pmod(num, d)).cast(DecimalType(38, 0)) / d).cast("bigint")


def round_ratio_half_away(num: Column, den: Column) -> Column:
    """round(num / den) to an integer, halves away from zero; null when den is 0 or null.

    ``num`` and ``den`` are bigint; ``den`` is positive.  Used on cent sums so a
    mean in cents rounds exactly as a decimal ROUND(x, 2) does.
    """
    two_den = den * F.lit(2)
    mag = floor_div(F.abs(num) * F.lit(2) + den, two_den)
    return F.when(den > 0, F.when(num < 0, -mag).otherwise(mag))


def mean_grade_rounded(sum_cents: Column, count: Column) -> Column:
    """Mean of a cent sum over a count, rounded half away from zero, as decimal(4,2)."""
    return from_cents(round_ratio_half_away(sum_cents, count))


def final_grade(report_grade: Column | str, exercise_grade: Column | str) -> Column:
    """40% report grade plus 60% exercise grade, exact, rounded to two places.

    A null report grade gives a null final grade.  The decimal product is exact
    (scale 3) and the cast to decimal(4,2) rounds halves away from zero.
    """
    r = F.col(report_grade) if isinstance(report_grade, str) else report_grade
    e = F.col(exercise_grade) if isinstance(exercise_grade, str) else exercise_grade
    return (r * F.lit(Decimal("0.4")) + e * F.lit(Decimal("0.6"))).cast(GRADE_TYPE)
