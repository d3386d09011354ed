"""Interval operators for lab reservations: overlap joins, overlap islands, admission.

Periods are half-open ``[start, end)`` on timestamp_ntz columns, handled as
exact microsecond offsets.  Two periods of one lab overlap when each starts
before the other ends.

Overlap join.  A hash join on the lab alone is quadratic within a lab, and one
lab may be wanted by a large share of all requests.  Each period is therefore
replicated into the fixed-width time buckets it covers and joined on
(lab, bucket); any overlapping pair shares the bucket holding the later start,
and the pair is kept only there, so each pair appears once.

Islands.  Sorted by start within a lab, a period opens a new island when it
starts at or after the latest end of all earlier periods.  That running
maximum is a prefix scan: it is computed inside (lab, day) chunks and the
chunks' maxima are carried forward per lab, so no task ever holds a whole lab.

Admission.  First come, first served: requests are taken by ascending id and
each is refused if it overlaps an already admitted one.  Each claims the hours it
covers, and the claims are settled in rounds (see ``admission``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labledger.functions.numeric import floor_div
from labledger.functions.times import micros_between
from labledger.operators.admission import admitted_in_order

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000
DEFAULT_BUCKET_MINUTES = 60

ADMITTED = "admitted"
OVERLAP = "overlap"


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp_ntz (no time zone involved)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return micros_between(epoch, F.col(col) if isinstance(col, str) else col)


def as_micros(df: DataFrame, start: str = "start_time", end: str = "end_time") -> DataFrame:
    return df.withColumn("_s", epoch_micros(start)).withColumn("_e", epoch_micros(end))


def _bucketed(df: DataFrame, width: int) -> DataFrame:
    """Replicate each period into every bucket it covers (columns ``_s``, ``_e`` in micros)."""
    first = floor_div(F.col("_s"), width)
    last = floor_div(F.col("_e") - F.lit(1), width)
    return df.withColumn("_b", F.explode(F.sequence(first, last)))


def overlap_pairs(periods: DataFrame, bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Unordered pairs of distinct periods of one lab that overlap, each once.

    ``periods``: id, lab_id, _s, _e (non-null lab, end after start).
    Output: first_id, second_id, lab_id, _s1, _e1, _s2, _e2 with first_id < second_id.
    """
    width = bucket_minutes * MICROS_PER_MINUTE
    b = _bucketed(periods.select("id", "lab_id", "_s", "_e"), width)
    left = b.select(F.col("id").alias("first_id"), F.col("lab_id"), F.col("_b"),
                    F.col("_s").alias("_s1"), F.col("_e").alias("_e1")).alias("l")
    right = b.select(F.col("id").alias("second_id"), F.col("lab_id").alias("_lab2"),
                     F.col("_b").alias("_b2"), F.col("_s").alias("_s2"),
                     F.col("_e").alias("_e2")).alias("r")
    cond = ((F.col("l.lab_id") == F.col("r._lab2")) & (F.col("l._b") == F.col("r._b2"))
            & (F.col("l.first_id") < F.col("r.second_id"))
            & (F.col("l._s1") < F.col("r._e2")) & (F.col("l._e1") > F.col("r._s2")))
    later_start = F.greatest(F.col("_s1"), F.col("_s2"))
    return (left.join(right, cond, "inner")
            .filter(F.col("_b") == floor_div(later_start, width))
            .select("first_id", "second_id", "lab_id", "_s1", "_e1", "_s2", "_e2"))


def overlaps_between(first: DataFrame, second: DataFrame,
                     bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Pairs of a period of ``first`` and one of ``second`` that overlap in the same lab, each once.

    Both carry id, lab_id, _s, _e.  Output: first_id, second_id, _s1, _e1, _s2, _e2.
    """
    width = bucket_minutes * MICROS_PER_MINUTE
    sides = [_bucketed(df.select("lab_id", F.col("id").alias(f"{side}_id"), F.col("_s").alias(f"_s{n}"),
                                 F.col("_e").alias(f"_e{n}"), "_s", "_e"), width).drop("_s", "_e")
             for n, (side, df) in enumerate((("first", first), ("second", second)), 1)]
    return (sides[0].join(sides[1], ["lab_id", "_b"])
            .where((F.col("_s1") < F.col("_e2")) & (F.col("_e1") > F.col("_s2"))
                   & (F.col("_b") == floor_div(F.greatest("_s1", "_s2"), width)))
            .drop("lab_id", "_b"))


def overlaps_earlier(periods: DataFrame, candidates: DataFrame,
                     bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
                     earlier_only: bool | None = True) -> DataFrame:
    """Ids of ``periods`` overlapping some period of ``candidates`` in the same lab.

    With ``earlier_only`` the candidate must have a lower id, without it any
    other id; None, for ids that name different things, allows every candidate.  Both inputs carry id, lab_id, _s, _e.  A left semi join stops
    at the first witness.
    """
    width = bucket_minutes * MICROS_PER_MINUTE
    left = _bucketed(periods.select("id", "lab_id", "_s", "_e"), width).alias("l")
    right = (_bucketed(candidates.select("id", "lab_id", "_s", "_e"), width)
             .select(F.col("id").alias("_cid"), F.col("lab_id").alias("_clab"),
                     F.col("_b").alias("_cb"), F.col("_s").alias("_cs"), F.col("_e").alias("_ce"))
             .alias("r"))
    cond = ((F.col("l.lab_id") == F.col("r._clab")) & (F.col("l._b") == F.col("r._cb"))
            & (F.col("l._s") < F.col("r._ce")) & (F.col("l._e") > F.col("r._cs")))
    if earlier_only:
        cond = cond & (F.col("r._cid") < F.col("l.id"))
    elif earlier_only is not None:
        cond = cond & (F.col("r._cid") != F.col("l.id"))
    return left.join(right, cond, "left_semi").select("id").distinct()


def overlap_islands(periods: DataFrame, chunk_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Assign each period to its island of transitively overlapping periods within a lab.

    ``periods``: id, lab_id, _s, _e (non-null lab).  Output adds
    island_no (per lab, ascending in time), island_id (smallest id) and island_size.

    Two small per-chunk summaries carry state across chunks: the latest end
    before each chunk, and the number of islands opened before it.  The
    windowed rows are checkpointed once, so the later aggregations and joins
    scan them instead of recomputing the windows.
    """
    base = periods.select("id", "lab_id", "_s", "_e").withColumn(
        "_chunk", floor_div(F.col("_s"), chunk_micros))
    by_chunk = Window.partitionBy("lab_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    ends = (base.groupBy("lab_id", "_chunk").agg(F.max("_e").alias("_chunk_end"))
            .select("lab_id", "_chunk", F.max("_chunk_end").over(by_chunk).alias("_prev_chunks")))
    order = Window.partitionBy("lab_id", "_chunk").orderBy("_s", "id")
    p = base.join(ends, ["lab_id", "_chunk"], "inner")
    prev_end = F.greatest(F.col("_prev_chunks"),
                          F.max("_e").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    p = p.withColumn("_opens", (prev_end.isNull() | (F.col("_s") >= prev_end)).cast("int"))
    p = p.withColumn("_opened_in_chunk", F.sum("_opens").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    p = p.select("id", "lab_id", "_s", "_e", "_chunk", "_opens", "_opened_in_chunk").checkpoint()
    opened = (p.groupBy("lab_id", "_chunk").agg(F.sum("_opens").alias("_chunk_opens"))
              .select("lab_id", "_chunk",
                      F.coalesce(F.sum("_chunk_opens").over(by_chunk), F.lit(0)).alias("_opens_before")))
    p = (p.join(opened, ["lab_id", "_chunk"], "inner")
         .withColumn("island_no", (F.col("_opens_before") + F.col("_opened_in_chunk")).cast("bigint"))
         .drop("_chunk", "_opens", "_opened_in_chunk", "_opens_before"))
    islands = p.groupBy("lab_id", "island_no").agg(
        F.min("id").alias("island_id"), F.count(F.lit(1)).alias("island_size"))
    return p.join(islands, ["lab_id", "island_no"], "inner")


def admit_first_come(periods: DataFrame, bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Outcome admitted or overlap for each period (id, lab_id, _s, _e; non-null lab).

    Periods are taken by ascending id, and a refused one blocks nobody.
    """
    claims = _bucketed(periods.select("id", "lab_id", "_s", "_e"), bucket_minutes * MICROS_PER_MINUTE)
    overlap = (F.col("w._s") < F.col("a._e")) & (F.col("w._e") > F.col("a._s"))
    admitted = admitted_in_order(claims, ["lab_id", "_b"], overlap).withColumn("_in", F.lit(True))
    return periods.select("id").join(admitted, "id", "left").select(
        "id", F.when(F.col("_in"), F.lit(ADMITTED)).otherwise(F.lit(OVERLAP)).alias("outcome"))
