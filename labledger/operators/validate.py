"""Rule-by-rule validation that splits rows into accepted rows and quarantine rows.

Each rule is a boolean column that is true when a row breaks it; a null result
passes, as a SQL CHECK does.  All rules of a table are evaluated in one
projection, and a rejected row yields one quarantine row per broken rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labledger.operators.lookup import lookup

BROKEN = "_broken"

QUARANTINE_COLUMNS = ("table_name", "row_id", "row_id2", "rule", "column_name")


@dataclass(frozen=True)
class Rule:
    name: str
    column: str | None
    broken: Column


def tag_broken(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``_broken``: the (rule, column_name) pairs a row breaks, empty when it passes."""
    if not rules:
        empty = F.array().cast("array<struct<rule:string,column_name:string>>")
        return rows.withColumn(BROKEN, empty)
    hits = [F.when(r.broken, F.struct(F.lit(r.name).alias("rule"),
                                      F.lit(r.column).cast("string").alias("column_name")))
            for r in rules]
    return rows.withColumn(BROKEN, F.filter(F.array(*hits), lambda x: x.isNotNull()))


def passed(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.size(BROKEN) == 0).drop(BROKEN)


def quarantine_rows(tagged: DataFrame, table: str, row_id: Column,
                    row_id2: Column | None = None, merge: bool = True) -> DataFrame:
    """One row per rejected row and broken rule; identical results merged unless ``merge`` is off."""
    rid2 = row_id2 if row_id2 is not None else F.lit(None).cast("bigint")
    out = (tagged.filter(F.size(BROKEN) > 0)
            .select(F.lit(table).alias("table_name"), row_id.cast("bigint").alias("row_id"),
                    rid2.cast("bigint").alias("row_id2"), F.explode(BROKEN).alias("b"))
            .select("table_name", "row_id", "row_id2", "b.rule", "b.column_name"))
    return out.dropDuplicates() if merge else out


def not_null_rules(columns: Sequence[str]) -> list[Rule]:
    return [Rule("not_null", c, F.col(c).isNull()) for c in columns]


def length_rules(limits: dict[str, int]) -> list[Rule]:
    """Over the limit once trailing spaces are dropped."""
    return [Rule("length", c, F.length(F.rtrim(F.col(c))) > n) for c, n in limits.items()]


def cut_to_limits(rows: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Store a value that is over its limit only by trailing spaces cut to the limit."""
    for c, n in limits.items():
        rows = rows.withColumn(
            c, F.when(F.length(F.col(c)) > n, F.substring(F.col(c), 1, n)).otherwise(F.col(c)))
    return rows


def flag_missing_parent(rows: DataFrame, column: str, parent_keys: DataFrame,
                        flag: str) -> DataFrame:
    """Add boolean ``flag``: true when non-null ``column`` names no row of ``parent_keys``.

    The values without a parent are found first, by the column alone, and are usually few;
    the rows are then only compared with these.
    """
    missing = f"{flag}_value"
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias("_parent"))
    orphans = lookup(rows.select(F.col(column).alias(missing)).dropna().distinct()
                     .join(parents, F.col(missing) == F.col("_parent"), "left_anti"))
    return (rows.join(orphans, F.col(column) == F.col(missing), "left")
            .withColumn(flag, F.col(missing).isNotNull()).drop(missing))


def apply_defaults(rows: DataFrame, table: str) -> DataFrame:
    """Complete incoming rows to the table's schema.

    A column the rows omit takes its declared default, or null when it has
    none; a column that is present keeps its values, explicit nulls included.
    """
    from labledger.model import DEFAULTS, RAW_SCHEMAS
    schema = RAW_SCHEMAS[table]
    defaults = DEFAULTS.get(table, {})
    present = set(rows.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType))
        else:
            value = defaults.get(field.name)
            cols.append(F.lit(value).cast(field.dataType).alias(field.name))
    return rows.select(*cols)
