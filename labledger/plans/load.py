"""Validated bulk load of the ten entity tables.

Tables are validated in load order, parents first, so that a foreign key is
checked against the rows its parent table actually accepted.  Identical copies
of a row count once.  A row is accepted when it breaks no rule; otherwise it
yields one quarantine row per broken rule:

* ``not_null``    a required column is null;
* ``length``      a name, reference or address is over its declared length once
                  trailing spaces are dropped (a value over only by trailing
                  spaces is stored cut to the limit);
* ``parse``       a scenario's needed time is not H:MM or H:MM:SS within 24 hours;
* ``enum``        a level or type is not exactly one of the declared labels;
* ``check``       end not after start, a grade outside 0..20, an unknown status;
* ``unique``      different rows share an id (all are rejected), or a CVE
                  reference or name or a VM address is already held by a lower id;
* ``foreign_key`` a non-null reference names no accepted row of its parent.

Accepted grades are stored with their derived final grade.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labledger.functions.numeric import final_grade
from labledger.functions.times import needed_seconds
from labledger.model import (
    ENUMS,
    GRADE_MAX,
    GRADE_MIN,
    KEYS,
    LENGTH_LIMITS,
    LOAD_ORDER,
    LONG_TEXTS,
    RAW_SCHEMAS,
    REPORT_STATUSES,
    UNIQUE_COLUMNS,
    load_foreign_keys,
    required_columns,
)
from labledger.operators.dedupe import VERSIONS, merge_copies
from labledger.sources.store import is_committed, write_once
from labledger.operators.validate import (
    BROKEN,
    Rule,
    cut_to_limits,
    flag_missing_parent,
    length_rules,
    not_null_rules,
    passed,
    quarantine_rows,
    tag_broken,
)


def _value_rules(table: str) -> list[Rule]:
    """Rules on a single row's values (parse, enum and check)."""
    rules: list[Rule] = []
    if table == "attack_scenarios":
        nt = F.col("needed_time")
        rules.append(Rule("parse", "needed_time", nt.isNotNull() & needed_seconds(nt).isNull()))
    for column, labels in ENUMS.get(table, {}).items():
        rules.append(Rule("enum", column, ~F.col(column).isin(*labels)))
    if table == "exercises":
        rules.append(Rule("check", "end_time", ~(F.col("end_time") > F.col("start_time"))))
    if table == "grades":
        for c in ("exercise_grade", "report_grade"):
            rules.append(Rule("check", c, ~F.col(c).between(GRADE_MIN, GRADE_MAX)))
    if table == "reports":
        rules.append(Rule("check", "status", ~F.col("status").isin(*REPORT_STATUSES)))
    return rules


def row_ids(table: str) -> tuple:
    """Columns naming a row in reports: the first key column, and the second one for link rows."""
    first, *second = KEYS[table]
    return F.col(first), F.col(second[0]) if second else None


def as_stored(table: str, column: str) -> Column:
    """A text column as it is stored: cut to its declared length."""
    limit = LENGTH_LIMITS.get(table, {}).get(column)
    value = F.col(column)
    return F.when(F.length(value) > limit, F.substring(value, 1, limit)).otherwise(value) if limit else value


def stored_columns(table: str, texts: bool = True) -> list[str]:
    """Columns of a stored table, with or without its long texts."""
    return [f.name for f in RAW_SCHEMAS[table].fields if texts or f.name not in LONG_TEXTS.get(table, ())]


def row_rules(table: str) -> list[Rule]:
    """Rules that a row breaks or keeps by itself, whatever else is stored."""
    return (not_null_rules(required_columns(table)) + length_rules(LENGTH_LIMITS.get(table, {}))
            + _value_rules(table))


class BulkLoad:
    """Accepted rows and quarantine rows of the entity tables, built lazily per table.

    ``accepted(t)`` and ``quarantine(t)`` are DataFrame plans.  Building one only looks up
    the keys that occur again and the references that name no row.
    """

    def __init__(self, raw: Mapping[str, DataFrame],
                 store: str | None = None,
                 parent_keys: Callable[[str], DataFrame | None] | None = None):
        """``store`` (optional) is a folder where each accepted table is written once
        and read back; a table already committed there is read without building
        its validation plan, and children check their foreign keys against the
        written rows.  ``parent_keys`` (optional) gives the key set a parent
        table offers to foreign keys (for example stored rows plus an accepted
        batch); when it returns None the parent's accepted rows are used."""
        self.raw = raw
        self.store = store
        self.parent_keys = parent_keys
        self._tagged: dict[str, DataFrame] = {}
        self._accepted: dict[tuple[str, bool], DataFrame] = {}

    def _tag(self, table: str) -> DataFrame:
        if table in self._tagged:
            return self._tagged[table]
        key = KEYS[table]
        rows = merge_copies(self.raw[table], key)
        rules = row_rules(table)
        helpers = [VERSIONS]
        if len(key) == 1:
            rules.append(Rule("unique", "id", F.col(VERSIONS) > 1))
        for column in UNIQUE_COLUMNS.get(table, ()):
            stored = as_stored(table, column)
            first = f"_first_{column}"
            rows = rows.withColumn(
                first, F.min("id").over(Window.partitionBy(stored)))
            rules.append(Rule("unique", column, stored.isNotNull() & (F.col(first) < F.col("id"))))
            helpers.append(first)
        rows, orphan_rules = self.flag_orphans(rows, table)
        rules += orphan_rules
        helpers += [f"_orphan_{r.column}" for r in orphan_rules]
        tagged = tag_broken(rows, rules).drop(*helpers)
        self._tagged[table] = tagged
        return tagged

    def flag_orphans(self, rows: DataFrame, table: str) -> tuple[DataFrame, list[Rule]]:
        """``rows`` with a column _orphan_<column> for each foreign key of ``table``, and its rules."""
        rules = []
        for fk in load_foreign_keys(table):
            flag = f"_orphan_{fk.column}"
            parents = self.parent_keys(fk.parent) if self.parent_keys is not None else None
            if parents is None:
                parents = self.accepted(fk.parent, texts=False).select(KEYS[fk.parent][0])
            rows = flag_missing_parent(rows, fk.column, parents, flag)
            rules.append(Rule("foreign_key", fk.column, F.col(flag)))
        return rows, rules

    def finish(self, table: str, rows: DataFrame) -> DataFrame:
        """Values as stored: names cut to their limits, grades with their final grade."""
        rows = cut_to_limits(rows, LENGTH_LIMITS.get(table, {}))
        if table == "grades":
            rows = rows.withColumn("final_grade", final_grade("report_grade", "exercise_grade"))
        return rows

    def _accepted_path(self, table: str, texts: bool) -> str:
        """Folder of the accepted rows; the one without long texts only serves until they are written whole."""
        whole = f"{self.store}/{table}"
        if texts or table not in LONG_TEXTS or is_committed(self.raw[table].sparkSession, whole):
            return whole
        return f"{self.store}/without_texts/{table}"

    def _write(self, table: str, texts: bool = True) -> None:
        """Write the table's accepted rows, and its rejected ones as they came with the rules they break.

        Rejected rows go first, so that a table whose accepted rows are complete is done.  The rows are
        read anew for each of the two: what they are judged by is found already, and keeping them
        in between would store all their text once more.
        """
        accepted, rejected = self._accepted_path(table, texts), f"{self.store}/rejected/{table}"
        if not is_committed(self.raw[table].sparkSession, accepted):
            columns = [f.name for f in RAW_SCHEMAS[table].fields]
            tagged = self._tag(table)
            write_once(tagged.filter(F.size(BROKEN) > 0).select(*columns, BROKEN), rejected)
            write_once(self.finish(table, passed(tagged)).select(*stored_columns(table, texts)), accepted)

    def accepted(self, table: str, texts: bool = True) -> DataFrame:
        """Rows of ``table`` that break no rule, as they are stored.

        ``texts=False`` leaves out the columns of LONG_TEXTS, so that a job without need of them doesn't store them.
        """
        if (table, texts) in self._accepted:
            return self._accepted[table, texts]
        columns = stored_columns(table, texts)
        if self.store is not None:
            self._write(table, texts)
            rows = self.raw[table].sparkSession.read.parquet(self._accepted_path(table, texts)).select(*columns)
        else:
            rows = self.finish(table, passed(self._tag(table))).select(*columns)
        self._accepted[table, texts] = rows
        return rows

    def quarantine(self, table: str, merge: bool = True) -> DataFrame:
        rid, rid2 = row_ids(table)
        if self.store is not None:
            self._write(table)
            rejected = self.raw[table].sparkSession.read.parquet(f"{self.store}/rejected/{table}")
            return quarantine_rows(rejected, table, rid, rid2, merge)
        return quarantine_rows(self._tag(table), table, rid, rid2, merge)

    def prepare(self, tables: tuple[str, ...] = LOAD_ORDER, threads: int = 4, texts: bool = True) -> None:
        """Write ``tables`` and their ancestors, running tables of one level concurrently.

        Ancestors only serve to check references, so they are written without long texts,
        as ``tables`` are with ``texts=False``.

        A table's level is one more than its deepest parent's, so every table in
        a level only needs tables that are already written.  Spark runs jobs
        submitted from several threads side by side, which overlaps their
        scheduling latency.  Without a store there is nothing to prepare.
        """
        if self.store is None:
            return
        needed: set[str] = set()

        def visit(t: str) -> None:
            if t in needed:
                return
            needed.add(t)
            for fk in load_foreign_keys(t):
                visit(fk.parent)
        for t in tables:
            visit(t)
        levels: dict[str, int] = {}
        for t in LOAD_ORDER:
            parents = [levels[fk.parent] for fk in load_foreign_keys(t)]
            levels[t] = 1 + max(parents, default=-1)
        for level in sorted(set(levels.values())):
            batch = [t for t in LOAD_ORDER if t in needed and levels[t] == level]
            if len(batch) == 1:
                self._write(batch[0], texts and batch[0] in tables)
            elif batch:
                with ThreadPoolExecutor(max_workers=min(threads, len(batch))) as pool:
                    list(pool.map(self._write, batch, [texts and t in tables for t in batch]))

    def all_quarantine(self) -> DataFrame:
        """Quarantine rows of every table; copies are merged once after the union."""
        self.prepare()
        frames = [self.quarantine(t, merge=False) for t in LOAD_ORDER]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.dropDuplicates()
