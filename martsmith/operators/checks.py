"""Data contracts: rules, their violations and one report row per rule.

Each rule kind returns the rows or values that break it, so a failing check
can be inspected, and also folds into a report row

    (table_name, column_name, check_name, failing_rows, failing_groups, status)

``failing_rows`` counts violating rows (for ``unique``: all rows whose value
occurs more than once); ``failing_groups`` counts distinct failing values,
NULL counting as one. NULLs pass ``unique``, ``accepted_values``,
``relationships`` and ``positive``; they are left to ``not_null``.
Comparisons are exact: case and spaces matter.

Plan: all rules of one table that need no other table share one column-pruned
scan and one grouped count of (rule, value) with map-side partial aggregation.
Only values that break a rule, or that have to be unique, enter it, so the
shuffle carries one row per such value and task, never the table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import lookup_join

REPORT_SCHEMA = ("table_name string, column_name string, check_name string, "
                 "failing_rows bigint, failing_groups bigint, status string")


@dataclass(frozen=True)
class NotNull:
    column: str
    name: str = "not_null"


@dataclass(frozen=True)
class Unique:
    column: str | Column
    label: str | None = None
    name: str = "unique"

    @property
    def column_name(self) -> str:
        return self.label or str(self.column)


@dataclass(frozen=True)
class AcceptedValues:
    column: str
    values: tuple[str, ...]
    name: str = "accepted_values"


@dataclass(frozen=True)
class Relationship:
    column: str
    parent: str
    parent_column: str
    name: str = "relationships"


@dataclass(frozen=True)
class Positive:
    column: str
    name: str = "positive"


@dataclass(frozen=True)
class CustomRule:
    """Any function from a table to its violating rows, counted by ``column``."""
    column: str
    name: str
    violations: Callable[[DataFrame], DataFrame] = field(compare=False)


Rule = NotNull | Unique | AcceptedValues | Relationship | Positive | CustomRule


# ---------------------------------------------------------------- violations


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL, repeats kept."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Non-NULL values that occur in more than one row, with ``row_count``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    not_null = reduce(lambda a, b: a & b, [c.isNotNull() for c in cols])
    return (df.where(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values`` with ``row_count``, the number of their rows."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(list(values)))
            .groupBy(c.alias("rejected_value")).agg(F.count(F.lit(1)).alias("row_count")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field_: str,
                        hot: dict | None = None) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no equal ``field_`` in the parent.

    The parent is reduced to its distinct keys before the anti join, so a
    parent listing a key many times costs one row per key. Child values that
    hold a large share of the rows are salted (:func:`lookup_join`); ``hot``
    may carry their salt counts when they are already known.
    """
    keys = parent.select(F.col(field_).alias(column)).where(F.col(column).isNotNull()).distinct()
    c = child.where(F.col(column).isNotNull())
    return lookup_join(c, keys, column, "left_anti", hot=hot)


def check_positive(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column <= 0``; zero fails and NULL passes."""
    return df.where(F.col(column) <= 0)


# ---------------------------------------------------------------- report


def _report_row(table: str, column: str, check: str, rows: Column, groups: Column) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"),
        rows.cast("bigint").alias("failing_rows"),
        groups.cast("bigint").alias("failing_groups"),
    ]


def _rule_report(table: str, df: DataFrame, rule: Rule, tables: Mapping[str, DataFrame]) -> DataFrame:
    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy(rule.column).agg(F.count(F.lit(1)).alias("row_count"))

    if isinstance(rule, Relationship):
        # Counted before the join: each value is then one row, and none is hot.
        counts = check_relationships(counted(df), rule.column, tables[rule.parent], rule.parent_column, hot={})
    elif isinstance(rule, CustomRule):
        counts = counted(rule.violations(df))
    else:
        raise TypeError(f"unsupported rule {rule!r}")
    return counts.agg(*_report_row(table, rule.column, rule.name, F.coalesce(F.sum("row_count"), F.lit(0)),
                                   F.count(F.lit(1))))


def counted_value(number: int, rule: Rule) -> Column:
    """The rule's number and a row's value, if that breaks the rule or has to be unique; else NULL."""
    c = F.col(rule.column) if isinstance(rule.column, str) else rule.column
    if isinstance(rule, NotNull):
        counts = c.isNull()
    elif isinstance(rule, Unique):
        counts = c.isNotNull()
    elif isinstance(rule, AcceptedValues):
        counts = c.isNotNull() & ~c.isin(list(rule.values))
    else:
        counts = c <= 0
    return F.when(counts, F.struct(F.lit(number).alias("rule"), c.cast("string").alias("value")))


def _column_rules_report(table: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """All rules on single columns of one table from one scan and one grouped count."""
    entries = [counted_value(i, r) for i, r in enumerate(rules)]
    counts = (df.select(F.inline(F.array_compact(F.array(*entries))))
              .groupBy("rule", "value").agg(F.count(F.lit(1)).alias("row_count")))
    unique = [i for i, r in enumerate(rules) if isinstance(r, Unique)]
    failing = counts.where(~F.col("rule").isin(unique) | (F.col("row_count") > 1)) if unique else counts
    # One aggregate without keys has a row even if nothing fails; it is then turned to one row per rule.
    wide = failing.agg(*[F.struct(F.coalesce(F.sum(F.when(F.col("rule") == i, F.col("row_count"))), F.lit(0)).alias("rows"),
                                  F.count_if(F.col("rule") == i).alias("groups")).alias(f"rule_{i}")
                         for i in range(len(rules))])
    return wide.select(F.inline(F.array(*[
        F.struct(*_report_row(table, r.column_name if isinstance(r, Unique) else r.column, r.name,
                              F.col(f"rule_{i}.rows"), F.col(f"rule_{i}.groups")))
        for i, r in enumerate(rules)])))


def contract_report(tables: Mapping[str, DataFrame], contracts: Mapping[str, Sequence[Rule]]) -> DataFrame:
    """One row per declared rule, with ``status`` pass or fail.

    ``tables`` maps names to DataFrames (parents of relationships included);
    ``contracts`` maps a table name to its rules.
    """
    parts: list[DataFrame] = []
    for table, rules in contracts.items():
        df = tables[table]
        single = [r for r in rules if isinstance(r, NotNull | Unique | AcceptedValues | Positive)]
        if single:
            parts.append(_column_rules_report(table, df, single))
        parts += [_rule_report(table, df, r, tables) for r in rules if r not in single]
    out = reduce(lambda a, b: a.unionByName(b), parts)
    out = out.withColumn("status", F.when(F.col("failing_rows") == 0, "pass").otherwise("fail"))
    return out.select("table_name", "column_name", "check_name", "failing_rows",
                      "failing_groups", "status")


def gate_passes(report: DataFrame) -> bool:
    """True when no rule of the report failed; only a count returns to the driver."""
    return report.where(F.col("status") != "pass").limit(1).count() == 0


class ContractFailure(RuntimeError):
    """A contract gate found failing rules; nothing downstream was built."""


# ---------------------------------------------------------------- quarantine


def rule_reasons(rules: Sequence[Rule], extra: Mapping[str, Column] | None = None) -> Column:
    """Sorted array of ``kind:column`` codes of the row-level rules a row breaks.

    ``extra`` adds codes whose condition needs more than the row itself
    (such as a uniqueness flag joined in beforehand).
    """
    conds = []
    for r in rules:
        c = F.col(r.column)
        if isinstance(r, NotNull):
            conds.append(F.when(c.isNull(), F.lit(f"not_null:{r.column}")))
        elif isinstance(r, AcceptedValues):
            conds.append(F.when(c.isNotNull() & ~c.isin(list(r.values)),
                                F.lit(f"accepted_values:{r.column}")))
        elif isinstance(r, Positive):
            conds.append(F.when(c <= 0, F.lit(f"positive:{r.column}")))
    for code, cond in (extra or {}).items():
        conds.append(F.when(cond, F.lit(code)))
    return F.array_sort(F.array_compact(F.array(*conds)))


def split_quarantine(df: DataFrame, reasons: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into (passing rows, rows with a non-empty ``reasons`` array)."""
    tagged = df.withColumn("reasons", reasons)
    good = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = tagged.where(F.size("reasons") > 0)
    return good, bad
