"""When, and in which landed files, each source rule was broken.

Every day's loads are checked against what had landed until then, so a day's results never change
later. They are kept in a table, to which each run adds the days that are new.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.operators.checks import AcceptedValues, NotNull, Rule, Unique, counted_value
from martsmith.plans import sales
from martsmith.sources.store import TableStore, new_run_dir
from martsmith.sources.tables import source_scan

HISTORY = "contract_breaches"
_DAY, _FILE = "ingest_date", "_source_file"


def _values_by_file(df: DataFrame, rules: Sequence[tuple[int, Rule]]) -> DataFrame:
    """How many rows each file of a day adds to each value that the rules count."""
    entries = F.array_compact(F.array(*[counted_value(i, r) for i, r in rules]))
    return (df.select(_DAY, _FILE, F.inline(entries)).groupBy("rule", "value", _DAY, _FILE)
            .agg(F.count(F.lit(1)).alias("n")))


def daily_breaches(df: DataFrame, rules: Sequence[Rule], after: str | None = None) -> DataFrame:
    """Breaches of each rule on each load day later than ``after`` (None: on all days).

    A row breaks a ``unique`` rule if another row of the same or an earlier day has its value; the
    other rules look at single rows and read only the new days. One row per rule and day:
    ``day_rows``, ``failing_rows``, ``failing_files`` and ``worst_file``, the file with most failing rows
    (of equals the first by name). Values are counted per file before they are shuffled, so a value on
    a third of all rows takes one row per file and day.
    """
    new = F.lit(True) if after is None else F.col(_DAY) > after
    numbered = list(enumerate(rules))
    unique = [(i, r) for i, r in numbered if isinstance(r, Unique)]
    single = [(i, r) for i, r in numbered if not isinstance(r, Unique)]
    parts = []
    if single:
        parts.append(_values_by_file(df.where(new), single).drop("value"))
    if unique:
        so_far = F.sum("n").over(Window.partitionBy("rule", "value").orderBy(_DAY))  # all files of a day count together
        parts.append(_values_by_file(df, unique).withColumn("so_far", so_far).where((F.col("so_far") > 1) & new)
                     .drop("value", "so_far"))
    files = reduce(DataFrame.unionByName, parts).groupBy("rule", _DAY, _FILE).agg(F.sum("n").alias("n"))
    failing = files.groupBy("rule", _DAY).agg(
        F.sum("n").alias("failing_rows"), F.count(F.lit(1)).alias("failing_files"),
        F.min_by(_FILE, F.struct(-F.col("n"), F.col(_FILE))).alias("worst_file"))
    names = F.array(*[F.struct(F.lit(i).alias("rule"), F.lit(r.column_name if isinstance(r, Unique) else r.column).alias("column_name"),
                               F.lit(r.name).alias("check_name")) for i, r in numbered])
    days = df.where(new).groupBy(_DAY).agg(F.count(F.lit(1)).alias("day_rows")).select("*", F.inline(names))
    return days.join(failing, ["rule", _DAY], "left").select(
        "column_name", "check_name", _DAY, "day_rows", F.coalesce("failing_rows", F.lit(0)).alias("failing_rows"),
        F.coalesce("failing_files", F.lit(0)).alias("failing_files"), "worst_file")


def record_breaches(store: TableStore, tables: Mapping[str, DataFrame], contracts: Mapping[str, Sequence[Rule]]) -> DataFrame:
    """Add the breaches of all load days since the last run to the stored history, and return all of it.

    Run it once a day's loads are complete: a day that is recorded isn't checked again.
    """
    kept = store.read(HISTORY)
    last = {} if kept is None else dict(kept.groupBy("table_name").agg(F.max(_DAY)).collect())
    parts = [] if kept is None else [kept]
    parts += [daily_breaches(tables[name], rules, last.get(name)).select(F.lit(name).alias("table_name"), "*")
              for name, rules in contracts.items()]
    return store.write(reduce(DataFrame.unionByName, parts), HISTORY)


def source_breaches(spark: SparkSession, root: str) -> DataFrame:
    """The source rules' breaches on every load day of the order and customer feeds."""
    store = TableStore(spark, new_run_dir(spark, "source_breaches"))
    return record_breaches(store, {name: source_scan(spark, root, name) for name in sales.SOURCE_CONTRACTS}, sales.SOURCE_CONTRACTS)


def _rule_sql(table: str, rule: Rule) -> str:
    column = rule.column
    if isinstance(rule, NotNull):
        fails = f"{column} IS NULL"
    elif isinstance(rule, AcceptedValues):
        fails = f"coalesce({column} NOT IN ({', '.join(repr(v) for v in rule.values)}), false)"
    else:
        fails = f"{column} IS NOT NULL AND count(*) OVER (PARTITION BY {column} ORDER BY ingest_date) > 1"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule.name}' AS check_name, ingest_date,
       sum(n)::BIGINT AS day_rows, sum(bad)::BIGINT AS failing_rows, count(*) FILTER (WHERE bad > 0) AS failing_files,
       first(_source_file ORDER BY bad DESC, _source_file) FILTER (WHERE bad > 0) AS worst_file
FROM (SELECT ingest_date, _source_file, count(*) AS n, count(*) FILTER (WHERE fails) AS bad
      FROM (SELECT ingest_date, _source_file, {fails} AS fails FROM {table}) GROUP BY ALL)
GROUP BY ingest_date"""


SOURCE_BREACHES_SQL = " UNION ALL ".join(_rule_sql(t, r) for t, rules in sales.SOURCE_CONTRACTS.items() for r in rules)
