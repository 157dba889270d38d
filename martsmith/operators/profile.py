"""Profiles of landed feeds: loads, repeats, lateness, freshness, skew and schema drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.functions.columns import hours_between, ts_literal


def prior_running_max(df: DataFrame, order_col: str, value_col: str, day_col: str,
                      out: str = "prior_max") -> DataFrame:
    """For each distinct ``order_col`` value, the greatest ``value_col`` over strictly earlier ones.

    Two levels keep every window small: loads are first reduced to one row
    each, a window over the days (bounded by the calendar) gives the maximum of
    all earlier days, and a window partitioned by day gives the maximum of the
    earlier loads of the same day. Returns ``(day_col, order_col, out)``.
    """
    loads = df.groupBy(day_col, order_col).agg(F.max(value_col).alias("__load_max"))
    days = loads.groupBy(day_col).agg(F.max("__load_max").alias("__day_max"))
    before_day = Window.orderBy(day_col).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(day_col, F.max("__day_max").over(before_day).alias("__prev_days"))
    in_day = Window.partitionBy(day_col).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    loads = loads.select(day_col, order_col, F.max("__load_max").over(in_day).alias("__prev_in_day"))
    j = loads.join(days, day_col)
    return j.select(day_col, order_col,
                    F.greatest("__prev_days", "__prev_in_day").alias(out))


def freshness(df: DataFrame, table: str, loaded_at: str, now, warn_hours: float = 25,
              error_hours: float = 49) -> DataFrame:
    """Grade the age of the newest load: 'pass', 'warn' above ``warn_hours``, 'error' above ``error_hours``.

    An empty table, or one without any load time, is an error.
    """
    ts_type = df.schema[loaded_at].dataType
    agg = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    age = hours_between(F.col("max_loaded_at"), ts_literal(now, ts_type))
    return agg.select(
        F.lit(table).alias("table_name"), "max_loaded_at", age.alias("age_hours"),
    ).withColumn(
        "status",
        F.when(F.col("age_hours").isNull() | (F.col("age_hours") > error_hours), "error")
        .when(F.col("age_hours") > warn_hours, "warn").otherwise("pass"),
    )


def repeated_loads(df: DataFrame, table: str, batch_col: str = "_batch_id",
                   loaded_at: str = "_ingest_timestamp") -> DataFrame:
    """Batches (landed files) loaded more than once, with first and last load and rows."""
    return (df.groupBy(batch_col).agg(
        F.count_distinct(loaded_at).alias("load_count"),
        F.min(loaded_at).alias("first_loaded_at"),
        F.max(loaded_at).alias("last_loaded_at"),
        F.count(F.lit(1)).alias("loaded_rows"),
    ).where(F.col("load_count") > 1)
        .select(F.lit(table).alias("table_name"), batch_col, "load_count", "first_loaded_at",
                "last_loaded_at", "loaded_rows"))


def daily_load_audit(df: DataFrame, table: str, key: str, day: str = "ingest_date",
                     file_col: str = "_source_file") -> DataFrame:
    """Per load day: rows, files, distinct and NULL keys, and exact repeated rows.

    Repeats are rows minus distinct rows, all columns compared with NULL equal
    to NULL: one grouped count over every column, then a sum per day.
    """
    per_day = df.groupBy(day).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(file_col).alias("files"),
        F.count_distinct(key).alias("distinct_keys"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    )
    distinct_rows = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
                     .groupBy(day).agg(F.sum(F.col("__n") - 1).alias("repeated_rows")))
    return (per_day.join(distinct_rows, day, "left")
            .select(F.lit(table).alias("table_name"), day, "row_count", "files",
                    "distinct_keys", "null_keys",
                    F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows")))


def top_values(df: DataFrame, table: str, column: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-NULL values with their share of all rows.

    Counting is a grouped aggregate with map-side combine, so a value that
    holds a third of the table costs one row per task in the shuffle. Only
    the top-``k`` of the counts is ranked (Spark keeps a per-task top-``k``).
    """
    counts = (df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
              .where(F.col(column).isNotNull()))
    total = df.select(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("row_count").desc(), F.col(column).asc()).limit(k)
    ranked = top.withColumn(
        "rank_no", F.row_number().over(Window.orderBy(F.col("row_count").desc(),
                                                      F.col(column).asc())).cast("int"))
    return ranked.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("key_value"), "row_count",
        (F.col("row_count") / total).alias("share"), "rank_no")


def schema_report(df: DataFrame, expected: Mapping[str, str],
                  type_names: Mapping[str, str] | None = None) -> DataFrame:
    """Compare a text feed with expected column types.

    One row per expected or present column: ``expected_type`` (NULL for an
    extra column), ``present`` and ``bad_values``, the non-NULL values that do
    not parse as the expected type (0 for missing or extra columns). All
    parse checks run in one aggregate over the feed.
    """
    type_names = type_names or {}
    present = set(df.columns)
    aggs = []
    names = []
    for col, typ in expected.items():
        if col in present and typ != "string":
            c = F.col(col)
            aggs.append(F.count_if(c.isNotNull() & c.try_cast(typ).isNull()).alias(col))
            names.append(col)
    counts = df.agg(*aggs) if aggs else df.agg(F.count(F.lit(1)).alias("__rows"))
    structs = []
    for col, typ in expected.items():
        bad = F.col(col) if col in names else F.lit(0)
        structs.append(F.struct(F.lit(col).alias("column_name"),
                                F.lit(type_names.get(typ, typ)).alias("expected_type"),
                                F.lit(col in present).alias("present"),
                                bad.cast("bigint").alias("bad_values")))
    for col in df.columns:
        if col not in expected:
            structs.append(F.struct(F.lit(col).alias("column_name"),
                                    F.lit(None).cast("string").alias("expected_type"),
                                    F.lit(True).alias("present"),
                                    F.lit(0).cast("bigint").alias("bad_values")))
    return counts.select(F.inline(F.array(*structs)))


def type_drift(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Compare names and types of a typed feed with its declared columns, and count what a cast would lose.

    One row per declared or delivered column: ``expected_type`` (NULL if not declared), ``found_type``
    (NULL if not delivered), ``status`` (``same``, ``changed``, ``missing`` or ``extra``) and
    ``lost_values``. A value is lost if it doesn't come back unchanged from a cast to the declared type;
    text is lost if it doesn't read as that type. All columns are counted in one scan.
    """
    expected = {f.name: f.dataType for f in declared.fields}
    found = {f.name: f.dataType for f in df.schema.fields}
    changed = [c for c in expected if c in found and expected[c] != found[c]]
    lost = []
    for c in changed:
        cast = F.col(c).try_cast(expected[c])
        if isinstance(found[c], T.StringType):
            back = cast.isNotNull()
            if isinstance(expected[c], T.NumericType):  # "1.25" reads as an integer or a shorter decimal, but not exactly
                back &= cast.try_cast("double") == F.col(c).try_cast("double")
        else:
            back = cast.try_cast(found[c]) == F.col(c)
        lost.append(F.count_if(F.col(c).isNotNull() & ~F.coalesce(back, F.lit(False))).alias(f"lost_{len(lost)}"))
    counts = df.agg(*lost) if lost else df.sparkSession.range(1)

    def row(c: str):
        status = "missing" if c not in found else "extra" if c not in expected else "changed" if c in changed else "same"
        names = [types[c].simpleString() if c in types else None for types in (expected, found)]
        return F.struct(F.lit(c).alias("column_name"), F.lit(names[0]).cast("string").alias("expected_type"),
                        F.lit(names[1]).cast("string").alias("found_type"), F.lit(status).alias("status"),
                        (F.col(f"lost_{changed.index(c)}") if c in changed else F.lit(0)).cast("bigint").alias("lost_values"))
    return counts.select(F.inline(F.array(*[row(c) for c in dict.fromkeys([*expected, *found])])))


def column_audit(df: DataFrame) -> DataFrame:
    """Per column: rows of the table, filled values, and the lowest and highest value as text, in one scan.

    Values are compared in their own type and text by code point. Timestamps show microseconds.
    """
    def text(field: T.StructField, value):
        if isinstance(field.dataType, T.TimestampNTZType | T.TimestampType):
            return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return value.cast("string")
    wide = df.agg(F.count(F.lit(1)).alias("row_count"), *[
        F.struct(F.lit(f.name).alias("column_name"), F.count(f.name).alias("filled"), text(f, F.min(f.name)).alias("lowest"),
                 text(f, F.max(f.name)).alias("highest")).alias(f"column_{i}") for i, f in enumerate(df.schema.fields)])
    columns = F.array(*[f"column_{i}" for i in range(len(df.columns))])
    return wide.select("row_count", F.inline(columns)).select("column_name", "row_count", "filled", "lowest", "highest")
