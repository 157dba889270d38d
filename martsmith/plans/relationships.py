"""Which raw columns refer to which, to find relationship rules that aren't declared yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.relationships import shared_values
from martsmith.sources.tables import COLUMN_TYPES, INGEST_COLUMNS, ORDER_STATUS_CODES, RAW_COLUMNS, read_raw


def raw_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of columns of the raw feeds and the status lookup that share values."""
    return shared_values(read_raw(spark, root), leave_out=INGEST_COLUMNS)


_TEXT_COLUMNS = [(t, c) for t, columns in RAW_COLUMNS.items() for c in columns if c not in COLUMN_TYPES and c not in INGEST_COLUMNS]
_TEXT_COLUMNS += [(ORDER_STATUS_CODES, "order_status"), (ORDER_STATUS_CODES, "status_description")]
_ALL_VALUES = " UNION ALL ".join(f"SELECT '{t}' AS t, '{c}' AS c, {c} AS v FROM {t}" for t, c in _TEXT_COLUMNS)

RAW_RELATIONSHIPS_SQL = f"""
WITH d AS (SELECT t, c, v, count(*) AS n FROM ({_ALL_VALUES}) WHERE v IS NOT NULL GROUP BY ALL),
     s AS (SELECT t, c, count(*) AS n_values, sum(n) AS n_rows FROM d GROUP BY ALL)
SELECT a.t AS child_table, a.c AS child_column, b.t AS parent_table, b.c AS parent_column,
       any_value(s.n_values) AS child_values, count(*) AS found_values, (any_value(s.n_rows) - sum(a.n))::BIGINT AS missing_rows
FROM d a JOIN d b ON a.v = b.v AND (a.t <> b.t OR a.c <> b.c) JOIN s ON s.t = a.t AND s.c = a.c
GROUP BY a.t, a.c, b.t, b.c
"""
