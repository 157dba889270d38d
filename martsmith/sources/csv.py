"""Loading landed CSV files.

Spark reads a glob of CSV files by position, so a file whose columns come in
another order, or that lacks a column, would be silently scrambled. The
loader therefore finds each file's header line with one Spark job, groups the
files by header, reads each group with its own header order as text, unions
the groups by column name (a missing column becomes NULL) and casts once to
the target schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Options for writing CSV that :func:`csv_union_by_name` reads back unchanged: spaces stay, quotes are
#: doubled, and empty text is quoted while NULL is not.
EXACT_TEXT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Stands for an unquoted empty field while reading; no text holds it.
_NO_VALUE = "\x00"


def _split_header(line: str, sep: str) -> tuple[str, ...]:
    return tuple(part.strip().strip('"') for part in line.split(sep))


def file_headers(spark: SparkSession, path: str, sep: str = ",") -> dict[tuple[str, ...], list[str]]:
    """Map each distinct header to the files that carry it.

    The header is the first line of each file: among the lines of a file's
    first block (read by one task, in order) the one with the smallest
    position. Lines are compared by their hash, which Spark groups without
    sorting the text; one hash per file returns to the driver, and one line
    per distinct header.
    """
    def first_blocks(where: str) -> DataFrame:
        return spark.read.option("recursiveFileLookup", "true").text(where).where(F.col("_metadata.file_block_start") == 0)

    lines = first_blocks(path).select(F.col("_metadata.file_path").alias("file"), F.xxhash64("value").alias("code"),
                                      F.monotonically_increasing_id().alias("pos"))
    alike: dict[int, list[str]] = {}
    for row in lines.groupBy("file").agg(F.min_by("code", "pos").alias("code")).collect():
        alike.setdefault(row["code"], []).append(row["file"])
    groups: dict[tuple[str, ...], list[str]] = {}
    for files in alike.values():
        groups.setdefault(_split_header(first_blocks(files[0]).first()["value"], sep), []).extend(files)
    return groups


# Candidate types for inference, narrowest first.
INFERENCE_ORDER = ("boolean", "int", "bigint", "double", "date", "timestamp_ntz")
_TYPES = {"boolean": T.BooleanType(), "int": T.IntegerType(), "bigint": T.LongType(),
          "double": T.DoubleType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
          "string": T.StringType()}


def infer_types(text: DataFrame, candidates=INFERENCE_ORDER) -> T.StructType:
    """The narrowest type that every non-NULL value of each text column casts to.

    One aggregate over the data counts, per column and candidate type, the
    values that don't fit; only ``true`` and ``false`` count as booleans. A
    column that fits no candidate, or has no values, stays a string. Only the counts return to the driver.
    """
    aggs = []
    for c in text.columns:
        col = F.col(c)
        for i, typ in enumerate(candidates):
            fits = F.lower(col).isin("true", "false") if typ == "boolean" else col.try_cast(typ).isNotNull()
            aggs.append(F.count_if(col.isNotNull() & ~fits).alias(f"{i}:{c}"))
        aggs.append(F.count(col).alias(f"n:{c}"))
    counts = text.agg(*aggs).first().asDict() if aggs else {}
    fields = []
    for c in text.columns:
        chosen = next((typ for i, typ in enumerate(candidates) if counts[f"{i}:{c}"] == 0 and counts[f"n:{c}"]),
                      "string")
        fields.append(T.StructField(c, _TYPES[chosen]))
    return T.StructType(fields)


def csv_union_by_name(spark: SparkSession, path: str, schema: T.StructType | None = None,
                      sep: str = ",", multi_line: bool = False) -> DataFrame:
    """Read every CSV file under ``path`` as one table with ``schema``, matching columns by name.

    Each group of files sharing a header is read as text in its own column
    order; groups are unioned by name, columns missing from a file are NULL,
    and every column is cast to its type in ``schema`` (ANSI casts, so a
    malformed value fails the load). Without a schema the columns are the
    union of all headers, in order of first appearance, with types from
    :func:`infer_types`. Unquoted empty fields are NULL; quoted ones are empty
    text, or NULL in a column of another type. One row per data line: repeated
    lines stay. With ``multi_line`` quoted text may hold line breaks; each file
    is then read by one task.
    """
    groups = file_headers(spark, path, sep)
    parts = []
    for header, files in groups.items():
        text_schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        part = (spark.read.schema(text_schema).options(**EXACT_TEXT).option("sep", sep).option("multiLine", multi_line)
                .option("nullValue", _NO_VALUE).option("mode", "FAILFAST").csv(files))
        parts.append(part)
    if not parts:
        return spark.createDataFrame([], schema or T.StructType([]))
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if schema is None:
        schema = infer_types(merged)
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in merged.columns else F.lit(None)
        if not isinstance(f.dataType, T.StringType):
            c = F.nullif(c, F.lit(""))
        cols.append(c.cast(f.dataType).alias(f.name))
    return merged.select(*cols)


def seed_load(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a small headed lookup CSV with declared types (no inference)."""
    return (spark.read.schema(schema).option("header", "true").option("mode", "FAILFAST")
            .csv(path))
