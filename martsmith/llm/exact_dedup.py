"""Removing copies of texts by sorting their content.

Rows are dealt to range partitions by sampled splitters over the content (its first characters,
then a hash, then a salt) and sorted there, on disk where memory is short. Equal texts are then
neighbours, and comparing whole neighbours bounds each run of copies. The salt cuts a text with
very many copies into as many runs as there are partitions; runs of one text meet again as one
short row each, keyed by the content's SHA-256.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.llm.tables import match_rows, read_table, stored

#: Characters that do not count when texts are compared: space and the controls 9 to 13.
BLANKS = r"[\x20\x09-\x0D]+"
#: Characters of a text that a splitter holds at most.
SPLITTER_CHARS = 48


def _mark_copies(rows: DataFrame) -> DataFrame:
    """`(id, row, chars, digest, part, place, keep, copies, winner)` for rows `(id, text)`; `row` is the original's hash."""
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    content = F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, "")
    keyed = rows.select("id", F.xxhash64("text").alias("row"), F.char_length(F.coalesce("text", F.lit(""))).alias("chars"), content.alias("content"))
    keyed = keyed.select("*", F.substring("content", 1, SPLITTER_CHARS).alias("head"),
                         F.xxhash64("content").alias("code"),
                         F.pmod(F.xxhash64("id", F.lit(7)), F.lit(parts)).alias("part"))
    dealt = keyed.repartitionByRange("head", "code", "part")
    run = (Window.partitionBy("head", "code", "part", "content")
           .orderBy(F.desc("chars"), F.asc_nulls_last("id")))
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = dealt.select("id", "row", "chars", "part", F.unhex(F.sha2("content", 256)).alias("digest"),
                        F.row_number().over(run).alias("place"), F.count(F.lit(1)).over(whole).alias("size"))
    runs = stored(runs, "content-runs")

    text = Window.partitionBy("digest")
    best = text.orderBy(F.desc("chars"), F.asc_nulls_last("id"))
    heads = runs.where("place = 1").select(
        "digest", "part", F.first("id").over(best.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("keep"),
        F.sum("size").over(text).alias("copies"), (F.row_number().over(best) == 1).alias("winner"))
    return runs.join(heads, ["digest", "part"])


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`(id, keep_id, group_size, kept, text_sha256)` for each row of `docs`.

    Texts are equal if they are identical without white space (space and the controls 9 to 13).
    Of equal texts the longest original stays, then the one with the smallest id. Null texts count
    as empty, and all empty texts are equal. Of rows that tie in text, length and id, one stays. A
    null id comes last. Other columns are ignored; an empty table gives an empty result.
    """
    marked = _mark_copies(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")))
    return marked.select(F.col("id").alias(id_column), F.col("keep").alias("keep_id"),
                         F.col("copies").alias("group_size"),
                         (F.col("winner") & (F.col("place") == 1)).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of `docs` without those that `find_copies` drops, with all their columns.

    Rows are told apart by id and text, so exact repeats of a row leave one of them.
    """
    marked = _mark_copies(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")))
    stays = F.col("winner") & (F.col("place") == 1)
    rows = stored(marked.groupBy(F.struct("id", F.col("row").alias("code")).alias("key"))
                  .agg(F.max(stays).alias("stays"), F.count(F.lit(1)).alias("n")), "rows")
    left = match_rows(docs, rows.where("not stays").select("key"), "left_anti", id_column, text_column)
    return left if rows.where("stays and n > 1").isEmpty() else left.dropDuplicates([id_column, text_column])


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays, the number of copies and the content's digest."""
    return find_copies(read_table(spark, root, "documents"))


#: The same result as one query, for tests on small tables.
DOCUMENT_COPIES_SQL = r"""
WITH t AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER w = 1 AS kept, text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)
"""
