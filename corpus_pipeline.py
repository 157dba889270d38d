"""Turns a table of documents into token ids for training.

Toxic documents, copies and near copies go; the sources are then mixed to their target weights, and
the mix is encoded. Every stage takes what the one before kept, stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm import bpe, exact_dedup, ngram_jaccard, source_mix, toxicity
from martsmith.llm.tables import match_rows, read_table, row_key, stored

#: Rows that go to a Python worker at once. Spark's default of 10,000 texts takes much memory on both sides.
BATCH_ROWS = 1000


def _limit_batches(spark: SparkSession) -> None:
    """Set the session's batch size for the stage that follows, unless it is smaller already."""
    option = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(option)) <= BATCH_ROWS:
        spark.conf.set(option, BATCH_ROWS)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    _limit_batches(spark)
    rows = docs.select(row_key("doc_id", "text").alias("key"), "text")
    scores = toxicity.score_toxicity(rows, toxicity.training_rows(docs, read_table(spark, root, "labels")), id_column="key")
    toxic = stored(scores.where("score >= 0.5").select("key").distinct(), "toxic")
    return match_rows(docs, toxic, "left_anti", "doc_id", "text")


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares most of its five-word sequences."""
    _limit_batches(spark)
    return ngram_jaccard.drop_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as their source's target weight calls for."""
    return source_mix.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document of the mix."""
    _limit_batches(spark)
    return bpe.encode_texts(docs, bpe.word_tokenizer()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in the folder `root`."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
