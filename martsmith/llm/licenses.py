"""Finding licence notices with a positional index of their rare words.

Every notice below is a template. The index maps a template's words to their positions in it. The
corpus tells how many documents hold each of these words, and so their inverse document frequency.
Each hit votes for the place at which the template would have to start, so words in the right order
at the right distance vote alike. Places are proposed by a template's rarest words, as many as any
match has to hold one of, and weighed by all its words. A place with enough weight is a match if the
document also holds the licence's key phrase.
Key phrases are templates themselves, of which every word has to be in its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.llm.tables import broadcast_if_small, read_table, stored

#: Characters of words: ASCII letters and digits, and everything beyond ASCII.
WORD = r"[\p{Alnum}\x{80}-\x{10FFFF}]+"

#: Phrases reported wherever they stand, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Label, key phrase and wording of common notices.
NOTICES = [
    ("apache-2.0", "apache license", "licensed under the apache license version 2 0"),
    ("apache-2.0", "apache license", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl-3.0", "gnu general public license", "licensed under the gnu general public license version 3"),
    ("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    ("agpl", "gnu affero general public license", "under the terms of the gnu affero general public license"),
    ("mpl-2.0", "mozilla public license", "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by-nc-4.0", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa-4.0", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc0-1.0", "cc0", "dedicated to the public domain under cc0 1 0"),
    ("unlicense", "unencumbered software", "this is free and unencumbered software released into the public domain"),
]

#: Words too common to be looked up for a notice; key phrases use them all the same.
COMMON = set("0 1 2 3 4 a an and any are as by for form free in into is it law of on or source subject terms the this to use with".split())
#: Share of a notice's weight that has to be in place.
LEAST_SHARE = 0.6
#: Weight of a template word that no document holds.
ABSENT_IDF = 50.0


def _indexed_words(notices: list[tuple[str, str, str]]) -> list[tuple[str, str, int, bool]]:
    """`(word, template, at, exact)` for every indexed word of all templates."""
    wording = [(p, True) for p in dict.fromkeys([*PHRASES, *(key for _, key, _ in notices)])] + [(n, False) for _, _, n in notices]
    return [(word, text, at, exact) for text, exact in wording for at, word in enumerate(text.split()) if exact or word not in COMMON]


def _row_key() -> list[Column]:
    """Two hashes that stand for a row's id and text, null or not."""
    return [F.xxhash64("id").alias("row"), F.xxhash64("text").alias("code")]


def find_licenses(docs: DataFrame, notices: list[tuple[str, str, str]] = NOTICES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence notices of each row of `docs`.

    `notices` has a label, a key phrase and a wording for each, in lower-case words separated by
    single spaces; whole licence texts will do as well.

    Returns the id, `n_words`, `n_base` (places of the phrases in `PHRASES`), `first_word` and
    `last_word` (the smallest and largest word number at which one starts, null without any),
    `base_labels`, `labels` (those and the notices' labels), and `score`, the largest share of a
    template's weight found in place. Lists are sorted and joined by commas, and empty without a
    match. Words are compared with A-Z in lower case. Null and empty texts have no words and score
    0. Rows with equal id and text get equal results; other columns are ignored, and an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    indexed = _indexed_words(notices)
    postings = spark.createDataFrame(indexed, "word string, template string, at int, exact boolean")

    # Each text is split once; later steps read only the notice words and where they stand.
    words = rows.select("id", *_row_key(), F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    placed = F.transform("words", lambda w, k: F.struct(k.alias("pos"), F.lower(w).alias("word"), F.octet_length(w).alias("bytes")))
    # Templates are ASCII; a letter outside ASCII whose lower case lies inside changes its length.
    known = F.filter(placed, lambda w: w["word"].isin(sorted({i[0] for i in indexed})) & (F.octet_length(w["word"]) == w["bytes"]))
    split = stored(words.select("id", "row", "code", F.size("words").cast("long").alias("n_words"), known.alias("hits")), "licence-texts")
    hits = split.select("row", "code", F.explode("hits").alias("hit")).select("row", "code", "hit.pos", "hit.word")
    hits = stored(hits.distinct(), "licence-words")

    n = docs.count()
    frequency = hits.select("row", "code", "word").distinct().groupBy("word").count()
    rarity = frequency.select("word", F.log(F.lit(n + 1.0) / F.col("count")).alias("idf"))
    weighted = postings.join(F.broadcast(rarity), "word", "left").fillna(ABSENT_IDF, ["idf"])
    total = weighted.groupBy("template").agg(F.sum("idf").alias("total"), F.count(F.lit(1)).alias("length"))
    # A match lacks less weight than this, so it holds one of the rarest words that weigh more together.
    rarer = F.sum("idf").over(Window.partitionBy("template", "exact").orderBy(F.desc("idf"), "at")) - F.col("idf")
    weighted = weighted.join(total, "template").withColumn("rare", rarer <= (1 - LEAST_SHARE) * F.col("total"))

    places = (hits.join(F.broadcast(weighted), "word")
              .groupBy("row", "code", "template", "exact", "length", "total", (F.col("pos") - F.col("at")).alias("start"))
              .agg(F.count(F.lit(1)).alias("votes"), F.sum("idf").alias("weight"), F.max("rare").alias("rare"))
              .where("exact or rare"))
    share = F.when(F.col("votes") == F.col("length"), 1.0).otherwise(F.col("weight") / F.greatest("total", F.lit(1e-9)))
    places = places.withColumn("share", F.least(share, F.lit(1.0)))

    phrase = spark.createDataFrame([(p, PHRASES.get(p)) for p in dict.fromkeys([*PHRASES, *(k for _, k, _ in notices)])], "template string, base string")
    notice = spark.createDataFrame([(text, label, key) for label, key, text in notices], "template string, label string, key string")
    exact = places.where("exact and votes = length").join(F.broadcast(phrase), "template")
    keys = exact.groupBy("row", "code").agg(
        F.collect_set("template").alias("keys"), F.count("base").alias("n_base"), F.collect_set("base").alias("base"),
        F.min(F.when(F.col("base").isNotNull(), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("base").isNotNull(), F.col("start"))).cast("long").alias("last_word"))
    found = places.where(~F.col("exact") & (F.col("share") >= LEAST_SHARE)).join(F.broadcast(notice), "template")
    found = found.groupBy("row", "code").agg(F.collect_set(F.struct("label", "key", "share")).alias("notices"))
    merged = keys.join(found, ["row", "code"], "left")
    verified = F.filter(F.coalesce("notices", F.array()), lambda x: F.array_contains("keys", x["key"]))
    merged = merged.select("row", "code", "n_base", "first_word", "last_word", "base",
                           F.transform(verified, lambda x: x["label"]).alias("more"),
                           F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform(verified, lambda x: x["share"])), F.lit(0.0))).alias("best"))
    merged = broadcast_if_small(stored(merged, "licences"))

    listed = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    empty = F.array().cast("array<string>")
    return split.drop("hits").join(merged, ["row", "code"], "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        listed(F.coalesce("base", empty)).alias("base_labels"),
        listed(F.concat(F.coalesce("base", empty), F.coalesce("more", empty))).alias("labels"),
        F.coalesce("best", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its licence phrases and notices."""
    return find_licenses(read_table(spark, root, "documents"))
