"""Toxicity scores from two language models, one of toxic and one of ordinary documents.

An expression is a word without punctuation at its ends. Each model predicts it in steps, from its
first bytes to the whole: every step is a Kneser-Ney estimate from the class's own counts, and what
discounting frees goes to a continuation distribution that both classes share. A word never seen in
toxic text thus counts as its beginning does, and a wholly unknown one favours neither class.

A document's value is how far the toxic likelihood exceeds the ordinary one over its distinct
expressions, beyond a margin that single chance finds don't reach, divided by their number. A
logistic curve turns it into a score; it is fitted on labelled rows that the counts leave out.

Counts are kept by whole expression and by beginning, in tables that grow with the labelled rows.
From them follows what each known beginning or expression adds to a document's value over the next
shorter one. The documents' expressions are joined to these amounts, so no two share an entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm.tables import broadcast_if_small, code_filter, join_codes, map_batches, may_hold, read_table, stored
from martsmith.llm.words import SpanHash, Texts, chunks, find_words

#: Bytes of an expression that each step knows; the last step knows all of it.
STEPS = (3, 5, 7)
LEVELS = len(STEPS) + 1
STEP_NAMES = [f"step{k}" for k in range(LEVELS)]
DISCOUNT = 0.75
#: Log-likelihood ratio from which an expression speaks for toxicity.
MARGIN = 2.0
#: Log-likelihoods are summed as whole numbers of this fraction, so that the order of rows doesn't matter.
UNIT = 2.0**-32
#: Labelled rows on which the logistic curve is fitted at most.
CURVE_ROWS = 20_000

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def expressions(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct expressions of each text: the text's number, and a hash for each step, different from step to step."""
    words = find_words(texts, codes=False)
    begin, end = words.begin.copy(), words.end.copy()
    for _ in range(3):
        begin += (end - begin > 1) & _PUNCTUATION[texts.data[begin]]
        end -= (end - begin > 1) & _PUNCTUATION[texts.data[end - 1]]
    code = SpanHash(texts.data, lower=True)
    whole = code(begin, end)
    order = np.lexsort((whole, words.text))
    new = np.ones(len(order), bool)
    new[1:] = (whole[order][1:] != whole[order][:-1]) | (words.text[order][1:] != words.text[order][:-1])
    kept = order[new]
    begin, end = begin[kept], end[kept]
    codes = np.stack([*(code(begin, np.minimum(begin + n, end)) for n in STEPS), whole[kept]])
    return words.text[kept], codes + np.arange(LEVELS, dtype=np.uint64)[:, None]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold each expression, by class, with and without the rows kept for the curve."""
    for batch in batches:
        toxic, spare = (batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (1, 2))
        for texts in chunks(batch.column(0)):
            text, codes = expressions(texts)
            _, first, inverse = np.unique(codes[-1], return_index=True, return_inverse=True)
            group = toxic[texts.first + text] * 2 + spare[texts.first + text]
            counts = np.bincount(inverse * 4 + group, minlength=4 * len(first)).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c[first].view(np.int64)) for c in codes), *(pa.array(counts[:, k]) for k in range(4))],
                [*STEP_NAMES, "ordinary", "ordinary_spare", "toxic", "toxic_spare"])


def _step(seen: tuple[Column, Column, Column], above: Callable[[str], Column]) -> Column:
    """Log-likelihood of a continuation as toxic text, less that as ordinary text.

    `seen` has its toxic documents, ordinary documents and known expressions, `above` the columns
    of what it continues.
    """
    shared = F.least(F.greatest(seen[2], F.lit(0.5)) / F.greatest(above("known"), F.lit(1)), F.lit(1.0))

    def log(now: Column, name: str) -> Column:
        own = F.greatest(now - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.greatest(above(f"{name}_kinds"), F.lit(1)) * shared
        return F.log(F.when(above(name) > 0, own / F.greatest(above(name), F.lit(1))).otherwise(shared))

    return log(seen[0], "toxic") - log(seen[1], "ordinary")


def _over(ratio: Column) -> Column:
    return F.floor(F.greatest(ratio - MARGIN, F.lit(0.0)) / UNIT).cast("long")


def _evidence(counts: DataFrame) -> tuple[DataFrame, dict[bool, int]]:
    """What expressions and their beginnings say, for the models `full` (all rows) and not `full` (without spare ones).

    Returns `(full, code, gain)`, and by model what a wholly unknown expression adds to a document's
    value. Each known beginning of an expression, and the expression itself, adds its `gain` to that.
    """
    models = F.array(F.struct(F.lit(False).alias("full"), "toxic", "ordinary"),
                     F.struct(F.lit(True).alias("full"), (F.col("toxic") + F.col("toxic_spare")).alias("toxic"),
                              (F.col("ordinary") + F.col("ordinary_spare")).alias("ordinary")))
    level = counts.select(*STEP_NAMES, F.explode(models).alias("m")).select("m.*", *STEP_NAMES, F.lit(1).alias("known")).where("toxic + ordinary > 0")
    levels = [level]
    for k in reversed(range(LEVELS)):
        level = stored(level.groupBy("full", *STEP_NAMES[:k]).agg(
            F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"), F.sum("known").alias("known"),
            F.count_if(F.col("toxic") > 0).alias("toxic_kinds"), F.count_if(F.col("ordinary") > 0).alias("ordinary_kinds")), "expression-beginnings")
        levels.append(level)

    nothing = (F.lit(0), F.lit(0), F.lit(0))
    above = levels.pop().withColumn("ratio", F.lit(0.0)).withColumn("over", _over(_step(nothing, F.col)))
    unknown = {r["full"]: r["over"] for r in above.select("full", "over").collect()}
    gains = []
    for k in range(LEVELS):
        keys = ["full", *STEP_NAMES[:k]]
        level = levels.pop().join(above.select(*keys, *(F.col(c).alias(f"above_{c}") for c in above.columns if c not in keys)), keys)
        level = level.withColumn("ratio", F.col("above_ratio") + _step((F.col("toxic"), F.col("ordinary"), F.col("known")), lambda c: F.col(f"above_{c}")))
        # A beginning speaks for expressions of which nothing longer is known.
        end = F.col("ratio") + _step(nothing, F.col) if k < LEVELS - 1 else F.col("ratio")
        level = stored(level.withColumn("over", _over(end)).withColumn("gain", F.col("over") - F.col("above_over")), "expression-ratios")
        gains.append(level.where("gain <> 0").select("full", F.col(STEP_NAMES[k]).alias("code"), "gain"))
        above = level.select(*(c for c in level.columns if c != "gain" and not c.startswith("above_")))
    return reduce(DataFrame.unionByName, gains), unknown


def _known_parts(wanted: np.ndarray):
    """Each text's number of expressions, and how often it has each code that may have a gain."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                text, codes = expressions(texts)
                owner, code = np.tile(text, LEVELS), codes.ravel()
                some = may_hold(wanted, code)
                owner, code = owner[some], code[some]
                order = np.lexsort((code, owner))
                owner, code = owner[order], code[order]
                first = np.flatnonzero(np.append(True, (code[1:] != code[:-1]) | (owner[1:] != owner[:-1]))[: len(code)])
                times = np.diff(np.append(first, len(code)))
                parts = pa.StructArray.from_arrays([pa.array(code[first].view(np.int64)), pa.array(times.astype(np.int32))], ["code", "times"])
                starts = np.searchsorted(owner[first], np.arange(texts.count + 1))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(texts.first, texts.count), pa.array(np.bincount(text, minlength=texts.count).astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), parts)], ["id", "n", "parts"])

    return run


def _values(rows: DataFrame, gains: DataFrame, unknown: int) -> DataFrame:
    """`(id, value)` for each of the rows `(id, text)`."""
    kind = rows.schema["id"].dataType.simpleString()
    held = map_batches(rows, _known_parts(code_filter(gains.select("code"))), f"id {kind}, n long, parts array<struct<code: long, times: int>>")
    held = stored(held.withColumn("row", F.monotonically_increasing_id()), "known-expressions")
    found = join_codes(held.select("row", F.explode("parts").alias("p")).select("row", "p.*"), gains, "code")
    found = found.groupBy("row").agg(F.sum(F.col("times") * F.col("gain")).alias("gain"))
    value = F.when(F.col("n") > 0, (unknown + F.coalesce("gain", F.lit(0)) / F.col("n")) * UNIT).otherwise(0.0)
    return held.select("row", "id", "n").join(found, "row", "left").select("id", value.alias("value"))


def _feature(value):
    return np.log(value + 0.003) + 4.0


def fit_curve(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Offset and slope of the logistic curve, by Newton's method with a weak pull to a slope of 2."""
    x = np.stack([np.ones(len(values)), _feature(values)])
    w = np.array([-2.0, 2.0])
    pull, at = np.array([0.1, 0.5]), w.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + np.diag(pull), x @ (p - toxic) + pull * (w - at))
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(max(w[1], 0.1))


def score_toxicity(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`(id, score)` for each row of `docs`; scores run from 0 to 1, higher for toxic texts.

    `labelled` has rows `(text, toxic)` with toxic 0 or 1; others are left out. All of them are
    counted; the curve is fitted on a fifth of them, at most `CURVE_ROWS`, whose texts the counts
    behind it don't hold. Empty and null texts get the lowest score there is. Without toxic
    examples all scores are low and equal. Equal texts get equal scores, other columns are
    ignored, and an empty table gives an empty result.
    """
    known = labelled.where("text is not null and toxic in (0, 1)").withColumn("spare", F.pmod(F.xxhash64("text"), F.lit(5)) == 0)
    names = [*STEP_NAMES, "ordinary", "ordinary_spare", "toxic", "toxic_spare"]
    counts = map_batches(known.select("text", "toxic", "spare"), _count, ", ".join(f"{n} long" for n in names))
    counts = stored(counts.groupBy(*STEP_NAMES).agg(*(F.sum(n).alias(n) for n in names[LEVELS:])), "expressions")
    gains, unknown = _evidence(counts)

    curve = known.where("spare").select(F.struct(F.xxhash64("text").alias("id"), "toxic").alias("id"), "text")
    curve = _values(curve, gains.where("not full").drop("full"), unknown.get(False, 0))
    curve = curve.select("id.id", "id.toxic", "value").orderBy("id", "toxic").limit(CURVE_ROWS).toPandas()
    offset, slope = fit_curve(curve["value"].to_numpy(float), curve["toxic"].to_numpy(float))

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    values = _values(rows, gains.where("full").drop("full"), unknown.get(True, 0))
    height = F.lit(offset) + F.lit(slope) * (F.log(F.col("value") + 0.003) + 4.0)
    return values.select(F.col("id").alias(id_column), (1 / (1 + F.exp(-height))).alias("score"))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document's label is kept for measuring: a fifth of all, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`(text, toxic)` of labelled documents that aren't held out; of contradictory labels the toxic one counts."""
    known = labels.where(~held_out() & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    return docs.select("doc_id", "text").join(broadcast_if_small(known), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labels that aren't held out."""
    docs = read_table(spark, root, "documents")
    scores = score_toxicity(docs, training_rows(docs, read_table(spark, root, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
