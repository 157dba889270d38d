"""Personal data in texts, with the terms that give it away.

Addresses and numbers are found by their form. Other words can still identify them: a name that
only occurs beside one phone number discloses it. The corpus says how much. For a protected value
e and a term t near it, the pointwise mutual information `log(N n(e,t) / (n(e) n(t)))` is compared
with the information content of the value, `log(N / n(e))`, where n counts different texts. A term that
discloses more than the threshold, in several different places, is a finding too, wherever it
stands in any text. Findings are then generalised to their kind or removed.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm.tables import broadcast_if_small, code_filter, join_codes, may_hold, read_table, stored
from martsmith.llm.words import SPACE, SpanHash, Texts, Words, chunks, find_words

#: Kinds of values found by form, in the order in which they are listed, and the kind of disclosing terms.
KINDS = ("email", "ip", "card", "phone")
TERM = "term"
#: Words looked at on either side of a value.
NEAR = 5
#: Share of a value's information from which a term discloses it.
DISCLOSURE = 0.8
#: Different surroundings in which value and term have to meet.
LEAST_PLACES = 2

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Starts only where a number does and never gives digits back, so that long numbers cost no more than others.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Punctuation that doesn't belong to a term at whose ends it stands.
_EDGES = ".,;:!?()[]\"'"
_INNER = ~SPACE
_INNER[[*_EDGES.encode()]] = False


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each @ outwards so that long runs of letters cost nothing."""
    after = 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > after and text[begin - 1] in _LOCAL:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            after = domain.end()
            yield begin, after
        at = text.find("@", max(at + 1, after))


def find_values(text: str) -> list[tuple[str, int, int]]:
    """`(kind, begin, end)` of all addresses and numbers, by kind and then place."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


def _code(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)


def _surroundings(text: str, found: list[tuple[str, int, int]]) -> list[dict]:
    """Words near each value, with codes for the value and for the surroundings as a whole. Words end where a value begins."""
    words, at = [], 0
    for begin, end in [*sorted((b, e) for _, b, e in found), (len(text), len(text))]:
        words += [m.span() for m in _WORD.finditer(text, at, max(at, begin))]
        at = max(at, end)
    starts, out = [b for b, _ in words], []
    for kind, begin, end in found:
        before, after = bisect_left(starts, begin), bisect_left(starts, end)
        near = [text[b:e] for b, e in words[max(0, before - NEAR) : before] + words[after : after + NEAR]]
        value, place = _code(f"{kind}:{text[begin:end]}"), _code(" ".join(near))
        out += [{"value": value, "word": core, "place": place} for word in near if (core := word.strip(_EDGES))]
    return out


_FOUND = "spans array<struct<kind: string, begin: int, end: int>>, near array<struct<value: long, word: string, place: long>>"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32())]))
    near = pa.list_(pa.struct([("value", pa.int64()), ("word", pa.string()), ("place", pa.int64())]))
    for batch in batches:
        rows = []
        for text in batch.column(1):
            text = text.as_py() or ""
            found = find_values(text)
            rows.append((found, _surroundings(text, found) if found else []))
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(2), pa.array([[dict(zip(("kind", "begin", "end"), f)) for f in r[0]] for r in rows], spans),
            pa.array([r[1] for r in rows], near)], ["id", "copy", "spans", "near"])


def _find_terms(texts: Texts) -> Words:
    """All words of the texts without punctuation at their ends."""
    words = find_words(texts, codes=False)
    inner = np.flatnonzero(_INNER[texts.data])
    first, last = np.searchsorted(inner, words.begin), np.searchsorted(inner, words.end) - 1
    some = np.flatnonzero(first <= last)
    begin, end = inner[first[some]], inner[last[some]] + 1
    return Words(words.text[some], begin, end, SpanHash(texts.data)(begin, end))


def _held_words(wanted: np.ndarray):
    """Each text's distinct words that may need counting."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                words = _find_terms(texts)
                some = may_hold(wanted, words.code)
                text, code = np.unique(np.stack([words.text[some].astype(np.uint64), words.code[some]]), axis=1)
                starts = np.searchsorted(text, np.arange(texts.count + 1, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(texts.first, texts.count),
                    pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(code.view(np.int64)))], ["copy", "codes"])

    return run


def _find_again(wanted: np.ndarray):
    """Where words that may be disclosing terms stand in whole texts, in characters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(2)):
                words = _find_terms(texts)
                some = np.flatnonzero(may_hold(wanted, words.code))
                text = words.text[some]
                chars = np.append(0, np.cumsum(texts.data & 0xC0 != 0x80))  # bytes that begin a character
                start = chars[texts.starts[text]]
                rows = pa.array(texts.first + text)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(rows), batch.column(1).take(rows), pa.array(words.code[some].view(np.int64)),
                    pa.array((chars[words.begin[some]] - start).astype(np.int32)), pa.array((chars[words.end[some]] - start).astype(np.int32)),
                ], ["row", "copy", "code", "begin", "end"])

    return run


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash that `_find_terms` gives each word."""
    for batch in batches:
        for texts in chunks(batch.column(0)):
            code = _find_terms(texts).code
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, texts.count), pa.array(code.view(np.int64))], ["word", "code"])


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`(id, spans, terms)` for each row of `docs`: values found by form, and terms that disclose them.

    Both are lists of `(kind, begin, end)` in characters, the end exclusive. Null and empty texts
    have none. Copies of a passage count as one place, so a word isn't suspect merely because its
    document was copied. Rows with equal id and text get equal results; other columns are ignored,
    and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("copy"))
    kind = rows.schema["id"].dataType.simpleString()
    found = stored(rows.mapInArrow(_find, f"id {kind}, copy long, {_FOUND}"), "personal-data")

    # All numbers count different texts, so copies change none of them.
    near = found.select("copy", F.explode("near").alias("n")).select("copy", "n.value", "n.word", "n.place")
    pairs = near.groupBy("value", "word").agg(F.count_distinct("place").alias("places"), F.count_distinct("copy").alias("n_both"))
    pairs = stored(pairs.where(F.col("places") >= LEAST_PLACES), "value-terms")
    words = stored(pairs.select("word").distinct().mapInArrow(_codes, "word string, code long"), "terms")
    held = rows.select("copy", "text").mapInArrow(_held_words(code_filter(words.select("code"))), "copy long, codes array<long>")
    held = held.where(F.size("codes") > 0).groupBy("copy").agg(F.first("codes").alias("codes"))
    held = held.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n_term"))

    values = near.groupBy("value").agg(F.count_distinct("copy").alias("n_value"))
    total = float(max(found.select("copy").distinct().count(), 2))
    information = F.log(F.lit(total) / F.col("n_value"))
    shared = F.log(F.lit(total) * F.col("n_both") / (F.col("n_value") * F.greatest("n_term", "n_both")))
    telling = (pairs.join(words, "word").join(held, "code").join(values, "value")
               .where((information > 0) & (shared >= DISCLOSURE * information)).select("code").distinct())
    telling = stored(telling, "telling-terms")

    row = F.xxhash64("id").alias("row")
    again = rows.select(row, "copy", "text").mapInArrow(_find_again(code_filter(telling)), "row long, copy long, code long, begin int, end int")
    terms = join_codes(again, telling, "code").groupBy("row", "copy").agg(
        F.array_sort(F.collect_set(F.struct(F.lit(TERM).alias("kind"), "begin", "end"))).alias("terms"))
    terms = broadcast_if_small(stored(terms, "disclosing"))
    none = F.array().cast("array<struct<kind: string, begin: int, end: int>>")
    # What lies within a value is found with it.
    apart = F.filter("terms", lambda t: ~F.exists("spans", lambda v: (v["begin"] < t["end"]) & (t["begin"] < v["end"])))
    return found.select("id", "spans", row, "copy").join(terms, ["row", "copy"], "left").select(
        F.col("id").alias(id_column), "spans", F.coalesce(apart, none).alias("terms"))


def _replace(keep_kind: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                out, at = [], 0
                for s in sorted(spans or [], key=lambda s: (s["begin"], -s["end"])):
                    if s["begin"] >= at:
                        out += [text[at : s["begin"]], f"<{s['kind']}>" if keep_kind else ""]
                    at = max(at, s["end"])
                texts.append(None if text is None else "".join(out) + text[at:])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return run


def sanitise(docs: DataFrame, generalise: bool = True, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`(id, text)` with every finding generalised to its kind, as in `<email>`, or removed. Ids have to be unique."""
    found = find_personal_data(docs, id_column, text_column).select(F.col(id_column).alias("id"), F.concat("spans", "terms").alias("spans"))
    found = broadcast_if_small(stored(found.where(F.size("spans") > 0), "findings").withColumnRenamed("id", "found_id"))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    joined = rows.join(found, F.col("id") == F.col("found_id"), "left").select("id", "text", "spans")
    kind = rows.schema["id"].dataType.simpleString()
    return joined.mapInArrow(_replace(generalise), f"id {kind}, text string").withColumnsRenamed({"id": id_column, "text": text_column})


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts of personal data and the places of all findings."""
    found = find_personal_data(read_table(spark, root, "documents"))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
                        listed(F.concat("spans", "terms")).alias("spans"), F.size("terms").cast("long").alias("n_terms"))
