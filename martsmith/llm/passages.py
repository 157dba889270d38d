"""Finding passages of a benchmark in a corpus with a positional index.

The corpus is indexed in segments of about a megabyte of text: for each term, the places at which
it stands in the segment, counted in words. A passage is looked for as windows of a few words. In
each segment, a window starts from the places of its rarest term there; the lists of its other
terms, again the rarest first, are shifted by their offset in the window and intersected with what
is left. A window with a term that the segment lacks costs nothing more.

Without slack only the exact phrase counts. With slack, a term may stand that many words from its
place, which finds passages with words changed in order, put in or left out.

Segments are bounded, whatever the corpus, and the benchmark is searched in blocks, so neither a
frequent term nor a passage that many documents share gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm.encoding import ragged
from martsmith.llm.tables import code_filter, map_batches, may_hold, read_table, stored
from martsmith.llm.words import chunks, find_words

#: Bytes between words: all of ASCII but letters and digits.
BREAKS = np.ones(256, bool)
BREAKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
#: Words of a passage that are sent to the tasks as one piece; longer ones overlap by a window.
PIECE_WORDS = 4096
#: Words of all passages that are searched in one go.
BLOCK_WORDS = 1 << 19
#: Places followed at once within a segment.
FOLLOWED = 1 << 20

_MATCHES = "array<struct<item: string, begin: int, end: int>>"


def _index(wanted: np.ndarray):
    """One row for each run of texts: its ids, their numbers of words, and all places of each term that may be wanted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        for batch in batches:
            for texts in chunks(batch.column(1)):
                words = find_words(texts, breaks=BREAKS)
                places = np.flatnonzero(may_hold(wanted, words.code))
                places = places[np.argsort(words.code[places], kind="stable")]
                terms, sizes = np.unique(words.code[places], return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    one(batch.column(0).slice(texts.first, texts.count)), one(pa.array(np.bincount(words.text, minlength=texts.count).astype(np.int32))),
                    one(pa.array(terms.view(np.int64))), one(pa.array(sizes.astype(np.int32))), one(pa.array(places.astype(np.int32)))],
                    ["ids", "n_words", "terms", "sizes", "places"])

    return run


def _pieces(size: int):
    """The words of passages, as codes; a long passage gives several overlapping pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                words = find_words(texts, breaks=BREAKS)
                cuts = np.searchsorted(words.text, np.arange(texts.count + 1))
                for k, item in enumerate(batch.column(0).slice(texts.first, texts.count)):
                    for at in range(cuts[k], max(cuts[k + 1] - size, cuts[k]) + (cuts[k] < cuts[k + 1]), PIECE_WORDS):
                        codes = words.code[at : min(at + PIECE_WORDS + size - 1, cuts[k + 1])].view(np.int64)
                        yield pa.RecordBatch.from_pydict({"item": pa.array([item.as_py()], pa.string()), "codes": pa.array([codes], pa.list_(pa.int64()))})

    return run


@dataclass
class Windows:
    """Windows of passages. `grid` has each window's terms as numbers in `terms`, with the last number for none."""

    names: list[str | None]
    item: np.ndarray
    terms: np.ndarray
    grid: np.ndarray

    @staticmethod
    def of(names: list[str | None], codes: list[np.ndarray], size: int) -> Windows:
        distinct = [*dict.fromkeys(names)]
        item_of = {n: k for k, n in enumerate(distinct)}
        terms = np.unique(np.concatenate([np.zeros(0, np.int64), *codes]).view(np.uint64))
        rows, items = [np.zeros((0, size), np.int64)], [np.zeros(0, np.int64)]
        for name, found in zip(names, codes):
            row = np.full(max(len(found), size), len(terms))
            row[: len(found)] = np.searchsorted(terms, found.view(np.uint64))
            rows.append(np.lib.stride_tricks.sliding_window_view(row, size))
            items.append(np.full(len(rows[-1]), item_of[name]))
        return Windows(distinct, np.concatenate(items), terms, np.concatenate(rows).astype(np.int32))

    def find(self, terms: np.ndarray, sizes: np.ndarray, places: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where windows stand in a segment: their numbers, first and last places."""
        nothing = [np.zeros(0, np.int64)] * 3
        if not len(terms) or not len(self.grid):
            return tuple(nothing)
        sizes, places = sizes.astype(np.int64), places.astype(np.int64)
        at = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        # A missing word of a short passage is taken as the most frequent of all, and never looked up.
        count = np.append(np.where(terms[at] == self.terms, sizes[at], 0), np.iinfo(np.int64).max)
        first = np.append(at, 0)
        alive = np.flatnonzero((count[self.grid] > 0).all(axis=1))
        grid = self.grid[alive]
        order = np.argsort(count[grid], axis=1, kind="stable")
        starts = np.cumsum(sizes) - sizes
        keys = np.append((np.repeat(np.arange(len(terms)), sizes) << 32) + places, np.iinfo(np.int64).max)
        rarest = np.take_along_axis(grid, order[:, :1], axis=1)[:, 0]
        total = np.append(0, np.cumsum(count[rarest]))
        found, a = [nothing], 0
        while a < len(alive):
            b = max(a + 1, int(np.searchsorted(total, total[a] + FOLLOWED, "right")) - 1)
            window = np.repeat(np.arange(a, b), count[rarest[a:b]])
            place = ragged(places, starts[first[rarest[a:b]]], count[rarest[a:b]])
            start, low, high = place - order[window, 0], place, place
            for k in range(1, grid.shape[1]):
                offset = order[window, k]
                term = grid[window, offset]
                wanted = first[term].astype(np.int64) << 32
                near = keys[np.searchsorted(keys, wanted + np.maximum(start + offset - slack, 0))]
                none = term == len(self.terms)
                hit = none | ((near <= wanted + start + offset + slack))
                near = np.where(none, place, near - wanted)
                window, start, place = window[hit], start[hit], place[hit]
                low, high = np.minimum(low[hit], near[hit]), np.maximum(high[hit], near[hit])
            found.append([alive[window], low, high])
            a = b
        return tuple(np.concatenate(c) for c in zip(*found))


def _runs(text: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping matches of one passage in one text, joined."""
    order = np.lexsort((low, item, text))
    text, item, low, high = (c[order] for c in (text, item, low, high))
    new = np.append(True, (text[1:] != text[:-1]) | (item[1:] != item[:-1]))[: len(text)]
    group = np.cumsum(new) << 32
    reach = np.maximum.accumulate(group + high)
    new[1:] |= (group + low)[1:] > reach[:-1] + 1
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(text))[: len(begin)] - 1
    return text[begin], item[begin], low[begin], (reach - group)[last]


def _search(windows: Windows, slack: int):
    """All texts of each segment with the passages found in them, in words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(windows.names, pa.string())
        for batch in batches:
            for k in range(batch.num_rows):
                segment, ids, n_words, terms, sizes, places = (batch.column(c)[k] for c in range(6))
                n_words, terms, sizes, places = (c.values.to_numpy(zero_copy_only=False) for c in (n_words, terms, sizes, places))
                window, low, high = windows.find(terms.view(np.uint64), sizes, places, slack)
                after = np.cumsum(n_words, dtype=np.int64)
                text = np.searchsorted(after, low, "right")
                inside = text == np.searchsorted(after, high, "right")  # else it runs from one text into the next
                text, item, low, high = _runs(text[inside], windows.item[window[inside]], low[inside], high[inside])
                before = (after - n_words)[text]
                matches = pa.StructArray.from_arrays([names.take(pa.array(item)), pa.array((low - before).astype(np.int32)), pa.array((high - before + 1).astype(np.int32))], ["item", "begin", "end"])
                starts = np.searchsorted(text, np.arange(len(n_words) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(n_words), segment.as_py())), pa.array(np.arange(len(n_words), dtype=np.int32)),
                    ids.values, pa.array(n_words.astype(np.int64)), pa.ListArray.from_arrays(pa.array(starts), matches)],
                    ["segment", "number", "id", "n_words", "matches"])

    return run


def find_passages(docs: DataFrame, items: DataFrame, size: int = 10, slack: int = 0,
                  id_column: str = "doc_id", item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """`(id, n_words, matches)` for each row of `docs`: where passages of `items` stand in it.

    A match names the item and the words it covers, from 0, the end exclusive. It is made of windows
    of `size` consecutive words of the item; an item with fewer words is one window. With `slack`,
    each word may be up to that many words away from its place beside the window's rarest one.

    Words are runs of ASCII letters, digits and anything beyond ASCII, with A-Z in lower case. Null
    and empty texts have none. Matches of items without an id have none either. Repeated rows are
    searched alike, other columns are ignored, and an empty table gives an empty result.
    """
    passages = stored(map_batches(items.select(F.col(item_column).cast("string"), text_column), _pieces(size), "item string, codes array<long>"), "passages")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    wanted = code_filter(passages.select(F.explode("codes").alias("code")).distinct())
    index = map_batches(rows, _index(wanted), f"ids array<{id_type}>, n_words array<int>, terms array<long>, sizes array<int>, places array<int>")
    index = stored(index.select(F.monotonically_increasing_id().alias("segment"), "*"), "positional-index")

    total = passages.agg(F.sum(F.size("codes"))).first()[0] or 0
    blocks = -(-total // BLOCK_WORDS) or 1
    found = []
    for block in range(blocks):
        part = passages.where(F.pmod(F.xxhash64("item", "codes"), F.lit(blocks)) == block).toArrow()
        windows = Windows.of(part["item"].to_pylist(), [np.array(c.values, np.int64) for c in part["codes"]], size)
        found.append(map_batches(index, _search(windows, slack), f"segment long, number int, id {id_type}, n_words long, matches {_MATCHES}"))
    if len(found) == 1:
        return found[0].select(F.col("id").alias(id_column), "n_words", "matches")
    # Each block has all texts; most have no match in it.
    hits = reduce(DataFrame.unionByName, (f.where(F.size("matches") > 0) for f in found))
    hits = hits.groupBy("segment", "number").agg(F.flatten(F.collect_list("matches")).alias("more"))
    return found[0].drop("matches").join(hits, ["segment", "number"], "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("more", F.array().cast(_MATCHES)).alias("matches"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the words and items of the benchmark found in it, in windows of ten words."""
    found = find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["begin"].cast("long").alias("begin"), m["end"].cast("long").alias("end"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda a, s: F.struct((a["n"] + F.greatest(s["end"] - F.greatest(s["begin"], a["upto"]), F.lit(0))).alias("n"), F.greatest(a["upto"], s["end"]).alias("upto")),
        lambda a: a["n"])
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item"]), lambda i: i.isNotNull())))
    return found.select("doc_id", "n_words", covered.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"), "matches")
