"""Exact similarity join of texts on the Jaccard similarity of their word n-grams.

Two sets of sizes r and s that reach the threshold differ in at most H elements, and H follows
from r + s. Sets are put in bands of similar size. In each band a hash deals all possible
n-grams to more than H segments, so two similar sets agree in whole segments:

* **Plain bands** have H + 1 + x segments. Similar sets share at least x + 1 of them, so each set
  may leave out its x costliest segments and still shares one with every similar set. The cost of
  a segment's content is how many sets hold it, estimated by a count table of fixed size; empty
  segments and widespread passages are therefore not looked up. And a set that shares fewer than
  x + 1 segments with all others together is similar to none.
* **Bands of small sets**, whose segments would hold too few n-grams to tell texts apart, get
  half as many segments. One of them then differs in at most one n-gram, so each content is also
  indexed with any one n-gram deleted.

Copies (equal sets) take part once. A set with a shared key joins the group of the smallest set
that has the key. Within groups, sets stay together if they agree in as many segments as similar
sets must; only the families found so have their texts compared, exactly. Both comparisons run in
blocks of bounded size, so neither a frequent key nor a large group lands in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.llm.components import connected_components
from martsmith.llm.tables import broadcast_if_small, map_batches, map_groups, read_table, stored
from martsmith.llm.words import Texts, chunks, find_words, mix, windows

#: Entries of the table that estimates how many sets hold a key.
COST_ENTRIES = 1 << 18
#: Rows of a key that very many sets hold are dealt to this many tasks.
SALTS = 256
#: Keys are shuffled in this many parts, one after the other: the shuffle files of all keys together
#: would take more disk than anything else here.
KEY_PARTS = 3
#: Share of segments that a set may leave out.
SPARE = 0.15
#: Largest size of a band over its smallest.
BAND = 1.6
#: Plain bands need this many n-grams in a segment of their smallest set.
LEAST_CONTENT = 2
#: Sets whose keys are ranked at once.
BATCH_SETS = 2048
#: N-grams compared at once: large groups are split into blocks of about this size.
BLOCK_NGRAMS = 1 << 18

_U = np.uint64


class Bands:
    """Bands of set sizes for the threshold num / den, with each band's segments."""

    def __init__(self, num: int, den: int, longest: int):
        starts = [1]
        # One start more than there are bands: the band after the longest set's is in use too, and
        # each band has to end at the same size whatever the longest set is.
        while len(starts) < 3 or starts[-2] <= longest:
            starts.append(max(starts[-1] + 1, int(starts[-1] * BAND), -(-starts[-1] * den // num)))
        self.num, self.den = num, den
        self.starts = np.array(starts[:-1])
        top = np.array(starts[1:]) - 1
        self.needed = 2 * top * (den - num) // (den + num) + 1
        self.segments = self.needed + np.ceil(self.needed * SPARE).astype(np.int64)
        self.deletes = self.starts < LEAST_CONTENT * self.segments
        self.segments = np.where(self.deletes, (self.needed + 1) // 2, self.segments)

    def of(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """`(set, band)` pairs: each set's own band, and the next if a similar set may lie there."""
        band = np.searchsorted(self.starts, sizes, "right") - 1
        some = np.flatnonzero(sizes > 0)
        near = some[sizes[some] * self.den >= self.num * self.starts[np.minimum(band[some] + 1, len(self.starts) - 1)]]
        sets, bands = np.append(some, near), np.append(band[some], band[near] + 1)
        useful = self.needed[bands] > 1  # otherwise only equal sets are similar
        return sets[useful], bands[useful]


def ngram_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, in order, and where each text's begin.

    A text with fewer words than `size` has its whole word sequence as its one n-gram.
    """
    words = find_words(texts)
    code, at = windows(words, size)
    text = words.text[at]
    count = np.bincount(words.text, minlength=texts.count)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        first = np.searchsorted(words.text, short)
        whole = np.full(len(short), size, np.uint64)
        for k in range(size - 1):
            more = count[short] > k
            whole[more] = mix(whole[more] * _U(5) + words.code[first[more] + k])
        code, text = np.append(code, whole), np.append(text, short)
    order = np.lexsort((code, text))
    code, text = code[order], text[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
    code, text = code[new], text[new]
    return code, np.searchsorted(text, np.arange(texts.count + 1))


def segment_keys(code: np.ndarray, starts: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all sets: `(set, how many of its keys must be looked up, key)` for each key."""
    sizes = np.diff(starts)
    sets, band = bands.of(sizes)
    if not len(sets):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    lengths, parts = sizes[sets], bands.segments[band]
    row = np.repeat(np.arange(len(sets)), lengths)
    token = code[np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[sets][row]]
    first = np.cumsum(parts) - parts
    spread = mix(token)
    slot = first[row] + (mix(token ^ _U(0xA5A5)) % parts[row].astype(np.uint64)).astype(np.int64)
    content = np.zeros(int(parts.sum()), np.uint64)
    np.add.at(content, slot, spread)
    owner = np.repeat(np.arange(len(sets)), parts)
    place = mix(band[owner].astype(np.uint64) * _U(1 << 32) + (np.arange(len(owner)) - first[owner]).astype(np.uint64))
    deletes = bands.deletes[band]
    cut = deletes[row]
    keys = np.append(mix(content ^ place), mix((content[slot[cut]] - spread[cut]) ^ place[slot[cut]]))
    owner = np.append(owner, row[cut])
    needed = np.where(deletes, parts + lengths, bands.needed[band])
    return sets[owner] * 2 + (band[owner] != np.searchsorted(bands.starts, sizes[sets[owner]], "right") - 1), needed[owner], keys


def _describe(size: int, num: int, den: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for texts in chunks(batch.column(1)):
                code, starts = ngram_sets(texts, size)
                sizes = np.diff(starts)
                owner, needed, keys = segment_keys(code, starts, Bands(num, den, int(sizes.max(initial=1)) + 1))
                order = np.argsort(owner, kind="stable")
                owner, needed, keys = owner[order], needed[order], keys[order]
                # Even rows hold a document's own band; odd rows, where present, the next one.
                used = np.union1d(owner, np.arange(texts.count) * 2)
                doc = used // 2
                total = np.zeros((2, len(code) + 1), np.uint64)
                np.cumsum(mix(code ^ _U(11)), out=total[0, 1:])
                np.cumsum(mix(code ^ _U(13)), out=total[1, 1:])
                code_a, code_b = (t[starts[1:]] - t[starts[:-1]] for t in total)
                begin = np.searchsorted(owner, used)
                need = np.zeros(len(used), np.int64)
                has = np.append(begin[1:], len(owner)) > begin
                need[has] = needed[begin[has]]
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(doc + texts.first)), pa.array(used % 2 == 0), pa.array(sizes[doc].astype(np.int64)),
                    pa.array(code_a[doc].view(np.int64)), pa.array(code_b[doc].view(np.int64)), pa.array(need.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(np.append(begin, len(owner)).astype(np.int32)), pa.array(keys.view(np.int64))),
                ], ["id", "own", "n", "code_a", "code_b", "needed", "keys"])

    return run


def _deal_keys(costs: np.ndarray, part: int):
    """Rows for the keys of each set that belong to one of the `KEY_PARTS`, each set once in a batch.

    `cheap` marks the needed keys that the fewest sets hold, `agree` is how many keys similar sets
    share (negative for the set's second band), and keys held by far more sets than most get a salt.
    """
    frequent = costs > 1000 + 20 * costs.mean()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, BATCH_SETS) for b in batches for k in range(0, b.num_rows, BATCH_SETS)):
            code, own, needed = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
            lists = batch.column(3)
            starts = lists.offsets.to_numpy()
            sizes = np.diff(starts)
            keys = lists.values.to_numpy()[starts[0] : starts[-1]]  # offsets of a slice don't start at 0
            row = np.repeat(np.arange(len(code)), sizes)
            _, first = np.unique(np.stack([code, own.astype(np.int64)]), axis=1, return_index=True)
            once = np.zeros(len(code), bool)
            once[first] = True
            entry = keys.view(np.uint64) % _U(COST_ENTRIES)
            order = np.lexsort((keys, costs[entry], row))
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order)) - (starts[:-1] - starts[0])[row]
            agree = (sizes - needed + 1) * np.where(own, 1, -1)
            kept = once[row] & ((keys.view(np.uint64) >> _U(32)) % _U(KEY_PARTS) == part)
            holder = code[row]
            salt = np.where(frequent[entry], 1 + holder.view(np.uint64) % _U(SALTS), 0)
            columns = {"key": keys, "salt": salt.astype(np.int16), "set": holder, "agree": agree[row].astype(np.int32), "cheap": rank < needed[row]}
            yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in columns.values()], list(columns))

    return run


def _ranges(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers begin[k] to begin[k] + length[k] - 1 of each k, one range after the other."""
    return np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)


def linking_pairs(code: np.ndarray, starts: np.ndarray, root: np.ndarray, least: np.ndarray,
                  linked: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of sets that join different roots; pairs within what is already joined are left out.

    `least[a]` is how many elements set `a` shares at least with any set that it is linked with and
    whose own `least` is as high. So each such set holds one of any `len(a) - least[a] + 1` elements of
    `a`, and only holders of its rarest ones are compared. `linked(a, others, common)` says which of
    them `a` is linked with, given the number of elements they share.
    """
    n = len(starts) - 1
    parent = {int(r): int(r) for r in root}

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    _, token, held_by = np.unique(code, return_inverse=True, return_counts=True)
    sizes = np.diff(starts)
    holders = np.repeat(np.arange(n), sizes)[np.argsort(token, kind="stable")]
    begin = np.cumsum(held_by) - held_by
    links = []
    held = np.zeros(len(held_by), bool)
    label = np.array([find(int(r)) for r in root])
    waiting = np.ones(n, bool)
    for a in np.argsort(least, kind="stable"):
        waiting[a] = False
        spare = sizes[a] - max(least[a], 1)
        if spare < 0 or not (waiting & (label != label[a])).any():
            continue
        mine = token[starts[a] : starts[a + 1]]
        rare = mine[np.argpartition(held_by[mine], spare)[: spare + 1]]
        near = np.zeros(n, bool)
        near[holders[_ranges(begin[rare], held_by[rare])]] = True
        other = np.flatnonzero(near & waiting & (label != label[a]))
        if not len(other):
            continue
        held[mine] = True
        common = np.add.reduceat(held[token[_ranges(starts[other], sizes[other])]], np.cumsum(sizes[other]) - sizes[other], dtype=np.int64)
        held[mine] = False
        for b in other[linked(a, other, common)]:
            x, y = find(int(label[a])), find(int(label[b]))
            if x != y:
                parent[max(x, y)] = min(x, y)
                links.append((int(a), int(b)))
                label[(label == x) | (label == y)] = min(x, y)
    return links


def _links(ids: np.ndarray, pairs: list[tuple[int, int]]) -> pa.Table:
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.table({"a": ids[a], "b": ids[b]})


def _compare_keys(table: pa.Table) -> pa.Table:
    """Link sets that share as many keys as similar sets do at least."""
    table = table.combine_chunks()
    keys, agree = table["keys"].combine_chunks(), table["agree"].to_numpy()
    keys = keys.chunk(0) if isinstance(keys, pa.ChunkedArray) else keys
    starts = keys.offsets.to_numpy()
    pairs = linking_pairs(keys.values.to_numpy()[starts[0] : starts[-1]], starts - starts[0], table["root"].to_numpy(), agree,
                          lambda a, other, common: common >= np.minimum(agree[a], agree[other]))
    return _links(table["id"].to_numpy(), pairs)


def _compare_texts(size: int, num: int, den: int):
    """Link texts whose n-gram sets are similar."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        codes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for column in table["text"].chunks:
            for texts in chunks(column):
                code, starts = ngram_sets(texts, size)
                codes.append(code)
                sizes.append(np.diff(starts))
        n = np.concatenate(sizes)
        pairs = linking_pairs(np.concatenate(codes), np.append(0, np.cumsum(n)), table["root"].to_numpy(),
                              -(-2 * num * n // (num + den)), lambda a, other, common: den * common >= num * (n[a] + n[other] - common))
        return _links(table["id"].to_numpy(), pairs)

    return run


def similar_components(docs: DataFrame, size: int = 5, num: int = 80, den: int = 100,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts whose sets of `size`-word n-grams reach the Jaccard similarity num / den.

    Returns `(id, n_shingles, component_id)` for each row of `docs`: the size of its set, and the
    smallest id it reaches over links between similar texts. The join is exact: every link counts.

    Words are runs of anything but space and the controls 9 to 13, with A-Z in lower case. A text
    with fewer words than `size` has one n-gram, its word sequence. Null, empty and blank texts
    have none and are linked with nothing. Rows with the same id are linked as one document; rows
    without an id get their text's component, null if no row of it has an id. Other columns are
    ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sets = stored(map_batches(
        texts, _describe(size, num, den),
        "id long, own boolean, n long, code_a long, code_b long, needed int, keys array<long>"), "ngram-sets")

    entry = F.pmod(F.col("key"), F.lit(COST_ENTRIES)).alias("entry")
    held = sets.select(F.explode("keys").alias("key")).groupBy(entry).count().toPandas()
    costs = np.zeros(COST_ENTRIES, np.int64)
    costs[held["entry"].to_numpy(np.int64)] = held["count"].to_numpy(np.int64)

    shared = []
    for part in range(KEY_PARTS):
        keyed = map_batches(sets.select("code_a", "own", "needed", "keys"), _deal_keys(costs, part),
                            "key long, salt short, set long, agree int, cheap boolean")
        alike = Window.partitionBy("key", "salt")  # one shuffle finds the shared keys and their sets
        held = keyed.select("*", F.min("set").over(alike).alias("low"), F.max("set").over(alike).alias("high"))
        shared.append(stored(held.where("salt > 0 or low <> high").drop("low", "high"), "shared-keys"))
    held = reduce(DataFrame.unionByName, shared)
    # A set with fewer shared keys than similar sets have in common is similar to none.
    able = held.groupBy("set", "agree").agg(F.count_distinct("key").alias("n")).where("n >= abs(agree)").select("set", "agree")
    held = stored(held.join(able, ["set", "agree"]), "able-keys")
    cheap = held.where("cheap").select("key", "set").distinct()
    leads = cheap.groupBy("key").agg(F.min("set").alias("lead"), F.max("set").alias("last")).where("lead <> last")
    groups = cheap.join(leads, "key").select("lead", "set").distinct()

    own = sets.where("own")
    classes = own.where("n > 0").groupBy("code_a", "code_b").agg(F.min("id").alias("first_id"), F.max("n").alias("n"))
    members = stored(groups.join(classes.where("first_id is not null"), F.col("set") == F.col("code_a"))
                     .select("lead", F.col("first_id").alias("id")).distinct(), "ngram-groups")
    # Keys that no other set has can't agree, so only shared ones are compared.
    cards = held.groupBy("set").agg(F.min(F.abs("agree")).alias("agree"), F.collect_set("key").alias("keys"))
    cards = stored(cards.join(classes.where("first_id is not null"), F.col("set") == F.col("code_a"))
                   .select(F.col("first_id").alias("id"), "agree", "keys"), "ngram-keys")
    lengths = cards.groupBy("id").agg(F.sum(F.size("keys")).alias("n"))
    families = connected_components(_link_groups(members.join(lengths, "id").select("lead", "id", "n"), cards, _compare_keys))

    first = classes.where("first_id is not null").groupBy(F.col("first_id").alias("id")).agg(F.sum("n").alias("n"))
    members = stored(families.select(F.col("root").alias("lead"), F.col("node").alias("id")).join(first, "id").select("lead", "id", "n"), "ngram-families")
    wanted = stored(texts.where("text is not null").join(broadcast_if_small(members.select("id")), "id"), "ngram-texts")
    roots = connected_components(_link_groups(members, wanted, _compare_texts(size, num, den)))

    named = (classes.join(roots, F.col("first_id") == F.col("node"), "left")
             .select("code_a", "code_b", F.coalesce("root", "first_id").alias("component")))
    some = own.where("n > 0").join(named, ["code_a", "code_b"], "left")
    return some.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                       F.col("component").alias("component_id")).unionByName(
        own.where("n = 0").select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                                  F.col("id").alias("component_id")))


def _link_groups(members: DataFrame, payload: DataFrame, compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Links `(a, b)` between members `(lead, id, n)` of each group, found by `compare` from their payload.

    First each block of a group is compared within itself and with the group's first member. Only
    groups of several blocks that are still not joined then compare their blocks with one another.
    """
    blocks = members.groupBy("lead").agg(F.ceil(F.sum("n") / BLOCK_NGRAMS).cast("int").alias("blocks"),
                                         F.min("id").alias("first"))
    placed = stored(members.join(blocks, "lead").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")), "ngram-blocks")

    everywhere = F.when(F.col("id") == F.col("first"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    within = placed.select("lead", "id", F.explode(everywhere).alias("tile"))
    links = stored(map_groups(within.join(payload, "id").withColumn("root", F.col("id")), ["lead", "tile"], compare, "a long, b long"), "ngram-links")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return links

    roots = connected_components(links)
    large = large.join(roots, F.col("id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "id"))
    open_groups = large.groupBy("lead").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    tiles = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda k: F.struct(F.least(k, "block").alias("i"), F.greatest(k, "block").alias("j")))
    across = (large.join(open_groups.select("lead"), "lead")
              .select("lead", "id", "root", F.explode(tiles).alias("tile")).where("tile.i < tile.j"))
    return links.unionByName(map_groups(across.join(payload, "id"), ["lead", "tile"], compare, "a long, b long"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by near-identical wording: three-word n-grams, similarity 0.9 or more."""
    return similar_components(read_table(spark, root, "documents"), size=3, num=90, den=100)


def drop_similar(docs: DataFrame, size: int = 5, num: int = 80, den: int = 100,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of `docs` without those that `similar_components` links to a smaller id."""
    found = similar_components(docs, size, num, den, id_column, text_column)
    gone = found.where(F.col("component_id") < F.col(id_column)).select(F.col(id_column).alias("id")).distinct()
    return docs.alias("d").join(broadcast_if_small(stored(gone, "similar")).alias("t"), F.col(f"d.`{id_column}`") == F.col("t.id"), "left_anti")
