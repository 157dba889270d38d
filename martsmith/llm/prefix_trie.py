"""A trie of conversations by their turns, with sums over each subtree.

Conversations that begin alike share the nodes of their common turns. A node stands for a sequence
of turns, and its code is made from sums of hashes of the turns with their places.

Sums over subtrees come from a centroid decomposition of the forest of parent edges. Every
component has a node, its centroid, above which and below each of whose children lies at most half
of the component's weight. The total below the centroid is added to the nodes on the path from the
centroid to the component's top; then the centroid is taken out, and what is left of the component
on each side is treated alike. All components are split at once, so the number of rounds grows with
the logarithm of the number of turns, however long a conversation is. Components light enough for
one task are then summed there, many together.

A node weighs as much as conversations pass it. The weight of its subtree is therefore known from
the lengths of these conversations, before anything is summed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.ordering import deal_in_order, running_sums
from martsmith.llm.tables import join_codes, map_batches, map_groups, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Components of at most this weight are summed in one task.
LIGHT = 500
#: Nodes of light components that one task sums together.
TASK_NODES = 20_000

_PARTS = [f"c{k}" for k in range(4)]


def _code(place: Column, parts: list[Column]) -> Column:
    return F.md5(F.concat_ws(":", place, *parts).cast("binary"))


#: Code of the node without turns.
ROOT = hashlib.md5(b"0:0:0:0:0").hexdigest()


def number_turns(turns: DataFrame) -> DataFrame:
    """`(conv_id, place, role, text)`: turns numbered from 1 in the order of `turn`, null first, then of role and text.

    Null roles and texts become empty, and turns without a conversation are left out.
    """
    return _numbered(turns, [F.col("text")]).select("conv_id", "place", "role", "text")


def _numbered(turns: DataFrame, columns: list[Column]) -> DataFrame:
    """Numbered turns with their role and these further columns."""
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Only the beginning of a text, and a hash, are compared to order turns of equal number.
    rows = rows.select("conv_id", "turn", "role", F.substring("text", 1, 64).alias("head"), F.xxhash64("text").alias("tail"), *columns)
    dealt = deal_in_order(rows, "conv_id", ["turn", "role", "head", "tail"]).drop("turn", "head", "tail")
    return running_sums(dealt, "conv_id", {"place": F.lit(1).cast("long")})


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation's prefixes: `(conv_id, depth, node, parent, words, rest)`.

    `node` and `parent` are the codes of the prefix and of the one a turn shorter, `words` the words
    of its last text, and `rest` how many prefixes of the conversation are as long or longer.
    """
    # Codes are 31-bit parts, so that sums stay exact for billions of turns.
    said = [F.xxhash64(F.lit(k), "role", "text").alias(f"said{k}") for k in range(2)]
    placed = _numbered(turns, [*said, F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")]).drop("role")
    turn = {f"own_{c}": F.pmod(F.xxhash64(F.lit(k), "place", "said0", "said1"), F.lit(1 << 31)) for k, c in enumerate(_PARTS)}
    placed = placed.withColumns(turn).drop("said0", "said1")
    coded = running_sums(stored(placed, "numbered-turns"), "conv_id", {c: F.col(f"own_{c}") for c in _PARTS})
    coded = stored(coded.select(
        "conv_id", F.col("place").alias("depth"), _code(F.col("place"), [F.col(c) for c in _PARTS]).alias("node"),
        _code(F.col("place") - 1, [F.col(c) - F.col(f"own_{c}") for c in _PARTS]).alias("parent"), "words"), "turn-codes")
    known = coded.select("conv_id") if conversations is None else coded.select("conv_id").unionByName(conversations.where("conv_id is not null").select("conv_id"))
    lengths = coded.groupBy("conv_id").agg(F.max("depth").alias("length"))
    lengths = stored(known.distinct().join(lengths, "conv_id", "left").fillna(0, ["length"]), "conversation-lengths")
    rest = lambda depth: (F.col("length") - depth + 1).alias("rest")
    roots = lengths.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("words"), rest(0))
    return stored(join_codes(coded, lengths, "conv_id").select(*coded.columns, rest(F.col("depth"))).unionByName(roots), "prefixes")


def _sum_light(columns: list[str]):
    """Subtree sums of whole components, from the deepest nodes up."""
    def run(table: pa.Table) -> pa.Table:
        nodes, parents = table["node"].to_pylist(), table["parent"].to_pylist()
        totals = [table[c].to_pylist() for c in columns]
        number = {node: k for k, node in enumerate(nodes)}
        depths = table["depth"].to_pylist()
        for k in sorted(range(len(nodes)), key=depths.__getitem__, reverse=True):
            above = number.get(parents[k])
            if above is not None:
                for total in totals:
                    total[above] += total[k]
        return pa.table({"node": table["node"]} | {c: [a + b for a, b in zip(total, table[f"got_{c}"].to_pylist())] for c, total in zip(columns, totals)})

    return run


def subtree_sums(nodes: DataFrame, prefixes: DataFrame, columns: list[str], light: int = LIGHT) -> DataFrame:
    """`(node, *columns)`: each column of `nodes` summed over the node and all nodes below it.

    `nodes` has `node`, `parent`, `conv_id` (any conversation that passes it), `depth`, and `weight`,
    the sum of `rest` over its prefixes.
    """
    got = [f"got_{c}" for c in columns]
    turns = prefixes.where("depth > 0").select(F.concat_ws(":", "conv_id", "depth").alias("way"), F.col("node").alias("below"), F.col("parent").alias("above"))
    state = nodes.select("node", "parent", "conv_id", "depth", "weight", F.lit(ROOT).alias("component"), *columns, *(F.lit(0).cast("long").alias(g) for g in got))
    done, rest = [], []
    while True:
        heavy = stored(state.groupBy("component").agg(F.max("weight").alias("total")).where(F.col("total") > light), "heavy-components")
        # Nodes with more than half of the weight form the path from the top to the centroid.
        path = F.coalesce(2 * F.col("weight") > F.col("total"), F.lit(False))
        state = join_codes(state, heavy, "component", "left")
        rest.append(state.where("total is null"))
        state = state.where("total is not null")
        if heavy.isEmpty():
            break
        cuts = state.where(path).groupBy("component").agg(F.max(F.struct("depth", "node", "weight")).alias("cut"))
        state = join_codes(state, stored(cuts, "centroids"), "component", "left")
        # The turn after the centroid's depth tells whether a node is below it, and below which child.
        way = F.when(F.col("depth") > F.col("cut.depth"), F.concat_ws(":", "conv_id", F.col("cut.depth") + 1))
        state = state.withColumn("way", way)
        used = turns.join(state.select("way").where("way is not null").distinct(), "way", "left_semi")
        state = stored(join_codes(state, stored(used, "ways"), "way", "left"), "split-components")

        centroid = F.col("node") == F.col("cut.node")
        inside = centroid | F.coalesce(F.col("above") == F.col("cut.node"), F.lit(False))
        totals = state.where(inside).groupBy("component").agg(*(F.sum(c).alias(f"sum_{c}") for c in columns))
        state = join_codes(state, stored(totals, "centroid-totals"), "component", "left")
        on_path = path & (F.col("depth") < F.col("cut.depth"))
        state = stored(state.select(
            "node", "parent", "conv_id", "depth", (F.col("weight") - F.when(on_path, F.col("cut.weight")).otherwise(0)).alias("weight"),
            F.when(inside & ~centroid, F.col("below")).otherwise(F.col("component")).alias("component"), *columns,
            *((F.col(f"got_{c}") + F.when(on_path | centroid, F.col(f"sum_{c}")).otherwise(0)).alias(f"got_{c}") for c in columns),
            centroid.alias("centroid")), "components")
        done.append(state.where("centroid").select("node", *(F.col(g).alias(c) for g, c in zip(got, columns))))
        state = state.where("not centroid").drop("centroid")

    kept = ["node", "parent", "depth", *columns, *got]
    small = stored(reduce(DataFrame.unionByName, (r.select("component", *kept) for r in rest)), "light-components")
    tasks = -(-small.count() // TASK_NODES) or 1
    small = small.select(F.pmod(F.xxhash64("component"), F.lit(tasks)).alias("task"), *kept)
    summed = map_groups(small, ["task"], _sum_light(columns), "node string, " + ", ".join(f"{c} long" for c in columns))
    return reduce(DataFrame.unionByName, done, summed)


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node's run of ids as one text."""
    for batch in batches:
        nodes, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        cuts = [0, *(k for k in range(1, len(nodes)) if nodes[k] != nodes[k - 1]), len(nodes)] if nodes else [0]
        runs = list(zip(cuts[:-1], cuts[1:]))
        yield pa.RecordBatch.from_pydict({"node": pa.array([nodes[a] for a, _ in runs], pa.string()), "first": batch.column(1).take(pa.array([a for a, _ in runs], pa.int64())),
                                          "ids": pa.array([",".join(map(str, ids[a:b])) for a, b in runs], pa.string())})


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts joined by commas, one after another as they come."""
    node, digest = None, None
    row = lambda: pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if name == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                yield row()
            node, digest = name, hashlib.sha256(ids.encode())
    if node is not None:
        yield row()


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """`(node, ends_sha256)` for nodes at which conversations end: a digest of their ids, which are never held all at once."""
    ends = prefixes.where("rest = 1").select("node", "conv_id")
    kind = ends.schema["conv_id"].dataType.simpleString()
    runs = map_batches(ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id"), _join_ids, f"node string, first {kind}, ids string")
    return map_batches(runs.repartition("node").sortWithinPartitions("node", "first").select("node", "ids"), _digest_ids, "node string, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, light: int = LIGHT) -> DataFrame:
    """The trie of conversations `(conv_id, turn, role, text)`, a row for each distinct sequence of first turns.

    `conversations` may list further ids in `conv_id`: those without a turn belong to the root only.

    * `conv_id`: the smallest conversation that begins so; with `depth`, the number of turns, it names the node
    * `parent_conv_id`: the same of the parent, null for the root
    * `n_convs`: conversations that begin so
    * `n_children`, `n_leaves`: children, and nodes without children in the subtree, itself included
    * `saved_tokens`: words that needn't be processed again when all conversations below share the node's turns
    * `ends_sha256`: digest of the ids of conversations that end here, ascending and joined by commas

    Turns are ordered and compared as `number_turns` says, and a repeated row is a turn of its own.
    Other columns are ignored. Without any conversation there is no node.
    """
    prefixes = conversation_prefixes(turns, conversations)
    nodes = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.count(F.lit(1)).alias("n_convs"),
        F.sum("rest").alias("weight"), F.min("words").alias("words"))
    nodes = stored(nodes, "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "nodes-and-children")
    valued = nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")})
    sums = stored(subtree_sums(valued, prefixes, ["n_leaves", "saved_tokens"], light), "subtree-sums")
    parents = stored(nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parents")
    found = join_codes(nodes, parents, "parent", "left").join(sums, "node").join(_end_digests(prefixes), "node", "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
