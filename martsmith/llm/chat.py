"""Rendering logged conversations, each only in its longest form.

Chat logs often hold a conversation anew after every turn. Such snapshots are prefixes of the last
one. A rolling hash over the turns gives every prefix a code. A conversation whose whole code is a
proper prefix of another is left out by an anti-join, and of equal conversations the smallest id
stays. Only codes are compared; texts are read again for the conversations that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm.prefix_trie import conversation_prefixes
from martsmith.llm.tables import join_codes, read_table, stored

START, END = "<|im_start|>", "<|im_end|>"


def maximal_turns(turns: DataFrame) -> DataFrame:
    """`(conv_id, turn, role, text)` of conversations that aren't a prefix of, or equal to, another one.

    Turns are compared by role and text in the order of `turn`, null first; null roles and texts
    count as empty. Turns without a conversation are left out. Repeated turns with the same number,
    role and text count once.
    """
    rows = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    prefixes = conversation_prefixes(rows.dropDuplicates())
    whole = prefixes.where("rest = 1").groupBy("node").agg(F.min("conv_id").alias("conv_id"))
    longest = whole.join(prefixes.where("rest > 1").select("node").distinct(), "node", "left_anti").select("conv_id")
    return join_codes(rows, stored(longest, "longest-conversations"), "conv_id")


def _plain(text: Column) -> Column:
    """Text in which markers are set apart by a space, so that nobody can write a turn for another role."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1|>")


def turn_text(role: Column, text: Column) -> Column:
    """One turn between markers that name its role."""
    return F.concat(F.lit(START), F.regexp_replace(_plain(role), r"\s+", " "), F.lit("\n"), _plain(text), F.lit(f"{END}\n"))


def render_chats(turns: DataFrame) -> DataFrame:
    """`(conv_id, n_turns, rendered)` of the conversations that `maximal_turns` keeps, a row for each.

    An empty table gives an empty result.
    """
    said = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    chats = maximal_turns(turns).groupBy("conv_id").agg(said.alias("said"))
    rendered = F.array_join(F.transform("said", lambda t: turn_text(t["role"], t["text"])), "")
    return chats.select("conv_id", F.size("said").cast("long").alias("n_turns"), rendered.alias("rendered"))


def conversation_texts(spark: SparkSession, root: str) -> DataFrame:
    """All conversations in their longest form, rendered."""
    return render_chats(read_table(spark, root, "conversations"))
