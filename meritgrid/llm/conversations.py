"""Chat formatting: keep only the longest snapshot of each logged conversation, then render it.

Chat services log a conversation again after every turn, so most logged
conversations are the beginning of a longer one. Each conversation gets a
rolling hash of its turns; one whose last hash occurs earlier in another is a
snapshot of it and goes. Of equal conversations the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _digest(seed: int, *columns: Column) -> Column:
    """Hash of several values in which a null differs from every value."""
    return F.xxhash64(F.lit(seed), *(c for x in columns for c in (x.isNull(), x)))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """The rolling hashes: conv_id, n (turns so far), h1, h2 (of these turns), last (true for the whole conversation).

    Turns run in order of turn, ties by their hash. Rows that repeat a turn,
    role and text within a conversation count once.
    """
    narrow = turns.select(
        "conv_id", "turn", *(_digest(k, F.col("role"), F.col("text")).alias(f"d{k}") for k in (1, 2))
    ).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "d1", "d2")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = narrow.select("conv_id", "d1", "d2", F.row_number().over(order).alias("n"), F.lead(F.lit(1)).over(order).isNull().alias("last"), "turn")
    so_far = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(
        "conv_id", "n", "last", *(F.bit_xor(F.xxhash64("n", f"d{k}")).over(so_far).alias(f"h{k}") for k in (1, 2))
    )


def maximal(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and n_copies (equal conversations) of those that prefix no longer one."""
    prefixes = turn_prefixes(turns)
    whole = prefixes.where("last").groupBy("n", "h1", "h2").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    longer = prefixes.where("not last").select("n", "h1", "h2").distinct()
    return whole.join(longer, ["n", "h1", "h2"], "left_anti").select("conv_id", F.col("n").alias("n_turns"), "n_copies")


def format_chats(turns: DataFrame, begin: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """Render every maximal conversation of ``turns`` (conv_id, turn, role, text) as one text.

    Returns conv_id, n_turns, n_copies and text. A null role reads ``unknown``
    and a null text is empty; rows without a conv_id form one conversation.
    """
    kept = maximal(turns)
    same = turns["conv_id"].eqNullSafe(kept["conv_id"])
    lines = turns.join(kept, same, "inner").select(
        kept["conv_id"], "n_turns", "n_copies", F.struct("turn", _digest(1, F.col("role"), F.col("text")), _digest(2, F.col("role"), F.col("text")),
            F.concat(F.lit(begin), F.coalesce("role", F.lit("unknown")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit(end + "\n")).alias("line")).alias("t")
    )
    whole = lines.groupBy("conv_id", "n_turns", "n_copies").agg(F.sort_array(F.collect_set("t")).alias("t"))
    return whole.select("conv_id", "n_turns", "n_copies", F.array_join("t.line", "").alias("text"))
