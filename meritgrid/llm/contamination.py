"""Benchmark decontamination by winnowing, in DataFrame functions only.

A text's fingerprints are the smallest k-gram hashes of its sliding windows. Two
texts that share a run of ``window`` words share a fingerprint, so joining the
fingerprints of documents and benchmark items finds every document that can
hold such a run, at a fraction of its k-grams. Those documents' runs are then
matched whole, and each match extends over all its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.components import stored
from meritgrid.llm.rows import distinct_ids, own_ids

GRAM = 5
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(text: Column) -> Column:
    """Hashes of a text's words: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    folded = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.transform(F.filter(F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda x: x != ""), lambda x: F.xxhash64(x))


def _grams(words: str, length: int) -> Column:
    """Hash of each run of ``length`` words, by its first word; empty for shorter texts."""
    runs = F.transform(words, lambda x, i: F.xxhash64(x, *(F.get(words, i + k) for k in range(1, length))))
    return F.slice(runs, 1, F.greatest(F.size(words) - (length - 1), F.lit(0)))


def _fingerprints(table: DataFrame, key: str, window: int) -> DataFrame:
    """``key`` and ``print`` of each winnowed k-gram; ``table`` has the column ``words``."""
    grams = table.where(F.size("words") >= window).select(key, _grams("words", GRAM).alias("grams"))
    span = window - GRAM + 1
    least = F.transform(F.slice("grams", 1, F.size("grams") - (span - 1)), lambda x, i: F.array_min(F.slice("grams", i + 1, span)))
    return grams.select(key, F.explode(F.array_distinct(least)).alias("print"))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 13, max_share: float = 0.05) -> DataFrame:
    """Find benchmark ``items`` (item_id, text) in ``docs`` (doc_id, text).

    A match is a run of ``window`` words of an item, or a whole item with fewer
    words. Returns one row per document: doc_id, n_words, n_hit (words inside
    any match), items (ids with a match, sorted as text) and contaminated
    (matched words make up at least ``max_share``). Null and empty texts have
    no words and match nothing. Rows that repeat a doc_id with other texts each
    keep their n_words and share the matches.
    """
    texts = docs.select("doc_id", _words(F.col("text")).alias("words"))
    tests = items.select(F.col("item_id").cast("string").alias("item"), _words(F.col("text")).alias("words"))
    short = [r[0] for r in tests.where((F.size("words") > 0) & (F.size("words") < window)).select(F.size("words")).distinct().collect()]  # fewer than window numbers

    suspects = _fingerprints(texts, "doc_id", window).join(_fingerprints(tests, "item", window).select("print").distinct(), "print", "left_semi").select("doc_id")
    # Stored, their size is known, so that few suspects are sent to the texts instead of all texts to them.
    suspects = stored(suspects.distinct(), "suspects")
    runs = None
    for length in sorted({window, *short}):
        tested = tests.where(F.size("words") >= window if length == window else F.size("words") == length)
        tested = tested.select("item", F.explode(_grams("words", length)).alias("run")).distinct()
        held = texts
        if length == window:
            held = texts.join(suspects.withColumnRenamed("doc_id", "suspect"), F.col("doc_id").eqNullSafe(F.col("suspect")), "left_semi")
        held = held.select("doc_id", F.posexplode(_grams("words", length)).alias("start", "run"))
        found = held.join(tested, "run").select("doc_id", "start", (F.col("start") + length).alias("end"), "item")
        runs = found if runs is None else runs.unionByName(found)

    spans = runs.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
    grow = lambda a, x: F.struct(
        (a["n"] + F.greatest(x["end"] - F.greatest(x["start"], a["reach"]), F.lit(0))).alias("n"), F.greatest(a["reach"], x["end"]).alias("reach")
    )
    hit = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")), grow)["n"]
    hits = spans.select(F.col("doc_id").alias("of_doc"), hit.cast("long").alias("n_hit"), "items")

    sizes = texts.select("doc_id", F.size("words").cast("long").alias("n_words"))
    joined = sizes.join(hits, F.col("doc_id").eqNullSafe(F.col("of_doc")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return joined.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= F.lit(max_share).cast("decimal(10,6)") * F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The documents that are not contaminated; all columns stay.

    Every row is judged by its own text, whether or not others share its doc_id or have none.
    """
    docs = distinct_ids(docs)
    bad = find_contamination(docs, items, **settings).where("contaminated").select(F.col("doc_id").alias("_bad_id")).distinct()
    bad = stored(bad, "contaminated")
    return own_ids(docs.join(bad, F.col("doc_id") == F.col("_bad_id"), "left_anti"))
