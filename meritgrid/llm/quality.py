"""Quality rules: per-document statistics, and lines that too many documents of a host share.

Menus, footers and notices are lines that a large share of a host's documents
contain. Normalised lines are hashed and the documents of each host that hold
them counted; lines above the limits are common, and a document that consists
mostly of common lines is rejected. Copies of one text count as one document,
so that a text is not held against itself for being copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.components import stored
from meritgrid.llm.rows import distinct_ids, own_ids

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = r"[^#*$%&|<>]+"


def _pieces(text: Column, cut: str) -> Column:
    return F.filter(F.split(text, cut), lambda x: x != "")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Statistics of every whole text, one row per input row; a null text counts as empty.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines with a
    word that equal an earlier line) and n_repeat_words (words inside three-word
    runs that occur at least twice in the text).
    """
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", text.alias("text"), _pieces(text, r"[\x20\x09-\x0D]+").alias("words"), F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "").alias("lines"))
    runs = F.transform("words", lambda x, i: F.xxhash64(x, F.get("words", i + 1), F.get("words", i + 2)))
    base = base.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", WHITE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > 2, F.slice(runs, 1, F.greatest(F.size("words") - 2, F.lit(0)))).alias("runs"),
    )
    known = [c for c in base.columns if c != "runs"]
    # Only texts with a repeated run are sorted: equal runs then stand side by side.
    repeated = F.size("runs") > F.size(F.array_distinct("runs"))
    base = base.select(*known, F.when(repeated, F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("runs"))
    twice = F.filter("runs", lambda x, i: F.coalesce(F.get("runs", i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get("runs", i + 1)["h"] == x["h"], F.lit(False)))
    base = base.select(*known, F.sort_array(F.transform(twice, lambda x: x["i"])).alias("runs"))
    covered = F.transform("runs", lambda x, k: F.least(F.lit(3), F.coalesce(x - F.get("runs", k - 1), F.lit(3))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return base.select(*known, F.coalesce(total, F.lit(0).cast("long")).alias("n_repeat_words"))


def _line_key(host: Column, line: Column) -> Column:
    """Hash of a host and a normalised line: lower case, digits and white space alike. Null for a line without anything else."""
    plain = F.lower(F.btrim(F.regexp_replace(line, r"[\s\d]+", " ")))
    return F.when(plain != "", F.xxhash64(host.isNull(), host, plain))


def common_lines(docs: DataFrame, host: str, min_docs: int, min_share: float, enough: int) -> DataFrame:
    """``key`` of each line that at least ``min_docs`` texts and ``min_share`` of all texts of its host contain, or ``enough`` texts of any host."""
    place = F.col(host)
    lines = F.array_distinct(F.transform(F.split("text", "\n"), lambda x: _line_key(place, x)))
    texts = docs.where("text is not null").select(F.xxhash64(place.isNull(), place).alias("host"), F.xxhash64("text").alias("digest"), lines.alias("lines"))
    texts = texts.dropDuplicates(["host", "digest"])
    hosts = texts.groupBy("host").agg(F.count("*").alias("of"))
    counts = texts.select("host", F.explode("lines").alias("key")).where("key is not null").groupBy("host", "key").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs)
    return counts.join(hosts, "host").where(F.col("n") >= F.least(min_share * F.col("of"), F.lit(enough))).select("key")


def judge(
    docs: DataFrame,
    host: str = "source",
    min_docs: int = 20,
    min_share: float = 0.1,
    enough: int = 10_000,
    min_words: int = 50,
    max_repeat: float = 0.5,
    max_common: float = 0.5,
) -> DataFrame:
    """Judge every document of ``docs`` (doc_id, text and the ``host`` column).

    Adds to ``text_statistics``: common_share (share of the text's characters
    in common lines), common_keys (their keys), base_failed (fewer than
    ``min_words`` words, or over ``max_repeat`` of them in repeated runs) and
    kept (base not failed, and at most ``max_common`` of the text common).
    Documents without a host form one host. Rows that repeat a doc_id share
    one common_share. An empty table gives an empty result.
    """
    place = F.col(host)
    lines = docs.where("text is not null").select("doc_id", F.explode(F.transform(F.split("text", "\n"), lambda x: F.struct(_line_key(place, x).alias("key"), F.length(x).alias("size")))).alias("line"))
    lines = lines.select("doc_id", "line.key", "line.size")
    common = common_lines(docs, host, min_docs, min_share, enough).withColumn("common", F.lit(True))
    shares = (
        lines.join(common, "key")
        .groupBy("doc_id")
        .agg(F.sum("size").alias("common_chars"), F.collect_set("key").alias("common_keys"))
        .withColumnRenamed("doc_id", "of_doc")
    )
    sizes = docs.groupBy("doc_id").agg(F.sum(F.length("text")).alias("all_chars")).withColumnRenamed("doc_id", "in_doc")
    shares = shares.join(sizes, F.col("of_doc").eqNullSafe(F.col("in_doc"))).select("of_doc", "common_keys", (F.col("common_chars") / F.greatest("all_chars", F.lit(1))).alias("common_share"))
    stats = stored(text_statistics(docs), "statistics")  # else a filter on the verdict repeats its steps for every word
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat * F.col("n_words"))
    joined = stats.join(shares, F.col("doc_id").eqNullSafe(F.col("of_doc")), "left").drop("of_doc")
    return joined.withColumns({"common_share": F.coalesce("common_share", F.lit(0.0)), "base_failed": failed}).withColumn("kept", ~F.col("base_failed") & (F.col("common_share") <= max_common))


def keep_good(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The documents that ``judge`` keeps, without their common lines; all columns stay.

    Every row is judged by its own text, whether or not others share its doc_id or have none.
    """
    columns, docs = docs.columns, distinct_ids(docs)
    verdicts = judge(docs, host, **limits).where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("common_keys").alias("_keys")).dropDuplicates(["_kept_id"])
    joined = docs.join(verdicts, F.col("doc_id").eqNullSafe(F.col("_kept_id")))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.coalesce(F.array_contains("_keys", _line_key(F.col(host), x)), F.lit(False))), "\n")
    return own_ids(joined.withColumn("text", F.when(F.col("_keys").isNull(), F.col("text")).otherwise(left))).select(columns)
