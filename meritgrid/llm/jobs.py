"""One job per corpus operator, each applied to the tables of a folder.

Every job takes ``(spark, root)``, reads ``<root>/<table>.parquet`` whole, runs
its operator with production settings, and returns one row per document, page
or conversation. Texts and ids are returned as lengths and digests, so that
results of two runs can be compared without storing the corpus again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritgrid.llm import contamination, conversations, maxent, near_duplicates, orc_ids, passages, quality, secrets, substrings, tokens, urls
from meritgrid.llm.rows import distinct_ids, own_ids
from meritgrid.workspace import run_folder

#: Hosts and paths whose verdict is fixed, by (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its url."""
    return urls.filter_urls(_table(spark, root, "pages"), URL_RULES)


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Render every conversation that is not the beginning of a longer one."""
    return conversations.format_chats(_table(spark, root, "conversations"))


def round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the word vocabulary and decode the ids again."""
    coded = tokens.encode_texts(_table(spark, root, "documents"), tokens.vocabulary("word_bpe_49k.json"), decode=True)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's ids to ORC files in order of doc_id, read them back and locate each document."""
    path = run_folder(spark, "token_files")
    orc_ids.write_token_ids(_table(spark, root, "documents"), path, tokens.vocabulary("byte_bpe_50k.json"), end_id=2)
    return orc_ids.token_positions(orc_ids.read_token_ids(spark, path))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by its own statistics and by how much of it is common lines of its source."""
    return quality.judge(_table(spark, root, "documents")).drop("common_keys")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages that an earlier document holds: doc_id, removed (spans of the original text), text."""
    return passages.remove_repeats(_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "removed", "text")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Find the passages of benchmark items in every document."""
    found = contamination.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents that near copies link."""
    return near_duplicates.find_groups(_table(spark, root, "documents"))


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """Remove every byte that lies in a 100-byte string with an earlier occurrence."""
    docs = distinct_ids(_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    cut = substrings.remove_repeats(docs).select(F.col("doc_id").alias("cut_id"), removed.alias("removed"), F.size("spans").alias("size"), F.sha2("kept", 256).alias("kept"))
    whole = docs.withColumns({"n_bytes": F.octet_length("text").cast("long"), "digest": F.sha2(F.col("text").cast("binary"), 256)}).drop("text")
    return own_ids(whole.join(cut, F.col("doc_id") == F.col("cut_id"), "left")).select(
        "doc_id",
        "n_bytes",
        F.coalesce("removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("size", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept", "digest").alias("kept_sha256"),
    )


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a language model that learns from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = maxent.score(_table(spark, root, "documents"), F.coalesce(~held_out, F.lit(True)))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Find credentials and other random strings in every document."""
    found = secrets.find_secrets(_table(spark, root, "documents"))
    listed = F.filter("spans", lambda s: s["kind"] < len(secrets.PATTERNS))
    counts = [secrets.spans_of(k).alias(f"n_{name}") for k, name in enumerate(secrets.PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(secrets.span_text(listed).cast("binary"), 256).alias("base_sha256"), secrets.span_text(F.col("spans")).alias("spans"))
