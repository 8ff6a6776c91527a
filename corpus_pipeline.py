"""Turn a raw document collection into token ids for language-model training.

Each stage takes the session, the documents that the one before it kept, and the
folder of the source tables. All but the last return the columns of
``documents``. ``run`` writes every stage's result to the shared run folder and
starts the next one from there, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritgrid.llm import contamination, near_duplicates, passages, quality, tokens
from meritgrid.llm.components import stored


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the documents, with n_chars as the text is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns) if "n_chars" in columns else docs.select(columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop poor documents, and the lines that a source repeats on too many of its documents."""
    return _measured(quality.keep_good(docs), docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds."""
    return _measured(passages.remove_repeats(docs), docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining text: doc_id, n_tokens, ids (little-endian unsigned 32-bit integers)."""
    coded = tokens.encode_texts(docs, tokens.vocabulary("word_bpe_49k.json"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("passage dedup", passage_dedup),
    ("benchmark decontamination", decontaminate),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the token ids of what remains."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
