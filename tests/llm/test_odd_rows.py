"""Every operator gives its stated result on odd rows and on an empty table."""

from __future__ import annotations

import os

import pytest

from meritgrid.llm import contamination, conversations, maxent, near_duplicates, orc_ids, passages, quality, substrings, tokens, urls
from pyspark.sql import functions as F

ROWS = 11


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, "one"), (2, None), (None, "two three"), (3, "")], "item_id long, text string")


def test_quality(odd_docs, no_docs):
    found = quality.judge(odd_docs).collect()
    assert len(found) == ROWS
    assert all(r.base_failed and not r.kept for r in found if r.doc_id in (2, 3, 4, 5))
    kept = quality.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 6, 7, None}
    assert quality.judge(no_docs).isEmpty() and quality.keep_good(no_docs).isEmpty()


def test_near_duplicates(odd_docs, no_docs):
    found = {r.doc_id: r for r in near_duplicates.find_groups(odd_docs).collect() if r.doc_id is not None}
    assert found[7].component_id == 1 and not found[7].kept
    assert all(found[k].n_shingles == 0 and found[k].component_id == k for k in (2, 3, 4))
    kept = near_duplicates.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == ROWS - 2  # a repeated row, and a copy
    assert near_duplicates.find_groups(no_docs).isEmpty()


def test_passages(odd_docs, no_docs):
    found = passages.remove_repeats(odd_docs)
    assert set(found.columns) == set(odd_docs.columns)
    texts = [(r.doc_id, r.text) for r in found.collect()]
    assert len(texts) == ROWS
    assert (2, None) in texts and (7, "") in texts
    assert passages.remove_repeats(no_docs).isEmpty()


def test_substrings(odd_docs, no_docs):
    found = {r.doc_id: r for r in substrings.remove_repeats(odd_docs).collect()}
    assert set(found) == {7, 8}
    assert found[7].kept == b"" and found[8].kept == b"x"
    assert substrings.remove_repeats(no_docs).isEmpty()


def test_contamination(odd_docs, no_docs, items):
    found = {r.doc_id: r for r in contamination.find_contamination(odd_docs, items).collect()}
    assert found[5].contaminated and found[5]["items"] == ["1"]
    assert not found[1].contaminated and found[2].n_words == 0
    assert contamination.find_contamination(no_docs, items).isEmpty()
    assert contamination.drop_contaminated(odd_docs, items.limit(0)).count() == ROWS


def test_tokens(odd_docs, no_docs, vocabulary_folder, tmp_path):
    path = os.path.join(vocabulary_folder, "byte_bpe_50k.json")
    coded = tokens.encode_texts(odd_docs, path, decode=True).collect()
    assert sorted(r.decoded for r in coded) == sorted(r.text or "" for r in odd_docs.select("text").collect())
    assert tokens.encode_texts(no_docs, path).isEmpty()
    orc_ids.write_token_ids(odd_docs, f"{tmp_path}/ids", path, end_id=2)
    assert orc_ids.token_positions(orc_ids.read_token_ids(odd_docs.sparkSession, f"{tmp_path}/ids")).count() == ROWS


def test_language_model(odd_docs, no_docs):
    found = maxent.score(odd_docs, F.lit(True), rounds=1).collect()
    assert len(found) == ROWS
    assert all(r.score < 0 and r.n_known == r.n_tokens for r in found)
    assert maxent.score(no_docs, F.lit(True), rounds=1).isEmpty()
    untrained = maxent.score(odd_docs, F.lit(False), rounds=1).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 for r in untrained)


def test_urls_and_conversations(spark):
    pages = spark.createDataFrame([(1, None, "x"), (None, "no scheme", "x"), (2, "", "x")], "page_id long, url string, host string")
    assert [(r.host, r.path, r.verdict) for r in urls.filter_urls(pages).collect()] == [("", "", "allow")] * 3
    assert urls.filter_urls(pages.limit(0)).isEmpty()
    turns = spark.createDataFrame([(None, 0, None, None), (1, None, "user", "a"), (1, None, "user", "a")], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r.text for r in conversations.format_chats(turns).collect()}
    assert found == {None: "<|im_start|>unknown\n<|im_end|>\n", 1: "<|im_start|>user\na<|im_end|>\n"}
    assert conversations.format_chats(turns.limit(0)).isEmpty()
