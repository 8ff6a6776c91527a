"""The corpus pipeline and its stages on rows without ids, with shared ids and repeated as a whole. All texts are made up."""

from __future__ import annotations

import pytest

import corpus_pipeline
from meritgrid.llm import contamination, jobs, near_duplicates, passages, quality
from tests.llm.conftest import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(k, t, "en", "a", len(t or "")) for k, t in rows], SCHEMA)


CLEAN = [prose(k, 120, 5000) for k in range(100, 108)]


@pytest.mark.parametrize("ids", [(None, None, None, None), (7, 7, 7, 7)])
def test_each_row_is_judged_by_its_own_text(spark, ids):
    a, b, c, _ = CLEAN[:4]
    bad = "too short"
    kept = quality.keep_good(table(spark, zip(ids, (a, bad, b, c)))).collect()
    assert sorted(r.text for r in kept) == sorted([a, b, c]) and {r.doc_id for r in kept} == {ids[0]}

    copy = a.replace("w", "v", 1)
    left = [r.text for r in near_duplicates.drop_near_duplicates(table(spark, zip(ids, (a, copy, b, b)))).collect()]
    assert len(left) == 2 and b in left and ({a, copy} & {*left})

    items = spark.createDataFrame([(1, " ".join(b.split()[:40]))], "item_id long, text string")
    assert sorted(r.text for r in contamination.drop_contaminated(table(spark, zip(ids, (a, b, c, ""))), items).collect()) == sorted([a, c, ""])

    passage = "\n" + prose(9, 60, 5000) + "\n"
    cut = passages.remove_repeats(table(spark, zip(ids, (a + passage, b + passage, c, None)))).collect()
    assert sum(passage.strip() in (r.text or "") for r in cut) == 1
    assert sum(bool(r.removed) for r in cut) == 1 and c in [r.text for r in cut]


def test_the_whole_pipeline(spark, vocabulary_folder, tmp_path):
    a, b, c, d, e, *_ = CLEAN
    rows = [(1, a), (1, a), (2, a.replace("w", "v", 1)), (3, "too short"), (None, b), (None, c), (5, d), (5, e), (6, None), (7, "")]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, " ".join(d.split()[:40]))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0 for r in found)) == [0, 0, 1, 5]
    assert all(r.n_tokens > 100 and len(r.ids) == 4 * r.n_tokens for r in found)


def test_repeated_bytes_of_texts_without_ids(spark, tmp_path):
    a, b, c, *_ = CLEAN
    table(spark, [(None, a), (None, b), (None, c), (None, a)]).write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.repeated_substrings(spark, str(tmp_path)).collect()
    assert len({r.kept_sha256 for r in found}) == 4 and sorted(r.n_removed > 0 for r in found) == [False, False, False, True]
