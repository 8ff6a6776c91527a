"""Dispatch from prepared text files."""

from __future__ import annotations

import os

from meritgrid.plans import jobs
from meritgrid.plans.prepared import dispatch_prepared_inputs, read_wide
from tests.conftest import assert_same_rows


def test_unedited_files_give_the_same_dispatch(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    found = dispatch_prepared_inputs(spark, root, str(tmp_path))
    want = jobs.merit_order_dispatch(spark, root)
    assert found.columns == want.columns
    assert_same_rows(found.collect(), want.collect())
    assert not spark.read.parquet(f"{tmp_path}/trade/shipments").isEmpty()


def test_edited_headers_and_blank_cells(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\ufeff,m02,m01\nXAA,5,\nNA,1.5,2\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("\ufeffm01,country,m02\n,XAA,5\n2,NA,1.5\n", encoding="utf-8")
    want = [("NA", "m01", 2.0), ("NA", "m02", 1.5), ("XAA", "m01", 0.0), ("XAA", "m02", 5.0)]
    for name in ("a.csv", "b.csv"):
        found = read_wide(spark, str(tmp_path / name), "period", "mwh")
        assert sorted(tuple(r) for r in found.collect()) == want
