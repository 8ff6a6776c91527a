"""The ingestion jobs: one pass writes the clean table and the quarantine."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meritgrid import schemas
from meritgrid.operators import readings
from meritgrid.plans import jobs
from meritgrid.sources.tables import RawTables
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_ingestion_splits_every_reading_once(spark, data_dir, folder, tmp_path):
    root = os.path.join(data_dir, folder)
    raw = RawTables(spark, root).load_readings
    out = str(tmp_path / "ingest")
    clean = jobs.ingest_load_readings(spark, root, out)
    assert clean.columns == readings.LOAD_CLEAN_COLUMNS
    assert_same_rows(clean.collect(), readings.valid_load_readings(raw).select(*readings.LOAD_CLEAN_COLUMNS).collect())
    quarantine = spark.read.parquet(f"{out}/readings/outcome=quarantine").select(*readings.LOAD_QUARANTINE_COLUMNS)
    assert_same_rows(quarantine.collect(), readings.quarantined_load_readings(raw).collect())
    ids = [r.reading_id for r in clean.select("reading_id").union(quarantine.select("reading_id")).collect()]
    assert len(ids) == len(set(ids)) == raw.select("reading_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_plant_ingestion_splits_every_reading_once(spark, data_dir, folder, tmp_path):
    root = os.path.join(data_dir, folder)
    raw = RawTables(spark, root).plant_output
    out = str(tmp_path / "ingest")
    clean = jobs.ingest_plant_output(spark, root, out)
    assert clean.columns == readings.PLANT_CLEAN_COLUMNS
    assert_same_rows(clean.collect(), readings.valid_plant_output(raw).select(*readings.PLANT_CLEAN_COLUMNS).collect())
    quarantine = spark.read.parquet(f"{out}/readings/outcome=quarantine").select(*readings.PLANT_QUARANTINE_COLUMNS)
    assert_same_rows(quarantine.collect(), readings.quarantined_plant_output(raw).collect())
    ids = [r.reading_id for r in clean.select("reading_id").union(quarantine.select("reading_id")).collect()]
    assert len(ids) == len(set(ids)) == raw.select("reading_id").distinct().count()


def test_copies_are_dropped_in_small_parts(spark, capsys):
    rows = [(i % 900, 1, "01/01/2023 00:00", "NA-AAA", float(i % 900), None) for i in range(1000)]
    dealt = readings.dealt_by_reading(spark.createDataFrame(rows, schemas.LOAD_READINGS), per_task=50)
    parts = dealt.select("reading_id", F.spark_partition_id().alias("part")).distinct()
    assert parts.count() == 900 and parts.groupBy("part").count().agg(F.max("count")).first()[0] < 100
    checked = readings.checked_load_readings(dealt)
    assert checked.count() == 900
    checked.explain()
    # Nothing collects readings before they are dealt out, and they are dealt out once.
    after, before = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" in after and "Aggregate" not in before


def test_full_run_shares_its_inputs_between_stages(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "run")
    summary = {r.scenario: r for r in jobs.full_model_run(spark, root, out).collect()}
    # Every stage published its tables under the run folder.
    for table in ("inputs/demand", "inputs/capacity", "inputs/net_demand", "inputs/merit_order_production",
                  "dispatch/production", "dispatch/shipments", "validation/comparison"):
        assert spark.read.parquet(f"{out}/{table}").columns, table
    for table in ("inputs/csv/demand", "inputs/csv/generator", "validation/ratio_matrix", "validation/accuracy_points"):
        assert spark.read.option("header", True).csv(f"{out}/{table}").columns, table
    trade = {r.scenario: r.total_cost for r in jobs.network_dispatch_cost(spark, root, str(tmp_path / "alone")).collect()}
    isolated = {r.scenario: r.total_cost for r in jobs.system_cost(spark, root).collect()}
    assert summary.keys() == trade.keys() == isolated.keys()
    for scenario, row in summary.items():
        assert row.trade_cost == pytest.approx(trade[scenario], rel=1e-12)
        assert row.isolated_cost == pytest.approx(isolated[scenario], rel=1e-12)
        assert row.trade_cost <= row.isolated_cost * (1 + 1e-12)


def test_feed_without_a_valid_reading_gives_an_empty_table(spark, tmp_path):
    rows = [(1, 10, "n/a", "NA-AAA", 5.0, None)]
    spark.createDataFrame(rows, schemas.LOAD_READINGS).write.parquet(f"{tmp_path}/load_readings.parquet")
    found = jobs.ingest_load_readings(spark, str(tmp_path), f"{tmp_path}/out")
    assert found.isEmpty() and "period" in found.columns


def test_changed_columns_are_an_error(spark, tmp_path):
    columns = [f.name for f in schemas.RAW_TABLES["fuel_costs"].fields]
    kept = ", ".join(f"'1' AS `{c}`" for c in columns if c != "Gas")
    spark.sql(f"SELECT {kept}, '1' AS Fusion").write.parquet(f"{tmp_path}/fuel_costs.parquet")
    with pytest.raises(ValueError, match="gas.*fusion"):
        jobs.fuel_params(spark, str(tmp_path))
