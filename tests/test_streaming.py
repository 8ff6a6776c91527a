"""Streaming jobs against the batch jobs on small invented batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from meritgrid import schemas
from meritgrid.operators import prepare
from meritgrid.streaming.demand import StreamPaths, published_demand, run_demand_stream
from meritgrid.streaming.renewables import published_renewables, run_renewable_stream
from meritgrid.streaming.upsert import MonthlyDemandStore, run_upsert_stream
from meritgrid.streaming.versions import VersionedTable
from tests.conftest import assert_same_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2023, 1, 1, tzinfo=UTC)


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


LOAD_FIRST = [
    (1, 10, "01/01/2023 00:00", "NA-AAA", 5.0, T0),
    (2, 11, "01/01/2023 01:00", "NA-AAA", 7.0, T0),
    (3, 12, "01/01/2023 01:00", "NA-AAA-QA", 100.0, T0),
    (4, 13, "1/2/2023 3:00", "NA.BBB", 2.0, T0),
    (5, 13, "31/04/2023 03:00", "NA-BBB", 9.0, T0),
    (6, 13, "01/02/2023 04:00", "NA-BBB", None, T0),
    (7, 14, "01/02/2023 04:00", "NA-ZZZ", 50.0, T0),
]
LOAD_SECOND = [
    (2, 11, "01/01/2023 01:00", "NA-AAA", 7.0, T0),  # re-delivered in a later batch
    (8, 10, "15/03/2023 10:00", "NA-AAA", 1.5, T0 + dt.timedelta(days=80)),
    (9, 15, "02/01/2023 00:00", "NA-BBB", 4.0, T0 + dt.timedelta(days=12)),  # late
]


def test_demand_stream_resumes_without_double_counting(spark):
    folder = _folder()
    landing = os.path.join(folder, "landing")
    countries = spark.createDataFrame([("AAA",), ("BBB",)], "country string")
    paths = StreamPaths(os.path.join(folder, "job"))
    spark.createDataFrame(LOAD_FIRST, schemas.LOAD_READINGS).write.mode("append").parquet(landing)
    run_demand_stream(spark, landing, countries, paths)
    spark.createDataFrame(LOAD_SECOND, schemas.LOAD_READINGS).write.mode("append").parquet(landing)
    run_demand_stream(spark, landing, countries, paths)
    # Running again with nothing new changes nothing.
    run_demand_stream(spark, landing, countries, paths)
    streamed = published_demand(spark, paths).collect()
    batch = prepare.demand_monthly(spark.createDataFrame(LOAD_FIRST + LOAD_SECOND, schemas.LOAD_READINGS), countries)
    assert_same_rows(streamed, batch.collect())
    assert {(r.country, r.period): r.demand_mwh for r in streamed} == {("AAA", 1): 12.0, ("AAA", 3): 1.5, ("BBB", 1): 4.0, ("BBB", 2): 2.0}
    reasons = sorted(r.reason for r in spark.read.parquet(paths.quarantine).collect())
    assert reasons == ["bad_datetime", "null_mwh"]


def test_upsert_skips_replayed_batches(spark):
    folder = _folder()
    landing = os.path.join(folder, "landing")
    countries = spark.createDataFrame([("AAA",), ("BBB",)], "country string")
    store = MonthlyDemandStore(spark, os.path.join(folder, "store"))
    first = spark.createDataFrame(LOAD_FIRST, schemas.LOAD_READINGS)
    first.write.mode("append").parquet(landing)
    run_upsert_stream(spark, landing, countries, store, os.path.join(folder, "ckpt"))
    spark.createDataFrame(LOAD_SECOND, schemas.LOAD_READINGS).write.mode("append").parquet(landing)
    run_upsert_stream(spark, landing, countries, store, os.path.join(folder, "ckpt"))
    before = store.current().collect()
    # Readings that the store holds are not merged again, even by a stream that has lost its checkpoint.
    run_upsert_stream(spark, landing, countries, store, os.path.join(folder, "new-ckpt"))
    assert_same_rows(store.current().collect(), before)
    batch = prepare.demand_monthly(spark.createDataFrame(LOAD_FIRST + LOAD_SECOND, schemas.LOAD_READINGS), countries)
    assert_same_rows(before, batch.collect())
    assert sorted(r.reading_id for r in store.applied_ids().collect()) == [1, 2, 4, 8, 9]


def test_a_merge_adds_one_folder_however_many_dates(spark):
    store = MonthlyDemandStore(spark, os.path.join(_folder(), "store"))
    rows = [(i, "AAA", 1, 1.0, T0 + dt.timedelta(days=i)) for i in range(40)]
    for part in (rows[:30], rows[20:]):
        store.merge(spark.createDataFrame(part, "reading_id long, country string, period int, mwh double, received_at timestamp"))
    assert [r.demand_mwh for r in store.current().collect()] == [40.0]
    assert sorted(r.reading_id for r in store.applied_ids().collect()) == [*range(40)]
    assert len([d for d, _, _ in os.walk(f"{store.root}/ids")]) == 3


def test_upsert_counts_a_reading_once_in_any_time_zone(spark):
    store = MonthlyDemandStore(spark, os.path.join(_folder(), "store"))
    before = spark.conf.get("spark.sql.session.timeZone")
    reading = [(1, "AAA", 1, 10.0, dt.datetime(2023, 1, 2, 2, tzinfo=UTC))]
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            store.merge(spark.createDataFrame(reading, "reading_id long, country string, period int, mwh double, received_at timestamp"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in store.current().collect()] == [("AAA", 1, 10.0)]


def test_readers_never_see_an_unfinished_version(spark):
    table = VersionedTable(spark, os.path.join(_folder(), "t"), "a int")
    assert table.current().isEmpty()
    table.publish(spark.createDataFrame([(1,)], "a int"))
    reader = table.current()
    # A write that stopped half-way leaves files, but no marker.
    spark.createDataFrame([(7,)], "a int").write.parquet(f"{table.root}/v=1")
    assert [r.a for r in table.current().collect()] == [1]
    table.publish(spark.createDataFrame([(2,)], "a int"))
    assert [r.a for r in table.current().collect()] == [2] and [r.a for r in reader.collect()] == [1]


PLANT_FIRST = [
    (1, "solar", "01/01/2023 10:00", "AAA_Sol_P1", 3.0, T0),
    (2, "solar", "01/01/2023 10:00", "BBB_Sol_P2", 4.0, T0),
    (3, "solar", "01/01/2023 11:00", "AAA_Sol_P1", 5.0, T0),
    (4, "wind", "01/01/2023 10:00", "AAA_Win_Big_P3", 8.0, T0),
]
PLANT_SECOND = [
    (5, "solar", "01/01/2023 10:00", "CCC_Sol_P9", None, T0),  # late null: drops the whole 10:00 solar hour
    (3, "solar", "01/01/2023 11:00", "AAA_Sol_P1", 5.0, T0),  # re-delivered
    (6, "wind", "2023-01-01 10:00", "AAA_Win_Big_P3", 1.0, T0),  # unparseable time
]


def test_renewable_stream_drops_hours_when_a_null_arrives_late(spark):
    folder = _folder()
    landing = os.path.join(folder, "landing")
    paths = StreamPaths(os.path.join(folder, "job"))
    spark.createDataFrame(PLANT_FIRST, schemas.PLANT_OUTPUT).write.mode("append").parquet(landing)
    run_renewable_stream(spark, landing, paths)
    mid = {(r.source, r.country): r.generation_mwh for r in published_renewables(spark, paths).collect()}
    assert mid == {("solar", "AAA"): 8.0, ("solar", "BBB"): 4.0, ("wind", "AAA"): 8.0}
    spark.createDataFrame(PLANT_SECOND, schemas.PLANT_OUTPUT).write.mode("append").parquet(landing)
    run_renewable_stream(spark, landing, paths)
    final = {(r.source, r.country): r.generation_mwh for r in published_renewables(spark, paths).collect()}
    assert final == {("solar", "AAA"): 5.0, ("wind", "AAA"): 8.0}
    raw = spark.createDataFrame(PLANT_FIRST + PLANT_SECOND, schemas.PLANT_OUTPUT)
    assert final[("solar", "AAA")] == prepare.renewable_monthly(raw, "solar").first().generation_mwh


def test_first_readings_count_however_late_they_land(spark):
    folder = _folder()
    landing = os.path.join(folder, "landing")
    countries = spark.createDataFrame([("AAA",), ("BBB",)], "country string")
    paths, store = StreamPaths(os.path.join(folder, "job")), MonthlyDemandStore(spark, os.path.join(folder, "store"))
    early = (LOAD_FIRST[0][0] + 1000, *LOAD_FIRST[0][1:-1], T0 - dt.timedelta(days=60))
    for rows in (LOAD_FIRST, [early], [early, LOAD_FIRST[0]]):
        spark.createDataFrame(rows, schemas.LOAD_READINGS).write.mode("append").parquet(landing)
        run_demand_stream(spark, landing, countries, paths)
        run_upsert_stream(spark, landing, countries, store, os.path.join(folder, "ckpt"))
    batch = prepare.demand_monthly(spark.createDataFrame([*LOAD_FIRST, early], schemas.LOAD_READINGS), countries)
    assert_same_rows(published_demand(spark, paths).collect(), batch.collect())
    assert_same_rows(store.current().collect(), batch.collect())


def test_upsert_continues_after_a_stop_before_the_commit(spark):
    folder = _folder()
    store = MonthlyDemandStore(spark, os.path.join(folder, "store"))
    rows = spark.createDataFrame([(1, "AAA", 1, 5.0, T0), (1, "AAA", 1, 5.0, T0), (2, "AAA", 1, 2.0, T0)], "reading_id long, country string, period int, mwh double, received_at timestamp")
    # What a merge leaves that stopped after it wrote its ids.
    rows.selectExpr("reading_id", "to_date(received_at) arrived").write.partitionBy("arrived").parquet(os.path.join(folder, "store/ids/v=0"))
    assert store.merge(rows) and not store.merge(rows)
    assert [tuple(r) for r in store.current().collect()] == [("AAA", 1, 7.0)]
