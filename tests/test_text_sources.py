"""Wide text tables, square matrices and text deliveries, on hand-written files."""

from __future__ import annotations

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from meritgrid import schemas
from meritgrid.operators import wide
from meritgrid.plans import deliveries
from meritgrid.sources.tables import read_raw
from meritgrid.sources.text import read_deliveries, read_wide


def write(path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


def test_wide_labels_stay_as_written(spark, tmp_path):
    table = read_wide(spark, write(tmp_path / "a.csv", '﻿"",ab,AB,"x, ""y"""\nr1,1,NA,\n"r, 2",4,5,6\n'))
    assert table.labels == ["ab", "AB", 'x, "y"']
    assert {(r.key, *r.cells) for r in table.rows.collect()} == {("r1", "1", None, None), ("r, 2", "4", "5", "6")}


def test_short_long_and_quoted_lines(spark, tmp_path):
    write(tmp_path / "in/a.csv", 'k,a,b,c\n"r ""1""","1","x,y",NA\nr2,1\nr3,1,2,3,4\n\nr4,"NA",,"say ""a"", b"\n')
    write(tmp_path / "in/b.csv", '"k","a","b","c"\r\n,5,6,7\r\n')
    found = {(r.key, *r.cells) for r in read_wide(spark, str(tmp_path / "in")).rows.collect()}
    assert found == {('r "1"', "1", "x,y", None), ("r2", "1", None, None), ("r3", "1", "2", "3"), ("r4", None, None, 'say "a", b'), (None, "5", "6", "7")}


def test_plans_stay_small_however_many_columns(spark, tmp_path, capsys):
    sizes = []
    spark.conf.set("spark.sql.debug.maxToStringFields", "100000")
    try:
        for n in (5, 2000):
            table = read_wide(spark, write(tmp_path / f"{n}.csv", "k" + ",a" * n + "\nr" + ",1" * n + "\n"))
            assert len(table.labels) == len(table.rows.first().cells) == n
            table.rows.explain()
            sizes.append(len(capsys.readouterr().out))
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert sizes[1] < 2 * sizes[0]


def test_demand_from_wide(spark, tmp_path):
    text = "time,EU-XAA,EU.XAA,EU-XAA-N1,EU-XBB,EU-XCC\n01/02/2023 00:00,1,2,100,NA,7\n1/2/2023 0:00,4,NA,100,5,7\nn/a,50,50,50,50,50\n31/03/2023 23:00,8,NA,1,NA,7\n"
    countries = spark.createDataFrame([("XAA",), ("XBB",)], "country string")
    found = wide.demand_from_wide(read_wide(spark, write(tmp_path / "load.csv", text)), countries)
    assert {tuple(r) for r in found.collect()} == {("XAA", 2, 7.0), ("XBB", 2, 5.0), ("XAA", 3, 8.0)}


def test_a_gap_discards_the_hour_in_every_spelling(spark, tmp_path):
    text = "time,XAA_Sol_P1,XAA_Sol_P_2,XBB_Sol_P1\n01/02/2023 05:00,1,2,3\n1/2/2023 5:00,10,NA,30\n01/02/2023 06:00,4,5,0\n01/03/2023 06:00,NA,5,6\n"
    found = wide.generation_from_wide(read_wide(spark, write(tmp_path / "solar.csv", text)), "solar")
    assert {tuple(r) for r in found.collect()} == {("solar", "XAA", 2, 9.0), ("solar", "XBB", 2, 0.0)}


def test_network_from_matrices(spark, tmp_path):
    lines = write(tmp_path / "lines.csv", ",XA,Xa,XB\nXA,1,2,0\nXa,0,1,1\nXB,1,0,0\n")
    distances = write(tmp_path / "distances.csv", ",XB,XA,Xa\nXB,0,30,9\nXa,20,9,0\nXA,9,0,10\n")
    found = deliveries.network_from_matrices(spark, lines, distances)
    assert {tuple(r) for r in found.collect()} == {("XA", "Xa", 2.0, 10.0), ("Xa", "XB", 1.0, 20.0), ("XB", "XA", 1.0, 30.0)}
    other = write(tmp_path / "other.csv", ",XB,XA,XQ\nXB,0,30,9\nXA,20,9,0\nXR,9,0,10\n")
    with pytest.raises(ValueError, match="XQ.*XR|XR.*XQ"):
        deliveries.network_from_matrices(spark, lines, other)


NOTES = StructType([StructField("id", LongType()), StructField("note", StringType()), StructField("mwh", DoubleType())])


def test_deliveries_match_by_name_and_keep_broken_records(spark, tmp_path):
    write(tmp_path / "in/a.csv", 'id,note,mwh\n1,"a, ""b""\nc",1.5\n2,,\n3,"",2\n4,short\n5,text,n.a.\n')
    write(tmp_path / "in/sub/b.csv", "mwh,note,id\n0.5,x,6\n0.5,x,6\n1,2,3,4\n")
    write(tmp_path / "in/c.csv", "id,remark,mwh\n9,x,1\n")
    written = deliveries.load_deliveries(spark, str(tmp_path / "in"), NOTES, str(tmp_path / "out"))
    good = [(r.id, r.note, r.mwh) for r in written.where("outcome = 'loaded'").collect()]
    assert sorted(good, key=str) == sorted([(1, 'a, "b"\nc', 1.5), (2, None, None), (3, "", 2.0), (6, "x", 0.5), (6, "x", 0.5)], key=str)
    broken = {(r.file.rpartition("/")[2], r.record) for r in written.where("outcome = 'broken'").collect()}
    assert broken == {("a.csv", "4,short"), ("a.csv", '"5","text","n.a."'), ("b.csv", "1,2,3,4"), ("c.csv", '"id","remark","mwh"'), ("c.csv", '"9","x","1"')}
    report = {r.file.rpartition("/")[2]: tuple(r)[1:] for r in deliveries.delivery_report(written, "mwh").collect()}
    assert report == {"a.csv": (5, 3, 2, 3.5), "b.csv": (3, 2, 1, 1.0), "c.csv": (2, 0, 2, 0.0)}


def test_an_empty_delivery(spark, tmp_path):
    write(tmp_path / "in/a.csv", "id,note,mwh\n")
    assert read_deliveries(spark, str(tmp_path / "in"), NOTES).isEmpty()


def test_raw_text_tables_match_by_header(spark, tmp_path):
    write(tmp_path / "country_codes.csv", "﻿continent,country\nNA,XAA\n,XBB\n")
    assert {tuple(r) for r in read_raw(spark, str(tmp_path), "country_codes", "csv").collect()} == {("XAA", "NA"), ("XBB", None)}
    names = ",".join(["", *schemas.FUEL_COSTS.names[1:]])
    write(tmp_path / "fuel_costs.csv", names + "\nPrice" + ",1" * 16 + "\n")
    assert read_raw(spark, str(tmp_path), "fuel_costs", "csv").first().country == "Price"
    write(tmp_path / "grid_links.csv", "src,dst,line,km\nXAA,XBB,1,5\n")
    with pytest.raises(ValueError, match="distance_km.*km"):
        read_raw(spark, str(tmp_path), "grid_links", "csv")
    write(tmp_path / "grid_links.csv", "src,dst,line,distance_km\nXAA,XBB,one,5\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_raw(spark, str(tmp_path), "grid_links", "csv").collect()
