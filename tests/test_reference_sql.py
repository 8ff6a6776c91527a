"""Each job against its plain-SQL statement, run by DuckDB over the same files.

Float columns are compared with a relative tolerance, because the two
engines add in different orders; keys and counts must match exactly.
Timestamps are compared as naive UTC values.
"""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from meritgrid.plans import jobs, reference_sql
from meritgrid.sources.tables import RawTables
from tests.conftest import assert_same_rows

TABLES = list(RawTables.__dict__)
RAW = [
    "country_codes", "continent_codes", "fuel_costs", "scenario_params", "grid_links",
    "power_history", "asset_properties", "load_readings", "plant_output", "hydro_profiles",
]
FOLDERS = ["sf0.001", "odd"]


def _duck(folder: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_job_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, root)
    actual = [tuple(_plain(v) for v in r) for r in df.collect()]
    expected = [tuple(_plain(v) for v in r) for r in _duck(root, reference_sql.BY_QUERY[name])]
    assert_same_rows(actual, expected)
