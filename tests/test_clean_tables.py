"""Jobs give the same rows from the clean telemetry table as from the raw feed, without cleaning it again; patterns on made-up sensors."""

import datetime as dt
import re

import pytest

from plantlens.plans import efficiency, loads
from plantlens.sources import clean
from plantlens.sources.clean import READ_CLEAN
from tests.compare import assert_same_rows

SCHEMA = "reading_id long, machine_id long, signal string, ts timestamp_ntz, value double, unit string, received_at timestamp_ntz"


@pytest.fixture
def clean_tables(spark):
    yield lambda: spark.conf.set(READ_CLEAN, "true")
    spark.conf.unset(READ_CLEAN)


@pytest.mark.parametrize("job", [ efficiency.idle_energy_waste])
def test_clean_table_gives_the_same_rows(spark, odd, clean_tables, job):
    raw = job(spark, odd).toPandas()
    loads.load_telemetry(spark, odd)
    clean_tables()
    assert_same_rows(job(spark, odd).toPandas(), raw)


def test_clean_table_is_pruned_and_not_cleaned_again(spark, odd, clean_tables):
    loads.load_telemetry(spark, odd)
    clean_tables()
    plan = efficiency.idle_energy_waste(spark, odd)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "signal#" in line)
    assert "day#" in scan.split("PartitionFilters: ")[1].split("]")[0]
    assert "keys=[reading_id" not in plan


@pytest.fixture
def sensors(spark, tmp_path):
    """Machine 1 steps from 20 to 60 on 16 May 2022; machine 2 is constant but for one hour in June 2023."""
    rows = []
    for day in range(60):
        ts = dt.datetime(2022, 4, 16, 12) + dt.timedelta(days=day)
        rows.append((len(rows), 1, "temp_c", ts, 20.0 if ts < dt.datetime(2022, 5, 16) else 60.0, "degC", ts))
        rows.append((len(rows), 2, "temp_c", ts, 20.0, "degC", ts))
    for hour in range(5):
        ts = dt.datetime(2023, 6, 1, hour)
        rows.append((len(rows), 2, "temp_c", ts, 60.0 if hour == 3 else 20.0, "degC", ts))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/telemetry.parquet")
    return str(tmp_path)
