"""Repeated events, days without planned time, one-sided samples and tied values."""

import pytest
from plantlens.plans import loads


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_state_events_are_loaded_once(spark, request, tmp_path, folder):
    root = request.getfixturevalue(folder)
    clean = loads.load_state_events(spark, root, f"file://{tmp_path}/clean", f"file://{tmp_path}/rejected")
    rejected = spark.read.parquet(f"file://{tmp_path}/rejected")
    both = clean.select("event_id").union(rejected.select("event_id"))
    every = spark.read.parquet(f"{root}/state_events.parquet").select("event_id").distinct().count()
    assert both.count() == both.distinct().count() == every
