"""Jobs read a table once, rewrite only what changed and fit a model once."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from plantlens.plans import efficiency, loads, ml, orders
from plantlens.sources.schemas import SCHEMAS


@pytest.mark.parametrize("job", [efficiency.clipped_state_intervals, efficiency.downtime_episode_list,
                                 orders.changeover_times])
def test_ordered_scans_read_each_table_once(spark, odd, job):
    result = job(spark, odd)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    tables = re.findall(r"FileScan parquet.*?(\w+)\.parquet", plan)
    assert tables and len(tables) == len(set(tables))


def _declaration(decl_id, version, ts, total, received="2022-06-01"):
    times = [None if t is None else datetime.fromisoformat(t) for t in (ts, received)]
    return (decl_id, version, 1, 1, 1, times[0], total, 0, None, "op", "hmi", times[1])


def _files(store):
    return {str(p.relative_to(store)) for p in Path(store).rglob("*.parquet")}


def test_merge_rewrites_only_the_months_that_change(spark, tmp_path):
    def frame(rows):
        return spark.createDataFrame(rows, SCHEMAS["declarations"])

    store, folder = f"file://{tmp_path}/store", tmp_path / "store"
    loads.create_store(frame([_declaration(1, 1, "2022-01-05", 10), _declaration(2, 2, "2022-02-05", 20),
                              _declaration(3, 1, "2022-03-05", 30), _declaration(4, 1, None, 40)]), store)
    before = _files(folder)
    loads.upsert_declarations(spark, store, frame([_declaration(2, 1, "2022-02-05", 99), _declaration(3, 1, "2022-03-05", 30)]))
    assert _files(folder) == before

    batch = [_declaration(1, 2, "2022-03-09", 11), _declaration(1, 2, "2022-03-09", 11), _declaration(5, 1, "2022-04-01", 50),
             _declaration(6, 1, None, 60, None)]
    loads.upsert_declarations(spark, store, frame(batch))
    after = _files(folder)
    kept = {f for f in before if "2022-01" not in f}
    assert kept <= after and not (before - kept) & after
    loads.upsert_declarations(spark, store, frame(batch))
    assert _files(folder) == after
    rows = spark.read.parquet(store).select("decl_id", "version", "total_qty").orderBy("decl_id").collect()
    assert [tuple(r) for r in rows] == [(1, 2, 11), (2, 2, 20), (3, 1, 30), (4, 1, 40), (5, 1, 50), (6, 1, 60)]


def test_one_fit_serves_every_scrap_risk_job(spark, odd, tmp_path, monkeypatch):
    root = f"file://{tmp_path}/plant"
    for name in ("declarations", "state_events", "machines", "telemetry"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    fits, fit = [], ml.fit_scrap_risk
    monkeypatch.setattr(ml, "fit_scrap_risk", lambda *args: fits.append(1) or fit(*args))
    scores = ml.scrap_risk_model(spark, root)
    weights = ml.scrap_risk_importances(spark, root)
    confusion = ml.scrap_risk_confusion(spark, root)
    assert len(fits) == 1
    assert weights.agg(F.sum("importance")).first()[0] == pytest.approx(1.0)
    assert scores.where(F.col("label").isNotNull()).count() == sum(
        confusion.agg(*[F.sum(c) for c in ("tp", "fp", "tn", "fn")]).first())
    spark.read.parquet(f"{odd}/machines.parquet").limit(1).write.mode("append").parquet(f"{root}/machines.parquet")
    ml.scrap_risk_model(spark, root)
    assert len(fits) == 2
