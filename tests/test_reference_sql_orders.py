"""Work order and data quality jobs against their reference SQL (DuckDB)."""

import unicodedata

import pytest

from plantlens.plans import orders, quality
from tests.compare import assert_same_rows, duck

CASES = {
    "work_order_fulfilment": (orders.work_order_fulfilment, orders.WORK_ORDER_FULFILMENT_SQL),
    "work_order_lateness": (orders.work_order_lateness, orders.WORK_ORDER_LATENESS_SQL),
    "schedule_adherence": (orders.schedule_adherence, orders.SCHEDULE_ADHERENCE_SQL),
    "changeover_times": (orders.changeover_times, orders.CHANGEOVER_TIMES_SQL),
    "cycle_time_by_product": (orders.cycle_time_by_product, orders.CYCLE_TIME_BY_PRODUCT_SQL),
    "declaration_rejects": (quality.declaration_rejects, quality.DECLARATION_REJECTS_SQL),
    "data_quality_report": (quality.data_quality_report, quality.DATA_QUALITY_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = job(spark, root).toPandas()
    expected = duck(root).execute(sql).fetch_df()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_first_pass_yield_matches_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duck(root)
    con.create_function("nfkc", lambda text: unicodedata.normalize("NFKC", text), ["VARCHAR"], "VARCHAR")
    got = orders.first_pass_yield_by_order(spark, root).toPandas()
    assert_same_rows(got, con.execute(orders.FIRST_PASS_YIELD_BY_ORDER_SQL).fetch_df())
    assert got["rework_qty"].sum() > 0 and got["discard_qty"].sum() > 0
