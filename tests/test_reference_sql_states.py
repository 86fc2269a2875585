"""State-interval jobs against their reference SQL (DuckDB) on the 0.01 scale tables and the odd-rows copy."""

import pytest

from plantlens.plans import efficiency
from tests.compare import assert_same_rows, duck

CASES = {
    "idle_energy_waste": (efficiency.idle_energy_waste, efficiency.IDLE_ENERGY_WASTE_SQL),
    "oee_by_machine_day": (efficiency.oee_by_machine_day, efficiency.OEE_BY_MACHINE_DAY_SQL),
    "oee_by_line_month": (efficiency.oee_by_line_month, efficiency.OEE_BY_LINE_MONTH_SQL),
    "oee_by_shift": (efficiency.oee_by_shift, efficiency.OEE_BY_SHIFT_SQL),
    "oee_loss_breakdown": (efficiency.oee_loss_breakdown, efficiency.OEE_LOSS_BREAKDOWN_SQL),
    "worst_machines_by_line": (efficiency.worst_machines_by_line, efficiency.WORST_MACHINES_BY_LINE_SQL),
    "state_intervals": (efficiency.clipped_state_intervals, efficiency.STATE_INTERVALS_SQL),
    "state_intervals_by_day": (efficiency.state_intervals_by_day, efficiency.STATE_INTERVALS_BY_DAY_SQL),
    "time_in_state_daily": (efficiency.time_in_state_daily, efficiency.TIME_IN_STATE_DAILY_SQL),
    "downtime_episodes": (efficiency.downtime_episode_list, efficiency.DOWNTIME_EPISODES_SQL),
    "micro_stops": (efficiency.micro_stops, efficiency.MICRO_STOPS_SQL),
    "reliability_by_machine": (efficiency.reliability_by_machine, efficiency.RELIABILITY_BY_MACHINE_SQL),
    "mtbf_trend_monthly": (efficiency.mtbf_trend_monthly, efficiency.MTBF_TREND_MONTHLY_SQL),
    "downtime_cost_by_reason": (efficiency.downtime_cost_by_reason, efficiency.DOWNTIME_COST_BY_REASON_SQL),
    "utilization_heatmap": (efficiency.utilization_heatmap, efficiency.UTILIZATION_HEATMAP_SQL),
    "maintenance_cost_by_machine": (efficiency.maintenance_cost_by_machine,
                                    efficiency.MAINTENANCE_COST_BY_MACHINE_SQL),
    "faults_around_maintenance": (efficiency.faults_around_maintenance, efficiency.FAULTS_AROUND_MAINTENANCE_SQL),
}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = job(spark, root).toPandas()
    expected = duck(root).execute(sql).fetch_df()
    assert_same_rows(got, expected)
