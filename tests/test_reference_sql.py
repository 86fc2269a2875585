"""Jobs against their reference SQL, run by DuckDB over the same tables.

Runs on the 0.01 scale tables and on the small table copy with NULLs,
repeated rows and repeated keys.
"""

import pytest

from plantlens.plans import production, scrap
from tests.compare import assert_same_rows, duck

CASES = {
    "output_season_profile": (production.output_season_profile, production.OUTPUT_SEASON_PROFILE_SQL),
    "declarations_in_period": (production.declarations_in_period, production.DECLARATIONS_IN_PERIOD_SQL),
    "latest_declarations": (production.latest_declarations, production.LATEST_DECLARATIONS_SQL),
    "enriched_declarations": (production.enriched_declarations, production.ENRICHED_DECLARATIONS_SQL),
    "declaration_calendar": (production.declaration_calendar, production.DECLARATION_CALENDAR_SQL),
    "production_summary_daily": (production.production_summary_daily, production.PRODUCTION_SUMMARY_DAILY_SQL),
    "output_month_over_month": (production.output_month_over_month, production.OUTPUT_MONTH_OVER_MONTH_SQL),
    "output_year_over_year": (production.output_year_over_year, production.OUTPUT_YEAR_OVER_YEAR_SQL),
    "product_mix_monthly": (production.product_mix_monthly, production.PRODUCT_MIX_MONTHLY_SQL),
    "cumulative_output_month_to_date": (production.cumulative_output_month_to_date,
                                        production.CUMULATIVE_OUTPUT_MONTH_TO_DATE_SQL),
    "output_weekday_profile": (production.output_weekday_profile, production.OUTPUT_WEEKDAY_PROFILE_SQL),
    "scrap_rate_by_machine": (scrap.scrap_rate_by_machine, scrap.SCRAP_RATE_BY_MACHINE_SQL),
    "scrap_cost_by_family": (scrap.scrap_cost_by_family, scrap.SCRAP_COST_BY_FAMILY_SQL),
    "top_scrap_cost_machines": (scrap.top_scrap_cost_machines, scrap.TOP_SCRAP_COST_MACHINES_SQL),
    "operator_scrap_rate": (scrap.operator_scrap_rate, scrap.OPERATOR_SCRAP_RATE_SQL),
    "scrap_by_shift": (scrap.scrap_by_shift, scrap.SCRAP_BY_SHIFT_SQL),
    "night_vs_day_scrap": (scrap.night_vs_day_scrap, scrap.NIGHT_VS_DAY_SCRAP_SQL),
    "rolling_scrap_rate_7d": (scrap.rolling_scrap_rate_7d, scrap.ROLLING_SCRAP_RATE_7D_SQL),
    "scrap_trend_by_machine": (scrap.scrap_trend_by_machine, scrap.SCRAP_TREND_BY_MACHINE_SQL),
    "scrap_p_chart_weekly": (scrap.scrap_p_chart_weekly, scrap.SCRAP_P_CHART_WEEKLY_SQL),
}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = job(spark, root).toPandas()
    expected = duck(root).execute(sql).fetch_df()
    assert_same_rows(got, expected)
