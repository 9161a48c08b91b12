import pytest

from pulseframe.plans import wastewater as W
from tests.sqlcheck import assert_same

CASES = [
    (W.report_dedup_wastewater, W.DEDUP_WASTEWATER_SQL),
    (W.report_stg_wastewater, W.STG_WASTEWATER_SQL),
    (W.report_fct_wastewater_weekly, W.FCT_WASTEWATER_WEEKLY_SQL),
    (W.report_current_week, W.CURRENT_WEEK_SQL),
    (W.report_current_week_levels, W.CURRENT_WEEK_LEVELS_SQL),
    (W.report_wastewater_trends, W.WASTEWATER_TRENDS_SQL),
    (W.report_viral_trends, W.VIRAL_TRENDS_SQL),
    (W.report_recent_viral_trends, W.RECENT_VIRAL_TRENDS_SQL),
    (W.report_season_respiratory, W.SEASON_RESPIRATORY_SQL),
    (W.report_viral_trend_matrix, W.VIRAL_TREND_MATRIX_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_matches_check_sql(spark, request, folder, report, sql):
    root = request.getfixturevalue(folder)
    assert_same(report(spark, root), root, sql)
