import pytest

from pulseframe.plans import outbreaks as O
from pulseframe.plans import schools as S
from tests.sqlcheck import assert_same

CASES = [
    (S.report_dedup_school_cases, S.DEDUP_SCHOOL_CASES_SQL),
    (S.report_fct_school_cases, S.FCT_SCHOOL_CASES_SQL),
    (S.report_cases_by_board, S.CASES_BY_BOARD_SQL),
    (S.report_weekly_school_summary, S.WEEKLY_SCHOOL_SUMMARY_SQL),
    (S.report_school_summary, S.SCHOOL_SUMMARY_SQL),
    (S.report_school_infection_trends, S.INFECTION_TRENDS_SQL),
    (S.report_top_municipalities, S.TOP_MUNICIPALITIES_SQL),
    (S.report_school_cases_clean, S.SCHOOL_CASES_CLEAN_SQL),
    (O.report_dedup_outbreaks, O.DEDUP_OUTBREAKS_SQL),
    (O.report_education_outbreaks, O.EDUCATION_OUTBREAKS_SQL),
    (O.report_outbreak_summary, O.OUTBREAK_SUMMARY_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_matches_check_sql(spark, request, folder, report, sql):
    root = request.getfixturevalue(folder)
    assert_same(report(spark, root), root, sql)


def test_rows_are_sorted_only_after_the_shuffle(spark):
    """A sort of whole input splits takes memory by the size of a split."""
    rows = spark.range(10).selectExpr("string(id % 3) AS school_name", "date_add(date'2025-01-01', int(id % 3)) AS reported_date",
                                      "timestamp'2025-01-02' AS ingested_at", "id AS record_id")
    newest = S.dedup_school_cases(rows)
    above, below = newest._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "Sort" in above and "Sort" not in below
    assert sorted(r["record_id"] for r in newest.collect()) == [7, 8, 9]


def test_approximate_summary_within_tolerance(spark, medium):
    exact = {r["week_start"]: r for r in S.report_weekly_school_summary(spark, medium).collect()}
    approx = S.report_approx_weekly_school_summary(spark, medium).collect()
    assert {r["week_start"] for r in approx} == set(exact)
    for r in approx:
        e = exact[r["week_start"]]
        assert r["total_cases"] == e["total_cases"]
        for col in ("schools_affected", "boards_affected", "municipalities_affected"):
            truth, est = e[col], r[col]
            assert est == int(est)
            assert abs(est - truth) <= (1 if truth < 20 else 0.05 * truth), (col, truth, est)
