"""Plan shapes that matter at scale."""

from pulseframe.plans import schools, wastewater


import contextlib
import io


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_dedup_limits_each_key_before_the_shuffle(spark, small):
    plan = plan_text(wastewater.report_dedup_wastewater(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_year_filter_reaches_the_scan(spark, small):
    df = wastewater.report_current_week(spark, small)
    formatted = plan_text(df)
    assert "PushedFilters: [IsNotNull(epiyear), EqualTo(epiyear,2025)]" in formatted


def test_only_needed_columns_are_read(spark, small):
    df = schools.report_cases_by_board(spark, small)
    formatted = plan_text(df)
    assert "collected_date" not in formatted and "school_type" not in formatted
