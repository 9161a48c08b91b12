"""School totals and season comparison on small made-up rows."""

import datetime as dt

from pulseframe.plans import schools, wastewater


def test_case_totals_take_the_newest_record_per_day(spark):
    day = [dt.date(2021, 10, d) for d in range(1, 4)]
    at = [dt.datetime(2021, 11, d) for d in range(1, 4)]
    rows = [("a", day[0], at[0], 1, 5, 5, "Elm"), ("a", day[0], at[1], 2, 3, 4, "Elm"), ("a", day[0], at[1], 1, 9, 9, "Elm"),
            ("a", day[1], at[0], 3, 2, 8, "ELM "), ("b", day[0], at[0], 4, 1, 1, "Elm"), ("b", day[0], at[0], 4, 1, 1, "Elm"),
            ("", day[0], at[0], 5, 1, 1, "Oak"), (None, day[0], at[0], 6, 1, 1, "Oak"), ("c", None, at[0], 7, 1, 1, "Fir")]
    made = spark.createDataFrame([(*r, None, "Town") for r in rows], "school_id string, reported_date date, ingested_at timestamp, record_id bigint, "
                                 "confirmed_cases bigint, cumulative_cases bigint, school_name string, school_board string, municipality string")
    assert sorted(tuple(r) for r in schools.case_totals(made).collect()) == [
        ("a", "ELM ", None, "Town", 2, 5, 8, 3), ("b", "Elm", None, "Town", 1, 1, 1, 0)]


def test_seasons_compare_with_earlier_ones_only(spark):
    rows = [("v", y, 50, load, "Ontario") for y, load in ((2021, 10.0), (2022, 20.0), (2023, 60.0), (2024, None))]
    rows += [("v", 2022, 34, 7.0, "Ontario"), ("v", 2021, 50, 999.0, "Quebec"), ("v", None, 50, 1.0, "Ontario")]
    made = spark.createDataFrame(rows, "virus_name string, epi_year bigint, epi_week bigint, viral_load_avg double, province string")
    got = {(r["season"], r["epi_week"]): tuple(r)[3:] for r in wastewater.season_comparison(made).collect()}
    assert got == {(2021, 50): (10.0, 0, None, None, None), (2022, 50): (20.0, 1, 10.0, 10.0, 2.0), (2023, 50): (60.0, 2, 15.0, 20.0, 4.0),
                   (2024, 50): (None, 3, 30.0, 60.0, None), (2021, 34): (7.0, 0, None, None, None)}
