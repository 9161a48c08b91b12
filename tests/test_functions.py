import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseframe.functions import codes, numbers
from pulseframe.functions.dates import parse_mixed_date
from pulseframe.functions.numbers import parse_count, round_half_up
from pulseframe.sources.tables import read_table
from tests import brute


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates_documented_cases(spark):
    values = ["1632096000", "1632096000000", "1632096000000000000", "2021-09-20T08:00:00", "03/04/2021",
              "12/25/2021", "2021-02-30", "", "20210920", "1632096000000000", None, "n/a", "inf", "TBD"]
    got = one_column(spark, values, parse_mixed_date)
    d = dt.date
    assert got == [d(2021, 9, 20)] * 4 + [d(2021, 4, 3), d(2021, 12, 25), None, None, d(1970, 8, 22),
                                         d(1970, 1, 19), None, None, None, None]


def test_counts_documented_cases(spark):
    got = one_column(spark, ["3.7", "-3.7", "", "n/a", None, "inf", " 2", "NULL", "1e3", "-1"], parse_count)
    assert got == [3, -3, 0, 0, 0, 0, 2, 0, 1000, -1]


@pytest.mark.parametrize("table,columns", [
    ("school_case_records", ["reported_date", "collected_date", "confirmed_student_cases", "total_confirmed_cases"]),
    ("outbreak_records", ["date_outbreak_began", "date_outbreak_declared_over", "cases_total", "resident_cases"]),
])
def test_parsers_match_plain_python_on_every_distinct_text(spark, odd, table, columns):
    df = read_table(spark, odd, table)
    for c in columns:
        texts = [r[0] for r in df.select(c).distinct().collect()]
        frame = spark.createDataFrame([(t,) for t in texts], "v string")
        rows = frame.select("v", parse_mixed_date(F.col("v")).alias("d"), parse_count(F.col("v")).alias("n")).collect()
        for r in rows:
            assert r["d"] == brute.mixed_date(r["v"]), (c, r["v"])
            assert r["n"] == brute.count(r["v"]), (c, r["v"])


def test_wait_bands_and_levels(spark):
    waits = [60, 61, 120, 121, 240, 241, 0, None, 244, 157, 108]
    assert one_column(spark, waits, codes.wait_severity, "bigint") == [
        "Low", "Moderate", "Moderate", "High", "High", "Critical", "Low", "Critical", "Critical", "High", "Moderate"]
    loads = [14.99, 15.0, 30.0, 50.0, 62.4, None]
    assert one_column(spark, loads, codes.viral_level, "double") == [
        "Low", "Moderate", "High", "Very High", "Very High", "Low"]


def test_wait_labels_and_short_names(spark):
    assert one_column(spark, [157, 60, 45, 0, None], codes.wait_label, "bigint") == ["2h 37m", "1h 0m", "45m", "0m", None]
    names = ["Corville Lakeshore Memorial Hospital", "Ashgrove Hospital", "Brenton District Hospital"]
    assert one_column(spark, names, codes.short_hospital_name) == ["Corville LM", "Ashgrove", "Brenton District"]


def test_virus_names_pass_unknown_codes(spark):
    assert one_column(spark, ["covN2", "fluA", "fluB", "rsv", "FLUA", None], codes.virus_name) == [
        "COVID-19", "Influenza A", "Influenza B", "RSV", "FLUA", None]


def test_round_half_up_on_written_digits(spark):
    assert one_column(spark, [1.005, 0.125, -0.125, 2.675, None], lambda c: round_half_up(c, 2), "double") == [
        1.01, 0.13, -0.13, 2.68, None]


def test_numbers_of_any_size_keep_their_digits(spark):
    long = "9" * 2000 + ".5"
    cases = {"1234567890123456789": 1234567890123456789, str((1 << 63) - 1): (1 << 63) - 1, str(1 << 63): 0, long: 0,
             "0" * 50 + "7": 7, "3.99999999999999999": 3, "1.5e3": 1500, "1_000": 1000, "1__0": 0, "_1": 0, "-3.7": -3, ".5": 0}
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", numbers.parse_count(F.col("t")).alias("n"))
    assert {r.t: r.n for r in df.collect()} == cases


def test_means_and_changes_of_large_and_close_values(spark):
    df = spark.createDataFrame([(1e21,), (10.0,)], "x double")
    assert df.select(numbers.exact_mean(F.col("x"))).first()[0] == pytest.approx(5e20)
    pairs = spark.createDataFrame([(20010.001, 20000.001, 0.0), (10.05, 10.0, 0.5), (5.0, 0.0, None), (1e25, 1e24, 900.0)],
                                  "a double, b double, want double")
    for r in pairs.withColumn("got", numbers.percent_change(F.col("a"), F.col("b"))).collect():
        assert r.got == r.want
