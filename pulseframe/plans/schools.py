"""School cases: deduplicated base table and the historical school reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.functions.numbers import round_decimal
from pulseframe.operators.dedup import latest_per_key
from pulseframe.operators.normalize import SCHOOL_CASE_COLUMNS, normalize_school_cases
from pulseframe.sources.tables import read_table, spread

KEY = ["school_name", "reported_date"]


def dedup_school_cases(normalized: DataFrame, parts: Sequence[str] = ()) -> DataFrame:
    """Newest record per (school_name, reported_date), names compared exactly.

    Newest is the latest ``ingested_at``, ties going to the greater
    ``record_id``.  NULL names or dates group together, and equal names in
    different boards collapse into one key.
    """
    return latest_per_key(normalized, KEY, [F.col("ingested_at").desc(), F.col("record_id").desc()], parts or KEY)


def fact_table(base: DataFrame) -> DataFrame:
    """School case fact table: the columns the historical marts use."""
    return base.select("reported_date", "school_board", "school_name", "school_id", "municipality",
                       "confirmed_cases", "cumulative_cases", "ingested_at")


def cases_by_board(base: DataFrame) -> DataFrame:
    """Per board (exact text): distinct schools, total cases, first and last report dates; most cases first."""
    return (base.filter(F.col("school_board").isNotNull())
            .groupBy("school_board").agg(
                F.count_distinct("school_name").alias("total_schools"),
                F.sum("confirmed_cases").alias("total_cases"),
                F.max("reported_date").alias("latest_report_date"),
                F.min("reported_date").alias("earliest_report_date"))
            .orderBy(F.col("total_cases").desc_nulls_last(), F.col("school_board")))


def weekly_summary(base: DataFrame, with_mean: bool = True) -> DataFrame:
    """Per Monday week: distinct schools, boards and municipalities, total cases (and mean per report).

    The three exact distinct counts share one aggregation; Spark expands
    each row once per distinct column and pre-aggregates on the map side.
    """
    weekly = base.filter(F.col("reported_date").isNotNull()).withColumn(
        "week_start", F.trunc("reported_date", "week"))
    aggs = [F.count_distinct("school_name").alias("schools_affected"),
            F.count_distinct("school_board").alias("boards_affected"),
            F.count_distinct("municipality").alias("municipalities_affected"),
            F.sum("confirmed_cases").alias("total_cases")]
    if with_mean:
        aggs.append(F.avg("confirmed_cases").alias("avg_cases_per_report"))
    return weekly.groupBy("week_start").agg(*aggs)


def approx_weekly_summary(base: DataFrame, size_bits: int = 14) -> DataFrame:
    """Weekly summary with HyperLogLog distinct counts, for tables too large for exact ones.

    Each estimate comes from a sketch of at most 2 ** ``size_bits`` bytes
    that is merged across partitions, so no per-week value set is ever
    materialised.  At 14 the standard error is under 1 percent, and counts
    of a few hundred are exact or nearly so.
    """
    weekly = base.filter(F.col("reported_date").isNotNull()).withColumn(
        "week_start", F.trunc("reported_date", "week"))

    def distinct(column: str, name: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, size_bits)).cast("double").alias(name)

    return weekly.groupBy("week_start").agg(
        distinct("school_name", "schools_affected"), distinct("school_board", "boards_affected"),
        distinct("municipality", "municipalities_affected"), F.sum("confirmed_cases").alias("total_cases"))


def infection_trends(base: DataFrame) -> DataFrame:
    """Daily cases per municipality with a seven-report moving mean and total.

    The window runs over the daily aggregate, one row per date and
    municipality, so each partition is bounded by the number of report
    dates, not by the number of records.
    """
    daily = (base.filter(F.col("reported_date").isNotNull())
             .groupBy("reported_date", "municipality").agg(
                 F.count_distinct("school_name").alias("schools_with_cases"),
                 F.sum("confirmed_cases").alias("daily_cases")))
    w = Window.partitionBy("municipality").orderBy("reported_date").rowsBetween(-6, 0)
    return daily.select("reported_date", "municipality", "schools_with_cases", "daily_cases",
                        F.avg("daily_cases").over(w).alias("cases_7d_avg"),
                        F.sum("daily_cases").over(w).alias("cases_7d_total"))


def top_municipalities(base: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` municipalities with the most cases (ties by name), with mean cases per school."""
    per_town = (base.filter(F.col("municipality").isNotNull())
                .groupBy("municipality").agg(
                    F.count_distinct("school_name").alias("schools_affected"),
                    F.sum("confirmed_cases").alias("total_cases"))
                .filter(F.col("total_cases") > 0))
    mean = F.when(F.col("schools_affected") != 0, round_decimal(
        F.col("total_cases").cast("decimal(38,0)") / F.col("schools_affected"), 2))
    return (per_town.withColumn("avg_cases_per_school", mean)
            .orderBy(F.col("total_cases").desc(), F.col("municipality").asc()).limit(k))


def _flag(cond):
    return F.coalesce(cond, F.lit(False))


def cleaned(base: DataFrame) -> DataFrame:
    """Rows with a date and a non-empty school name, with school-level flags from ``school_type``."""
    kind = F.lower(F.col("school_type"))
    return (base.filter(F.col("reported_date").isNotNull() & F.col("school_name").isNotNull()
                        & (F.col("school_name") != ""))
            .select(F.col("record_id").alias("raw_id"), "reported_date", "school_board", "school_name",
                    "school_id", "municipality", "school_type", "confirmed_cases", "cumulative_cases",
                    _flag(kind.contains("elementary")).alias("is_elementary"),
                    _flag(kind.contains("secondary")).alias("is_secondary"),
                    _flag(kind.contains("child care") | kind.contains("childcare")).alias("is_childcare")))


# Table-level entry points.

def base_table(spark: SparkSession, root: str) -> DataFrame:
    """``dedup_school_cases`` over every landed school-case record."""
    return dedup_school_cases(normalize_school_cases(spread(read_table(spark, root, "school_case_records")))).select(
        *SCHOOL_CASE_COLUMNS)


def report_dedup_school_cases(spark: SparkSession, root: str) -> DataFrame:
    return base_table(spark, root)


def report_fct_school_cases(spark: SparkSession, root: str) -> DataFrame:
    return fact_table(base_table(spark, root))


def report_cases_by_board(spark: SparkSession, root: str) -> DataFrame:
    return cases_by_board(base_table(spark, root))


def report_weekly_school_summary(spark: SparkSession, root: str) -> DataFrame:
    return weekly_summary(base_table(spark, root))


def report_school_summary(spark: SparkSession, root: str) -> DataFrame:
    return weekly_summary(base_table(spark, root), with_mean=False)


def report_approx_weekly_school_summary(spark: SparkSession, root: str) -> DataFrame:
    return approx_weekly_summary(base_table(spark, root))


def report_school_infection_trends(spark: SparkSession, root: str) -> DataFrame:
    return infection_trends(base_table(spark, root))


def report_top_municipalities(spark: SparkSession, root: str) -> DataFrame:
    return top_municipalities(base_table(spark, root))


def report_school_cases_clean(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(base_table(spark, root))


# Check SQL (DuckDB dialect) over the landed ``school_case_records`` table, used to check the reports.

def _date_sql(c: str) -> str:
    number = f"TRY_CAST(replace({c}, '_', '') AS DOUBLE)"
    secs = f"(CASE WHEN {number} > 1e15 THEN {number} / 1e9 WHEN {number} > 1e12 THEN {number} / 1e3 ELSE {number} END)"
    head = f"left({c}, 10)"
    return f"""(CASE WHEN {c} IS NULL OR {c} = '' THEN NULL
      WHEN regexp_full_match({c}, '\\s*[+-]?((\\d(_?\\d)*)(\\.(\\d(_?\\d)*)?)?|\\.\\d(_?\\d)*)([eE][+-]?\\d(_?\\d)*)?\\s*')
        THEN CASE WHEN {secs} BETWEEN -62135596800 AND 253402300799
                  THEN DATE '1970-01-01' + CAST(floor({secs} / 86400) AS INTEGER) END
      ELSE COALESCE(CAST(try_strptime({head}, '%Y-%m-%d') AS DATE), CAST(try_strptime({head}, '%d/%m/%Y') AS DATE),
                    CAST(try_strptime({head}, '%m/%d/%Y') AS DATE)) END)"""


def _count_sql(c: str) -> str:
    return f"""COALESCE(CASE WHEN regexp_full_match({c}, '\\s*[+-]?((\\d(_?\\d)*)(\\.(\\d(_?\\d)*)?)?|\\.\\d(_?\\d)*)([eE][+-]?\\d(_?\\d)*)?\\s*')
      THEN TRY_CAST(trunc(TRY_CAST(replace({c}, '_', '') AS DOUBLE)) AS BIGINT) END, 0)"""


SCHOOL_BASE_SQL = f"""
WITH norm AS (
  SELECT record_id, {_date_sql('reported_date')} AS reported_date, {_date_sql('collected_date')} AS collected_date,
         school_board, school AS school_name, school_id, municipality, school_type,
         {_count_sql('confirmed_student_cases')} + {_count_sql('confirmed_staff_cases')} AS confirmed_cases,
         {_count_sql('total_confirmed_cases')} AS cumulative_cases, fetched_at AS ingested_at,
         resource_id AS source_file
  FROM school_case_records),
base AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY school_name, reported_date
                                 ORDER BY ingested_at DESC, record_id DESC) AS rn FROM norm) WHERE rn = 1)
"""

DEDUP_SCHOOL_CASES_SQL = SCHOOL_BASE_SQL + "SELECT * FROM base"

FCT_SCHOOL_CASES_SQL = SCHOOL_BASE_SQL + """
SELECT reported_date, school_board, school_name, school_id, municipality, confirmed_cases, cumulative_cases,
       ingested_at FROM base"""

CASES_BY_BOARD_SQL = SCHOOL_BASE_SQL + """
SELECT school_board, CAST(count(DISTINCT school_name) AS BIGINT) AS total_schools,
       CAST(sum(confirmed_cases) AS BIGINT) AS total_cases, max(reported_date) AS latest_report_date,
       min(reported_date) AS earliest_report_date
FROM base WHERE school_board IS NOT NULL GROUP BY school_board"""

WEEKLY_SCHOOL_SUMMARY_SQL = SCHOOL_BASE_SQL + """
SELECT CAST(date_trunc('week', reported_date) AS DATE) AS week_start,
       CAST(count(DISTINCT school_name) AS BIGINT) AS schools_affected,
       CAST(count(DISTINCT school_board) AS BIGINT) AS boards_affected,
       CAST(count(DISTINCT municipality) AS BIGINT) AS municipalities_affected,
       CAST(sum(confirmed_cases) AS BIGINT) AS total_cases, avg(confirmed_cases) AS avg_cases_per_report
FROM base WHERE reported_date IS NOT NULL GROUP BY 1"""

SCHOOL_SUMMARY_SQL = f"SELECT * EXCLUDE (avg_cases_per_report) FROM ({WEEKLY_SCHOOL_SUMMARY_SQL})"

INFECTION_TRENDS_SQL = SCHOOL_BASE_SQL + """
, daily AS (SELECT reported_date, municipality, CAST(count(DISTINCT school_name) AS BIGINT) AS schools_with_cases,
                   CAST(sum(confirmed_cases) AS BIGINT) AS daily_cases
            FROM base WHERE reported_date IS NOT NULL GROUP BY ALL)
SELECT *, avg(daily_cases) OVER w AS cases_7d_avg, CAST(sum(daily_cases) OVER w AS BIGINT) AS cases_7d_total
FROM daily WINDOW w AS (PARTITION BY municipality ORDER BY reported_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

TOP_MUNICIPALITIES_SQL = SCHOOL_BASE_SQL + """
, t AS (SELECT municipality, CAST(count(DISTINCT school_name) AS BIGINT) AS schools_affected,
               CAST(sum(confirmed_cases) AS BIGINT) AS total_cases
        FROM base WHERE municipality IS NOT NULL GROUP BY ALL HAVING sum(confirmed_cases) > 0)
SELECT *, CASE WHEN schools_affected <> 0 THEN CAST(round(CAST(total_cases AS DECIMAL(38,9)) / schools_affected, 2)
                                                     AS DOUBLE) END AS avg_cases_per_school
FROM t ORDER BY total_cases DESC, municipality LIMIT 50"""

SCHOOL_CASES_CLEAN_SQL = SCHOOL_BASE_SQL + """
SELECT record_id AS raw_id, reported_date, school_board, school_name, school_id, municipality, school_type,
       confirmed_cases, cumulative_cases,
       COALESCE(contains(lower(school_type), 'elementary'), false) AS is_elementary,
       COALESCE(contains(lower(school_type), 'secondary'), false) AS is_secondary,
       COALESCE(contains(lower(school_type), 'child care') OR contains(lower(school_type), 'childcare'), false)
           AS is_childcare
FROM base WHERE reported_date IS NOT NULL AND school_name IS NOT NULL AND school_name <> ''"""


def case_totals(cases: DataFrame) -> DataFrame:
    """Cases of every school id next to the school's own running total, so that missing reports show.

    Of the records for one school and day the newest counts.  The rows per
    school are combined before they are shuffled.
    """
    known = cases.filter(F.col("reported_date").isNotNull() & (F.col("school_id") != ""))
    newest = known.groupBy("school_id", "reported_date").agg(F.max_by(
        F.struct("confirmed_cases", "cumulative_cases", "school_name", "school_board", "municipality"),
        F.struct("ingested_at", "record_id")).alias("r"))
    latest = F.max_by("r", "reported_date")
    totals = newest.groupBy("school_id").agg(latest.alias("l"), F.count("*").alias("reports"), F.sum("r.confirmed_cases").alias("total_cases"),
                                             F.max("r.cumulative_cases").alias("running_total"))
    return totals.select("school_id", "l.school_name", "l.school_board", "l.municipality", "reports", "total_cases", "running_total",
                         (F.col("running_total") - F.col("total_cases")).alias("missing_cases"))


def report_case_totals(spark: SparkSession, root: str) -> DataFrame:
    return case_totals(normalize_school_cases(spread(read_table(spark, root, "school_case_records"))))
