"""Wastewater surveillance: deduplicated base table and the reports on it.

All reports start from ``dedup_wastewater``: the newest row per site, virus
and epi week.  Means and percentage changes are computed on decimals so
that rounding half away from zero acts on the written digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.functions import codes
from pulseframe.functions.numbers import exact_mean, percent_change, round_half_up
from pulseframe.operators.dedup import latest_per_key
from pulseframe.operators.normalize import filter_province, normalize_wastewater
from pulseframe.sources.tables import read_table

KEY = ["epi_year", "epi_week", "virus_code", "location"]
BASE_COLUMNS = ["epi_year", "epi_week", "virus_code", "location", "virus_name", "week_start", "site", "city",
                "province", "country", "viral_load_avg", "viral_load_min", "viral_load_max",
                "population_coverage", "landed_at", "source_file"]
# Columns that order rows still tied after landing time and loads.
TIE_BREAK = ["source_file", "province", "week_start", "site", "city", "country", "population_coverage"]
VIRUS_COLUMNS = {"COVID-19": "covid_19", "Influenza A": "influenza_a", "Influenza B": "influenza_b", "RSV": "rsv"}


def tie_order() -> list[Column]:
    """Order of rows that landed at the same time: greatest loads first, then by the remaining columns."""
    return [*[F.col(f"viral_load_{c}").desc_nulls_last() for c in ("avg", "min", "max")],
            *[F.col(c).asc_nulls_last() for c in TIE_BREAK]]


def dedup_wastewater(normalized: DataFrame, parts: Sequence[str] = ()) -> DataFrame:
    """Newest row per (epi_year, epi_week, virus_code, location); NULL keys group together.

    Newest is the latest ``landed_at``; ties go to the greatest average,
    then minimum, then maximum load (NULL lowest).  Rows still tied are
    ordered by their remaining columns, so reruns keep the same row.  Other
    columns of the input are carried along.  Each key is cut
    down before the shuffle, so that one with very many rows never reaches a
    task whole, unless ``parts`` names columns to shuffle by first.
    """
    return latest_per_key(normalized, KEY, [F.col("landed_at").desc(), *tie_order()], parts)


def staging(base: DataFrame, province: str = "Ontario", min_year: int = 2024) -> DataFrame:
    """Staging view: one province from ``min_year`` on (NULL years out), ``ingested_at`` = ``landed_at``."""
    rows = filter_province(base, province).filter(F.col("epi_year") >= min_year)
    extra = [c for c in ("id",) if c in base.columns]
    return rows.select(*extra, F.col("landed_at").alias("ingested_at"), "epi_year", "epi_week", "week_start",
                       "location", "site", "city", "province", "virus_code", "virus_name", "viral_load_avg",
                       "viral_load_min", "viral_load_max", "population_coverage")


def weekly_fact(base: DataFrame, province: str = "Ontario") -> DataFrame:
    """Weekly fact table: every base row of one province, any year, NULL years included."""
    return filter_province(base, province).select(
        "epi_year", "epi_week", "week_start", "virus_code", "virus_name", "location", "site", "city", "province",
        "viral_load_avg", "viral_load_min", "viral_load_max", "population_coverage",
        F.col("landed_at").alias("ingested_at"))


def current_week(base: DataFrame, province: str = "Ontario", year: int | None = 2025) -> DataFrame:
    """Per virus, sites reporting and mean/max/min load in the latest epi week of ``year``.

    ``year=None`` means the latest year present.  The week is found with a
    scalar subquery (one value, run once and folded into the filter), so
    the plan has no join.  Loads round half away from zero to 2 decimals.
    """
    rows = filter_province(base, province)
    if year is None:
        year_value = rows.agg(F.max("epi_year")).scalar()
    else:
        year_value = F.lit(year)
    in_year = rows.filter(F.col("epi_year") == year_value)
    code = F.try_add(F.try_multiply(F.col("epi_year"), F.lit(100)), F.col("epi_week"))
    latest = in_year.agg(F.max(code)).scalar()
    week_rows = in_year.filter(code == latest)
    return week_rows.groupBy("virus_name").agg(
        F.first("epi_year").alias("epi_year"),
        F.first("epi_week").alias("epi_week"),
        F.count_distinct("location").alias("sites_reporting"),
        round_half_up(exact_mean(F.col("viral_load_avg")), 2).alias("avg_viral_load"),
        round_half_up(F.max("viral_load_avg"), 2).alias("max_viral_load"),
        round_half_up(F.min("viral_load_avg"), 2).alias("min_viral_load"))


def current_week_levels(current: DataFrame) -> DataFrame:
    """Current-week rows with a plain-language level of the rounded mean load."""
    return current.withColumn("viral_level", codes.viral_level(F.col("avg_viral_load")))


def site_trends(base: DataFrame, province: str = "Ontario") -> DataFrame:
    """Per site and virus, each week's load beside the previous reported week and the change.

    The previous week is the preceding row, whatever the gap.  Each window
    partition is one site's series for one virus, whose size is bounded by
    the number of weeks, so no partition grows with the number of sites.
    """
    rows = filter_province(base, province).filter(F.col("epi_year").isNotNull() & F.col("epi_week").isNotNull())
    w = Window.partitionBy("location", "virus_name").orderBy("epi_year", "epi_week")
    prev = F.lag("viral_load_avg").over(w)
    change = percent_change(F.col("viral_load_avg"), F.col("prev_week_load"))
    return (rows.withColumn("prev_week_load", prev)
            .select("epi_year", "epi_week", "week_start", "virus_name", "location", "city", "viral_load_avg",
                    "viral_load_min", "viral_load_max", "prev_week_load",
                    change.alias("week_over_week_pct_change")))


def viral_trends(base: DataFrame, province: str = "Ontario", min_year: int = 2024) -> DataFrame:
    """Province-wide weekly mean load per virus with the previous week's mean and change.

    The rows are aggregated first (one row per year, week and virus), so the
    window that finds the previous week runs over a small table.  The change
    uses unrounded means; the shown means are rounded to 2 decimals.
    """
    rows = (filter_province(base, province)
            .filter((F.col("epi_year") >= min_year) & F.col("epi_week").isNotNull()))
    weekly = rows.groupBy("epi_year", "epi_week", "virus_name").agg(
        exact_mean(F.col("viral_load_avg")).alias("_mean"))
    return trend_columns(weekly)


def trend_columns(weekly: DataFrame) -> DataFrame:
    """Rounded mean, previous week's mean and change from a (year, week, virus, _mean) table."""
    w = Window.partitionBy("virus_name").orderBy("epi_year", "epi_week")
    prev = F.lag("_mean").over(w)
    change = percent_change(F.col("_mean"), F.col("_prev"))
    return weekly.withColumn("_prev", prev).select("epi_year", "epi_week", "virus_name",
                         round_half_up(F.col("_mean"), 2).alias("avg_viral_load"),
                         round_half_up(F.col("_prev"), 2).alias("prev_week_avg"),
                         change.alias("week_over_week_pct"))


def recent_viral_trends(trends: DataFrame, year: int = 2025, from_week: int = 48) -> DataFrame:
    """The latest weeks of the trend report, cut after the previous-week values exist."""
    return trends.filter((F.col("epi_year") == year) & (F.col("epi_week") >= from_week))


def season_summary(base: DataFrame, province: str = "Ontario", year: int = 2025, from_week: int = 35) -> DataFrame:
    """Per epi week and virus: sites reporting, mean and max load, and the sorted list of sites."""
    rows = filter_province(base, province).filter((F.col("epi_year") == year) & (F.col("epi_week") >= from_week))
    return rows.groupBy("epi_week", "virus_name").agg(
        F.count_distinct("location").alias("sites_reporting"),
        round_half_up(exact_mean(F.col("viral_load_avg")), 2).alias("avg_viral_load"),
        round_half_up(F.max("viral_load_avg"), 2).alias("max_viral_load"),
        F.array_join(F.array_sort(F.collect_set("location")), ", ").alias("locations"))


def trend_matrix(trends: DataFrame) -> DataFrame:
    """One row per observed week, one column per known virus; gaps stay NULL."""
    wide = (trends.groupBy("epi_year", "epi_week")
            .pivot("virus_name", list(VIRUS_COLUMNS)).agg(F.first("avg_viral_load")))
    return wide.select("epi_year", "epi_week",
                       *[F.col(f"`{name}`").alias(col) for name, col in VIRUS_COLUMNS.items()]
                       ).orderBy("epi_year", "epi_week")


# Table-level entry points: each reads the landed feed from ``root``.

def base_table(spark: SparkSession, root: str) -> DataFrame:
    """``dedup_wastewater`` over every row of the landed wastewater feed."""
    return dedup_wastewater(normalize_wastewater(read_table(spark, root, "wastewater_feed"))).select(*BASE_COLUMNS)


def report_dedup_wastewater(spark: SparkSession, root: str) -> DataFrame:
    return base_table(spark, root)


def report_stg_wastewater(spark: SparkSession, root: str) -> DataFrame:
    return staging(base_table(spark, root))


def report_fct_wastewater_weekly(spark: SparkSession, root: str) -> DataFrame:
    return weekly_fact(base_table(spark, root))


def report_current_week(spark: SparkSession, root: str) -> DataFrame:
    return current_week(base_table(spark, root)).select(
        "virus_name", "epi_year", "epi_week", "sites_reporting", "avg_viral_load", "max_viral_load",
        "min_viral_load")


def report_current_week_levels(spark: SparkSession, root: str) -> DataFrame:
    return current_week_levels(report_current_week(spark, root))


def report_wastewater_trends(spark: SparkSession, root: str) -> DataFrame:
    return site_trends(base_table(spark, root))


def report_viral_trends(spark: SparkSession, root: str) -> DataFrame:
    return viral_trends(base_table(spark, root))


def report_recent_viral_trends(spark: SparkSession, root: str) -> DataFrame:
    return recent_viral_trends(viral_trends(base_table(spark, root)))


def report_season_respiratory(spark: SparkSession, root: str) -> DataFrame:
    return season_summary(base_table(spark, root))


def report_viral_trend_matrix(spark: SparkSession, root: str) -> DataFrame:
    return trend_matrix(viral_trends(base_table(spark, root)))


# Check SQL (DuckDB dialect) over the landed ``wastewater_feed`` table, used to check the reports.
# Rounding goes through DECIMAL(28,9) so both engines round the same written digits.

WASTEWATER_BASE_SQL = """
WITH norm AS (
  SELECT location, site, city, province, country, epiyear AS epi_year, epiweek AS epi_week,
         CASE WHEN epiyear IS NOT NULL AND epiweek IS NOT NULL
              THEN CAST(try_strptime(weekstart, '%Y-%m-%d') AS DATE) END AS week_start,
         measureid AS virus_code,
         COALESCE(CASE measureid WHEN 'covN2' THEN 'COVID-19' WHEN 'fluA' THEN 'Influenza A'
                                 WHEN 'fluB' THEN 'Influenza B' WHEN 'rsv' THEN 'RSV' END, measureid) AS virus_name,
         w_avg AS viral_load_avg, w_min AS viral_load_min, w_max AS viral_load_max,
         populationcoverage AS population_coverage, landed_at, source_file
  FROM wastewater_feed),
base AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY epi_year, epi_week, virus_code, location
                                 ORDER BY landed_at DESC, viral_load_avg DESC NULLS LAST,
                                          viral_load_min DESC NULLS LAST, viral_load_max DESC NULLS LAST,
                                          source_file, province, week_start, site, city, country,
                                          population_coverage) AS rn
    FROM norm) WHERE rn = 1),
ontario AS (SELECT * FROM base WHERE province = 'Ontario')
"""

DEDUP_WASTEWATER_SQL = WASTEWATER_BASE_SQL + """
SELECT epi_year, epi_week, virus_code, location, virus_name, week_start, site, city, province, country,
       viral_load_avg, viral_load_min, viral_load_max, population_coverage, landed_at, source_file FROM base
"""

STG_WASTEWATER_SQL = WASTEWATER_BASE_SQL + """
SELECT landed_at AS ingested_at, epi_year, epi_week, week_start, location, site, city, province, virus_code,
       virus_name, viral_load_avg, viral_load_min, viral_load_max, population_coverage
FROM ontario WHERE epi_year >= 2024
"""

FCT_WASTEWATER_WEEKLY_SQL = WASTEWATER_BASE_SQL + """
SELECT epi_year, epi_week, week_start, virus_code, virus_name, location, site, city, province, viral_load_avg,
       viral_load_min, viral_load_max, population_coverage, landed_at AS ingested_at FROM ontario
"""

CURRENT_WEEK_SQL = WASTEWATER_BASE_SQL + """
, wk AS (SELECT max(epi_year * 100 + epi_week) AS code FROM ontario WHERE epi_year = 2025)
SELECT virus_name, CAST(2025 AS BIGINT) AS epi_year, CAST(any_value(epi_week) AS BIGINT) AS epi_week,
       CAST(count(DISTINCT location) AS BIGINT) AS sites_reporting,
       CAST(round(CAST(avg(viral_load_avg) AS DECIMAL(28,9)), 2) AS DOUBLE) AS avg_viral_load,
       CAST(round(CAST(max(viral_load_avg) AS DECIMAL(28,9)), 2) AS DOUBLE) AS max_viral_load,
       CAST(round(CAST(min(viral_load_avg) AS DECIMAL(28,9)), 2) AS DOUBLE) AS min_viral_load
FROM ontario, wk WHERE epi_year = 2025 AND epi_year * 100 + epi_week = wk.code
GROUP BY virus_name
"""

CURRENT_WEEK_LEVELS_SQL = f"""
SELECT *, CASE WHEN avg_viral_load >= 50 THEN 'Very High' WHEN avg_viral_load >= 30 THEN 'High'
               WHEN avg_viral_load >= 15 THEN 'Moderate' ELSE 'Low' END AS viral_level
FROM ({CURRENT_WEEK_SQL})
"""

WASTEWATER_TRENDS_SQL = WASTEWATER_BASE_SQL + """
, t AS (SELECT *, lag(viral_load_avg) OVER (PARTITION BY location, virus_name ORDER BY epi_year, epi_week)
                  AS prev_week_load
        FROM ontario WHERE epi_year IS NOT NULL AND epi_week IS NOT NULL)
SELECT epi_year, epi_week, week_start, virus_name, location, city, viral_load_avg, viral_load_min, viral_load_max,
       prev_week_load,
       CASE WHEN prev_week_load <> 0 THEN CAST(round(CAST((CAST(viral_load_avg AS DECIMAL(28,9))
            - CAST(prev_week_load AS DECIMAL(28,9))) * 100 / CAST(prev_week_load AS DECIMAL(28,9))
            AS DECIMAL(38,9)), 1) AS DOUBLE) END AS week_over_week_pct_change
FROM t
"""

VIRAL_TRENDS_SQL = WASTEWATER_BASE_SQL + """
, wk AS (SELECT epi_year, epi_week, virus_name,
                sum(CAST(viral_load_avg AS DECIMAL(38,9))) / count(viral_load_avg) AS m
         FROM ontario WHERE epi_year >= 2024 AND epi_week IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(m) OVER (PARTITION BY virus_name ORDER BY epi_year, epi_week) AS pm FROM wk)
SELECT epi_year, epi_week, virus_name, CAST(round(CAST(m AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_viral_load,
       CAST(round(CAST(pm AS DECIMAL(38,9)), 2) AS DOUBLE) AS prev_week_avg,
       CASE WHEN pm <> 0 THEN CAST(round(CAST((m - pm) * 100 / pm AS DECIMAL(38,9)), 1) AS DOUBLE) END
           AS week_over_week_pct
FROM l
"""

RECENT_VIRAL_TRENDS_SQL = f"SELECT * FROM ({VIRAL_TRENDS_SQL}) WHERE epi_year = 2025 AND epi_week >= 48"

SEASON_RESPIRATORY_SQL = WASTEWATER_BASE_SQL + """
SELECT epi_week, virus_name, CAST(count(DISTINCT location) AS BIGINT) AS sites_reporting,
       CAST(round(CAST(sum(CAST(viral_load_avg AS DECIMAL(38,9))) / count(viral_load_avg) AS DECIMAL(38,9)), 2)
            AS DOUBLE) AS avg_viral_load,
       CAST(round(CAST(max(viral_load_avg) AS DECIMAL(28,9)), 2) AS DOUBLE) AS max_viral_load,
       array_to_string(list_sort(list_distinct(list(location))), ', ') AS locations
FROM ontario WHERE epi_year = 2025 AND epi_week >= 35 GROUP BY ALL
"""

VIRAL_TREND_MATRIX_SQL = f"""
SELECT epi_year, epi_week,
       max(avg_viral_load) FILTER (WHERE virus_name = 'COVID-19') AS covid_19,
       max(avg_viral_load) FILTER (WHERE virus_name = 'Influenza A') AS influenza_a,
       max(avg_viral_load) FILTER (WHERE virus_name = 'Influenza B') AS influenza_b,
       max(avg_viral_load) FILTER (WHERE virus_name = 'RSV') AS rsv
FROM ({VIRAL_TRENDS_SQL}) GROUP BY epi_year, epi_week
"""


def season_comparison(base: DataFrame, province: str = "Ontario", first_week: int = 35) -> DataFrame:
    """Each week's viral load per virus next to the same week of all earlier seasons.

    A season starts with ``first_week`` of the epidemiological year.
    """
    known = filter_province(base, province).filter(F.col("epi_year").isNotNull() & F.col("epi_week").isNotNull())
    season = F.col("epi_year") - (F.col("epi_week") < first_week).cast("bigint")
    weekly = known.groupBy("virus_name", season.alias("season"), "epi_week").agg(F.avg("viral_load_avg").alias("viral_load"))
    earlier = Window.partitionBy("virus_name", "epi_week").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    usual = F.avg("viral_load").over(earlier)
    return weekly.select("virus_name", "season", "epi_week", "viral_load", F.count("viral_load").over(earlier).alias("seasons_before"),
                         usual.alias("usual_load"), F.max("viral_load").over(earlier).alias("highest_before"),
                         F.try_divide(F.col("viral_load"), usual).alias("ratio_to_usual"))


def report_season_comparison(spark: SparkSession, root: str) -> DataFrame:
    return season_comparison(base_table(spark, root))
