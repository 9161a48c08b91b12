"""Outbreaks in school and child-care settings: deduplicated base and reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.functions import codes
from pulseframe.operators.dedup import latest_per_key
from pulseframe.operators.normalize import OUTBREAK_COLUMNS, normalize_outbreaks
from pulseframe.sources.tables import read_table, spread


def dedup_outbreaks(normalized: DataFrame, parts: Sequence[str] = ()) -> DataFrame:
    """Newest record per ``outbreak_id`` (exact text; NULL ids group together).

    Newest is the latest ``ingested_at``, ties going to the greater source
    record id.
    """
    return latest_per_key(normalized, ["outbreak_id"],
                          [F.col("ingested_at").desc(), F.col("source_record_id").desc_nulls_last()], parts or ["outbreak_id"])


def education_outbreaks(base: DataFrame) -> DataFrame:
    """Outbreaks whose institution type contains 'Education' (exact case), newest start first."""
    return (base.filter(F.col("institution_type").contains("Education"))
            .select("outbreak_id", "institution_name", "institution_city", "institution_type",
                    "date_outbreak_began", "date_outbreak_declared_over", "outbreak_status", "total_cases",
                    "phu_name")
            .orderBy(F.col("date_outbreak_began").desc_nulls_last()))


def outbreak_summary(base: DataFrame) -> DataFrame:
    """Outbreak count and total cases per institution type and status; NULL types form a group."""
    return (base.groupBy("institution_type", "outbreak_status")
            .agg(F.count(F.lit(1)).alias("outbreak_count"), F.sum("total_cases").alias("total_cases"))
            .orderBy(F.col("outbreak_count").desc()))


def cleaned(base: DataFrame, as_of: dt.date) -> DataFrame:
    """Outbreaks with an id and start date, their duration in days and a home-unit flag.

    An open outbreak runs to ``as_of``; a duration may be negative when the
    dates are out of order.
    """
    end = F.coalesce(F.col("date_outbreak_declared_over"), F.lit(as_of).cast("date"))
    return (base.filter(F.col("outbreak_id").isNotNull() & F.col("date_outbreak_began").isNotNull())
            .select("outbreak_id", "date_outbreak_began", "date_outbreak_declared_over", "outbreak_status",
                    F.datediff(end, F.col("date_outbreak_began")).cast("bigint").alias("duration_days"),
                    "institution_name", "institution_city", "institution_type", "total_cases", "phu_id",
                    "phu_name", codes.is_home_unit(F.col("phu_id"), F.col("phu_name")).alias("is_home")))


# Table-level entry points.

def base_table(spark: SparkSession, root: str) -> DataFrame:
    """``dedup_outbreaks`` over every landed outbreak record in school and child-care settings."""
    return dedup_outbreaks(normalize_outbreaks(spread(read_table(spark, root, "outbreak_records")))).select(
        *OUTBREAK_COLUMNS)


def report_dedup_outbreaks(spark: SparkSession, root: str) -> DataFrame:
    return base_table(spark, root)


def report_education_outbreaks(spark: SparkSession, root: str) -> DataFrame:
    return education_outbreaks(base_table(spark, root))


def report_outbreak_summary(spark: SparkSession, root: str) -> DataFrame:
    return outbreak_summary(base_table(spark, root))


def report_school_outbreaks_clean(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Cleaned outbreaks; ``as_of`` defaults to the date of the newest landed record."""
    records = read_table(spark, root, "outbreak_records")
    if as_of is None:
        newest = records.agg(F.max("fetched_at")).first()[0]
        as_of = newest.date() if newest is not None else dt.date.today()
    return cleaned(base_table(spark, root), as_of)


# Check SQL (DuckDB dialect) over the landed ``outbreak_records`` table, used to check the reports.

def _filled(a: str, b: str) -> str:
    return f"COALESCE(NULLIF({a}, ''), NULLIF({b}, ''))"


def _outbreak_base_sql() -> str:
    from pulseframe.plans.schools import _count_sql, _date_sql

    itype = _filled("outbreak_group", "institution_type")
    keywords = " OR ".join(f"contains(lower({itype}), '{k}')" for k in codes.SCHOOL_SETTING_KEYWORDS)
    total, res, staff = _count_sql("cases_total"), _count_sql("resident_cases"), _count_sql("staff_cases")
    ended = _date_sql("date_outbreak_declared_over")
    return f"""
WITH norm AS (
  SELECT {_filled('outbreak_id', 'CAST(_id AS VARCHAR)')} AS outbreak_id,
         {_date_sql('date_outbreak_began')} AS date_outbreak_began, {ended} AS date_outbreak_declared_over,
         CASE WHEN {ended} IS NOT NULL THEN 'Resolved' ELSE 'Active' END AS outbreak_status,
         {_filled('outbreak_setting', 'institution_name')} AS institution_name, institution_address,
         institution_city, {itype} AS institution_type, {_filled('outbreak_type', 'causative_agent')} AS outbreak_type,
         {res} AS resident_cases, {staff} AS staff_cases,
         CASE WHEN {total} <> 0 THEN {total} ELSE {res} + {staff} END AS total_cases,
         {_filled('phu_num', 'phu_id')} AS phu_id, {_filled('phu_name', 'reporting_phu')} AS phu_name,
         fetched_at AS ingested_at, _id
  FROM outbreak_records WHERE COALESCE({keywords}, false)),
base AS (
  SELECT * EXCLUDE (rn, _id) FROM (
    SELECT *, row_number() OVER (PARTITION BY outbreak_id ORDER BY ingested_at DESC, _id DESC) AS rn FROM norm)
  WHERE rn = 1)
"""


OUTBREAK_BASE_SQL = _outbreak_base_sql()

DEDUP_OUTBREAKS_SQL = OUTBREAK_BASE_SQL + "SELECT * FROM base"

EDUCATION_OUTBREAKS_SQL = OUTBREAK_BASE_SQL + """
SELECT outbreak_id, institution_name, institution_city, institution_type, date_outbreak_began,
       date_outbreak_declared_over, outbreak_status, total_cases, phu_name
FROM base WHERE contains(institution_type, 'Education')"""

OUTBREAK_SUMMARY_SQL = OUTBREAK_BASE_SQL + """
SELECT institution_type, outbreak_status, CAST(count(*) AS BIGINT) AS outbreak_count,
       CAST(sum(total_cases) AS BIGINT) AS total_cases
FROM base GROUP BY ALL"""

SCHOOL_OUTBREAKS_CLEAN_SQL = OUTBREAK_BASE_SQL + """
, as_of AS (SELECT CAST(max(fetched_at) AS DATE) AS d FROM outbreak_records)
SELECT outbreak_id, date_outbreak_began, date_outbreak_declared_over, outbreak_status,
       CAST(COALESCE(date_outbreak_declared_over, as_of.d) - date_outbreak_began AS BIGINT) AS duration_days,
       institution_name, institution_city, institution_type, total_cases, phu_id, phu_name,
       (COALESCE(phu_id = '2236', false) OR COALESCE(contains(lower(phu_name), 'lakeview region'), false)) AS is_home
FROM base, as_of WHERE outbreak_id IS NOT NULL AND date_outbreak_began IS NOT NULL"""
