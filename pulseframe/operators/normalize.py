"""Normalisers: landed feed rows to the typed columns of the raw tables.

Each is a pure projection (no shuffle), so it fuses with the scan into one
code-generated stage and the parquet reader only reads the columns used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.functions import codes
from pulseframe.functions.dates import parse_iso_date, parse_mixed_date
from pulseframe.functions.numbers import parse_count

# Lineage columns carried through a normaliser when present: a stable row key and the source record as JSON.
PASS_THROUGH = ("_row_key", "_raw_json")

WASTEWATER_COLUMNS = ["location", "site", "city", "province", "country", "epi_year", "epi_week", "week_start",
                      "virus_code", "virus_name", "viral_load_avg", "viral_load_min", "viral_load_max",
                      "population_coverage"]

SCHOOL_CASE_COLUMNS = ["record_id", "reported_date", "collected_date", "school_board", "school_name", "school_id",
                       "municipality", "school_type", "confirmed_cases", "cumulative_cases", "ingested_at",
                       "source_file"]

OUTBREAK_COLUMNS = ["outbreak_id", "date_outbreak_began", "date_outbreak_declared_over", "outbreak_status",
                    "institution_name", "institution_address", "institution_city", "institution_type",
                    "outbreak_type", "resident_cases", "staff_cases", "total_cases", "phu_id", "phu_name",
                    "ingested_at"]


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def normalize_wastewater(feed: DataFrame, as_of=None) -> DataFrame:
    """Typed wastewater rows from feed rows (text or typed), with ``landed_at`` kept.

    Year and week are cast with ``try_cast``; ``week_start`` is NULL when the
    text is not a YYYY-MM-DD date or when year or week is missing.  The
    measure code is kept and decoded to a virus name; loads are copied,
    negative ones included.  ``ingested_at`` is ``as_of`` when given, else
    the drop's ``landed_at``.
    """
    year = F.col("epiyear").try_cast("bigint")
    week = F.col("epiweek").try_cast("bigint")
    cols = [
        _text("location").alias("location"), _text("site").alias("site"), _text("city").alias("city"),
        _text("province").alias("province"), _text("country").alias("country"),
        year.alias("epi_year"), week.alias("epi_week"),
        F.when(year.isNotNull() & week.isNotNull(), parse_iso_date(_text("weekstart"))).alias("week_start"),
        _text("measureid").alias("virus_code"), codes.virus_name(_text("measureid")).alias("virus_name"),
        F.col("w_avg").try_cast("double").alias("viral_load_avg"),
        F.col("w_min").try_cast("double").alias("viral_load_min"),
        F.col("w_max").try_cast("double").alias("viral_load_max"),
        F.col("populationcoverage").try_cast("double").alias("population_coverage"),
        (F.lit(as_of).cast("timestamp") if as_of is not None else F.col("landed_at")).alias("ingested_at"),
        F.col("source_file"), F.col("landed_at"),
    ]
    extra = [F.col(c) for c in PASS_THROUGH if c in feed.columns]
    return feed.select(*cols, *extra)


def normalize_school_cases(records: DataFrame) -> DataFrame:
    """Typed school-case rows: mixed-format dates parsed, text counts coerced.

    ``confirmed_cases`` is student plus staff cases and ``cumulative_cases``
    the school's running total; ``ingested_at`` is the page fetch time and
    ``source_file`` the data-store resource.
    """
    cols = [
        F.col("record_id"),
        parse_mixed_date(_text("reported_date")).alias("reported_date"),
        parse_mixed_date(_text("collected_date")).alias("collected_date"),
        _text("school_board").alias("school_board"), _text("school").alias("school_name"),
        _text("school_id").alias("school_id"), _text("municipality").alias("municipality"),
        _text("school_type").alias("school_type"),
        (parse_count(_text("confirmed_student_cases")) + parse_count(_text("confirmed_staff_cases"))).alias(
            "confirmed_cases"),
        parse_count(_text("total_confirmed_cases")).alias("cumulative_cases"),
        F.col("fetched_at").alias("ingested_at"), _text("resource_id").alias("source_file"),
    ]
    extra = [F.col(c) for c in PASS_THROUGH if c in records.columns]
    return records.select(*cols, *extra)


def normalize_outbreaks(records: DataFrame, schools_only: bool = True) -> DataFrame:
    """Typed outbreak rows from records of either field vocabulary.

    Each field takes the first value that is neither NULL nor '' of its
    newer and older names.  With ``schools_only`` only school and child-care
    settings are kept.  An outbreak is Resolved when its end date parses;
    ``total_cases`` falls back to resident plus staff cases when it is 0.
    ``source_record_id`` keeps the store's ``_id`` for tie-breaking.
    """
    institution_type = codes.first_filled(_text("outbreak_group"), _text("institution_type"))
    df = records.withColumn("_institution_type", institution_type)
    if schools_only:
        df = df.filter(codes.is_school_setting(F.col("_institution_type")))
    resident = parse_count(_text("resident_cases"))
    staff = parse_count(_text("staff_cases"))
    total = parse_count(_text("cases_total"))
    ended = parse_mixed_date(_text("date_outbreak_declared_over"))
    cols = [
        codes.first_filled(_text("outbreak_id"), _text("_id")).alias("outbreak_id"),
        parse_mixed_date(_text("date_outbreak_began")).alias("date_outbreak_began"),
        ended.alias("date_outbreak_declared_over"),
        F.when(ended.isNotNull(), "Resolved").otherwise("Active").alias("outbreak_status"),
        codes.first_filled(_text("outbreak_setting"), _text("institution_name")).alias("institution_name"),
        _text("institution_address").alias("institution_address"),
        _text("institution_city").alias("institution_city"),
        F.col("_institution_type").alias("institution_type"),
        codes.first_filled(_text("outbreak_type"), _text("causative_agent")).alias("outbreak_type"),
        resident.alias("resident_cases"), staff.alias("staff_cases"),
        F.when(total != 0, total).otherwise(resident + staff).alias("total_cases"),
        codes.first_filled(_text("phu_num"), _text("phu_id")).alias("phu_id"),
        codes.first_filled(_text("phu_name"), _text("reporting_phu")).alias("phu_name"),
        F.col("fetched_at").alias("ingested_at"),
        F.col("_id").cast("bigint").alias("source_record_id"),
    ]
    extra = [F.col(c) for c in PASS_THROUGH if c in records.columns]
    return df.select(*cols, *extra)


def filter_province(df: DataFrame, province: str | None = "Ontario") -> DataFrame:
    """Rows of one province, compared exactly; ``None`` keeps every row."""
    return df if province is None else df.filter(F.col("province") == F.lit(province))


def conform_readings(readings: DataFrame) -> DataFrame:
    """Multi-network readings with defaults filled.

    A missing hospital code becomes the lower-cased name with '_' for
    spaces; a missing network is 'Unknown'; missing city, region and
    ``source_updated`` become ''.
    """
    return readings.withColumns({
        "hospital_code": F.coalesce(F.col("hospital_code"),
                                    F.regexp_replace(F.lower(F.col("hospital_name")), " ", "_")),
        "network": F.coalesce(F.col("network"), F.lit("Unknown")),
        "city": F.coalesce(F.col("city"), F.lit("")),
        "region": F.coalesce(F.col("region"), F.lit("")),
        "source_updated": F.coalesce(F.col("source_updated"), F.lit("")),
    })
