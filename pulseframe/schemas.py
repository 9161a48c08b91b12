"""Fixed schemas of the landed feeds and of the tables the jobs write.

Landed feeds are read under these schemas rather than by inference, so a
malformed drop cannot change column types from one run to the next.
"""

from pyspark.sql import types as T

S, L, D, TS, DT = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.DateType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHOOL_CASE_RECORDS = _struct(
    ("record_id", L), ("resource_id", S), ("fetched_at", TS), ("reported_date", S), ("collected_date", S),
    ("school_board", S), ("school", S), ("school_id", S), ("municipality", S), ("school_type", S),
    ("confirmed_student_cases", S), ("confirmed_staff_cases", S), ("total_confirmed_cases", S))

OUTBREAK_RECORDS = _struct(
    ("_id", L), ("outbreak_id", S), ("outbreak_group", S), ("institution_type", S), ("outbreak_setting", S),
    ("institution_name", S), ("institution_address", S), ("institution_city", S), ("outbreak_type", S),
    ("causative_agent", S), ("date_outbreak_began", S), ("date_outbreak_declared_over", S),
    ("resident_cases", S), ("staff_cases", S), ("cases_total", S), ("phu_num", S), ("phu_id", S),
    ("phu_name", S), ("reporting_phu", S), ("fetched_at", TS))

WASTEWATER_FEED = _struct(
    ("location", S), ("site", S), ("city", S), ("province", S), ("country", S), ("measureid", S),
    ("epiyear", L), ("epiweek", L), ("pruid", L), ("weekstart", S), ("w_avg", D), ("w_min", D), ("w_max", D),
    ("populationcoverage", D), ("source_file", S), ("landed_at", TS))

# One landed CSV file per row, with its whole text.
WASTEWATER_DROPS = _struct(("drop_id", L), ("source_file", S), ("landed_at", TS), ("content", S))

ED_TARGETS = _struct(("network", S), ("method", S), ("search_key", S), ("hospital_name", S), ("city", S),
                     ("hospital_code", S))

ED_READINGS = _struct(
    ("id", L), ("ingested_at", TS), ("scraped_at", TS), ("source_updated", S), ("hospital_code", S),
    ("hospital_name", S), ("region", S), ("wait_hours", L), ("wait_minutes", L), ("wait_total_minutes", L),
    ("network", S), ("city", S), ("region_name", S))

ED_PAGES = _struct(("page_id", L), ("network", S), ("url", S), ("scraped_at", TS), ("html", S))

AGE_CASE_COUNTS = _struct(("phu_id", S), ("phu_name", S), ("reported_date", DT), ("age_group", S), ("gender", S),
                          ("case_count", L), ("cumulative_cases", L))

LAB_TESTS = _struct(("test_date", DT), ("phu_name", S), ("total_tests", L), ("positive_tests", L))

INGESTION_LOG = _struct(
    ("id", L), ("run_id", S), ("started_at", TS), ("completed_at", TS), ("dataset_name", S),
    ("records_fetched", L), ("records_inserted", L), ("status", S), ("error_message", S), ("api_url", S))

ED_EPISODES = _struct(("hospital_name", S), ("started_at", TS), ("last_critical_at", TS), ("ended_at", TS), ("readings", L),
                      ("peak_wait", L))

CATALOG_RESPONSES = _struct(("response_id", L), ("endpoint", S), ("request", S), ("fetched_at", TS), ("body", S))

LANDED = {
    "school_case_records": SCHOOL_CASE_RECORDS,
    "outbreak_records": OUTBREAK_RECORDS,
    "wastewater_feed": WASTEWATER_FEED,
    "wastewater_drops": WASTEWATER_DROPS,
    "ed_targets": ED_TARGETS,
    "ed_readings": ED_READINGS,
    "ed_pages": ED_PAGES,
    "age_case_counts": AGE_CASE_COUNTS,
    "lab_tests": LAB_TESTS,
    "ingestion_runs": INGESTION_LOG,
    "catalog_responses": CATALOG_RESPONSES,
}
