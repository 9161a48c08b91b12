"""Load catalogue datasets end to end: from the dataset's listing over its landed pages to the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pulseframe import schemas
from pulseframe.operators.normalize import SCHOOL_CASE_COLUMNS
from pulseframe.plans import ingest
from pulseframe.session import scratch_dir
from pulseframe.sources import catalog
from pulseframe.sources.tables import read_table
from pulseframe.store import TableStore

SCHOOL_CASES = "school-case-reports"
OUTBREAKS = "outbreaks-in-group-settings"


def landed_records(responses: DataFrame, resource: str, schema: StructType) -> DataFrame:
    """Records of ``resource`` as a landed table: text fields by name, NULL where a record lacks one."""
    rows = catalog.resource_records(responses).filter(F.col("resource_id") == resource)
    number = F.try_element_at("record", F.lit("_id")).try_cast("bigint")
    own = {"record_id": number, "_id": number, "resource_id": F.col("resource_id"), "fetched_at": F.col("fetched_at"),
           "school_id": F.when(F.map_contains_key("record", "school_id"), F.try_element_at("record", F.lit("school_id"))).otherwise("")}
    fields = [own.get(f.name, F.try_element_at("record", F.lit(f.name))).alias(f.name) for f in schema
              if f.name in own or isinstance(f.dataType, StringType)]
    return rows.select(*fields, F.xxhash64("response_id", "index").alias("_row_key"))


def load_dataset(spark: SparkSession, responses: DataFrame, store: TableStore, dataset: str, outbreaks: bool = False) -> ingest.LoadResult:
    """Append a dataset's records to its raw table, unless that has rows; one log row either way.

    A dataset without a listing, resource or landed page, or with a failed
    page, gives a FAILED run that carries the reason.
    """
    started = ingest.utc_now()
    try:
        resource = catalog.dataset_resource(responses, dataset)
    except LookupError as exc:
        result = ingest.LoadResult(ingest.RAW_OUTBREAKS if outbreaks else ingest.RAW_SCHOOL_CASES, "FAILED", 0, 0, str(exc))
        ingest.log_run(spark, store, result, started, dataset)
        return result
    if outbreaks:
        return ingest.ingest_outbreaks(spark, landed_records(responses, resource, schemas.OUTBREAK_RECORDS), store, api_url=dataset)
    return ingest.ingest_school_cases(spark, landed_records(responses, resource, schemas.SCHOOL_CASE_RECORDS), store, api_url=dataset)


def run_load_datasets(spark: SparkSession, root: str, dataset: str = SCHOOL_CASES) -> DataFrame:
    """Load school cases and outbreaks into a new store; returns the school cases."""
    responses = read_table(spark, root, "catalog_responses")
    store = TableStore(spark, scratch_dir(spark, "store"))
    result = load_dataset(spark, responses, store, dataset)
    load_dataset(spark, responses, store, OUTBREAKS, outbreaks=True)
    return ingest.written_rows(spark, result, SCHOOL_CASE_COLUMNS)
