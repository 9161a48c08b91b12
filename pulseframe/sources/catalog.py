"""Catalogue API responses landed as JSON text: listings, resources, fields and records.

Bodies are parsed with ``from_json`` under explicit schemas; a body that is
not JSON is detected with ``try_parse_json``.  Lists are exploded with their
positions so "first" and "order" are kept without any driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.sources.tables import read_table

_SUCCESS = "success boolean, error struct<message: string>"
PACKAGE_SHOW = f"{_SUCCESS}, result struct<name: string, resources: array<struct<id: string, format: string>>>"
PACKAGE_SEARCH = (f"{_SUCCESS}, result struct<results: array<struct<name: string, title: string, "
                  "resources: array<struct<id: string, format: string, name: string>>>>>")
DATASTORE = (f"{_SUCCESS}, result struct<total: bigint, records: array<map<string, string>>, "
             "fields: array<struct<id: string, type: string>>>")


def _parsed(responses: DataFrame, endpoint: str, schema: str) -> DataFrame:
    rows = responses.filter(F.col("endpoint") == endpoint)
    return rows.withColumn("_ok", F.try_parse_json("body").isNotNull()).withColumn(
        "_b", F.when(F.col("_ok"), F.from_json("body", schema)))


def _successful(responses: DataFrame, endpoint: str, schema: str) -> DataFrame:
    return _parsed(responses, endpoint, schema).filter(F.col("_ok") & F.coalesce(F.col("_b.success"), F.lit(False)))


def _param(request: str, name: str):
    return F.regexp_extract(F.col(request), rf"(?:^|&){name}=([^&]*)", 1)


def resolve_resources(responses: DataFrame) -> DataFrame:
    """Per successful dataset description: the first CSV resource, else the first JSON one.

    Formats compare ignoring case, untrimmed; no match gives NULLs.
    """
    rows = _successful(responses, "package_show", PACKAGE_SHOW)
    resources = F.coalesce(F.col("_b.result.resources"), F.array())
    csv = F.try_element_at(F.filter(resources, lambda r: F.lower(r["format"]) == "csv"), F.lit(1))
    jsn = F.try_element_at(F.filter(resources, lambda r: F.lower(r["format"]) == "json"), F.lit(1))
    chosen = F.coalesce(csv, jsn)
    return rows.select("response_id", F.col("_b.result.name").alias("dataset_name"),
                       chosen["id"].alias("resource_id"), chosen["format"].alias("resource_format"))


def flatten_listing(responses: DataFrame) -> DataFrame:
    """One row per (dataset, resource) of successful searches; a dataset without resources keeps one row."""
    rows = _successful(responses, "package_search", PACKAGE_SEARCH)
    packages = rows.select("response_id", F.posexplode(F.coalesce(F.col("_b.result.results"), F.array()))
                           .alias("package_pos", "pkg"))
    flat = packages.select("response_id", F.col("package_pos").cast("bigint"), "pkg",
                           F.posexplode_outer(F.col("pkg.resources")).alias("resource_pos", "res"))
    has = F.col("resource_pos").isNotNull()
    return flat.select(
        "response_id", "package_pos", F.col("resource_pos").cast("bigint"),
        F.col("pkg.name").alias("dataset_name"), F.coalesce(F.col("pkg.title"), F.lit("")).alias("title"),
        F.col("res.id").alias("resource_id"),
        F.when(has, F.coalesce(F.col("res.format"), F.lit(""))).alias("resource_format"),
        F.when(has, F.coalesce(F.col("res.name"), F.lit(""))).alias("resource_name"))


def flatten_fields(responses: DataFrame) -> DataFrame:
    """Fields declared by each successful data-store page, with their positions."""
    rows = _successful(responses, "datastore_search", DATASTORE)
    return rows.select("response_id", _param("request", "resource_id").alias("resource_id"),
                       F.posexplode(F.coalesce(F.col("_b.result.fields"), F.array())).alias("field_pos", "f")
                       ).select("response_id", "resource_id", F.col("field_pos").cast("bigint"),
                                F.col("f.id").alias("field_id"), F.col("f.type").alias("field_type"))


def _data_pages(responses: DataFrame) -> DataFrame:
    """Landed data-store pages, unparsed, with their place in the listing of their resource."""
    return responses.filter(F.col("endpoint") == "datastore_search").select(
        "response_id", "fetched_at", "endpoint", "request", "body", _param("request", "resource_id").alias("resource_id"),
        F.struct(_param("request", "offset").try_cast("bigint").alias("offset"), "response_id").alias("place"))


def _listings(pages: DataFrame) -> DataFrame:
    """Per resource the ``last`` page taken, its ``failure`` if a taken page failed, else NULL.

    Pages run by offset up to and including the first that is empty or
    reaches the total.  Only sizes are compared, and a minimum per resource
    is combined before any shuffle, so a resource may have any number of pages.
    """
    rows = _parsed(pages, "datastore_search", DATASTORE).select(
        "resource_id", "place", (~F.col("_ok") | ~F.coalesce(F.col("_b.success"), F.lit(False))).alias("failed"),
        F.coalesce("_b.error.message", F.lit("response is not valid JSON")).alias("error"),
        ((F.coalesce(F.size("_b.result.records"), F.lit(0)) <= 0) | (F.try_add(
            F.col("place.offset"), _param("request", "limit").try_cast("bigint")) >= F.col("_b.result.total"))).alias("ends"))
    # A failure refuses the whole resource, so nothing after it matters either.
    found = rows.groupBy("resource_id").agg(F.min(F.when(F.col("ends") | F.col("failed"), F.struct("place", "failed", "error"))).alias("end"))
    return found.select("resource_id", F.col("end.place").alias("last"), F.when(F.col("end.failed"), F.col("end.error")).alias("failure"))


def resource_records(responses: DataFrame) -> DataFrame:
    """Records as in ``flatten_datastore``, with their page's fetch time and their place in it."""
    pages = _data_pages(responses)
    good = _listings(pages).filter("failure is null").select(F.col("resource_id").alias("_resource"), "last")
    taken = pages.join(good, F.col("resource_id") == F.col("_resource")).filter("last is null or place <= last")
    return _parsed(taken, "datastore_search", DATASTORE).select(
        "resource_id", "response_id", "fetched_at", F.col("place.offset").alias("offset"),
        F.posexplode(F.coalesce("_b.result.records", F.array())).alias("index", "record"))


def flatten_datastore(responses: DataFrame) -> DataFrame:
    """One row per record of the taken pages of every resource with no failed page.

    ``position`` is the page offset plus the record's index in its page;
    ``record`` maps each field to its text, a JSON null kept as a NULL value.
    """
    return resource_records(responses).select(
        "resource_id", F.try_add(F.col("offset"), F.col("index")).alias("position"), "record")


def failed_resources(responses: DataFrame) -> DataFrame:
    """Resources whose taken pages include a failure, with its error message."""
    return _listings(_data_pages(responses)).filter("failure is not null").select("resource_id", F.col("failure").alias("error_message"))


def dataset_resource(responses: DataFrame, dataset: str) -> str:
    """The resource of ``dataset`` in its latest listing, once its pages have landed without a failure.

    Raises LookupError when there is no listing, resource or page, or when a page failed.
    """
    listing = resolve_resources(responses).filter(F.col("dataset_name") == dataset).join(
        responses.select("response_id", "fetched_at"), "response_id").orderBy(F.desc("fetched_at"), F.desc("response_id")).first()
    if listing is None or listing["resource_id"] is None:
        raise LookupError(f"{dataset}: " + ("no successful listing" if listing is None else "no CSV or JSON resource"))
    resource = listing["resource_id"]
    own = responses.filter((F.col("endpoint") == "datastore_search") & (_param("request", "resource_id") == resource))
    if own.isEmpty():
        raise LookupError(f"{dataset}: no landed page of resource {resource}")
    failed = failed_resources(own).first()
    if failed is not None:
        raise LookupError(f"{dataset}: resource {resource} failed: {failed['error_message']}")
    return resource


def report_resolve_resources(spark: SparkSession, root: str) -> DataFrame:
    return resolve_resources(read_table(spark, root, "catalog_responses"))


def report_flatten_listing(spark: SparkSession, root: str) -> DataFrame:
    return flatten_listing(read_table(spark, root, "catalog_responses"))


def report_flatten_fields(spark: SparkSession, root: str) -> DataFrame:
    return flatten_fields(read_table(spark, root, "catalog_responses"))


def report_flatten_datastore(spark: SparkSession, root: str) -> DataFrame:
    return flatten_datastore(read_table(spark, root, "catalog_responses"))
