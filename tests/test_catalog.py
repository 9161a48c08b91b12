import datetime as dt
import json

from pyspark.sql import functions as F

from pulseframe.sources import catalog

SCHEMA = "response_id bigint, endpoint string, request string, fetched_at timestamp, body string"
T = dt.datetime(2025, 1, 1)


def page(rid, resource, limit, offset, total, records, success=True):
    body = {"success": success, "result": {"total": total, "records": records}} if success else {
        "success": False, "error": {"message": "Access denied"}}
    return (rid, "datastore_search", f"resource_id={resource}&limit={limit}&offset={offset}", T, json.dumps(body))


def test_paging_end_rules_and_failed_resources(spark):
    # Made-up responses: a resource ending at total with a stray later page, one ending at an empty page,
    # one with a failed page, one with a body that is not JSON.
    rows = [
        page(1, "a", 2, 0, 3, [{"x": "1"}, {"x": None}]), page(2, "a", 2, 2, 3, [{"x": "3", "y": 4}]),
        page(3, "a", 2, 4, 3, [{"x": "ignored"}]),
        page(4, "b", 2, 0, 10, [{"x": "1"}]), page(5, "b", 2, 2, 10, []), page(6, "b", 2, 4, 10, [{"x": "late"}]),
        page(7, "c", 2, 0, 4, [{"x": "1"}]), page(8, "c", 2, 2, 4, [], success=False),
        (9, "datastore_search", "resource_id=d&limit=2&offset=0", T, "{not json"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.resource_id, r.position, dict(r.record)) for r in catalog.flatten_datastore(df).collect())
    assert got == [("a", 0, {"x": "1"}), ("a", 1, {"x": None}), ("a", 2, {"x": "3", "y": "4"}),
                   ("b", 0, {"x": "1"})]
    failed = {r.resource_id: r.error_message for r in catalog.failed_resources(df).collect()}
    assert failed == {"c": "Access denied", "d": "response is not valid JSON"}


def test_one_long_listing_spreads_over_all_tasks(spark):
    # Made-up pages of one resource; the last is short of nothing and one stray page follows.
    rows = [page(k, "long", 2, 2 * k, 4000, [{"x": str(2 * k)}, {"x": str(2 * k + 1)}]) for k in range(2001)]
    rows += [page(5000, "refused", 2, 0, 9, [{"x": "1"}]), (5001, "datastore_search", "resource_id=refused&limit=2&offset=2", T, json.dumps(
        {"success": False, "result": {"total": 9, "records": [{"x": "2"}]}})), page(5002, "refused", 2, 4, 9, [{"x": "3"}])]
    got = catalog.flatten_datastore(spark.createDataFrame(rows, SCHEMA).repartition(8)).withColumn("task", F.spark_partition_id())
    assert sorted((r.resource_id, r.position, r.record["x"]) for r in got.collect()) == [("long", k, str(k)) for k in range(4000)]
    assert got.select("task").distinct().count() == 8


def test_resolve_resources_prefers_first_csv_then_json(spark):
    def show(rid, resources, success=True):
        return (rid, "package_show", f"id={rid}", T,
                json.dumps({"success": success, "result": {"name": f"d{rid}", "resources": resources}}))

    df = spark.createDataFrame([
        show(1, [{"id": "j", "format": "json"}, {"id": "c", "format": "Csv"}, {"id": "c2", "format": "CSV"}]),
        show(2, [{"id": "j", "format": "JSON"}, {"id": "p", "format": "PDF"}]),
        show(3, [{"id": "p", "format": "PDF"}]), show(4, []), show(5, [{"id": "x", "format": "csv"}], False),
        (6, "package_show", "id=6", T, "oops"),
    ], SCHEMA)
    got = sorted(tuple(r) for r in catalog.resolve_resources(df).collect())
    assert got == [(1, "d1", "c", "Csv"), (2, "d2", "j", "JSON"), (3, "d3", None, None), (4, "d4", None, None)]


def test_dataset_load_takes_the_latest_listing_and_reports_failures(spark):
    import tempfile

    from pulseframe.plans import catalog_loads, ingest
    from pulseframe.store import TableStore

    def show(rid, name, resource, day):
        return (rid, "package_show", f"id={name}", dt.datetime(2025, 1, day), json.dumps(
            {"success": True, "result": {"name": name, "resources": [{"id": resource, "format": "CSV"}]}}))

    # Made-up responses: one dataset moved to another resource, one has a failed page, one has no page.
    case = {"_id": 7, "school": "Elm", "reported_date": "2021-10-05", "confirmed_student_cases": "2", "confirmed_staff_cases": 1}
    df = spark.createDataFrame([
        show(1, "cases", "old", 1), show(2, "cases", "new", 2), show(3, "broken", "bad", 1), show(4, "bare", "none", 1),
        page(5, "old", 5, 0, 1, [{"_id": 1, "school": "Oak"}]), page(6, "new", 5, 0, 2, [case, case]),
        page(7, "bad", 5, 0, 2, [], success=False)], SCHEMA)
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    for dataset, reason in [("broken", "Access denied"), ("bare", "no landed page"), ("unknown", "no successful listing")]:
        result = catalog_loads.load_dataset(spark, df, store, dataset)
        assert result.status == "FAILED" and reason in result.error_message
    assert catalog_loads.load_dataset(spark, df, store, "cases").records_inserted == 2
    rows = store.read(ingest.RAW_SCHOOL_CASES).collect()
    assert {(r.record_id, r.school_name, r.school_id, r.confirmed_cases, r.municipality, r.source_file) for r in rows} == {
        (7, "Elm", "", 3, None, "new")}
    assert len({r.id for r in rows}) == 2
    assert catalog_loads.load_dataset(spark, df, store, "cases").status == "SKIPPED"
    assert store.read(ingest.LOG).count() == 5
