import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from pulseframe.operators.normalize import conform_readings, normalize_wastewater
from pulseframe.sources.pages import read_landed_pages
from pulseframe.sources.tables import read_table


def test_landed_html_pages(spark):
    # Made-up landed pages in network and scrape-time folders.
    root = tempfile.mkdtemp(prefix="pages-")
    for net, when, body in [("Lakeview Healthcare", "2025-12-17 00:03:32", "<p>ashgrove01 Hour(s) and 02 Minute(s)</p>"),
                            ("Other", "2025-12-17 03:03:32", "<p>café</p>")]:
        folder = os.path.join(root, f"network={net}", f"scraped_at={when.replace(':', '%3A')}")
        os.makedirs(folder)
        with open(os.path.join(folder, "page.html"), "w", encoding="utf-8") as fh:
            fh.write(body)
    rows = {r.network: r for r in read_landed_pages(spark, root).collect()}
    assert rows["Other"].html == "<p>café</p>"
    assert rows["Lakeview Healthcare"].scraped_at == dt.datetime(2025, 12, 17, 0, 3, 32)


def test_reading_defaults(spark):
    df = spark.createDataFrame([(None, "Kel Mere Site", None, None, None, None)],
                               "hospital_code string, hospital_name string, network string, city string, "
                               "region string, source_updated string")
    row = conform_readings(df).first()
    assert (row.hospital_code, row.network, row.city, row.region, row.source_updated) == (
        "kel_mere_site", "Unknown", "", "", "")


def test_spread_keeps_rows_and_columns(spark, small):
    from pulseframe.sources.tables import spread

    scanned = read_table(spark, small, "lab_tests")
    made = spark.createDataFrame([(i, str(i)) for i in range(50)], "a int, b string").coalesce(1)
    for df in (scanned, made):
        out = spread(df)
        assert out.columns == df.columns
        assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
