"""CSV files whose headers differ load by column name."""

from pulseframe.plans import ingest
from pulseframe.plans.wastewater_files import load_wastewater_files
from pulseframe.store import TableStore


def test_headers_in_any_order(spark, tmp_path):
    # Made-up weekly files.
    first, second = tmp_path / "first", tmp_path / "second"
    first.mkdir()
    second.mkdir()
    (first / "a.csv").write_text('site,Location,w_avg,measureid,EpiWeek,EpiYear,notes\nS1,"P, north",1.5,rsv,3,2024,x\nS1,"P, north",1.5,rsv,3,2024,x\n')
    (first / "b.csv").write_text("Location,EpiYear,EpiWeek,measureid,country,province\nQ,2024,2,fluA,,Ontario\n")
    (first / "empty.csv").write_text("")
    (first / "broken.csv").write_text("a,b\n1,2\n")
    (second / "c.csv").write_text("measureid,Location,EpiYear,EpiWeek\nrsv,P,2024,3\nrsv,P,2024,4\n")
    store = TableStore(spark, str(tmp_path / "store"))
    result = load_wastewater_files(spark, str(first), store)
    assert (result.status, result.records_fetched, result.records_inserted) == ("SUCCESS", 3, 3)
    assert load_wastewater_files(spark, str(first), store).records_inserted == 0
    assert load_wastewater_files(spark, str(second), store).records_inserted == 1
    rows = store.read(ingest.RAW_WASTEWATER).collect()
    assert sorted((r.source_file, r.location, r.site, r.country, r.epi_week, r.viral_load_avg) for r in rows if r.country) == [
        ("a.csv", "P, north", "S1", "Canada", 3, 1.5), ("a.csv", "P, north", "S1", "Canada", 3, 1.5), ("c.csv", "P", None, "Canada", 4, None)]
    assert [(r.location, r.province) for r in rows if not r.country] == [("Q", "Ontario")]
    assert len({r.id for r in rows}) == 4
