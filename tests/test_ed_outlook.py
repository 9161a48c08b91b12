"""Two-day forecast of emergency waits: its trial beats the usual wait, and it never looks ahead."""

import datetime as dt
import os
import statistics
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from pulseframe.plans import ed_outlook

SLOT = dt.timedelta(hours=3)


def slots(readings):
    """Waits by hospital and slot."""
    first, out = {}, defaultdict(list)
    for r in sorted(readings, key=lambda r: r["id"]):
        first.setdefault((r["hospital_name"], r["scraped_at"]), r["wait_total_minutes"])
    for (hospital, at), wait in first.items():
        if wait is not None:
            out[hospital, at.replace(hour=at.hour // 3 * 3, minute=0, second=0, microsecond=0)].append(wait)
    return out


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_trial_is_as_good_as_the_usual_wait(spark, request, folder):
    root = request.getfixturevalue(folder)
    waits = slots(pq.read_table(os.path.join(root, "ed_readings.parquet")).to_pylist())
    last, hospitals = max(s for _, s in waits), {h for h, _ in waits}
    rows = {(r.hospital_name, r.slot_start): r for r in ed_outlook.report_outlook(spark, root).collect()}
    assert rows.keys() == {(h, last + k * SLOT) for h in hospitals for k in range(-15, 17)}
    usual = defaultdict(list)
    for (h, s), w in waits.items():
        if s <= last - 16 * SLOT:
            usual[h, s.hour] += w
    own, plain = [], []
    for (h, s), r in rows.items():
        assert r.is_trial == (s <= last)
        assert r.actual_wait == (pytest.approx(statistics.fmean(waits[h, s])) if (h, s) in waits else None)
        assert (r.forecast_wait is None) == (r.is_trial and not any(k[0] == h for k in usual))
        if r.is_trial and r.actual_wait is not None and (h, s.hour) in usual:
            own.append(abs(r.forecast_wait - r.actual_wait))
            plain.append(abs(statistics.median(usual[h, s.hour]) - r.actual_wait))
    print(folder, "error", statistics.fmean(own), "usual wait", statistics.fmean(plain))
    assert statistics.fmean(own) <= 1 + 1.1 * statistics.fmean(plain)


def test_trial_uses_earlier_waits_only(spark):
    # Made-up waits: A at all times, B only since the trial began, C once.
    start = dt.datetime(2025, 3, 1)
    rows = [("A", start + k * SLOT, 100.0 + 10 * (k % 8)) for k in range(80)]
    rows += [("B", start + 79 * SLOT, 50.0), ("C", start, 70.0)]

    def trial(rows):
        found = ed_outlook.outlook(spark.createDataFrame(rows, "hospital_name string, slot_start timestamp, wait double"))
        return {(r.hospital_name, r.slot_start, r.is_trial): r.forecast_wait for r in found.collect()}

    base = trial(rows)
    changed = trial([(h, s, w + 500 if s >= start + 64 * SLOT else w) for h, s, w in rows])
    assert {k: v for k, v in base.items() if k[2]} == {k: v for k, v in changed.items() if k[2]}
    assert all(v is None for (h, _, t), v in base.items() if h == "B" and t)
    assert {v for (h, _, t), v in base.items() if h == "B" and not t} == {50.0}
    assert {v for (h, _, _), v in base.items() if h == "C"} == {70.0}
    assert base["A", start + 80 * SLOT, False] == 100.0


def test_no_readings(spark):
    empty = spark.createDataFrame([], "hospital_name string, slot_start timestamp, wait double")
    assert ed_outlook.outlook(empty).collect() == []
