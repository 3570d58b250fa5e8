"""Time-weighted summaries checked by hand and against a brute-force computation."""

import random
from datetime import datetime, timedelta, timezone

from plantkit.operators.timeseries import time_weighted_summary

SCHEMA = "reading_id long, tag string, ts timestamp, value double, quality string, received_at timestamp"
UTC = timezone.utc


def _t(minutes, seconds=0):
    return datetime(2024, 7, 1, tzinfo=UTC) + timedelta(minutes=minutes, seconds=seconds)


def test_worked_example(spark):
    rows = [(1, "a", _t(0), 10.0, "Good", _t(0)), (2, "a", _t(8), 20.0, "Good", _t(8)), (3, "a", _t(15), 5.0, "Good", _t(15))]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["bucket_start"].minute: r for r in time_weighted_summary(df, _t(0), _t(20)).collect()}
    assert abs(got[0]["average"] - 12.0) < 1e-9 and got[0]["minimum"] == 10.0 and got[0]["maximum"] == 20.0
    assert abs(got[10]["average"] - 12.5) < 1e-9 and got[10]["minimum"] == 5.0 and got[10]["maximum"] == 20.0


def _brute(rows, start, end, every):
    best = {}
    for rid, tag, ts, value, _q, rec in rows:
        if value is None or value != value or ts >= end:
            continue
        key = (tag, ts)
        if key not in best or (rec, rid) > best[key][0]:
            best[key] = ((rec, rid), value)
    by_tag = {}
    for (tag, ts), (_, v) in best.items():
        by_tag.setdefault(tag, []).append((ts, v))
    out = {}
    for tag, samples in by_tag.items():
        samples.sort()
        for i, (ts, v) in enumerate(samples):
            a = max(ts, start)
            b = min(samples[i + 1][0] if i + 1 < len(samples) else end, end)
            k = int((a - start) / every) if b > a else None
            while b > a and k is not None:
                lo = start + k * every
                hi = lo + every
                if lo >= b:
                    break
                ov = (min(b, hi) - max(a, lo)) / timedelta(microseconds=1)
                if ov > 0:
                    s = out.setdefault((tag, lo), [0.0, 0.0, v, v])
                    s[0] += v * ov
                    s[1] += ov
                    s[2] = min(s[2], v)
                    s[3] = max(s[3], v)
                k += 1
    return {k: (min(max(s[0] / s[1], s[2]), s[3]), s[2], s[3]) for k, s in out.items()}


def test_matches_brute_force_with_dirty_rows(spark):
    rng = random.Random(7)
    start, end, every = _t(0), _t(120), timedelta(minutes=10)
    rows, rid = [], 0
    for tag, n in (("hot", 400), ("cold", 15), ("early", 3)):
        for _ in range(n):
            rid += 1
            offset = rng.uniform(-30, 125) if tag != "early" else rng.uniform(-60, -1)
            ts = _t(0) + timedelta(minutes=offset)
            ts = ts.replace(microsecond=rng.choice([0, 500000, ts.microsecond]))
            value = rng.choice([rng.uniform(-5, 50), None, float("nan")]) if rng.random() < 0.1 else rng.uniform(-5, 50)
            rec = ts + timedelta(hours=rng.choice([0, 1, 30]))
            rows.append((rid, tag, ts, value, "Good", rec))
            if rng.random() < 0.05:
                rows.append((rid, tag, ts, value, "Good", rec))  # exact repeat
            if rng.random() < 0.05:
                rid += 1
                rows.append((rid, tag, ts, rng.uniform(0, 9), "Good", rec + timedelta(minutes=5)))  # correction
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {
        (r["tag"], r["bucket_start"].replace(tzinfo=UTC)): (r["average"], r["minimum"], r["maximum"])
        for r in time_weighted_summary(df, start, end).collect()
    }
    expected = _brute(rows, start, end, every)
    assert set(got) == set(expected)
    for key, (avg, lo, hi) in expected.items():
        g = got[key]
        assert abs(g[0] - avg) < 1e-6 and g[1] == lo and g[2] == hi, key
        assert g[1] <= g[0] <= g[2]
