"""The readings stream against the batch rollup, with late samples, repeats and a restart."""

import os
from datetime import datetime, timezone

from plantkit.plans.telemetry import ROLLUP_END, ROLLUP_START, rollup
from plantkit.streaming.telemetry import READING_SCHEMA, carried_values, read_rollup, run_streaming_rollup
from tests.helpers import spark_rows


def _at(month, day, hour=0, minute=0):
    return datetime(2024, month, day, hour, minute, tzinfo=timezone.utc)


def _row(number, tag, ts, value):
    return (number, tag, ts, value, "Good", _at(12, 1, 0, number))


# Made-up readings: the second file brings a late one, the third a replacement and a repeated row.
FILES = [
    [
        _row(1, "a", _at(6, 3), 1.0),
        _row(2, "a", _at(7, 5, 10, 3), 2.0),
        _row(3, "a", _at(7, 9, 0, 0), 3.0),
        _row(4, "a", _at(9, 30, 23, 55), 4.0),
        _row(5, "b", _at(8, 31, 23, 59), 5.0),
        _row(6, "unlisted", _at(8, 1), 6.0),
        _row(7, "b", _at(8, 2), float("nan")),
        _row(8, "b", _at(10, 2), 8.0),
    ],
    [_row(9, "a", _at(7, 6, 12, 5), 9.0), _row(10, "a", _at(7, 6, 12, 7), None)],
    [_row(11, "b", _at(8, 31, 23, 59), 11.0), _row(1, "a", _at(6, 3), 1.0), _row(12, "b", _at(5, 1), 12.0)],
]


def _changed(folder):
    return {
        os.path.relpath(os.path.join(at, name), folder): os.stat(os.path.join(at, name)).st_mtime_ns
        for at, _, names in os.walk(folder)
        for name in names
        if name.endswith(".parquet")
    }


def test_stream_equals_batch_after_every_file(spark, scratch_dir):
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    catalog = spark.createDataFrame([("a",), ("b",), ("b",)], "tag string")
    landed, before = [], {}
    for number, rows in enumerate(FILES):
        spark.createDataFrame(rows, READING_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        landed += rows
        # Each run stops after what has landed and the next one resumes from its checkpoint.
        run_streaming_rollup(spark, source, catalog, out, f"{scratch_dir}/checkpoint").awaitTermination()
        readings = spark.createDataFrame(landed, READING_SCHEMA)
        expected = rollup(readings, catalog, ROLLUP_START, ROLLUP_END, 10)
        got = read_rollup(spark, out)
        assert got.count() == expected.count()
        assert got.exceptAll(expected.select(got.columns)).count() == 0
        after = _changed(out)
        if number == 1:
            touched = {name for name, at in after.items() if before.get(name) != at}
            assert {x.split("/")[1] for x in touched if x.startswith(("sums", "last"))} == {"day=2024-07-06"}
            assert {x.split("/")[2] for x in touched if x.startswith("rollup")} == {"month=7"}
        before = after
    held = carried_values(spark, out, ROLLUP_START)
    assert spark_rows(held) == [("a", 1.0), ("b", 12.0)]
    stored = rollup(readings.where("ts >= '2024-07-01'"), catalog, ROLLUP_START, ROLLUP_END, 10, held)
    assert stored.exceptAll(expected).count() == 0 and stored.count() == expected.count()
