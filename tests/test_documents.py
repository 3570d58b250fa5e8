"""Table documents keep their columns and rows, take new rows at the end, and read back exactly; all made up here."""

import json
from datetime import datetime

import pytest

from plantkit.sources.documents import append_rows, table_rows

SCHEMA = "name string, unit int, since timestamp_ntz, price double"
STORED = [
    ("a", '{"Columns": {"price": "Double", "n": [1, 2]}, "Rows": [{"name": "x \\"1\\"\\n", "unit": 2, "price": 0.1}]}'),
    ("b", '{"Columns": {"k": 1}}'),
    ("c", '{"Columns": {}, "Rows": []}'),
    (None, '{"Columns": null, "Rows": [{"name": null, "since": "2024-03-10T02:30:00Z"}]}'),
]
NEW = [
    ("b", '{"name": "é", "unit": null, "since": "2025-01-05T00:00:00", "price": 1e-7}'),
    ("d", '{"name": "new"}'),
    (None, '{"name": "no key"}'),
    ("d", '{"name": "new"}'),
]


def test_append_and_read_back(spark):
    documents = spark.createDataFrame(STORED, "plant string, document string")
    assert sorted(map(tuple, table_rows(documents, SCHEMA).collect()), key=str) == [
        ('x "1"\n', 2, None, 0.1),
        (None, None, datetime(2024, 3, 10, 2, 30), None),
    ]
    updated = append_rows(documents, spark.createDataFrame(NEW, "plant string, line string"), "plant")
    found = {r["plant"]: json.loads(r["document"]) for r in updated.collect()}
    stored = {k: json.loads(d) for k, d in STORED}
    assert len(found) == updated.count() == 5
    assert found["a"] == stored["a"] and found["c"] == stored["c"]
    assert found["b"] == {"Columns": {"k": 1}, "Rows": [json.loads(NEW[0][1])]}
    assert found["d"] == {"Columns": {}, "Rows": [{"name": "new"}] * 2}
    assert [r["name"] for r in found[None]["Rows"]] == [None, "no key"]
    rows = [tuple(r) for r in table_rows(updated, SCHEMA).collect()]
    assert len(rows) == 6 and ("é", None, datetime(2025, 1, 5), 1e-7) in rows


def test_empty_and_broken_documents(spark):
    none = spark.createDataFrame([], "plant string, document string")
    lines = spark.createDataFrame(NEW, "plant string, line string")
    assert table_rows(none, SCHEMA).count() == 0
    assert append_rows(none, lines, "plant").count() == 3
    assert append_rows(none, lines.limit(0), "plant").count() == 0
    with pytest.raises(Exception, match="MALFORMED_RECORD|Malformed"):
        table_rows(spark.createDataFrame([("a", '{"Rows": [{"na')], "plant string, document string"), SCHEMA).collect()
