"""Sheets laid out wide: repeated titles, unknown columns and rows without cells; all made up."""

from plantkit.sources.sheets import sheet_to_wide

CELLS = "array<struct<columnId: long, value: string>>"


def test_one_column_per_title(spark):
    columns = spark.createDataFrame(
        [(1, 10, "Name", 0), (1, 11, "Notes", 1), (1, 12, "Notes", 2), (2, 20, "Name", None), (2, 21, "Empty", 1), (3, 30, "Other", 0)],
        "sheet_id long, column_id long, title string, col_index int",
    )
    rows = spark.createDataFrame(
        [
            (1, 100, [(10, "a"), (11, "hidden"), (12, "shown")]),
            (1, 101, [(11, "hidden"), (99, "extra")]),
            (2, 200, [(20, "b"), (10, "of another sheet")]),
            (2, 201, []),
            (2, 202, None),
            (4, 400, [(10, "no catalog")]),
        ],
        f"sheet_id long, row_id long, cells {CELLS}",
    )
    wide = sheet_to_wide(rows, columns)
    assert wide.columns == ["sheet_id", "_row_id", "Column_10", "Column_99", "Empty", "Name", "Notes"]
    got = {r["_row_id"]: tuple(r)[2:] for r in wide.collect()}
    assert got == {
        100: (None, None, None, "a", "shown"),
        101: (None, "extra", None, None, None),
        200: ("of another sheet", None, None, "b", None),
        201: (None,) * 5,
        202: (None,) * 5,
        400: ("no catalog", None, None, None, None),
    }
    assert sheet_to_wide(rows.limit(0), columns).collect() == []
