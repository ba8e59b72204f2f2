"""CSV files read in ranges, and damaged deliveries. All cells are made up for the test."""

from __future__ import annotations

import csv

import pyarrow as pa
import pytest

from estatepulse.sources.csv_files import _records_of_ranges, check_deliveries, read_csv

HEADER = ["property_id", "property_name", "city"]
CELLS = ["plain", "", 'say "hi"', "a,b", "two\nlines", "three\r\n\nlines", '"', "Zoë ", ' ,"\n', "x" * 150 + "\n" * 30]


@pytest.fixture
def small_ranges(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "90")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_ranges_give_every_row_as_written(spark, tmp_path, small_ranges, end):
    rows = [[f"P{i}", CELLS[i % len(CELLS)], CELLS[i * 7 // 3 % len(CELLS)]] for i in range(60)]
    with open(tmp_path / "properties.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=end).writerows([HEADER, *rows])
    found = read_csv(spark, str(tmp_path / "properties.csv"))
    assert found.columns == HEADER
    assert sorted([cell or "" for cell in row] for row in found.collect()) == sorted(rows)
    assert check_deliveries(spark, str(tmp_path)).first().row_count == 60


def test_faults_are_named(spark, tmp_path, small_ranges):
    head = "property_id,property_name,city\n"
    many = "".join(f'P{i},"a\nb ""c"", d",Porto\n' for i in range(20))
    files = {
        "properties-good.csv": (head + many, ("ok", [], 20)),
        "properties-open.csv": (head + many + 'P,x,"Porto\n', ("unreadable", [], None)),
        "properties-open-early.csv": (head + 'P,"x,Porto\n' + many, ("unreadable", [], None)),
        "properties-surplus.csv": (head + "P,x,Porto,more\n" + many, ("unreadable", [], None)),
        "properties-short.csv": (head + "P,x\n\n", ("ok", [], 1)),
        "properties-other.csv": ("city,id,Property_name\n" + many, ("missing_columns", ["property_id", "property_name"], None)),
        "properties-header.csv": (head, ("empty", [], None)),
        "properties-nothing.csv": ("", ("empty", [], None)),
        "properties-more columns.csv": ("extra," + head + "1,2,3,4", ("ok", [], 1)),
        "notes.txt": ("not a delivery", None),
    }
    for name, (text, _) in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    got = {r.file_name: (r.status, r.missing_columns, r.row_count) for r in check_deliveries(spark, str(tmp_path)).collect()}
    assert got == {name: want for name, (_, want) in files.items() if want}


def test_the_task_that_reads_a_range_joins_its_lines():
    texts = ["a", 'b,"c', "d", 'e"', '"f"', 'g,"h', "i"]
    rows = [{"file": f, "range": 0, "line": t, "is_odd": t.count('"') % 2 == 1, "begins_open": f == "y"} for f in "xy" for t in texts]
    wanted = [("x", 1, "a", False), ("x", 2, 'b,"c\nd\ne"', False), ("x", 3, '"f"', False), ("x", 4, 'g,"h\ni', True)]
    wanted += [("y", 0, 'a\nb,"c', True), ("y", 1, "d", False), ("y", 2, 'e"\n"f"\ng,"h', False), ("y", 3, "i", False)]
    for size in range(1, len(rows) + 1):
        batches = pa.Table.from_pylist(rows).to_batches(max_chunksize=size)
        found = [(r["file"], r["number"], r["text"], r["is_odd"]) for b in _records_of_ranges(iter(batches)) for r in b.to_pylist()]
        assert sorted(found) == wanted
