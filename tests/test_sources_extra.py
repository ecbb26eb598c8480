"""Typed staff files and table-source descriptions."""
from specflow.sources.text import read_staff_files


def test_read_staff_files(spark, tmp_path):
    (tmp_path / "staff.csv").write_text("1,Ann,30\n\\N,,x\nid,name,age\n")
    rows = sorted(tuple(r) for r in read_staff_files(spark, str(tmp_path)).collect())
    assert rows == [("staff.csv", 1, 1, "Ann", 30), ("staff.csv", 2, None, None, None), ("staff.csv", 3, None, "name", None)]
