"""Staff lines: delimited parsing rules, quarantine rules and line reading."""

from specflow.plans.staff import reload_staff_table
from specflow.sinks.tables import ensure_database
from specflow.sources.text import count_lines, is_good_staff_line, parse_staff, read_lines

# Made-up staff lines covering the parsing rules.
LINES = [
    ("1,Ann,30", (1, "Ann", 30), True),
    ("2,Bo,x", (2, "Bo", None), False),
    ("3,Cy", (3, "Cy", None), False),
    ("4,Di,41,extra", (4, "Di", 41), False),
    ("5,\\N,20", (5, None, 20), False),
    ('6,"E,F",22', (6, '"E', None), False),
    ("7,,33", (7, None, 33), False),
    ("id,name,age", (None, "name", None), False),
    (" 8 , Hal , 9 ", (None, " Hal ", None), False),
    ("+9,Ivy,-1", (9, "Ivy", -1), True),
    ("99999999999,Big,1", (None, "Big", 1), False),
    ("", None, False),
]


def lines_frame(spark):
    rows = [("f.csv", i + 1, value) for i, (value, _, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_parse_rules(spark):
    parsed = parse_staff(lines_frame(spark), keep=("line_no",)).orderBy("line_no").collect()
    assert [(r.id, r.name, r.age) for r in parsed] == [expected for _, expected, _ in LINES if expected is not None]


def test_good_lines(spark):
    flags = lines_frame(spark).orderBy("line_no").select(is_good_staff_line("value").alias("ok")).collect()
    assert [r.ok for r in flags] == [good for _, _, good in LINES]


def test_reload_is_repeatable(spark):
    table = f"{ensure_database(spark, 'staff_case')}.H_EMPLOYEE"
    first = sorted(map(tuple, reload_staff_table(spark, lines_frame(spark), table).collect()), key=str)
    second = sorted(map(tuple, reload_staff_table(spark, lines_frame(spark), table).collect()), key=str)
    assert first == second and len(first) == len(LINES) - 1


def test_read_lines_numbers_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,Ann,30\n\nid,name,age\n2,Bo,4\n")
    (tmp_path / "b.csv").write_text("3,Cy,5")
    lines = read_lines(spark, str(tmp_path))
    rows = sorted((r.file_name, r.line_no, r.value) for r in lines.collect())
    assert rows == [("a.csv", 1, "1,Ann,30"), ("a.csv", 2, ""), ("a.csv", 3, "id,name,age"), ("a.csv", 4, "2,Bo,4"),
                    ("b.csv", 1, "3,Cy,5")]
    assert {(r.file_name, r.n_lines) for r in count_lines(lines).collect()} == {("a.csv", 4), ("b.csv", 1)}
