"""Property checks of the parsers against small pure-Python versions on random inputs."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from specflow.functions.datetimes import api_instant
from specflow.sources.text import is_good_staff_line, parse_staff

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def python_integer(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if INT_MIN <= value <= INT_MAX else None


def python_staff(line):
    fields = line.split(",") + [None, None, None]
    name = fields[1]
    return python_integer(fields[0]), (None if name in (None, "", "\\N") else name), python_integer(fields[2])


def python_good(line):
    fields = line.split(",")
    parsed = python_staff(line)
    return len(fields) == 3 and parsed[0] is not None and parsed[1] is not None and parsed[2] is not None


staff_piece = st.sampled_from(["1", "42", "-7", "+3", "0042", "99999999999", "2147483647", "-2147483648", "2147483648", "Ann",
                               "", " ", " 5", "\\N", '"E', 'F"', "Zoë", "x1"])
staff_line = st.lists(staff_piece, min_size=1, max_size=5).map(",".join)


@settings(max_examples=1, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(staff_line, min_size=200, max_size=200))
def test_staff_parsing_matches_python(spark, lines):
    rows = [("f", i, line) for i, line in enumerate(lines)]
    frame = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    got = {r.line_no: (r.id, r.name, r.age) for r in parse_staff(frame, keep=("line_no",)).collect()}
    assert got == {i: python_staff(line) for i, line in enumerate(lines) if line != ""}
    good = {r.line_no: r.ok for r in frame.select("line_no", is_good_staff_line(frame.value).alias("ok")).collect()}
    assert good == {i: python_good(line) for i, line in enumerate(lines)}


offsets = st.sampled_from(["+0000", "+0200", "-0800", "+0530", "-0500", "+1400", "-1200", "Z", "+05:30"])
moments = st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2100, 1, 1))


@settings(max_examples=1, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(moments, offsets), min_size=200, max_size=200))
def test_instants_match_python(spark, values):
    def render(moment, zone):
        return moment.strftime("%Y-%m-%dT%H:%M:%S.") + f"{moment.microsecond // 1000:03d}" + zone

    def expected(moment, zone):
        local = moment.replace(microsecond=moment.microsecond // 1000 * 1000)
        if zone == "Z":
            return local
        sign = -1 if zone[0] == "-" else 1
        digits = zone[1:].replace(":", "")
        return local - sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))

    texts = [(i, render(m, z)) for i, (m, z) in enumerate(values)]
    frame = spark.createDataFrame(texts, "i int, s string")
    got = {r.i: r.t for r in frame.select("i", api_instant("s").alias("t")).collect()}
    assert got == {i: expected(m, z) for i, (m, z) in enumerate(values)}


names = st.sampled_from(["Id", "id", "Name", "NAME", "Email", "Score__c", "Title", "X"])


@settings(max_examples=1, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.lists(names, min_size=1, max_size=5, unique=True),
                          st.dictionaries(names, names, max_size=4)), min_size=50, max_size=50))
def test_spark_and_python_renames_agree(spark, cases):
    from pyspark.sql import functions as F

    from specflow.sources.specs import final_names, rename_targets

    rows = [(i, columns, mapping) for i, (columns, mapping) in enumerate(cases)]
    frame = spark.createDataFrame(rows, "i int, columns array<string>, mapping map<string,string>")
    got = {r.i: r.final for r in frame.select("i", final_names(F.col("columns"), F.col("mapping")).alias("final")).collect()}
    assert got == {i: rename_targets(columns, mapping) for i, columns, mapping in rows}
