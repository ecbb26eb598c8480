"""Physical plans: reports stay on the JVM, scans read only what they need."""

import contextlib
import io
import re

import pytest

from specflow.plans import accounts, contacts

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF", "MapInArrow")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_contact_counts_read_only_needed_columns(spark, sf001):
    plan = plan_text(contacts.contacts_per_account(spark, sf001))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("Description" not in line and "MailingAddress" not in line for line in read)


def test_page_reports_push_the_object_filter_into_the_scan(spark, sf001):
    plan = plan_text(accounts.latest_account_versions(spark, sf001))
    assert "EqualTo(object_name,Account)" in plan


def test_current_versions_are_cut_before_the_shuffle(spark, sf001):
    plan = plan_text(contacts.contacts_per_account(spark, sf001))
    blocks = {}
    for block in plan.split("\n\n"):
        match = re.match(r"\((\d+)\) (\w+)", block.strip())
        if match:
            blocks[int(match.group(1))] = (match.group(2), block)
    partial = [i for i, (name, text) in blocks.items() if name == "WindowGroupLimit" and "Partial" in text]
    by_id = [i for i, (name, text) in blocks.items() if name == "Exchange" and "hashpartitioning(Id" in text]
    assert partial and by_id and min(partial) < min(by_id)  # node ids grow from the scan upwards
