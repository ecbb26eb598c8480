"""A made-up paged API for tests: records Id000..Id199 served from memory, page by page."""

import json
import os
import uuid

RECORDS = [{"Id": f"Id{i:03d}", "Amount": float(i)} for i in range(200)]


def make_client(options):
    return StubClient(options.get("log"))


class StubClient:
    """Knows the predicate ``Amount >= n`` only; notes each request in a file of the folder ``log``."""

    def __init__(self, log=None):
        self.log = log

    def query(self, object_name, fields, key, lower, upper, page_size, predicate="Amount >= 0"):
        if self.log:
            with open(os.path.join(self.log, uuid.uuid4().hex), "w") as file:
                json.dump({"fields": fields, "predicate": predicate}, file)
        least = float(predicate.removeprefix("Amount >= "))
        chosen = [r for r in RECORDS if (lower is None or r[key] >= lower) and (upper is None or r[key] < upper) and r["Amount"] >= least]
        for start in range(0, len(chosen), page_size):
            yield [{f: r.get(f) for f in fields} for r in chosen[start:start + page_size]]
