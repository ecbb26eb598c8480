"""Parallel extraction from a paged remote API, one disjoint key range per task.

``KeyRangeApiSource`` is a Python data source (format ``keyrange_api``).
Its options name a client factory (``client = "module:function"``) that is
imported and called on the executors, the object and fields to fetch, and
the range boundaries.  Each input partition asks the client for the records
whose key lies in ``[lower, upper)`` and yields them page by page, so a
task never holds more than one page.  Ranges are disjoint and cover the
whole key space (the first is open below, the last open above); a retried
task simply asks for its range again, and Spark keeps only one attempt's
output, so retries add no rows.

The client protocol is one method::

    query(object_name, fields, key, lower, upper, page_size) -> iterator of pages
    (each page a list of dicts; ``lower``/``upper`` may be None)

If the read has a predicate, the method gets its raw text as ``predicate`` too,
and the service selects the records.  Pages reach Spark as Arrow batches.
"""

from __future__ import annotations

import importlib
import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

FORMAT = "keyrange_api"


class KeyRange(InputPartition):
    def __init__(self, index: int, lower: str | None, upper: str | None):
        super().__init__(index)
        self.lower = lower
        self.upper = upper


def _load_client(options: dict):
    module_name, _, function = options["client"].partition(":")
    return getattr(importlib.import_module(module_name), function)(options)


class KeyRangeReader(DataSourceReader):
    def __init__(self, schema, options: dict):
        self.options = options
        self.fields = [f.name for f in schema.fields]
        self.arrow_schema = to_arrow_schema(schema)

    def partitions(self) -> Sequence[KeyRange]:
        bounds = json.loads(self.options.get("bounds", "[]"))
        edges = [None, *bounds, None]
        return [KeyRange(i, edges[i], edges[i + 1]) for i in range(len(edges) - 1)]

    def read(self, partition: KeyRange) -> Iterator[pa.RecordBatch]:
        client = _load_client(self.options)
        key = self.options.get("key", "Id")
        page_size = int(self.options.get("page_size", "2000"))
        selection = {"predicate": self.options["predicate"]} if self.options.get("predicate") else {}
        for page in client.query(self.options["object"], self.fields, key, partition.lower, partition.upper, page_size, **selection):
            yield pa.RecordBatch.from_pylist(page, self.arrow_schema)


class KeyRangeApiSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return self.options["schema"]

    def reader(self, schema) -> KeyRangeReader:
        return KeyRangeReader(schema, dict(self.options))


def key_bounds(keys: DataFrame, n_ranges: int, key: str = "Id") -> list[str]:
    """``n_ranges - 1`` boundaries that split the given keys into ranges of similar size.

    Spark's range partitioner samples the keys on the executors; only the
    first key of each range reaches the driver.
    """
    ranged = keys.select(key).where(F.col(key).isNotNull()).repartitionByRange(n_ranges, key)
    firsts = ranged.groupBy(F.spark_partition_id().alias("p")).agg(F.min(key).alias("first")).orderBy("p").collect()
    return [row["first"] for row in firsts[1:]]


def read_key_ranges(
    spark: SparkSession, client: str, object_name: str, schema: str, bounds: Sequence[str], page_size: int = 2000,
    key: str = "Id", predicate: str | None = None, **client_options: str,
) -> DataFrame:
    """Fetch ``object_name`` through ``client`` with one task per key range.

    The service is asked for the fields of ``schema`` only, and for the records
    that meet ``predicate``, in its own query language, where one is given.
    """
    spark.dataSource.register(KeyRangeApiSource)
    reader = (
        spark.read.format(FORMAT)
        .option("client", client).option("object", object_name).option("schema", schema)
        .option("bounds", json.dumps(list(bounds))).option("page_size", str(page_size)).option("key", key)
    )
    if predicate:
        reader = reader.option("predicate", predicate)
    for name, value in client_options.items():
        reader = reader.option(name, value)
    return reader.load()
