"""Remove records that the source has deleted from saved response pages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from json import JSONDecoder

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.sources import pages as P

PAGE = ["object_name", "page_id"]
BLANK = " \t\r\n"
PAGE_ROWS = 16  # pages whose texts Python holds at a time
_decode = JSONDecoder(strict=False).raw_decode


def _skip(text: str, at: int) -> int:
    """Place of the next character that is not white space."""
    while text[at] in BLANK:
        at += 1
    return at


def cut_records(body: str, places: set[int]) -> str:
    """A page's JSON text without the elements of its ``records`` at the given places; all other text stays as it is."""
    at = _skip(body, _skip(body, 0) + 1)
    while body[at] != "}":
        name, at = _decode(body, at)
        at = _skip(body, _skip(body, at) + 1)
        if name == "records" and body[at] == "[":
            opened, kept, place = at + 1, [], 0
            at = _skip(body, opened)
            while body[at] != "]":
                start = at
                _, at = _decode(body, at)
                if place not in places:
                    kept.append(body[start:at])
                place, at = place + 1, _skip(body, at)
                if body[at] == ",":
                    at = _skip(body, at + 1)
            return body[:opened] + ",".join(kept) + body[at:]
        _, at = _decode(body, at)
        at = _skip(body, at)
        if body[at] == ",":
            at = _skip(body, at + 1)
    return body


def few_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of at most ``PAGE_ROWS``."""
    for batch in batches:
        for start in range(0, len(batch), PAGE_ROWS):
            yield batch.slice(start, PAGE_ROWS)


def purge_deleted(pages: DataFrame) -> DataFrame:
    """Readable pages without the records whose latest version is deleted: ``object_name, page_id, n_removed, n_kept, body``.

    All versions of such a record go, on whichever pages they are.  The latest
    version has the greatest modification instant, then the latest page; a deleted one wins a
    tie.  Page ids must be unique within an object.  Records without an Id stay.
    """
    parsed = P.parse_bodies(pages, P.OPEN_RECORD)
    deleted = F.try_variant_get(F.try_element_at("record", F.lit("IsDeleted")), "$", "boolean")
    records = P.open_records(parsed).withColumn("deleted", F.coalesce(deleted, F.lit(False)))
    latest = F.max(F.struct("modified_at", "requested_at", "page_id", "deleted"))
    erased = records.where("Id is not null").groupBy("object_name", "Id").agg(latest.alias("latest")).where("latest.deleted")
    gone = records.select(*PAGE, "Id", "position").join(erased.select("object_name", "Id"), ["object_name", "Id"], "left_semi")
    places = gone.groupBy(*PAGE).agg(F.collect_list("position").alias("places"))  # at most a page's own records
    counted = parsed.where("page is not null").select(*PAGE, "body", F.coalesce(F.size("page.records"), F.lit(0)).alias("n_records"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_pages(batches):
            found = batch.column("places").to_pylist()
            bodies = [cut_records(body, set(own)) if own else body for body, own in zip(batch.column("body").to_pylist(), found)]
            removed = [len(own or ()) for own in found]
            kept = [max(n, 0) - gone for n, gone in zip(batch.column("n_records").to_pylist(), removed)]
            columns = [*map(batch.column, PAGE), pa.array(removed, pa.int64()), pa.array(kept, pa.int64()), pa.array(bodies, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*PAGE, "n_removed", "n_kept", "body"])

    schema = f"object_name string, page_id {pages.schema['page_id'].dataType.simpleString()}, n_removed bigint, n_kept bigint, body string"
    return counted.join(places, PAGE, "left").mapInArrow(cut, schema)
