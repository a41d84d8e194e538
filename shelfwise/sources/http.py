"""Fetching feed URLs on the executors.

Each URL is requested once, inside a ``mapInArrow`` task, with a timeout;
the partition count of the URL table bounds how many requests run at once.
A task hands over each response before it requests the next one, so it never
holds more than one body.
The result should be written (landed) before anything else reads it: Spark
may recompute a plan, and a re-run would request every URL again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame

FETCH_SCHEMA = ("url string, requested_at timestamp, status int, content_type string, "
                "body string, error string")

Transport = Callable[[str, float], tuple[int | None, str | None, str | None]]


def urllib_transport(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """GET ``url`` with the standard library; HTTP errors keep their status and body.

    A body is decoded by the charset that its response names, else as UTF-8;
    one that doesn't fit is an error of its request.
    """
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status, headers, raw = getattr(resp, "status", None) or 200, resp.headers, resp.read()
    except urllib.error.HTTPError as err:
        status, headers, raw = err.code, err.headers, err.read() or b""
    charset = headers.get_content_charset() if headers else None
    return status, headers.get("Content-Type") if headers else None, raw.decode(charset or "utf-8")


def _fetch_batches(batches: Iterator[pa.RecordBatch], timeout: float,
                   transport: Transport) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("url", pa.string()), ("requested_at", pa.timestamp("us", tz="UTC")), ("status", pa.int32()),
                        ("content_type", pa.string()), ("body", pa.string()), ("error", pa.string())])
    for batch in batches:
        for url in batch.column("url").to_pylist():
            requested_at = datetime.now(timezone.utc)
            try:
                answer = (*transport(url, timeout), None)
            except Exception as exc:  # a failed request becomes a row, not a failed job
                answer = None, None, None, f"{type(exc).__name__}: {exc}"
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (url, requested_at, *answer)))], schema)


def fetch_feed_pages(urls: DataFrame, timeout: float = 30.0,
                     transport: Transport | None = None) -> DataFrame:
    """One row per URL of ``urls``: when it was requested, status, content type and body.

    ``transport`` replaces the HTTP client (it receives the URL and timeout
    and returns status, content type and body); by default the standard
    library is used.  Connection failures give a null status and an error.
    """
    send = transport or urllib_transport
    return urls.select("url").mapInArrow(lambda it: _fetch_batches(it, timeout, send),
                                         FETCH_SCHEMA)
