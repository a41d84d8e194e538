"""Fetching without a network: made-up responses behind the standard library's opener."""

import urllib.error
import urllib.request
from email.message import Message
from io import BytesIO

import pyarrow as pa
import pytest

from shelfwise.sources.http import _fetch_batches, fetch_feed_pages, urllib_transport


class Answer(BytesIO):
    def __init__(self, body, content_type, status=200):
        super().__init__(body)
        self.status, self.headers = status, Message()
        self.headers["Content-Type"] = content_type


@pytest.mark.parametrize("content_type, body, text", [
    ("application/json; charset=ISO-8859-1", "é".encode("latin-1"), "é"), ("application/json", "é".encode(), "é"), ("text/plain; charset=utf-16", "é".encode("utf-16"), "é")])
def test_charset_of_the_response(monkeypatch, content_type, body, text):
    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: Answer(body, content_type))
    assert urllib_transport("u", 1) == (200, content_type, text)


def test_errors_become_rows(monkeypatch):
    def refuse(url, timeout):
        if url == "gone":
            answer = Answer(b"no such page", "text/plain")
            raise urllib.error.HTTPError(url, 404, "gone", answer.headers, answer)
        if url == "broken":
            return Answer(b"\xff\xfe\xfd", "application/json")
        raise TimeoutError("too slow")

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    batches = list(_fetch_batches(iter([pa.RecordBatch.from_pydict({"url": ["gone", "slow", "broken"]})]), 1, urllib_transport))
    rows = [b.to_pylist()[0] for b in batches]
    assert [(r["status"], r["body"]) for r in rows] == [(404, "no such page"), (None, None), (None, None)]
    assert rows[1]["error"] == "TimeoutError: too slow" and rows[2]["error"].startswith("UnicodeDecodeError")


def test_each_response_leaves_before_the_next_request():
    asked = []

    def transport(url, timeout):
        asked.append(url)
        return 200, None, "x"

    batches = _fetch_batches(iter([pa.RecordBatch.from_pydict({"url": ["a", "b", "c"]})]), 1, transport)
    for n, batch in enumerate(batches, 1):
        assert batch.num_rows == 1 and len(asked) == n


def test_fetched_rows(spark):
    urls = spark.createDataFrame([("a",), ("b",)], "url string")
    got = fetch_feed_pages(urls, transport=lambda url, timeout: (200, "text/plain", url * 3)).collect()
    assert sorted((r.url, r.status, r.body) for r in got) == [("a", 200, "aaa"), ("b", 200, "bbb")]
